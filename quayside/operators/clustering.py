"""Deterministic 2D k-means whose results do not depend on partitioning.

MLlib's initialization samples each partition, so its clusters vary with the data layout, and it can
produce empty clusters. Neither is acceptable for segments that users reference by ID.
"""

from math import dist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.execution import materialize

Point = tuple[float, float]


def with_clusters(
    df: DataFrame, k: int, tolerance: float = 0.01, seed_cell_size: float = 0.25
) -> DataFrame:
    """Cluster rows by ``x`` and ``y``, adding ``cluster``, ``center_x`` and ``center_y``.

    Produces ``k`` clusters, or one per distinct point if there are fewer, numbered in the sort
    order of their centers. Each Lloyd iteration is a single aggregation returning ``k`` rows, and
    iteration stops when no center moves by more than ``tolerance``. Initial centers come from a
    grid with spacing ``seed_cell_size``, whose size depends on the points' extent, not their count.
    """
    points = materialize(df.groupBy("x", "y").agg(F.expr("count(*) AS weight")))
    centers = _seeds(points, k, seed_cell_size)
    while True:
        means, farthest_point = _run_kmeans_step(points, centers)
        if len(means) < k and farthest_point:
            centers = [*means.values(), farthest_point]
        elif any(dist(center, mean) > tolerance for center, mean in means.items()):
            centers = list(means.values())
        else:
            break
    sorted_centers = sorted(means, key=means.get)
    clustered = df.withColumn("cluster", _find_nearest_center(sorted_centers)["index"])
    center_cols = {
        name: F.get(
            F.lit([means[center][axis] for center in sorted_centers]), "cluster"
        ).cast("double")
        for axis, name in enumerate(["center_x", "center_y"])
    }
    return clustered.withColumns(center_cols)


def _weighted_mean(axis: str) -> Column:
    """Compute a weighted mean, summing as decimals so the result is independent of row order."""
    total = F.sum((F.col(axis) * F.col("weight")).cast("decimal(38,18)"))
    return (total.cast("double") / F.sum("weight")).alias(axis)


def _find_nearest_center(centers: list[Point]) -> Column:
    """Return a struct with the ``distance`` to the nearest center and that center's ``index``."""
    distance_exprs = [
        f"struct(hypot(x - {x!r}D, y - {y!r}D) AS distance, {index} AS index)"
        for index, (x, y) in enumerate(centers or [(0.0, 0.0)])
    ]
    return F.array_min(F.array(*map(F.expr, distance_exprs)))


def _run_kmeans_step(
    points: DataFrame, centers: list[Point]
) -> tuple[dict[Point, Point], Point | None]:
    """Run one Lloyd iteration.

    Return the mean of each non-empty cluster, keyed by its current center, and the point farthest
    from its center among clusters with multiple points, if any.
    """
    clusters = (
        points.withColumn("nearest", _find_nearest_center(centers))
        .groupBy(F.col("nearest.index").alias("cluster"))
        .agg(
            _weighted_mean("x"),
            _weighted_mean("y"),
            F.expr(
                "if(count(*) > 1, max(struct(nearest.distance, x, y)), NULL) AS farthest"
            ),
        )
        .collect()
    )
    means = {centers[row.cluster]: (row.x, row.y) for row in sorted(clusters)}
    farthest = max((row.farthest for row in clusters if row.farthest), default=None)
    return means, (farthest.x, farthest.y) if farthest else None


def _seeds(
    points: DataFrame,
    k: int,
    cell_size: float,
    n_restarts: int = 10,
    n_iterations: int = 30,
) -> list[Point]:
    """Return initial centers from the best of several k-means++ runs on weighted grid cells."""
    grid = points.groupBy(
        F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    )
    summary = grid.agg(
        _weighted_mean("x"), _weighted_mean("y"), F.expr("sum(weight) AS total")
    )
    cells = np.array(sorted(summary.select("x", "y", "total").collect())).reshape(-1, 3)
    coords, weights = cells[:, :2], cells[:, 2]

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centers) ** 2).sum(axis=2)

    def fit(rng: np.random.Generator) -> np.ndarray:
        centers, sampling_weights = coords[:0], weights
        while len(centers) < min(k, len(coords)):
            centers = np.vstack(
                [
                    centers,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centers).min(axis=1)
        for _ in range(n_iterations):
            assignments = squared_distances(centers).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            centers = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
            )
        return centers

    if not len(coords):
        return []
    candidates = [fit(np.random.default_rng(seed)) for seed in range(n_restarts)]
    best_centers = min(
        candidates, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )
    return [(x, y) for x, y in best_centers.tolist()]
