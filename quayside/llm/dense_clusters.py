"""Find dense clusters of vectors and count their internal edges instead of enumerating them.

Enumerating would store every pair in a dense cluster and regenerate it as a candidate in every
round. Instead, each pair is compared once, in tiles that emit a count per vector.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import replicate_to_tiles, map_groups
from quayside.llm.neighbours import normalize_vectors
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join

TILE_KEY = ["pivot", "low", "high"]


def find_clusters(
    ordered_df: DataFrame, threshold: float, leaf_size: int, min_degree: int
) -> DataFrame:
    """Assign a ``cluster`` to each ``node`` with at least ``min_degree`` edges within its leaf.

    A leaf is up to ``leaf_size`` consecutive vectors of ``ordered_df``. Each cluster is connected
    and is identified by one of its nodes.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in (
            leaf for batch in batches for leaf in pa.table(batch).to_batches(leaf_size)
        ):
            adjacency = _compute_cosine_matrix(leaf) >= threshold
            is_dense = adjacency.sum(1) > min_degree
            if is_dense.any():
                nodes = leaf["node"].to_numpy()[is_dense]
                min_neighbours = np.where(
                    adjacency[np.ix_(is_dense, is_dense)], nodes, nodes[:, None]
                ).min(1)
                yield pa.record_batch({"a": nodes, "b": min_neighbours})

    edges = ordered_df.mapInArrow(build_star_edges, "a BIGINT, b BIGINT")
    return connected_components(edges).withColumnRenamed("component", "cluster")


def count_intra_cluster_edges(
    members: DataFrame, threshold: float, stripe_size: int
) -> DataFrame:
    """Count each node's in-cluster neighbours (``n_inner``) and their rows (``n_inner_rows``)."""

    def count_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for tile, similarities in _iter_tile_similarities(batch, offsets):
            adjacency = similarities >= threshold
            n_rows = adjacency @ tile["n_copies"].to_numpy()
            yield pa.record_batch(
                {"node": tile["node"], "n": adjacency.sum(1), "n_rows": n_rows}
            )

    tiles = _build_intra_cluster_tiles(members, stripe_size)
    tile_counts = map_groups(
        tiles, TILE_KEY, count_edges, "node BIGINT, n BIGINT, n_rows BIGINT"
    )
    return (
        tile_counts.groupBy("node")
        .sum("n", "n_rows")
        .toDF("node", "n_inner", "n_inner_rows")
    )


def find_intra_cluster_edges(
    members: DataFrame, threshold: float, stripe_size: int
) -> DataFrame:
    """Return each intra-cluster edge once, for callers that need the full edge list."""

    def emit_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for tile, similarities in _iter_tile_similarities(batch, offsets):
            nodes = tile["node"].to_numpy()
            a, b = np.nonzero((similarities >= threshold) & (nodes[:, None] < nodes))
            yield pa.record_batch(
                {"a": nodes[a], "b": nodes[b], "cosine": similarities[a, b]}
            )

    tiles = _build_intra_cluster_tiles(members, stripe_size)
    return map_groups(tiles, TILE_KEY, emit_edges, "a BIGINT, b BIGINT, cosine DOUBLE")


def build_bipartite_tiles(
    left: DataFrame, right: DataFrame, stripe_size: int
) -> DataFrame:
    """Tile the per-``pivot`` cross join of ``left`` (``side`` 0) and ``right`` (``side`` 1)."""
    combined_df = left.withColumn("side", F.lit(0)).unionByName(
        right.withColumn("side", F.lit(1))
    )
    count_exprs = [
        F.ceil(F.count_if(F.col("side") == side) / stripe_size) for side in (0, 1)
    ]
    stripe_counts = (
        combined_df.groupBy("pivot").agg(*count_exprs).toDF("pivot", "n_low", "n_high")
    )
    tiles = lookup_join(
        combined_df, stripe_counts.filter("n_high > 0"), ["pivot"], "inner"
    )
    for side, axis in enumerate(("low", "high")):
        own_stripe = f"array(pmod(xxhash64(node), n_{axis}))"
        all_stripes = f"sequence(0, n_{axis} - 1)"
        tiles = tiles.withColumn(
            axis, F.expr(f"explode(if(side = {side}, {own_stripe}, {all_stripes}))")
        )
    return tiles.drop("n_low", "n_high")


def _build_intra_cluster_tiles(members: DataFrame, stripe_size: int) -> DataFrame:
    members = members.selectExpr("cluster AS pivot", "node", "vector", "n_copies")
    stripe_counts = members.groupBy("pivot").agg(
        F.ceil(F.count("*") / stripe_size).alias("n_stripes")
    )
    tiles = replicate_to_tiles(
        lookup_join(members, stripe_counts, ["pivot"]), "node", F.col("n_stripes")
    )
    return tiles.withColumn("side", F.expr("if(low = high, node, stripe)"))


def _iter_tile_similarities(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start, stop in pairwise(offsets.tolist()):
        tile = batch[start:stop]
        sides = tile["side"].to_numpy()
        yield tile, np.where(
            sides[:, None] != sides, _compute_cosine_matrix(tile), -np.inf
        )


def _compute_cosine_matrix(batch: pa.RecordBatch) -> np.ndarray:
    unit_vectors, dimensions = normalize_vectors(batch["vector"])
    return np.where(
        dimensions[:, None] == dimensions, unit_vectors @ unit_vectors.T, -np.inf
    )
