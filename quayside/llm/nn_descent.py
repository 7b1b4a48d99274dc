"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011)."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import dense_clusters
from quayside.llm.arrays import build_list_array
from quayside.llm.batches import replicate_to_tiles, map_groups
from quayside.llm.neighbours import (
    GRAPH_SCHEMA,
    NEIGHBOUR_LIST_SCHEMA,
    NeighbourListPolicy,
    normalize_vectors,
)
from quayside.llm.rows import hash128
from quayside.operators.components import connected_components
from quayside.operators.execution import materialize, get_shuffle_partitions
from quayside.operators.joins import broadcast_if_small, lookup_join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Search and stopping parameters for NN-descent.

    Each pass seeds the neighbour lists from ``n_projections`` random-projection orderings, split
    into leaves of ``leaf_size``. It then joins neighbours of neighbours until a round adds no edge
    or ``max_rounds`` is reached.

    Recall is audited by comparing vectors whose id is divisible by ``audit_every`` against all
    vectors, in blocks of ``audit_block``. Passes continue until recall reaches ``min_recall`` or,
    if the audit sample has no edges, until a full pass adds none. If ``max_passes`` is exhausted,
    the search falls back to an exact all-pairs comparison in tiles of ``stripe_size``, unless
    ``finish_exactly`` is disabled.

    Before the search, vectors with ``dense_links`` edges within one leaf are grouped into dense
    clusters. Intra-cluster edges are counted exactly, and a member's neighbour list holds only
    vectors outside its cluster.
    """

    list_size: int = 8
    n_pivots: int = 4
    n_projections: int = 6
    leaf_size: int = 256
    stripe_size: int = 512
    dense_links: int = 32
    max_rounds: int = 12
    max_passes: int = 16
    audit_every: int = 50
    audit_block: int = 4000
    min_recall: float = 0.97
    finish_exactly: bool = True
    seed: int = 0


@dataclass(frozen=True)
class NearDuplicateResult:
    """Component assignments, edges between distinct vectors, and the estimated recall."""

    classes: DataFrame  # vec_id, n_links, component_id, kept, representative_id
    links: DataFrame  # vec_id, other_id, cosine: one row per linked pair of representatives
    recall: float | None  # None if the audit sample has no edges
    n_audited_links: int


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    config: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicateResult:
    """Link rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. For each row, ``n_links`` is the number of other
    rows linked to it, ``component_id`` is the minimum ``vec_id`` in its connected component, and
    ``kept`` is true if that id is its own. Identical vectors share one graph node, represented by
    their minimum id. There are no false positives, but edges may be missed; the audit estimates
    recall. Ties in a full neighbour list are broken by node id, and an edge that meets the
    threshold is never dropped for lack of space.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Each row counts separately, so duplicate rows link to
    each other, and rows sharing an id are kept together. A null id is used as ``component_id`` only
    if the component has no other id. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    is_valid = F.expr("""nvl(exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < CAST('Infinity' AS DOUBLE)), false)""")
    rows = embeddings.select(
        "vec_id",
        F.col("embedding").alias("vector"),
        F.when(is_valid, hash128("embedding")).alias("key"),
    )
    nodes = rows.filter("key IS NOT NULL").groupBy("key")
    is_audited = F.max(F.col("vec_id") % config.audit_every == 0)
    nodes = nodes.agg(F.first("vector"), F.min("vec_id"), F.count("*"), is_audited)
    nodes = nodes.toDF("key", "vector", "representative_id", "n_copies", "is_audited")
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    nodes = _with_dense_clusters(nodes, threshold, config)
    policy = NeighbourListPolicy(threshold, config.list_size, config.n_pivots)
    graph, *audit_metrics = _build_neighbour_graph(nodes, policy, config)
    components = _assign_components(nodes.drop("vector"), graph)
    assigned_rows = lookup_join(
        rows.filter("key IS NOT NULL").drop("vector"), components, ["key"]
    )
    all_rows = assigned_rows.unionByName(
        rows.filter("key IS NULL").drop("vector"), allowMissingColumns=True
    )
    assignments = all_rows.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
        "vec_id <=> nvl(component_id, vec_id) AS kept",
        "nvl(representative_id, vec_id) AS representative_id",
    )
    intra_cluster_edges = dense_clusters.find_intra_cluster_edges(
        nodes.filter("is_dense"), threshold, config.stripe_size
    )
    return NearDuplicateResult(
        assignments, _build_edge_list(nodes, graph, intra_cluster_edges), *audit_metrics
    )


def _with_dense_clusters(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Add ``is_dense``, ``cluster`` (the node's id if not dense) and intra-cluster edge counts."""
    # Leaves from two orderings overlap enough to connect a cluster of any size.
    sorted_nodes = _sort_by_random_projections(
        nodes.select("node", "vector"), 2, ~config.seed
    )
    clusters = dense_clusters.find_clusters(
        sorted_nodes, threshold, config.leaf_size, config.dense_links
    )
    members = materialize(nodes.join(clusters, "node"))
    counts = dense_clusters.count_intra_cluster_edges(
        members, threshold, config.stripe_size
    )
    joined = nodes.join(
        members.select("node", "cluster").join(counts, "node"), "node", "left"
    )
    cluster_columns = {
        "is_dense": F.isnotnull("cluster"),
        "cluster": F.coalesce("cluster", "node"),
    }
    return materialize(
        joined.withColumns(cluster_columns).fillna(0, ["n_inner", "n_inner_rows"])
    )


def _build_neighbour_graph(
    nodes: DataFrame, policy: NeighbourListPolicy, config: NNDescentConfig
) -> tuple[DataFrame, float | None, int]:
    """Return the neighbour graph, its estimated recall and the number of audited edges."""
    ground_truth = _count_ground_truth_edges(nodes, policy.threshold, config)
    graph = nodes.sparkSession.range(0).selectExpr(
        f"inline(CAST(NULL AS ARRAY<STRUCT<{GRAPH_SCHEMA}>>))"
    )
    for pass_index in range(config.max_passes):
        seed = config.seed * config.max_passes + pass_index
        previous_graph = graph
        seeded_graph = _merge_candidates(
            graph, _seed_neighbour_lists(nodes, policy, config, seed), policy, seed
        )
        graph = _run_nn_descent(nodes, seeded_graph, policy, config, seed)
        recall, n_audited = _estimate_recall(graph, ground_truth)
        log.info(
            "Pass %d: the recall of %d audited links is %s",
            pass_index + 1,
            n_audited,
            recall,
        )
        if (
            recall is None
            and pass_index
            and _count_edges(graph) == _count_edges(previous_graph)
        ):
            return graph, None, 0
        if recall is not None and recall >= config.min_recall:
            return graph, recall, n_audited
    log.warning(
        "%d passes did not show a recall of %s", config.max_passes, config.min_recall
    )
    if config.finish_exactly:
        all_nodes = nodes.selectExpr(
            "0L AS pivot", "node", "vector", "cluster", "1D AS floor"
        )
        n_stripes = F.lit(max(math.ceil(nodes.count() / config.stripe_size), 1))
        graph = _merge_candidates(
            graph,
            _compare_tiles(_build_tiles(all_nodes, n_stripes), policy),
            policy,
            config.seed,
        )
    return graph, *_estimate_recall(graph, ground_truth)


def _run_nn_descent(
    nodes: DataFrame,
    graph: DataFrame,
    policy: NeighbourListPolicy,
    config: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Join neighbours of neighbours until a round adds no edge or ``max_rounds`` is reached."""
    previous_n_edges = -1
    for round_index in range(config.max_rounds):
        if (n_edges := _count_edges(graph)) <= previous_n_edges:
            break
        candidates = _join_neighbours(nodes, graph, policy, config.stripe_size)
        graph = _merge_candidates(
            graph, candidates, policy, seed * config.max_rounds + round_index + 1
        )
        previous_n_edges = n_edges
    return graph


def _count_edges(graph: DataFrame) -> int:
    return graph.selectExpr("nvl(sum(n_links), 0)").first()[0]


def _sort_by_random_projections(
    nodes: DataFrame, n_projections: int, seed: int
) -> DataFrame:
    """Replicate the nodes once per projection and sort each copy by its random-hyperplane hash."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_hyperplane_hashes(vectors: pa.Array) -> pa.Array:
        unit_vectors, _ = normalize_vectors(vectors)
        shape = (unit_vectors.shape[1], 64 * n_projections)
        hyperplanes = np.random.default_rng(seed % 2**64).standard_normal(shape)
        hashes = (
            np.packbits(unit_vectors @ hyperplanes > 0).view(">i8").astype(np.int64)
        )
        return build_list_array(hashes, np.arange(len(vectors) + 1) * n_projections)

    hashed = nodes.select(
        "*", F.posexplode(compute_hyperplane_hashes("vector")).alias("order", "code")
    )
    sort_keys = ["order", "code", F.xxhash64("node", "order", F.lit(seed))]
    partitioned = hashed.repartitionByRange(
        get_shuffle_partitions(nodes.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _seed_neighbour_lists(
    nodes: DataFrame, policy: NeighbourListPolicy, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Build initial neighbour lists by comparing vectors within random-projection leaves.

    Leaves are split by row count, so their size is bounded even if many vectors share a hash.
    """

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(np.arange(0, len(batch), config.leaf_size), len(batch))
            yield from policy.compare(batch, offsets)

    sorted_nodes = _sort_by_random_projections(
        nodes.select("node", "vector", "cluster"), config.n_projections, seed
    )
    return sorted_nodes.selectExpr("*", "node AS side", "-1D AS floor").mapInArrow(
        compare_leaves, NEIGHBOUR_LIST_SCHEMA
    )


def _join_neighbours(
    nodes: DataFrame, graph: DataFrame, policy: NeighbourListPolicy, stripe_size: int
) -> DataFrame:
    """Run the NN-descent local join over each node's sampled forward and reverse neighbours.

    A node that samples a member of a dense cluster is also compared with all its other members.
    The members themselves follow only edges that meet the threshold, as they would otherwise skew
    the join towards the same few nodes.
    """
    local_join_expr = """inline(array(
        struct(node, pivot), struct(pivot AS node, node AS pivot), struct(pivot AS node, pivot)))"""
    state = materialize(
        nodes.join(graph, "node", "left").selectExpr(
            *("node", "vector", "cluster", "is_dense", "nvl(floor, -1D) AS floor"),
            "if(is_dense, slice(pivots, 1, n_links), pivots) AS pivots",
        )
    )
    sampled = state.select("node", "is_dense", F.explode("pivots").alias("pivot"))
    node_attrs = state.select("node", "vector", "cluster", "floor")
    memberships = sampled.filter("NOT is_dense").selectExpr(local_join_expr).distinct()
    stripe_counts = memberships.groupBy("pivot").agg(
        F.ceil(F.count("*") / stripe_size).alias("n_stripes")
    )
    members = lookup_join(
        lookup_join(memberships, stripe_counts, ["pivot"]),
        node_attrs,
        ["node"],
        "inner",
    )
    tiles = _build_tiles(members, F.col("n_stripes"))
    dense_nodes = state.filter("is_dense").selectExpr(
        *node_attrs.columns, "cluster AS pivot"
    )
    if not dense_nodes.isEmpty():
        sampled_clusters = sampled.join(
            dense_nodes.selectExpr("node AS pivot", "cluster"), "pivot"
        )
        probe_nodes = (
            sampled_clusters.selectExpr("node", "cluster AS pivot")
            .distinct()
            .join(node_attrs, "node")
        )
        bipartite_tiles = dense_clusters.build_bipartite_tiles(
            dense_nodes, materialize(probe_nodes), stripe_size
        )
        tiles = tiles.unionByName(bipartite_tiles)
    return _compare_tiles(tiles, policy)


def _build_tiles(members: DataFrame, n_stripes: Column) -> DataFrame:
    side_expr = "IF(low = high, node, stripe) AS side"
    tiled = replicate_to_tiles(members, "node", n_stripes)
    return tiled.selectExpr(
        *dense_clusters.TILE_KEY, "node", "vector", "cluster", "floor", side_expr
    )


def _compare_tiles(tiles: DataFrame, policy: NeighbourListPolicy) -> DataFrame:
    return map_groups(
        tiles, dense_clusters.TILE_KEY, policy.compare, NEIGHBOUR_LIST_SCHEMA
    )


def _merge_candidates(
    graph: DataFrame, candidates: DataFrame, policy: NeighbourListPolicy, seed: int
) -> DataFrame:
    """Merge the candidates into the graph's neighbour lists."""
    neighbour_lists = candidates.union(graph.select(candidates.columns))
    return materialize(
        map_groups(
            neighbour_lists,
            ["node"],
            lambda rows, _: [policy.merge(rows, seed)],
            GRAPH_SCHEMA,
        )
    )


def _count_ground_truth_edges(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Compute the exact edge count ``n_true`` by brute force for each audited node with edges."""
    audited = nodes.filter("is_audited").select("node", "vector")
    n_blocks = max(math.ceil(audited.count() / config.audit_block), 1)
    block_id = F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    blocks = (audited.filter(block_id == index).toArrow() for index in range(n_blocks))
    counts = [
        materialize(_count_edges_brute_force(block, nodes, threshold, config))
        for block in blocks
    ]
    intra_cluster_counts = nodes.filter("is_audited").select("node", "n_inner")
    return broadcast_if_small(
        materialize(reduce(DataFrame.union, counts).join(intra_cluster_counts, "node"))
    )


def _count_edges_brute_force(
    sample: pa.Table, nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    query_ids = sample["node"].to_numpy()
    queries, query_dimensions = normalize_vectors(sample["vector"].combine_chunks())

    def count_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(query_ids)
        for batch in batches:
            for block in pa.table(batch).to_batches(config.stripe_size):
                unit_vectors, dimensions = normalize_vectors(block["vector"])
                width = min(unit_vectors.shape[1], queries.shape[1])
                is_match = queries[:, :width] @ unit_vectors[:, :width].T >= threshold
                is_match &= query_dimensions[:, None] == dimensions
                counts += (
                    is_match & (query_ids[:, None] != block["node"].to_numpy())
                ).sum(1)
        yield pa.record_batch({"node": query_ids, "n": counts}).filter(counts > 0)

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_partition_edges, "node BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_true"))


def _estimate_recall(
    graph: DataFrame, ground_truth: DataFrame
) -> tuple[float | None, int]:
    """Return the lower of micro- and macro-averaged recall, and the number of audited edges."""
    graph_counts = graph.join(ground_truth, "node").select("node", "n_true", "n_links")
    all_counts = graph_counts.union(ground_truth.select("node", "n_true", "n_inner"))
    found_counts = all_counts.groupBy("node", "n_true").agg(
        F.sum("n_links").alias("n_found")
    )
    recall_expr = "least(sum(n_found) / sum(n_true), avg(n_found / n_true))"
    return tuple(found_counts.selectExpr(recall_expr, "nvl(sum(n_true), 0)").first())


def _build_edge_list(
    nodes: DataFrame, graph: DataFrame, intra_cluster_edges: DataFrame
) -> DataFrame:
    """Return one row per edge, although the graph lists each edge under both endpoints."""
    edges_expr = (
        "inline(slice(arrays_zip(neighbours, cosines), 1, n_links)) AS (b, cosine)"
    )
    edges = (
        graph.selectExpr("node AS a", edges_expr)
        .filter("a < b")
        .union(intra_cluster_edges)
    )
    representative_ids = nodes.select("node", "representative_id")
    edges_with_ids = lookup_join(edges, representative_ids.toDF("a", "vec_id"), ["a"])
    return lookup_join(
        edges_with_ids, representative_ids.toDF("b", "other_id"), ["b"]
    ).select("vec_id", "other_id", "cosine")


def _assign_components(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links``, including exact duplicates, for each ``key``.

    A node's closed neighbourhood is itself plus its linked nodes. Members of a clique share the
    same one, so deduplicating neighbourhoods before exploding them avoids a row for every pair.
    """
    neighbourhood_expr = (
        "array_sort(array_append(slice(neighbours, 1, n_links), node)) AS circle"
    )
    linked_nodes = (
        graph.filter("n_links > 0")
        .selectExpr("node", neighbourhood_expr)
        .join(nodes, "node")
    )
    neighbourhoods = linked_nodes.groupBy("circle").agg(
        F.sum("n_copies").alias("n_rows")
    )
    star_edges = materialize(
        neighbourhoods.selectExpr("circle[0] AS a", "explode(circle) AS b", "n_rows")
    )
    counts = star_edges.groupBy(F.col("b").alias("node")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    edges = star_edges.select("a", "b").union(nodes.select("cluster", "node"))
    components = connected_components(edges)
    joined = nodes.join(counts, "node", "left").join(components, "node", "left")
    labelled = materialize(
        joined.selectExpr(
            "key",
            "representative_id",
            "nvl(component, node) AS component",
            "nvl(n_rows, n_copies) + n_inner_rows - 1 AS n_links",
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("representative_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, ["component"]).drop("component")
