"""Connected components for graphs of any size and diameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.execution import materialize
from quayside.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (columns ``a`` and ``b``) with its ``component`` label.

    Two nodes share a label if and only if a path connects them, and the label is one of the
    component's nodes. Nodes that only have self-loops are omitted.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the smallest hash among itself and its neighbors. This removes a
    constant fraction of the nodes, so even a long path needs only O(log n) progressively cheaper
    iterations. Only aggregations and lookup joins are used, so no task holds all the neighbors of a
    high-degree node. The first iteration ranks by node ID instead of by hash, which resolves a star
    centered on its smallest node in one step.
    """
    edges = materialize(_symmetrize_edges(edges))
    mappings = []
    while not (mappings and edges.isEmpty()):
        mappings.append(materialize(_assign_components(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        joined = lookup_join(mapping, parent_labels, ["component"])
        labels = joined.selectExpr("node", "nvl(merged, component) AS component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    return edges.filter("a <> b").selectExpr(both_directions).distinct()


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    representative = F.min(F.least(build_sort_key("a"), build_sort_key("b")))[
        "node"
    ].alias("component")
    return edges.groupBy(F.col("a").alias("node")).agg(representative)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        renamed = edges.withColumnRenamed(endpoint, "node")
        edges = lookup_join(renamed, mapping, ["node"], "inner")
        edges = edges.drop("node").withColumnRenamed("component", endpoint)
    return edges.filter("a <> b").distinct()
