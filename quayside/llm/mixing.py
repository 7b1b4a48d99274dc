"""Sample a corpus to target mixture weights by allocating a token budget over a source hierarchy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.execution import materialize
from quayside.operators.joins import broadcast_if_small

# Radix-select each cutoff by its leading 8 bits, then 20, then all 64, to avoid sorting a leaf.
_SEARCH_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column naming its nodes, and their weights among siblings.

    Weights are keyed by node name (under any parent) or by full path from the top level, which
    takes precedence. Unlisted and null nodes use ``default``. A weight of 0 excludes the subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        weight = F.lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            is_full_path = isinstance(key, tuple)
            matches = (
                path == F.lit(list(key))
                if is_full_path
                else F.element_at(path, -1) == key
            )
            weight = F.when(matches, float(self.weights[key])).otherwise(weight)
        return weight


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``, used as the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``total_tokens`` tokens, defaulting to ``corpus_share`` of the corpus.

    ``allocate_leaf_quotas`` assigns each leaf a quota. The leaf is then sampled in epochs, each with
    its own seeded order, until the quota is reached; the document that reaches it is included in
    full. The result has one row each time a document is sampled, with a zero-based ``epoch``. Texts
    are not shuffled across partitions unless there are too many leaves to broadcast.

    Null is a valid node name. A null or empty text has no tokens and is included if it falls before
    the cutoff; a leaf with no tokens contributes no rows. Rows in a leaf with the same ``doc_id``
    and ``text`` all count towards the quota and are included or excluded together. Empty input gives
    empty output. An existing ``epoch`` column is replaced, and all other columns are preserved.
    """
    path = F.array(*(F.col(level.column).cast("string") for level in levels)).alias(
        "path"
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")
    n_tokens = F.greatest(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "long"
    )
    doc_token_counts = materialize(
        docs.select(path, doc_hash, n_tokens.alias("n_tokens"))
    )
    leaf_token_counts = materialize(
        doc_token_counts.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    )
    if total_tokens is None:
        total_tokens = round(
            corpus_share * (leaf_token_counts.agg(F.sum("supply")).first()[0] or 0)
        )
    quotas = allocate_leaf_quotas(
        leaf_token_counts, levels, total_tokens, max_epochs
    ).filter("quota > 0")
    cutoffs = _find_sampling_cutoffs(doc_token_counts, quotas)

    docs_with_cutoffs = (
        docs.drop("epoch")
        .select(F.struct("*").alias("row"), path, doc_hash)
        .join(cutoffs, "path")
    )
    candidates = docs_with_cutoffs.withColumn(
        "epoch", F.expr("explode(sequence(0, last_epoch))")
    )
    is_sampled = (F.col("epoch") < F.col("last_epoch")) | (
        _sampling_key() <= F.col("stop")
    )
    return candidates.filter(is_sampled).select("row.*", "epoch")


def allocate_leaf_quotas(
    leaf_token_counts: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float,
) -> DataFrame:
    """Add a token ``quota`` to each leaf, given its ``path`` and available tokens (``supply``).

    A leaf's capacity is ``max_epochs`` times its supply, and a node's is the sum over its leaves.
    Each node's quota is split among its children by weight. Quota exceeding a child's capacity is
    redistributed to its siblings by weight, and to the parent's siblings only once all the children
    are at capacity.
    """
    prefixes = [F.slice("path", 1, depth) for depth in range(len(levels) + 1)]
    weights = F.array(
        *(level.weight(prefix) for level, prefix in zip(levels, prefixes[1:]))
    )
    capacity = F.when(F.array_min(weights) > 0, F.col("supply") * float(max_epochs))
    eligible_leaves = leaf_token_counts.withColumn("capacity", capacity).filter(
        "capacity > 0"
    )
    quotas = eligible_leaves.select(
        prefixes[0].alias("path"), F.lit(float(total_tokens)).alias("quota")
    )
    quotas = quotas.distinct()
    for level, parent, prefix in zip(levels, prefixes, prefixes[1:]):
        nodes = eligible_leaves.groupBy(prefix.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": parent, "weight": level.weight(F.col("path"))}
        )
        quotas = _allocate_sibling_quotas(
            nodes.join(quotas.toDF("parent", "available"), "parent")
        )
    rounded_quota = F.expr("CAST(round(nvl(quota, 0)) AS BIGINT)")
    return leaf_token_counts.join(quotas, "path", "left").withColumn(
        "quota", rounded_quota
    )


def _allocate_sibling_quotas(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings share one rate per unit of weight, capped at capacity.

    Siblings saturate in order of capacity-to-weight ratio. Assuming any number of them are
    saturated gives a lower bound on the true rate, which is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    saturated_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    candidate_rates = children.withColumn(
        "rate", (F.col("available") - saturated_capacity) / remaining_weight
    )
    quota = F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window))
    return candidate_rates.select("path", quota.alias("quota"))


def _sampling_key() -> Column:
    """Return a document's pseudorandom sort key for its leaf's last epoch."""
    return F.xxhash64("ticket", "last_epoch")


def _find_sampling_cutoffs(doc_token_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each leaf's ``last_epoch`` and ``stop``, the sampling key of its last sampled document."""
    cutoffs = quotas.selectExpr(
        "path",
        "CAST((quota - 1) DIV supply AS INT) AS last_epoch",
        "(quota - 1) % supply + 1 AS missing",
    )
    in_cutoff_bin = F.lit(True)
    for shift in _SEARCH_SHIFTS:
        key_prefix = F.shiftright(_sampling_key(), shift)
        candidates = doc_token_counts.join(
            broadcast_if_small(materialize(cutoffs)), "path"
        ).filter(in_cutoff_bin)
        bins = candidates.groupBy(
            "path", "last_epoch", "missing", key_prefix.alias("stop")
        ).agg(F.sum("n_tokens").alias("n_tokens"))
        cumulative_tokens = F.sum("n_tokens").over(
            Window.partitionBy("path").orderBy("stop")
        )
        bins = bins.withColumn(
            "missing", F.col("missing") - cumulative_tokens + F.col("n_tokens")
        )
        cutoffs = bins.filter("missing BETWEEN 1 AND n_tokens").drop("n_tokens")
        in_cutoff_bin = key_prefix == F.col("stop")
    return broadcast_if_small(materialize(cutoffs))
