"""Joins that are robust to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.execution import repartition_by_keys

# A narrow table with up to this many rows fits in memory on every executor.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a dimension of any size.

    No broadcast is forced: AQE broadcasts the dimension if it is small at runtime, and otherwise
    splits the skewed partitions of ``facts`` across tasks. Skew join optimization requires a
    shuffle on both sides, but a dimension just grouped by the join key would not be reshuffled.
    Passing the key through a generator hides that partitioning from the planner.
    """
    value_cols = [name for name in dimension.columns if name not in keys]
    rekeyed = dimension.select(
        F.explode(F.array(F.struct(*keys))).alias("lookup_key"), *value_cols
    )
    return facts.join(rekeyed.select("lookup_key.*", *value_cols), list(keys), how)


def nullable_lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, identity: str
) -> DataFrame:
    """Run a left ``lookup_join``, salting null keys with a hash of ``identity`` to avoid skew."""
    salted_facts = facts.withColumn("scatter", F.nvl2(key, F.lit(0), F.hash(identity)))
    salted_dimension = dimension.withColumn("scatter", F.lit(0))
    return lookup_join(salted_facts, salted_dimension, [key, "scatter"]).drop("scatter")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], partners_per_task: int = 64
) -> DataFrame:
    """Run a salted inner join for keys that may be frequent on both sides.

    AQE detects skew by size in bytes and would miss such keys. Each key's ``right`` rows are hashed
    into salt buckets of about ``partners_per_task`` rows, and its ``left`` rows are replicated to
    every bucket.
    """
    n_buckets = F.ceil(F.count("*") / partners_per_task).alias("n_groups")
    buckets_per_key = right.groupBy(*keys).agg(n_buckets)
    salted_right = lookup_join(right, buckets_per_key, keys, "inner").withColumn(
        "salt", F.pmod(F.xxhash64(*right.columns), "n_groups")
    )
    replicated_left = lookup_join(left, buckets_per_key, keys, "inner").withColumn(
        "salt", F.expr("explode(sequence(0, n_groups - 1))")
    )
    joined = repartition_by_keys(replicated_left, *keys, "salt").join(
        repartition_by_keys(salted_right, *keys, "salt"), [*keys, "salt"]
    )
    return joined.drop("salt", "n_groups")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_distinct_keys(
    df: DataFrame, keys: Sequence[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return a batch's distinct keys, with a broadcast hint if the batch is small.

    A batch is small if it has at most ``max_broadcast_rows`` rows. Without the hint, AQE would only
    detect this after shuffling the table on the other side of the join.
    """
    distinct_keys = df.select(*keys).distinct()
    return (
        F.broadcast(distinct_keys)
        if df.count() <= max_broadcast_rows
        else distinct_keys
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in ``other``. Key matching is null-safe."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not appear in ``other``. Key matching is null-safe."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys).alias("whole_key")
    joined = lookup_join(
        df.select("*", join_key), other.select(join_key).distinct(), ["whole_key"], how
    )
    return joined.drop("whole_key")
