"""Sharding that preserves the corpus mixture through proportional stratified interleaving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.rows import fingerprint_rows
from quayside.operators.execution import (
    materialize,
    get_shuffle_partitions,
    repartition_by_keys,
)
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.ordering import with_row_number


def interleave(
    docs: DataFrame,
    n_shards: int,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
    *,
    lot_size: int = 10_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Rows are ranked in seeded random order within each stratum, sorted globally by rank as a fraction
    of stratum size, and split into shards whose sizes differ by at most one. Every shard, and every
    contiguous range within one, therefore preserves the overall stratum proportions.
    Only narrow key rows are ranked and sorted, in balanced partitions; full rows are shuffled once.
    Duplicate rows are collapsed for the shuffle and expanded again in salt buckets of at most
    ``lot_size`` copies, which are distributed across tasks.

    Null is treated as its own stratum, and the text is not considered. Every row gets a unique
    position, even with a null or duplicate ``doc_id``; duplicate rows are positioned independently.
    With fewer rows than shards, or no rows, some shards are empty. A text of any length stays intact
    and counts as one row. Existing ``shard`` and ``slot`` columns are replaced; all others are kept.
    """
    if min(n_shards, lot_size) < 1:
        raise ValueError("n_shards and lot_size must be at least 1")
    docs = docs.drop("shard", "slot")
    keyed = docs.select(
        fingerprint_rows(docs).alias("key"),
        F.struct(*strata).alias("stratum"),
        "doc_id",
        F.struct("*").alias("row"),
    )
    shuffle_keys = materialize(_build_shuffle_keys(keyed, seed, lot_size))
    rows = keyed.select("key", "row")
    assignments = _places(shuffle_keys, n_shards, seed)
    sharded = rows.dropDuplicates(["key"]).join(assignments.filter("lot = 0"), "key")
    salted_keys = shuffle_keys.filter("lot > 0").select("key", "lot")
    if not salted_keys.isEmpty():
        sharded = sharded.unionByName(
            _join_salted_rows(rows, salted_keys.distinct(), assignments)
        )
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``interleave`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    partitioned = sharded.repartitionByRange(
        get_shuffle_partitions(sharded.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _build_shuffle_keys(keyed: DataFrame, seed: int, lot_size: int) -> DataFrame:
    """Return each row's key, salt bucket (``lot``), stratum and random sort key (``draw``)."""
    copy_counts = keyed.groupBy("key", "stratum", "doc_id").agg(
        F.count("*").alias("n_copies")
    )
    salts = F.expr(f"explode(sequence(0, (n_copies - 1) DIV {lot_size:d}))")
    offset = F.col("lot") * lot_size
    copy_numbers = F.explode(
        F.sequence(offset + 1, F.least("n_copies", offset + lot_size))
    )
    numbered = repartition_by_keys(
        copy_counts.withColumn("lot", salts), "key", "lot"
    ).withColumn("copy", copy_numbers)
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "copy").alias("draw")
    return numbered.select("key", "lot", "stratum", sort_key)


def _places(shuffle_keys: DataFrame, n_shards: int, seed: int) -> DataFrame:
    total = max(shuffle_keys.count(), 1)
    ranked = with_row_number(shuffle_keys, ["stratum"], ["draw", "key"], "rank")
    with_counts = lookup_join(
        ranked, shuffle_keys.groupBy("stratum").count(), ["stratum"]
    )
    # Offset each stratum differently, or all single-row strata would land in the middle shard.
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / (1 << 20)
    fraction = ((F.col("rank") - offset) / F.col("count")).alias("fraction")
    interleaved = with_row_number(
        with_counts.select("key", "lot", fraction), [], ["fraction", "key"], "number"
    )
    shard = F.expr(f"(number - 1) * {n_shards} DIV {total}")
    slot = F.expr(f"number - 1 - (shard * {total} + {n_shards - 1}) DIV {n_shards}")
    assignments = interleaved.withColumn("shard", shard).withColumn("slot", slot)
    return assignments.select("key", "lot", F.col("shard").cast("int"), "slot")


def _join_salted_rows(
    rows: DataFrame, salted_keys: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Replicate heavily duplicated rows once per salt bucket and join their shard assignments."""
    hot_rows = rows.join(
        broadcast_if_small(salted_keys.select("key").distinct()), "key", "left_semi"
    )
    salted_rows = lookup_join(
        salted_keys, hot_rows.dropDuplicates(["key"]), ["key"], "inner"
    )
    salted_assignments = repartition_by_keys(
        assignments.filter("lot > 0"), *salted_keys.columns
    )
    return repartition_by_keys(salted_rows, *salted_keys.columns).join(
        salted_assignments, salted_keys.columns
    )
