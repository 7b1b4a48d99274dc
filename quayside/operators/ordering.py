"""Ordered window operations on groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.execution import materialize, get_shuffle_partitions
from quayside.operators.joins import lookup_join


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number per (non-null) key, ordered by ``order_by``.

    Rows are range-partitioned into roughly equal partitions, so a hot key spans many of them. A
    row's number is its position within its partition plus its key's count in earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    counts = partitioned.groupBy(*keys, "slice").agg(
        F.expr("count(*) AS n_rows"), F.expr("max(position) AS last_position")
    )
    running_count = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = counts.select(
        *keys, "slice", (running_count - F.col("last_position")).alias("offset")
    )
    joined = lookup_join(partitioned, offsets, [*keys, "slice"])
    numbered = joined.withColumn(output_col, F.expr("position + offset"))
    return numbered.select(*df.columns, output_col)


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = 10_000,
) -> DataFrame:
    """Add window columns that look back at most ``lookback_rows`` rows.

    ``df`` is the output of ``with_row_number``, and ``build_columns`` builds the columns from the
    window spec. Each key is split into blocks, and each block also gets a copy of the rows that
    immediately precede it.
    """
    primary_block = F.expr(f"{row_number_col} DIV {block_rows:d}")
    blocks = F.sequence(
        primary_block,
        F.expr(f"({row_number_col} + {lookback_rows:d}) DIV {block_rows:d}"),
    )
    return (
        df.withColumn("block", F.explode(blocks))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*keys, "block").orderBy(row_number_col)
                )
            )
        )
        .filter(F.col("block") == primary_block)
        .drop("block")
    )


def with_nearest(
    events: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    identity: str,
    seeking: Column,
    sought: Column,
    within: timedelta,
    forward: bool = False,
    slot: timedelta | None = timedelta(seconds=10),
) -> DataFrame:
    """Return each ``seeking`` row with its nearest ``sought`` row (an as-of self-join).

    A match has the same non-null keys and occurs at the same time or at most ``within`` earlier, or
    later if ``forward``. Ties go to the greatest ``identity``. The match is reported in the new
    columns ``nearest_id`` and ``gap_micros``, which are null for unmatched rows.

    Events are bucketed into time slots, so even a burst on one key is spread over many tasks. A
    table with one row per slot carries the last candidate forward to later slots within the
    tolerance, so row pairs are never generated. If no key is skewed, pass ``slot=None`` to skip
    that table: each key is processed whole, and rows already partitioned by key are not shuffled.
    """
    tolerance = within // timedelta(microseconds=1)
    is_matchable = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in [*keys, time]))
    sort_time = -F.unix_micros(time) if forward else F.unix_micros(time)
    tagged = events.filter(seeking | (sought & is_matchable)).withColumns(
        {
            "clock": sort_time,
            "offer": F.when(
                sought & is_matchable, F.struct(sort_time.alias("clock"), identity)
            ),
            "is_seeking": seeking,
        }
    )
    partition_cols = list(keys)
    if slot is not None:
        slot_width = slot // timedelta(microseconds=1)
        # Salt unmatchable rows so that nulls do not create a skewed partition.
        slot_id = F.when(is_matchable, F.floor(sort_time / slot_width)).otherwise(
            F.xxhash64(identity)
        )
        tagged = tagged.withColumn("slot", slot_id)
        partition_cols = [*keys, "slot"]
        carried = _carry_forward(
            tagged.filter(is_matchable), keys, slot_width, tolerance
        )
        tagged = tagged.unionByName(carried, allowMissingColumns=True)
    running_window = Window.partitionBy(*partition_cols).orderBy("clock")
    gap = F.col("clock") - F.col("nearest.clock")
    return (
        tagged.withColumn("nearest", F.max("offer").over(running_window))
        .filter("is_seeking")
        .select(
            *events.columns,
            F.when(gap <= tolerance, F.col("nearest")[identity]).alias("nearest_id"),
            F.when(gap <= tolerance, gap).alias("gap_micros"),
        )
    )


def _carry_forward(
    df: DataFrame, keys: Sequence[str], slot_width: int, tolerance: int
) -> DataFrame:
    """For each slot with a seeking row, return the last earlier candidate within ``tolerance``."""
    prior_slots = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, "slot")
        .agg(F.max("offer").alias("offer"), F.max("is_seeking").alias("has_seeker"))
        .withColumn("offer", F.max("offer").over(prior_slots))
        .filter(f"has_seeker AND slot * {slot_width} - offer.clock <= {tolerance}")
        .select(*keys, "slot", "offer", "offer.clock")
    )
