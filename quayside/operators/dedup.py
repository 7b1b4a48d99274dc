"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join


def top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so a hot key shuffles
    only ``n`` rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return top(df, keys, [F.desc(name) for name in order_by], 1).drop("place")


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` values for each key. Nulls sort lowest."""
    return top(df, keys, [F.asc(name) for name in order_by], 1).drop("place")


def filter_newer(
    df: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``target``, or has lower ``order_by`` values there.

    Adds a ``replaced`` column holding the existing row, if any. Key matching is null-safe.
    """
    join_key = F.struct(*keys).alias("whole_key")
    existing = target.select(join_key, F.struct("*").alias("replaced"))
    is_newer = F.struct(*order_by) > F.struct(
        *[f"replaced.{name}" for name in order_by]
    )
    joined = lookup_join(df.select("*", join_key), existing, ["whole_key"]).drop(
        "whole_key"
    )
    return joined.filter(F.isnull("replaced") | is_newer)
