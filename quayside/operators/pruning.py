"""Range predicates built from a batch's keys, for data skipping on sorted tables."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

MAX_RANGES = 64
_CELL_BITS = 12


def compute_key_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[tuple]:
    """Return at most ``max_ranges`` inclusive ranges covering all non-null values of ``key``.

    Integer keys are split at their widest gaps, so a block of new ids and a few old outliers get
    separate ranges. Large key sets are first grouped into equal-width buckets, so at most 4,097
    rows are collected. Other key types get one range per value if there are few, and a single
    range otherwise.
    """
    values = df.select(F.col(key).alias("value")).dropna()
    count, min_value, max_value = values.selectExpr(
        "count(*)", "min(value)", "max(value)"
    ).first()
    if not count:
        return []
    if not isinstance(values.schema[0].dataType, IntegralType):
        if count > max_ranges:
            return [(min_value, max_value)]
        return sorted({(value, value) for (value,) in values.collect()})
    shift = (
        max((max_value - min_value).bit_length() - _CELL_BITS, 0)
        if count >> _CELL_BITS
        else 0
    )
    grouped = values.groupBy(F.shiftright(F.col("value").cast("long"), shift))
    buckets = sorted(
        row[1:] for row in grouped.agg(F.min("value"), F.max("value")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(buckets)]
    return [
        (buckets[start][0], buckets[stop - 1][1]) for start, stop in pairwise(splits)
    ]


def in_ranges(key: str, ranges: list[tuple]) -> Column:
    """Return whether ``key`` is in any range, as a predicate Parquet can use to skip pages."""
    if len(ranges) < 2:
        return F.col(key).between(*ranges[0]) if ranges else F.lit(False)
    middle = len(ranges) // 2
    return in_ranges(key, ranges[:middle]) | in_ranges(key, ranges[middle:])
