"""Row fingerprinting and sampling helpers for a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash. Unlike with 64 bits, collisions are negligible at any corpus size."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("upper", "lower"))
    )


def fingerprint_rows(df: DataFrame) -> Column:
    """Return a null-aware 128-bit hash of each row, supporting columns of any type."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
    return hash128(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string. A null ID gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Take a seeded sample of up to ``max_rows`` rows from ``labels`` and join in their texts.

    ``labels`` must be unique by ``doc_id``. The result has its columns plus ``text``. The sample is
    broadcast to avoid shuffling the texts.
    """
    shuffled = labels.filter("doc_id IS NOT NULL").orderBy(
        F.xxhash64("doc_id", F.lit(seed))
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(shuffled.limit(max_rows)), "doc_id"
    )
