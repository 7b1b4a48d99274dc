"""Line-level deduplication of boilerplate, such as banners and licence notices, across documents.

Documents are processed in batches. Each batch's line hashes are anti-joined against the sorted runs
of all earlier batches. The document that introduces a hash keeps that line, and occurrences in
other documents are duplicates. Only duplicates are counted and joined back to their documents.

Texts are split on line feeds. Lines are compared by 128-bit hash after trimming ASCII whitespace
and lowercasing A to Z. All processing runs in the JVM.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.rows import hash128
from quayside.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from quayside.operators.execution import materialize, with_expensive_column
from quayside.operators.joins import lookup_join
from quayside.session import create_scratch_folder

_OUTPUT_COLUMNS = ("n_lines", "dropped_lines", "kept")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40, n_batches: int = 5
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, zero-based ``dropped_lines`` and the ``kept`` text.

    A line of at least ``min_length`` characters that appears in at least ``min_documents``
    documents is removed from all but the one with the highest ``doc_id``, which keeps every
    occurrence. The corpus is processed in ``n_batches`` batches in descending id order; the batch
    count does not affect the result.

    All rows are preserved. Rows sharing a ``doc_id``, including duplicates, count as one document.
    Rows with a null id also count as one document, with the lowest id. A null or empty text counts
    as one empty line and yields an empty ``kept``. Texts of any length are processed in full, in
    linear time. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    spark = docs.sparkSession
    scratch_folder = create_scratch_folder(spark)
    batched_lines = _hash_lines(docs, min_length).withColumn(
        "batch", _assign_batch_number(docs, n_batches)
    )
    batched_lines.write.partitionBy("batch").parquet(f"{scratch_folder}/lines")
    lines = spark.read.schema(batched_lines.schema).parquet(f"{scratch_folder}/lines")
    seen_hashes = SortedRuns(spark, f"{scratch_folder}/runs")
    batch_duplicates = [
        _register_batch_and_find_duplicates(
            lines.filter(lines.batch == n), seen_hashes, n
        )
        for n in range(n_batches)
    ]
    duplicates = materialize(reduce(DataFrame.union, batch_duplicates))
    duplicate_doc_counts = (
        duplicates.select(*HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*HASH_COLUMNS)
        .count()
    )
    common_hashes = duplicate_doc_counts.filter(
        F.col("count") + 1 >= min_documents
    ).select(*HASH_COLUMNS)
    return _remove_lines(
        docs, lookup_join(duplicates, common_hashes, HASH_COLUMNS, "left_semi")
    )


def drop_seen_lines(
    docs: DataFrame, seen_hashes: SortedRuns, batch_number: int, min_length: int = 40
) -> DataFrame:
    """Deduplicate incrementally by dropping a batch's lines that are already in ``seen_hashes``.

    Each new line is added to ``seen_hashes`` and kept only in the batch's highest ``doc_id`` that
    contains it. An id must not appear in more than one batch. Reprocessing a batch is idempotent.
    Output columns and edge-case handling match ``drop_common_lines``.
    """
    return _remove_lines(
        docs,
        _register_batch_and_find_duplicates(
            materialize(_hash_lines(docs, min_length)), seen_hashes, batch_number
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = texts.select(
        "*", F.posexplode(_split_lines("text")).alias("number", "line")
    )
    trimmed_lines = with_expensive_column(
        lines, "key", F.btrim("line", F.lit(string.whitespace))
    )
    eligible_lines = trimmed_lines.filter(F.length("key") >= min_length)
    # For ASCII-only lines, lower() is equivalent to translate() and many times faster.
    lowercase_key = F.when(
        F.length("key") == F.octet_length("key"), F.lower("key")
    ).otherwise(F.translate("key", string.ascii_uppercase, string.ascii_lowercase))
    hashed_lines = with_expensive_column(
        eligible_lines, "key", lowercase_key
    ).withColumn("hash", hash128("key"))
    return hashed_lines.select("hash.*", "doc_id", "text_hash", "number")


def _assign_batch_number(docs: DataFrame, n_batches: int) -> Column:
    """Range-partition ``doc_id`` into roughly equal batches, with the highest ids in batch 0."""
    quantiles = [i / n_batches for i in range(n_batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    above_bound_flags = [
        F.when(F.col("doc_id") > bound, 1).otherwise(0) for bound in bounds[1:]
    ]
    return F.lit(n_batches - 1) - sum(above_bound_flags)


def _register_batch_and_find_duplicates(
    lines: DataFrame, seen_hashes: SortedRuns, batch_number: int
) -> DataFrame:
    """Add a batch to the sorted runs and return its lines that another document introduced."""
    new_hashes = seen_hashes.add(lines, batch_number).selectExpr(
        *HASH_COLUMNS, "struct(keeper AS id) AS holder"
    )
    keyed_lines = lines.selectExpr("*", "struct(bigint(doc_id) AS id) AS holder")
    return keyed_lines.join(new_hashes, [*HASH_COLUMNS, "holder"], "left_anti").drop(
        "holder"
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    dropped_by_text = lines_to_drop.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    ).agg(F.sort_array(F.collect_set("number")).alias("dropped"))
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    keyed_docs = docs.drop(*_OUTPUT_COLUMNS).select(
        join_key, F.struct("*").alias("row")
    )
    docs_with_lines = with_expensive_column(
        lookup_join(keyed_docs, dropped_by_text, ["key"]),
        "lines",
        _split_lines("row.text"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return docs_with_lines.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array()).alias("dropped_lines"),
        F.coalesce(deduplicated_text, "row.text", F.lit("")).alias("kept"),
    ).select("row.*", *_OUTPUT_COLUMNS)


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")
