"""Read a folder tree as a DataFrame of files."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.operators.arrow import pickle_module_by_value
from quayside.operators.execution import (
    materialize_with_totals,
    get_shuffle_partitions,
    repartition_by_keys,
)
from quayside.sources.tree import ENTRY_SCHEMA, FolderTreeDataSource, Tree

pickle_module_by_value(__name__)

# After listing this many entries under one folder, a task defers the rest to other tasks.
MAX_LISTING_ENTRIES = 20_000

_FILE_SCHEMA = ENTRY_SCHEMA.append(pa.field("content", pa.binary()))


def list_tree(spark: SparkSession, root: str, **options: str | int | None) -> DataFrame:
    """Lazily list ``root`` using the ``folder_tree`` data source.

    Spark 4.1 caches one plan per loaded Python data source and overwrites it on each filter
    pushdown. A query that uses the listing twice with different filters must call this twice.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FolderTreeDataSource)
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    reader = spark.read.format(FolderTreeDataSource.name()).option(
        "tasks", get_shuffle_partitions(spark)
    )
    entries = reader.options(**reader_options).load(
        root if "://" in root else str(Path(root).absolute())
    )
    # Always apply a filter so that no query inherits the previous query's pushed-down filters.
    return entries.where("corpus IS NOT NULL")


def read_corpora(
    spark: SparkSession,
    root: str,
    read_condition: Column | None = None,
    ignore_pattern: str | None = None,
    corpora: Sequence[str] = (),
    budget: int = MAX_LISTING_ENTRIES,
) -> DataFrame:
    """Read each top-level folder of ``root`` as a corpus, as ``corpus_files`` plus ``n_bytes``.

    If ``corpora`` is given, only those are traversed. A folder whose path, with a trailing slash,
    contains a match for ``ignore_pattern`` is skipped and represented by a single row. Only files
    whose listed ``path`` and ``n_bytes`` satisfy ``read_condition`` are opened; skipped and
    unreadable files have null content. Large corpora are both listed and read in parallel.
    """
    tree = Tree.at(root, ignore_pattern, budget)
    entries = list_tree(spark, root, ignored=ignore_pattern, budget=budget)
    if corpora:
        entries = entries.where(F.col("corpus").isin(*corpora))
    should_read = (F.col("kind") == "file") & (
        F.lit(True) if read_condition is None else read_condition
    )
    files = repartition_by_keys(
        _expand_unlisted_folders(tree, entries), "corpus", "path"
    ).withColumn("wanted", should_read)
    return files.mapInArrow(
        partial(_read_files, tree), from_arrow_schema(_FILE_SCHEMA)
    ).select(
        F.xxhash64(F.concat_ws("/", "corpus", "path")).alias("file_id"),
        "corpus",
        "path",
        "modified_at",
        "content",
        "n_bytes",
    )


def _expand_unlisted_folders(tree: Tree, entries: DataFrame) -> DataFrame:
    is_unlisted = F.col("kind") == "unlisted"
    listings = []
    while True:
        entries, remaining = materialize_with_totals(
            entries, F.count_if(is_unlisted).alias("folders")
        )
        listings.append(entries.where(~is_unlisted))
        if not remaining["folders"]:
            return reduce(DataFrame.union, listings)
        folders = repartition_by_keys(entries.where(is_unlisted), "corpus", "path")
        entries = folders.mapInArrow(
            partial(_list_folders, tree), from_arrow_schema(ENTRY_SCHEMA)
        )


def _list_folders(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from tree.walk(
            zip(batch["corpus"].to_pylist(), batch["path"].to_pylist())
        )


def _read_files(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            content = (
                tree.content(file["corpus"], file["path"]) if file["wanted"] else None
            )
            yield pa.RecordBatch.from_pylist(
                [{**file, "content": content}], _FILE_SCHEMA
            )
