"""An append-only table, deduplicated by key."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.execution import materialize
from quayside.operators.joins import get_distinct_keys
from quayside.operators.pruning import compute_key_ranges, in_ranges
from quayside.sinks.files import (
    SMALL_PAGE_OPTIONS,
    empty_dataframe,
    partition_folder,
    collect_partition_values,
    create_writer,
)
from quayside.sources.csv import CSV_OPTIONS


class AppendLog:
    """A history, outbox or event log that is created on first use and never rewritten.

    Appends are idempotent: existing keys are skipped, so a retry creates no duplicates, even after
    a partial write. ``partition`` names a date column that must be determined by the key; an append
    then reads only the partitions it writes to. Files are sorted by key, so only pages whose range
    contains an incoming key are read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.partition = partition
        self.file_format = file_format
        self.options = CSV_OPTIONS if file_format == "csv" else SMALL_PAGE_OPTIONS

    def read(self) -> DataFrame:
        """Read the current contents of the log."""
        return self._load([self.path] if storage.exists(self.spark, self.path) else [])

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions present in ``rows``, without listing files in the others."""
        if self.partition is None:
            return self.read()
        folders = set(storage.list_child_names(self.spark, self.path))
        if folders:
            values = collect_partition_values(rows, self.partition)
            folders &= {partition_folder(self.partition, value) for value in values}
        return self._load([f"{self.path}/{folder}" for folder in sorted(folders)])

    def append(self, rows: DataFrame) -> None:
        """Append the rows whose keys are not yet in the log. ``rows`` must be unique by key."""
        if storage.exists(self.spark, self.path):
            rows = self.unseen(materialize(rows))
        self.append_unseen(rows)

    def append_unseen(self, rows: DataFrame) -> None:
        """Append rows returned by ``unseen`` since the last write, skipping the duplicate check."""
        writer = create_writer(
            rows.select(*self.schema.names), self.partition, self.keys
        )
        # Use a unique staging folder so this write cannot commit files left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(self.path, self.file_format, "append", **self.options)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the log. ``rows`` is evaluated multiple times.

        The log is first filtered to the incoming keys, so a small batch does not shuffle it.
        """
        if not storage.exists(self.spark, self.path):
            return rows
        pruned_log = self.read_around(rows).filter(
            in_ranges(self.keys[0], compute_key_ranges(rows, self.keys[0]))
        )
        existing = pruned_log.join(
            get_distinct_keys(rows, self.keys), self.keys, "left_semi"
        )
        return rows.join(existing, self.keys, "left_anti")

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self.options
        )
