"""An append-only set of hashes, stored as LSM-style levels of sorted Parquet runs.

All runs use the same bucketing and are sorted by hash, so Spark can merge-join a batch against them
bucket by bucket without shuffling or sorting the runs.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.execution import get_shuffle_partitions

HASH_COLUMNS = ["upper", "lower"]

_SCHEMA = "upper BIGINT, lower BIGINT, keeper BIGINT"
_RUN_DIR_RE = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+")
# Without this setting, Spark ignores the sort order of bucket files.
_OUTPUT_ORDERING_CONFIG_KEY = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class SortedRun(NamedTuple):
    """A committed directory of the hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    n_buckets: int
    path: str


class SortedRuns:
    """A store of distinct hashes, each with the ID of the document that introduced it (``keeper``).

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at
    the next. Both the runs read per batch and the rewrites per hash therefore grow logarithmically.

    All state is stored in the directory, so another session can resume from it. A run becomes
    visible once Spark commits the write. Runs superseded by compaction are no longer read, and their
    cleanup is left to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("Compaction takes at least two runs.")
        self.spark = spark
        self.folder = folder
        self.fanout = fanout
        if spark.conf.get(_OUTPUT_ORDERING_CONFIG_KEY, None) is None:
            spark.conf.set(_OUTPUT_ORDERING_CONFIG_KEY, "true")

    def runs(self) -> list[SortedRun]:
        """List the committed runs that have not been superseded, oldest first."""
        committed_runs = [
            SortedRun(*map(int, match.groups()), f"{self.folder}/{name}")
            for name in storage.list_child_names(self.spark, self.folder)
            if (match := _RUN_DIR_RE.fullmatch(name))
            and storage.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, hashes: DataFrame, batch_id: int) -> DataFrame:
        """Store the unseen ``hashes``, each with its maximum ``doc_id`` as ``keeper``.

        Batch IDs must be increasing. Returns the run containing this batch's new hashes. Replaying
        a batch is idempotent: it returns the existing run without writing.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            for run in runs:
                if run.first <= batch_id <= run.last:
                    return self.read(run)
            raise ValueError(f"Batch {batch_id} comes after batch {runs[-1].last}.")
        runs = self._compact(runs)
        n_buckets = runs[0].n_buckets if runs else get_shuffle_partitions(self.spark)
        return self.read(
            self._write(self.unseen(hashes), batch_id, batch_id, 0, n_buckets)
        )

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the distinct hashes not yet stored, with their maximum ``doc_id`` as ``keeper``."""
        new_hashes = hashes.groupBy(*HASH_COLUMNS).agg(
            F.max("doc_id").cast("long").alias("keeper")
        )
        for run in self.runs():
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return new_hashes

    def read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived table, since Spark only gets bucketing from the catalog."""
        table_name = f"run_{uuid.uuid4().hex}"
        columns = ", ".join(HASH_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {run.n_buckets} BUCKETS"
            f" LOCATION {storage.sql_path_literal(self.spark, run.path)}"
        )
        df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return df

    def _compact(self, runs: list[SortedRun]) -> list[SortedRun]:
        while (
            len(candidates := runs[-self.fanout :]) == self.fanout
            and candidates[0].level == candidates[-1].level
        ):
            merged = reduce(DataFrame.union, map(self.read, candidates))
            first_batch, _, level, n_buckets, _ = candidates[0]
            compacted = self._write(
                merged, first_batch, candidates[-1].last, level + 1, n_buckets
            )
            runs = [*runs[: -self.fanout], compacted]
        return runs

    def _write(
        self,
        df: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        n_buckets: int,
    ) -> SortedRun:
        table_name = f"run_{uuid.uuid4().hex}"
        path = f"{self.folder}/batches-{first_batch}-{last_batch}-level-{level}-buckets-{n_buckets}-{table_name}"
        writer = (
            df.repartition(n_buckets, *HASH_COLUMNS)
            .write.bucketBy(n_buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).saveAsTable(
            table_name, format="parquet", path=storage.qualify_path(self.spark, path)
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        return SortedRun(first_batch, last_batch, level, n_buckets, path)
