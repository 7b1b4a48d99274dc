"""A merge-on-read Parquet table with upserts and deletes by key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    semi_join,
    anti_join,
)
from quayside.sinks.files import SMALL_PAGE_OPTIONS, empty_dataframe

RowFilter = Callable[[DataFrame], DataFrame]

_N_BUCKETS = 4096
_INDEXED_SUFFIX = ".indexed"


class Commit(NamedTuple):
    """The sequence number and writer-supplied label of a committed write."""

    number: int
    label: str


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A table in which each write replaces all existing rows for the incoming keys.

    Each write goes to a new numbered folder and is committed once Spark adds ``_SUCCESS``. An
    interrupted write therefore leaves the table unchanged, and write cost scales with the size of
    the changes. After ``max_changes`` delta folders (``-changes``), the next write compacts them
    into one ``-merged`` folder. The base snapshot (``-full``) is rewritten only once the deltas
    reach ``max_share`` of its size in bytes. Superseded folders are no longer read and are left to
    the storage retention policy. Concurrent writers are not supported.

    An ``indexed`` table sorts its files by a hash bucket of the first key, so point lookups read
    only the matching pages. Until the first write, the table contains ``initial`` or is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        max_changes: int = 16,
        max_share: float = 0.25,
        indexed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.initial = initial
        self.max_changes = max_changes
        self.max_share = max_share
        self.indexed = indexed

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def last_write(self) -> Commit:
        """Return the latest commit, or commit number 0 if there is none."""
        folder = _name(max(self._live_folders(), default="0-full"))
        return Commit(_parse_commit_number(folder), "".join(folder.split("-")[1:-1]))

    def read(
        self, by_key: RowFilter = _identity, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result.

        ``by_key`` may filter on key columns. It is pushed down to every folder before versions are
        compared, so rows it filters out are never shuffled. If it keeps only rows whose first key
        appears in ``near``, an indexed table also skips non-matching buckets during the scan.
        """
        live_folders = self._live_folders()
        has_index = self.indexed and all(
            _INDEXED_SUFFIX in _name(folder) for folder in live_folders
        )
        if near is None or not (live_folders and has_index):
            return self._read(live_folders, by_key)
        buckets = [
            str(bucket)
            for (bucket,) in near.select(self._bucket()).distinct().collect()
        ]
        bucket_filter = f"bucket IN ({', '.join(buckets) or 'NULL'})"
        return self._read(live_folders, lambda rows: by_key(rows.filter(bucket_filter)))

    def find(
        self, lookup_keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on ``columns`` (the key columns by default).

        If ``lookup_keys`` has a broadcast hint, unmatched base snapshot rows are not shuffled.
        """
        columns = columns or self.keys

        def filter_matches(rows: DataFrame) -> DataFrame:
            return semi_join(rows, lookup_keys, columns)

        if set(columns) <= set(self.keys):
            return self.read(
                filter_matches, lookup_keys if self.keys[0] in columns else None
            )
        return self._read(self._live_folders(), by_value=filter_matches)

    def merge(
        self, rows: DataFrame, cleared: DataFrame | None = None, label: str = ""
    ) -> None:
        """Upsert ``rows``, replacing all rows for their keys, and delete the keys in ``cleared``.

        If a key appears in both, the upsert takes precedence. ``label`` must be alphanumeric.
        """
        live_folders = self._live_folders()
        rows = rows.select(*self.schema.names)
        commit_number = max(map(_parse_commit_number, self._folders()), default=0) + 1
        if 0 < len(live_folders) <= self.max_changes:
            commit_type = "changes"
            output = self._as_changes(rows, cleared, commit_number)
        elif live_folders and self._has_small_changes(live_folders):
            new_changes = self._as_changes(rows, cleared, commit_number)
            changes = self._changes(live_folders[1:]).unionByName(
                new_changes, allowMissingColumns=True
            )
            commit_type = "merged"
            output = self._not_superseded(changes, changes)
        else:
            commit_type = "full"
            output = self._as_full_copy(rows, cleared, live_folders)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.indexed:
            bucketed = output.withColumn("bucket", self._bucket())
            if commit_type != "changes":
                bucketed = bucketed.repartitionByRange("bucket", *self.keys)
            output = bucketed.sortWithinPartitions("bucket")
            options = options | SMALL_PAGE_OPTIONS
        name = "-".join(
            filter(
                None,
                [
                    f"{commit_number:010d}{_INDEXED_SUFFIX * self.indexed}",
                    label,
                    commit_type,
                ],
            )
        )
        output.write.options(**options).parquet(f"{self.path}/{name}")

    def _bucket(self) -> Column:
        key_field = self.schema[self.keys[0]]
        return F.pmod(
            F.hash(F.col(key_field.name).cast(key_field.dataType)), F.lit(_N_BUCKETS)
        )

    def _stored_schema(self) -> str:
        return self.schema.toDDL() + (", bucket INT" if self.indexed else "")

    def _has_small_changes(self, live_folders: list[str]) -> bool:
        base_size, *delta_sizes = (
            storage.size(self.spark, folder) for folder in live_folders
        )
        return sum(delta_sizes) < self.max_share * base_size

    def _as_changes(
        self, rows: DataFrame, cleared: DataFrame | None, commit_number: int
    ) -> DataFrame:
        changes = rows.withColumn("is_row", F.lit(True))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(False).alias("is_row"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return changes.withColumn("write_number", F.lit(commit_number))

    def _as_full_copy(
        self, rows: DataFrame, cleared: DataFrame | None, live_folders: list[str]
    ) -> DataFrame:
        if not live_folders and self.initial is None:
            return rows
        affected_keys = rows.select(*self.keys)
        if cleared is not None:
            affected_keys = affected_keys.unionByName(cleared.select(*self.keys))
        return anti_join(
            self._read(live_folders), affected_keys, self.keys
        ).unionByName(rows)

    def _read(
        self,
        live_folders: list[str],
        by_key: RowFilter = _identity,
        by_value: RowFilter = _identity,
    ) -> DataFrame:
        if live_folders:
            rows = self.spark.read.schema(self._stored_schema()).parquet(
                live_folders[0]
            )
        else:
            rows = (
                empty_dataframe(self.spark, self.schema)
                if self.initial is None
                else self.initial
            )
        rows = by_value(by_key(rows)).select(*self.schema.names)
        if len(live_folders) < 2:
            return rows
        changes = by_key(self._changes(live_folders[1:]))
        versions = rows.unionByName(
            by_value(changes.filter("is_row")), allowMissingColumns=True
        )
        # A single filter value, such as a large campaign, may match far more rows than have changed.
        broadcast_changes = (
            by_value is not _identity and changes.count() <= MAX_BROADCAST_ROWS
        )
        return self._not_superseded(versions, changes, broadcast_changes).select(
            *self.schema.names
        )

    def _changes(self, folders: list[str]) -> DataFrame:
        schema = f"{self._stored_schema()}, is_row BOOLEAN, write_number INT"
        return self.spark.read.schema(schema).parquet(*folders)

    def _not_superseded(
        self, versions: DataFrame, changes: DataFrame, broadcast_changes: bool = False
    ) -> DataFrame:
        composite_key = F.struct(*self.keys).alias("whole_key")
        latest_commits = changes.groupBy(composite_key).agg(
            F.expr("max(write_number) AS last_write")
        )
        if broadcast_changes:
            latest_commits = F.broadcast(latest_commits)
        joined = lookup_join(
            versions.select("*", composite_key), latest_commits, ["whole_key"]
        )
        return joined.filter("write_number <=> last_write").drop(
            "whole_key", "last_write"
        )

    def _folders(self) -> list[str]:
        names = storage.list_child_names(self.spark, self.path)
        return [
            name for name in names if name.endswith(("-full", "-merged", "-changes"))
        ]

    def _live_folders(self) -> list[str]:
        """Return the latest committed base snapshot, then the committed deltas that still apply."""
        live_folders = []
        suffixes = ("-full", "-merged", "-changes")
        for name in reversed(self._folders()):
            if name.endswith(suffixes) and storage.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                live_folders.insert(0, f"{self.path}/{name}")
                if name.endswith("-full"):
                    return live_folders
                if name.endswith("-merged"):
                    suffixes = ("-full",)
        if live_folders:
            raise FileNotFoundError(
                f"{self.path} has changes but no full copy to apply them to"
            )
        return live_folders


def _name(path: str) -> str:
    return path.rpartition("/")[2]


def _parse_commit_number(folder: str) -> int:
    return int(folder.partition("-")[0].removesuffix(_INDEXED_SUFFIX))
