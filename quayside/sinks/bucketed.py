"""A catalog table with one row per key and bucket pruning for lookups and merges."""

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import MAX_BROADCAST_ROWS, semi_join, anti_join
from quayside.sinks.files import (
    NULL_PARTITION,
    empty_dataframe,
    filter_partitions,
    create_writer,
)
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.published import PublishedTable, Version

BUCKET_ROWS_SETTING = "spark.quayside.rowsPerBucket"

_BUCKET_ROWS = 500_000
_MIN_BUCKETS = 8
_MAX_LAYERS = 16


class BucketedTable(PublishedTable):
    """A published table clustered and sorted by its first key, using native Spark bucketing.

    SQL queries that filter on that key read only the matching buckets. Each bucket is also a
    partition, exposed as a trailing ``segment`` column, so the catalog can swap it independently.

    A merge rewrites the affected buckets. An insert-only merge instead appends a new segment to
    those buckets, up to 16 times. Rows inserted through plain SQL have no segment until the next
    merge assigns one; as in any Spark table, key uniqueness is not enforced for those inserts.
    The target bucket size is ``spark.quayside.rowsPerBucket`` rows, and the bucket count is
    increased when buckets exceed twice that size.

    Until the first write, reads through this class also include the rows of ``initial``, or of an
    existing ``KeyedTable`` at ``path``. The first write migrates those rows into the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        defaults: Mapping[str, str] | None = None,
        initial: DataFrame | None = None,
    ):
        super().__init__(
            spark, path, name, f"{schema}, segment INT", "segment", defaults
        )
        self.row_schema = StructType(self.schema.fields[:-1])
        self.keys = list(keys)
        legacy_table = KeyedTable(spark, path, schema, keys)
        self._takes_over = not self.version().folder and legacy_table.exists()
        self.initial = legacy_table.read() if self._takes_over else initial

    def exists(self) -> bool:
        """Return whether any data has been written."""
        return self._takes_over or super().exists()

    def read(self) -> DataFrame:
        """Read the table without the ``segment`` column."""
        return self._rows(self.version())

    def find(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_keys``, using null-safe equality."""
        version = self.version()
        lookup_keys = self._keys_of(lookup_keys)
        if not version.folder:
            return semi_join(self._rows(version), lookup_keys, self.keys)
        buckets, lookup_keys = self._locate(lookup_keys, version)
        return semi_join(
            self._rows(version, _candidate_segments(version, buckets)),
            lookup_keys,
            self.keys,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, deriving the bucket count from the row count."""
        self._rewrite(
            self._conformed(rows, self.row_schema), self._buckets_for(rows.count())
        )

    def merge(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Delete the keys in ``cleared`` and upsert ``rows``, which must be unique by key.

        Both inputs are evaluated more than once, so they should be cheap to compute.
        """
        version = self.version()
        rows = self._conformed(rows, self.row_schema)
        affected_keys = self._keys_of(rows)
        if cleared is not None:
            affected_keys = affected_keys.union(self._keys_of(cleared))
        if not version.folder:
            self._fill(version, rows, affected_keys)
            return
        buckets, affected_keys = self._locate(affected_keys, version)
        if not buckets:
            return
        n_buckets, segments = version.n_buckets, _candidate_segments(version, buckets)
        layer = 1 + max(
            (segment // n_buckets for segment in segments - {None}), default=-1
        )
        if None in segments:
            buckets |= self._locate(self._rows(version, [None]), version)[0]
            segments, layer = _candidate_segments(version, buckets), _MAX_LAYERS
        existing = self._rows(version, segments)
        if (
            layer < _MAX_LAYERS
            and semi_join(existing, affected_keys, self.keys).isEmpty()
        ):
            self._publish(self._placed(rows, n_buckets, layer), (), n_buckets)
        else:
            merged = anti_join(existing, affected_keys, self.keys).unionByName(rows)
            self._publish(self._placed(merged, n_buckets), segments, n_buckets)
        self._grow(buckets)

    def _fill(
        self, version: Version, rows: DataFrame, affected_keys: DataFrame
    ) -> None:
        if self.initial is None and not version.homes:
            self.replace(rows)
            return
        existing = self._rows(version)
        merged = anti_join(existing, affected_keys, self.keys).unionByName(rows)
        self._rewrite(merged, self._buckets_for(existing.unionByName(rows).count()))

    def _grow(self, buckets: set[int]) -> None:
        """Rebucket if needed. The full table is counted only if ``buckets`` are oversized."""
        version = self.version()
        n_written = self._rows(version, _candidate_segments(version, buckets)).count()
        if n_written > 2 * self._bucket_rows() * len(buckets):
            rows = self._rows(version)
            if (n_buckets := self._buckets_for(rows.count())) > version.n_buckets:
                self._rewrite(rows, n_buckets)

    def _rewrite(self, rows: DataFrame, n_buckets: int) -> None:
        self._publish(self._placed(rows, n_buckets), None, n_buckets)

    def _rows(
        self, version: Version, segments: Collection[int | None] | None = None
    ) -> DataFrame:
        if version == Version():
            rows = empty_dataframe(self.spark, self.schema)
        else:
            rows = self.spark.table(self._listed(version))
        if segments is not None:
            rows = filter_partitions(rows, "segment", segments)
        rows = rows.drop("segment")
        if version.folder or self.initial is None:
            return rows
        return rows.unionByName(self._conformed(self.initial, self.row_schema))

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [F.col(key).cast(self.schema[key].dataType) for key in self.keys]
        )

    def _locate(self, keys: DataFrame, version: Version) -> tuple[set[int], DataFrame]:
        """Return the bucket IDs for ``keys``, and ``keys`` with a broadcast hint if small enough."""
        counts = dict(keys.groupBy(self._bucket(version.n_buckets)).count().collect())
        return set(counts), (
            F.broadcast(keys) if sum(counts.values()) <= MAX_BROADCAST_ROWS else keys
        )

    def _bucket(self, n_buckets: int) -> Column:
        """Return a bucket ID expression that matches Spark's own bucket assignment."""
        return F.pmod(F.hash(self.keys[0]), F.lit(n_buckets))

    def _placed(self, rows: DataFrame, n_buckets: int, layer: int = 0) -> DataFrame:
        return rows.withColumn("segment", self._bucket(n_buckets) + layer * n_buckets)

    def _bucket_rows(self) -> int:
        return int(self.spark.conf.get(BUCKET_ROWS_SETTING, str(_BUCKET_ROWS)))

    def _buckets_for(self, n_rows: int) -> int:
        return max(
            _MIN_BUCKETS, 1 << (max(n_rows - 1, 0) // self._bucket_rows()).bit_length()
        )

    def _stage(self, rows: DataFrame, folder: str, n_buckets: int | None) -> None:
        """Write through a staging table, as Spark bucketing requires. Dropping it keeps the files."""
        staging_table = f"{self._own_name}_{uuid.uuid4().hex}"
        writer = (
            create_writer(rows, "segment")
            .bucketBy(n_buckets, self.keys[0])
            .sortBy(*self.keys)
        )
        writer.saveAsTable(staging_table, format="parquet", path=folder)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _layout(self, version: Version) -> str:
        return (
            f"PARTITIONED BY (segment) CLUSTERED BY ({self.keys[0]})"
            f" SORTED BY ({', '.join(self.keys)}) INTO {version.n_buckets or _MIN_BUCKETS} BUCKETS"
        )


def _candidate_segments(version: Version, buckets: Collection[int]) -> set[int | None]:
    """Return the segments for ``buckets``, plus the null segment from SQL inserts if present."""
    values = (folder.partition("=")[2] for folder in version.homes)
    segments = {None if value == NULL_PARTITION else int(value) for value in values}
    return {
        segment
        for segment in segments
        if segment is None or segment % version.n_buckets in buckets
    }
