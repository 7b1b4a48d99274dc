"""Catalog tables whose contents are replaced by staging files and then switching locations."""

import hashlib
import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.sinks.files import filter_partitions, partition_folder, create_writer

_VERSION_PATTERN = re.compile(r"v\d{10}")
_MANIFEST_TEMPLATE = "_{}.published"
_FOLDER_PROPERTY = "quayside.folder"
# Above this many changed partitions, recreating the catalog entry is faster than altering each one.
_MAX_SWITCHES = 64


@dataclass(frozen=True)
class Version:
    """Catalog metadata for one table version. Folders are relative to the table root."""

    folder: str = ""
    homes: Mapping[str, str] = field(
        default_factory=dict
    )  # partition folder -> version folder
    n_buckets: int | None = None


class PublishedTable:
    """An external Parquet table that supports plain SQL queries and inserts once created.

    Each write is staged in a new folder under ``path``. The catalog is updated only after staging
    completes, so a write can read the previous version and leaves it intact on failure. Partitions
    that are not replaced keep their files and are recorded in a manifest next to the folder. Any
    session can use the manifest to restore a missing or partially updated catalog entry.

    ``defaults`` are SQL expressions for columns missing from a write. Until ``take_name`` is
    called, the table is registered as ``name`` plus a hash of its path, so tables at different
    paths do not collide. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: str,
        partition: str | None = None,
        defaults: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self.defaults = dict(defaults or {})
        self._root = storage.qualify_path(spark, path)
        self._plain_name = (
            name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        )
        suffix = hashlib.sha256(self._root.encode()).hexdigest()[:12]
        self._own_name = f"{self._plain_name}_{suffix}"

    def exists(self) -> bool:
        """Return whether any data has been written."""
        return self.version() != Version()

    def version(self) -> Version:
        """Return the latest published version, falling back to the data directly under ``path``."""
        names, manifest = set(storage.list_child_names(self.spark, self._root)), {
            "kept": {}
        }
        folder = max(
            (name for name in names if _MANIFEST_TEMPLATE.format(name) in names),
            default="",
        )
        if folder:
            manifest = json.loads(
                storage.read_text(
                    self.spark, f"{self._root}/{_MANIFEST_TEMPLATE.format(folder)}"
                )
            )
            version_path = f"{self._root}/{folder}"
            names = (
                storage.list_child_names(self.spark, version_path)
                if self.partition
                else []
            )
        written_partitions = {
            name: folder for name in names if name.startswith(f"{self.partition}=")
        }
        return Version(
            folder, manifest["kept"] | written_partitions, manifest.get("n_buckets")
        )

    def catalog_name(self) -> str:
        """Sync the catalog entry and return the table name to use in SQL."""
        return self._listed(self.version())

    def take_name(self) -> None:
        """Register the table under its unsuffixed name, replacing one published at another path.

        Raises ``ValueError`` if the name belongs to a table that this class did not publish.
        """
        registered_path = self._listed_folder(self._plain_name)
        if registered_path is None and self.spark.catalog.tableExists(self._plain_name):
            raise ValueError(
                f"{self._plain_name} is someone else's table; use another database."
            )
        if not self._is_own(registered_path):
            self._register(self._plain_name, self.version())
            self.spark.sql(f"DROP TABLE IF EXISTS {self._own_name}")

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.catalog_name())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(self._conformed(rows, self.schema), None)

    def replace_partitions(
        self, rows: DataFrame, values: Collection[date | None]
    ) -> None:
        """Overwrite the given partitions with the matching ``rows``, leaving others unchanged."""
        if values:
            filtered = filter_partitions(
                self._conformed(rows, self.schema), self.partition, values
            )
            self._publish(filtered, values)

    def unused_folders(self) -> list[str]:
        """Return older version folders that are no longer referenced and can be expired."""
        version = self.version()
        older_folders = [
            name for name in self._version_folders() if name < version.folder
        ]
        return [
            f"{self._root}/{name}"
            for name in sorted({*older_folders} - {*version.homes.values()})
        ]

    def _conformed(self, rows: DataFrame, schema: StructType) -> DataFrame:
        missing_cols = set(schema.names) - set(rows.columns)
        with_defaults = rows.withColumns(
            {c: F.expr(self.defaults.get(c, "NULL")) for c in missing_cols}
        )
        return with_defaults.select(
            [F.col(column.name).cast(column.dataType) for column in schema]
        )

    def _publish(
        self,
        rows: DataFrame,
        replaced_partitions: Collection | None,
        n_buckets: int | None = None,
    ) -> None:
        """Stage and publish ``rows``, overwriting ``replaced_partitions`` (all data if ``None``)."""
        old = self.version()
        version_number = (
            max((int(name[1:]) for name in self._version_folders()), default=0) + 1
        )
        folder = f"v{version_number:010d}"
        self._stage(rows, f"{self._root}/{folder}", n_buckets)
        retained = {}
        if replaced_partitions is not None:
            replaced_folders = {
                partition_folder(self.partition, value) for value in replaced_partitions
            }
            retained = {
                part: location
                for part, location in old.homes.items()
                if part not in replaced_folders
            }
        manifest = json.dumps({"kept": retained, "n_buckets": n_buckets})
        storage.write_text(
            self.spark, f"{self._root}/{_MANIFEST_TEMPLATE.format(folder)}", manifest
        )
        self._switch(old, self.version())

    def _stage(self, rows: DataFrame, folder: str, n_buckets: int | None) -> None:
        create_writer(rows, self.partition).parquet(folder)

    def _layout(self, version: Version) -> str:
        return f"PARTITIONED BY ({self.partition})" if self.partition else ""

    def _switch(self, old: Version, new: Version) -> None:
        name, registered_path = self._entry()
        can_alter = registered_path == f"{self._root}/{old.folder}" and self._layout(
            old
        ) == self._layout(new)
        changed_partitions = [
            part
            for part, location in old.homes.items()
            if new.homes.get(part) != location
        ]
        if not can_alter or len(changed_partitions) > _MAX_SWITCHES:
            self._register(name, new)
            return
        self._add_partitions(name, new, new.homes.keys() - old.homes.keys())
        for part in changed_partitions:
            if part in new.homes:
                clause = f"{_partition_spec(part)} SET LOCATION {self._location(new.folder, part)}"
            else:
                clause = f"DROP IF EXISTS {_partition_spec(part)}"
            self.spark.sql(f"ALTER TABLE {name} {clause}")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {self._location(new.folder)}")
        self.spark.sql(f"ALTER TABLE {name} SET {self._properties(new)}")

    def _register(self, name: str, version: Version) -> None:
        """Register under a staging name, then rename, so queries never see missing partitions."""
        staging_table = f"{name}_{uuid.uuid4().hex}"
        columns_ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}"
            + (
                f" DEFAULT {self.defaults[column.name]}"
                if column.name in self.defaults
                else ""
            )
            for column in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({columns_ddl}) USING parquet {self._layout(version)}"
            f" LOCATION {self._location(version.folder)} {self._properties(version)}"
        )
        self._add_partitions(staging_table, version, version.homes)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")

    def _add_partitions(
        self, name: str, version: Version, partitions: Collection[str]
    ) -> None:
        if partitions:
            clauses = (
                f"{_partition_spec(p)} LOCATION {self._location(version.homes[p], p)}"
                for p in partitions
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _listed(self, version: Version) -> str:
        name, registered_path = self._entry()
        if registered_path != f"{self._root}/{version.folder}":
            self._register(name, version)
        return name

    def _entry(self) -> tuple[str, str | None]:
        """Return the table's catalog name and the path of its currently registered version."""
        if self._is_own(registered_path := self._listed_folder(self._plain_name)):
            return self._plain_name, registered_path
        return self._own_name, self._listed_folder(self._own_name)

    def _listed_folder(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _FOLDER_PROPERTY
        )

    def _is_own(self, folder: str | None) -> bool:
        return folder is not None and folder.rpartition("/")[0] == self._root

    def _properties(self, version: Version) -> str:
        folder = storage.sql_string_literal(f"{self._root}/{version.folder}")
        return f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {folder})"

    def _location(self, *path_parts: str) -> str:
        return storage.sql_string_literal(
            "/".join([self._root, *filter(None, path_parts)])
        )

    def _version_folders(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch,
                storage.list_child_names(self.spark, self._root),
            )
        )


def _partition_spec(partition_folder_name: str) -> str:
    column, _, value = partition_folder_name.partition("=")
    return f"PARTITION ({column} = {storage.sql_string_literal(value)})"
