"""The ``folder_tree`` data source, which recursively lists each top-level folder of a root.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``, all of which
matter in source code. It also lists the entire tree before applying any filter.

    folders.list_tree(spark, root, ignored="node_modules/").where("corpus = 'a'")

Each row has a ``corpus``, a ``path`` relative to it and a ``kind``. The kind is ``file`` for files.
A folder that was not traversed has a trailing slash in its path, and its kind is ``ignored`` if the
path contains a match for the ``ignored`` option, or ``unlisted`` if its corpus had reached the row
limit set by the ``budget`` option. Filters on ``corpus`` and on a ``path`` prefix are pushed down
to prune folders. Symbolic links are excluded, since a user-submitted link could point anywhere.

The tree can be on any file system that Arrow supports and all executors can access.
"""

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.arrow import pickle_module_by_value

pickle_module_by_value(__name__)

ENTRY_SCHEMA = pa.schema(
    [
        ("corpus", pa.string()),
        ("path", pa.string()),
        ("kind", pa.string()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("n_bytes", pa.int64()),
    ]
)
_BATCH_ROWS = 10_000
_DEFAULT_MAX_TASKS = 200


@dataclass(frozen=True)
class Tree:
    """A root folder and its traversal settings."""

    filesystem: fs.FileSystem
    top: str
    ignored: str | None = None
    budget: float = math.inf
    prefix: str = ""

    @classmethod
    def at(
        cls, root: str, ignore_pattern: str | None = None, budget: float = math.inf
    ) -> "Tree":
        """Create a tree rooted at a URI or local path."""
        filesystem, root_path = fs.FileSystem.from_uri(
            root if "://" in root else Path(root).absolute()
        )
        if filesystem.get_file_info(root_path).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no folder at {root}")
        return cls(filesystem, root_path.rstrip("/"), ignore_pattern, budget)

    def corpora(self, names: Iterable[str] | None = None) -> list[str]:
        """Return top-level folder names. Given ``names``, check those without listing the root."""
        if names is None:
            entries = self.filesystem.get_file_info(fs.FileSelector(self.top))
        else:
            valid_names = [
                name
                for name in names
                if name not in ("", ".", "..") and "/" not in name
            ]
            entries = self.filesystem.get_file_info(
                [f"{self.top}/{name}" for name in valid_names]
            )
        return sorted(
            entry.base_name
            for entry in entries
            if self._is_real(entry) and not entry.is_file
        )

    def walk(self, folders: Iterable[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        """Yield batches of the entries under each ``(corpus, path)``, each with its own budget."""
        rows = (row for corpus, path in folders for row in self._entries(corpus, path))
        while batch := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(ENTRY_SCHEMA.names, row)) for row in batch], ENTRY_SCHEMA
            )

    def content(self, corpus: str, path: str) -> bytes | None:
        """Return a file's bytes, or ``None`` if it is missing or permission is denied."""
        try:
            with self.filesystem.open_input_stream(
                f"{self.top}/{corpus}/{path}", None
            ) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    def _entries(self, corpus: str, start_path: str) -> Iterator[tuple]:
        """Yield entries breadth-first, so work beyond the budget is spread over many folders."""
        queue, n_rows = deque([start_path]), 0
        while queue and n_rows < self.budget:
            folder = queue.popleft()
            selector = fs.FileSelector(f"{self.top}/{corpus}/{folder}")
            for entry in filter(self._is_real, self.filesystem.get_file_info(selector)):
                n_rows += 1
                path = folder + entry.base_name + ("" if entry.is_file else "/")
                if entry.is_file:
                    yield corpus, path, "file", entry.mtime, entry.size
                elif self.ignored and re.search(self.ignored, path):
                    yield corpus, path, "ignored"
                elif path.startswith(self.prefix) or self.prefix.startswith(path):
                    queue.append(path)
        yield from ((corpus, path, "unlisted") for path in queue)

    def _is_real(self, entry: fs.FileInfo) -> bool:
        is_symlink = (
            isinstance(self.filesystem, fs.LocalFileSystem)
            and Path(entry.path).is_symlink()
        )
        return (
            entry.type in (fs.FileType.File, fs.FileType.Directory) and not is_symlink
        )


class FolderTreeDataSource(DataSource):
    """Folder listing source. Options: ``ignored``, ``budget``, ``tasks`` (max input partitions)."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> StructType:
        return from_arrow_schema(ENTRY_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        budget = max(float(self.options.get("budget", math.inf)), 1)
        tree = Tree.at(self.options["path"], self.options.get("ignored"), budget)
        return _FolderTreeReader(
            tree, int(self.options.get("tasks", _DEFAULT_MAX_TASKS))
        )


class _FolderTreeReader(DataSourceReader):
    def __init__(self, tree: Tree, n_tasks: int):
        self.tree = tree
        self.n_tasks = n_tasks
        self.names: set[str] | None = None
        self.name_start = ""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Use the filters only to prune folders, and return them all for Spark to reapply."""
        for predicate in filters:
            if isinstance(predicate, EqualTo | In) and predicate.attribute == (
                "corpus",
            ):
                names = set(
                    filter(
                        None,
                        (
                            predicate.value
                            if isinstance(predicate, In)
                            else [predicate.value]
                        ),
                    )
                )
                self.names = names if self.names is None else self.names & names
            elif isinstance(predicate, StringStartsWith) and predicate.attribute == (
                "corpus",
            ):
                self.name_start = predicate.value
            elif isinstance(
                predicate, EqualTo | StringStartsWith
            ) and predicate.attribute == ("path",):
                self.tree = replace(self.tree, prefix=predicate.value)
        return filters

    def partitions(self) -> list[InputPartition]:
        names = [
            name
            for name in self.tree.corpora(self.names)
            if name.startswith(self.name_start)
        ]
        n_tasks = max(min(self.n_tasks, len(names)), 1)
        return [InputPartition(names[offset::n_tasks]) for offset in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.tree.walk((corpus, "") for corpus in partition.value)
