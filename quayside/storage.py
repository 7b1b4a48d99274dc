"""Utilities for folders and small files on any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against the warehouse folder."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_path_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a Spark SQL string literal."""
    return sql_string_literal(qualify_path(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    filesystem, temp_path = get_filesystem_and_path(spark, f"{path}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(temp_path, get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"Could not finish writing {path}")
