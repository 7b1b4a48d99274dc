"""Spark session setup, configuration and shared scratch directories."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from quayside import storage

REQUIRED_SETTINGS = {
    # All jobs use UTC for hour, day and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default the payload would be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if the session does not already set a value.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Payloads and pages compress 10x and are expensive to parse, so 1 MB justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming deduplication state outgrows the heap, and a batch should upload only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no per-session artifacts, and isolation forces every stream to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``settings`` extend and override ``STARTUP_SETTINGS``."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply runtime settings to a session. Called automatically when reading a landing table."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quayside-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in the shared directory. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/quayside-{uuid.uuid4().hex}"
    filesystem, path = storage.get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder
