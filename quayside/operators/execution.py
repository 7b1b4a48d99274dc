"""Helpers for checkpointing, repartitioning and running Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.session import get_shared_folder

# A key is considered skewed if its row count exceeds this fraction of an average task's rows.
CROWDED_SHARE = 0.25
BUCKETS_PER_TASK = 16
MIN_ROWS_PER_TASK = 10_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_totals(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return named aggregate metrics observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), observation.get


def with_expensive_column(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Spark inlines a regular column expression into every filter that uses it, but not a generator.
    """
    return rows.withColumn(name, F.explode(F.array(column)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size for file reads, in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, before a step that fans out rows.

    AQE coalesces partitions by their current size, which would leave the fan-out to too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def split_skewed_keys(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with non-skewed keys, partitioned by key, and those with skewed keys.

    Per-key windows and aggregations on the non-skewed rows need no further shuffle. Since they all
    run in one stage, a large table gets twice the session's partitions to limit per-task memory.

    Rows are counted by hash bucket, so there are only a few counts per task regardless of key
    cardinality. An infrequent key that shares a bucket with a skewed key is also treated as skewed.
    """
    max_tasks = 2 * get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max_tasks * BUCKETS_PER_TASK))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    n_tasks = min(max_tasks, n_rows // MIN_ROWS_PER_TASK + 1)
    skew_threshold = CROWDED_SHARE * n_rows / n_tasks
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    )
    return rows.filter(~is_skewed).repartition(n_tasks, *keys), rows.filter(is_skewed)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small table writes overlap with a large one instead of leaving the cluster idle. A
    failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
