"""Full-overwrite file sinks and shared helpers for partitioned tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sources.csv import CSV_OPTIONS

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet stores min/max statistics per page, so small pages speed up lookups on sorted keys.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

PartitionValue = date | int | None


def overwrite_table(
    rows: DataFrame, path: str, partition: str | None = None
) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads from it."""
    return _overwrite(rebalance_by_partition(rows, partition), path, partition)


def overwrite_and_count(
    rows: DataFrame, path: str, partition: str | None = None
) -> tuple[DataFrame, int]:
    """Like ``overwrite_table``, but also return the row count observed during the write."""
    observation = Observation()
    observed = rebalance_by_partition(rows, partition).observe(
        observation, F.expr("count(*) AS n_rows")
    )
    return _overwrite(observed, path, partition), observation.get["n_rows"]


def _overwrite(rows: DataFrame, path: str, partition: str | None) -> DataFrame:
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_csv(rows: DataFrame, path: str) -> None:
    """Create or overwrite a CSV dataset. Nulls become empty fields and empty strings ``""``."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def rebalance_by_partition(rows: DataFrame, partition: str | None) -> DataFrame:
    """Rebalance so that a small partition goes to one task and a large one is split across tasks."""
    return rows if partition is None else rows.hint("rebalance", partition)


def create_writer(
    rows: DataFrame, partition: str | None, sort_cols: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that rebalances by ``partition`` and sorts each file by ``sort_cols``."""
    partition_cols = [] if partition is None else [partition]
    rows = rebalance_by_partition(rows, partition)
    if sort_cols:
        rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
    return rows.write.partitionBy(*partition_cols)


def collect_partition_values(rows: DataFrame, partition: str) -> set[date | None]:
    """Collect the distinct partition dates. The result scales with date range, not table size."""
    return {row[0] for row in rows.select(partition).distinct().collect()}


def filter_partitions(
    rows: DataFrame, partition: str, values: Collection[PartitionValue]
) -> DataFrame:
    """Filter to the given partition values. ``None`` selects the null partition."""
    predicate = F.col(partition).isin([value for value in values if value is not None])
    return rows.filter(predicate | F.isnull(partition) if None in values else predicate)


def partition_folder(partition: str, value: PartitionValue) -> str:
    """Return the Hive-style folder name that Spark uses for a partition."""
    return f"{partition}={NULL_PARTITION if value is None else value}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets Spark optimize away joins and unions involving it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def counts_to_dataframe(
    spark: SparkSession, counts: Mapping[str, int | None]
) -> DataFrame:
    """Convert a job's named counts to a single-row result DataFrame."""
    return spark.range(1).select(
        [F.lit(n).cast("long").alias(name) for name, n in counts.items()]
    )
