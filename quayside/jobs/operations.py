"""Feed operations jobs: response validation, telemetry history and provider health."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import responses, telemetry
from quayside.session import create_scratch_folder
from quayside.sinks.log import AppendLog
from quayside.sources.tables import read_table


def split_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each response, unchanged, to the accepted or rejected partition of ``responses``.

    Both partitions, ``verdict=accepted`` and ``verdict=rejected``, are written in one pass.
    """
    path = f"{out_dir or create_scratch_folder(spark)}/responses"
    classified = responses.with_outcome(read_table(spark, data_dir, "api_responses"))
    classified = classified.selectExpr(
        "*", "if(outcome = 'accepted', 'accepted', 'rejected') AS verdict"
    )
    writer = classified.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="verdict")
    written = spark.read.schema(classified.schema).parquet(path)
    return written.select("response_id", "source", "endpoint", "outcome")


def log_runs(run_log: DataFrame, out_dir: str) -> DataFrame:
    """Append flattened run records to the CSV ``telemetry_history`` and return the full history.

    The history is partitioned by month. Runs that are already logged are skipped.
    """
    history = AppendLog(
        run_log.sparkSession,
        f"{out_dir}/telemetry_history",
        f"{telemetry.HISTORY_SCHEMA}, month DATE",
        ["run_id"],
        partition="month",
        file_format="csv",
    )
    history.append(telemetry.with_month(telemetry.flatten(run_log)))
    return history.read().drop("month")


def append_telemetry_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new records from ``run_log`` to the CSV ``telemetry_history``."""
    return log_runs(
        read_table(spark, data_dir, "run_log"), out_dir or create_scratch_folder(spark)
    )


def telemetry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily operations report: run statuses, raw vs. exported rows, and latency."""
    return telemetry.build_daily_report(read_table(spark, data_dir, "run_log"))


def runtime_trend(spark: SparkSession, data_dir: str, span: int = 7) -> DataFrame:
    """Return each league's run durations with a moving average over ``span`` runs."""
    return telemetry.runtime_trend(read_table(spark, data_dir, "run_log"), span)


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily attempts, throttling, retries and failed requests per provider endpoint."""
    return responses.compute_reliability(read_table(spark, data_dir, "api_responses"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly latency percentiles per provider endpoint."""
    return responses.compute_latency_percentiles(
        read_table(spark, data_dir, "api_responses")
    )
