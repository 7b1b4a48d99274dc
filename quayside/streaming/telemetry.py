"""Stream run telemetry into a partitioned log and hourly error budget metrics."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import telemetry
from quayside.session import create_scratch_folder
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.tables import SCHEMAS, stream_table
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_batch_writer,
    run,
    build_update_writer,
)

HEALTH_SCHEMA = """
    window_start TIMESTAMP, n_runs BIGINT, n_failed BIGINT, api_calls BIGINT, mean_time_ms DOUBLE,
    max_time_ms INT, alert BOOLEAN"""


def stream_run_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    error_budget: float = 0.1,
) -> DataFrame:
    """Append deduplicated runs to ``run_records`` by month and maintain the hourly ``run_health``.

    An hour is flagged with an alert when its failure rate exceeds ``error_budget``. Seen IDs and
    running aggregates are kept in Spark's state store, so a batch does not reread earlier runs.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    schema = f"{SCHEMAS['run_log']}, month DATE"
    log = AppendLog(
        spark, f"{out_dir}/run_records", schema, ["run_id"], partition="month"
    )
    health = KeyedTable(spark, f"{out_dir}/run_health", HEALTH_SCHEMA, ["window_start"])
    records = stream_table(spark, data_dir, "run_log", trigger.files_per_batch)
    records_with_month = telemetry.with_month(records)
    writers = {
        "run_counts": build_update_writer(
            telemetry.compute_hourly_health(records, error_budget), health.merge
        ),
        "run_records": build_batch_writer(
            records_with_month, lambda batch: log.append(batch.distinct())
        ),
    }
    run(writers, out_dir, trigger)
    return health.read()
