"""Telemetry for league runs: flattened run history and operational reports."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quayside.operators.ordering import with_row_number, with_trailing_window

HISTORY_SCHEMA = """
    run_id BIGINT, started_at TIMESTAMP, processing_time_ms INT, api_call_count INT,
    error_rate DOUBLE, a_latency_ms INT, b_latency_ms INT, a_raw_teams INT, b_raw_teams INT,
    a_exported INT, b_exported INT, execution_status STRING"""

HAS_FAILED = "execution_status <=> 'FAILED'"


def execution_status() -> Column:
    """Return the status column for the run history, derived only from the error rate."""
    return F.when(F.col("error_rate") == 0, "SUCCESS").otherwise("PARTIAL_WARNING")


def with_month(runs: DataFrame) -> DataFrame:
    """Add the logs' ``month`` partition column, derived from each run's start time."""
    return runs.withColumn("month", F.trunc(F.to_date("started_at"), "month"))


def flatten(run_log: DataFrame) -> DataFrame:
    """Flatten nested run records into one history row per run."""
    flattened = run_log.selectExpr(
        "run_id",
        "started_at",
        "processing_time_ms",
        "api_call_count",
        "error_rate",
        "source_latency.a_ms AS a_latency_ms",
        "source_latency.b_ms AS b_latency_ms",
        "record_counts.*",
    )
    return flattened.distinct().withColumn("execution_status", execution_status())


def build_daily_report(run_log: DataFrame) -> DataFrame:
    """Aggregate run status shares, raw and exported row counts, and provider latency by day.

    The percentiles are exact. Spark stores one count per distinct millisecond value, so the
    aggregation state is bounded by the maximum latency rather than the number of runs.
    """
    runs = run_log.selectExpr(
        "run_id",
        "to_date(started_at) AS day",
        f"{HAS_FAILED} AS failed",
        "error_rate <=> 0 AS clean",
        "nvl(record_counts.a_raw_teams, 0L) + nvl(record_counts.b_raw_teams, 0L) AS raw",
        "nvl(record_counts.a_exported, 0L) + nvl(record_counts.b_exported, 0L) AS exported",
        # A latency of 0 means the provider's calls did not complete.
        "if(source_latency.a_ms > 0, source_latency.a_ms, NULL) AS a_ms",
        "if(source_latency.b_ms > 0, source_latency.b_ms, NULL) AS b_ms",
    ).distinct()
    return runs.groupBy("day").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(clean AND NOT failed) / count(*) AS success_share"),
        F.expr("count_if(NOT clean AND NOT failed) / count(*) AS warning_share"),
        F.expr("count_if(failed) / count(*) AS failed_share"),
        F.expr("sum(raw) AS raw_rows"),
        F.expr("sum(exported) AS exported_rows"),
        F.expr("avg(a_ms) AS a_mean_ms"),
        F.expr("percentile(a_ms, 0.95) AS a_p95_ms"),
        F.expr("avg(b_ms) AS b_mean_ms"),
        F.expr("percentile(b_ms, 0.95) AS b_p95_ms"),
    )


def runtime_trend(run_log: DataFrame, window_size: int) -> DataFrame:
    """Return each league's run durations with a moving average over ``window_size`` runs."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        duration = F.col("processing_time_ms").cast("bigint")
        return {
            "moving_mean_ms": F.avg(duration).over(
                window.rowsBetween(1 - window_size, 0)
            ),
            "change_ms": duration - F.lag(duration).over(window),
        }

    timed_runs = run_log.filter("processing_time_ms IS NOT NULL")
    runs = timed_runs.select(
        "run_id", "league", "started_at", "processing_time_ms"
    ).distinct()
    numbered = with_row_number(runs, ["league"], ["started_at", "run_id"], "run_number")
    numbered = numbered.select(
        "run_id", "league", "started_at", "run_number", "processing_time_ms"
    )
    return with_trailing_window(
        numbered, ["league"], "run_number", max(window_size - 1, 1), build_trend_columns
    )


def compute_hourly_health(run_log: DataFrame, error_budget: float) -> DataFrame:
    """Aggregate load and duration by start hour, flagging failure rates above the error budget.

    Runs are deduplicated by ``run_id``. ``run_log`` may be a batch or streaming DataFrame.
    """
    runs = run_log.selectExpr(
        "run_id",
        "started_at",
        f"{HAS_FAILED} AS failed",
        "api_call_count",
        "processing_time_ms",
    )
    hourly_metrics = (
        runs.dropDuplicates(["run_id"])
        .groupBy(F.window("started_at", "1 hour"))
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count_if(failed) AS n_failed"),
            F.expr("sum(nvl(api_call_count, 0)) AS api_calls"),
            F.expr("avg(processing_time_ms) AS mean_time_ms"),
            F.expr("max(processing_time_ms) AS max_time_ms"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return hourly_metrics.withColumn(
        "alert", F.expr("n_failed / n_runs") > error_budget
    )
