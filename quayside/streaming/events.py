"""Streaming deduplication and hourly aggregation of chart events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.events import backfill_event_metrics, open_history
from quayside.operators.execution import run_concurrently
from quayside.plans import events
from quayside.session import create_scratch_folder
from quayside.sinks.files import collect_partition_values
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.tables import SCHEMAS, read_table, stream_table
from quayside.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_batch_writer,
    run,
    run_batches,
    build_update_writer,
)

METRICS_SCHEMA = "window_start TIMESTAMP, chart STRING, n_views BIGINT, n_clicks BIGINT"
BACKFILL_BEFORE = date(2025, 3, 1)

_LATE_SCHEMA = """
    event_id BIGINT, window_start TIMESTAMP, chart STRING, event_type STRING, month DATE"""


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each event to ``unique_events`` once, no matter how late its duplicates arrive.

    Duplicates share the original's ``received_at``, so each batch is checked only against its own
    day partitions and, within them, the ID ranges it overlaps.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    schema = f"{SCHEMAS['chart_events']}, day DATE"
    event_log = AppendLog(
        spark, f"{out_dir}/unique_events", schema, ["event_id"], partition="day"
    )
    event_stream = stream_table(spark, data_dir, "chart_events", pace.files_per_batch)
    events_with_day = event_stream.withColumn("day", F.to_date("received_at"))
    run_batches(
        events_with_day,
        lambda batch: event_log.append(batch.distinct()),
        out_dir,
        "event_dedup",
        pace,
    )
    return event_log.read().drop("day")


def stream_event_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    retention: str | None = None,
) -> DataFrame:
    """Maintain ``live_event_metrics``: deduplicated hourly view and click counts per chart.

    Events received by the collector more than an hour after their event time are not counted. They
    are written to ``late_events``, whose months show what needs a backfill. A batch never rereads
    earlier events.

    Event IDs are kept in state indefinitely unless ``retention`` (e.g. ``"7 days"``) is set. In
    that case, events that arrive that far behind newer ones are also left to the backfill.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    metrics = _open_live_metrics(spark, out_dir)
    late_event_log = AppendLog(
        spark, f"{out_dir}/late_events", _LATE_SCHEMA, ["event_id"], "month"
    )
    event_stream = stream_table(spark, data_dir, "chart_events", pace.files_per_batch)
    late_events = (
        events.with_event_hour(event_stream)
        .filter("is_late")
        .withColumn("month", _truncate_to_month("window_start"))
    )
    writers = {
        "event_counts": build_update_writer(
            events.compute_streaming_counts(event_stream, retention), metrics.merge
        ),
        "late_events": build_batch_writer(
            late_events, lambda batch: late_event_log.append(batch.distinct())
        ),
    }
    run(writers, out_dir, pace)
    return metrics.read()


def serve_event_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_date: date = BACKFILL_BEFORE,
    months: Sequence[date] = (),
) -> DataFrame:
    """Update the live counts, backfill past months and return the combined hourly metrics.

    Backfills ``months`` if given, otherwise every month that ended before ``cutoff_date``.
    """
    out_dir = out_dir or create_scratch_folder(spark)

    def backfill() -> None:
        raw_events = read_table(spark, data_dir, "chart_events")
        past_events = raw_events.filter(
            F.col("event_time") < cutoff_date.replace(day=1)
        )
        event_months = past_events.select(
            _truncate_to_month("event_time").alias("month")
        )
        if backfill_months := months or collect_partition_values(event_months, "month"):
            backfill_event_metrics(spark, data_dir, out_dir, list(backfill_months))

    run_concurrently(
        spark, lambda: stream_event_metrics(spark, data_dir, out_dir), backfill
    )
    return read_event_metrics(spark, out_dir)


def read_event_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the stored hourly counts, with ``origin`` set to ``backfill`` or ``live``.

    A backfill replaces all live counts for its month, so only backfill months that have ended.
    """
    live = (
        _open_live_metrics(spark, out_dir)
        .read()
        .selectExpr(
            "window_start",
            "chart",
            "'live' AS origin",
            "n_views",
            "n_clicks",
            "0L AS n_late",
        )
    )
    history_table = open_history(spark, out_dir)
    if not history_table.exists():
        return live
    history = history_table.read()
    live_only = live.filter(
        ~_truncate_to_month("window_start").isin(
            list(collect_partition_values(history, "month"))
        )
    )
    return live_only.union(
        history.withColumn("origin", F.lit("backfill")).select(*live.columns)
    )


def _open_live_metrics(spark: SparkSession, out_dir: str) -> KeyedTable:
    path = f"{out_dir}/live_event_metrics"
    return KeyedTable(spark, path, METRICS_SCHEMA, ["window_start", "chart"])


def _truncate_to_month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")
