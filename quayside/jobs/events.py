"""Comparison-chart event jobs: batch load, hourly history, sessionization, export and reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.constraints import filter_invalid, filter_valid
from quayside.operators.execution import materialize_with_totals, run_concurrently
from quayside.plans import event_reports, events, sessions
from quayside.session import create_scratch_folder
from quayside.sinks.files import overwrite_and_count, overwrite_table
from quayside.sinks.published import PublishedTable
from quayside.sources.tables import read_table

HISTORY_SCHEMA = """
    window_start TIMESTAMP, chart STRING, n_views BIGINT, n_clicks BIGINT, n_late BIGINT,
    month DATE"""
SECRET_CONFIG_KEY = "spark.quayside.pseudonym.secret"


class RowCountError(RuntimeError):
    """Raised when a load's output row counts do not reconcile with its input row count."""


def open_history(spark: SparkSession, out_dir: str) -> PublishedTable:
    """The table ``event_metrics_history`` beneath ``out_dir``, partitioned by month."""
    name = "event_metrics_history"
    return PublishedTable(spark, f"{out_dir}/{name}", name, HISTORY_SCHEMA, "month")


def open_sessions(spark: SparkSession, out_dir: str) -> PublishedTable:
    """Open the ``chart_sessions`` table under ``out_dir``."""
    name = "chart_sessions"
    return PublishedTable(spark, f"{out_dir}/{name}", name, sessions.SESSION_SCHEMA)


def events_batch_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, add metadata and user segments, and overwrite the ``events`` table.

    The table is partitioned by day. Also overwrites ``user_segments`` and ``events_quarantine``
    (events missing a time or type). Raises ``RowCountError`` unless the stored, quarantined and
    duplicate counts, which are collected during the writes, add up to the raw row count.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    raw, users, links = _read_inputs(spark, data_dir)
    duplicate_count_expr = F.expr("nvl(sum(copies), 0) AS n_repeated")
    validated, totals = materialize_with_totals(
        events.validate_events(raw), duplicate_count_expr
    )
    n_duplicates = totals["n_repeated"]

    def write_segments_and_events() -> tuple[DataFrame, int]:
        user_segments = events.segments(validated, events.get_latest_profiles(users))
        user_segments = overwrite_table(user_segments, f"{out_dir}/user_segments")
        cleaned = events.clean(filter_valid(validated), user_segments, links)
        return overwrite_and_count(cleaned, f"{out_dir}/events", "event_date")

    (stored, n_stored), (_, n_quarantined), n_raw = run_concurrently(
        spark,
        write_segments_and_events,
        lambda: overwrite_and_count(
            filter_invalid(validated), f"{out_dir}/events_quarantine"
        ),
        raw.count,
    )
    if n_raw != n_stored + n_quarantined + n_duplicates:
        raise RowCountError(
            f"{n_raw} raw rows, but {n_stored} stored, {n_quarantined} quarantined"
            f" and {n_duplicates} repeated"
        )
    return stored.select(*events.CLEAN_COLUMNS)


def backfill_event_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Recompute ``event_metrics_history``, the hourly counts with late events included.

    Only the given months, each named by any of its days, are replaced; none given means all.
    """
    table = open_history(spark, out_dir or create_scratch_folder(spark))
    raw = read_table(spark, data_dir, "chart_events")
    month_starts = {month.replace(day=1) for month in months}
    if month_starts:
        start = F.lit(min(month_starts))
        end = F.add_months(F.lit(max(month_starts)), 1)
        raw = raw.filter((F.col("event_time") >= start) & (F.col("event_time") < end))
    month = F.trunc(F.to_date("window_start"), "month")
    history = events.compute_hourly_counts(
        events.with_event_hour(raw).distinct()
    ).withColumn("month", month)
    if month_starts:
        table.replace_partitions(history, month_starts)
    else:
        table.replace(history)
    return table.read().drop("month")


def chart_sessions_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = sessions.GAP_MINUTES,
) -> DataFrame:
    """Overwrite ``chart_sessions`` with each user's sessions, including entry point and conversion.

    A session ends only after more than ``gap_minutes`` of inactivity. All sessions are recomputed,
    so no stale rows remain when late events extend or merge sessions.
    """
    table = open_sessions(spark, out_dir or create_scratch_folder(spark))
    raw = read_table(spark, data_dir, "chart_events")
    table.replace(sessions.sessionize(raw, timedelta(minutes=gap_minutes)))
    return table.read()


def events_private_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite ``events_export`` with events for analysts, stripped of user ids and PII.

    Users are pseudonymized with ``secret``, which defaults to the session config value
    ``spark.quayside.pseudonym.secret``.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        raise ValueError(
            f"Set {SECRET_CONFIG_KEY} to the secret that pseudonyms are made with."
        )
    raw, users, _ = _read_inputs(spark, data_dir)
    pseudonymized = events.pseudonymize_events(raw, users, secret)
    return overwrite_table(
        pseudonymized, f"{out_dir or create_scratch_folder(spark)}/events_export"
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a behavioural segment using ordered rules on their views and clicks."""
    raw, users, _ = _read_inputs(spark, data_dir)
    deduplicated = events.deduplicate_events(raw, "user_id", "event_type", "event_time")
    return events.segments(deduplicated, users.select("user_id").distinct())


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, affiliate clicks and conversion rate for each chart."""
    return event_reports.conversion_rates(read_table(spark, data_dir, "chart_events"))


def product_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks by chart and product."""
    raw, _, links = _read_inputs(spark, data_dir)
    return event_reports.compute_product_clicks(raw, links)


def attribute_clicks_to_views(
    spark: SparkSession, data_dir: str, minutes: int = event_reports.ATTRIBUTION_MINUTES
) -> DataFrame:
    """Attribute each affiliate click to a view within a lookback window of ``minutes``."""
    raw = read_table(spark, data_dir, "chart_events")
    return event_reports.attribute_clicks(raw, timedelta(minutes=minutes))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts and consistency checks for the raw event feed."""
    return event_reports.compute_quality_metrics(*_read_inputs(spark, data_dir))


def chart_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users who viewed and clicked each chart per day, per month and overall."""
    return event_reports.estimate_reach(read_table(spark, data_dir, "chart_events"))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("chart_events", "site_users", "affiliate_links")
    return [read_table(spark, data_dir, name) for name in table_names]
