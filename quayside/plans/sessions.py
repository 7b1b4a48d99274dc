"""Sessionization of user view and click events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.execution import materialize, split_skewed_keys
from quayside.operators.joins import lookup_join
from quayside.plans.events import (
    IS_CLICK,
    IS_COUNTABLE,
    IS_VIEW,
    deduplicate_events,
    type_counts,
)

GAP_MINUTES = 30

SESSION_SCHEMA = """
    session_id BIGINT, user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP,
    entry_chart STRING, device STRING, n_views BIGINT, n_clicks BIGINT, n_charts BIGINT,
    converted BOOLEAN"""


def sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per user session, starting a new session after inactivity exceeding ``gap``.

    Events are ordered by time, then ID. A session takes its ID, chart and device from its first
    event, and is marked ``converted`` if a click follows a view.

    For most users, events are shuffled once by user and then processed within a single task. Events
    of skewed users, who have too many for one task, are pre-aggregated by time slot first.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros < 0:
        raise ValueError("The gap that ends a session cannot be negative.")
    countable_events = events.filter(f"{IS_COUNTABLE} AND user_id IS NOT NULL")
    regular_events, skewed_events = split_skewed_keys(countable_events, "user_id")
    return _sessionize_by_event(regular_events, gap_micros).unionByName(
        _sessionize_by_slot(skewed_events, gap_micros)
    )


def _sessionize_by_event(events: DataFrame, gap_micros: int) -> DataFrame:
    """Build sessions by sorting all of each user's events."""
    numbered_events = _with_session_number(
        _prepare_events(events), "clock", "clock", gap_micros
    )
    return _merge_partial_sessions(_build_partial_sessions(numbered_events, "session"))


def _sessionize_by_slot(events: DataFrame, gap_micros: int) -> DataFrame:
    """Build sessions without sending all of a user's or session's events to a single task.

    Events are bucketed into time slots too short to contain a session boundary, then pre-aggregated
    by slot and chart, so only the slots need sorting.
    """
    slotted_events = _prepare_events(events).withColumn(
        "slot", F.expr(f"clock - pmod(clock, {gap_micros + 1}L)")
    )
    partials = materialize(_build_partial_sessions(slotted_events, "slot"))
    return _merge_partial_sessions(
        lookup_join(
            partials,
            _assign_slot_sessions(partials, gap_micros),
            ["user_id", "slot"],
            "inner",
        )
    )


def _prepare_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``clock``, the event time in epoch microseconds."""
    deduplicated = deduplicate_events(
        events, "user_id", "event_time", "event_type", "chart", "device"
    )
    return deduplicated.withColumn("clock", F.unix_micros("event_time"))


def _build_partial_sessions(events: DataFrame, interval_col: str) -> DataFrame:
    """Aggregate events by user, chart and ``interval_col``. An interval must not span sessions."""
    return events.groupBy("user_id", interval_col, "chart").agg(
        F.expr("min(struct(event_time, event_id, chart, device)) AS entry"),
        F.expr("max(event_time) AS ended_at"),
        F.expr(f"min(if({IS_VIEW}, struct(event_time, event_id), NULL)) AS first_view"),
        F.expr(
            f"max(if({IS_CLICK}, struct(event_time, event_id), NULL)) AS last_click"
        ),
        *type_counts(),
    )


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per user and session number."""
    return (
        partials.groupBy("user_id", "session")
        .agg(
            F.expr("min(entry) AS entry"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_views) AS n_views"),
            F.expr("sum(n_clicks) AS n_clicks"),
            F.expr("count(DISTINCT chart) AS n_charts"),
            F.expr("(max(last_click) > min(first_view)) IS TRUE AS converted"),
        )
        .selectExpr(
            "entry.event_id AS session_id",
            "user_id",
            "entry.event_time AS started_at",
            "ended_at",
            "entry.chart AS entry_chart",
            "entry.device",
            "n_views",
            "n_clicks",
            "n_charts",
            "converted",
        )
    )


def _assign_slot_sessions(partials: DataFrame, gap_micros: int) -> DataFrame:
    """Assign each slot a per-user ``session`` number."""
    slots = partials.groupBy("user_id", "slot").agg(
        F.expr("unix_micros(min(entry.event_time)) AS opened"),
        F.expr("unix_micros(max(ended_at)) AS closed"),
    )
    return _with_session_number(slots, "opened", "closed", gap_micros).select(
        "user_id", "slot", "session"
    )


def _with_session_number(
    df: DataFrame, start_col: str, end_col: str, gap_micros: int
) -> DataFrame:
    """Add ``session``, a per-user running count of inactivity gaps longer than ``gap_micros``."""
    user_window = Window.partitionBy("user_id").orderBy(start_col)
    idle_micros = F.col(start_col) - F.lag(end_col).over(user_window)
    flagged = df.withColumn("after_gap", idle_micros > gap_micros)
    return flagged.withColumn("session", F.count_if("after_gap").over(user_window))
