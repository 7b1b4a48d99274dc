"""Incremental daily view, click and user counts by country and plan, with changing profiles.

Events are pre-aggregated into a *ledger* with one row of counts per user and day, so a user's rows
are bounded by the number of days regardless of event volume. Profiles are stored separately, so
new events affect only their own days, and a profile update reassigns counts without rewriting the
ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.events import IS_COUNTABLE, IS_VIEW

PROCESSED_EVENTS_SCHEMA = "event_id BIGINT, day DATE"
LEDGER_KEY = ("user_id", "day")
LEDGER_SCHEMA = "user_id BIGINT, day DATE, n_views BIGINT, n_clicks BIGINT"
PROFILE_ORDER = ("updated_at", "country", "plan")
PROFILE_SCHEMA = "user_id BIGINT, updated_at TIMESTAMP, country STRING, plan STRING"
METRICS_KEY = ("day", "country", "plan")
METRICS_SCHEMA = """
    day DATE, country STRING, plan STRING, n_views BIGINT, n_clicks BIGINT, n_users BIGINT"""


def union_events_and_profiles(events: DataFrame, users: DataFrame) -> DataFrame:
    """Union countable events with profiles. Only event rows have a non-null ``day``."""
    countable = events.filter(IS_COUNTABLE).selectExpr(
        "event_id", "user_id", "to_date(event_time) AS day", f"{IS_VIEW} AS is_view"
    )
    return countable.unionByName(
        users.select("user_id", *PROFILE_ORDER), allowMissingColumns=True
    )


def split_events_and_profiles(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``union_events_and_profiles`` back into events and profiles."""
    events = batch.filter("day IS NOT NULL").select("event_id", *LEDGER_KEY, "is_view")
    return events, batch.filter("day IS NULL").select("user_id", *PROFILE_ORDER)


def compute_user_totals(events: DataFrame) -> DataFrame:
    """Count views and clicks per user and day, ready to be merged into the ledger."""
    return events.groupBy(*LEDGER_KEY).agg(
        F.expr("count_if(is_view) AS n_views"),
        F.expr("count_if(NOT is_view) AS n_clicks"),
    )


def compute_ledger_updates(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger rows to upsert for new event ``totals``, with their deltas in ``added``.

    ``ledger`` must contain the stored rows for the users and days in ``totals``.
    """
    stored = ledger.toDF(*(f"old_{name}" for name in ledger.columns))
    joined = totals.join(
        stored, F.expr("user_id <=> old_user_id AND day = old_day"), "left"
    )
    n_users_expr = "bigint(user_id IS NOT NULL AND old_day IS NULL) AS n_users"
    return joined.selectExpr(
        *LEDGER_KEY,
        f"struct(n_views, n_clicks, {n_users_expr}) AS added",
        "n_views + nvl(old_n_views, 0) AS n_views",
        "n_clicks + nvl(old_n_clicks, 0) AS n_clicks",
    )


def compute_event_deltas(ledger_updates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sum the deltas from ``compute_ledger_updates`` by day and by the user's country and plan."""
    return _sum_deltas(
        ledger_updates.join(profiles, "user_id", "left").select(*METRICS_KEY, "added.*")
    )


def compute_profile_deltas(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the deltas that move counts from each ``replaced`` profile's group to the new one."""
    changed = profiles.filter(
        "NOT (country <=> replaced.country AND plan <=> replaced.plan)"
    )
    signed_groups = F.array(
        F.expr("struct(country, plan, 1L AS sign)"),
        F.expr("struct(replaced.country, replaced.plan, -1L AS sign)"),
    )
    joined = ledger.join(changed.select("user_id", F.inline(signed_groups)), "user_id")
    delta_exprs = (
        "sign * n_views AS n_views",
        "sign * n_clicks AS n_clicks",
        "sign AS n_users",
    )
    return _sum_deltas(joined.selectExpr(*METRICS_KEY, *delta_exprs))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_views", "n_clicks", "n_users")]
    return deltas.groupBy(*METRICS_KEY).agg(*sums)
