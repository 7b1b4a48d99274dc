"""Deduplicate, enrich and aggregate tracking events from the comparison charts.

Rows that share an ``event_id`` are exact duplicates, so ``distinct`` over the id and only the
required columns removes them, mostly before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.links import without_query_or_fragment
from quayside.functions.privacy import pseudonymize
from quayside.operators.constraints import validate, not_null
from quayside.operators.dedup import keep_latest
from quayside.operators.execution import split_skewed_keys
from quayside.operators.joins import nullable_lookup_join

IS_VIEW = "event_type = 'view'"
IS_CLICK = "event_type = 'click'"
IS_VIEW_OR_CLICK = "event_type IN ('view', 'click')"
IS_COUNTABLE = f"{IS_VIEW_OR_CLICK} AND event_time IS NOT NULL"
IS_LATE = "received_at > event_time + INTERVAL 1 HOUR"

# Segment name to SQL condition. A user is assigned to the first matching segment.
SEGMENTS = {
    "frequent_clicker": "n_clicks >= 5",
    "clicker": "n_clicks >= 1",
    "viewer": "n_views >= 1",
    "inactive": "true",
}

ENRICHED_EVENT_COLUMNS = ("event_id", "event_time", "event_type", "user_id", "link_id")

CLEAN_COLUMNS = (
    "event_id",
    "event_date",
    "event_time",
    "event_type",
    "user_id",
    "chart",
    "link_id",
    "country",
    "plan",
    "partner",
    "product_name",
    "segment",
)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event, with its id and the given columns or SQL expressions."""
    return events.selectExpr("event_id", *columns).distinct()


def type_counts() -> list[Column]:
    """Return the ``n_views`` and ``n_clicks`` aggregate expressions."""
    return [
        F.expr(f"count_if({IS_VIEW}) AS n_views"),
        F.expr(f"count_if({IS_CLICK}) AS n_clicks"),
    ]


def get_latest_profiles(users: DataFrame) -> DataFrame:
    """Return each user's latest country and plan. Names and addresses are never read."""
    versions = users.select("user_id", "country", "plan", "updated_at")
    return keep_latest(versions, ["user_id"], ["updated_at"]).drop("updated_at")


def enrich(events: DataFrame, user_details: DataFrame, links: DataFrame) -> DataFrame:
    """Join user, partner and product details to events without dropping or duplicating rows."""
    with_links = nullable_lookup_join(events, links.drop("url"), "link_id", "event_id")
    return nullable_lookup_join(with_links, user_details, "user_id", "event_id")


def segments(
    events: DataFrame, users: DataFrame, rules: dict[str, str] = SEGMENTS
) -> DataFrame:
    """Compute the activity and segment of every user in ``events`` or ``users``.

    Both inputs must already be deduplicated.
    """
    activity = (
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr(f"count_if({IS_COUNTABLE} AND {IS_VIEW}) AS n_views"),
            F.expr(f"count_if({IS_COUNTABLE} AND {IS_CLICK}) AS n_clicks"),
            F.expr(f"max(if({IS_VIEW_OR_CLICK}, event_time, NULL)) AS last_seen"),
        )
    )
    all_users = activity.join(users, "user_id", "full").fillna(
        0, ["n_views", "n_clicks"]
    )
    segment = F.coalesce(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()]
    )
    return all_users.withColumn("segment", segment)


def validate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, count the duplicates in ``copies``, and flag a null time or type.

    Non-skewed users are partitioned by user, so their per-user counts are complete before the
    shuffle. Events of skewed users are distributed by event id.
    """
    keys = ["event_id", "event_time", "event_type", "user_id", "chart", "link_id"]
    n_dupes = F.expr("count(*) - 1 AS copies")
    regular, skewed = split_skewed_keys(events, "user_id")
    deduped = (
        regular.groupBy(*keys)
        .agg(n_dupes)
        .unionByName(skewed.groupBy(*keys).agg(n_dupes))
    )
    return validate(deduped, not_null(["event_time", "event_type"]))


def clean(events: DataFrame, user_segments: DataFrame, links: DataFrame) -> DataFrame:
    """Build the analytics table from valid events, adding metadata and the user's segment."""
    details = user_segments.select("user_id", "country", "plan", "segment")
    enriched = enrich(events, details, links).withColumn(
        "event_date", F.to_date("event_time")
    )
    return enriched.fillna({"segment": "anonymous"}).select(*CLEAN_COLUMNS)


def with_event_hour(events: DataFrame) -> DataFrame:
    """Return timestamped views and clicks with their hour and a late flag, keeping duplicates."""
    return events.filter(IS_COUNTABLE).selectExpr(
        "event_id",
        "date_trunc('hour', event_time) AS window_start",
        "chart",
        "event_type",
        f"{IS_LATE} AS is_late",
    )


def compute_hourly_counts(hourly_events: DataFrame) -> DataFrame:
    """Count views, clicks and late events per hour and chart.

    Expects the deduplicated output of ``with_event_hour``.
    """
    late_count = F.expr("count_if(is_late) AS n_late")
    return hourly_events.groupBy("window_start", "chart").agg(
        *type_counts(), late_count
    )


def compute_streaming_counts(
    events: DataFrame, retention: str | None = None
) -> DataFrame:
    """Count a stream's deduplicated, on-time views and clicks per hour and chart.

    Spark's state store holds the seen ids and the running counts. ``retention`` sets a watermark on
    ``received_at``: older ids are evicted from state, and events arriving behind it are dropped.
    """
    on_time = events.filter(f"{IS_COUNTABLE} AND NOT {IS_LATE}").select(
        "event_id", "received_at", "event_time", "chart", "event_type"
    )
    if retention:
        on_time = on_time.withWatermark("received_at", retention)
    return (
        on_time.dropDuplicates(["event_id", "received_at"])
        .drop("received_at")
        .groupBy(F.window("event_time", "1 hour"), "chart")
        .agg(*type_counts())
        .selectExpr("window.start AS window_start", "chart", "n_views", "n_clicks")
    )


def with_metadata(
    events: DataFrame, user_details: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the main columns of ``enrich`` plus a ``known_user`` flag."""
    known_users = user_details.select(
        "user_id", "country", "plan", F.lit(True).alias("known_user")
    )
    return enrich(events, known_users, links).selectExpr(
        *ENRICHED_EVENT_COLUMNS,
        "known_user IS TRUE AS known_user",
        "country",
        "plan",
        "partner",
        "product_id",
        "product_name",
    )


def pseudonymize_events(events: DataFrame, users: DataFrame, secret: str) -> DataFrame:
    """Deduplicate events and pseudonymize their user ids.

    Timestamps are truncated to the hour, and the referrer's query string and fragment are removed.
    """
    generalized = events.select(
        "event_id",
        F.date_trunc("hour", "event_time").alias("event_hour"),
        "user_id",
        "event_type",
        "chart",
        without_query_or_fragment("referrer").alias("referrer"),
    ).distinct()
    visitor = pseudonymize(F.col("user_id"), secret).alias("visitor")
    return nullable_lookup_join(
        generalized, get_latest_profiles(users), "user_id", "event_id"
    ).select(
        "event_id", "event_hour", visitor, "event_type", "chart", "referrer", "country"
    )
