"""Conversion, attribution, reach and data quality reports for chart events.

Distinct users are counted by grouping on the user first, so a hot chart or day is distributed by
user, and a hot user is partially aggregated to one row per task before any shuffle.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.execution import split_skewed_keys
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_nearest
from quayside.plans.events import (
    IS_CLICK,
    IS_COUNTABLE,
    IS_LATE,
    IS_VIEW,
    IS_VIEW_OR_CLICK,
    deduplicate_events,
    type_counts,
)

ATTRIBUTION_MINUTES = 30


def conversion_rates(events: DataFrame) -> DataFrame:
    """Compute views, clicks, their distinct users, and clicks per view by day and chart."""
    deduplicated = deduplicate_events(
        events.filter(IS_COUNTABLE),
        "to_date(event_time) AS day",
        "chart",
        "user_id",
        "event_type",
    )
    return (
        deduplicated.groupBy("day", "chart", "user_id")
        .agg(*type_counts())
        .groupBy("day", "chart")
        .agg(
            F.expr("sum(n_views) AS n_views"),
            F.expr("sum(n_clicks) AS n_clicks"),
            F.expr("count_if(user_id IS NOT NULL AND n_views > 0) AS n_viewers"),
            F.expr("count_if(user_id IS NOT NULL AND n_clicks > 0) AS n_clickers"),
        )
        .withColumn("conversion_rate", F.try_divide("n_clicks", "n_views"))
    )


def compute_product_clicks(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute clicks, distinct users, click share and clicks per chart view by chart and product.

    Views are included with a null link and user, so the events are scanned only once. Each window
    partition then holds one row per product.
    """
    deduplicated = deduplicate_events(
        events.filter(IS_VIEW_OR_CLICK),
        "chart",
        "event_type",
        f"if({IS_CLICK}, link_id, NULL) AS link_id",
        f"if({IS_CLICK}, user_id, NULL) AS user_id",
    )
    link_counts = deduplicated.groupBy("chart", "link_id", "user_id").agg(
        *type_counts()
    )
    chart_window = Window.partitionBy("chart")
    return (
        lookup_join(link_counts, links.select("link_id", "product_id"), ["link_id"])
        .groupBy("chart", "product_id")
        .agg(
            F.expr("sum(n_views) AS n_views"),
            F.expr("sum(n_clicks) AS n_clicks"),
            F.expr("count(DISTINCT user_id) AS n_users"),
        )
        .withColumn(
            "click_share",
            F.try_divide("n_clicks", F.sum("n_clicks").over(chart_window)),
        )
        .withColumn(
            "clicks_per_view",
            F.try_divide("n_clicks", F.sum("n_views").over(chart_window)),
        )
        .filter("n_clicks > 0")
        .drop("n_views")
    )


def attribute_clicks(events: DataFrame, within: timedelta) -> DataFrame:
    """Attribute each click to the user's last view of the same chart, at most ``within`` earlier.

    For non-skewed (user, chart) keys, views are shuffled once. Duplicate views do not affect the
    result, so only clicks are deduplicated. Events with skewed keys are deduplicated first, then
    bucketed into time slots.
    """
    keys = ["user_id", "chart"]
    columns = ["event_time", "event_type", *keys, "link_id"]
    with_last_view = partial(
        with_nearest,
        keys=keys,
        time="event_time",
        identity="event_id",
        seeking=F.expr(IS_CLICK),
        sought=F.expr(IS_VIEW),
        within=within,
    )
    non_skewed, skewed = split_skewed_keys(events.filter(IS_VIEW_OR_CLICK), *keys)
    # Repartition the clicks so that no task holds them in memory alongside its sorted events.
    clicks = with_last_view(non_skewed, slot=None).repartition("event_id")
    deduplicated = deduplicate_events(clicks, *columns, "nearest_id", "gap_micros")
    return deduplicated.unionByName(
        with_last_view(deduplicate_events(skewed, *columns))
    ).selectExpr(
        "event_id AS click_id",
        "user_id",
        "chart",
        "link_id",
        "nearest_id AS view_id",
        "gap_micros DIV 1000 AS delay_ms",
    )


def compute_quality_metrics(
    events: DataFrame, users: DataFrame, links: DataFrame
) -> DataFrame:
    """Count rows, distinct events, and events failing each data quality check by arrival day.

    Events are pre-aggregated by day, user and link, so neither heavy duplication nor a hot user
    skews the joins.
    """
    row_checks = {
        "n_no_time": "event_time IS NULL",
        "n_late": IS_LATE,
        "n_future": "event_time > received_at",
        "n_other_type": f"({IS_VIEW_OR_CLICK}) IS NOT TRUE",
    }
    flagged = events.selectExpr(
        "event_id",
        "user_id",
        "link_id",
        "to_date(received_at) AS day",
        f"{IS_CLICK} AS is_click",
        *[f"{condition} AS {name}" for name, condition in row_checks.items()],
    )
    counts = (
        flagged.groupBy(*flagged.columns)
        .agg(F.expr("count(*) AS n_rows"))
        .groupBy("day", "user_id", "link_id", "is_click")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_events"),
            *[F.count_if(name).alias(name) for name in row_checks],
        )
    )
    join_checks = {
        "n_unknown_user": "user_id IS NOT NULL AND known_user IS NULL",
        "n_bad_link": "is_click AND known_link IS NULL",
    }
    known_links = links.selectExpr("link_id", "true AS known_link")
    known_users = users.selectExpr("user_id", "true AS known_user").distinct()
    return (
        lookup_join(
            lookup_join(counts, known_links, ["link_id"]), known_users, ["user_id"]
        )
        .groupBy("day")
        .agg(
            *[F.sum(name).alias(name) for name in ["n_rows", "n_events", *row_checks]],
            *[
                F.expr(f"sum(if({condition}, n_events, 0)) AS {name}")
                for name, condition in join_checks.items()
            ],
        )
    )


def estimate_reach(events: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate each chart's distinct viewers and clickers per day, per month and overall.

    The events are scanned once into daily theta sketches, which are merged for longer periods. A
    sketch is exact up to ``2 ** lg_nom_entries`` users, has about 0.8% error beyond that at the
    default size, and is unaffected by input order or duplicates.
    """
    audience_filters = {"viewers": IS_VIEW, "clickers": IS_CLICK}

    def build_sketch(name: str) -> Column:
        return F.theta_sketch_agg(
            F.when(F.expr(audience_filters[name]), F.col("user_id")), lg_nom_entries
        )

    def estimate_distinct(name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(name, lg_nom_entries))

    periods = (
        "array(date_format(day, 'yyyy-MM-dd'), date_format(day, 'yyyy-MM'), 'all')"
    )
    return (
        events.filter(f"{IS_COUNTABLE} AND user_id IS NOT NULL AND chart IS NOT NULL")
        .groupBy("chart", F.to_date("event_time").alias("day"))
        .agg(*[build_sketch(name).alias(name) for name in audience_filters])
        .selectExpr("*", f"explode({periods}) AS period")
        .groupBy("chart", "period")
        .agg(*[estimate_distinct(name).alias(name) for name in audience_filters])
    )
