"""Lifecycle of a stored listing.

The status moves from ``scraped`` to ``scored``, then to ``notified``, ``notified_console`` or
``skipped``. Functions that apply these transitions return only the changed rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.operators.execution import with_expensive_column
from quayside.operators.merge import update_by_key, upsert
from quayside.plans.scoring import DEFAULT_RULE, ScoringRule, with_rating

THRESHOLD = 8

IS_QUEUED = "status = 'scraped' AND description <> ''"
IS_ROUTABLE = "status = 'scored' AND match_score IS NOT NULL"


def with_store_defaults(crawled: DataFrame, now: datetime) -> DataFrame:
    """Add the store's remaining columns to crawled listings, with default values."""
    null_string = F.lit(None).cast("string")
    return crawled.withColumns(
        {
            "match_score": F.lit(None).cast("int"),
            "key_technologies": null_string,
            "fit_reasons": null_string,
            "action_item": null_string,
            "status": F.lit("scraped"),
            "created_at": F.lit(now),
            "updated_at": F.lit(now),
        }
    )


def refresh(stored: DataFrame, crawled: DataFrame, now: datetime) -> DataFrame:
    """Upsert crawled listings, preserving the score, status and ``created_at`` of existing rows."""
    update_cols = ["title", "company", "link", "updated_at"]
    return upsert(
        stored,
        with_store_defaults(crawled, now),
        "job_id",
        update_cols,
        unless_null=["description"],
    )


def _scored_columns() -> dict[str, Column]:
    """Return the column updates for a rule-based or model-based ``rating``."""
    return {
        "match_score": F.col("rating.match_score"),
        "key_technologies": F.to_json("rating.technologies"),
        "fit_reasons": F.col("rating.fit_reasons"),
        "action_item": F.col("rating.action_item"),
        "status": F.lit("scored"),
    }


def apply_ratings(stored: DataFrame, ratings: DataFrame, now: datetime) -> DataFrame:
    """Score the queued listings that have a ``rating`` in ``ratings``, matched on ``job_id``."""
    updates = ratings.withColumns({**_scored_columns(), "updated_at": F.lit(now)})
    return update_by_key(stored.filter(IS_QUEUED), updates, "job_id")


def _routed_columns(threshold: int, now: datetime, sent: Column) -> dict[str, Column]:
    """Return the column updates for routing. Alerts not confirmed as ``sent`` are console-only."""
    should_alert = F.col("match_score") >= threshold
    status = (
        F.when(~should_alert, "skipped")
        .when(sent, "notified")
        .otherwise("notified_console")
    )
    return {"alerted": should_alert, "status": status, "updated_at": F.lit(now)}


def route_by_receipts(
    stored: DataFrame, responses: DataFrame, threshold: int, now: datetime
) -> DataFrame:
    """Route scored listings. An alert counts as sent if it has at least one HTTP 200 receipt."""
    receipts = responses.filter(
        "source = 'chat' AND endpoint = 'send' AND status_code = 200"
    )
    sent_ids = receipts.selectExpr("request_key AS job_id", "true AS sent").distinct()
    routable = stored.filter(IS_ROUTABLE).join(sent_ids, "job_id", "left")
    return routable.withColumns(_routed_columns(threshold, now, F.col("sent"))).drop(
        "sent"
    )


def triage(
    stored: DataFrame,
    ingested: DataFrame,
    now: datetime,
    threshold: int = THRESHOLD,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Score and route newly ingested listings and stored listings that are still pending.

    In addition to the store's columns, the result has the ingesting ``run_id`` (null for stored
    listings) and the flags ``scored`` and ``alerted``, which record what this call did to each row.
    """
    backlog = stored.filter(f"({IS_QUEUED}) OR ({IS_ROUTABLE})")
    pending = with_store_defaults(ingested, now).unionByName(
        backlog, allowMissingColumns=True
    )
    rated = with_rating(
        pending.withColumn("scored", F.expr(f"({IS_QUEUED}) IS TRUE")), rule
    )
    scored = _update_where(rated, F.col("scored"), _scored_columns()).drop("rating")
    updates = _routed_columns(threshold, now, sent=F.lit(False))
    return _update_where(
        scored.withColumn("alerted", F.lit(False)), F.expr(IS_ROUTABLE), updates
    )


def _update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def stage_counts() -> list[Column]:
    """Return aggregates that count ingested, scored and notified listings in ``triage`` output."""
    return [
        F.expr("count(run_id) AS ingested"),
        F.expr("count_if(scored) AS scored"),
        F.expr("count_if(alerted) AS notified"),
    ]


def with_technologies(listings: DataFrame) -> DataFrame:
    """Parse ``key_technologies`` into ``technology_list`` and the display string ``technologies``.

    Values that are not a JSON array of strings yield a null list and are displayed unchanged.
    """
    parse_expr = js.parse("key_technologies", "VARIANT", js.strings)
    parsed = with_expensive_column(listings, "technology_list", parse_expr)
    display_text = F.coalesce(F.array_join("technology_list", ", "), "key_technologies")
    return parsed.withColumn("technologies", display_text)


def get_listings_by_id(stored: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Look up stored listings by ``job_id`` and parse their technologies."""
    matched = stored.join(
        requested_ids.select("job_id").distinct(), "job_id", "left_semi"
    )
    parsed = with_technologies(matched).withColumn(
        "n_technologies", F.array_size("technology_list")
    )
    return parsed.select(
        "job_id",
        "title",
        "company",
        "status",
        "match_score",
        "technologies",
        "n_technologies",
    )


def build_overview(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return every listing with its score, status and whether it appears in ``alerts``."""
    flagged = stored.join(
        alerts.selectExpr("job_id", "true AS alerted"), "job_id", "left"
    )
    return flagged.fillna({"alerted": False}).select(
        "job_id",
        "title",
        "company",
        "link",
        "description",
        "match_score",
        "status",
        "alerted",
    )
