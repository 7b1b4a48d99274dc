"""Job listing pipeline: ingest crawled pages, score and store listings, and enqueue alerts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.listing_store import (
    open_outbox,
    open_store,
    read_listings,
    commit_listings,
    commit_triage,
)
from quayside.operators.execution import materialize, run_concurrently
from quayside.plans import alerts, crawl, listing_reports, listings, replies, scoring
from quayside.session import create_scratch_folder
from quayside.sinks.files import counts_to_dataframe, overwrite_table
from quayside.sources.tables import read_table

MERGE_TIME = datetime(2025, 4, 2, tzinfo=UTC)
SCORE_DETAILS = ("key_technologies", "fit_reasons", "action_item")


def triage_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_limit: int = crawl.PAGE_LIMIT,
    threshold: int = listings.THRESHOLD,
    standby_path: str | None = None,
) -> DataFrame:
    """Ingest and score newly crawled listings, and alert on those that meet the threshold.

    Also completes work left by an interrupted run. ``standby_path`` is an optional Parquet table of
    fallback listings to ingest if a run finds nothing new. Returns the stored listings, with
    ``alerted`` flagging those that this call added to the outbox.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    triaged, _ = _run_triage(
        spark, data_dir, out_dir, page_limit, threshold, standby_path
    )
    return listings.build_overview(
        open_store(spark, data_dir, out_dir).read(), triaged.filter("alerted")
    )


def triage_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_limit: int = crawl.PAGE_LIMIT,
    threshold: int = listings.THRESHOLD,
) -> DataFrame:
    """Run ``triage_listings`` and return only the ingested, scored and notified counts.

    Counts are collected while the listings are written, so scheduled runs avoid an extra read.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    return counts_to_dataframe(
        spark, _run_triage(spark, data_dir, out_dir, page_limit, threshold)[1]
    )


def _run_triage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    page_limit: int,
    threshold: int,
    standby_path: str | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    store = open_store(spark, data_dir, out_dir)
    pages = read_table(spark, data_dir, "crawl_pages")
    ingested = crawl.ingest(
        pages, store.find(crawl.get_detail_page_ids(pages)), page_limit
    )
    if standby_path:
        fallback = spark.read.parquet(standby_path)
        ingested = crawl.add_fallback_listings(
            ingested, pages, fallback, store.find(fallback)
        )
    triaged = listings.triage(store.read(), ingested, datetime.now(UTC), threshold)
    return commit_triage(triaged, store, open_outbox(spark, out_dir))


def upsert_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = MERGE_TIME,
) -> DataFrame:
    """Upsert all crawled listings, updating their details but preserving scores and statuses.

    Merged rows are timestamped with ``as_of`` instead of the current time, so the merge is
    idempotent.
    """
    store = open_store(spark, data_dir, out_dir or create_scratch_folder(spark))
    crawled = materialize(
        crawl.get_latest_listings(read_table(spark, data_dir, "crawl_pages"))
    )
    store.merge(materialize(listings.refresh(store.find(crawled), crawled, as_of)))
    return store.read().drop(*SCORE_DETAILS)


def apply_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the store's queued listings using the hosted model's latest valid replies.

    Invalid replies are written to ``score_rejects``, and their listings stay queued.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    store = open_store(spark, data_dir, out_dir)
    score_replies = materialize(
        replies.scores(read_table(spark, data_dir, "model_replies"))
    )
    ratings = replies.get_latest_answers(score_replies, "job_id", "rating")
    updated = materialize(
        listings.apply_ratings(store.find(ratings), ratings, datetime.now(UTC))
    )
    run_concurrently(
        spark,
        lambda: store.merge(updated),
        lambda: overwrite_table(
            replies.get_rejected_replies(score_replies), f"{out_dir}/score_rejects"
        ),
    )
    technologies = updated.selectExpr(
        "job_id", "array_join(rating.technologies, ', ') AS technologies"
    )
    output_columns = [
        "status",
        "match_score",
        "technologies",
        "fit_reasons",
        "action_item",
    ]
    return (
        store.read()
        .join(technologies, "job_id", "left")
        .withColumn("updated", F.isnotnull("technologies"))
        .select("job_id", "updated", *output_columns)
    )


def route_scored_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = listings.THRESHOLD,
) -> DataFrame:
    """Route the store's scored listings by threshold and update their status from send receipts."""
    out_dir = out_dir or create_scratch_folder(spark)
    store = open_store(spark, data_dir, out_dir)
    receipts = read_table(spark, data_dir, "api_responses")
    routed = listings.route_by_receipts(
        store.read(), receipts, threshold, datetime.now(UTC)
    )
    routed = materialize(routed)
    commit_listings(routed, store, open_outbox(spark, out_dir))
    return routed.selectExpr("job_id", "match_score", "status AS new_status")


def cut_search_pages(
    spark: SparkSession, data_dir: str, page_limit: int = crawl.PAGE_LIMIT
) -> DataFrame:
    """Truncate each search's results at the first failed or empty page, or at the page limit."""
    pages = crawl.filter_by_page_limit(
        read_table(spark, data_dir, "crawl_pages"), page_limit
    )
    return crawl.truncate_at_first_gap(crawl.count_items(pages)).drop("fetched_at")


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card's id, title, company, location and clean link from search pages."""
    return crawl.extract_all_cards(read_table(spark, data_dir, "crawl_pages")).select(
        "fetch_id",
        "card_pos",
        "run_id",
        "job_id",
        "title",
        "company",
        "location",
        "link",
    )


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description text from every detail page."""
    descriptions = crawl.descriptions(read_table(spark, data_dir, "crawl_pages"))
    return descriptions.select("fetch_id", "run_id", "job_id", "description")


def ingest_new_listings(
    spark: SparkSession, data_dir: str, page_limit: int = crawl.PAGE_LIMIT
) -> DataFrame:
    """Return the crawled listings that are not yet stored, with their descriptions."""
    pages = read_table(spark, data_dir, "crawl_pages")
    existing = read_listings(spark, data_dir, crawl.get_detail_page_ids(pages))
    return crawl.ingest(pages, existing, page_limit).selectExpr(
        "job_id",
        "run_id",
        "title",
        "company",
        "link",
        "description",
        "'scraped' AS status",
    )


def ingest_with_fallback(
    spark: SparkSession,
    data_dir: str,
    fallback: DataFrame,
    page_limit: int = crawl.PAGE_LIMIT,
) -> DataFrame:
    """Return new crawled listings, plus unseen ``fallback`` listings if a run found nothing new."""
    pages = read_table(spark, data_dir, "crawl_pages")
    existing = read_listings(spark, data_dir)
    return crawl.add_fallback_listings(
        crawl.ingest(pages, existing, page_limit), pages, fallback, existing
    )


def crawl_stage_counts(
    spark: SparkSession,
    data_dir: str,
    page_limit: int = crawl.PAGE_LIMIT,
    threshold: int = listings.THRESHOLD,
) -> DataFrame:
    """Count listings per crawl run at each triage stage: found, ingested, scored and notified."""
    pages = read_table(spark, data_dir, "crawl_pages")
    existing = read_listings(spark, data_dir)
    result_pages = materialize(crawl.get_result_pages(pages, page_limit))
    ingested = crawl.find_new_listings(
        crawl.cards(result_pages), crawl.descriptions(pages), existing
    )
    triaged = listings.triage(existing, ingested, datetime.now(UTC), threshold)
    return listing_reports.compute_run_funnel(pages, result_pages, triaged)


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the queued listings by weighted keywords, with a penalty for seniority."""
    return scoring.with_rating(
        read_listings(spark, data_dir).filter(listings.IS_QUEUED)
    ).select(
        "job_id",
        "rating.match_score",
        "rating.penalized",
        F.array_join("rating.technologies", ", ").alias("key_technologies"),
        "rating.fit_reasons",
        "rating.action_item",
    )


def rule_model_agreement(
    spark: SparkSession, data_dir: str, threshold: int = listings.THRESHOLD
) -> DataFrame:
    """Measure agreement between the keyword rule and the hosted model's scores."""
    return listing_reports.compute_rule_agreement(
        read_listings(spark, data_dir), threshold
    )


def render_alerts(
    spark: SparkSession, data_dir: str, threshold: int = listings.THRESHOLD
) -> DataFrame:
    """Render a plain-text and HTML alert for each scored listing that meets the threshold."""
    scored = read_listings(spark, data_dir).filter(listings.IS_ROUTABLE)
    rendered = alerts.render(scored.filter(F.col("match_score") >= threshold))
    return rendered.select("job_id", "icon", "stack", "plain", "html")


def lookup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored listings the model was asked to score, with their technologies decoded."""
    score_replies = read_table(spark, data_dir, "model_replies").filter(
        "task = 'score'"
    )
    job_ids = score_replies.selectExpr("subject AS job_id")
    return listings.get_listings_by_id(read_listings(spark, data_dir, job_ids), job_ids)


def check_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each stored link and check whether the id it contains matches the listing's id."""
    return listing_reports.check_links(read_listings(spark, data_dir))


def technology_demand(
    spark: SparkSession, data_dir: str, threshold: int = listings.THRESHOLD
) -> DataFrame:
    """Report demand for each technology across listings and companies."""
    return listing_reports.technology_demand(read_listings(spark, data_dir), threshold)


def company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate file and repository slugs for each company and flag collisions."""
    return listing_reports.company_slugs(read_listings(spark, data_dir))
