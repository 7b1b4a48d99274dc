"""Incrementally triage listings as crawl runs arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.listing_store import open_outbox, open_store, commit_triage
from quayside.plans import crawl, listings
from quayside.session import create_scratch_folder
from quayside.sinks.files import empty_dataframe
from quayside.sources.tables import stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches


def stream_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    page_limit: int = crawl.PAGE_LIMIT,
    threshold: int = listings.THRESHOLD,
) -> DataFrame:
    """Ingest, score and route each batch of pages against the current ``job_store``.

    Runs must arrive complete and in order, so that no run is split across batches. Listings left
    pending by other jobs are processed when the stream starts. Returns the store, with
    ``alerted`` flagging the listings in the ``outbox``.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    store, outbox = open_store(spark, data_dir, out_dir), open_outbox(spark, out_dir)
    is_first_batch = True

    def process_batch(pages: DataFrame) -> None:
        nonlocal is_first_batch
        # Triage leaves no pending listings, so only the first batch needs to scan the store for them.
        backlog = (
            store.read() if is_first_batch else empty_dataframe(spark, store.row_schema)
        )
        ingested = crawl.ingest(
            pages, store.find(crawl.get_detail_page_ids(pages)), page_limit
        )
        triaged = listings.triage(backlog, ingested, datetime.now(UTC), threshold)
        commit_triage(triaged, store, outbox)
        is_first_batch = False

    pages = stream_table(spark, data_dir, "crawl_pages", trigger.files_per_batch)
    run_batches(pages, process_batch, out_dir, "listings", trigger)
    return listings.build_overview(store.read(), outbox.read())
