"""Helpers for the listing store and its outbox, shared by all listing jobs.

Jobs that modify listings maintain the ``job_store`` table under their ``out_dir``. It is seeded
from the landed table of the same name, or starts empty if there is none. Set ``out_dir`` to the
landed tables' folder to make the changes visible to read-only listing jobs.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.operators.execution import materialize_with_totals
from quayside.plans import alerts, listings
from quayside.session import configure
from quayside.sinks.bucketed import BucketedTable
from quayside.sinks.log import AppendLog
from quayside.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)

COLUMN_DEFAULTS = {
    "status": "'scraped'",
    "created_at": "current_timestamp()",
    "updated_at": "current_timestamp()",
}


def open_store(spark: SparkSession, data_dir: str, out_dir: str) -> BucketedTable:
    """Open the listing store under ``out_dir``, named ``jobs`` in the catalog."""
    has_seed = storage.exists(spark, f"{data_dir}/job_store.parquet")
    seed = read_table(spark, data_dir, "job_store") if has_seed else None
    path = f"{out_dir}/job_store"
    return BucketedTable(
        spark, path, "jobs", SCHEMAS["job_store"], ["job_id"], COLUMN_DEFAULTS, seed
    )


def read_listings(
    spark: SparkSession, data_dir: str, job_ids: DataFrame | None = None
) -> DataFrame:
    """Read the listing store in ``data_dir`` if it exists, otherwise the landed table.

    If ``job_ids`` is provided, the store returns only those listings and scans only their buckets.
    The landed table is not filtered.
    """
    if not storage.exists(spark, f"{data_dir}/job_store"):
        return read_table(spark, data_dir, "job_store")
    store = open_store(configure(spark), data_dir, data_dir)
    return store.read() if job_ids is None else store.find(job_ids)


def open_outbox(spark: SparkSession, out_dir: str) -> AppendLog:
    """Open the outbox under ``out_dir``. It accepts at most one message per listing."""
    return AppendLog(spark, f"{out_dir}/outbox", alerts.OUTBOX_SCHEMA, ["job_id"])


def commit_listings(routed: DataFrame, store: BucketedTable, outbox: AppendLog) -> None:
    """Enqueue alerts for the routed listings, then upsert the listings into the store.

    ``routed`` must already be materialized. The outbox is written first: if the job fails between
    the writes, a rerun routes the same listings again and the outbox deduplicates their alerts.
    The reverse order would lose those alerts.
    """
    outbox.append(alerts.build_outbox_messages(routed))
    store.merge(routed)


def commit_triage(
    triaged: DataFrame, store: BucketedTable, outbox: AppendLog
) -> tuple[DataFrame, dict[str, int]]:
    """Commit triaged listings and return them with the ingested, scored and notified counts.

    The counts are collected during materialization and logged. See ``commit_listings``.
    """
    triaged, counts = materialize_with_totals(triaged, *listings.stage_counts())
    commit_listings(triaged, store, outbox)
    logger.info("Listings ingested: %d, scored: %d, notified: %d", *counts.values())
    return triaged, counts
