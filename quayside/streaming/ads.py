"""Incrementally update campaign totals from a stream of ad restatements."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.ads import quarantine_invalid_rows
from quayside.operators.dedup import filter_newer
from quayside.operators.execution import materialize, run_concurrently
from quayside.operators.joins import get_distinct_keys
from quayside.plans import ads
from quayside.session import create_scratch_folder
from quayside.sinks.keyed import KeyedTable
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches
from quayside.streaming.totals import merge_and_update_totals

SPEND_SCHEMA = """
    campaign_id BIGINT, n_ads BIGINT, impressions BIGINT, clicks BIGINT, cost DECIMAL(20,2)"""

_AD_SCHEMA = """
    ad_id BIGINT, loaded_at TIMESTAMP, campaign_id BIGINT, impressions INT, clicks INT,
    cost DECIMAL(10,2)"""


def stream_campaign_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``campaign_spend``: campaign totals over the latest valid version of each ad.

    If a restatement changes an ad's campaign, its metrics move to the new campaign. Each batch
    looks up only its own ads and applies their deltas to the totals. Invalid rows are written to
    ``ads_quarantine``.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    units = read_table(spark, data_dir, "ad_units")
    ad_state = KeyedTable(
        spark, f"{out_dir}/state/ads", _AD_SCHEMA, ["ad_id"], indexed=True
    )
    spend = KeyedTable(
        spark, f"{out_dir}/campaign_spend", SPEND_SCHEMA, ["campaign_id"]
    )

    def update_spend(validated: DataFrame) -> None:
        latest = ads.get_latest_versions(validated).select(*ad_state.schema.names)
        existing = ad_state.find(get_distinct_keys(validated, ad_state.keys))
        updates = materialize(
            filter_newer(latest, existing, ad_state.keys, ["loaded_at"])
        )
        replaced = updates.filter("replaced IS NOT NULL").select("replaced.*")
        merge_and_update_totals(
            ad_state,
            updates,
            spend,
            _signed_spend_deltas(updates, 1).union(_signed_spend_deltas(replaced, -1)),
        )

    def process_batch(batch: DataFrame) -> None:
        validated = materialize(ads.validate_feed(batch, units))
        run_concurrently(
            spark,
            lambda: update_spend(validated),
            lambda: quarantine_invalid_rows(validated, out_dir),
        )

    feed = stream_table(spark, data_dir, "ad_feed", pace.files_per_batch)
    run_batches(feed, process_batch, out_dir, "campaign_spend", pace)
    return spend.read()


def _signed_spend_deltas(versions: DataFrame, sign: int) -> DataFrame:
    metric_exprs = [
        f"{sign} * {name} AS {name}" for name in ("impressions", "clicks", "cost")
    ]
    return versions.selectExpr("campaign_id", f"{sign} AS n_ads", *metric_exprs)
