"""Advertising jobs: month-partitioned fact table loads, feed validation and reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.constraints import filter_invalid
from quayside.operators.execution import materialize, run_concurrently
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.plans import ad_reports, ads
from quayside.session import create_scratch_folder
from quayside.sinks.files import overwrite_table, collect_partition_values
from quayside.sinks.log import AppendLog
from quayside.sinks.published import PublishedTable
from quayside.sources.tables import SCHEMAS, read_table

FACT_SCHEMA = f"{SCHEMAS['ad_feed']}, month DATE"


def open_fact_table(spark: SparkSession, out_dir: str) -> PublishedTable:
    """Return the month-partitioned ``ads_fact`` table under ``out_dir``."""
    return PublishedTable(
        spark, f"{out_dir}/ads_fact", "ads_fact", FACT_SCHEMA, "month"
    )


def quarantine_invalid_rows(validated: DataFrame, out_dir: str) -> None:
    """Append each invalid feed row to ``ads_quarantine`` once, with the rule it violates."""
    schema = f"{FACT_SCHEMA}, broken_rule STRING"
    path = f"{out_dir}/ads_quarantine"
    log = AppendLog(validated.sparkSession, path, schema, ["ad_id", "loaded_at"])
    log.append(filter_invalid(validated).distinct())


def load_fact(feed: DataFrame, units: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``ads_fact`` with the latest valid row per ad from a full feed, and return it."""
    dangling_paths = broadcast_if_small(
        materialize(ads.find_dangling_paths(feed, units))
    )
    validated = ads.validate_feed_rows(feed, dangling_paths)
    fact = open_fact_table(feed.sparkSession, out_dir)
    run_concurrently(
        feed.sparkSession,
        lambda: fact.replace(ads.get_latest_versions(validated)),
        lambda: quarantine_invalid_rows(validated, out_dir),
    )
    return fact.read()


def refresh_fact(updates: DataFrame, units: DataFrame, out_dir: str) -> DataFrame:
    """Upsert new feed rows into ``ads_fact``, rewriting only the affected month partitions.

    Returns one row per month with ad counts before and after, the new cost, and a changed flag.
    """
    spark = updates.sparkSession
    fact = open_fact_table(spark, out_dir)
    if not fact.exists():
        raise FileNotFoundError(f"There is no ads_fact to refresh in {out_dir}")
    existing = fact.read()
    validated = materialize(ads.validate_feed(updates, units))
    changes, counts_before, _ = run_concurrently(
        spark,
        lambda: materialize(
            ads.find_restatements(existing, ads.get_latest_versions(validated))
        ),
        lambda: materialize(
            existing.groupBy("month").agg(F.expr("count(*) AS ads_before"))
        ),
        lambda: quarantine_invalid_rows(validated, out_dir),
    )
    fact.replace_partitions(
        ads.apply_restatements(existing, changes),
        collect_partition_values(changes, "month"),
    )
    return ad_reports.summarize_refresh(counts_before, changes, fact.read())


def ads_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the feed and load each ad's latest version into ``ads_fact``, partitioned by month.

    Also overwrites each hierarchy level's table in ``ad_dimensions`` and quarantines invalid rows.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    feed, units = _read_inputs(spark, data_dir)
    dimension_writers = [
        partial(
            overwrite_table,
            ads.build_dimension(units, level),
            f"{out_dir}/ad_dimensions/{level}",
        )
        for level in ads.LEVELS
    ]
    fact, *_ = run_concurrently(
        spark, lambda: load_fact(feed, units, out_dir), *dimension_writers
    )
    return fact


def ads_monthly_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply the landed feed as an incremental update to an existing ``ads_fact`` table."""
    return refresh_fact(*_read_inputs(spark, data_dir), out_dir)


def flatten_ad_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per ad, with the names of all five ancestor levels."""
    name_columns = [f"{level}_name" for level in reversed(ads.LEVELS)]
    feed, units = _read_inputs(spark, data_dir)
    enriched = lookup_join(
        _get_latest_valid_ads(feed, units),
        ads.resolve_path_names(feed, units),
        ads.PATH_COLUMNS,
    )
    return enriched.select(
        "ad_id", "ad_name", *name_columns, "impressions", "clicks", "cost"
    )


def find_ad_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned and inconsistent ids in the ad hierarchy."""
    return ads.find_orphans(*_read_inputs(spark, data_dir))


def audit_ad_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw feed violations of the fact table's key, null, length and sign constraints."""
    return ads.audit_constraints(read_table(spark, data_dir, "ad_feed"))


def ad_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up impressions, clicks and cost at every level, from individual ad to grand total."""
    return ad_reports.rollup(_get_latest_valid_ads(*_read_inputs(spark, data_dir)))


def ad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ad metrics overall, by device and by region."""
    return ad_reports.compute_monthly_trend(
        _get_latest_valid_ads(*_read_inputs(spark, data_dir))
    )


def top_campaigns(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each account's top campaigns by cost, with their share of account spend."""
    feed, units = _read_inputs(spark, data_dir)
    return ad_reports.top_campaigns(_get_latest_valid_ads(feed, units), units, places)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ad_feed"), read_table(
        spark, data_dir, "ad_units"
    )


def _get_latest_valid_ads(feed: DataFrame, units: DataFrame) -> DataFrame:
    return ads.get_latest_versions(ads.validate_feed(feed, units))
