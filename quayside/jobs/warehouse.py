"""Load warehouse tables and register them in the catalog for SQL access."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import ads, events, league, listings, prices
from quayside.jobs.listing_store import open_store
from quayside.operators.execution import materialize, run_concurrently
from quayside.operators.profile import profile_columns
from quayside.plans.league import SOURCES
from quayside.session import configure, create_scratch_folder
from quayside.sinks.bucketed import BucketedTable


def publish_warehouse_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register and load ``jobs``, ``stock_daily_price``, ``standings_a`` and ``standings_b``.

    Missing tables are created in the session's current database. Later writes to the same
    ``out_dir`` by any job are visible under these names. Returns the row, null and distinct counts
    for each column, queried through SQL after the loads finish.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    listing_store, *_ = tables = _open_bucketed_tables(
        configure(spark), data_dir, out_dir
    )
    for table in tables:
        table.take_name()

    def load_listings() -> None:
        if not listing_store.exists():
            listing_store.replace(listing_store.read())
        listings.upsert_listings(spark, data_dir, out_dir)

    loaders = (prices.daily_price_fact_load, league.standings_warehouse_load)
    run_concurrently(
        spark,
        load_listings,
        *[partial(loader, spark, data_dir, out_dir) for loader in loaders],
    )

    def profile_table(table: BucketedTable) -> DataFrame:
        df = spark.sql(f"SELECT * EXCEPT (segment) FROM {table.catalog_name()}")
        column_stats = profile_columns(df.drop(*listings.SCORE_DETAILS))
        return column_stats.select(F.lit(table.name).alias("table_name"), "*")

    return materialize(reduce(DataFrame.union, map(profile_table, tables)))


def register_tables(spark: SparkSession, out_dir: str) -> list[str]:
    """Register the existing tables under ``out_dir`` in the catalog and return their names.

    No rows are read or written. Call this at session startup if the catalog is not persistent.
    """
    tables = [
        *_open_bucketed_tables(configure(spark), out_dir, out_dir),
        ads.open_fact_table(spark, out_dir),
        events.open_history(spark, out_dir),
        events.open_sessions(spark, out_dir),
    ]
    existing_tables = [table for table in tables if table.exists()]
    for table in existing_tables:
        table.take_name()
    return [table.name for table in existing_tables]


def _open_bucketed_tables(
    spark: SparkSession, data_dir: str, out_dir: str
) -> list[BucketedTable]:
    standings = [league.open_standings(spark, out_dir, source) for source in SOURCES]
    listing_store = open_store(spark, data_dir, out_dir)
    return [listing_store, prices.open_daily_fact(spark, out_dir), *standings]
