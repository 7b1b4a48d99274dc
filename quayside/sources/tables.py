"""Schemas and readers for landing tables, each a Parquet file or folder ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quayside import storage
from quayside.session import configure

SCHEMAS = {
    "api_responses": """
        response_id BIGINT, run_id BIGINT, source STRING, endpoint STRING, request_key STRING,
        request_date DATE, season INT, status_code INT, latency_ms INT, fetched_at TIMESTAMP,
        body STRING""",
    "team_aliases": "alias STRING, canonical STRING",
    "run_log": """
        run_id BIGINT, league STRING, started_at TIMESTAMP, processing_time_ms INT,
        api_call_count INT, error_rate DOUBLE, execution_status STRING,
        source_latency STRUCT<a_ms: INT, b_ms: INT>,
        record_counts
            STRUCT<a_raw_teams: INT, b_raw_teams: INT, a_exported: INT, b_exported: INT>""",
    "crawl_pages": """
        fetch_id BIGINT, run_id BIGINT, kind STRING, term STRING, page INT, job_id STRING,
        status_code INT, fetched_at TIMESTAMP, html STRING""",
    "job_store": """
        job_id STRING, title STRING, company STRING, link STRING, description STRING,
        match_score INT, key_technologies STRING, fit_reasons STRING, action_item STRING,
        status STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
    "model_replies": """
        reply_id BIGINT, task STRING, subject STRING, status_code INT, received_at TIMESTAMP,
        body STRING""",
    "corpus_files": """
        file_id BIGINT, corpus STRING, path STRING, modified_at TIMESTAMP, content BINARY""",
    "ad_units": """
        unit_id BIGINT, unit_level STRING, unit_name STRING, account_id BIGINT,
        sub_account_id BIGINT, portfolio_id BIGINT, campaign_id BIGINT""",
    "ad_feed": """
        ad_id BIGINT, ad_name STRING, ad_group_id BIGINT, campaign_id BIGINT, portfolio_id BIGINT,
        sub_account_id BIGINT, account_id BIGINT, bid DECIMAL(10,2), label STRING,
        impressions INT, clicks INT, cost DECIMAL(10,2), device STRING, geo STRING,
        click_date DATE, view_date DATE, loaded_at TIMESTAMP""",
    "chart_events": """
        event_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, user_id BIGINT,
        event_type STRING, chart STRING, link_id BIGINT, device STRING, referrer STRING""",
    "site_users": """
        user_id BIGINT, name STRING, email STRING, country STRING, plan STRING,
        updated_at TIMESTAMP""",
    "affiliate_links": """
        link_id BIGINT, url STRING, partner STRING, product_id BIGINT, product_name STRING""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "customer": "c_custkey BIGINT, c_nationkey INT",
    "nation": "n_nationkey INT, n_name STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream, oldest files first."""
    if not storage.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"There is no landed table {name} in {data_dir}")
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob: a plain path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
