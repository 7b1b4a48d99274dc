import uuid
from datetime import UTC, datetime, timedelta

import pytest

from quayside import jobs
from quayside.equivalent_sql import build_query
from quayside.jobs.listing_store import open_store
from quayside.jobs.warehouse import register_tables
from quayside.sinks.bucketed import BUCKET_ROWS_SETTING
from tests.support import (
    START,
    with_odd_sample,
    make_event,
    land,
    make_listing,
    measured,
    collect_records,
    make_reply,
    run_sql,
    sample_dir,
    tuples,
)
from tests.test_listings import make_crawl_pages, land_crawls


@pytest.fixture(autouse=True)
def database(spark):
    name = f"warehouse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("sample", with_odd_sample("sf0.001"))
def test_published_table_stats_match_load_results(spark, sample):
    data_dir = sample_dir(sample)
    standings_sql = f"FROM ({build_query('standings_warehouse_load')}) WHERE source ="
    expected_tables = {
        "jobs": jobs.upsert_listings(spark, data_dir).toArrow(),
        "stock_daily_price": run_sql(build_query("daily_price_fact_load"), data_dir),
        "standings_a": run_sql(f"{standings_sql} 'league_a'", data_dir),
        "standings_b": run_sql(f"{standings_sql} 'league_b'", data_dir),
    }
    assert tuples(jobs.publish_warehouse_tables(spark, data_dir)) == sorted(
        (name, column, len(values), values.count(None), len(set(values) - {None}))
        for name, table in expected_tables.items()
        for column, values in table.to_pydict().items()
    )


def test_empty_tables_accept_inserts_with_defaults_and_reflect_later_loads(
    spark, data, out
):
    for name in ("crawl_pages", "api_responses", "team_aliases"):
        land(data, name, [])
    column_stats = tuples(jobs.publish_warehouse_tables(spark, data, out))
    assert len(column_stats) == 55 and {row[2:] for row in column_stats} == {(0, 0, 0)}

    spark.sql(
        "INSERT INTO jobs (job_id, title, company, link) VALUES ('1', 'T', 'C', 'L')"
    )
    spark.sql("INSERT INTO jobs (job_id, status, created_at) VALUES ('2', NULL, NULL)")
    spark.sql("INSERT INTO standings_b (league, team_id) VALUES ('L1', '7')")
    jobs.upsert_listings(
        spark, land_crawls(data, make_crawl_pages(1, {"2": "Go", "3": "Rust"})), out
    )
    listings_df = spark.sql(
        "SELECT job_id, status, description, created_at IS NULL FROM jobs"
    )
    assert tuples(listings_df) == [
        ("1", "scraped", None, False),
        ("2", None, "Go", True),
        ("3", "scraped", "Rust", False),
    ]
    timestamps_sql = """SELECT updated_at FROM jobs WHERE job_id = '1'
        UNION ALL SELECT ingested_at FROM standings_b"""
    ages = [datetime.now(UTC) - ts for (ts,) in tuples(spark.sql(timestamps_sql))]
    assert len(ages) == 2 and max(ages) < timedelta(hours=1)

    rows_before = collect_records(spark.table("jobs").drop("segment").orderBy("job_id"))
    jobs.publish_warehouse_tables(spark, data, out)
    assert (
        collect_records(spark.table("jobs").drop("segment").orderBy("job_id"))
        == rows_before
    )


def test_output_tables_are_registered_under_base_names(spark, data, out):
    land(data, "chart_events", [make_event("view", 1, START)])
    jobs.backfill_event_metrics(spark, data, out)
    assert register_tables(spark, out) == ["event_metrics_history"]
    assert [table.name for table in spark.catalog.listTables()] == [
        "event_metrics_history"
    ]
    assert tuples(spark.sql("SELECT n_views FROM event_metrics_history")) == [(1,)]


def test_small_listing_batches_avoid_full_table_scan(spark, data, setting):
    setting(BUCKET_ROWS_SETTING, "1000")
    template_df = spark.createDataFrame([make_listing("")]).drop("job_id")
    open_store(spark, data, data).merge(
        template_df.selectExpr("*", "explode(sequence(1, 64000)) AS job_id")
    )
    land_crawls(data, make_crawl_pages(1, {"7": "Go", "70000": "Rust"}))
    land(
        data,
        "model_replies",
        [make_reply("score", job_id, {"match_score": 9}) for job_id in "78"],
    )
    with measured(spark) as metrics:
        assert tuples(jobs.ingest_new_listings(spark, data), "job_id") == [("70000",)]
        jobs.upsert_listings(spark, data, data)
        jobs.apply_model_scores(spark, data, data)
        assert tuples(jobs.lookup_listings(spark, data), "match_score") == [(9,), (9,)]
    assert metrics.read_rows < 32_000 and metrics.written_rows < 5000
