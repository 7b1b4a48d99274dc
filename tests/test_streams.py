"""Streaming results match batch results regardless of input order, batching and restarts."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside import jobs, streaming
from quayside.equivalent_sql import build_query
from quayside.sinks.bucketed import BucketedTable
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.streaming.events import read_event_metrics
from quayside.streaming.runner import TriggerConfig
from tests import brute_force
from tests.league_feeds import a_standings, make_feed_response, run
from tests.support import (
    START,
    assert_has_records,
    assert_matches_sql,
    at,
    make_event,
    land,
    landed,
    make_response,
    sample_dir,
    run_cases_concurrently,
    tuples,
)

# Stream name -> (source table, static tables, output table for failure injection).
STREAMS = {
    "stream_price_report": ("api_responses", [], "live_price_report"),
    "stream_current_standings": (
        "api_responses",
        ["team_aliases"],
        "live_standings/league_a",
    ),
    "stream_campaign_spend": ("ad_feed", ["ad_units"], "campaign_spend"),
    "stream_event_dedup": ("chart_events", [], "unique_events"),
    "stream_event_metrics": ("chart_events", [], "live_event_metrics"),
    "stream_run_health": ("run_log", [], "run_records"),
    "stream_event_enrich": ("chart_events", ["site_users", "affiliate_links"], None),
    "stream_event_enrich_fresh": (
        "chart_events",
        ["site_users", "affiliate_links"],
        None,
    ),
    "stream_audience_metrics": ("site_users", ["chart_events"], "audience_metrics"),
}


@pytest.fixture(scope="module")
def stopping_after():
    """Yield a context manager that injects and expects a stream failure after a write to a path."""
    failure_paths = set()

    def with_injected_failure(write):
        def write_and_fail(sink, *args, **kwargs):
            write(sink, *args, **kwargs)
            if sink.path in failure_paths:
                raise RuntimeError("stopped by the test")

        return write_and_fail

    @contextmanager
    def fail_after_write(path):
        failure_paths.add(path)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield
        failure_paths.remove(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "merge", with_injected_failure(KeyedTable.merge))
        patch.setattr(
            BucketedTable, "merge", with_injected_failure(BucketedTable.merge)
        )
        patch.setattr(AppendLog, "append", with_injected_failure(AppendLog.append))
        yield fail_after_write


def remove_last_batch_commit(out):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for checkpoint_dir in Path(out, "progress").iterdir():
        commits_dir = checkpoint_dir / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def copy_sample(data, *table_names):
    for name in table_names:
        land(data, name, landed(sample_dir("sf0.01"), name))


@pytest.fixture(scope="module")
def interrupted_runs(spark, request, tmp_path_factory, stopping_after):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        source, static_tables, failure_table = STREAMS[name]
        stream = getattr(streaming, name)
        data = f"{base_dir}/{name}"
        out = f"{base_dir}/{name}_out"
        copy_sample(data, *static_tables)
        rows = landed(
            sample_dir("sf0.001" if source == "chart_events" else "sf0.01"), source
        )
        random.Random(5).shuffle(rows)
        stream(spark, land(data, source, rows[0::3]), out)
        remove_last_batch_commit(out)
        stream(spark, data, out)
        land(land(data, source, rows[1::3]), source, rows[2::3])
        if failure_table:
            with stopping_after(f"{out}/{failure_table}"):
                stream(spark, data, out, TriggerConfig(files_per_batch=1))
        return stream(spark, data, out, TriggerConfig(files_per_batch=1)), data

    yield from run_cases_concurrently(request, run_with_restarts)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_with_out_of_order_input_and_restarts(
    interrupted_runs, request, name
):
    result_df, data = interrupted_runs[request.node.name].result()
    assert assert_matches_sql(result_df, build_query(name), data) > 0


def test_streamed_listings_match_batch_triage(spark, data, out, stopping_after):
    copy_sample(data, "job_store")
    pages = landed(sample_dir("sf0.01"), "crawl_pages")
    median_run_id = sorted(page["run_id"] for page in pages)[len(pages) // 2]
    land(
        data, "crawl_pages", [page for page in pages if page["run_id"] < median_run_id]
    )
    for table in ("outbox", "job_store"):
        with stopping_after(f"{out}/{table}"):
            streaming.stream_listings(spark, data, out)
    land(
        data, "crawl_pages", [page for page in pages if page["run_id"] >= median_run_id]
    )
    expected = brute_force.triage(pages, landed(data, "job_store"))
    assert_has_records(streaming.stream_listings(spark, data, out), expected)


def test_report_rows_are_deleted_when_ticker_changes_to_currency_without_rates(
    spark, data, out
):
    def make_ticker_response(currency, **columns):
        return make_response(
            "ticker", "A", {"results": {"currency_name": currency}}, **columns
        )

    def ingest(*responses):
        report = streaming.stream_price_report(
            spark, land(data, "api_responses", responses), out
        )
        return tuples(report, "ticker_currency", "currency_price")

    quote = make_response(
        "quote", "A", {"symbol": "A", "from": "2025-01-06", "open": 1, "close": 2}
    )
    rates = make_response(
        "rates", "USD", {"rates": {"EUR": 3}}, request_date=START.date()
    )
    assert ingest(quote, make_ticker_response("usd"), rates) == [("USD", 3), ("USD", 6)]
    refetched = rates | {"response_id": -1, "fetched_at": at(hours=1)}
    assert ingest(make_ticker_response("gbp", fetched_at=at(days=-1)), refetched) == [
        ("USD", 3),
        ("USD", 6),
    ]
    assert spark.read.parquet(
        str(max(Path(out, "live_price_report").iterdir()))
    ).isEmpty()
    assert ingest(make_ticker_response("gbp")) == []


def test_standings_fall_back_to_previous_run_when_correction_is_empty(spark, data, out):
    def ingest(*responses):
        standings_df = streaming.stream_current_standings(
            spark, land(data, "api_responses", responses), out
        )
        return tuples(standings_df, "source", "run_id", "team_name")

    land(data, "team_aliases", [])
    initial_responses = [*run(1, "old", season=None), *run(2, "new", season=None)]
    assert ingest(*initial_responses) == [
        ("league_a", 2, "New"),
        ("league_b", 2, "New"),
    ]
    empty_correction = make_feed_response(2, "a_standings", a_standings(), season=None)
    assert ingest(empty_correction) == [("league_a", 1, "Old"), ("league_b", 2, "New")]


def test_late_events_are_quarantined_until_backfill(spark, data, out):
    late = make_event("click", 1, START, received_at=at(hours=1, microseconds=1))
    land(
        data,
        "chart_events",
        [make_event("view", 1, START, received_at=at(hours=1)), late, late],
    )
    assert tuples(streaming.stream_event_metrics(spark, data, out)) == [
        (START, "plans", 1, 0)
    ]
    assert tuples(spark.read.parquet(f"{out}/late_events"), "event_id") == [
        (late["event_id"],)
    ]
    assert tuples(read_event_metrics(spark, out)) == [(START, "plans", "live", 1, 0, 0)]
    jobs.backfill_event_metrics(spark, data, out)
    assert tuples(read_event_metrics(spark, out)) == [
        (START, "plans", "backfill", 1, 1, 1)
    ]


def test_serves_backfilled_metrics_for_past_months_and_live_metrics_after(
    spark, data, out
):
    february = at(days=53, hours=11)
    march = at(days=53, hours=12)
    rows = [make_event("view", 1, ts, chart=None) for ts in (february, march)]
    rows += [
        make_event("click", 1, ts, chart=None, received_at=at(days=60))
        for ts in (february, march)
    ]
    land(data, "chart_events", rows * 2)
    expected = [(february, None, "backfill", 1, 1, 1), (march, None, "live", 1, 0, 0)]
    for _ in range(2):
        assert tuples(streaming.serve_event_metrics(spark, data, out)) == expected
    metrics_df = streaming.serve_event_metrics(spark, data, out, months=[march.date()])
    assert tuples(metrics_df) == [expected[0], (march, None, "backfill", 1, 1, 1)]
