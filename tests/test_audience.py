"""Streams under which profiles change. The people here are made up for the tests."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside import streaming
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.streaming import enrichment
from quayside.streaming.audience import audience_metrics, start_audience_metrics
from quayside.streaming.runner import TriggerConfig, start
from tests.support import START, at, make_event, land, measured, tuples

TODAY = START.date()
TOMORROW = START.date() + timedelta(1)
PERIODIC_TRIGGER = TriggerConfig(every="100 milliseconds")


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", "2")


def make_profile(user_id, plan, day=0):
    person = {"name": "Ada Example", "email": "ada@mail.example", "country": "Kenya"}
    return person | {"user_id": user_id, "plan": plan, "updated_at": at(days=day)}


def test_profile_update_reassigns_user_counts_in_running_stream(spark, data, out):
    events = [
        make_event("view", 1, START),
        make_event("click", 1, START),
        make_event("view", 1, at(days=1)),
    ]
    events += [
        make_event("view", 2, START),
        make_event("view", None, START),
        make_event("View", 2, START),
    ]
    land(land(data, "site_users", []), "chart_events", [])
    query = start_audience_metrics(spark, data, out, PERIODIC_TRIGGER)

    def ingest_and_collect(table_name, *rows):
        land(data, table_name, rows)
        query.processAllAvailable()
        return tuples(audience_metrics(spark, out).read().drop("country"))

    try:
        assert ingest_and_collect("chart_events", *events) == [
            (TODAY, None, 3, 1, 2),
            (TOMORROW, None, 1, 0, 1),
        ]
        reassigned = [
            (TODAY, None, 2, 0, 1),
            (TODAY, "free", 1, 1, 1),
            (TOMORROW, "free", 1, 0, 1),
        ]
        assert ingest_and_collect("site_users", make_profile(1, "free")) == reassigned
        assert (
            ingest_and_collect(
                "site_users", make_profile(1, "free"), make_profile(1, "older", -1)
            )
            == reassigned
        )
        updated = ingest_and_collect(
            "chart_events", *events, make_event("click", 1, at(days=1))
        )
        assert updated == [*reassigned[:2], (TOMORROW, "free", 1, 1, 1)]
    finally:
        query.stop()
    output_bytes = b"".join(
        file.read_bytes() for file in Path(out).rglob("*") if file.is_file()
    )
    assert (
        b"Kenya" in output_bytes
        and b"Ada" not in output_bytes
        and b"mail.example" not in output_bytes
    )


def test_profile_update_does_not_scan_events_or_other_users(spark, data, out):
    events = [make_event("view", max(n - 50_000, 0), START) for n in range(100_000)]
    land(land(data, "site_users", []), "chart_events", events)
    streaming.stream_audience_metrics(spark, data, out)
    with measured(spark) as cost:
        land(data, "site_users", [make_profile(0, "pro")])
        metrics_df = streaming.stream_audience_metrics(spark, data, out)
    expected = [(None, 49_999, 49_999), ("pro", 50_001, 1)]
    assert tuples(metrics_df, "plan", "n_views", "n_users") == expected
    assert cost.read_rows < 5000 and cost.shuffled_rows < 100


def test_history_is_not_shuffled_on_new_events_or_rewritten_on_profile_updates(
    spark, data, out
):
    users = range(100)
    history = [
        make_event("view", user, at(days=day)) for user in users for day in range(200)
    ]
    land(land(data, "site_users", []), "chart_events", history)
    streaming.stream_audience_metrics(spark, data, out)
    with measured(spark) as events_cost:
        land(
            data,
            "chart_events",
            [make_event("view", user, at(days=200)) for user in users],
        )
        streaming.stream_audience_metrics(spark, data, out)
    with measured(spark) as profiles_cost:
        land(data, "site_users", [make_profile(user, "pro") for user in users])
        metrics_df = streaming.stream_audience_metrics(spark, data, out)
    assert tuples(metrics_df, "plan", "n_views", "n_users") == [("pro", 100, 100)] * 201
    assert events_cost.shuffled_rows < 2000 and profiles_cost.written_rows < 2000


def test_batch_is_counted_exactly_once_despite_failure_after_each_write(
    spark, data, out, monkeypatch
):
    def inject_failure(write):
        def write_then_fail_once(sink, *args, **kwargs):
            write(sink, *args, **kwargs)
            if (step := (sink.path, kwargs.get("label"))) not in failed_steps:
                failed_steps.add(step)
                raise RuntimeError("stopped by the test")

        return write_then_fail_once

    failed_steps = set()
    initial_events = [make_event("view", 1, START), make_event("view", None, START)]
    land(
        land(data, "site_users", [make_profile(1, "free")]),
        "chart_events",
        initial_events,
    )
    streaming.stream_audience_metrics(spark, data, out)
    new_events = [
        make_event("click", 1, START),
        make_event("click", None, START),
        make_event("view", 1, at(days=1)),
    ]
    land(
        land(data, "site_users", [make_profile(1, "pro", 1)]),
        "chart_events",
        initial_events + new_events * 2,
    )
    monkeypatch.setattr(KeyedTable, "merge", inject_failure(KeyedTable.merge))
    monkeypatch.setattr(
        AppendLog, "append_unseen", inject_failure(AppendLog.append_unseen)
    )
    for _ in range(5):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            streaming.stream_audience_metrics(spark, data, out)
    expected = [
        (TODAY, None, 1, 1, 0),
        (TODAY, "pro", 1, 1, 1),
        (TOMORROW, "pro", 1, 0, 1),
    ]
    assert (
        tuples(streaming.stream_audience_metrics(spark, data, out).drop("country"))
        == expected
    )


@pytest.mark.parametrize(
    ("refresh", "second"), [(False, (False, None, None)), (True, (True, "pro", "Shop"))]
)
def test_metadata_is_reloaded_between_batches_only_when_refresh_is_enabled(
    spark, data, out, monkeypatch, refresh, second
):
    def run_with_metadata_update(writers, out_dir, trigger):
        ((name, writer),) = writers.items()
        query = start(writer, out_dir, name, trigger)
        try:
            query.processAllAvailable()
            land(
                data, "site_users", [make_profile(1, "pro", 1), make_profile(1, "free")]
            )
            land(
                data, "affiliate_links", [{"link_id": 1, "url": "", "partner": "Shop"}]
            )
            query.processAllAvailable()
            land(data, "chart_events", [make_event("click", 1, START, link_id=1)])
            query.processAllAvailable()
        finally:
            query.stop()

    land(land(data, "site_users", []), "affiliate_links", [])
    land(data, "chart_events", [make_event("click", 1, START, link_id=1)])
    monkeypatch.setattr(enrichment, "run", run_with_metadata_update)
    enriched_df = streaming.stream_event_enrich(
        spark, data, out, PERIODIC_TRIGGER, refresh
    )
    rows = tuples(enriched_df, "event_id", "known_user", "plan", "partner")
    assert [row[1:] for row in rows] == [(False, None, None), second]
