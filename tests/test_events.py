from collections import defaultdict
from datetime import date

import pytest

from quayside import jobs, streaming
from quayside.jobs.events import SECRET_CONFIG_KEY, RowCountError
from quayside.plans import event_reports
from tests.support import (
    START,
    at,
    data_files,
    make_event,
    land,
    landed,
    sample_dir,
    tuples,
)


@pytest.fixture(autouse=True)
def metadata(data):
    # Synthetic user record.
    user = {
        "user_id": 1,
        "name": "Ada",
        "country": "Kenya",
        "plan": "free",
        "updated_at": START,
    }
    land(data, "site_users", [user, user | {"plan": None, "updated_at": at(days=1)}])
    land(
        data,
        "affiliate_links",
        [{"link_id": 1, "url": "https://shop.example", "partner": "Shop"}],
    )


def test_batch_load_accounts_for_all_rows_and_is_idempotent(
    spark, data, out, either_kind_of_key
):
    valid_events = [
        make_event("click", 1, START, link_id=1),
        make_event("view", None, START),
        make_event("View", 2, START),
    ]
    invalid_events = [make_event(None, 1, START), make_event("view", 1, None)]
    land(data, "chart_events", (valid_events + invalid_events) * 2)
    for _ in range(2):
        stored_df = jobs.events_batch_load(spark, data, out)
        assert tuples(
            stored_df, "user_id", "country", "plan", "partner", "segment"
        ) == [
            (None, None, None, None, "anonymous"),
            (1, "Kenya", None, "Shop", "clicker"),
            (2, None, None, None, "inactive"),
        ]
    assert data_files(f"{out}/events") == data_files(
        f"{out}/events/event_date=2025-01-06"
    )
    quarantined = tuples(spark.read.parquet(f"{out}/events_quarantine"), "event_id")
    assert quarantined == [(row["event_id"],) for row in invalid_events]
    assert not {"name", "email"} & set(
        spark.read.parquet(f"{out}/user_segments").columns
    )


def test_batch_load_keeps_distinct_rows_with_same_event_id(
    spark, data, out, either_kind_of_key
):
    event = make_event("view", 1, START, event_id=1)
    land(
        data,
        "chart_events",
        [event, event, event | {"user_id": None}, event | {"chart": None}],
    )
    assert tuples(
        jobs.events_batch_load(spark, data, out), "user_id", "chart", "segment"
    ) == [
        (None, "plans", "anonymous"),
        (1, None, "viewer"),
        (1, "plans", "viewer"),
    ]


def test_batch_load_raises_on_join_fanout(spark, data, out):
    land(data, "affiliate_links", [{"link_id": 1, "url": "https://second.example"}])
    land(data, "chart_events", [make_event("click", 1, START, link_id=1)])
    with pytest.raises(RowCountError, match="1 raw rows, but 2 stored"):
        jobs.events_batch_load(spark, data, out)


def test_backfill_counts_late_events_and_overwrites_only_requested_months(
    spark, data, out
):
    february = at(days=30)
    on_time = make_event("view", 1, START, received_at=at(hours=1))
    land(data, "chart_events", [on_time, on_time, make_event("view", 1, february)])
    jobs.backfill_event_metrics(spark, data, out)
    late = make_event(
        "click", 1, at(minutes=59), received_at=at(minutes=119, microseconds=1)
    )
    land(
        data,
        "chart_events",
        [late, make_event("view", 1, at(hours=1)), make_event("view", 1, february)],
    )
    assert tuples(
        jobs.backfill_event_metrics(spark, data, out, months=[date(2025, 1, 31)])
    ) == [
        (START, "plans", 1, 1, 1),
        (at(hours=1), "plans", 1, 0, 0),
        (february, "plans", 1, 0, 0),
    ]


def test_private_export_pseudonymizes_user_ids_with_secret(spark, data, out, setting):
    referrer = "https://blog.example/post?from=ada@mail.example"
    rows = [
        make_event("view", user, at(minutes=59), referrer=referrer)
        for user in (1, 1, 2, None)
    ]
    land(data, "chart_events", rows * 2)
    with pytest.raises(ValueError, match=SECRET_CONFIG_KEY):
        jobs.events_private_export(spark, data, out)

    def run_export(**options):
        return tuples(jobs.events_private_export(spark, data, out, **options))

    # Dummy secrets, for testing only.
    setting(SECRET_CONFIG_KEY, "first")
    exported = run_export()
    pseudonyms = [row[2] for row in exported]
    assert exported[0][1:] == (
        START,
        pseudonyms[0],
        "view",
        "plans",
        "https://blog.example/post",
        "Kenya",
    )
    assert pseudonyms[0] == pseudonyms[1] != pseudonyms[2] and pseudonyms[3:] == [None]
    assert run_export(secret="first") == exported
    assert run_export(secret="second")[0][2] not in pseudonyms
    assert "user_id" not in spark.read.parquet(f"{out}/events_export").columns


def test_reach_is_exact_for_small_audiences(spark):
    data_dir = sample_dir("sf0.01")
    audiences = defaultdict(lambda: {"view": set(), "click": set()})
    for row in landed(data_dir, "chart_events"):
        has_required_fields = None not in (
            row["event_time"],
            row["user_id"],
            row["chart"],
        )
        if has_required_fields and row["event_type"] in ("view", "click"):
            for period in (
                f"{row['event_time']:%Y-%m-%d}",
                f"{row['event_time']:%Y-%m}",
                "all",
            ):
                audiences[row["chart"], period][row["event_type"]].add(row["user_id"])
    expected = [
        (*key, len(users["view"]), len(users["click"]))
        for key, users in audiences.items()
    ]
    assert tuples(jobs.chart_reach_approx(spark, data_dir)) == sorted(expected)


def test_reach_is_within_tolerance_for_large_audiences_and_ignores_duplicates(spark):
    views_df = spark.range(300_000).selectExpr(
        "id DIV 2 AS user_id",
        "timestamp_seconds(id % 3 * 86400) AS event_time",
        "'view' AS event_type",
        "'plans' AS chart",
    )
    reach = tuples(event_reports.estimate_reach(views_df))
    for _, period, viewers, clickers in reach:
        assert viewers == pytest.approx(
            100_000 if len(period) == 10 else 150_000, rel=0.05
        )
        assert clickers == 0
    assert (
        tuples(event_reports.estimate_reach(views_df.union(views_df).repartition(3)))
        == reach
    )


def test_conversion_rate_deduplicates_events_and_can_exceed_one(spark, data):
    rows = [
        make_event("view", 1, START),
        *(make_event("click", user, START) for user in (1, 1, None)),
    ]
    rows += [
        make_event("click", 2, at(hours=12), chart=None),
        make_event("View", 3, START),
    ]
    land(data, "chart_events", [*rows, *rows, make_event("view", 4, None)])
    assert tuples(jobs.conversion_rates(spark, data)) == [
        (START.date(), "plans", 1, 3, 1, 1, 3),
        (at(days=1).date(), None, 0, 1, 0, 1, None),
    ]


def test_frequent_clicker_segment_requires_five_timestamped_clicks(spark, data):
    rows = [
        make_event("click", user, at(hours=n)) for user in (4, 5) for n in range(user)
    ]
    rows += [
        make_event("click", 4, None),
        make_event("view", 2, START),
        make_event("scroll", 3, START),
    ]
    land(data, "chart_events", [*rows, *rows, make_event("view", None, START)])
    assert tuples(jobs.segment_users(spark, data)) == [
        (1, 0, 0, None, "inactive"),
        (2, 1, 0, START, "viewer"),
        (3, 0, 0, None, "inactive"),
        (4, 0, 4, at(hours=3), "clicker"),
        (5, 0, 5, at(hours=4), "frequent_clicker"),
    ]


def test_clicks_without_product_are_grouped_under_null(spark, data):
    land(
        data,
        "affiliate_links",
        [{"link_id": 2, "url": "https://b.example", "product_id": 7}],
    )
    clicks = [(1, 1), (1, 9), (None, None), (1, 2)]
    rows = [make_event("click", user, None, link_id=link) for user, link in clicks]
    rows += [make_event("click", None, START, link_id=2, chart=None)]
    land(
        data,
        "chart_events",
        [*rows, *rows, make_event("view", 1, None), make_event("view", 1, START)],
    )
    assert tuples(jobs.product_click_report(spark, data)) == [
        (None, 7, 1, 0, 1, None),
        ("plans", None, 3, 1, 0.75, 1.5),
        ("plans", 7, 1, 1, 0.25, 0.5),
    ]


def test_attribution_uses_latest_view_in_30_minute_lookback(
    spark, data, either_kind_of_key
):
    views = [
        make_event("view", user, START, event_id=n)
        for n, user in [(1, 1), (2, 1), (3, None)]
    ]
    click_times = [
        START,
        at(microseconds=1999),
        at(minutes=30),
        at(minutes=30, microseconds=1),
    ]
    click_times += [at(microseconds=-1), None]
    clicks = [
        make_event("click", 1, time, event_id=10 + n)
        for n, time in enumerate(click_times)
    ]
    clicks += [make_event("click", None, START, event_id=20)]
    clicks += [make_event("click", 1, START, event_id=21, chart="other")]
    land(data, "chart_events", views + clicks * 2)
    attributed_df = jobs.attribute_clicks_to_views(spark, data)
    assert tuples(attributed_df, "click_id", "view_id", "delay_ms") == [
        (10, 2, 0),
        (11, 2, 1),
        (12, 2, 1_800_000),
        *[(click_id, None, None) for click_id in (13, 14, 15, 20, 21)],
    ]


def test_attribution_drops_only_exact_duplicate_clicks(spark, data, either_kind_of_key):
    view = make_event("view", 1, START, event_id=1)
    click = make_event("click", 1, START, event_id=2)
    rows = [
        view,
        click,
        click | {"event_time": at(microseconds=1)},
        click | {"chart": None},
    ]
    land(data, "chart_events", [*rows, view | {"chart": None}] * 2)
    attributed_df = jobs.attribute_clicks_to_views(spark, data)
    assert tuples(attributed_df, "click_id", "chart", "view_id", "delay_ms") == [
        (2, None, None, None),
        *[(2, "plans", 1, 0)] * 2,
    ]


def test_event_can_fail_multiple_quality_checks(spark, data):
    rows = [
        make_event("click", 1, at(hours=-1), received_at=START, link_id=1),
        make_event(
            "click", 9, at(hours=-1, microseconds=-1), received_at=START, link_id=9
        ),
        make_event("click", None, at(microseconds=1), received_at=START),
        make_event(None, 9, None),
    ]
    report_df = jobs.event_quality_report(
        spark, land(data, "chart_events", [*rows, rows[1]])
    )
    assert tuples(report_df) == [(START.date(), 5, 4, 1, 1, 1, 1, 2, 2)]


def test_dedup_stream_drops_only_duplicates_and_enrich_stream_keeps_all_rows(
    spark, data, out
):
    event = make_event("click", 1, None, event_id=1, link_id=1)
    for batch in (
        [event, make_event(None, None, None, event_id=2)],
        [event, event | {"event_id": 3}],
    ):
        land(data, "chart_events", batch)
        deduplicated_df = streaming.stream_event_dedup(spark, data, out)
        enriched_df = streaming.stream_event_enrich(spark, data, out)
    assert tuples(deduplicated_df, "event_id", "user_id") == [(1, 1), (2, None), (3, 1)]
    assert tuples(
        enriched_df, "event_id", "known_user", "country", "plan", "partner"
    ) == [
        *[(1, True, "Kenya", None, "Shop")] * 2,
        (2, False, None, None, None),
        (3, True, "Kenya", None, "Shop"),
    ]
