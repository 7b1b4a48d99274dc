from datetime import timedelta

from quayside import jobs
from quayside.plans.sessions import sessionize
from tests.support import START, at, make_event, land, measured, tuples


def test_session_ends_only_when_inactivity_exceeds_gap(spark, data, either_kind_of_key):
    last_time = at(minutes=90, microseconds=1)
    rows = [
        make_event("click", 1, START, event_id=1, chart=None),
        make_event("view", 1, START, event_id=2, device="phone"),
        make_event("view", 1, at(minutes=30), event_id=3, chart="Plans"),
        make_event("view", 1, at(minutes=60), event_id=4),
        make_event("scroll", 1, at(minutes=75), event_id=5),
        make_event("click", 1, last_time, event_id=7),
        make_event("view", 1, last_time, event_id=6, device="tablet"),
        *[
            make_event("view", None, START, event_id=8),
            make_event("view", 1, None, event_id=9),
        ],
    ]
    assert tuples(
        jobs.chart_sessions_load(spark, land(data, "chart_events", rows * 2))
    ) == [
        (1, 1, START, at(minutes=60), None, None, 3, 1, 2, False),
        (6, 1, last_time, last_time, "plans", "tablet", 1, 1, 1, True),
    ]


def test_events_with_same_id_are_deduplicated_only_if_identical(
    spark, data, either_kind_of_key
):
    event = make_event("view", 1, START, event_id=1, chart=None)
    rows = [event, event, event | {"event_type": "click"}, event | {"user_id": 2}]
    rows += [event | {"event_time": at(minutes=31), "chart": ""}]
    assert tuples(
        jobs.chart_sessions_load(spark, land(data, "chart_events", rows))
    ) == [
        (1, 1, START, START, None, None, 1, 1, 0, False),
        (1, 1, at(minutes=31), at(minutes=31), "", None, 1, 0, 1, False),
        (1, 2, START, START, None, None, 1, 0, 0, False),
    ]


def test_late_event_merges_sessions_and_removes_stale_ones(spark, data, out):
    def process_batch(minutes, **options):
        land(
            data,
            "chart_events",
            [make_event("view", 1, at(minutes=n), event_id=n) for n in minutes],
        )
        sessions_df = jobs.chart_sessions_load(spark, data, out, **options)
        return tuples(sessions_df, "session_id", "n_views")

    assert process_batch([10, 60]) == [(10, 1), (60, 1)]
    assert process_batch([5, 35]) == [(5, 4)]
    assert process_batch([], gap_minutes=5) == [(5, 2), (35, 1), (60, 1)]


def test_sessionize_pre_aggregates_long_session_before_shuffle(spark):
    events_df = spark.range(200_000).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id - 100000) AS event_time",
        "0L AS user_id",
        "'view' AS event_type",
        "string(id % 3) AS chart",
        "'bot' AS device",
    )
    with measured(spark) as metrics:
        actual = tuples(
            sessionize(events_df, timedelta(minutes=30)),
            "session_id",
            "n_views",
            "n_charts",
        )
    assert actual == [(0, 200_000, 3)]
    # Each event is shuffled once, by event ID, for deduplication.
    assert metrics.shuffled_rows < 210_000


def test_sessionize_shuffles_events_of_non_skewed_users_once(spark):
    events_df = spark.range(60_000).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id) AS event_time",
        "if(id % 5 = 0, 0, id % 5000) AS user_id",
        "'view' AS event_type",
        "'plans' AS chart",
        "'phone' AS device",
    )
    with measured(spark) as metrics:
        actual = tuples(sessionize(events_df, timedelta(minutes=30)), "n_views")
    assert actual == [(1,)] * 48_000 + [(12_000,)]
    assert metrics.shuffled_rows < 70_000
