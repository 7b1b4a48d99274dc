from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from quayside import jobs, streaming
from tests.support import (
    at,
    data_files,
    land,
    landed,
    collect_records,
    make_response,
    sample_dir,
    tuples,
)


def test_responses_are_split_unchanged_into_accepted_and_rejected(spark, data, out):
    bodies = {
        "accepted": [
            "[]",
            ' [1, {"error": 1}]\n',
            '{"errors": [], "error": 0}',
            '{"Error": 1}',
        ],
        "error_envelope": [
            '{"errors": {"a": 1}}',
            '{"error": 404}',
            '{"errors": "", "error": "x"}',
        ],
        "invalid_json": [None, "", "7", '"x"', "{} {}", "[1", "{'a': 1}"],
    }
    cases = [
        (make_response("quote", "A", body), outcome)
        for outcome in bodies
        for body in bodies[outcome]
    ]
    cases += [
        (make_response("quote", "A", "{}", status_code=code), "bad_status")
        for code in (None, 429)
    ]
    jobs.split_responses(
        spark, land(data, "api_responses", [row for row, _ in cases]), out
    )
    columns = ["response_id", "body", "outcome"]
    accepted, rejected = (
        tuples(spark.read.parquet(f"{out}/responses/verdict={verdict}"), *columns)
        for verdict in ("accepted", "rejected")
    )
    assert len(accepted) == len(bodies["accepted"])
    assert accepted + rejected == [
        (row["response_id"], row["body"], outcome) for row, outcome in cases
    ]


def test_telemetry_log_appends_only_new_runs(spark, data, out):
    def make_run(run_id, **columns):
        return {
            "run_id": run_id,
            "league": "L",
            "started_at": at(microseconds=run_id),
            **columns,
        }

    first_run = make_run(
        1, error_rate=0.0, execution_status="FAILED", source_latency={"a_ms": 5}
    )
    jobs.append_telemetry_log(spark, land(data, "run_log", [first_run, first_run]), out)
    original_contents = {file: file.read_text() for file in data_files(out)}
    history_df = jobs.append_telemetry_log(
        spark, land(data, "run_log", [first_run, make_run(2)]), out
    )
    assert tuples(
        history_df, "run_id", "started_at", "a_latency_ms", "execution_status"
    ) == [
        (1, at(microseconds=1), 5, "SUCCESS"),
        (2, at(microseconds=2), None, "PARTIAL_WARNING"),
    ]
    assert {file: file.read_text() for file in original_contents} == original_contents
    assert all(
        text.startswith("run_id,started_at,") for text in original_contents.values()
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark):
    data_dir = sample_dir("sf0.1")
    latencies_by_group = defaultdict(list)
    for row in landed(data_dir, "api_responses"):
        if row["status_code"] is not None:
            month = row["fetched_at"].date().replace(day=1)
            latencies_by_group[row["source"], row["endpoint"], month].append(
                row["latency_ms"]
            )
    result = collect_records(jobs.latency_percentiles_approx(spark, data_dir))
    assert len(result) == len(latencies_by_group)
    for row in result:
        values = sorted(
            latencies_by_group[row["source"], row["endpoint"], row["month"]]
        )
        assert (row["n_calls"], row["max_ms"]) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            tolerance = 0.005 * len(values) + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def logged(run_id, time_ms=None, **columns):
    base_row = {"run_id": run_id, "league": "L", "started_at": at()}
    return base_row | {"processing_time_ms": time_ms} | columns


def test_daily_report_deduplicates_runs_and_interpolates_percentile(spark, data):
    counts = {"a_raw_teams": 20, "b_raw_teams": 22, "a_exported": 19}
    runs = [
        logged(
            1,
            error_rate=0.0,
            source_latency={"a_ms": 100, "b_ms": 0},
            record_counts=counts,
        ),
        logged(
            2, error_rate=0.0, execution_status="FAILED", source_latency={"a_ms": 300}
        ),
        logged(3, error_rate=100.0, execution_status="failed"),
        logged(4),
        logged(5, error_rate=0.0, started_at=at(hours=12)),
    ]
    assert tuples(
        jobs.telemetry_report(spark, land(data, "run_log", [*runs, runs[0]]))
    ) == [
        (at().date(), 4, 0.25, 0.5, 0.25, 42, 19, 200, pytest.approx(290), None, None),
        (at(days=1).date(), 1, 1, 0, 0, 0, 0, None, None, None, None),
    ]


def test_runtime_trend_uses_seven_run_moving_average_and_breaks_ties_by_id(spark, data):
    runs = [logged(n, 10 * n) for n in range(1, 9)] + [
        logged(0),
        logged(9, 5, league="l"),
    ]
    trend_df = jobs.runtime_trend(spark, land(data, "run_log", runs * 2))
    assert tuples(trend_df, "run_id", "run_number", "moving_mean_ms", "change_ms") == [
        (1, 1, 10, None),
        *[(n, n, mean, 10) for n, mean in enumerate([15, 20, 25, 30, 35, 40, 50], 2)],
        (9, 1, 5, None),
    ]


def test_retried_request_is_reported_on_date_of_first_attempt(spark, data):
    attempts = [
        make_response("quote", "recovers", "{}", status_code=429),
        make_response("quote", "recovers", "{}", fetched_at=at(days=1)),
        make_response("quote", "relapses", "{}"),
        make_response("quote", "relapses", "{}", status_code=None),
        make_response("quote", "lost", '{"error": "no"}'),
        make_response("quote", "lost", "{}", run_id=2, fetched_at=at(days=1)),
    ]
    assert tuples(
        jobs.provider_reliability(spark, land(data, "api_responses", attempts))
    ) == [
        (at().date(), "stocks", "quote", 3, 5, 1, 1, 1),
        (at(days=1).date(), "stocks", "quote", 1, 1, 0, 0, 0),
    ]


def test_hourly_alert_fires_only_when_failure_rate_exceeds_ten_percent(
    spark, data, out
):
    def process_batch(*runs):
        return tuples(
            streaming.stream_run_health(spark, land(data, "run_log", runs), out)
        )

    failed_run = logged(0, 30, execution_status="FAILED", api_call_count=2)
    other_runs = [logged(1, 10), *map(logged, range(2, 10))]
    assert process_batch(failed_run, *other_runs) == [(at(), 10, 1, 2, 20, 30, False)]
    late_run = logged(10, execution_status="FAILED", started_at=at(minutes=59))
    assert process_batch(failed_run, late_run, logged(11, started_at=at(hours=1))) == [
        (at(), 11, 2, 2, 20, 30, True),
        (at(hours=1), 1, 0, 0, None, None, False),
    ]
