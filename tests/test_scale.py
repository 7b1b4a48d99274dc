"""Tests for query plan properties that matter at scale but are not visible in small results."""

import inspect
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside import jobs, streaming
from quayside.jobs.listing_store import open_store
from quayside.operators.dedup import keep_latest
from quayside.operators.execution import materialize, split_skewed_keys
from quayside.operators.joins import (
    get_distinct_keys,
    lookup_join,
    semi_join,
    nullable_lookup_join,
)
from quayside.plans import event_reports, events
from quayside.sinks.keyed import KeyedTable
from tests.support import executed_plan, land, landed, measured, sample_dir, tuples

PAGE_READERS = {
    "extract_cards",
    "extract_descriptions",
    "ingest_new_listings",
    "crawl_stage_counts",
}
ITERATIVE_JOBS = {
    "master_team_ids",
    "cluster_users",
    "learn_match_score",
    "learn_click_propensity",
}
READ_ONLY_JOBS = [
    name
    for name in jobs.__all__
    if name not in ITERATIVE_JOBS
    and "out_dir" not in inspect.signature(getattr(jobs, name)).parameters
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_if_large(setting):
    """Simulate large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "40")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_avoid_broadcasts_cross_joins_and_unnecessary_python_udfs(
    spark, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = get_physical_plan(getattr(jobs, name)(spark, sample_dir("sf0.001")))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    assert ("MapInArrow" in plan) == (name in PAGE_READERS)


def test_lookup_join_allows_aqe_to_split_skewed_user(spark, as_if_large):
    clicks_df = spark.range(150_000, numPartitions=20).selectExpr(
        "xxhash64(id) AS event_id", "if(id % 3 = 0, 0, id % 5000) AS user_id"
    )
    users_df = spark.range(10_000).selectExpr(
        "id DIV 2 AS user_id",
        "'Kenya' AS country",
        "string(id) AS plan",
        "id AS updated_at",
    )
    assert "skew=true" not in executed_plan(
        clicks_df.join(events.get_latest_profiles(users_df), "user_id", "left")
    )
    enriched_df = lookup_join(
        clicks_df, events.get_latest_profiles(users_df), ["user_id"]
    )
    assert "skew=true" in executed_plan(
        enriched_df.groupBy("user_id").agg(F.max_by("plan", "event_id"))
    )


def test_batch_keys_are_broadcast_only_within_count_threshold(spark, as_if_large):
    def get_join_plan(max_keys):
        return get_physical_plan(
            semi_join(
                spark.range(1000),
                get_distinct_keys(spark.range(5), ["id"], max_keys),
                ["id"],
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(max_keys=5)
    assert "Broadcast" not in get_join_plan(max_keys=4)


def test_join_with_nonexistent_table_is_optimized_away(spark, out):
    batch_df = spark.range(5)
    empty_df = KeyedTable(spark, out, "id BIGINT, n INT", ["id"]).read()
    assert "Join" not in get_physical_plan(
        lookup_join(batch_df, semi_join(empty_df, batch_df, ["id"]), ["id"])
    )


def test_keep_latest_reduces_hot_keys_before_shuffle(spark):
    versions_df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id AS version"
    )
    pre_shuffle_plan = get_physical_plan(
        keep_latest(versions_df, ["key"], ["version"])
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_response_bodies_are_parsed_once_with_endpoint_filter_pushed_down(spark):
    plan = get_physical_plan(jobs.quote_prices_long(spark, sample_dir("sf0.001")))
    assert plan.count("from_json(StructField(document") == 1
    assert "EqualTo(endpoint,quote)" in plan


def test_teams_and_standings_share_one_scan_of_response_bodies(spark):
    plan = executed_plan(jobs.audit_standings_constraints(spark, sample_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[[^]]*body", plan)) == 1


def test_price_moves_explodes_prices_after_last_shuffle(spark, as_if_large):
    plan = get_physical_plan(jobs.price_moves(spark, sample_dir("sf0.001")))
    assert "inline(prices" in plan.split("Exchange")[0]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    data_dir = sample_dir("sf0.001")
    assert "GreaterThanOrEqual(o_orderdate" in get_physical_plan(
        jobs.country_orders(spark, data_dir)
    )
    assert not re.search(
        "referrer|email", get_physical_plan(jobs.segment_users(spark, data_dir))
    )


def max_partition_fraction(df):
    sizes = [n for (n,) in tuples(df.groupBy(F.spark_partition_id()).count(), "count")]
    return max(sizes) / sum(sizes)


def test_null_join_keys_are_distributed_across_partitions(spark, as_if_large, setting):
    setting("spark.sql.adaptive.enabled", "false")
    clicks_df = spark.range(3000).selectExpr(
        "id AS event_id", "if(id % 3 = 0, NULL, id) AS user_id"
    )
    users_df = spark.range(3000).selectExpr("id AS user_id", "'Kenya' AS country")
    enriched_df = nullable_lookup_join(clicks_df, users_df, "user_id", "event_id")
    assert tuples(enriched_df.selectExpr("count(*)", "count(country)")) == [
        (3000, 2000)
    ]
    assert max_partition_fraction(enriched_df) < 0.05


def test_skewed_keys_are_isolated_and_remaining_keys_are_evenly_partitioned(spark):
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    df = spark.range(200_000).selectExpr(key_expr)
    non_skewed_df, skewed_df = split_skewed_keys(df, "k")
    assert skewed_df.filter("k = 0 OR k IS NULL").count() == 80_000
    assert skewed_df.count() == 200_000 - non_skewed_df.count() < 82_000
    assert max_partition_fraction(non_skewed_df) < 0.07
    assert [split_df.count() for split_df in split_skewed_keys(df.limit(0), "k")] == [
        0,
        0,
    ]


def test_validated_events_are_aggregated_per_user_before_next_shuffle(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    views_df = spark.range(50_000).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id) AS event_time",
        "'view' AS event_type",
        "if(id % 5 = 0, 0, id % 5000) AS user_id",
        "string(id % 3) AS chart",
        "id % 7 AS link_id",
    )
    validated_df = materialize(events.validate_events(views_df))
    with measured(spark) as metrics:
        actual = tuples(
            events.segments(validated_df, views_df.select("user_id").limit(0)),
            "n_views",
        )
    assert actual == [(10,)] * 4000 + [(10_000,)]
    assert metrics.shuffled_rows < 5000
    assert max_partition_fraction(validated_df.filter("user_id = 0")) < 0.2


def test_attribution_distributes_hot_user_chart_key_across_partitions(
    spark, as_if_large, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    burst_df = spark.range(36_000).selectExpr(
        "id AS event_id",
        "timestamp_millis(id * 100) AS event_time",
        "if(id % 1000 = 0, 'view', 'click') AS event_type",
        "id DIV 36000 AS user_id",
        "string(id DIV 36000) AS chart",
        "1 AS link_id",
    )
    attributed_df = event_reports.attribute_clicks(burst_df, timedelta(minutes=30))
    correct_df = attributed_df.filter("view_id = click_id - click_id % 1000")
    assert correct_df.count() == 36_000 - 36
    assert max_partition_fraction(correct_df) < 0.1


def test_attribution_shuffles_views_of_non_skewed_users_once(spark):
    events_df = spark.range(50_000).selectExpr(
        "id AS event_id",
        "timestamp_seconds(id * 60) AS event_time",
        "if(id % 10 = 9, 'click', 'view') AS event_type",
        "id DIV 100 AS user_id",
        "string(id DIV 10 % 10) AS chart",
        "1 AS link_id",
    )
    with measured(spark) as metrics:
        attributed_df = event_reports.attribute_clicks(events_df, timedelta(minutes=30))
        actual = tuples(attributed_df, "click_id", "view_id")
    assert actual == [(n, n - 1) for n in range(9, 50_000, 10)]
    assert metrics.shuffled_rows < 70_000


@pytest.mark.parametrize(
    ("name", "source"),
    [("split_responses", "api_responses"), ("ads_fact_load", "ad_feed")],
)
def test_load_does_not_checkpoint_its_input(spark, name, source):
    with measured(spark) as metrics:
        getattr(jobs, name)(spark, sample_dir("sf0.01"))
    input_bytes = Path(sample_dir("sf0.01"), f"{source}.parquet").stat().st_size
    assert metrics.checkpoint_bytes < 0.2 * input_bytes


def test_small_lookup_and_merge_avoid_full_table_shuffle_and_rewrite(
    spark, as_if_large, out
):
    keyed_table = KeyedTable(
        spark, out, "id BIGINT, value STRING", ["id"], max_changes=3
    )
    for size in (200_000, 3000, 2000, 1000):
        keyed_table.merge(
            spark.range(size).selectExpr("id", f"md5(string(id + {size})) AS value")
        )
    with measured(spark) as lookup_metrics:
        matched_df = keyed_table.find(
            get_distinct_keys(spark.range(0, 4500, 900), ["id"])
        )
        assert len(matched_df.collect()) == 5
    with measured(spark) as compaction_metrics:
        keyed_table.merge(matched_df)
    assert lookup_metrics.shuffled_rows < 100
    assert compaction_metrics.written_rows == 3001


@pytest.mark.parametrize(
    ("name", "source", "static", "state"),
    [
        ("stream_campaign_spend", "ad_feed", ["ad_units"], "state/ads"),
        ("stream_price_report", "api_responses", [], "state/quotes"),
        (
            "stream_current_standings",
            "api_responses",
            ["team_aliases"],
            "state/league_runs",
        ),
        ("stream_listings", "crawl_pages", ["job_store"], "job_store"),
    ],
)
def test_micro_batch_does_not_shuffle_state_of_unrelated_keys(
    spark, setting, data, out, name, source, static, state
):
    for table_name in static:
        land(data, table_name, landed(sample_dir("sf0.001"), table_name))
    rows = sorted(
        landed(sample_dir("sf0.001"), source), key=lambda row: row.get("run_id", 0)
    )
    batch_size = len(rows) // 3
    run_stream = getattr(streaming, name)
    run_stream(spark, land(data, source, rows[:batch_size]), out)
    run_stream(spark, land(data, source, rows[batch_size:-batch_size]), out)

    def make_unrelated_state(state_df):
        key_field = state_df.schema[0]
        numbered_df = state_df.limit(1).withColumn(
            "n", F.explode(F.sequence(F.lit(-50_000), F.lit(-1)))
        )
        return numbered_df.withColumn(
            key_field.name, F.col("n").cast(key_field.dataType)
        ).drop("n")

    if state == "job_store":
        store = open_store(spark, data, out)
        store.merge(make_unrelated_state(store.read()))
    else:
        (snapshot_path,) = map(str, Path(out, state).glob("*-full"))
        make_unrelated_state(spark.read.parquet(snapshot_path)).write.parquet(
            snapshot_path, mode="append"
        )

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    with measured(spark) as metrics:
        run_stream(spark, land(data, source, rows[-batch_size:]), out)
    assert 0 < metrics.shuffled_rows < 25_000 and metrics.written_rows < 25_000
