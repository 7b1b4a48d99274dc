from datetime import date
from decimal import Decimal

import pytest

from quayside import jobs, streaming
from quayside.jobs.ads import FACT_SCHEMA, open_fact_table
from quayside.plans.ads import LEVELS, PATH_COLUMNS
from tests.support import at, data_files, land, table, tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))

UNITS = [
    {
        "unit_id": depth,
        "unit_level": level,
        "unit_name": level,
        **dict(zip(PATH_COLUMNS, range(depth))),
    }
    for depth, level in enumerate(LEVELS)
]


@pytest.fixture(autouse=True)
def units(data):
    land(data, "ad_units", [*UNITS, {"unit_id": 10, "unit_level": "account"}])


def make_ad(ad_id, version=0, **overrides):
    metrics = {
        "bid": Decimal(1),
        "impressions": 2**31 - 1,
        "clicks": 0,
        "cost": Decimal(5),
    }
    attributes = {"ad_name": "ad", "device": "", "geo": "north"}
    keys = {
        "ad_id": ad_id,
        "loaded_at": at(hours=version),
        **dict(zip(PATH_COLUMNS, range(5))),
    }
    return keys | metrics | attributes | {"click_date": JANUARY} | overrides


def test_load_keeps_latest_valid_version_and_is_idempotent(spark, data, out):
    valid = [
        make_ad(1),
        make_ad(1, 1, click_date=None, view_date=date(2025, 2, 9)),
        make_ad(2, click_date=None),
    ]
    invalid = {
        "not_null:geo": make_ad(1, 2, geo=None),
        "max_length:label": make_ad(3, label="é" * 33),
        "non_negative:clicks": make_ad(4, clicks=-1),
        "foreign_key:campaign_id": make_ad(5, campaign_id=2),
    }
    land(data, "ad_feed", [*valid, *invalid.values()] * 2)
    for _ in range(2):
        fact_df = jobs.ads_fact_load(spark, data, out)
        assert tuples(fact_df, "ad_id", "month") == [(1, FEBRUARY), (2, None)]
    quarantined_rows = tuples(
        spark.read.parquet(f"{out}/ads_quarantine"), "ad_id", "broken_rule"
    )
    assert quarantined_rows == [(row["ad_id"], rule) for rule, row in invalid.items()]
    assert tuples(spark.read.parquet(f"{out}/ad_dimensions/portfolio")) == [
        (2, "portfolio", 1, 0)
    ]


def test_refresh_rewrites_only_changed_month_partitions(spark, data, out, tmp_path):
    land(
        data,
        "ad_feed",
        [make_ad(1, 5), make_ad(2, click_date=FEBRUARY), make_ad(3, click_date=None)],
    )
    jobs.ads_fact_load(spark, data, out)

    def list_january_files():
        return (
            open_fact_table(spark, out)
            .read()
            .filter(f"month = '{JANUARY}'")
            .inputFiles()
        )

    (january_file,) = list_january_files()
    restated = [
        make_ad(1, 4, click_date=MARCH),
        make_ad(1, 5),
        make_ad(2, 1, click_date=MARCH),
    ]
    updates_dir = land(
        tmp_path / "delivery", "ad_feed", [*restated, make_ad(3, 1, click_date=None)]
    )
    land(updates_dir, "ad_units", UNITS)
    assert tuples(jobs.ads_monthly_refresh(spark, updates_dir, out)) == [
        (None, 1, 1, 5, True),
        (JANUARY, 1, 1, 5, False),
        (FEBRUARY, 1, 0, 0, True),
        (MARCH, 0, 1, 5, True),
    ]
    assert list_january_files() == [january_file]
    files_before = data_files(f"{out}/ads_fact")
    assert jobs.ads_monthly_refresh(spark, updates_dir, out).filter("changed").isEmpty()
    assert data_files(f"{out}/ads_fact") == files_before


def test_refresh_recovers_from_interruption_between_partitions(spark, data, out):
    moved_ad = make_ad(1, 1, click_date=MARCH)
    partial_df = table(
        FACT_SCHEMA, [make_ad(1, month=JANUARY), moved_ad | {"month": MARCH}]
    )
    partial_df.write.partitionBy("month").parquet(f"{out}/ads_fact")
    summary_df = jobs.ads_monthly_refresh(spark, land(data, "ad_feed", [moved_ad]), out)
    assert tuples(summary_df, "month", "ads_after") == [(JANUARY, 0), (MARCH, 1)]


def test_each_invalid_id_is_reported_once_with_first_violation(spark, data):
    feed = [
        make_ad(1),
        make_ad(2, account_id=10),
        make_ad(2, 1, account_id=10),
        make_ad(3, ad_group_id=None, account_id=1),
    ]
    assert tuples(jobs.find_ad_orphans(spark, land(data, "ad_feed", feed))) == [
        ("ad", 2, "account", 10, "mismatch"),
        ("ad", 3, "account", 1, "orphan"),
        ("ad", 3, "ad_group", None, "null_key"),
    ]


def test_rollup_sums_every_level_without_int32_overflow(spark, data):
    rollup_df = jobs.ad_rollup(
        spark,
        land(data, "ad_feed", [make_ad(1), make_ad(2), make_ad(3, account_id=10)]),
    )
    totals = tuples(rollup_df.groupBy("level").sum("impressions"))
    assert totals == sorted(
        (level, 3 * (2**31 - 1)) for level in ["total", *LEVELS, "ad"]
    )


def land_campaigns(data, *campaign_ids):
    land(
        data,
        "ad_units",
        [{"unit_id": unit_id, "unit_level": "campaign"} for unit_id in campaign_ids],
    )


def test_flatten_resolves_names_by_ad_foreign_keys(spark, data):
    flat_df = jobs.flatten_ad_hierarchy(
        spark, land(data, "ad_feed", [make_ad(1), make_ad(1, 1, account_id=10)])
    )
    names = ("ad", "ad_group", "campaign", "portfolio", "sub_account", None)
    assert tuples(flat_df) == [(1, *names, 2**31 - 1, 0, 5)]


def test_audit_counts_raw_rows_and_nulls_violate_only_not_null(spark, data):
    feed = [
        make_ad(1, cost=None),
        make_ad(1, cost=None),
        make_ad(1, 1, label="é" * 32, bid=Decimal("-0.01")),
    ]
    audit_df = jobs.audit_ad_constraints(
        spark, land(data, "ad_feed", [*feed, make_ad(2, label=" " * 33)])
    )
    assert audit_df.count() == 22
    assert tuples(audit_df.filter("violations > 0")) == [
        ("max_length", "label", 1, 4),
        ("non_negative", "bid", 1, 4),
        ("not_null", "cost", 2, 4),
        ("primary_key", "ad_id", 2, 4),
    ]


def test_trend_compares_only_consecutive_months(spark, data):
    feed = [
        make_ad(1),
        make_ad(2),
        make_ad(3, click_date=FEBRUARY, geo="North"),
        make_ad(4, click_date=MARCH),
    ]
    trend_df = jobs.ad_trend(
        spark, land(data, "ad_feed", [*feed, make_ad(5, click_date=None)])
    )
    columns = ["slice_value", "month", "impressions", "cost", "cost_change"]
    assert tuples(trend_df.filter("slice <> 'device'"), *columns) == [
        ("North", FEBRUARY, 2**31 - 1, 5, None),
        ("all", JANUARY, 2**32 - 2, 10, None),
        ("all", FEBRUARY, 2**31 - 1, 5, -5),
        ("all", MARCH, 2**31 - 1, 5, 0),
        ("north", JANUARY, 2**32 - 2, 10, None),
        ("north", MARCH, 2**31 - 1, 5, None),
    ]


def test_top_campaigns_breaks_ties_by_id_and_reports_share_of_total_spend(spark, data):
    land_campaigns(data, 21, 22, 23)
    feed = [
        make_ad(1),
        make_ad(2, campaign_id=22),
        make_ad(3, campaign_id=21, clicks=2),
    ]
    feed += [
        make_ad(4, campaign_id=23, cost=Decimal(25)),
        make_ad(5, account_id=10, cost=Decimal(0)),
    ]
    assert tuples(jobs.top_campaigns(spark, land(data, "ad_feed", feed))) == [
        (0, 1, 23, None, 25, 0, 0.625, None),
        (0, 2, 3, "campaign", 5, 0, 0.125, None),
        (0, 3, 21, None, 5, 2, 0.125, 2.5),
        (10, 1, 3, "campaign", 0, 0, None, None),
    ]


def test_restated_ad_metrics_move_to_new_campaign(spark, data, out):
    def ingest_and_collect(*feed):
        spend_df = streaming.stream_campaign_spend(
            spark, land(data, "ad_feed", feed), out
        )
        return tuples(spend_df, "campaign_id", "n_ads", "cost")

    land_campaigns(data, 21)
    assert ingest_and_collect(
        make_ad(1, 1), make_ad(1, 1), make_ad(2, 1, campaign_id=21)
    ) == [(3, 1, 5), (21, 1, 5)]
    moved_ad = make_ad(1, 2, campaign_id=21, cost=Decimal(7))
    assert ingest_and_collect(moved_ad, make_ad(2, 0), make_ad(2, 2, clicks=-1)) == [
        (21, 2, 12)
    ]
