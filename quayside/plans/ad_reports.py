"""Drill-down, trend and ranking reports over the ad fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.dedup import top
from quayside.operators.execution import materialize
from quayside.operators.joins import lookup_join
from quayside.plans.ads import LEVELS, PATH_COLUMNS, build_dimension


def totals() -> list[Column]:
    """Return aggregate expressions for the ad count and the exact sum of each measure."""
    sums = [F.sum(name).alias(name) for name in ("impressions", "clicks", "cost")]
    return [F.expr("count(*) AS n_ads"), *sums]


def _rollup_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("n_ads", "impressions", "clicks")]
    return [*sums, F.sum("cost").cast("decimal(20,2)").alias("cost")]


def rollup(ads: DataFrame) -> DataFrame:
    """Compute totals at every level from ad to grand total; ids below a row's level are null.

    Upper levels are rolled up from ad group totals to avoid replicating each ad once per level.
    """
    depth = len(PATH_COLUMNS) - F.bit_count(F.grouping_id())
    level = F.get(F.lit(["total", *LEVELS]), depth).alias("level")
    upper_levels = (
        ads.groupBy(*PATH_COLUMNS)
        .agg(*totals())
        .rollup(*PATH_COLUMNS)
        .agg(level, *_rollup_aggregates())
    )
    ad_level = ads.selectExpr(
        "'ad' AS level",
        *PATH_COLUMNS,
        "ad_id",
        "1L AS n_ads",
        "impressions",
        "clicks",
        "cost"
    )
    all_levels = ad_level.unionByName(upper_levels, allowMissingColumns=True)
    return all_levels.withColumn("click_rate", F.try_divide("clicks", "impressions"))


def compute_monthly_trend(ads: DataFrame) -> DataFrame:
    """Compute monthly totals and month-over-month cost change overall, by device and by region."""
    stack_expr = (
        "stack(3, 'all', 'all', 'device', device, 'geo', geo) AS (slice, slice_value)"
    )
    window = Window.partitionBy("slice", "slice_value").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return (
        ads.filter("month IS NOT NULL")
        .selectExpr("*", stack_expr)
        .groupBy("month", "slice", "slice_value")
        .agg(*totals())
        .withColumn(
            "cost_change",
            F.when(is_consecutive, F.col("cost") - F.lag("cost").over(window)),
        )
    )


def top_campaigns(ads: DataFrame, units: DataFrame, top_n: int) -> DataFrame:
    """Return each account's top campaigns by cost, with their share of its spend."""
    campaigns = materialize(ads.groupBy("account_id", "campaign_id").agg(*totals()))
    accounts = campaigns.groupBy("account_id").agg(F.expr("sum(cost) AS account_cost"))
    ranked = top(
        campaigns, ["account_id"], [F.desc("cost"), F.asc("campaign_id")], top_n
    )
    names = build_dimension(units, "campaign").select("campaign_id", "campaign_name")
    return lookup_join(
        ranked.join(accounts, "account_id"), names, ["campaign_id"]
    ).selectExpr(
        "account_id",
        "place",
        "campaign_id",
        "campaign_name",
        "cost",
        "clicks",
        "try_divide(double(cost), double(account_cost)) AS cost_share",
        "try_divide(double(cost), clicks) AS cost_per_click",
    )


def summarize_refresh(
    before: DataFrame, changes: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarize a refresh by month: ad counts before and after, final cost and a changed flag."""
    changed = changes.selectExpr("month", "true AS changed")
    combined = before.unionByName(changed, allowMissingColumns=True)
    combined = combined.unionByName(
        after.select("month", "ad_id", "cost"), allowMissingColumns=True
    )
    return combined.groupBy("month").agg(
        F.expr("nvl(sum(ads_before), 0) AS ads_before"),
        F.expr("count(ad_id) AS ads_after"),
        F.expr("nvl(sum(cost), 0) AS cost_after"),
        F.expr("count(changed) > 0 AS changed"),
    )
