"""The ad fact table: validate the feed against the hierarchy and keep each ad's latest version.

An ad references its ad group, campaign, portfolio, sub-account and account. Those five ids are its
*path*. There are far fewer paths than feed rows, so the hierarchy is looked up once per path and
the feed is joined once, not five times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.constraints import (
    Rules,
    validate,
    first_violation,
    max_length,
    non_negative,
    not_null,
    filter_valid,
)
from quayside.operators.dedup import keep_latest
from quayside.operators.joins import lookup_join

LEVELS = ("account", "sub_account", "portfolio", "campaign", "ad_group")
PATH_COLUMNS = tuple(f"{level}_id" for level in LEVELS)
UNIT_KEY = ("unit_level", "unit_id")

# Fact table constraints.
MEASURE_COLUMNS = ("bid", "impressions", "clicks", "cost")
REQUIRED_COLUMNS = (
    "ad_id",
    "ad_name",
    *PATH_COLUMNS,
    *MEASURE_COLUMNS,
    "device",
    "geo",
)
LENGTH_LIMITS = {"ad_name": 255, "label": 32, "device": 50, "geo": 100}


def row_rules() -> Rules:
    """Return the row-level validation rules for the feed."""
    return (
        not_null(REQUIRED_COLUMNS)
        | max_length(LENGTH_LIMITS)
        | non_negative(MEASURE_COLUMNS)
    )


def build_dimension(units: DataFrame, level: str) -> DataFrame:
    """Return the units at one hierarchy level, each with all its ancestor ids."""
    ancestor_cols = reversed(PATH_COLUMNS[: LEVELS.index(level)])
    level_units = units.filter(F.col("unit_level") == level)
    return level_units.selectExpr(
        f"unit_id AS {level}_id", f"unit_name AS {level}_name", *ancestor_cols
    )


def _steps(feed: DataFrame) -> DataFrame:
    """Unpivot each distinct feed path into one row per level, with that level's ``unit_id``."""
    stack_args = ", ".join(f"'{level}', {level}_id" for level in LEVELS)
    stack_expr = f"stack({len(LEVELS)}, {stack_args}) AS (unit_level, unit_id)"
    return feed.select(*PATH_COLUMNS).distinct().selectExpr("*", stack_expr)


def find_dangling_paths(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Return the feed paths containing an id that matches no unit at its level."""
    unmatched = lookup_join(
        _steps(feed), units.select(*UNIT_KEY), UNIT_KEY, "left_anti"
    )
    return unmatched.groupBy(*PATH_COLUMNS).agg(
        F.expr("min(unit_level) AS unknown_level")
    )


def validate_feed(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Validate the feed against the fact table's constraints and add ``month``.

    Each id must reference a unit at its level. The five ids need not be mutually consistent.
    """
    return validate_feed_rows(feed, find_dangling_paths(feed, units))


def validate_feed_rows(feed: DataFrame, dangling_paths: DataFrame) -> DataFrame:
    """Validate the feed as ``validate_feed`` does, using precomputed dangling paths."""
    fk_rules = {
        f"foreign_key:{level}_id": F.col("unknown_level") == level for level in LEVELS
    }
    month = F.trunc(F.coalesce("click_date", "view_date"), "month").alias("month")
    validated = validate(
        lookup_join(feed, dangling_paths, PATH_COLUMNS), row_rules() | fk_rules
    )
    return validated.select(*feed.columns, month, "broken_rule")


def resolve_path_names(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Return each distinct feed path with its unit name at every level."""
    joined = lookup_join(_steps(feed), units.select(*UNIT_KEY, "unit_name"), UNIT_KEY)
    name_exprs = [
        f"max(if(unit_level = '{level}', unit_name, NULL)) AS {level}_name"
        for level in LEVELS
    ]
    return joined.groupBy(*PATH_COLUMNS).agg(*map(F.expr, name_exprs))


def get_latest_versions(validated: DataFrame) -> DataFrame:
    """Return each ad's latest valid row; an invalid restatement leaves the earlier one in place."""
    return keep_latest(filter_valid(validated), ["ad_id"], ["loaded_at"])


def find_restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the change set for ``incoming``: rows to insert and rows to delete (``is_stored``).

    A stored row is deleted if its ad has any newer version, even a stored one. If a refresh stops
    between two month partitions and leaves an ad in both, the next refresh therefore completes it.
    """
    matched = stored.select("ad_id", "loaded_at", "month").join(
        incoming, "ad_id", "left_semi"
    )
    versions = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        matched.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
    )
    version = F.struct("loaded_at", "is_stored")
    is_newest = version == F.max(version).over(Window.partitionBy("ad_id"))
    return versions.withColumn("is_newest", is_newest).filter("is_stored <> is_newest")


def apply_restatements(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change set from ``find_restatements`` to the stored fact rows."""
    unchanged = stored.join(
        changes.filter("is_stored"), ["ad_id", "loaded_at"], "left_anti"
    )
    return (
        changes.filter("NOT is_stored").select(*stored.columns).unionByName(unchanged)
    )


def audit_constraints(feed: DataFrame) -> DataFrame:
    """Count violations per rule and column in the raw feed, including zero counts."""
    rules = row_rules()
    counts = [
        F.count_if(is_violated).alias(name) for name, is_violated in rules.items()
    ]
    n_ads = feed.agg(F.count_distinct("ad_id")).scalar()
    return (
        feed.agg(F.expr("count(*) AS n_rows"), *counts)
        .withColumn("primary_key:ad_id", F.col("n_rows") - n_ads)
        .unpivot("n_rows", None, "name", "violations")
        .selectExpr(
            "split_part(name, ':', 1) AS rule",
            "split_part(name, ':', 2) AS column_name",
            "violations",
            "n_rows",
        )
    )


def find_orphans(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Find ancestor ids of ads and units that are null, unknown or inconsistent with the parent."""
    levels = F.lit(list(LEVELS))
    depth = F.array_position(levels, F.col("unit_level")).cast("int") - 1
    unit_paths = units.filter(depth >= 0).select(
        "unit_level",
        "unit_id",
        F.slice(F.array(*PATH_COLUMNS[:-1]), 1, depth).alias("path"),
    )
    ad_paths = feed.select(
        F.lit("ad").alias("child_level"), "ad_id", F.array(*PATH_COLUMNS).alias("path")
    )
    children = ad_paths.union(unit_paths).toDF("child_level", "child_id", "path")
    invalid_ids = _find_invalid_ids(
        children.select("path").distinct(), unit_paths, levels
    )
    return lookup_join(children, invalid_ids, ["path"], "inner").drop("path").distinct()


def _find_invalid_ids(
    paths: DataFrame, unit_paths: DataFrame, levels: Column
) -> DataFrame:
    """Return one row per invalid id in each path. A path's last id is the direct parent's."""
    join_keys = ["depth", "ref_id"]
    known_units = unit_paths.selectExpr(
        "array_size(path) AS depth", "unit_id AS ref_id", "path AS ancestors"
    )
    parents = paths.selectExpr(
        "path", "array_size(path) - 1 AS depth", "try_element_at(path, -1) AS ref_id"
    )
    refs = lookup_join(parents, known_units, join_keys).selectExpr(
        "path", "ancestors AS parent_path", "posexplode(path) AS (depth, ref_id)"
    )
    violation = first_violation(
        {
            "null_key": F.isnull("ref_id"),
            "orphan": F.isnull("ancestors"),
            "mismatch": F.expr("ref_id <> get(parent_path, depth)"),
        }
    )
    level = F.get(levels, "depth").alias("ref_level")
    validated = lookup_join(refs, known_units, join_keys).select(
        "path", level, "ref_id", violation.alias("problem")
    )
    return validated.filter("problem IS NOT NULL")
