"""Data quality checks and reports for the harmonized league tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.constraints import (
    violates_any,
    validate,
    max_length,
    non_negative,
    not_null,
)
from quayside.plans.league import SOURCES, UNKNOWN
from quayside.plans.league_formats import STAT_COLUMNS

# Maximum column lengths in the standings tables, in characters.
LENGTH_LIMITS = {"team_id": 50, "team_name": 100, "stadium_name": 150, "city": 100}

WAREHOUSE_KEY = ("league", "season", "team_id", "source")
WAREHOUSE_SCHEMA = """
    source STRING, league STRING, season INT, team_id STRING, team_name STRING, founded_year INT,
    stadium_name STRING, city STRING, table_position INT, points INT, games_played INT, wins INT,
    draws INT, losses INT, goals_for INT, goals_against INT, ingested_at TIMESTAMP,
    run_id BIGINT"""


def rank(standings: DataFrame) -> DataFrame:
    """Rank teams by points, goal difference and goals scored, and compare to the provider's rank.

    Teams tied on all three share a rank. Each window partition holds the teams of one response.
    """
    sort_cols = [F.desc(name) for name in ("points", "goal_difference", "goals_for")]
    window = Window.partitionBy("run_id", "source").orderBy(*sort_cols)
    team_stats = standings.selectExpr(
        "run_id",
        "source",
        "team_name",
        "points",
        "bigint(goals_for) - goals_against AS goal_difference",
        "goals_for",
        "table_position",
    )
    ranked = team_stats.withColumn("computed_position", F.rank().over(window))
    return ranked.withColumn(
        "agrees", F.equal_null("computed_position", "table_position")
    )


def aggregate_by_city(harmonized: DataFrame) -> DataFrame:
    """Compute points per game by provider, season and city, across leagues."""
    return (
        harmonized.dropna(subset=["points", "games_played"])
        .groupBy("source", "season", "city")
        .agg(
            F.expr("count(*) AS n_teams"),
            F.expr("sum(points) AS points"),
            F.expr("sum(games_played) AS games_played"),
        )
        .withColumn("points_per_game", F.try_divide("points", "games_played"))
    )


def audit_constraints(harmonized: DataFrame) -> DataFrame:
    """Count standings table constraint violations per provider and rule, including zero counts."""
    id_window = Window.partitionBy("run_id", "source", "team_id")
    rules = {
        "repeated_team_id": F.col("rows_with_id") > 1,
        "null_required": violates_any(not_null(["season", *STAT_COLUMNS])),
        "too_long": violates_any(max_length(LENGTH_LIMITS)),
        "negative": violates_any(non_negative(STAT_COLUMNS)),
        "games_mismatch": F.expr("games_played <> bigint(wins) + draws + losses"),
    }

    def count_violations(source: str, rule: str) -> Column:
        return F.expr(
            f"struct('{source}' AS source, '{rule}' AS rule,"
            f" count_if(source = '{source}' AND {rule}) AS violations,"
            f" count_if(source = '{source}') AS n_rows)"
        )

    flagged = harmonized.withColumn(
        "rows_with_id", F.count("*").over(id_window)
    ).withColumns(rules)
    findings = F.array(
        *[count_violations(source, rule) for source in SOURCES for rule in rules]
    )
    return flagged.agg(findings.alias("findings")).select(F.inline("findings"))


def validate_for_warehouse(exported: DataFrame) -> DataFrame:
    """Validate exported rows against the standings tables' key, null and length constraints."""
    id_window = Window.partitionBy("run_id", "source", "team_id")
    key_rules = {
        "unknown:team_id": F.col("team_id") == UNKNOWN,
        "unique:team_id": F.count("*").over(id_window) > 1,
    }
    null_rules = not_null(["team_name", "season", *STAT_COLUMNS])
    return validate(
        exported,
        not_null(["team_id"]) | key_rules | null_rules | max_length(LENGTH_LIMITS),
    )


def reconcile(standings: DataFrame) -> DataFrame:
    """Compare the two providers' standings per run and team, and list the columns that differ."""
    provider_stats = [
        F.max(F.when(F.col("source") == source, F.struct(*STAT_COLUMNS))).alias(prefix)
        for source, prefix in SOURCES.items()
    ]
    mismatches = [
        F.when(~F.equal_null(f"a.{name}", f"b.{name}"), name) for name in STAT_COLUMNS
    ]
    differing_cols = F.when(
        F.isnotnull("a") & F.isnotnull("b"), F.concat_ws(",", *mismatches)
    )
    match_status = (
        F.when(F.isnull("b"), "only_a")
        .when(F.isnull("a"), "only_b")
        .when(F.equal_null("a", "b"), "same")
        .otherwise("different")
    )
    return (
        standings.groupBy("run_id", "team_name")
        .agg(*provider_stats)
        .withColumns({"verdict": match_status, "differing": differing_cols})
        .selectExpr("* EXCEPT (a, b)", "a.points AS a_points", "b.points AS b_points")
    )
