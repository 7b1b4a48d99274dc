"""League standings jobs for two providers: loads, run metrics, quality checks and reports."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.constraints import filter_invalid, filter_valid
from quayside.operators.dedup import keep_latest, filter_newer
from quayside.operators.execution import materialize, run_concurrently
from quayside.operators.joins import get_distinct_keys, anti_join
from quayside.plans import league, league_landing, league_reports, team_identity
from quayside.plans.league_formats import STAT_COLUMNS
from quayside.session import create_scratch_folder
from quayside.sinks.bucketed import BucketedTable
from quayside.sinks.files import counts_to_dataframe, overwrite_csv, overwrite_table
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.csv import read_csv
from quayside.sources.tables import read_table

logger = logging.getLogger(__name__)

RUN_HISTORY_SCHEMA = """
    run_id BIGINT, started_at TIMESTAMP, processing_time_ms BIGINT, api_call_count INT,
    error_rate DOUBLE, a_latency_ms BIGINT, b_latency_ms BIGINT, a_raw_teams BIGINT,
    b_raw_teams BIGINT, a_exported BIGINT, b_exported BIGINT, execution_status STRING"""


def open_standings(spark: SparkSession, out_dir: str, source: str) -> BucketedTable:
    """Open a provider's warehouse table, ``standings_a`` or ``standings_b``, bucketed by league."""
    return BucketedTable(
        spark,
        f"{out_dir}/standings_warehouse/{source}",
        f"standings_{league.SOURCES[source]}",
        league_reports.WAREHOUSE_SCHEMA,
        league_reports.WAREHOUSE_KEY,
        defaults={"ingested_at": "current_timestamp()"},
    )


def harmonize_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_teams: int = league.EXPECTED_TEAMS,
) -> DataFrame:
    """Normalize both providers' payloads to a common standings schema for every complete run.

    Overwrites one CSV dataset per provider under ``standings``, writes rejected responses to
    ``league_rejects``, and records all runs, including failures, in ``league_run_history``. Runs
    with an unexpected team count are still written, with a warning. Reruns are idempotent.
    """
    return _harmonize(
        spark, data_dir, out_dir or create_scratch_folder(spark), expected_teams
    )[0]


def league_load_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_teams: int = league.EXPECTED_TEAMS,
) -> DataFrame:
    """Run ``harmonize_standings`` and return only its totals: runs, failures, calls and rows.

    Totals are collected while the run history is written, so scheduled runs avoid an extra read.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    return counts_to_dataframe(
        spark, _harmonize(spark, data_dir, out_dir, expected_teams)[1]
    )


def league_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each run's calls, latency, row counts and status in ``league_run_history``.

    A run keeps one row, which is replaced when more of its responses have landed.
    """
    responses, aliases = _read_inputs(spark, data_dir)
    runs = materialize(league.runs(league.parse_calls(responses)))
    exported_keys = league.get_exported_keys(
        league.extract_deliveries(league.filter_complete_runs(runs)), aliases
    )
    return _record_runs(
        league.compute_run_metrics(runs, exported_keys),
        out_dir or create_scratch_folder(spark),
    ).read()


def standings_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Upsert the exported standings into one table per provider under ``standings_warehouse``.

    Each table keeps the latest valid row per league, season and team id, regardless of load order.
    Invalid rows go to the provider's ``standings_quarantine``. ``exports`` is an optional folder
    with one CSV dataset per provider; if omitted, the standings are exported first.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    if exports is None:
        harmonize_standings(spark, data_dir, out_dir)
        exports = f"{out_dir}/standings"
    load_tasks = [
        partial(_load_export, spark, exports, out_dir, source)
        for source in league.SOURCES
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *load_tasks))


def land_league_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``league_landing`` with a folder of raw JSON per provider and return a summary."""
    landing_dir = f"{out_dir or create_scratch_folder(spark)}/league_landing"
    documents = materialize(
        league_landing.build_documents(read_table(spark, data_dir, "api_responses"))
    )

    def land_source(source: str) -> DataFrame:
        source_documents = documents.filter(F.col("source") == source).drop("source")
        source_documents.write.json(f"{landing_dir}/{source}", mode="overwrite")
        parsed = league_landing.parse_documents(
            spark.read.text(f"{landing_dir}/{source}"), source
        )
        return league_landing.summarize(parsed, source)

    summary_a, summary_b = run_concurrently(
        spark, lambda: land_source("league_a"), lambda: land_source("league_b")
    )
    return summary_a.union(summary_b)


def league_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both providers' teams in a common schema with canonical names."""
    responses, aliases = _read_inputs(spark, data_dir)
    return league.extract_teams(league.get_completed_calls(responses, "teams"), aliases)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both providers' standings in a common typed schema with canonical team names."""
    responses, aliases = _read_inputs(spark, data_dir)
    standings = league.extract_standings(
        league.get_completed_calls(responses, "standings"), aliases
    )
    return standings.select(
        *league.TEAM_KEY, "league", "season", *STAT_COLUMNS, "fetched_at"
    )


def audit_row_counts(
    spark: SparkSession, data_dir: str, expected_teams: int = league.EXPECTED_TEAMS
) -> DataFrame:
    """Check whether each run, including failed runs, has the expected row count per provider."""
    responses, aliases = _read_inputs(spark, data_dir)
    runs = league.filter_league_responses(responses).select("run_id").distinct()
    exported_keys = league.get_exported_keys(
        league.get_complete_deliveries(responses), aliases
    )
    counts = league.with_row_counts(runs, exported_keys)
    return counts.withColumn(
        "passed", league.has_expected_rows("a_rows", "b_rows", expected_teams)
    )


def rank_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by their results and compare with the positions reported by the providers."""
    responses, aliases = _read_inputs(spark, data_dir)
    return league_reports.rank(
        league.extract_standings(league.get_complete_deliveries(responses), aliases)
    )


def reconcile_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the two providers' versions of the same standings."""
    responses, aliases = _read_inputs(spark, data_dir)
    standings = league.extract_standings(
        league.get_complete_deliveries(responses), aliases
    )
    return league_reports.reconcile(standings)


def current_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standings for each provider, league and season."""
    responses, aliases = _read_inputs(spark, data_dir)
    return league.harmonize(
        league.current(league.get_complete_deliveries(responses)), aliases
    )


def standings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per game by city from the current standings."""
    return league_reports.aggregate_by_city(current_standings(spark, data_dir))


def audit_standings_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the harmonized rows that would violate the standings tables' constraints."""
    responses, aliases = _read_inputs(spark, data_dir)
    harmonized = league.harmonize(league.get_complete_deliveries(responses), aliases)
    return league_reports.audit_constraints(harmonized)


def suggest_team_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Suggest the most likely canonical name for each team name missing from the alias table."""
    responses, aliases = _read_inputs(spark, data_dir)
    teams = league.explode_entries(
        league.get_completed_calls(responses, "teams"), "teams", aliases
    )
    standings = league_standings(spark, data_dir)
    return team_identity.suggest_aliases(standings, teams, aliases, max_distance)


def master_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id per club across providers, name changes and reissued provider ids."""
    return team_identity.assign_master_ids(league_teams(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_responses"), read_table(
        spark, data_dir, "team_aliases"
    )


def _harmonize(
    spark: SparkSession, data_dir: str, out_dir: str, expected_teams: int
) -> tuple[DataFrame, dict[str, int | None]]:
    responses, aliases = _read_inputs(spark, data_dir)
    calls = materialize(league.parse_calls(responses))
    rejects = filter_invalid(calls).selectExpr(
        "response_id", "run_id", "source", "broken_rule AS reason"
    )
    observation = Observation()

    def export_standings() -> DataFrame:
        runs = materialize(league.runs(calls))
        standings = materialize(
            league.harmonize(
                league.extract_deliveries(league.filter_complete_runs(runs)), aliases
            )
        )

        def write_source_csv(source: str) -> None:
            overwrite_csv(
                standings.filter(F.col("source") == source),
                f"{out_dir}/standings/{source}",
            )

        def record_metrics() -> None:
            metrics = league.compute_run_metrics(runs, standings)
            _record_runs(
                metrics.observe(observation, *league.load_totals(expected_teams)),
                out_dir,
            )

        run_concurrently(
            spark,
            record_metrics,
            *[partial(write_source_csv, source) for source in league.SOURCES],
        )
        return standings

    write_rejects = partial(overwrite_table, rejects, f"{out_dir}/league_rejects")
    standings, _ = run_concurrently(spark, export_standings, write_rejects)
    totals = observation.get
    if totals["n_odd_runs"]:
        logger.warning(
            "%d runs, up to run %d, lack exactly %d rows per provider; see league_run_history",
            totals["n_odd_runs"],
            totals["last_odd_run"],
            expected_teams,
        )
    return standings, totals


def _record_runs(metrics: DataFrame, out_dir: str) -> KeyedTable:
    path = f"{out_dir}/league_run_history"
    history = KeyedTable(metrics.sparkSession, path, RUN_HISTORY_SCHEMA, ["run_id"])
    if history.exists():
        metrics = materialize(metrics)
        existing = history.find(get_distinct_keys(metrics, history.keys))
        metrics = anti_join(metrics, existing, existing.columns)
    history.merge(metrics)
    return history


def _load_export(
    spark: SparkSession, exports: str, out_dir: str, source: str
) -> DataFrame:
    table = open_standings(spark, out_dir, source)
    schema = league_reports.WAREHOUSE_SCHEMA
    quarantine = AppendLog(
        spark,
        f"{out_dir}/standings_quarantine/{source}",
        f"{schema}, broken_rule STRING, row_hash BIGINT",
        ["run_id", "row_hash"],
    )
    exported = read_csv(spark, f"{exports}/{source}", league.HARMONIZED_SCHEMA)
    validated = materialize(league_reports.validate_for_warehouse(exported))
    latest = keep_latest(filter_valid(validated), table.keys, league.DELIVERY_ORDER)
    if table.exists():
        latest = filter_newer(
            latest, table.find(validated), table.keys, league.DELIVERY_ORDER
        )
    latest = materialize(latest.drop("replaced"))
    rejects = filter_invalid(validated).withColumn(
        "row_hash", F.xxhash64(F.to_json(F.struct("*")))
    )
    run_concurrently(
        spark,
        lambda: table.merge(latest),
        lambda: quarantine.append(rejects.distinct()),
    )
    return table.read()
