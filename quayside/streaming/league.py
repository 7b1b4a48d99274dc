"""Incrementally update the current league standings as responses from new runs arrive."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_latest
from quayside.operators.execution import materialize, run_concurrently
from quayside.operators.joins import get_distinct_keys, anti_join
from quayside.plans import league
from quayside.session import create_scratch_folder
from quayside.sinks.keyed import KeyedTable
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches

_INDEX_SCHEMA = (
    "run_id BIGINT, source STRING, league STRING, season INT, ingested_at TIMESTAMP"
)
# League is the leading key column, so a batch reads only the pages for the leagues it references.
_INDEX_KEY = ("league", "source", "season", "run_id")


def open_table_index(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the index that records which run delivered each league table, and when."""
    path = f"{out_dir}/state/runs_by_league"
    return KeyedTable(spark, path, _INDEX_SCHEMA, _INDEX_KEY, indexed=True)


def stream_current_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each league's latest complete run under ``live_standings``, one table per provider.

    A run's responses may arrive out of order and across batches. All runs are kept in state, since
    a correction can empty the latest standings and make the previous run current again. An index
    locates that run, so a batch avoids parsing the payloads of other runs. The index is queried by
    league and is rebuilt from the stored runs if it is missing.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    aliases = read_table(spark, data_dir, "team_aliases")
    responses = stream_table(spark, data_dir, "api_responses", trigger.files_per_batch)
    run_schema = league.runs(league.parse_calls(responses)).schema.toNullable().toDDL()
    state_dir = f"{out_dir}/state"
    run_state = KeyedTable(
        spark, f"{state_dir}/league_runs", run_schema, ["run_id"], indexed=True
    )
    index = open_table_index(spark, out_dir)
    if run_state.exists() and not index.exists():
        index.merge(_get_standings_deliveries(run_state.read()))
    tables = {
        source: KeyedTable(
            spark,
            f"{out_dir}/live_standings/{source}",
            league.HARMONIZED_SCHEMA,
            league.TABLE_KEY,
        )
        for source in league.SOURCES
    }

    def process_batch(batch: DataFrame) -> None:
        run_ids = get_distinct_keys(batch, run_state.keys)
        incoming_runs = league.runs(league.parse_calls(batch))
        partial_runs = materialize(incoming_runs.unionByName(run_state.find(run_ids)))
        updated_runs = league.combine_runs(partial_runs)
        referenced_tables = _get_referenced_tables(partial_runs)
        affected_keys = get_distinct_keys(referenced_tables, league.TABLE_KEY)
        candidates = _get_standings_deliveries(updated_runs)
        if run_state.exists():
            other_runs = anti_join(
                index.find(affected_keys, league.TABLE_KEY), run_ids, run_state.keys
            )
            latest_runs = materialize(
                keep_latest(other_runs, league.TABLE_KEY, league.DELIVERY_ORDER)
            )
            stored = _get_standings_deliveries(
                run_state.find(get_distinct_keys(latest_runs, run_state.keys))
            )
            candidates = candidates.unionByName(
                stored.join(latest_runs, ["run_id", "source"], "left_semi")
            )
        standings = materialize(league.harmonize(league.current(candidates), aliases))
        run_concurrently(
            spark,
            lambda: index.merge(
                _get_standings_deliveries(updated_runs), cleared=referenced_tables
            ),
            *[
                partial(_replace_source_rows, *item, standings, affected_keys)
                for item in tables.items()
            ],
        )
        # Write the run state last, so a batch retried before this point detects the same changes.
        run_state.merge(updated_runs)

    run_batches(
        league.filter_league_responses(responses),
        process_batch,
        out_dir,
        "current_standings",
        trigger,
    )
    return reduce(DataFrame.union, [table.read() for table in tables.values()])


def _get_standings_deliveries(runs: DataFrame) -> DataFrame:
    return league.drop_empty_standings(
        league.extract_deliveries(league.filter_complete_runs(runs))
    )


def _get_referenced_tables(runs: DataFrame) -> DataFrame:
    """Return the table keys referenced by each run's current or superseded standings calls."""
    key_exprs = [
        f"'{source}', {prefix}_standings.league, {prefix}_standings.season"
        for source, prefix in league.SOURCES.items()
    ]
    unpivoted = runs.selectExpr(
        "run_id", f"stack({len(key_exprs)}, {', '.join(key_exprs)})"
    )
    return unpivoted.toDF("run_id", *league.TABLE_KEY).filter("league IS NOT NULL")


def _replace_source_rows(
    source: str, table: KeyedTable, rows: DataFrame, touched: DataFrame
) -> None:
    matches_source = F.col("source") == source
    table.merge(rows.filter(matches_source), cleared=touched.filter(matches_source))
