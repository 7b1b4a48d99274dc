"""Harmonize two providers' team lists and standings into one schema with canonical team names.

A run makes four API calls: teams and standings from each provider. A provider's two calls in one
run form a *delivery*, and a run is *complete* when it has a delivery from both providers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import parse_year
from quayside.functions.text import fold, title_case
from quayside.operators.constraints import validate, filter_valid
from quayside.operators.dedup import keep_earliest, keep_latest
from quayside.operators.execution import with_expensive_column
from quayside.operators.joins import lookup_join
from quayside.plans.league_formats import STAT_COLUMNS, FORMATS, ListFormat
from quayside.plans.responses import FETCH_ORDER, has_bad_status
from quayside.plans.telemetry import execution_status

# Provider name to its column prefix in tables that combine both providers.
SOURCES = {"league_a": "a", "league_b": "b"}
ENDPOINTS = ("teams", "standings")
CALLS = [
    f"{prefix}_{endpoint}" for prefix in SOURCES.values() for endpoint in ENDPOINTS
]

EXPECTED_TEAMS = 20
UNKNOWN = "Unknown"

TEAM_KEY = ("run_id", "source", "name_key")
TABLE_KEY = ("source", "league", "season")
DELIVERY_ORDER = ("ingested_at", "run_id")

HARMONIZED_SCHEMA = """
    run_id BIGINT, source STRING, league STRING, team_id STRING, team_name STRING,
    founded_year INT, stadium_name STRING, city STRING, season INT, table_position INT,
    points INT, games_played INT, wins INT, draws INT, losses INT, goals_for INT,
    goals_against INT, ingested_at TIMESTAMP"""


def filter_league_responses(responses: DataFrame) -> DataFrame:
    """Keep only responses from the two league providers."""
    return responses.filter(F.col("source").isin(*SOURCES))


def parse_calls(
    responses: DataFrame, formats: Sequence[ListFormat] = FORMATS
) -> DataFrame:
    """Parse and validate league responses, with one array column of entries per endpoint."""
    endpoints = list(dict.fromkeys(fmt.endpoint for fmt in formats))
    calls = filter_league_responses(responses)
    for endpoint in endpoints:
        parse_exprs = [
            F.when(_is_call(fmt.source, endpoint), fmt.reading)
            for fmt in formats
            if fmt.endpoint == endpoint
        ]
        calls = with_expensive_column(calls, endpoint, F.coalesce(*parse_exprs))
    is_accepted = F.coalesce(*[f"{endpoint}.accepted" for endpoint in endpoints])
    rules = {
        "bad_status": has_bad_status(),
        "unknown_endpoint": ~F.col("endpoint").isin(endpoints),
        "invalid_json": F.isnull(is_accepted),
        "error_envelope": ~is_accepted,
    }
    return validate(calls, rules).selectExpr(
        "run_id",
        "source",
        "endpoint",
        "request_key AS league",
        "season",
        "latency_ms",
        *FETCH_ORDER,
        *[f"{endpoint}.entries AS {endpoint}" for endpoint in endpoints],
        "broken_rule",
    )


def _is_call(source: str, endpoint: str) -> Column:
    return F.expr(f"source = '{source}' AND endpoint = '{endpoint}'")


def get_completed_calls(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest valid response from ``endpoint`` for each run and provider."""
    formats = [fmt for fmt in FORMATS if fmt.endpoint == endpoint]
    calls = parse_calls(responses.filter(F.col("endpoint") == endpoint), formats)
    return keep_latest(filter_valid(calls), ["run_id", "source"], FETCH_ORDER)


def runs(calls: DataFrame) -> DataFrame:
    """Pivot to one row per run, with its start, end and four calls (null unless completed)."""

    def build_call_column(source: str, endpoint: str) -> Column:
        is_valid_call = F.isnull("broken_rule") & _is_call(source, endpoint)
        details = F.struct(*FETCH_ORDER, "league", "season", "latency_ms", endpoint)
        return F.when(is_valid_call, details).alias(f"{SOURCES[source]}_{endpoint}")

    attempts = calls.select(
        "run_id",
        F.expr("fetched_at AS started_at"),
        F.expr("timestampadd(MILLISECOND, latency_ms, fetched_at) AS ended_at"),
        *[
            build_call_column(source, endpoint)
            for source in SOURCES
            for endpoint in ENDPOINTS
        ],
    )
    return combine_runs(attempts)


def combine_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge partial rows into one row per run, keeping each call's latest non-null response."""

    def get_latest_response(call: str) -> Column:
        sort_key = F.struct(*[f"{call}.{name}" for name in FETCH_ORDER])
        return F.max_by(call, F.when(F.isnotnull(call), sort_key)).alias(call)

    return partial_runs.groupBy("run_id").agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        *map(get_latest_response, CALLS),
    )


def filter_complete_runs(all_runs: DataFrame) -> DataFrame:
    """Keep only runs in which all four calls completed."""
    return all_runs.dropna(subset=CALLS)


def extract_deliveries(all_runs: DataFrame) -> DataFrame:
    """Unpivot to one row per run and provider that has both teams and standings.

    League and season come from the standings call.
    """

    def build_delivery(source: str, prefix: str) -> Column:
        has_both_calls = F.isnotnull(f"{prefix}_teams") & F.isnotnull(
            f"{prefix}_standings"
        )
        fields = F.struct(
            F.lit(source).alias("source"),
            f"{prefix}_standings.league",
            f"{prefix}_standings.season",
            F.date_trunc("second", f"{prefix}_standings.fetched_at").alias(
                "ingested_at"
            ),
            f"{prefix}_teams.teams",
            f"{prefix}_standings.standings",
        )
        return F.when(has_both_calls, fields)

    deliveries = F.array(
        *[build_delivery(source, prefix) for source, prefix in SOURCES.items()]
    )
    return all_runs.select("run_id", F.inline(F.array_compact(deliveries)))


def get_complete_deliveries(responses: DataFrame) -> DataFrame:
    """Extract the deliveries of complete runs from raw responses."""
    return extract_deliveries(filter_complete_runs(runs(parse_calls(responses))))


def drop_empty_standings(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries that have no standings."""
    return deliveries.filter("array_size(standings) > 0")


def current(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery with non-empty standings per provider, league and season."""
    return keep_latest(drop_empty_standings(deliveries), TABLE_KEY, DELIVERY_ORDER)


def canonicalize_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``name`` with ``name_key`` by normalizing it and looking it up in ``aliases``.

    The lookup is not recursive. Unmatched names keep their normalized form.
    """
    normalized = df.withColumn("alias", F.coalesce(fold("name"), F.lit("")))
    return lookup_join(normalized, aliases, ["alias"]).selectExpr(
        "* EXCEPT (name, alias, canonical)", "nvl(canonical, alias) AS name_key"
    )


def explode_entries(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Explode the array ``column`` to one row per entry, with its ``position`` and ``name_key``."""
    other_cols = [name for name in df.columns if name not in (column, *ENDPOINTS)]
    exploded = df.select(*other_cols, F.posexplode(column).alias("position", "entry"))
    return canonicalize_names(
        exploded.select(*other_cols, "position", "entry.*"), aliases
    )


def extract_teams(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the first listed team for each run, provider and canonical name."""
    deduped = keep_earliest(
        explode_entries(df, "teams", aliases), TEAM_KEY, ["position"]
    )
    founded_year = parse_year(F.col("founded")).alias("founded_year")
    return deduped.select(
        *TEAM_KEY, "league", "team_id", founded_year, "stadium_name", "city"
    )


def extract_standings(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the first listed standing for each run, provider and canonical name."""
    deduped = keep_earliest(
        explode_entries(df, "standings", aliases), TEAM_KEY, ["position"]
    )
    return deduped.withColumn("team_name", title_case("name_key"))


def harmonize(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Enrich each standing with its team's details. Teams without a standing are dropped.

    Equivalent to a left join of ``extract_standings`` with ``extract_teams``. Since both arrays of
    a delivery are in the same row, they are concatenated instead and matched by the same
    aggregation that deduplicates team names.
    """

    def tag_entries(endpoint: str) -> Column:
        def tag_entry(entry: Column) -> Column:
            fields = [
                (entry if name == endpoint else F.lit(None)).alias(name)
                for name in ENDPOINTS
            ]
            return F.struct(entry["name"].alias("name"), *fields)

        return F.transform(endpoint, tag_entry)

    combined = deliveries.withColumn("both", F.concat(*map(tag_entries, ENDPOINTS)))
    first_entry_aggs = [
        F.expr(f"min_by({name}, nvl2({name}, position, NULL)) AS {name}")
        for name in ENDPOINTS
    ]
    grouped = explode_entries(combined, "both", aliases).groupBy(
        *TEAM_KEY, "league", "season", "ingested_at"
    )
    return (
        grouped.agg(*first_entry_aggs)
        .filter("standings IS NOT NULL")
        .select(
            "run_id",
            "source",
            "league",
            "teams.team_id",
            title_case("name_key").alias("team_name"),
            parse_year(F.col("teams.founded")).alias("founded_year"),
            "teams.stadium_name",
            "teams.city",
            "season",
            *[f"standings.{name}" for name in STAT_COLUMNS],
            "ingested_at",
        )
        .fillna(UNKNOWN, ["team_id", "stadium_name", "city"])
    )


def get_exported_keys(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the keys of the rows ``harmonize`` produces, for callers that only need counts."""
    return (
        explode_entries(deliveries, "standings", aliases).select(*TEAM_KEY).distinct()
    )


def with_row_counts(all_runs: DataFrame, exported: DataFrame) -> DataFrame:
    """Add ``a_rows`` and ``b_rows``, the ``exported`` row counts per provider, to each run."""
    counts = exported.groupBy("run_id").agg(
        *[
            F.count_if(F.col("source") == source).alias(f"{p}_rows")
            for source, p in SOURCES.items()
        ]
    )
    return all_runs.join(counts, "run_id", "left").fillna(0, ["a_rows", "b_rows"])


def has_expected_rows(a_count_col: str, b_count_col: str, expected: int) -> Column:
    """Check that both providers returned exactly the expected number of rows."""
    return (F.col(a_count_col) == expected) & (F.col(b_count_col) == expected)


def compute_run_metrics(all_runs: DataFrame, exported: DataFrame) -> DataFrame:
    """Compute telemetry per run. A provider's metrics are 0 unless both its calls completed."""

    def build_metric_cols(name: str, metric_sql: str) -> list[Column]:
        has_both_calls = "{p}_teams IS NOT NULL AND {p}_standings IS NOT NULL"
        template = (
            f"bigint(if({has_both_calls}, nvl({metric_sql}, 0), 0)) AS {{p}}_{name}"
        )
        return [F.expr(template.format(p=prefix)) for prefix in SOURCES.values()]

    n_completed = sum(F.isnotnull(call).cast("int") for call in CALLS)
    call_metrics = all_runs.select(
        "run_id",
        "started_at",
        F.expr(
            "timestampdiff(MILLISECOND, started_at, ended_at) AS processing_time_ms"
        ),
        n_completed.alias("api_call_count"),
        F.when(n_completed == len(CALLS), 0.0).otherwise(100.0).alias("error_rate"),
        *build_metric_cols(
            "latency_ms", "bigint({p}_teams.latency_ms) + {p}_standings.latency_ms"
        ),
        *build_metric_cols("raw_teams", "array_size({p}_teams.teams)"),
    )
    metrics = with_row_counts(call_metrics, exported).withColumn(
        "execution_status", execution_status()
    )
    return metrics.withColumnsRenamed({"a_rows": "a_exported", "b_rows": "b_exported"})


def load_totals(expected: int) -> list[Column]:
    """Return aggregate expressions over the output of ``compute_run_metrics``.

    A run is anomalous (``n_odd_runs``) unless both providers exported ``expected`` rows.
    """
    is_anomalous = ~has_expected_rows("a_exported", "b_exported", expected)
    return [
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(error_rate > 0) AS n_failed"),
        F.expr("nvl(sum(api_call_count), 0) AS api_calls"),
        F.expr("nvl(sum(a_raw_teams + b_raw_teams), 0) AS raw_teams"),
        F.expr("nvl(sum(a_exported), 0) AS a_exported"),
        F.expr("nvl(sum(b_exported), 0) AS b_exported"),
        F.count_if(is_anomalous).alias("n_odd_runs"),
        F.max(F.when(is_anomalous, F.col("run_id"))).alias("last_odd_run"),
    ]
