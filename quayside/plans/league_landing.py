"""Raw league deliveries as JSON documents of the form ``{run_id, teams, standings}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.operators.execution import with_expensive_column
from quayside.plans import league
from quayside.plans.league_formats import (
    A_LEAGUE,
    A_TEAM,
    B_STANDING,
    B_TEAM,
    RAW_FORMATS,
)

# Element schemas of each provider's two arrays. For league_a, standings is an array of leagues.
ELEMENT_SCHEMAS = {
    "league_a": {"teams": A_TEAM, "standings": A_LEAGUE},
    "league_b": {"teams": B_TEAM, "standings": B_STANDING},
}


def build_documents(responses: DataFrame) -> DataFrame:
    """Return one row per delivery with raw teams and standings. Missing arrays become empty."""
    calls = league.parse_calls(responses, RAW_FORMATS)
    return league.extract_deliveries(league.runs(calls)).select(
        "run_id", "source", *league.ENDPOINTS
    )


def parse_documents(lines: DataFrame, source: str) -> DataFrame:
    """Parse the JSON documents in the ``value`` column using the provider's schema."""
    schemas = ELEMENT_SCHEMAS[source]
    template = (
        "STRUCT<run_id: BIGINT, teams: ARRAY<{teams}>, standings: ARRAY<{standings}>>"
    )
    parsed = with_expensive_column(
        lines, "document", js.parse("value", template.format(**schemas))
    )
    return parsed.select(
        "document.run_id",
        *[
            js.extract_records("value", F.col("document"), f"$.{name}", schema).alias(
                name
            )
            for name, schema in schemas.items()
        ],
    )


def summarize(documents: DataFrame, source: str) -> DataFrame:
    """Return each document's array sizes and the raw names of its first and last team."""
    name_path = "team.name" if source == "league_a" else "team_name"
    return documents.selectExpr(
        "run_id",
        f"'{source}' AS source",
        "array_size(teams) AS n_teams",
        "array_size(standings) AS n_standings",
        f"try_element_at(teams, 1).{name_path} AS first_team",
        f"try_element_at(teams, -1).{name_path} AS last_team",
    )
