"""Response schemas of the league providers and their mappings to the shared columns.

``league_a`` sends nested, typed JSON in an envelope; ``league_b`` sends a top-level array of flat
entries with numbers encoded as strings.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.functions.numbers import coerce_int
from quayside.plans.responses import successful_body

A_TEAM = """STRUCT<
    team: STRUCT<id: STRING, name: STRING, founded: STRING>,
    venue: STRUCT<name: STRING, city: STRING>>"""
A_STANDING = """STRUCT<
    team: STRUCT<name: STRING>, rank: INT, points: INT,
    `all`: STRUCT<played: INT, win: INT, draw: INT, lose: INT,
        goals: STRUCT<`for`: INT, against: INT>>>"""
A_LEAGUE = f"STRUCT<league: STRUCT<standings: ARRAY<ARRAY<{A_STANDING}>>>>"
B_TEAM = """STRUCT<
    team_key: STRING, team_name: STRING, team_founded: STRING,
    venue: STRUCT<venue_name: STRING, venue_city: STRING>>"""
B_STANDING = """STRUCT<
    team_name: STRING, overall_league_position: STRING, overall_league_PTS: STRING,
    overall_league_payed: STRING, overall_league_W: STRING, overall_league_D: STRING,
    overall_league_L: STRING, overall_league_GF: STRING, overall_league_GA: STRING>"""

# Shared column name to its (league_a, league_b) field paths within an entry.
TEAM_COLUMNS = {
    "name": ("team.name", "team_name"),
    "team_id": ("team.id", "team_key"),
    "founded": ("team.founded", "team_founded"),
    "stadium_name": ("venue.name", "venue.venue_name"),
    "city": ("venue.city", "venue.venue_city"),
}
STANDING_COLUMNS = {
    "name": ("team.name", "team_name"),
    "table_position": ("rank", "overall_league_position"),
    "points": ("points", "overall_league_PTS"),
    "games_played": ("all.played", "overall_league_payed"),
    "wins": ("all.win", "overall_league_W"),
    "draws": ("all.draw", "overall_league_D"),
    "losses": ("all.lose", "overall_league_L"),
    "goals_for": ("all.goals.for", "overall_league_GF"),
    "goals_against": ("all.goals.against", "overall_league_GA"),
}
STAT_COLUMNS = tuple(name for name in STANDING_COLUMNS if name != "name")


@dataclass(frozen=True)
class ListFormat:
    """Parsing spec for the list in an endpoint's response. Entries stay raw without ``columns``."""

    source: str
    endpoint: str
    body_schema: str
    list_path: str
    entry_schema: str = "VARIANT"
    columns: Mapping[str, tuple[str, str]] | None = None

    @cached_property
    def reading(self) -> Column:
        """Expression that parses a body into ``accepted`` and ``entries``; null for invalid JSON.

        Cached because it is slow to build and streaming jobs need it in every micro-batch.
        """
        body = successful_body()

        def build_result(parsed: Column) -> Column:
            if self.source == "league_a":
                accepted = F.isnotnull(parsed) & js.is_empty(parsed["errors"])
            else:
                accepted = js.is_array_text(body)
            entries = js.extract_records(
                body, parsed, self.list_path, self.entry_schema
            )
            if self.columns:
                entries = F.transform(
                    entries, lambda entry: self._shared_columns(entry)
                )
            return F.struct(
                accepted.alias("accepted"), F.nvl(entries, F.array()).alias("entries")
            )

        return js.parse(body, self.body_schema, build_result)

    def _shared_columns(self, entry: Column) -> Column:
        def get_field(name: str, a_path: str, b_path: str) -> Column:
            if self.source == "league_a":
                return js.at(entry, f"$.{a_path}")
            raw_value = js.at(entry, f"$.{b_path}")
            return coerce_int(raw_value) if name in STAT_COLUMNS else raw_value

        return F.struct(
            *[
                get_field(name, *paths).alias(name)
                for name, paths in self.columns.items()
            ]
        )


def _envelope_schema(element_schema: str) -> str:
    return f"STRUCT<errors: VARIANT, response: ARRAY<{element_schema}>>"


# For league_a standings, only the first group of the first league is used.
_FIRST_GROUP_PATH = "$.response[0].league.standings[0]"

FORMATS = (
    ListFormat(
        "league_a",
        "teams",
        _envelope_schema(A_TEAM),
        "$.response",
        A_TEAM,
        TEAM_COLUMNS,
    ),
    ListFormat(
        "league_a",
        "standings",
        _envelope_schema(A_LEAGUE),
        _FIRST_GROUP_PATH,
        A_STANDING,
        STANDING_COLUMNS,
    ),
    ListFormat("league_b", "teams", f"ARRAY<{B_TEAM}>", "$", B_TEAM, TEAM_COLUMNS),
    ListFormat(
        "league_b",
        "standings",
        f"ARRAY<{B_STANDING}>",
        "$",
        B_STANDING,
        STANDING_COLUMNS,
    ),
)

RAW_FORMATS = (
    ListFormat("league_a", "teams", _envelope_schema("VARIANT"), "$.response"),
    ListFormat("league_a", "standings", _envelope_schema("VARIANT"), "$.response"),
    ListFormat("league_b", "teams", "ARRAY<VARIANT>", "$"),
    ListFormat("league_b", "standings", "ARRAY<VARIANT>", "$"),
)
