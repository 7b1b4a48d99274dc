"""Entity resolution for team names and provider IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.operators.execution import materialize
from quayside.operators.fuzzy import find_closest_candidates
from quayside.operators.joins import lookup_join


def suggest_aliases(
    standings: DataFrame, teams: DataFrame, aliases: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest the closest canonical name in the same league for each unmatched standings name."""
    occurrences = standings.selectExpr(
        "league", "name_key AS name", "1 AS n_rows"
    ).union(teams.selectExpr("league", "name_key AS name", "0 AS n_rows"))
    canonical = aliases.selectExpr("canonical AS name", "true AS is_known").distinct()
    name_counts = occurrences.groupBy("league", "name").agg(
        F.expr("sum(n_rows) AS n_rows")
    )
    names = materialize(lookup_join(name_counts, canonical, ["name"]))
    unmatched = names.filter("is_known IS NULL AND n_rows > 0 AND name <> ''")
    candidates = names.filter("is_known").selectExpr("league", "name AS candidate")
    best_matches = find_closest_candidates(
        unmatched, candidates, ["league"], max_distance
    )
    return unmatched.join(best_matches, ["league", "name"], "left").selectExpr(
        "league", "name AS name_key", "n_rows", "candidate AS suggestion", "distance"
    )


def assign_master_ids(teams: DataFrame) -> DataFrame:
    """Assign each club a master ID: the smallest ``source:team_id`` in its connected component.

    Two IDs are linked if they ever shared a name in the same league, and links are transitive.
    Each ID gets an edge to the smallest ID with the same name, which avoids generating all pairs.
    """
    name_cols = ["league", "name_key"]
    team_names = materialize(
        teams.filter("team_id <> ''")
        .selectExpr(
            *name_cols, "source", "team_id", "concat(source, ':', team_id) AS node"
        )
        .distinct()
    )
    nodes = team_names.filter("name_key <> ''").selectExpr(*name_cols, "node AS a")
    edges = lookup_join(
        nodes, nodes.groupBy(*name_cols).agg(F.expr("min(a) AS b")), name_cols, "inner"
    )
    team_ids = team_names.select("source", "team_id", "node").distinct()
    components = materialize(
        team_ids.join(connected_components(edges), "node", "left").withColumn(
            "component", F.nvl("component", "node")
        )
    )
    master_ids = components.groupBy("component").agg(
        F.expr("min(node) AS master_id"), F.expr("count(*) AS n_ids")
    )
    return lookup_join(components, master_ids, ["component"]).select(
        "source", "team_id", "master_id", "n_ids"
    )
