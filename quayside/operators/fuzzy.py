"""Fuzzy-match misspelled names to known names without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import keep_earliest
from quayside.operators.joins import salted_join


def find_closest_candidates(
    names: DataFrame,
    candidates: DataFrame,
    blocking_keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Match each ``name`` to the ``candidate`` with the smallest edit ``distance``.

    Only candidates with the same ``blocking_keys`` are considered, and ties are broken by code
    point order. Names with no candidate within ``max_distance`` are omitted.

    Candidates are split into ``max_distance + 1`` segments. Up to ``max_distance`` edits leave at
    least one segment intact and near its original position, so joining on segments finds every
    match and only compares strings that share one (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    n_segments = max_distance + 1
    segment_expr = f"explode(sequence(0, {max_distance})) AS segment"
    segment_start = f"segment * width DIV {n_segments}"
    segment_length = f"(segment + 1) * width DIV {n_segments} - {segment_start}"
    candidate_segments = candidates.selectExpr(
        *blocking_keys, "candidate", "length(candidate) AS width", segment_expr
    ).withColumn(
        "piece", F.expr(f"substr(candidate, {segment_start} + 1, {segment_length})")
    )

    # Some intact segment i has at most i edits before it and at most max_distance - i after it.
    length_diff = "length(name) - width"
    max_edits_after = f"({max_distance} - segment)"
    shifts = (
        f"sequence(greatest(-segment, {length_diff} - {max_edits_after}),"
        f" least(segment, {length_diff} + {max_edits_after}))"
    )
    candidate_lengths = f"sequence(greatest(length(name) - {max_distance}, 0), length(name) + {max_distance})"
    probes = (
        names.selectExpr(
            *blocking_keys, "name", f"explode({candidate_lengths}) AS width"
        )
        .selectExpr("*", segment_expr)
        .selectExpr("*", f"explode({shifts}) AS shift")
        .withColumn(
            "piece",
            F.expr(
                f"substr(name, greatest({segment_start} + shift, 0) + 1, {segment_length})"
            ),
        )
    )
    matches = (
        salted_join(
            probes, candidate_segments, [*blocking_keys, "width", "segment", "piece"]
        )
        .withColumn("distance", F.levenshtein("name", "candidate", max_distance))
        .filter("distance >= 0")
        .select(*blocking_keys, "name", "candidate", "distance")
    )
    return keep_earliest(matches, [*blocking_keys, "name"], ["distance", "candidate"])
