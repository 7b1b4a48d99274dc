import random
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside.operators import constraints, dedup, joins, merge
from quayside.operators.arrow import map_column
from quayside.operators.components import connected_components
from quayside.operators.execution import run_concurrently
from quayside.operators.fuzzy import find_closest_candidates
from quayside.operators.ordering import (
    with_row_number,
    with_nearest,
    with_trailing_window,
)
from tests.support import at, table, tuples


def test_keep_latest_and_earliest_return_whole_rows_and_sort_nulls_first():
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "keyless"),
    ]
    df = table("key STRING, version INT, value STRING", versions)
    assert tuples(dedup.keep_latest(df, ["key"], ["version"])) == [
        versions[3],
        versions[1],
    ]
    assert tuples(dedup.keep_earliest(df, ["key"], ["version"])) == [
        versions[3],
        versions[2],
    ]


def test_filter_newer_keeps_only_new_keys_and_higher_versions():
    stored_df = table("key INT, version INT", [(1, 5), (2, 5), (3, 5)])
    incoming_df = table("key INT, version INT", [(1, 4), (2, 5), (3, 6), (4, 0)])
    newer_df = dedup.filter_newer(incoming_df, stored_df, ["key"], ["version"])
    assert tuples(newer_df, "key", "version", "replaced.version") == [
        (3, 6, 5),
        (4, 0, None),
    ]


def test_semi_and_anti_joins_are_null_safe_and_do_not_duplicate_rows():
    df = table("a INT, b INT", [(1, None), (1, 2), (None, None)])
    keys_df = table("a INT, b INT", [(1, None), (1, None), (9, 9)])
    assert tuples(joins.semi_join(df, keys_df, ["a", "b"])) == [(1, None)]
    assert tuples(joins.anti_join(df, keys_df, ["a", "b"])) == [(None, None), (1, 2)]


def test_salted_join_matches_inner_join_and_distributes_hot_key():
    left_df = table("key INT, a INT", [(n % 3 and n, n) for n in range(90)])
    right_df = table("key INT, b INT", [(n % 3 and n, n // 2) for n in range(120)] * 2)
    joined_df = joins.salted_join(left_df, right_df, ["key"], partners_per_task=4)
    assert tuples(joined_df) == tuples(left_df.join(right_df, "key"))
    assert (
        len(set(tuples(joined_df.filter("key = 0").select(F.spark_partition_id())))) > 4
    )


def test_upsert_applies_per_column_merge_rules():
    schema = "id INT, title STRING, text STRING, status STRING"
    stored_df = table(
        schema, [(1, "t", "x", None), (2, "t", "x", "done"), (3, "t", "x", "done")]
    )
    changes_df = table(
        schema, [(1, None, None, "new"), (2, "u", "y", "new"), (4, "u", None, "new")]
    )
    merged_df = merge.upsert(
        stored_df, changes_df, "id", overwrite=["title"], unless_null=["text"]
    )
    assert tuples(merged_df) == [
        (1, None, "x", None),
        (2, "u", "y", "done"),
        (4, "u", None, "new"),
    ]


def test_update_by_key_ignores_unmatched_keys():
    stored_df = table(
        "id INT, title STRING, score INT", [(1, "a", None), (2, "b", None)]
    )
    updated_df = merge.update_by_key(
        stored_df, table("id INT, score INT", [(2, 9), (3, 9)]), "id"
    )
    assert tuples(updated_df, "id", "title", "score") == [(2, "b", 9)]


def test_invalid_row_is_quarantined_with_first_violated_rule():
    df = table(
        "name STRING, n INT", [(None, -1), ("abc", -1), ("éé", -1), ("éé", None)]
    )
    rules = constraints.not_null(["name"]) | constraints.max_length({"name": 2})
    validated_df = constraints.validate(df, rules | constraints.non_negative(["n"]))
    assert tuples(constraints.filter_valid(validated_df)) == [("éé", None)]
    violations = [rule for *_, rule in tuples(constraints.filter_invalid(validated_df))]
    assert violations == ["not_null:name", "max_length:name", "non_negative:n"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_connected_components_handles_long_chains_hubs_and_cycles():
    groups = [range(100), range(100, 400), range(400, 403), range(500, 502)]
    edges = [*pairwise(groups[0]), *[(399, spoke) for spoke in groups[1]]]
    edges += [
        (400, 401),
        (401, 402),
        (402, 400),
        (500, 501),
        (501, 500),
        (600, 600),
        (700, None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in tuples(connected_components(table("a INT, b INT", edges))):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [list(group) for group in groups]


def test_graph_with_only_self_loops_has_no_components():
    assert tuples(connected_components(table("a INT, b INT", [(1, 1)]))) == []


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_fuzzy_matching_agrees_with_brute_force(limit):
    rng = random.Random(limit)

    def generate_scoped_names():
        return {
            (rng.randrange(300), "".join(rng.choices("ab𝒳", k=rng.randrange(10))))
            for _ in range(1000)
        }

    names = generate_scoped_names()
    candidates = generate_scoped_names()
    expected = []
    for scope, name in sorted(names):
        scored = [
            (edit_distance(name, other), other)
            for other_scope, other in candidates
            if other_scope == scope
        ]
        if scored and min(scored)[0] <= limit:
            expected.append((scope, name, *min(scored)))
    closest_df = find_closest_candidates(
        table("scope INT, name STRING", names),
        table("scope INT, candidate STRING", candidates),
        ["scope"],
        limit,
    )
    assert tuples(closest_df, "scope", "name", "distance", "candidate") == expected


def test_row_numbers_and_trailing_windows_span_slices_and_blocks_of_hot_key():
    values = {"hot": list(range(0, 900, 3)), "cold": [5, 7], "single": [1]}
    rows = [(key, value) for key in values for value in values[key]]
    random.Random(3).shuffle(rows)
    numbered_df = with_row_number(
        table("key STRING, value INT", rows), ["key"], ["value"], "n"
    )

    def trailing_sum(window):
        return {"total": F.sum("value").over(window.rowsBetween(-6, 0))}

    assert tuples(
        with_trailing_window(numbered_df, ["key"], "n", 6, trailing_sum, block_rows=4)
    ) == sorted(
        (key, value, n, sum(values[key][max(n - 7, 0) : n]))
        for key in values
        for n, value in enumerate(values[key], 1)
    )


@pytest.mark.parametrize("slotting", [{}, {"slot": None}])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_agrees_with_brute_force(forward, slotting):
    rng = random.Random(4)
    minutes = [None, *range(0, 1500, 10)]
    rows = [
        (n, rng.choice([1, 1, 2, None]), rng.choice(minutes), rng.random() < 0.5)
        for n in range(400)
    ]
    expected = []
    for n, user, minute, _ in filter(lambda row: row[3], rows):
        candidates = [
            (
                (other_minute - minute if forward else minute - other_minute)
                * 60_000_000,
                -other_id,
            )
            for other_id, other_user, other_minute, is_left in rows
            if not is_left
            and other_user == user
            and None not in (user, minute, other_minute)
        ]
        matches = [
            candidate
            for candidate in candidates
            if 0 <= candidate[0] <= 30 * 60_000_000
        ]
        expected.append(
            (n, -min(matches)[1], min(matches)[0]) if matches else (n, None, None)
        )
    events = [
        (n, user, m if m is None else at(minutes=m), is_left)
        for n, user, m, is_left in rows
    ]
    result_df = with_nearest(
        table("id INT, user INT, time TIMESTAMP, seeks BOOLEAN", events),
        ["user"],
        time="time",
        identity="id",
        seeking=F.col("seeks"),
        sought=~F.col("seeks"),
        within=timedelta(minutes=30),
        forward=forward,
        **slotting,
    )
    assert tuples(result_df, "id", "nearest_id", "gap_micros") == expected


def test_map_column_bounds_results_held_in_python_memory(spark):
    class TrackedResult(dict):
        n_alive = 0

        def __init__(self, html):
            type(self).n_alive += 1
            self.update(length=html and len(html), n_alive=self.n_alive)

        def __del__(self):
            type(self).n_alive -= 1

    size_expr = "CASE id WHEN 7 THEN 1000000 WHEN 8 THEN NULL ELSE 10000 END AS size"
    pages_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", size_expr, "repeat('x', size) AS html"
    )
    mapped_df = map_column(
        pages_df, "html", "result", "STRUCT<length: INT, n_alive: INT>", TrackedResult
    )
    ids, sizes, lengths, live_counts = zip(*tuples(mapped_df, "id", "size", "result.*"))
    assert ids == tuple(range(1000)) and lengths == sizes
    assert max(live_counts) < 30
