import json

import pytest

from quayside import jobs
from quayside.jobs.league import RUN_HISTORY_SCHEMA
from quayside.plans.league import HARMONIZED_SCHEMA
from quayside.sinks.keyed import KeyedTable
from quayside.sources.csv import read_csv
from tests.league_feeds import a_standings, a_teams, b_teams, make_feed_response, run
from tests.support import at, data_files, land, table, tuples


@pytest.fixture(autouse=True)
def aliases(data):
    alias_pairs = [
        ("town", "town utd"),
        ("town utd", "town united"),
        ("rovers fc", "rovers"),
    ]
    land(data, "team_aliases", alias_pairs)


def test_harmonize_left_joins_standings_to_teams_and_keeps_first_duplicate(
    spark, data, out
):
    responses = [
        make_feed_response(
            1, "a_teams", a_teams("\tTOWN ", "Town", "no standing", None)
        ),
        make_feed_response(
            1, "a_standings", a_standings("town", "TOWN", "o'side", " ")
        ),
        *run(1, "Rovers FC")[2:],
    ]
    harmonized_df = jobs.harmonize_standings(
        spark, land(data, "api_responses", responses), out
    )
    columns = ["source", "team_name", "team_id", "founded_year", "city", "points"]
    assert tuples(harmonized_df, *columns) == [
        ("league_a", "", "4", 1900, 'Port "A", Shire', 5),
        ("league_a", "O'Side", "Unknown", None, "Unknown", 6),
        ("league_a", "Town Utd", "1", 1900, 'Port "A", Shire', 8),
        ("league_b", "Rovers", "b1", None, "Unknown", 8),
    ]
    for source in ("league_a", "league_b"):
        written_df = read_csv(spark, f"{out}/standings/{source}", HARMONIZED_SCHEMA)
        expected_df = harmonized_df.filter(harmonized_df.source == source).replace(
            "", None
        )
        assert tuples(written_df) == tuples(expected_df)


def test_failed_runs_are_logged_once_and_do_not_block_other_runs(
    spark, data, out, caplog
):
    failed_responses = [
        make_feed_response(2, "b_teams", {"error": 404}),
        make_feed_response(
            3, "a_teams", {"errors": {"quota": "spent"}, "response": []}
        ),
        make_feed_response(4, "a_teams", "<html>"),
        make_feed_response(5, "a_teams", a_teams("x"), status_code=429),
    ]
    land(
        data, "api_responses", [*run(1, "x"), *run(2, "x", "y")[:2], *failed_responses]
    )
    for _ in range(2):
        harmonized_df = jobs.harmonize_standings(spark, data, out, expected_teams=1)
        assert tuples(harmonized_df, "run_id") == [(1,), (1,)]
    history_df = KeyedTable(
        spark, f"{out}/league_run_history", RUN_HISTORY_SCHEMA, ["run_id"]
    ).read()
    columns = ["run_id", "api_call_count", "a_raw_teams", "a_exported", "error_rate"]
    assert tuples(history_df, *columns) == [
        (1, 4, 1, 1, 0),
        (2, 2, 2, 0, 100),
        *[(run_id, 0, 0, 0, 100) for run_id in (3, 4, 5)],
    ]
    reasons = [
        (2, "error_envelope"),
        (3, "error_envelope"),
        (4, "invalid_json"),
        (5, "bad_status"),
    ]
    assert (
        tuples(spark.read.parquet(f"{out}/league_rejects"), "run_id", "reason")
        == reasons
    )
    assert "4 runs, up to run 5, lack exactly 1 rows" in caplog.text


def test_type_mismatches_do_not_affect_other_teams(spark, data):
    a_entries = [
        7,
        {"team": {"name": "x"}, "rank": "1", "points": 3, "all": []},
        {"team": "y"},
    ]
    b_entries = [
        {"team_name": "x", "overall_league_position": 2.9, "overall_league_PTS": []},
        "junk",
    ]
    responses = [
        make_feed_response(
            1, "a_standings", {"response": [{"league": {"standings": [a_entries, 5]}}]}
        ),
        make_feed_response(1, "b_standings", b_entries),
        make_feed_response(2, "a_standings", {"errors": None}),
    ]
    standings_df = jobs.league_standings(spark, land(data, "api_responses", responses))
    assert tuples(standings_df, "source", "name_key", "table_position", "points") == [
        ("league_a", "", None, None),
        ("league_a", "x", None, 3),
        ("league_b", "", 0, 0),
        ("league_b", "x", 2, 0),
    ]


def test_duplicate_json_keys_use_last_value_in_envelope_and_entries(spark, data):
    def make_standings_json(entries):
        return f'[{{"league": {{"standings": [[{entries}]]}}}}]'

    stale = make_standings_json('{"team": {"name": "stale"}}')
    with_invalid_entry = make_standings_json(
        '7, {"team": {"name": "x"}, "rank": 1, "points": 3, "points": "x"}'
    )
    last_values = ["[]", "null", '"gone"', json.dumps(stale), with_invalid_entry]
    responses = [
        make_feed_response(
            run_id, "a_standings", f'{{"response": {stale}, "response": {last_value}}}'
        )
        for run_id, last_value in enumerate(last_values)
    ]
    team = '{"team": {"name": "x"}, "venue": {"city": "Port"}, "venue": "x"}'
    responses.append(
        make_feed_response(0, "a_teams", f'{{"response": [{team}], "response": null}}')
    )
    responses.append(
        make_feed_response(
            1, "a_teams", f'{{"response": [{json.dumps(team)}, {team}]}}'
        )
    )
    land(data, "api_responses", responses)
    standings_df = jobs.league_standings(spark, data)
    rows = tuples(standings_df, "run_id", "name_key", "table_position", "points")
    assert rows == [(4, "", None, None), (4, "x", 1, None)]
    teams = tuples(jobs.league_teams(spark, data), "run_id", "name_key", "city")
    assert teams == [(1, "", None), (1, "x", None)]


def test_landing_preserves_raw_payloads_and_overwrites_previous_output(
    spark, data, out, tmp_path
):
    jobs.land_league_payloads(
        spark, land(tmp_path / "earlier", "api_responses", run(9, "x")), out
    )
    teams = [*b_teams(" Étoile\n", "x"), None]
    responses = [
        make_feed_response(1, "b_teams", json.dumps(teams, indent=2)),
        make_feed_response(1, "b_standings", []),
    ]
    summary_df = jobs.land_league_payloads(
        spark, land(data, "api_responses", responses), out
    )
    assert tuples(summary_df) == [(1, "league_b", 3, 0, " Étoile\n", None)]
    files = data_files(f"{out}/league_landing")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert documents == [{"run_id": 1, "teams": teams, "standings": []}]


def test_master_ids_link_renamed_teams_but_not_empty_names(spark, data):
    id_name_pairs = [
        ("1", "old"),
        ("2", "old"),
        ("2", "new"),
        ("10", "new"),
        ("3", ""),
        ("4", ""),
    ]
    responses = [
        make_feed_response(run_id, "b_teams", [{"team_key": key, "team_name": name}])
        for run_id, (key, name) in enumerate([*id_name_pairs, ("", "new")])
    ]
    master_ids_df = jobs.master_team_ids(spark, land(data, "api_responses", responses))
    assert tuples(master_ids_df, "team_id", "master_id", "n_ids") == [
        *[(team_id, "league_b:1", 3) for team_id in ("1", "10", "2")],
        ("3", "league_b:3", 1),
        ("4", "league_b:4", 1),
    ]


def test_run_split_across_batches_upserts_one_success_row(spark, data, out):
    def land_and_collect_metrics(batch):
        history_df = jobs.league_run_metrics(
            spark, land(data, "api_responses", batch), out
        )
        return tuples(history_df)

    failed_attempt = make_feed_response(
        1, "b_teams", None, status_code=500, fetched_at=at(seconds=-1)
    )
    responses = run(1, "x", "X", "y")
    assert land_and_collect_metrics(responses[:2]) == [
        (1, at(), 10, 2, 100, 20, 0, 3, 0, 0, 0, "PARTIAL_WARNING")
    ]
    expected = [(1, at(seconds=-1), 1010, 4, 0, 20, 20, 3, 3, 2, 2, "SUCCESS")]
    assert (
        land_and_collect_metrics([failed_attempt, *responses[2:]])
        == land_and_collect_metrics([])
        == expected
    )


def test_league_teams_keeps_first_entry_per_name_and_does_not_chain_aliases(
    spark, data
):
    b_entries = [
        {"team_key": 7, "team_name": "Étoile", "team_founded": "c. 1900"},
        {"team_key": ""},
    ]
    responses = [
        make_feed_response(1, "a_teams", a_teams("replaced")),
        make_feed_response(1, "a_teams", a_teams(" TOWN", "town")),
    ]
    land(
        data, "api_responses", [*responses, make_feed_response(1, "b_teams", b_entries)]
    )
    assert tuples(jobs.league_teams(spark, data)) == [
        (1, "league_a", "town utd", "L1", "1", 1900, None, 'Port "A", Shire'),
        (1, "league_b", "", "L1", "", None, None, None),
        (1, "league_b", "étoile", "L1", "7", None, None, None),
    ]


def test_row_count_audit_requires_exactly_20_distinct_teams_per_provider(spark, data):
    names = [f"team {n}" for n in range(21)]
    responses = [
        *run(1, *names[:20], "TEAM 0"),
        *run(2, *names),
        *run(3, *names[:20])[:3],
    ]
    audit_df = jobs.audit_row_counts(spark, land(data, "api_responses", responses))
    assert tuples(audit_df) == [(1, 20, 20, True), (2, 21, 21, False), (3, 0, 0, False)]


def make_standings_run(run_id, a_rows, b_rows=(), **overrides):
    """Build both providers' API responses for one run.

    Each input row is (name, position, points, played, won, drawn, lost, goals for, goals against).
    """

    def make_a_entry(
        name, rank, points, played, won, drawn, lost, goals_for, goals_against
    ):
        games = {"played": played, "win": won, "draw": drawn, "lose": lost}
        games["goals"] = {"for": goals_for, "against": goals_against}
        return {"team": {"name": name}, "rank": rank, "points": points, "all": games}

    suffixes = ["position", "PTS", "payed", "W", "D", "L", "GF", "GA"]
    b_fields = ["team_name", *(f"overall_league_{suffix}" for suffix in suffixes)]
    bodies = {
        "a_teams": a_teams("p", "q"),
        "a_standings": {
            "response": [
                {"league": {"standings": [[make_a_entry(*r) for r in a_rows]]}}
            ]
        },
        "b_teams": [],
        "b_standings": [dict(zip(b_fields, map(str, row))) for row in b_rows],
    }
    return [
        make_feed_response(run_id, feed, body, **overrides)
        for feed, body in bodies.items()
    ]


A_TABLE = [
    ("p", 1, 9, 4, 3, 0, 1, 5, 2),
    ("q", 2, 9, 4, 3, 0, 1, 5, 2),
    ("r", None, 9, 0, 3, 0, 1, 5, None),
    ("s", 4, None, 4, 0, 0, 4, -1, 9),
]
B_TABLE = [
    A_TABLE[0],
    ("r", 0, 9, 0, 3, 0, 1, 5, 0),
    ("t" * 101, 3, 1, 0, 0, 0, 0, 0, 0),
]


def test_tied_teams_share_rank_and_nulls_rank_last(spark, data):
    ranked_df = jobs.rank_standings(
        spark, land(data, "api_responses", make_standings_run(1, A_TABLE))
    )
    assert tuples(
        ranked_df, "team_name", "goal_difference", "computed_position", "agrees"
    ) == [
        ("P", 3, 1, True),
        ("Q", 3, 1, False),
        ("R", None, 3, False),
        ("S", -10, 4, True),
    ]


def test_city_totals_use_latest_standings_per_provider(spark, data):
    older_run = make_standings_run(2, B_TABLE, B_TABLE[1:], fetched_at=at(seconds=-1))
    land(data, "api_responses", [*older_run, *make_standings_run(1, A_TABLE)])
    assert tuples(jobs.standings_by_city(spark, data)) == [
        ("league_a", 2024, 'Port "A", Shire', 2, 18, 8, 2.25),
        ("league_a", 2024, "Unknown", 1, 9, 0, None),
        ("league_b", 2024, "Unknown", 2, 10, 0, None),
    ]


def test_current_standings_breaks_same_second_ties_by_highest_run_id(spark, data):
    responses = [
        *run(1, "x", fetched_at=at(milliseconds=999)),
        *run(2, "y"),
        *run(3, "z", season=None),
    ]
    land(data, "api_responses", [*responses, *run(4), *run(5, "incomplete")[1:]])
    current_df = jobs.current_standings(spark, data).filter("source = 'league_b'")
    assert tuples(current_df, "season", "run_id", "team_name") == [
        (None, 3, "Z"),
        (2024, 2, "Y"),
    ]


def test_standings_row_can_violate_multiple_constraints(spark, data):
    land(data, "api_responses", make_standings_run(1, A_TABLE, B_TABLE))
    rules = [
        "games_mismatch",
        "negative",
        "null_required",
        "repeated_team_id",
        "too_long",
    ]
    assert tuples(jobs.audit_standings_constraints(spark, data)) == [
        *[("league_a", rule, n, 4) for rule, n in zip(rules, [1, 1, 2, 2, 0])],
        *[("league_b", rule, n, 3) for rule, n in zip(rules, [1, 0, 0, 3, 1])],
    ]


def test_reconciliation_distinguishes_null_from_zero(spark, data):
    land(data, "api_responses", make_standings_run(1, A_TABLE, B_TABLE))
    assert tuples(jobs.reconcile_providers(spark, data)) == [
        (1, "P", "same", "", 9, 9),
        (1, "Q", "only_a", None, 9, None),
        (1, "R", "different", "table_position,goals_against", 9, 9),
        (1, "S", "only_a", None, None, None),
        (1, "T" + "t" * 100, "only_b", None, None, 1),
    ]


def test_suggests_closest_known_name_in_league_within_edit_distance_three(spark, data):
    land(data, "team_aliases", [("1", "rivers"), ("2", "elsewhere")])
    unknown_names = ["ravers", "roversxyz", "roverswxyz", "elsewher", ""]
    responses = [
        *run(1, "rovers", *unknown_names),
        make_feed_response(2, "b_teams", b_teams("rivers")),
    ]
    land(data, "api_responses", [*responses, *run(3, "elsewhere", request_key="L2")])
    assert tuples(jobs.suggest_team_aliases(spark, data)) == [
        ("L1", "elsewher", 2, None, None),
        ("L1", "ravers", 2, "rivers", 1),
        ("L1", "roverswxyz", 2, None, None),
        ("L1", "roversxyz", 2, "rovers", 3),
    ]


def test_warehouse_load_keeps_latest_valid_row_per_team_across_exports(
    spark, tmp_path, out
):
    header = ",".join(table(HARMONIZED_SCHEMA, []).columns)

    def load_export(run_id, line_ending, *teams):
        rows = [
            f"{run_id},league_a,,{team},,,,2024,{'-1,' * 8}2025-01-0{run_id} 00:00:00.000000"
            for team in teams
        ]
        for source, lines in {
            "league_a": [header, *rows],
            "league_b": [header],
        }.items():
            csv_path = tmp_path / str(run_id) / source / "export.csv"
            csv_path.parent.mkdir(parents=True, exist_ok=True)
            csv_path.write_bytes(line_ending.join([*lines, ""]).encode())
        stored_df = jobs.standings_warehouse_load(
            spark, "", out, str(tmp_path / str(run_id))
        )
        return tuples(stored_df, "team_id", "team_name")

    expected = [("1", "New"), ("2", "Two"), ("3", "Three")]
    assert load_export(2, "\n", "1,One", "2,Two", "3,Three") == [
        ("1", "One"),
        *expected[1:],
    ]
    for _ in range(2):
        assert (
            load_export(
                3, "\r\n", "1,New", "2,Twin", "2,Other", '3,""', "Unknown,X", ",Y"
            )
            == expected
        )
    assert load_export(1, "\n", "1,Old", "4,Four") == [*expected, ("4", "Four")]
    quarantine_df = spark.read.parquet(f"{out}/standings_quarantine/league_a")
    assert tuples(quarantine_df, "team_name", "broken_rule") == [
        (None, "not_null:team_name"),
        ("Other", "unique:team_id"),
        ("Twin", "unique:team_id"),
        ("X", "unknown:team_id"),
        ("Y", "not_null:team_id"),
    ]
