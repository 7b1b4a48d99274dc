"""League responses, made up for the tests."""

from tests.support import make_response


def a_teams(*names):
    entries = [
        {
            "team": {"id": n, "name": name, "founded": 1900},
            "venue": {"city": 'Port "A", Shire'},
        }
        for n, name in enumerate(names, 1)
    ]
    return {"errors": [], "response": entries}


def a_standings(*names):
    group = [
        {"rank": n, "team": {"name": name}, "points": 9 - n}
        for n, name in enumerate(names, 1)
    ]
    extra_group = [{"rank": 1, "team": {"name": "playoff side"}}]
    return {"errors": {}, "response": [{"league": {"standings": [group, extra_group]}}]}


def b_teams(*names):
    return [{"team_key": f"b{n}", "team_name": name} for n, name in enumerate(names, 1)]


def b_standings(*names):
    return [{"team_name": name, "overall_league_PTS": "8.9"} for name in names]


BODY_BUILDERS = {
    "a_teams": a_teams,
    "a_standings": a_standings,
    "b_teams": b_teams,
    "b_standings": b_standings,
}


def make_feed_response(run_id, name, body, **columns):
    provider, endpoint = name.split("_")
    columns = {
        "run_id": run_id,
        "source": f"league_{provider}",
        "season": 2024,
        **columns,
    }
    return make_response(endpoint, "L1", body, **columns)


def run(run_id, *names, **columns):
    """Build the four responses for a run in which both providers list the same teams."""
    return [
        make_feed_response(run_id, name, build_body(*names), **columns)
        for name, build_body in BODY_BUILDERS.items()
    ]
