"""Tests that jobs succeed when all source tables are empty."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from quayside.cli import get_commands
from quayside.jobs.events import SECRET_CONFIG_KEY
from quayside.sources.tables import SCHEMAS
from tests.support import land

# These jobs emit one row per rule, column or total, even for empty input.
AUDIT_ROW_COUNTS = {
    "audit_standings_constraints": 10,
    "audit_ad_constraints": 22,
    "publish_warehouse_tables": 55,
    "league_load_totals": 1,
    "triage_totals": 1,
}


def reads_only_landed_tables(name):
    params = list(inspect.signature(get_commands()[name]).parameters.values())[2:]
    return name != "users_csv_load" and all(
        param.default is not param.empty for param in params
    )


def test_every_job_runs_on_empty_tables(spark, data, setting):
    setting(SECRET_CONFIG_KEY, "made up for the test")
    for name in SCHEMAS:
        land(data, name, [])
    job_names = list(filter(reads_only_landed_tables, get_commands()))
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda name: len(get_commands()[name](spark, data).collect()), job_names
        )
    assert {
        name: count for name, count in zip(job_names, counts) if count
    } == AUDIT_ROW_COUNTS
