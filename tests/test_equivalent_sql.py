"""Tests that each job with an equivalent SQL query matches its columns, types and rows."""

import pytest

from quayside import equivalent_sql
from quayside.cli import get_commands
from tests.support import (
    with_odd_sample,
    assert_matches_sql,
    sample_dir,
    run_cases_concurrently,
)

COMMANDS_WITH_SQL = sorted(get_commands().keys() & equivalent_sql.names())


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def compare(name, sample):
        result_df = get_commands()[name](spark, sample_dir(sample))
        return assert_matches_sql(
            result_df, equivalent_sql.build_query(name), sample_dir(sample)
        )

    yield from run_cases_concurrently(request, compare)


@pytest.mark.parametrize("sample", with_odd_sample("sf0.01"))
@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, request, name, sample):
    assert (
        comparisons[request.node.name].result() > 0
    ), f"{name} gives no rows on {sample}"
