"""Test every job that has an exact SQL equivalent against its reference query in DuckDB."""

import pytest

from kelvinlake.jobs import JOBS
from kelvinlake.plain_sql import load_sql_statements
from tests.support import assert_same_rows, run_duckdb_query

STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_realistic_data(spark, small_fleet, name):
    assert_same_rows(
        JOBS[name](spark, small_fleet), run_duckdb_query(small_fleet, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_split_groups_and_no_broadcast(
    spark, awkward_fleet, strained, name
):
    expected = run_duckdb_query(awkward_fleet, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_fleet), expected)
