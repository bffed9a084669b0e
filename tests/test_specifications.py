"""Test that every job with an SQL specification returns the same result as that query."""

import pytest

from isopleth.catalog import JOBS
from isopleth.specs import load_sql_spec
from tests.support import assert_tables_equal, get_test_data_dir, run_sql

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if load_sql_spec(job)]


def assert_matches_sql_spec(spark, job_name, data_dir):
    expected = run_sql(load_sql_spec(JOBS[job_name]), data_dir)
    assert_tables_equal(JOBS[job_name](spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_spec_on_sample_data(spark, name):
    assert (
        assert_matches_sql_spec(spark, name, get_test_data_dir("sf0.01")).num_rows > 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_matches_sql_spec_on_edge_cases(spark, name, awkward_dir):
    assert_matches_sql_spec(spark, name, awkward_dir)
