"""Tests that each job's output matches its reference SQL."""

import pytest

from queuelight.definitions import sql_definition
from queuelight.jobs import JOBS
from queuelight.operators.skew import MAX_GROUP_ROWS_KEY
from tests.support import assert_matches_reference_sql, checks_under_way, configured


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir):
    def check_job(name):
        assert_matches_reference_sql(JOBS[name](spark, rough_dir), name, rough_dir)

    # A low threshold sends rows through both the regular and the skew-splitting path of every operator.
    with configured(spark, {MAX_GROUP_ROWS_KEY: 5}), checks_under_way(
        request, spark, check_job
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in JOBS if sql_definition(name)])
def test_job_matches_reference_sql_on_dirty_data(checks, name):
    checks[name].result()
