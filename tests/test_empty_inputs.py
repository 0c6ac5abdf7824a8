"""Tests that every job succeeds on empty inputs, since a day without exports is not an error."""

import pytest

from queuelight.jobs import JOBS
from tests.support import checks_under_way, write_inputs


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("empty"))

    def check_job(name):
        result = JOBS[name](spark, data_dir)
        count_columns = [column for column, dtype in result.dtypes if dtype == "bigint"]
        assert not any(
            row[column] for row in result.collect() for column in count_columns
        )

    with checks_under_way(request, spark, check_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_has_no_nonzero_counts_on_empty_input(checks, name):
    checks[name].result()
