"""Compare each job that has an exact result against its reference SQL."""

import pytest

from menagerie.jobs import TABLE_JOBS
from tests.expected import EXPECTED_SQL
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql_on_sample_with_edge_cases(check_job, odd_sample):
    check_job(
        lambda spark, name: assert_matches_sql(
            name, TABLE_JOBS[name](spark, odd_sample), odd_sample
        )
    )


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_handles_empty_tables(check_job, empty_sample):
    def check_result(spark, name):
        result_df = TABLE_JOBS[name](spark, empty_sample)
        if name in EXPECTED_SQL:
            assert_matches_sql(name, result_df, empty_sample)
        else:
            assert result_df.isEmpty()

    check_job(check_result)
