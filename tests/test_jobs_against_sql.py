"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import Future

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    run_checks_concurrently,
    settings,
)
from tillroll import catalog

JOBS = catalog.get_jobs()
EXACT_JOBS = [name for name in JOBS if catalog.has_sql(name)]


def check_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        if catalog.has_sql(name):
            assert_matches_sql(result_df, name, data_dir)
        else:
            assert result_df.collect() == []

    return run_checks_concurrently(request, check_job)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir):
        return check_selected_jobs(request, spark, sample_dir)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with settings(spark, LARGE_DATA_CONF):
            return check_selected_jobs(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        return check_selected_jobs(request, spark, empty_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, checks, name):
        checks[name].result()
