"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from affinity.jobs import JOBS
from affinity.plain_sql import get_job_sql
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, spark_settings

CASES = {
    "sample tables": ("medium_dir", {}),
    "odd rows cut into many tasks": ("odd_dir", CLUSTER_LIKE_SETTINGS),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Run the selected jobs concurrently and yield the data directory and a future for each job."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with spark_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(case, name):
    data_dir, futures = case
    assert_matches_sql(futures[name].result(), data_dir, get_job_sql(JOBS[name]))
