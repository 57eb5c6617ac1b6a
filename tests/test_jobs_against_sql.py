"""Check each job that has a fixed expected result against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import sql
from tallyhouse.plans.index import JOBS
from tests.support import assert_matches_sql, database


@pytest.fixture(scope="module", params=["small_dir", "rough_dir", "empty_dir"])
def feeds(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, feeds):
    """Yield the selected jobs' futures by name. Jobs run concurrently, as planning dominates on small inputs."""
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_statement"
    ]
    job_names = sorted({test.callspec.params["name"] for test in tests})
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda job: job(spark, feeds).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_its_statement(feeds, results, name):
    assert_matches_sql(results[name].result(), database(feeds), sql.load_job_sql(name))
