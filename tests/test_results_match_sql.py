"""Every batch job with an equivalent SQL statement returns exactly what DuckDB computes."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobledger.jobs import all_jobs
from jobledger.sql_statements import has_statement, load_statement
from tests.support import assert_tables_equal, run_sql

BATCH_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if has_statement(name) and ".plans." in job.__module__
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(name):
        return BATCH_JOBS[name](spark, data_dir).toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, load_statement(name))
    assert expected.num_rows, "two empty results would agree whatever the job does"
    assert_tables_equal(results[name].result(), expected)
