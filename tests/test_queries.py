"""Tests that built-in jobs match their reference SQL on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placeledger.queries.catalog import discover_jobs, statement_of
from tests.support import INPUT_KINDS, assert_same_rows, get_column_types, run_sql

# Query planning dominates the runtime on tables this small, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def results(request, inputs):
    """Submit the jobs for all selected tests and yield their futures, keyed by (job, kind)."""

    def run_job(job, kind):
        return job(*inputs[kind]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {(case["job"], case["kind"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list(filter(statement_of, discover_jobs().values())))
@pytest.mark.parametrize("kind", INPUT_KINDS)
def test_job_matches_reference_sql(job, kind, inputs, results):
    _, data_dir = inputs[kind]
    expected = run_sql(statement_of(job), data_dir)
    actual = results[job, kind].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
