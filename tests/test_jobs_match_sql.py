"""Compare each job that has a SQL equivalent against its reference query."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from edgewarden.jobs import all_jobs
from edgewarden.jobs.sql import QUERIES
from tests.support.compare import assert_same_rows, get_physical_plan, query_duckdb
from tests.support.scale import NO_BROADCASTS, tiny_thresholds


def run_selected_jobs(request, spark, data_dir, settings):
    """Run the selected tests' jobs and return a completed ``(rows, plan)`` future per job.

    Query planning dominates the runtime on tiny tables, so jobs run concurrently.
    """
    thread_local = threading.local()

    def init_session():
        thread_local.session = spark.newSession()
        for key, value in settings.items():
            thread_local.session.conf.set(key, value)

    def run_job(job):
        result = all_jobs()[job](thread_local.session, data_dir)
        return result.collect(), get_physical_plan(result)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4, initializer=init_session) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (t.callspec.params["job"] for t in tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir, {})


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with tiny_thresholds():
        return run_selected_jobs(request, spark, odd_dir, NO_BROADCASTS)


@pytest.mark.parametrize("job", QUERIES)
def test_matches_sql_on_sample_tables(on_sample, small_dir, job):
    rows, plan = on_sample[job].result()
    assert_same_rows(rows, query_duckdb(small_dir, QUERIES[job]))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


@pytest.mark.parametrize("job", QUERIES)
def test_matches_sql_on_edge_cases_and_skew_without_broadcasts(
    on_odd_rows, odd_dir, job
):
    rows, plan = on_odd_rows[job].result()
    expected = query_duckdb(odd_dir, QUERIES[job])
    assert_same_rows(rows, expected)
    assert expected, "the odd tables should give every job something to return"
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )
