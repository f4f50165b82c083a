"""Test that every job matches its reference SQL, avoids cross joins and handles empty input."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from replaylake.jobs import JOBS
from tests.compare import assert_matches_sql, executed_plans, collect_sorted_rows
from tests.stated_results import EXPECTED_SQL_BY_JOB


def submit_job_checks(
    request, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for all selected tests' jobs, as one small job leaves cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def compared_with_sql(request, spark, rough_dir):
    def run_and_compare(name):
        with executed_plans(spark) as plans:
            result_df = JOBS[name](spark, rough_dir)
            n_rows = assert_matches_sql(result_df, rough_dir, EXPECTED_SQL_BY_JOB[name])
        return "\n".join(plans), n_rows

    yield from submit_job_checks(request, run_and_compare)


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, empty_dir):
    yield from submit_job_checks(
        request, lambda name: collect_sorted_rows(JOBS[name](spark, empty_dir))
    )


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql_on_dirty_data(compared_with_sql, name):
    plan, n_rows = compared_with_sql[name].result()
    assert n_rows > 0
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_executed_plans_include_write_plans(spark, small_dir):
    with executed_plans(spark) as plans:
        JOBS["load_rounds"](spark, small_dir)
    assert any("InsertInto" in plan and "WindowGroupLimit" in plan for plan in plans)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_inputs(rows_from_nothing, name):
    rows = rows_from_nothing[name].result()
    if name == "resume_interrupted_load":
        assert [row[1:] for row in rows] == [(0, 0, 0, 0)] * 8
    else:
        assert rows == []
