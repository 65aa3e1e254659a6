"""Tests that each job matches its reference SQL query, if it has one."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from gramfold.queries.catalog import JOBS
from gramfold.session import overridden
from tests.comparison import assert_matches_sql
from tests.plans import LARGE_INPUT_SETTINGS

CASES = {
    "book_tables": ("small_dir", {}),
    "odd_rows_with_salted_joins": ("odd_dir", LARGE_INPUT_SETTINGS),
    "empty_tables": ("empty_dir", {}),
}


def get_job_sql(job_name):
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        job_name.upper(),
        None,
    )


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs on tiny tables mostly wait on Spark."""
    data_fixture, settings = CASES[request.param]
    data_dir = request.getfixturevalue(data_fixture)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare_with_sql(job_name):
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), get_job_sql(job_name), data_dir
        )

    with overridden(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
