"""Tests that every job with a reference SQL statement returns exactly that statement's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmlink.catalog import jobs
from firmlink.statements import statement_files
from tests.comparing import assert_same_table, assert_scalable, get_query_plan, stated

SETTINGS = {
    "given tables": ("spark", "small_tables"),
    "odd rows on the large-scale paths": ("cramped", "odd_tables"),
    "no rows": ("spark", "empty_tables"),
}


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(request):
    """Yield the data directory and a future for each selected job. Jobs this small are best run concurrently."""
    spark, data_dir = map(request.getfixturevalue, SETTINGS[request.param])
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str):
        result_df = jobs()[name](spark, data_dir)
        return result_df.toArrow(), get_query_plan(result_df)

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(jobs().keys() & statement_files().keys()))
def test_job_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    actual, plan = futures[name].result()
    assert_scalable(plan)
    if "auto_id" in actual.column_names:
        assert sorted(actual["auto_id"].to_pylist()) == list(range(1, len(actual) + 1))
        actual = actual.drop_columns("auto_id")
    assert_same_table(actual, stated(name, data_dir))
