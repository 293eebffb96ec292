"""Tests that compare each named query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pytest
from pyspark import inheritable_thread_target

from tests.comparing import assert_same_rows, run_sql
from tractwise.catalog import all_queries, has_sql, get_standalone_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {"ingest_row_counts": 1, "transform_run": 5}
MAX_CONCURRENT_QUERIES = 7


def assert_query_matches_sql(name: str, data) -> int:
    expected = run_sql(get_standalone_sql(name), data.folder)
    assert_same_rows(QUERIES[name](data.spark, data.folder), expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, untidy, empty):
    """Start the selected comparisons concurrently before their tests, as each uses few cores."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    compare = inheritable_thread_target(spark)(assert_query_matches_sql)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: [
            pool.submit(copy_context().run, compare, name, d)
            for d in (sample, untidy, empty)
        ]
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_approximate_queries_return_no_rows_for_empty_input(name, empty):
    assert QUERIES[name](empty.spark, empty.folder).collect() == []
