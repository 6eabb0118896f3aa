"""Check that every query with DuckDB reference SQL matches it on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from purser.queries.catalog import all_queries
from tests.support import assert_rows_equal, run_duckdb, statement_of

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if statement_of(query)
}


def compare(spark, query, data_dir):
    result = query(spark, data_dir)
    expected = run_duckdb(data_dir, statement_of(query))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected comparison. They run concurrently because a single one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(
            compare, spark, QUERIES_WITH_SQL[name], request.getfixturevalue(data)
        )
        for name, data in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
