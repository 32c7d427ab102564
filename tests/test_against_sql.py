"""Test that each query returns the same rows as its reference SQL in DuckDB."""

import pytest

from doclake.queries.catalog import get_all_queries
from doclake.queries.restated import SQL_FOLDER, build_sql
from tests.support import assert_same_rows, warm_query_cache, run_duckdb_sql

FULL_SQL_QUERIES = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))
PARTIAL_SQL_QUERIES = sorted(path.stem for path in SQL_FOLDER.glob("partial/*.sql"))


@pytest.fixture(scope="module", autouse=True)
def computed_ahead(request, result):
    warm_query_cache(request, result)


@pytest.mark.parametrize("query", FULL_SQL_QUERIES + PARTIAL_SQL_QUERIES)
@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_query_matches_reference_sql(result, snapshot, query, data):
    expected = run_duckdb_sql(snapshot(data), build_sql(query))
    actual = result(query, data)
    assert_same_rows(actual, expected)
    assert data == "empty" or expected.num_rows > 0
    if query in FULL_SQL_QUERIES:
        assert actual.column_names == expected.column_names


def test_only_exempt_queries_lack_reference_sql():
    without_sql = set(get_all_queries()) - {*FULL_SQL_QUERIES, *PARTIAL_SQL_QUERIES}
    assert without_sql == {"generate_corpus", "topk_indexed", "nightly_update"}
