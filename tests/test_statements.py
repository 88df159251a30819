"""Check that every query with a reference SQL statement returns exactly that statement's rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orbitherm.queries.listing import discover_queries
from orbitherm.queries.statements import has_statement, render_statement
from tests.support import assert_same_rows, get_dataset_path, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def folders(awkward_dir):
    return {"awkward": awkward_dir, "shared": get_dataset_path("sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on small tables is mostly idle."""

    def run_query(name: str, tables: str):
        return QUERIES_WITH_SQL[name](spark, folders[tables]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "shared"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, folders, name, tables):
    expected = run_duckdb_query(render_statement(name), folders[tables])
    assert tables == "shared" or expected.num_rows > 0
    assert_same_rows(results[request.node.name].result(), expected)
