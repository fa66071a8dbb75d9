"""Check that each query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gloomcast.queries import has_sql
from gloomcast.queries.registry import all_queries
from tests.comparing import assert_same_rows, run_named_sql
from tests.odd_tables import EdgeCaseTableGenerator

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Submit the selected queries to a thread pool, since a single query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, tables).toArrow(), QUERIES[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, tables, name):
    expected = run_named_sql(name, tables)
    assert_same_rows(results[name].result(), expected)
