"""Test each query on the sample tables against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import Expected
from tillbook.definitions import is_defined
from tillbook.queries import all_queries

QUERIES = all_queries()

# Queries with an implementation-defined column, mapped to the SQL definition of their remaining columns.
PARTIAL_SQL_DEFINITIONS = {
    "silver_master_conflicts": "master_conflict_counts",
    "silver_hash_conflicts": "hash_conflict_lines",
    "reporting_views_publish": "sales_star",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if is_defined(PARTIAL_SQL_DEFINITIONS.get(name, name))
]


@pytest.fixture(scope="module")
def expected(source_dir):
    return Expected(source_dir)


@pytest.fixture(scope="module")
def result(request, spark, source_dir):
    """Look up query results by name. Selected queries run concurrently, since one alone leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        futures = {}

        def submit_query(name):
            if name not in futures:
                futures[name] = pool.submit(
                    lambda: QUERIES[name](spark, source_dir).toArrow()
                )
            return futures[name]

        for item in reversed(request.session.items):
            if item.module is request.module and hasattr(item, "callspec"):
                submit_query(item.callspec.params["name"])
        yield lambda name: submit_query(name).result()
        pool.shutdown(cancel_futures=True)


def test_sales_line_keys_are_unique(result):
    keys = result("reporting_views_publish")["sales_line_key"].to_pylist()
    assert None not in keys and len(set(keys)) == len(keys)
