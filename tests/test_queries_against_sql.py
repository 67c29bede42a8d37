"""Check that every query with reference SQL returns the same rows and column types as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import blackspot.queries
from tests.comparing import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(blackspot.queries.__path__):
        module = importlib.import_module(f"blackspot.queries.{module_info.name}")
        for name, query in vars(module).items():
            reference_sql = getattr(module, f"{name.upper()}_SQL", None)
            if reference_sql and getattr(query, "__module__", None) == module.__name__:
                yield name, (query, reference_sql)


QUERIES_WITH_SQL = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module", params=["awkward", "sample"])
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def compare_with_sql(name: str) -> None:
        query, reference_sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_with_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
