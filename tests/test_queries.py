"""Test each named query against its SQL equivalent, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from barloom.cli import get_named_queries
from tests.compare import assert_same_rows, run_sql


def _collect_query_cases() -> list:
    cases = []
    for name, query in get_named_queries().items():
        sql_module = f"{query.__module__}_sql"
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            cases.append(pytest.param(query, sql, id=name))
    return cases


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward):
    """Run the selected cases concurrently, for speed and to verify that they do not interfere."""
    folders = {"sample": sample.folder, "awkward": awkward.folder}

    def run_case(query, sql, tables):
        return query(spark, folders[tables]).toArrow(), run_sql(sql, folders[tables])

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(("query", "sql"), _collect_query_cases())
def test_query_matches_reference_sql(request, results, tables, query, sql):
    actual, expected = results[request.node].result()
    assert expected.num_rows
    assert_same_rows(actual, expected)
