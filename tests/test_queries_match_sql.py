"""Tests that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.cli import named_queries
from tests.support import EDGE_CASES, assert_same_rows, run_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


CASES = [
    pytest.param(
        sql, id=f"{name}-{dataset}", marks=pytest.mark.result_of(query, dataset)
    )
    for dataset in (EDGE_CASES, "sf0.001")
    for name, query in named_queries().items()
    if (sql := get_reference_sql(query))
]


@pytest.mark.parametrize("sql", CASES)
def test_query_matches_reference_sql(result, folder, sql):
    assert len(result) > 0
    assert_same_rows(result, run_sql(folder, sql))
