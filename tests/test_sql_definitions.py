"""Tests that each query matches its SQL definition, run in DuckDB on the sample tables."""

import importlib.util

import duckdb
import pytest

from placekit.sources.schemas import SCHEMAS
from tests.support import QUERIES, assert_same_rows


def get_sql_definition(query_name):
    module_name = QUERIES[query_name].__module__.replace(".queries.", ".queries.sql.")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@pytest.fixture(scope="module")
def database(small):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small.folder}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize(
    "case",
    [(name, "small", "spark") for name in QUERIES if get_sql_definition(name)],
    ids=lambda case: case[0],
)
def test_query_matches_sql_definition(case, started_queries, database):
    expected = database.execute(get_sql_definition(case[0]))
    result = started_queries[case].result()
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())
