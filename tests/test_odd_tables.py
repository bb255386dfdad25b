"""Tests that every query handles sample tables with nulls, duplicate rows and duplicate keys."""

import os
from pathlib import Path

import pytest

from tests.support import QUERIES, assert_same_rows
from tests.test_queries import REFERENCE_IMPLEMENTATIONS, assert_schema

pytestmark = pytest.mark.skipif(
    "TEST_DATA_DIR" in os.environ
    and not Path(os.environ["TEST_DATA_DIR"], "odd").is_dir(),
    reason="TEST_DATA_DIR has no folder 'odd'",
)


@pytest.mark.parametrize(
    "case", [(query, "odd", "spark") for query in QUERIES], ids="-".join
)
def test_query_handles_nulls_and_duplicates(case, started_queries, odd):
    query = case[0]
    result = started_queries[case].result()
    assert_schema(result, query)
    if query in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(result, REFERENCE_IMPLEMENTATIONS[query](odd))
