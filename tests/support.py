"""Test helpers for loading tables into Python and comparing Spark results with expected rows."""

import json
import math
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql.functions import from_json, inline, lit

from placekit.queries import by_name

QUERIES = by_name()


class Data:
    """Lazily loads a folder's Parquet tables as lists of dicts, sorted by their first column."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        setattr(self, name, table.sort_by(table.column_names[0]).to_pylist())
        return getattr(self, name)

    @cached_property
    def submissions(self):
        return list({row["submission_id"]: row for row in self.school_surveys}.values())

    @cached_property
    def aliases(self):
        rules = [
            rule
            for rule in reversed(self.mapping_rules)
            if rule["rule_kind"] == "district"
        ]
        return {rule["source_text"]: rule["target_text"] for rule in rules}


class CollectedFrame(NamedTuple):
    """A collected result that tests can use in place of a DataFrame."""

    columns: list
    rows: list
    types: list

    def collect(self):
        return self.rows


def create_df_from_dicts(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing fields with null."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def plain(value):
    """Recursively convert rows, lists and dicts to tuples of values, and datetimes to UTC."""
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, dict):
        return plain(list(value.values()))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(plain, df.collect()), key=_order)


def _order(row):
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return type(one) is type(other) and one == other


def assert_same_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(plain, expected), key=_order)
    rows_match = len(actual_rows) == len(expected_rows) and all(
        len(left) == len(right) and all(map(_values_match, left, right))
        for left, right in zip(actual_rows, expected_rows)
    )
    if not rows_match:
        unexpected = sorted(set(actual_rows) - set(expected_rows), key=_order)
        missing = set(expected_rows) - set(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; columns {df.columns}\n"
            f"{len(unexpected)} unexpected, such as {str(unexpected[:3])[:900]}\n"
            f"{len(missing)} lacking, such as {str(sorted(missing, key=_order)[:3])[:900]}"
        )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_publish_failure(workspace, after=0):
    """Patch ``workspace.publish`` to raise ``Stopped`` after ``after`` successful calls.

    A failing call writes all of its files but does not publish them.
    """
    original_publish = workspace.publish
    allowed_calls = iter(range(after))

    def failing_publish(*outputs, **options):
        written = [workspace.write(output) for output in outputs]
        if next(allowed_calls, None) is None:
            raise Stopped
        original_publish(*written, **options)

    workspace.publish = failing_publish
    return workspace
