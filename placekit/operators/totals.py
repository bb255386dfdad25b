"""Validate that totals equal the sum of their components.

The checks read the ``_totals`` array, which holds one struct per ``total_column`` with its
``components``, ``total`` and ``component_sum``. This lets them run on both typed tables and
raw files whose columns vary by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    col,
    contains,
    expr,
    inline,
    lit,
    lower,
    nanvl,
    nvl,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import FractionalType

from placekit.functions.checks import sum_matches_total, row_sum
from placekit.functions.text import (
    any_of_pattern,
    contains_any,
    number,
    quoted,
    text_array,
)
from placekit.operators.frames import numeric_column_names

# Substrings of a column name that identify it as a total.
TOTAL_MARKERS = ("total", "sum")

_NO_TOTALS = """CAST(array() AS array<struct<
    total_column string, components array<string>, total bigint, component_sum bigint>>)"""


def find_totals(numeric_columns: list[str]) -> dict[str, list[str]]:
    """Map totals to their components, e.g. 'population_total' to the other 'population' columns."""
    totals = {}
    for name in numeric_columns:
        base_name = name.lower()
        for marker in TOTAL_MARKERS:
            base_name = base_name.replace(marker, "")
        components = [
            other
            for other in numeric_columns
            if other != name and base_name.strip("_") in other.lower()
        ]
        if base_name != name.lower() and components:
            totals[name] = sorted(components)
    return totals


def _total_struct(
    name: Column, components: Column, total: Column, component_sum: Column
) -> Column:
    return struct(
        name.alias("total_column"),
        components.alias("components"),
        total.alias("total"),
        component_sum.alias("component_sum"),
    )


def with_totals(
    rows: DataFrame, totals: dict[str, list[str]] | None = None
) -> DataFrame:
    """Add ``_totals`` to a typed table, inferring ``totals`` from column names if not given."""
    totals = find_totals(numeric_column_names(rows)) if totals is None else totals
    fractional_columns = numeric_column_names(rows, FractionalType)
    rows = rows.withColumns(
        {name: nanvl(quoted(name), lit(None)) for name in fractional_columns}
    )
    total_structs = [
        _total_struct(
            lit(name),
            text_array(components),
            expr(f"{quoted(name)} + 0L"),
            row_sum(components),
        )
        for name, components in totals.items()
    ]
    return rows.withColumn(
        "_totals", array(*total_structs) if total_structs else expr(_NO_TOTALS)
    )


def with_record_totals(records: DataFrame) -> DataFrame:
    """Add ``_totals`` to raw records with ``header``, ``cells`` and per-column ``is_numeric``."""
    numeric_columns = expr(
        "filter(arrays_zip(header, cells, is_numeric), column -> column.is_numeric)"
    )

    def build_total_entry(column: Column) -> Column:
        name = column["header"]
        base_name = btrim(
            regexp_replace(lower(name), any_of_pattern(TOTAL_MARKERS), ""), lit("_ ")
        )
        components = F.filter(
            numeric_columns,
            lambda other: (other["header"] != name)
            & contains(lower(other["header"]), base_name),
        )
        component_sum = aggregate(
            components["cells"],
            lit(0.0),
            lambda acc, cell: acc + nvl(number(cell), lit(0)),
        )
        return _total_struct(
            name,
            sort_array(components["header"]),
            number(column["cells"]),
            component_sum,
        )

    total_columns = F.filter(
        numeric_columns,
        lambda column: contains_any(lower(column["header"]), TOTAL_MARKERS),
    )
    totals = F.filter(
        transform(total_columns, build_total_entry),
        lambda entry: size(entry["components"]) > 0,
    )
    return records.withColumn("_totals", totals)


def all_totals_valid() -> Column:
    """Return true if none of a row's totals fail validation. The result is never null."""
    mismatches = F.filter(
        "_totals",
        lambda entry: ~sum_matches_total(entry["total"], entry["component_sum"]),
    )
    return size(mismatches) == 0


def check_totals(rows: DataFrame) -> DataFrame:
    """Explode ``_totals`` and add ``difference`` and ``passes`` (null if the total is missing)."""
    totals = rows.select("row_id", "source_file", inline("_totals"))
    total = col("total")
    component_sum = col("component_sum")
    return totals.withColumns(
        {
            "difference": total - component_sum,
            "passes": sum_matches_total(total, component_sum),
        }
    )


def totals_summary(check_results: DataFrame) -> DataFrame:
    """Count passed, failed and skipped rows per file and total column."""
    return check_results.groupBy("source_file", "total_column", "components").agg(
        expr("count_if(passes) AS passed"),
        expr("count_if(NOT passes) AS failed"),
        expr("count_if(passes IS NULL) AS skipped"),
    )


def failed_totals(check_results: DataFrame) -> DataFrame:
    """Return the totals that do not match the sum of their components."""
    return check_results.where("NOT passes").drop("components", "passes")
