"""Detect each file's percentage columns and validate their values.

The checks read the ``_measures`` array, which has one struct per candidate percentage column:
its ``column_name``, the flags ``is_numeric`` and ``is_share`` (inferred from the name), and its
value as a ``figure`` or ``text``. This lets the same checks run on typed tables and raw files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    lower,
    size,
    struct,
    transform,
    xxhash64,
)

from placekit.functions.checks import percentage_status
from placekit.functions.text import contains_any, quoted, sql_text
from placekit.operators.frames import numeric_column_names
from placekit.operators.lookup import GROUP_ROWS, GroupSummary

# Column name substrings that indicate a percentage or, more broadly, any value bounded by 100.
PERCENTAGE_MARKERS = ("%", "percent", "rate")
SHARE_MARKERS = (*PERCENTAGE_MARKERS, "share")
# A numeric column is a percentage column if enough of its first values in a file are in [0, 100].
SAMPLE_SIZE = 10
SAMPLE_THRESHOLD_PERCENT = 80

_MEASURES_SCHEMA = """array<struct<
    column_name string, is_numeric boolean, is_share boolean, figure double, text string>>"""


def with_measures(rows: DataFrame) -> DataFrame:
    """Add ``_measures`` from a typed table's numeric columns and those matching a share marker."""
    numeric_cols = numeric_column_names(rows)
    entries = []
    for name in rows.columns:
        is_share = any(marker in name.lower() for marker in SHARE_MARKERS)
        if name in numeric_cols:
            entries.append(
                f"({sql_text(name)}, true, {is_share}, double({quoted(name)}), NULL)"
            )
        elif is_share:
            entries.append(
                f"({sql_text(name)}, false, true, NULL, string({quoted(name)}))"
            )
    return rows.withColumn(
        "_measures", expr(f"array({', '.join(entries)})").cast(_MEASURES_SCHEMA)
    )


def with_record_measures(records: DataFrame) -> DataFrame:
    """Add ``_measures`` to raw records with ``header``, ``cells`` and per-column ``is_numeric``."""

    def build_measure(name: Column, i: Column) -> Column:
        is_share = contains_any(lower(name), SHARE_MARKERS)
        return struct(name, get("is_numeric", i), is_share, lit(None), get("cells", i))

    measures = transform("header", build_measure).cast(_MEASURES_SCHEMA)
    return records.withColumn(
        "_measures", F.filter(measures, lambda m: m.is_numeric | m.is_share)
    )


def all_shares_valid() -> Column:
    """Return whether a row has no invalid values in its ``is_share`` columns; never null."""

    def is_invalid_share(measure: Column) -> Column:
        return measure.is_share & (
            percentage_status(measure.figure, measure.text) != "valid"
        )

    return size(F.filter("_measures", is_invalid_share)) == 0


def _cells_with_status(rows: DataFrame) -> DataFrame:
    cells = rows.select("row_id", "source_file", inline("_measures"))
    return cells.withColumn("status", percentage_status("figure", "text"))


def percentage_columns(rows: DataFrame) -> DataFrame:
    """Detect each file's percentage columns by name or sample, and count all values by status."""
    keys = ["source_file", "column_name"]
    cells = _cells_with_status(rows)
    counts = cells.groupBy(*keys).agg(
        expr("count_if(status = 'valid') AS valid_values"),
        expr("count_if(status = 'out_of_range') AS out_of_range"),
        expr("count_if(status = 'bad_format') AS bad_format"),
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles
    # only its first values, even for a very large file.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy("row_id")
    )
    sample_results = (
        cells.where("is_numeric AND status IS NOT NULL")
        .withColumn("place", row_number)
        .where(col("place") <= SAMPLE_SIZE)
        .groupBy(*keys)
        .agg(
            expr(
                f"100 * count_if(status = 'valid') >= {SAMPLE_THRESHOLD_PERCENT} * count(*) AS fits"
            )
        )
    )
    classified = counts.join(sample_results, keys, "left").select(
        *keys,
        contains_any(lower("column_name"), PERCENTAGE_MARKERS).alias("by_name"),
        coalesce("fits", lit(False)).alias("by_values"),
        *counts.columns[2:],
    )
    return classified.where("by_name OR by_values")


def percentage_cells(rows: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Return every non-empty cell in the :func:`percentage_columns`, with its ``status``."""
    count_expr = f"valid_values + out_of_range + bad_format AS {GROUP_ROWS}"
    column_counts = column_stats.selectExpr(
        "source_file", "column_name", "true AS counts", count_expr
    )
    cells = _cells_with_status(rows).where("status IS NOT NULL")
    return (
        GroupSummary(column_counts, ["source_file", "column_name"])
        .onto(cells)
        .where("counts")
    )


def bad_percentages(rows: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Return the non-numeric or out-of-range values in the :func:`percentage_columns`."""
    cells = _cells_with_status(rows).where("status != 'valid'")
    invalid_counts = column_stats.selectExpr(
        "source_file",
        "column_name",
        "true AS counts",
        f"out_of_range + bad_format AS {GROUP_ROWS}",
    ).where(col(GROUP_ROWS) > 0)
    return (
        GroupSummary(invalid_counts, ["source_file", "column_name"])
        .onto(cells)
        .where("counts")
        .withColumn("value", expr("coalesce(text, string(figure))"))
        .selectExpr("row_id", "source_file", "column_name", "value", "status AS issue")
    )
