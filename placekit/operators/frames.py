"""General-purpose helpers for transforming and materialising DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import NumericType

from placekit.functions.text import blank_if_missing, quoted
from placekit.session import PARQUET_CODEC, new_output_folder, ensure_shared_folder

# These columns identify a row's source, so they are never cleaned.
_PROVENANCE_COLUMNS = ("source_file",)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared folder so they survive executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, for large data that later steps read in part."""
    folder = new_output_folder(rows.sparkSession, "staged/rows")
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Materialise rows, collecting their count (``rows``) and other metrics in the same pass."""
    observation = Observation()
    metrics = {"rows": count("*"), **metrics}
    result = materialize(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return result, {name: value or 0 for name, value in observation.get.items()}


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but avoid re-evaluating costly expressions in later filters or joins.

    Predicate pushdown inlines a projected expression into the filter once per
    reference. Wrapping the expression in a generator prevents this.
    """
    packed = array(struct(*(value.alias(name) for name, value in columns.items())))
    names = dict.fromkeys([*rows.columns, *columns])
    return rows.select("*", explode(packed).alias("_computed")).selectExpr(
        *(
            f"_computed.{quoted(name)}" if name in columns else quoted(name)
            for name in names
        )
    )


def map_columns(
    rows: DataFrame, columns_by_func: Mapping[Callable[[Column], Column], Sequence[str]]
) -> DataFrame:
    """Apply each function to its listed columns, which must share a data type.

    Columns are packed into one array per function. Repeating the expression for each
    column would generate a method too large for the JVM to compile.
    """
    arrays, results = {}, {}
    for func, names in columns_by_func.items():
        if names:
            array_col = f"_mapped{len(arrays)}"
            values = expr(f"array({', '.join(map(quoted, names))})")
            arrays[array_col] = transform(values, lambda value: func(value))
            results |= {
                name: f"{array_col}[{i}] AS {quoted(name)}"
                for i, name in enumerate(names)
            }
    columns = (results.get(name, quoted(name)) for name in rows.columns)
    return rows.withColumns(arrays).selectExpr(*columns)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, allowing missing columns."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_preserving_strings(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but cast a column to string if it is a string in any input.

    A dataset can combine typed tables and raw files. Spark would otherwise cast the files'
    strings to the tables' types and fail on the first invalid value.
    """
    string_cols = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def cast_to_string(df: DataFrame) -> DataFrame:
        to_cast = [
            name
            for name, dtype in df.dtypes
            if dtype != "string" and name.lower() in string_cols
        ]
        return df.withColumns(
            {name: col(quoted(name)).cast("string") for name in to_cast}
        )

    return union_all([cast_to_string(df) for df in dfs]) if len(dfs) > 1 else dfs[0]


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def numeric_column_names(rows: DataFrame, dtype: type = NumericType) -> list[str]:
    """Return the names of the numeric columns, excluding ``row_id``."""
    fields = (field for field in rows.schema if isinstance(field.dataType, dtype))
    return [field.name for field in fields if field.name != "row_id"]


def with_text_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any missing columns in ``names`` as null string columns."""
    existing = {name.lower() for name in rows.columns}
    missing = [name for name in names if name not in existing]
    return (
        rows.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
        if missing
        else rows
    )


def fill_null_strings(rows: DataFrame) -> DataFrame:
    """Replace missing values with '' in all string columns except provenance columns."""
    names = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in _PROVENANCE_COLUMNS
    ]
    return rows.withColumns({name: blank_if_missing(quoted(name)) for name in names})


def aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimised for string, struct or array aggregates.

    Spark uses sort-based aggregation for these. Grouping by a hash of the keys first lets
    most comparisons use a single number instead of long names with common prefixes.
    """
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``received_at``, breaking ties by highest ``row_id``.

    Using an aggregate instead of a window lets each task reduce a hot key to one
    row before the shuffle, and also works on streaming DataFrames.
    """
    order_cols = ("received_at", "row_id")
    value_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    latest = aggregate(
        rows, keys, F.max(struct(*order_cols, *value_cols)).alias("_row"), *aggregates
    )
    return latest.select("*", "_row.*").drop("_row")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
