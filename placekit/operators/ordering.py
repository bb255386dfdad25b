"""Window functions over groups of any size.

A Spark window sorts each group in one task. Here, oversized groups are range-partitioned into
slices of roughly equal size. Windows run within each slice, and results are combined across
slices using one summary row per slice of a group. All other rows are shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from placekit.functions.text import Text, column
from placekit.operators.frames import checkpoint, materialize_with_metrics, union_all
from placekit.session import get_shuffle_partitions, get_max_task_rows

# Hash buckets per task's worth of rows, used to detect oversized groups.
_BINS_PER_TASK = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice."""

    value: Column
    # The window function, applied both to rows within a slice and to slices within a group.
    over: Callable[[Column, WindowSpec], Column]
    # Computes a slice's partial aggregate from its values and their sort key.
    condense: Callable[[Column, Column], Column]
    # Merges the within-slice result with the cross-slice result, which may be null.
    combine: Callable[[Column, Column], Column]


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Text) -> WindowMeasure:
    """Sum a value over the preceding rows in the group."""
    return WindowMeasure(
        column(value),
        lambda values, window: coalesce(F.sum(values).over(_preceding(window)), lit(0)),
        lambda values, order: F.sum(values),
        lambda in_slice, cross_slice: in_slice + coalesce(cross_slice, lit(0)),
    )


def rows_before() -> WindowMeasure:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def group_size() -> WindowMeasure:
    """Count all rows in the group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        lit(1),
        lambda values, window: F.sum(values).over(window.rowsBetween(*full_frame)),
        lambda values, order: F.sum(values),
        lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


def previous_value(value: Text) -> WindowMeasure:
    """Get the last non-null value among the preceding rows in the group."""
    return WindowMeasure(
        column(value),
        lambda values, window: last(values, ignorenulls=True).over(_preceding(window)),
        lambda values, order: max_by(values, when(isnotnull(values), order)),
        coalesce,
    )


def min_before(value: Text) -> WindowMeasure:
    """Get the minimum value over the preceding rows in the group."""
    return WindowMeasure(
        column(value),
        lambda values, window: F.min(values).over(_preceding(window)),
        lambda values, order: F.min(values),
        least,
    )


def max_before(value: Text) -> WindowMeasure:
    """Get the maximum value over the preceding rows in the group."""
    return WindowMeasure(
        column(value),
        lambda values, window: F.max(values).over(_preceding(window)),
        lambda values, order: F.max(values),
        greatest,
    )


def next_value(value: Text) -> WindowMeasure:
    """Get the value from the next row in the group. ``value`` must never be null."""
    return WindowMeasure(
        column(value),
        lambda values, window: lead(values).over(window),
        min_by,
        coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, computed within each group in ascending ``order``.

    ``order`` must uniquely identify rows within a group. Without keys, all rows form one group.
    """
    rows, sliced = _assign_slices(rows, keys, order)
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    in_slice = {
        name: measure.over(measure.value, slice_window)
        for name, measure in measures.items()
    }
    result = rows.withColumns(in_slice)
    if sliced is None:
        return result.drop("_slice")

    combined = {
        name: measure.combine(col(name), col("_across")[name])
        for name, measure in measures.items()
    }
    # At most two groups per slice cross a slice boundary, which bounds the broadcast size.
    cross_slice = broadcast(_cross_slice_measures(sliced, keys, order, measures))
    result = result.join(cross_slice, struct("_slice", *keys) == col("_seam"), "left")
    return result.withColumns(combined).drop("_slice", "_seam", "_across")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_window_measures(rows, keys, order, **{output_col: rows_before()})
    return numbered.withColumn(output_col, col(output_col) + 1)


def lower_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` (the lower middle value) and its ``size``."""
    ranked = with_window_measures(
        rows.select(*keys, value_col, "row_id"),
        keys,
        [value_col, "row_id"],
        _before=rows_before(),
        size=group_size(),
    )
    median_rows = ranked.where("_before = (size - 1) div 2")
    return median_rows.select(*keys, col(value_col).alias("median"), "size")


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Checkpoint rows with a ``_slice`` id that is non-decreasing in ``order`` within each group.

    Returns all rows and the subset whose groups may span multiple slices (``None`` if none do).
    """
    spark = rows.sparkSession
    rows, metrics = materialize_with_metrics(rows.withColumn("_slice", lit(-1)))
    if metrics["rows"] <= get_max_task_rows(spark):
        return rows, None
    unsliced = []
    oversized = rows
    row_count = metrics["rows"]
    if keys:
        num_buckets = _BINS_PER_TASK * math.ceil(row_count / get_max_task_rows(spark))
        bucket = pmod(xxhash64(*keys), lit(num_buckets))
        bucket_counts = rows.groupBy(bucket.alias("_bin")).count()
        hot_buckets = dict(
            bucket_counts.where(col("count") > get_max_task_rows(spark)).collect()
        )
        if not hot_buckets:
            return rows, None
        in_hot_bucket = bucket.isin(list(hot_buckets))
        row_count = sum(hot_buckets.values())
        unsliced = [rows.where(~in_hot_bucket)]
        oversized = rows.where(in_hot_bucket)
    num_slices = min(
        math.ceil(row_count / get_max_task_rows(spark)),
        max(2, get_shuffle_partitions(spark)),
    )
    partitioned = oversized.repartitionByRange(num_slices, *keys, *order)
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses and retries.
    rows = checkpoint(
        union_all([partitioned.withColumn("_slice", spark_partition_id()), *unsliced])
    )
    return rows, rows.where("_slice >= 0")


def _cross_slice_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the cross-slice measures for each slice of a group that spans multiple slices."""
    partial_aggs = rows.groupBy("_slice", *keys).agg(
        *(
            measure.condense(measure.value, struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    cross_slice = struct(
        *(
            measure.over(col(name), group_window.orderBy("_slice")).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_results = partial_aggs.select(
        struct("_slice", *keys).alias("_seam"),
        cross_slice.alias("_across"),
        count("*").over(group_window).alias("_slices"),
    )
    return slice_results.where("_slices > 1").drop("_slices")
