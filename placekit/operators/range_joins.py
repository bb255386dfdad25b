"""Non-equi joins: as-of joins, and range joins on intervals or bounding boxes.

Spark runs these as a Cartesian product of the rows that share a key. The implementations here
scale with the input size and the number of candidate matches, and distribute skewed keys and
ranges across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    log2,
)

from placekit.operators.frames import materialize_with_metrics, union_all
from placekit.operators.lookup import salted_join
from placekit.operators.ordering import next_value, with_window_measures, previous_value

# Base-2 exponent of the minimum grid cell size, used for zero-width ranges.
_FINEST_SCALE = -64


class Axis(NamedTuple):
    """Numeric SQL expressions for a point's ``value`` and a range's inclusive bounds."""

    value: str
    low: str
    high: str


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str = "version",
) -> DataFrame:
    """Add the version of each row's key in effect at ``time_column`` as a struct column.

    ``versions`` must contain the join keys and a ``valid_from`` that is unique per key.
    ``output_column`` holds all version columns plus ``valid_to``, the start of the next version.
    It is null if the row precedes the first version or has a null key or timestamp. Both sides are
    unioned and sorted in range partitions, so each row takes the preceding version.
    """
    history = versions.dropna(subset=[*keys, "valid_from"])
    history = with_window_measures(
        history, keys, ["valid_from"], valid_to=next_value("valid_from")
    )
    sides = [
        history.selectExpr(
            *keys, "valid_from AS _at", "false AS _is_row", "struct(*) AS _version"
        ),
        rows.selectExpr(
            *keys, f"{time_column} AS _at", "true AS _is_row", "struct(*) AS _row"
        ),
    ]
    forward_filled = with_window_measures(
        union_all(sides), keys, ["_at", "_is_row"], _found=previous_value("_version")
    )
    return forward_filled.where("_is_row").select(
        "_row.*", col("_found").alias(output_column)
    )


def range_join(
    points: DataFrame, ranges: DataFrame, axes: Sequence[Axis], keys: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every range that has the same keys and contains it on all axes.

    Each range is binned into a grid whose cell size is the next power of two above its width, so
    it overlaps at most two cells per axis. Each point probes one cell in every grid in use.
    Null keys, values and bounds never match, and bounds must be finite.
    """
    extents = (expr(f"double({axis.high}) - double({axis.low})") for axis in axes)
    scale = ceil(log2(1.01 * greatest(*extents, lit(2.0**_FINEST_SCALE))))
    ranges, metrics = materialize_with_metrics(
        ranges.withColumn("_scale", scale), scales=collect_set("_scale")
    )
    scales = lit(metrics["scales"] or [0]).cast("array<bigint>")
    points = points.withColumn("_scale", explode(scales))
    cell_columns = [f"_cell{i}" for i in range(len(axes))]
    for name, axis in zip(cell_columns, axes):
        value, low, high = (
            f"rint(({coordinate}) / pow(2, _scale)) + 0" for coordinate in axis
        )
        points = points.withColumn(name, expr(value))
        ranges = ranges.withColumn(
            name, expr(f"explode(array_distinct(array({low}, {high})))")
        )
    is_within = " AND ".join(
        f"({value}) BETWEEN ({low}) AND ({high})" for value, low, high in axes
    )
    candidates = salted_join(points, ranges, [*cell_columns, "_scale", *keys])
    return candidates.where(is_within).drop("_scale", *cell_columns)
