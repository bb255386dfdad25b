"""Theta sketches: approximate set summaries that can be stored, merged and intersected.

A sketch retains the smallest hashes of its set, so it is exact for small sets and bounded in
size. Adding a value is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from placekit.operators.ordering import with_row_number

# Log2 of the number of hashes per sketch: 1 MB in size, with a standard error under 0.3%.
SKETCH_BITS = 17


def sketch(
    rows: DataFrame, key: str, value: Column, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Build a ``sketch`` of the distinct values for each key."""
    return merge_sketches(
        rows.groupBy(key).agg(theta_sketch_agg(value, lg_nom_entries).alias("sketch")),
        key,
        lg_nom_entries,
    )


def merge_sketches(
    sketches: DataFrame, key: str, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Union the sketches for each key into a single ``sketch``."""
    return sketches.groupBy(key).agg(
        theta_union_agg("sketch", lg_nom_entries).alias("sketch")
    )


def estimate_overlaps(
    sketches: DataFrame, key: str, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Estimate ``size_a``, ``size_b``, ``in_either`` and ``in_both`` per key pair ``a < b``."""
    ranked = with_row_number(sketches, [], [key], "rank")
    left = ranked.selectExpr("rank", f"{key} AS a", "sketch AS sketch_a")
    right = ranked.where("rank > 1").selectExpr(
        "explode(sequence(1, rank - 1)) AS rank", f"{key} AS b", "sketch AS sketch_b"
    )
    sketch_columns = {
        "size_a": col("sketch_a"),
        "size_b": col("sketch_b"),
        "in_either": theta_union("sketch_a", "sketch_b", lg_nom_entries),
        "in_both": theta_intersection("sketch_a", "sketch_b"),
    }
    estimates = (
        theta_sketch_estimate(column).alias(name)
        for name, column in sketch_columns.items()
    )
    return left.join(right, "rank").select("a", "b", *estimates)
