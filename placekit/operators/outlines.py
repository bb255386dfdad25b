"""Build district outlines from facility locations and run point-in-polygon checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    sort_array,
    struct,
)

from placekit.functions.geometry import AXES, convex_hull, distance_to_hull
from placekit.operators.frames import aggregate, checkpoint, compute_once
from placekit.operators.lookup import GROUP_ROWS, Lookup, GroupSummary
from placekit.operators.ordering import with_window_measures, rows_before
from placekit.operators.range_joins import Axis, range_join
from placekit.operators.reduction import tree_reduce

# Points within this many degrees of an outline count as inside it.
TOLERANCE = 1e-9


def district_outlines(points: DataFrame, strip_points: int = 256) -> DataFrame:
    """Compute the convex hull of each ``district``'s points, with ``corners`` ordered anticlockwise.

    Partial hulls are computed for strips of neighbouring points and merged by tree reduction,
    so no single task processes all the points of a large district.
    """
    distinct = points.select("district", *AXES).distinct()
    numbered = with_window_measures(distinct, ["district"], AXES, before=rows_before())
    strips = aggregate(
        numbered.withColumn("part", expr(f"before div {strip_points}")),
        ["district", "part"],
        collect_list(struct(*AXES)).alias("points"),
    )
    hulls = strips.withColumn("value", convex_hull(col("points")))
    merged = tree_reduce(
        hulls, ["district"], lambda partials: convex_hull(flatten(partials))
    )
    return merged.withColumnRenamed("value", "corners")


def check_points_in_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Check each point against the outline of its own ``district``.

    Adds ``status`` ('inside', 'outside' or 'no_outline'), ``distance_degrees`` to that outline,
    and ``found_in``: for a point that is not inside, all districts whose outlines contain it.
    """
    outline_lookup = Lookup(outlines.selectExpr("district AS key", "corners AS value"))
    distance = distance_to_hull(col("_own")[0], struct(*AXES))
    with_distance = compute_once(
        outline_lookup.probe(points, ["district"], "_own"), {"_distance": distance}
    )
    classified = checkpoint(
        with_distance.selectExpr(
            "* EXCEPT (_own, _distance)",
            f"""CASE WHEN _distance <= {TOLERANCE} THEN 'inside'
                WHEN _distance IS NULL THEN 'no_outline' ELSE 'outside' END AS status""",
            f"if(_distance <= {TOLERANCE}, 0, _distance) AS distance_degrees",
        )
    )
    keys = [*AXES, "status"]
    unmatched = (
        classified.where("status != 'inside'")
        .groupBy(*keys)
        .agg(count("*").alias(GROUP_ROWS))
    )
    containing_districts = aggregate(
        find_containing_outlines(unmatched, outlines),
        [*keys, GROUP_ROWS],
        sort_array(collect_list("district")).alias("found_in"),
    )
    joined = GroupSummary(containing_districts, keys).onto(classified)
    return joined.withColumn("found_in", coalesce("found_in", array()))


def find_containing_outlines(points: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join each point to every outline that contains it, prefiltering by bounding box."""
    margin = 2 * TOLERANCE
    bounding_box = [
        Axis(
            axis,
            f"array_min(corners.{axis}) - {margin}",
            f"array_max(corners.{axis}) + {margin}",
        )
        for axis in AXES
    ]
    candidates = range_join(points, outlines, bounding_box)
    return candidates.where(
        distance_to_hull(col("corners"), struct(*AXES)) <= TOLERANCE
    ).drop("corners")
