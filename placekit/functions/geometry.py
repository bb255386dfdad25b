"""Planar convex hull geometry. A point is a struct of ``longitude`` and ``latitude``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    array_union,
    forall,
    get,
    greatest,
    hypot,
    least,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

AXES = ("longitude", "latitude")


def convex_hull(points: Column) -> Column:
    """Return the hull vertices, anticlockwise from the westernmost; at most two if collinear.

    Uses Andrew's monotone chain. The hull of partial hulls equals the hull of all their points.
    """

    def extend_chain(chain: Column, point: Column) -> Column:
        convex_chain = F.filter(
            chain,
            lambda vertex, i: (i == 0)
            | (_cross_product(get(chain, i - 1), vertex, point) > 0),
        )
        return array_append(convex_chain, point)

    chains = (
        aggregate(sort_array(points, ascending), F.slice(points, 1, 0), extend_chain)
        for ascending in (True, False)
    )
    return array_union(*chains)


def distance_to_hull(vertices: Column, point: Column) -> Column:
    """Return the shortest distance from a point to a convex hull, or 0 if it is inside."""

    def get_next_vertex(i: Column) -> Column:
        return vertices[(i + 1) % size(vertices)]

    is_inside = forall(
        transform(
            vertices,
            lambda vertex, i: _cross_product(vertex, get_next_vertex(i), point),
        ),
        lambda orientation: orientation > 0,
    )
    # Check the bounding box too: rounding can put a distant point inside a near-degenerate hull.
    for axis in AXES:
        is_inside &= point[axis].between(
            array_min(vertices[axis]), array_max(vertices[axis])
        )
    edge_distances = transform(
        vertices,
        lambda vertex, i: _distance_to_segment(vertex, get_next_vertex(i), point),
    )
    return when(is_inside, 0.0).otherwise(array_min(edge_distances))


def _offset(origin: Column, point: Column) -> list[Column]:
    return [point[axis] - origin[axis] for axis in AXES]


def _cross_product(start: Column, end: Column, point: Column) -> Column:
    """Return the 2D cross product: positive if the point is left of start->end, 0 if collinear."""
    (dx, dy), (point_dx, point_dy) = _offset(start, end), _offset(start, point)
    return dx * point_dy - dy * point_dx


def _distance_to_segment(start: Column, end: Column, point: Column) -> Column:
    (dx, dy), (point_dx, point_dy) = _offset(start, end), _offset(start, point)
    projection = try_divide(dx * point_dx + dy * point_dy, dx * dx + dy * dy)
    projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(point_dx - projection * dx, point_dy - projection * dy)
