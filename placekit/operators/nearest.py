"""An exact nearest-neighbour join on the sphere, for points inside the country.

Targets are indexed in a hierarchical grid. For each origin, the search runs from coarse to
fine and prunes cells whose bounding box is farther away than the nearest target seen so far.
This leaves a few candidate cells per origin and level, regardless of target density or how
remote the origin is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    least,
    posexplode,
    rint,
    struct,
)

from placekit.functions.checks import LATITUDE_RANGE, LONGITUDE_RANGE
from placekit.operators.frames import compute_once, materialize_with_metrics, stage
from placekit.operators.lookup import salted_join
from placekit.session import get_broadcast_threshold, get_shuffle_partitions

EARTH_RADIUS_KM = 6371.0

# Each grid level splits its parent's cells by this factor along both axes. The finest level
# has 4 cm cells; the search stops earlier once no cell has more than _SITES_PER_CELL sites.
_SPLIT_FACTOR = 4
_FINEST_GRID = 12
_SITES_PER_CELL = 32
_SPAN_DEGREES = 6.0
_CELL_BYTES = 160
# Floating-point tolerance for comparing distances on the unit sphere (0.06 mm).
_TOLERANCE = 1e-11
_AXES = ("x", "y", "z")


def nearest(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each origin's nearest ``target_id`` and its great-circle ``distance_km``.

    Both inputs need ``row_id`` and valid ``latitude`` and ``longitude``. Ties are broken
    by the lowest target id. If there are no targets, both result columns are null.
    """
    sites = targets.groupBy("latitude", "longitude").agg(
        F.min("row_id").alias("target_id")
    )
    sites, metrics = materialize_with_metrics(
        sites.select("target_id", _point().alias("site"))
    )
    origins = compute_once(origins, {"origin": _point()}).select("row_id", "origin")
    cell_counts = _cells_per_grid(sites)
    if not cell_counts:
        return origins.selectExpr(
            "row_id", "bigint(NULL) target_id", "double(NULL) distance_km"
        )

    def join_children(
        frontier: DataFrame, children: DataFrame, num_children: int
    ) -> DataFrame:
        if num_children * _CELL_BYTES <= get_broadcast_threshold(children.sparkSession):
            return frontier.join(broadcast(children), "parent")
        return salted_join(stage(frontier), children, ["parent"])

    num_partitions = get_shuffle_partitions(origins.sparkSession)
    frontier = origins.repartition(num_partitions, "row_id").withColumn(
        "parent", _cell("origin", 0)
    )
    for level, num_cells in enumerate(cell_counts, start=1):
        frontier = _prune_candidate_cells(
            join_children(frontier, _cells(sites, level), num_cells)
        )
    leaves = sites.withColumn("parent", _cell("site", len(cell_counts)))
    candidates = join_children(frontier, leaves, metrics["rows"])
    candidates = candidates.withColumn("distance_km", _haversine_km())
    best = F.min(struct(rint(col("distance_km") * 1e9), "target_id", "distance_km"))
    return (
        candidates.groupBy("row_id")
        .agg(best.alias("best"))
        .select("row_id", "best.target_id", "best.distance_km")
    )


def _point() -> Column:
    return expr("""struct(latitude, longitude,
            cos(radians(latitude)) * cos(radians(longitude)) AS x,
            cos(radians(latitude)) * sin(radians(longitude)) AS y,
            sin(radians(latitude)) AS z)""")


def _cell(point: str, level: int) -> Column:
    cells_per_axis = _SPLIT_FACTOR**level
    lat_index, lon_index = (
        f"floor(({point}.{axis} - ({low}D)) / {_SPAN_DEGREES}D * {cells_per_axis})"
        for axis, (low, _) in (
            ("latitude", LATITUDE_RANGE),
            ("longitude", LONGITUDE_RANGE),
        )
    )
    return expr(f"{lat_index} * {cells_per_axis} + {lon_index}")


def _cells_per_grid(sites: DataFrame) -> list[int]:
    """Count the occupied cells at each grid level the search needs."""
    cells = array(*(_cell("site", level) for level in range(1, _FINEST_GRID + 1)))
    site_cells = sites.select(posexplode(cells).alias("grid", "cell"))
    occupied = site_cells.groupBy("grid", "cell").count()
    level_stats = occupied.groupBy("grid").agg(
        count("*").alias("cells"), F.max("count").alias("most")
    )
    counts = []
    for stats in sorted(level_stats.collect()):
        counts.append(stats.cells)
        if stats.most <= _SITES_PER_CELL:
            break
    return counts


def _cells(sites: DataFrame, level: int) -> DataFrame:
    """Return each occupied cell with its parent, bounding box and a representative site."""
    return sites.groupBy(
        _cell("site", level - 1).alias("parent"), _cell("site", level).alias("cell")
    ).agg(
        *(expr(f"min(site.{axis}) AS low_{axis}") for axis in _AXES),
        *(expr(f"max(site.{axis}) AS high_{axis}") for axis in _AXES),
        *(expr(f"min_by(site.{axis}, target_id) AS some_{axis}") for axis in _AXES),
    )


def _prune_candidate_cells(candidates: DataFrame) -> DataFrame:
    """Keep only the cells that could still contain each origin's nearest site.

    Uses chord distance, which gives the same ordering as great-circle distance.
    """

    def euclidean_norm(template: str) -> Column:
        deltas = (template.format(axis=axis) for axis in _AXES)
        return expr(
            "sqrt(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"
        )

    box_distance = euclidean_norm(
        "greatest(low_{axis} - origin.{axis}, origin.{axis} - high_{axis}, 0D)"
    )
    site_distance = euclidean_norm("(origin.{axis} - some_{axis})")
    if "reach" in candidates.columns:
        candidates = candidates.where(box_distance <= col("reach") + _TOLERANCE)
        site_distance = least(site_distance, "reach")
    distances = candidates.select(
        "row_id",
        "origin",
        "cell",
        box_distance.alias("to_box"),
        site_distance.alias("to_site"),
    )
    return (
        distances.withColumn(
            "reach", F.min("to_site").over(Window.partitionBy("row_id"))
        )
        .where(col("to_box") <= col("reach") + _TOLERANCE)
        .selectExpr("row_id", "origin", "reach", "cell AS parent")
    )


def _haversine_km() -> Column:
    return expr(f"""2 * {EARTH_RADIUS_KM}D * asin(sqrt(
            pow(sin(radians(site.latitude - origin.latitude) / 2), 2)
            + cos(radians(site.latitude)) * cos(radians(origin.latitude))
            * pow(sin(radians(site.longitude - origin.longitude) / 2), 2)))""")
