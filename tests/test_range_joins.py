"""Tests for as-of, interval and point-in-polygon joins against brute-force results."""

import math
import random
from collections import Counter

from placekit.cli import main
from placekit.operators.outlines import district_outlines, check_points_in_outlines
from placekit.operators.range_joins import Axis, as_of_join, range_join
from placekit.plans.audits import OUTLINES
from placekit.sources.store import Store
from tests.brute_force import audits
from tests.support import assert_same_rows, create_df_from_dicts

JOIN_KEYS = ["hot", "hot", "hot", "a", "b", None]
POINT_SCHEMA = "row_id bigint, district string, longitude double, latitude double"


def create_points_df(spark, district_points):
    rows = [
        {"row_id": row_id, "district": district, "longitude": x, "latitude": y}
        for row_id, (district, (x, y)) in enumerate(district_points)
    ]
    return create_df_from_dicts(spark, rows, POINT_SCHEMA)


def test_as_of_join_matches_effective_version(either_spark):
    rng, times = random.Random(0), [None, *range(60)]
    versions = {(rng.choice(JOIN_KEYS), rng.choice(times)) for _ in range(90)}
    rows = [
        {"id": n, "key": rng.choice(JOIN_KEYS), "at": rng.choice(times)}
        for n in range(400)
    ]

    def get_validity_interval(key, as_of):
        starts = [
            start
            for version_key, start in versions
            if version_key == key and None not in (key, start)
        ]
        valid_from = max(
            (start for start in starts if as_of is not None and start <= as_of),
            default=None,
        )
        return valid_from, min(
            (s for s in starts if valid_from is not None and s > valid_from),
            default=None,
        )

    version_rows = [
        {"key": key, "valid_from": valid_from} for key, valid_from in versions
    ]
    joined_df = as_of_join(
        create_df_from_dicts(either_spark, rows, "id int, key string, at int"),
        create_df_from_dicts(either_spark, version_rows, "key string, valid_from int"),
        ["key"],
        "at",
    )
    assert_same_rows(
        joined_df.select("id", "version.valid_from", "version.valid_to"),
        [(row["id"], *get_validity_interval(row["key"], row["at"])) for row in rows],
    )


def test_range_join_includes_bounds_for_varied_interval_lengths(either_spark):
    rng = random.Random(1)
    values = [None, *[7] * 30, *range(-40, 40)]
    samples = enumerate(rng.choices(values, k=300))
    points = [
        {"id": point_id, "key": rng.choice(JOIN_KEYS), "at": value}
        for point_id, value in samples
    ]
    intervals = [{"no": -1, "key": "hot", "low": None, "high": 9}]
    for interval_id in range(80):
        low = rng.randrange(-50, 40)
        length = rng.choice([-2, 0, 1, 2, 4, 7, 32, 10**12])
        intervals.append(
            {
                "no": interval_id,
                "key": rng.choice(JOIN_KEYS),
                "low": low,
                "high": low + length,
            }
        )
    joined_df = range_join(
        create_df_from_dicts(either_spark, points, "id int, key string, at bigint"),
        create_df_from_dicts(
            either_spark, intervals, "no int, key string, low bigint, high bigint"
        ),
        [Axis("at", "low", "high")],
        ["key"],
    )
    expected = [
        (point["id"], interval["no"])
        for point in points
        for interval in intervals[1:]
        if None not in point.values()
        and point["key"] == interval["key"]
        and interval["low"] <= point["at"] <= interval["high"]
    ]
    assert_same_rows(joined_df.select("id", "no"), expected)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_partial_convex_hulls_merge_into_ordered_vertices(either_spark):
    rng = random.Random(2)
    ring = [
        (-math.cos(step * math.pi / 20), -math.sin(step * math.pi / 20))
        for step in range(40)
    ]
    interior = [(rng.uniform(-0.7, 0.7), rng.uniform(-0.7, 0.7)) for _ in range(200)]
    district_points = [("round", point) for point in [*ring, *interior, *ring]] + [
        ("dot", (1, 2))
    ] * 3
    district_points += [("line", (x, 2 * x)) for x in range(9)]
    district_points += [("square", (x, y)) for x in range(4) for y in range(4)]
    outlines_df = district_outlines(
        create_points_df(either_spark, district_points), strip_points=4
    )
    assert_same_rows(
        outlines_df,
        [
            ("round", ring),
            ("dot", [(1.0, 2.0)]),
            ("line", [(0.0, 0.0), (8.0, 16.0)]),
            ("square", [(0.0, 0.0), (3.0, 0.0), (3.0, 3.0), (0.0, 3.0)]),
        ],
    )


def test_classifies_points_on_near_and_between_overlapping_outlines(spark):
    polygons = {
        "wide": [(0, 0), (8, 0), (8, 8), (0, 8)],
        "Wedge": [(4, 4), (12, 4), (4, 12)],
        "line": [(-2, -2), (10, 10)],
        "dot": [(6, 6)],
    }
    coordinates = [(x, y) for x in range(-4, 15, 2) for y in range(-4, 15, 2)]
    coordinates += [(6 + 5e-10, 6), (6 + 3e-9, 6), (-5e-10, 1), (-3e-9, 1)]
    query_points = [
        (district, point)
        for district in (*polygons, "other", None)
        for point in coordinates
    ]
    vertices = [
        (district, point) for district, points in polygons.items() for point in points
    ]
    outlines_df = district_outlines(create_points_df(spark, vertices))
    classified_df = check_points_in_outlines(
        create_points_df(spark, query_points), outlines_df
    )
    assert_same_rows(
        classified_df.select("row_id", "status", "distance_degrees", "found_in"),
        [
            (row_id, *result)
            for row_id, result in enumerate(
                audits.classify_points(polygons, query_points)
            )
        ],
    )


def test_bounds_job_writes_outlines_and_counts(spark, awkward, tmp_path):
    main(
        [
            "bounds",
            awkward.folder,
            "--seed",
            awkward.folder,
            "--workspace",
            str(tmp_path),
        ]
    )
    store = Store(spark, tmp_path)
    expected = audits.check_district_bounds(awkward)
    counts = Counter((row[0], *row[2:4]) for row in expected)
    assert_same_rows(
        store.read("reports/district_bounds"), [(*k, n) for k, n in counts.items()]
    )
    outlined_districts = {(row[2],) for row in expected if row[3] != "no_outline"}
    assert_same_rows(
        store.read(OUTLINES).where("size(corners) > 0").select("district"),
        outlined_districts,
    )
