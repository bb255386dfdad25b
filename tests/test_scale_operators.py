"""Tests that operators designed to avoid data skew and cross joins return exact results."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from placekit.operators import ordering, word_overlap
from placekit.operators.components import connected_components
from placekit.operators.edit_distance import edit_distance_join
from placekit.operators.lookup import salted_join, with_group_aggregates
from placekit.operators.nearest import nearest
from placekit.operators.registers import appended, merge_fields, pair_by_occurrence
from placekit.session import BROADCAST_THRESHOLD_KEY
from tests.brute_force import text as t
from tests.brute_force.facilities import distance_km
from tests.support import assert_same_rows, collect_sorted_rows


def test_window_measures_handle_skewed_groups(either_spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice(keys), position, rng.choice([None] * 30 + [1, 5]))
        for position in range(400)
    ]
    result_df = ordering.with_window_measures(
        either_spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        before=ordering.rows_before(),
        added=ordering.sum_before("value"),
        size=ordering.group_size(),
        last_value=ordering.previous_value("value"),
        next_at=ordering.next_value("at"),
    )
    expected = []
    for group in t.group_by(rows, lambda row: row[0]).values():
        for i, (row, next_row) in enumerate(zip(group, [*group[1:], (None, None)])):
            values = [prior_row[2] for prior_row in group[:i] if prior_row[2]]
            expected.append(
                (*row, i, sum(values), len(group), (values or [None])[-1], next_row[1])
            )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("operator", ["join", "window"])
def test_hot_key_is_split_across_partitions(large_spark, operator):
    session = large_spark.newSession()
    for name, value in large_spark.conf.getAll.items():
        if "placekit" in name or "Broadcast" in name:
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr("id AS row_id", "if(id % 3 = 0, -1, id) AS key")
    if operator == "join":
        result_df = with_group_aggregates(df, ["key"], F.count("*").alias("number"))
    else:
        result_df = ordering.with_row_number(
            df.where("key = -1"), ["key"], ["row_id"], "number"
        )
    hot_key_df = result_df.withColumn("task", spark_partition_id()).where(
        "key = -1 AND number > 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect()) < 500
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        (10**6, "BroadcastHashJoin"),
        (50_000, "ShuffledHashJoin"),
        (1000, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_size(spark, capsys, limit, join):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, limit)
    df = session.range(3000).selectExpr("id AS row_id", "nullif(id % 1000, 0) AS key")
    counts_df = with_group_aggregates(df, ["key"], F.count("*").alias("number"))
    counts_df.explain()
    assert re.search(r"\w+Join", capsys.readouterr().out)[0] == join
    assert counts_df.where("number = 3").count() == 3000


def test_connected_components_handle_long_chains_hubs_and_small_scopes(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [("large", *pair) for pair in zip(chain, chain[1:])]
    edges += [("large", 2000, leaf) for leaf in range(1000, 1200)]
    edges += [
        ("small", 5003, 5002),
        ("small", 5001, 5004),
        ("small", 5004, 5003),
        ("small", 5008, 5009),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "scope string, one int, other int"), ["scope"]
    )
    expected = {node: 0 for node in chain} | {
        node: 1000 for node in (*range(1000, 1200), 2000)
    }
    expected |= {5001: 5001, 5002: 5001, 5003: 5001, 5004: 5001, 5008: 5008, 5009: 5008}
    assert_same_rows(components_df, expected.items())


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force_for_short_and_long_names(
    spark, max_edits
):
    rng = random.Random(5)

    def add_typos(name):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            inserted = rng.choice(["", "a", "B", "é", "\U0001f600"])
            name = name[:position] + inserted + name[position + rng.randrange(2) :]
        return name

    base_names = [
        "".join(rng.choices("abcé", k=length))
        for length in (1, 3, 6, 24, 46, 47, 48, 49, 50, 51, 70)
    ]
    names, candidates = (
        {add_typos(base_name) for base_name in base_names * 12} for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame([(1, n) for n in side], "scope int, name string")
        for side in (names, candidates)
    )
    distances = (
        (1, a, b, t.edit_distance(a.lower(), b.lower()))
        for a in names
        for b in candidates
    )
    expected = [pair for pair in distances if pair[-1] <= max_edits]
    assert_same_rows(edit_distance_join(*input_dfs, ["scope"], max_edits), expected)


def test_similar_names_with_sharded_common_words(spark, monkeypatch):
    monkeypatch.setattr(word_overlap, "_NAMES_PER_SHARD", 7)
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(1, 22)))
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        list(enumerate(dict.fromkeys(texts))), "row_id bigint, text string"
    )
    names_df = word_overlap.distinct_names(df, "text")
    pairs_df = word_overlap.similar_pairs(names_df)
    expected = []
    for left, right in combinations(dict.fromkeys(texts), 2):
        left_words = set(left.split())
        right_words = set(right.split())
        if len(left_words & right_words) >= max(
            2, 0.8 * min(len(left_words), len(right_words))
        ):
            expected.append((left, right, len(left_words & right_words)))
    assert_same_rows(pairs_df.select("name1", "name2", "shared_words"), expected)
    endpoint_count_df = word_overlap.similarity_edges(names_df, []).agg(
        F.sum("pair_ends")
    )
    assert endpoint_count_df.first()[0] == 2 * len(expected)


def test_similarity_edge_count_is_linear_for_mutually_similar_names(spark):
    df = spark.range(500).selectExpr(
        "1 scope", "id row_id", "'st. ' || id || ' health centre iii' text"
    )
    names_df = word_overlap.distinct_names(df, "text", ["scope"])
    edges = word_overlap.similarity_edges(names_df, ["scope"]).collect()
    id_pairs = sorted(
        (edge.one.first_row_id, edge.other.first_row_id) for edge in edges
    )
    assert id_pairs == [(0, row_id) for row_id in range(500)]
    assert sum(edge.pair_ends for edge in edges) == 500 * 499


def test_nearest_neighbour_handles_dense_cluster_and_remote_origins(spark):
    rng = random.Random(7)

    def sample_points(count, spread):
        return [
            (1 + rng.random() * spread, 31 + rng.random() * spread)
            for _ in range(count)
        ]

    corners = [(-1.5, 29.5), (4.0, 35.0), (-1.5, 35.0), (4.0, 29.5)]
    targets = (
        sample_points(1500, 0.002)
        + sample_points(60, 3)
        + [(2.0, 33.0)] * 80
        + corners[:2]
    )
    origins = (
        sample_points(60, 0.004)
        + sample_points(60, 0.2)
        + sample_points(60, 3)
        + corners
        + [(2.0, 33.0)]
    )
    input_dfs = (
        spark.createDataFrame(
            [(row_id, *point) for row_id, point in enumerate(points)],
            "row_id bigint, latitude double, longitude double",
        )
        for points in (origins, targets)
    )
    expected = [
        (
            origin_id,
            *reversed(
                min(
                    (distance_km(origin, target), target_id)
                    for target_id, target in enumerate(targets)
                )
            ),
        )
        for origin_id, origin in enumerate(origins)
    ]
    assert_same_rows(nearest(*input_dfs), expected)


def test_field_level_merge_matches_sequential_upserts(spark):
    existing = [(1, "a", "old", "old"), (2, None, "no id", None), (3, "b", "old", None)]
    incoming = [
        (10, "a", "first", None, 1),
        (11, "a", "twin", "twin", 1),
        (20, "a", None, "second", 2),
        (21, "a", "again", None, 2),
        (22, "a", "third", None, 2),
    ]
    schema = "row_id bigint, key string, x string, y string"
    paired_dfs = pair_by_occurrence(
        spark.createDataFrame(existing, schema),
        spark.createDataFrame(incoming, schema + ", _batch int"),
        "key",
    )
    merged_df = merge_fields(*paired_dfs, "key")
    assert_same_rows(
        merged_df,
        [
            (1, "a", "first", "second", 10),
            (2, None, "no id", None, None),
            (3, "b", "old", None, None),
            (None, "a", "again", "twin", 11),
            (None, "a", "third", None, 22),
        ],
    )


@pytest.mark.parametrize(
    ("added", "ids"), [((-4, 2), [8, 14]), ((-(2**63), 2**63 - 1), [8, 9])]
)
def test_appended_entries_get_ids_above_existing_maximum(spark, added, ids):
    rows = [(7, False), (2, False), *((row_id, True) for row_id in added)]
    entries_df = appended(
        spark.createDataFrame(rows, "row_id bigint, is_new boolean"), "is_new"
    )
    assert [row[-1] for row in entries_df.orderBy("is_new", "row_id").collect()] == [
        2,
        7,
        *ids,
    ]


def test_salted_join_handles_hot_key_on_both_sides(large_spark):
    left_df, right_df = (
        large_spark.range(60).selectExpr("if(id < 40, 0, id) AS key", f"id AS {alias}")
        for alias in ("one", "other")
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()
