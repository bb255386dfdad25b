"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from placekit.llm import queries, sql
from placekit.llm.exact_search import top_k_columns, exact_top_k, quantize
from placekit.llm.projection_forest import Index, nearest_neighbours
from placekit.llm.projection_trees import Forest
from placekit.llm.regions import Routing, route
from placekit.llm.vector_shards import prepare_vectors
from tests.llm.support import create_df, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def dot(one, other):
    return sum(x * y for x, y in zip(one, other))


def cosine(one, other):
    return dot(one, other) / (math.sqrt(dot(one, one)) * math.sqrt(dot(other, other)))


def brute_force(vectors, query_ids, k, metric):
    rows = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        ranked = sorted(
            (-metric(vectors[query_id], vectors[id_]), id_) for id_ in candidate_ids
        )
        rows += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def result(rows):
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("shard_rows", [4, 10_000])
def test_exact_search_handles_ties_and_edge_cases(spark, shard_rows):
    vectors = dict(
        enumerate(np.random.default_rng(1).uniform(-2, 2, (150, 3)).tolist())
    )
    vectors |= {-10: [0.0, 0.0, 0.0], 200: [], 210: [1.5], 220: [1.0, 1.0, 1.0, 9.0]}
    rows = [
        *vectors.items(),
        *INVALID_VECTORS,
        (10, vectors[10]),
        (20, [7.0, 7.0, 7.0]),
    ]
    corpus = create_df(spark, rows, SCHEMA).withColumn(
        "embedding", quantize("embedding", 1)
    )
    corpus = add_conflicting_columns(corpus)
    actual = exact_top_k(corpus.where("vec_id % 10 = 0"), corpus, 5, shard_rows)
    quantized = {id_: list(map(math.floor, vector)) for id_, vector in vectors.items()}
    assert result(actual) == brute_force(
        quantized, [id_ for id_ in quantized if id_ % 10 == 0], 5, dot
    )


def test_exact_search_across_multiple_tiles(spark):
    matrix = np.random.default_rng(2).integers(-9, 9, (9000, 4))
    corpus = create_df(
        spark, list(enumerate(matrix.tolist())), "vec_id long, embedding array<int>"
    )
    actual = result(exact_top_k(corpus.where("vec_id < 300"), corpus, 3))
    scores = matrix[:300] @ matrix.T
    np.fill_diagonal(scores, -(10**9))
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert [row[2] for row in actual] == expected_ids.ravel().tolist()


@pytest.mark.parametrize("large", [2**30, 2**40])
def test_integer_scores_are_exact_beyond_double_precision(spark, large):
    vectors = {0: [large, 1], 1: [large, 2], 2: [large, 3], 3: [3, 3]}
    corpus = create_df(
        spark, list(vectors.items()), "vec_id long, embedding array<long>"
    )
    expected = brute_force(
        vectors, vectors, 5, lambda one, other: min(dot(one, other), 2**63 - 1)
    )
    assert result(exact_top_k(corpus, corpus, 5)) == expected


def test_top_k_breaks_ties_by_lowest_column_index():
    assert top_k_columns(np.array([[1, 2, 1, 1], [0, 0, 0, 5]]), 2).tolist() == [
        [0, 1],
        [0, 3],
    ]


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_search_without_candidates_returns_no_rows(spark, search):
    single_df = create_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    assert (
        search(single_df, single_df, 5).count()
        == search(single_df, empty_df, 5).count()
        == 0
    )
    assert search(empty_df, empty_df, 5).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


@pytest.mark.parametrize("index", [Index(), Index(shard_rows=2, routing=Routing(8, 1))])
def test_approximate_search_handles_ties_and_edge_cases(spark, index):
    vectors = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [4.0], 4: [-1.0, 1.0], 5: [0.5, 2.0]}
    rows = [*vectors.items(), *INVALID_VECTORS, (1, vectors[1])]
    rows += [(6, [0.0, -0.0]), (7, []), (8, [2.0**700])]
    corpus = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    vectors[8] = [1.0]
    actual = nearest_neighbours(corpus, corpus, 9, index)
    assert result(actual) == brute_force(vectors, vectors, 9, cosine)


def test_approximate_search_reaches_90_percent_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force(
        vectors, [id_ for id_ in vectors if id_ % 50 == 0], 5, cosine
    )
    actual = result(queries.approximate_search(spark, data_root / "sf0.1"))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        math.isclose(score, cosine(vectors[q], vectors[id_]))
        for q, _, id_, score in actual
    )
    true_positives = {row[::2] for row in actual} & {row[::2] for row in expected}
    assert len(true_positives) >= 0.9 * len(expected)


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    unit_vectors = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.float32
    )
    ground_truth = top_k_columns(unit_vectors[::200] @ unit_vectors.T, 6)
    forest = Forest(unit_vectors, Index().trees, Index().leaf_rows)
    num_leaves = forest.leaves_needed(unit_vectors[::200], ground_truth, 0.96)
    assert num_leaves * Index().leaf_rows < 0.1 * len(unit_vectors)


def generate_clustered_vectors(spread):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 16)).repeat(40, axis=0) + rng.normal(
        0, spread, (8000, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_clustered_queries_probe_few_regions(spark):
    corpus = create_df(
        spark, list(enumerate(generate_clustered_vectors(0.1).tolist())), SCHEMA
    )
    input_dfs = (corpus.where("vec_id % 20 = 0"), corpus)
    routed_queries, routed_corpus = route(
        *(prepare_vectors(df, "double", 125) for df in input_dfs), 5
    )
    assert (len(routed_corpus.sizes), routed_corpus.sizes.sum()) == (64, 8000)
    assert routed_queries.sizes @ routed_corpus.sizes < 0.15 * 400 * 8000


@pytest.mark.parametrize("spread, copies", [(0.1, 0), (10, 0), (0.1, 2700)])
def test_search_over_many_regions_reaches_90_percent_recall(spark, spread, copies):
    unit_vectors = generate_clustered_vectors(spread)
    unit_vectors[:copies] = unit_vectors[0]
    corpus = create_df(spark, list(enumerate(unit_vectors.tolist())), SCHEMA)
    query_df = corpus.where("vec_id % 20 = 0")
    actual = result(
        nearest_neighbours(query_df, corpus, 5, Index(leaf_rows=8, shard_rows=500))
    )
    similarities = (unit_vectors[::20] @ unit_vectors.T).round(12)
    similarities[np.arange(400), np.arange(0, 8000, 20)] = -2
    ground_truth = top_k_columns(similarities, 5)
    assert len({row[::2] for row in actual}) == len(actual) == ground_truth.size
    assert (
        sum(id_ in ground_truth[query_id // 20] for query_id, _, id_, _ in actual)
        >= 0.9 * ground_truth.size
    )


def test_exact_search_matches_reference_sql(spark, medium):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium.folder}/embeddings.parquet").create_view("embeddings")
    actual = queries.exact_search(spark, medium.folder)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert result(actual) == sorted(conn.sql(sql.LARGEST_INNER_PRODUCTS).fetchall())
