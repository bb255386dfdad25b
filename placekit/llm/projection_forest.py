"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

A top-level tree partitions the corpus into regions and routes each query to the nearest ones. Each
shard then builds its own forest, so all rows are indexed without shuffling a vector once per tree.
A query traverses all trees of a forest best-first through a shared priority queue, and candidates
from the probed leaves are re-ranked by exact cosine similarity. The number of regions and leaves to
probe is calibrated against brute-force search: few for clustered vectors, many for uniformly
distributed ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from placekit.llm.exact_search import top_k_columns
from placekit.llm.projection_trees import Forest, normalized
from placekit.llm.regions import Routing, route
from placekit.llm.vector_shards import Hits, Vectors, search_shards, prepare_vectors

# Candidates are prefiltered in float32; any within this tolerance of the k-th is rescored exactly.
_SCREENING_ERROR = 1e-4


@dataclass(frozen=True)
class Index:
    """Per-shard forest parameters and the recall target, calibrated on ``trial_queries`` queries.

    End-to-end recall is roughly this recall multiplied by the ``routing`` recall.
    """

    trees: int = 16
    leaf_rows: int = 64
    target_recall: float = 0.96
    trial_queries: int = 64
    shard_rows: int = 16_384
    seed: int = 0
    routing: Routing = Routing()


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, index: Index = Index()
) -> DataFrame:
    """Return each query's approximate ``k`` nearest corpus rows, excluding its own id.

    ``score`` is the exact cosine similarity in double precision. Zero vectors are dropped. See
    :func:`prepare_vectors` for how other irregular rows are handled, and :func:`search_shards` for
    the output schema and tie-breaking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_nonzero = exists("embedding", lambda x: x != 0)
    tables = (
        prepare_vectors(df.where(is_nonzero), "double", index.shard_rows)
        for df in (queries, corpus)
    )
    return search_shards(
        *route(*tables, k, index.routing), k, partial(_search, k=k, index=index)
    )


def _search(queries: Vectors, shard: Vectors, k: int, index: Index) -> Hits:
    query_vectors, query_norms, unit_queries = normalized(queries.matrix)
    vectors, norms, unit_vectors = normalized(shard.matrix)
    forest = Forest(unit_vectors, index.trees, index.leaf_rows, index.seed)
    num_probes = _calibrate(
        forest,
        Vectors(queries.ids, unit_queries),
        Vectors(shard.ids, unit_vectors),
        k,
        index,
    )
    hits = []
    for query_id, query, query_norm, unit_query in zip(
        queries.ids, query_vectors, query_norms, unit_queries
    ):
        leaves = forest.leaves(unit_query)
        is_candidate = np.zeros(len(unit_vectors), bool)
        is_candidate[np.concatenate(list(islice(leaves, num_probes)))] = True
        while is_candidate.sum() <= k and (leaf := next(leaves, None)) is not None:
            is_candidate[leaf] = True
        candidates = np.flatnonzero(is_candidate & (shard.ids != query_id))
        if len(candidates) > k:
            approx_scores = unit_vectors.take(candidates, axis=0) @ unit_query
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - _SCREENING_ERROR
            ]
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        hits.append(
            (np.full(len(top_k), query_id), shard.ids[candidates[top_k]], scores[top_k])
        )
    return Hits(*map(np.concatenate, zip(*hits)))


def _calibrate(
    forest: Forest, queries: Vectors, shard: Vectors, k: int, index: Index
) -> int:
    """Return the number of leaves to probe. A small query sample is padded with shard rows."""
    rng = np.random.default_rng(index.seed)
    query_sample = rng.permutation(len(queries.ids))[: index.trial_queries]
    shard_sample = rng.permutation(len(shard.ids))[
        : index.trial_queries - len(query_sample)
    ]
    ids = np.concatenate([queries.ids[query_sample], shard.ids[shard_sample]])
    trials = np.concatenate([queries.matrix[query_sample], shard.matrix[shard_sample]])
    scores = np.where(ids[:, None] == shard.ids, -np.inf, trials @ shard.matrix.T)
    ground_truth = [
        top_k[shard.ids[top_k] != query_id]
        for query_id, top_k in zip(ids, top_k_columns(scores, k))
    ]
    return max(
        index.trees, forest.leaves_needed(trials, ground_truth, index.target_recall)
    )
