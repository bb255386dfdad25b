"""Exact top-k inner product search using tiled matrix multiplication and partial selection."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from placekit.llm.vector_shards import (
    Hits,
    Vectors,
    is_finite,
    search_shards,
    prepare_vectors,
)

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096
_LARGEST_SCORE = 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if the vector is not finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def exact_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, shard_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` corpus matches by inner product, excluding its own id.

    Integer vectors get exact ``long`` scores, which saturate on overflow. Other vectors get
    ``double`` scores. See :func:`prepare_vectors` for how invalid rows are handled, and
    :func:`search_shards` for the output columns and tie-breaking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    prepared_inputs = (
        prepare_vectors(df, score_type, shard_rows) for df in (queries, corpus)
    )
    return search_shards(*prepared_inputs, k, partial(_search, k=k))


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's top ``k`` scores. Lower indices win ties."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    is_top_k = scores >= cutoff
    tied = np.flatnonzero(is_top_k.sum(axis=1) > k)
    is_above = scores[tied] > cutoff[tied]
    is_at_cutoff = scores[tied] == cutoff[tied]
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    is_top_k[tied] = is_above | is_at_cutoff & (
        is_at_cutoff.cumsum(axis=1) <= remaining_slots
    )
    return np.nonzero(is_top_k)[1].reshape(-1, k)


def _search(queries: Vectors, shard: Vectors, k: int) -> Hits:
    """Search one shard, selecting ``k + 1`` hits per query since one may be a self-match."""
    exact_dtype = _select_exact_dtype(queries.matrix, shard.matrix)
    candidates = shard.matrix.astype(exact_dtype)
    hits = []
    for offset in range(0, len(queries.ids), _TILE_QUERIES):
        query_block = queries.matrix[offset : offset + _TILE_QUERIES].astype(
            exact_dtype
        )
        ids = np.empty((len(query_block), 0), np.int64)
        scores = np.empty((len(query_block), 0), shard.matrix.dtype)
        for start in range(0, len(candidates), _TILE_CANDIDATES):
            tile = query_block @ candidates[start : start + _TILE_CANDIDATES].T
            if exact_dtype is object:
                tile = np.clip(tile, -_LARGEST_SCORE, _LARGEST_SCORE)
            tile = tile.astype(scores.dtype, copy=False)
            top_idx = top_k_columns(tile, k + 1)
            ids = np.hstack([ids, shard.ids[start + top_idx]])
            scores = np.hstack([scores, np.take_along_axis(tile, top_idx, 1)])
            top_idx = top_k_columns(scores, k + 1)
            ids, scores = np.take_along_axis(ids, top_idx, 1), np.take_along_axis(
                scores, top_idx, 1
            )
        query_ids = np.broadcast_to(
            queries.ids[offset : offset + _TILE_QUERIES, None], ids.shape
        )
        hits.append([values[ids != query_ids] for values in (query_ids, ids, scores)])
    return Hits(*map(np.concatenate, zip(*hits)))


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that avoids overflow and integer rounding in the inner products."""
    left_max, right_max = (
        float(np.abs(m.astype(float)).max(initial=0)) for m in (left, right)
    )
    bound = left_max * right_max * left.shape[1]
    if left.dtype.kind == "f":
        return np.float64 if np.isfinite(bound) else np.longdouble
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**62 else object
