"""Shared helpers for sharded vector search.

Within each region, every query block is compared with every corpus shard exactly once. Exact
search uses one region. An index partitions the corpus into many and routes each query to a few.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from placekit.llm.arrays import from_lists, sizes_to_offsets
from placekit.llm.frames import stage
from placekit.llm.workers import ship_library

# Approximate cap on the vector components in a shard or block, regardless of dimension.
_SHARD_COMPONENTS = 4 << 20
_MERGE_FAN_IN = 32


class Vectors(NamedTuple):
    """Vector ids in ascending order, and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray


class Hits(NamedTuple):
    """The best matches within one shard, in any order."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class VectorTable(NamedTuple):
    """Staged vectors with a ``region`` column, row counts per region, and target rows per task."""

    rows: DataFrame
    sizes: np.ndarray
    part_rows: int

    @property
    def parts(self) -> np.ndarray:
        """The number of shards or blocks in each region."""
        return -(-self.sizes // self.part_rows)


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def prepare_vectors(
    rows: DataFrame, element_type: str, max_shard_rows: int
) -> VectorTable:
    """Stage ``vec_id`` and ``embedding`` as a single-region table. Other columns are ignored.

    Rows with a null id or a null or non-finite vector are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    rows = rows.where(col("vec_id").isNotNull() & is_finite("embedding"))
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = stage(rows.withColumn("region", lit(0)))
    count, avg_dim = rows.agg(F.count("*"), avg(size("embedding"))).first()
    rows_per_shard = max(
        1, min(max_shard_rows, int(_SHARD_COMPONENTS / (avg_dim or 1)))
    )
    return VectorTable(rows, np.array([count]), rows_per_shard)


def search_shards(
    queries: VectorTable,
    corpus: VectorTable,
    k: int,
    search: Callable[[Vectors, Vectors], Hits],
) -> DataFrame:
    """Run ``search(block, shard)`` within every region and merge each query's top ``k`` hits.

    Shorter vectors are zero-padded. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and a
    ``score`` of the embedding's element type. Hits are ranked by descending score, with ties
    broken by the smaller id. The result is empty if either input is empty.
    """
    score_type = corpus.rows.schema["embedding"].dataType.elementType.typeName()
    shard_offsets = sizes_to_offsets(corpus.parts)

    def search_pair(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = Hits(*np.empty((2, 0), np.int64), np.empty(0, score_type))
        if len(block) and len(shard):
            hits = search(*as_matrices(block, shard))
        shard_id = shard_offsets[key[0].as_py()] + key[2].as_py()
        return pa.table({"shard": np.full(len(hits.score), shard_id), **hits._asdict()})

    ship_library(corpus.rows.sparkSession)
    blocks = _shard_and_replicate(queries, "block", corpus, "shard").groupBy(
        "region", "block", "shard"
    )
    shards = _shard_and_replicate(corpus, "shard", queries, "block").groupBy(
        "region", "block", "shard"
    )
    schema = f"shard long, query_id long, vec_id long, score {score_type}"
    hits = blocks.cogroup(shards).applyInArrow(search_pair, schema)
    return _tree_merge_hits(hits, k, int(shard_offsets[-1]))


def as_matrices(*tables: pa.Table | pa.RecordBatch) -> list[Vectors]:
    """Convert each table to a matrix sorted by id and zero-padded to a common dimension."""
    tables = [table.sort_by("vec_id") for table in tables]
    ragged = [from_lists(table["embedding"]) for table in tables]
    max_dim = max(np.diff(offsets).max() for _, offsets in ragged)
    vectors = []
    for table, (values, offsets) in zip(tables, ragged):
        matrix = np.zeros((len(table), max_dim), values.dtype)
        matrix[np.arange(max_dim) < np.diff(offsets)[:, None]] = values
        vectors.append(Vectors(table["vec_id"].to_numpy(), matrix))
    return vectors


def _shard_and_replicate(
    table: VectorTable, partition_col: str, other: VectorTable, replica_col: str
) -> DataFrame:
    """Within each region, hash-partition rows by id and replicate them per ``other`` partition."""
    num_partitions, num_replicas = (
        from_json(lit(str(side.parts.tolist())), "array<long>")[col("region")]
        for side in (table, other)
    )
    partitioned = table.rows.where(num_replicas > 0).withColumn(
        partition_col, pmod(xxhash64("vec_id"), num_partitions)
    )
    return partitioned.withColumn(
        replica_col, explode(sequence(lit(0), num_replicas - 1))
    )


def _tree_merge_hits(hits: DataFrame, k: int, shards: int) -> DataFrame:
    """Tree-merge the per-shard top-k lists with bounded fan-in until one remains per query."""
    hit = struct((-col("score")).alias("loss"), "vec_id")
    candidates = hits.select("query_id", "shard", array(hit).alias("top"))
    top_k = F.slice(sort_array(flatten(collect_list("top"))), 1, k).alias("top")
    while shards > _MERGE_FAN_IN:
        parent = expr(f"shard div {_MERGE_FAN_IN}").alias("shard")
        candidates = candidates.groupBy("query_id", parent).agg(top_k)
        shards = -(-shards // _MERGE_FAN_IN)
    ranked = (
        candidates.groupBy("query_id").agg(top_k).select("query_id", posexplode("top"))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.loss AS score"
    )
