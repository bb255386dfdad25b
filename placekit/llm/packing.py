"""Pack tokenized documents into training sequences with very little padding.

Uses the Sum of Squares heuristic (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). With N(g) open sequences that have room for exactly g more tokens, each
piece is placed to minimize the sum of N(g)^2. This keeps gaps of every size available,
so later pieces are likely to find an exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from placekit.llm.arrays import sizes_to_offsets, concat_ranges, row_numbers
from placekit.llm.frames import stage, text_or_empty, row_struct
from placekit.llm.tokenizer import TOKEN_ID, Tokenizer
from placekit.llm.workers import map_texts, ship_library

# Upper bound on the average tokens per shard, so a shard's token IDs fit in task memory.
_SHARD_TOKENS = 8 << 20
# Maximum number of hot keys (the most duplicated pieces) to salt across all shards.
_SPREAD_PIECES = 10_000


def split_into_pieces(
    documents_df: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (unsigned 32-bit, little-endian). A null or empty text yields one piece containing
    ``end_id``. Every row is processed, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input produces empty output.
    """
    return map_texts(
        documents_df.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        partial(_cut, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Pieces must have a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``. All
    input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, so each shard
    has the same length distribution, and are packed longest first with ties broken by ID.
    Duplicate pieces are each packed separately.
    """
    pieces_df = stage(
        pieces_df.drop("sequence_id", "offset").select(
            row_struct(), xxhash64("doc_id", "piece", "length").alias("draw")
        )
    )
    is_valid = col("row.length").between(1, capacity)
    num_pieces, num_valid, num_tokens = pieces_df.agg(
        F.count("*"), count_if(is_valid), F.sum("row.length")
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(
        1,
        math.ceil(num_pieces / shard_pieces),
        math.ceil((num_tokens or 0) / _SHARD_TOKENS),
    )
    if num_shards > 1:
        pieces_df = _salt_repeated_pieces(pieces_df, shard_pieces // 16)
    output_schema = pieces_df.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema
    ship_library(pieces_df.sparkSession)
    return (
        pieces_df.select("row", pmod("draw", lit(num_shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity), output_schema.toNullable()
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``ids`` and ``pieces``."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length a bin and an offset in input order, breaking ties by best fit."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    # Change in the sum of squares when N(g) falls or rises by one. New and full bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count

    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = new_gap + length
        if gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            update_costs(new_gap)
        bins[i], offsets[i] = bin_id, capacity - gap
    return bins, offsets


def _cut(
    batch: pa.RecordBatch, tokenizer: Tokenizer, capacity: int, end_id: int
) -> dict:
    ids, offsets = tokenizer.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = row_numbers(sizes_to_offsets(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    byte_offsets = (sizes_to_offsets(piece_lengths) * TOKEN_ID.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * capacity,
        "length": piece_lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
    }


def _salt_repeated_pieces(pieces_df: DataFrame, max_duplicates: int) -> DataFrame:
    """Salt heavily duplicated pieces by their stable position in the staged files to avoid skew."""
    hot_keys_df = (
        pieces_df.groupBy("draw").count().where(col("count") > max(1, max_duplicates))
    )
    hot_keys_df = broadcast(
        hot_keys_df.orderBy(desc("count"), "draw").limit(_SPREAD_PIECES)
    )
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    joined_df = pieces_df.withColumn("place", position_hash).join(
        hot_keys_df, "draw", "left"
    )
    return joined_df.selectExpr("row", "nvl2(count, place, draw) AS draw")


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    shard = shard.sort_by(
        [(f".row.{name}", direction) for name, direction in sort_keys]
    )
    rows = shard["row"].combine_chunks()
    bins, offsets = place_by_sum_of_squares(rows.field("length").to_numpy(), capacity)
    sequence_ids = (shard["shard"][0].as_py() << 32) + bins
    return pa.table({"row": rows, "sequence_id": sequence_ids, "offset": offsets})
