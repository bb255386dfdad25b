"""Pack documents into context windows with best-fit decreasing to avoid needless truncation.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are processed longest
first, and each is assigned to the open window with the smallest remaining capacity that fits it.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. The whole
corpus can therefore be planned from its length histogram, as ranges of pieces and windows whose
count depends only on the capacity. Each piece's window is then derived from its rank among pieces
of that length. The result matches a single sequential pass, with no extra padding from sharding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    when,
)

from placekit.llm.arrays import to_binaries
from placekit.llm.frames import stage, text_or_empty, row_struct
from placekit.llm.tokenizer import TOKEN_ID, Tokenizer
from placekit.llm.workers import make_text_udf
from placekit.operators.ordering import with_window_measures, rows_before


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive windows.

    Covers ``pieces`` ranks starting at ``first_rank``, with up to ``each`` pieces per window.
    """

    length: int
    first_rank: int
    pieces: int
    first_window: int
    each: int
    first_offset: int


class OpenWindows:
    """Runs of consecutive windows, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, free: int, start: int, n_windows: int) -> None:
        """Add a run of windows with ``free`` tokens left each. Skip full windows and empty runs."""
        if free and n_windows:
            heappush(self._runs[free], (start, n_windows))
            self._update(free)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the oldest run with the smallest remaining capacity that fits ``length``.

        Returns (remaining capacity, first window, window count), or None if no run fits.
        """
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free = node - self._leaves
        run = heappop(self._runs[free])
        self._update(free)
        return free, *run

    def _update(self, free: int) -> None:
        node = self._leaves + free
        self._most_room[node] = free if self._runs[free] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def split_into_windows(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise ``text``, append ``end_id``, and split into full windows plus any remainder.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length``, ``doc_tokens`` (the document's
    token count) and ``ids`` (little-endian uint32). Null or empty text yields one piece containing
    ``end_id``, and no tokens are dropped from long texts. Duplicate rows and rows with a null id
    are processed normally. Other columns are ignored. Empty input yields an empty result.
    """
    encode = partial(_encode, tokenizer=tokenizer, end_id=end_id)
    ids = make_text_udf(documents.sparkSession, encode, "binary")(text_or_empty())
    itemsize = TOKEN_ID.itemsize
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", expr(f"length(ids) div {itemsize}"))
        .selectExpr(
            "*",
            f"posexplode(sequence(0, doc_tokens - 1, {capacity})) AS (piece, start)",
        )
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"least(doc_tokens - start, {capacity}) AS length",
            "doc_tokens",
            f"substring(ids, int(start * {itemsize} + 1), {capacity * itemsize}) AS ids",
        )
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ValueError. Equal-length pieces are ordered by id (nulls first), and ties between windows go to
    the oldest. Duplicate pieces are placed separately, and empty input yields an empty result. All
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(row_struct())
    rows = stage(rows.withColumn("serial", monotonically_increasing_id()))
    keys = rows.select("row.length", "row.doc_id", "row.piece", "serial")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = np.array(list(plan_best_fit(histogram, capacity)), np.int64)
    plan = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), list(Placement._fields)
    )
    ranked = with_window_measures(
        keys, ["length"], ["doc_id", "piece", "serial"], rank=rows_before()
    )
    assignments = (
        ranked.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .where("rank BETWEEN first_rank AND first_rank + pieces - 1")
        .selectExpr(
            "serial",
            "first_window + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )
    return rows.join(assignments, "serial").select("row.*", "sequence_id", "offset")


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for a histogram of piece lengths.

    The best-fit window remains the best fit until it cannot hold another piece of that length, so
    it is filled in one step. Each length adds at most two runs of windows, and a window holds fewer
    than sqrt(2 * capacity) distinct lengths, so the plan size is bounded regardless of piece count.
    """
    open_windows, n_opened = OpenWindows(capacity), 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if run := open_windows.take_tightest(length):
                free, start, n_windows = run
            else:
                free = capacity
                start = n_opened
                n_windows = -((rank - count) // (capacity // length))
                n_opened += n_windows
            per_window = free // length
            n_placed = min(count - rank, n_windows * per_window)
            yield Placement(length, rank, n_placed, start, per_window, capacity - free)
            rank += n_placed
            n_filled, remainder = divmod(n_placed, per_window)
            n_used = n_filled + (remainder > 0)
            open_windows.put(free - per_window * length, start, n_filled)
            open_windows.put(
                free - remainder * length, start + n_filled, n_used - n_filled
            )
            open_windows.put(free, start + n_used, n_windows - n_used)


def _encode(texts: pa.Array, tokenizer: Tokenizer, end_id: int) -> pa.Array:
    ids, offsets = tokenizer.encode(texts)
    return to_binaries(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
