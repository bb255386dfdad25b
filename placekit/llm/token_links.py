"""Co-occurrence counts for aligned tokens of two tokenizers, and document scores based on them.

A *link* is an A token and a B token whose byte ranges overlap. Its *pair* is the two token ids
packed into one integer. The pair counts determine which A id best matches each B id.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, zeroifnull

from placekit.llm.arrays import find_sorted, sizes_to_offsets
from placekit.llm.fragments import CUT
from placekit.llm.frames import stage
from placekit.llm.texts import text_bytes
from placekit.llm.token_alignment import Alignment, TokenizerPair, Runs, id_field
from placekit.llm.workers import map_batches, map_to_rows

_SCORES = ("n_best", "count_sum")
_FIGURES = ("n_a", "n_b", "n_groups", "n_links", *_SCORES)


class _CommonPairs(NamedTuple):
    """Sorted pairs and their metrics. Each metric array ends in a 0 sentinel for lookup misses."""

    pairs: np.ndarray
    is_best: np.ndarray
    counts: np.ndarray


def count_links(alignment: Alignment) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id`` across all rows, including duplicates.

    ``is_best`` marks the most frequent pair for each B id, including all ties.
    """
    count_pairs = partial(_count, pairing=alignment.pairing)
    partial_counts = map_batches(alignment.runs(), count_pairs, "pair long, count long")
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "int(pair >> 32) AS a_id", "int(pair % (1L << 32)) AS b_id", "count"
    )
    # Window partitions are bounded: each B id has at most one row per id in A's vocabulary.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return stage(counts.withColumn("is_best", col("count") == max_count))


def score_documents(
    alignment: Alignment, counts: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Return one row per document with its token, group and link counts and its scores.

    ``counts`` is the output of :func:`count_links`. ``n_best`` is the number of links marked
    ``is_best``, and ``count_sum`` sums the counts of all links. ``groups_sha256`` is the digest of
    the groups serialized as 'a1,a2|b1;a3|b2,b3'. A document without tokens gets zeros and an empty
    string instead.

    ``max_broadcast_pairs`` only affects performance: that many of the most frequent pairs are
    broadcast, and the rest are joined. The join has no hot keys, since no remaining pair is more
    frequent than any broadcast pair.
    """
    counts = counts.selectExpr(
        "(bigint(a_id) << 32) + b_id AS pair", "is_best", "count"
    )
    common = (
        counts.orderBy(desc("count"), "pair")
        .limit(max_broadcast_pairs)
        .toArrow()
        .sort_by("pair")
    )
    pairs, *metrics = (column.to_numpy() for column in common.columns)
    common = _CommonPairs(pairs, *(np.append(values, 0) for values in metrics))
    common = counts.sparkSession.sparkContext.broadcast(common)

    score = partial(_score_batches, pairing=alignment.pairing, common=common)
    fields = [
        id_field(alignment.short),
        *(f"{name} long" for name in ("document", *_FIGURES)),
    ]
    schema = ", ".join([*fields, "groups_sha256 string", "rare array<long>"])
    # Partial SHA-256 digests cannot be merged, so hash each document's runs in order in one task.
    long_df = alignment.long.repartition("document").sortWithinPartitions(
        "document", "end"
    )
    short_df, long_df = (
        map_to_rows(runs, score, schema) for runs in (alignment.short, long_df)
    )
    scored = stage(short_df.union(long_df))

    rare_scores = scored.select("document", explode("rare").alias("pair")).join(
        counts, "pair"
    )
    rare_scores = rare_scores.groupBy("document").agg(
        count_if("is_best").alias("more_n_best"), F.sum("count").alias("more_count_sum")
    )
    totals = {name: col(name) + zeroifnull(f"more_{name}") for name in _SCORES}
    scored = scored.join(rare_scores, "document", "left").withColumns(totals)
    return scored.select("doc_id", *_FIGURES, "groups_sha256")


def _distinct_linked_pairs(runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs and each step's index into them."""
    a_ids, b_ids = (
        side.ids.repeat(np.diff(side.last_steps, prepend=-1))
        for side in (runs.a, runs.b)
    )
    pairs = pa.array(a_ids.astype(np.int64) << 32 | b_ids).dictionary_encode()
    return pairs.dictionary.to_numpy(), pairs.indices.to_numpy().astype(np.intp)


def _count(
    batches: Iterable[pa.RecordBatch], pairing: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    for runs in pairing.read(batches):
        pairs, pair_indices = _distinct_linked_pairs(runs)
        yield pa.record_batch({"pair": pairs, "count": np.bincount(pair_indices)})


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    pairing: TokenizerPair,
    common: Broadcast[_CommonPairs],
) -> Iterator[dict]:
    """Aggregate run metrics by document. Each document's runs must be contiguous and in order."""
    vocab_size = max(len(tokenizer.sizes()) for tokenizer in pairing)
    scored_runs = (
        run
        for runs in pairing.read(batches)
        for run in zip(
            runs.rows.select(["doc_id", "document"]).to_pylist(),
            *_score_runs(runs, common.value),
            _format_groups(runs, vocab_size),
        )
    )
    for keys, runs in groupby(scored_runs, lambda run: run[0]):
        totals = Counter()
        rare_pairs = []
        hasher = hashlib.sha256()
        for i, (_, metrics, pairs, serialized) in enumerate(runs):
            totals.update(dict(zip(_FIGURES, metrics)))
            rare_pairs += pairs.tolist()
            hasher.update(b";" * (i > 0))
            hasher.update(serialized)
        serialized = hasher.hexdigest() if totals["n_groups"] else ""
        yield keys | totals | {"groups_sha256": serialized, "rare": rare_pairs}


def _score_runs(
    runs: Runs, common: _CommonPairs
) -> tuple[list[list[int]], list[np.ndarray]]:
    """Return each run's metrics, scoring common pairs only, and the pairs of its other links."""
    pairs, pair_indices = _distinct_linked_pairs(runs)
    matches = find_sorted(common.pairs, pairs)
    per_step = (
        runs.steps == CUT,
        common.is_best[matches][pair_indices],
        common.counts[matches][pair_indices],
    )
    cumulative = [sizes_to_offsets(values)[runs.offsets] for values in per_step]
    metrics = np.diff(
        [runs.a.offsets, runs.b.offsets, cumulative[0], runs.offsets, *cumulative[1:]]
    )
    rare_steps = np.flatnonzero((matches < 0)[pair_indices])
    return metrics.T.tolist(), np.split(
        pairs[pair_indices[rare_steps]], rare_steps.searchsorted(runs.offsets[1:-1])
    )


def _format_groups(runs: Runs, ids: int) -> Iterator[np.ndarray]:
    """Serialize each run's groups as text bytes. ``ids`` is the size of the larger vocabulary."""
    a_ends_group, b_ends_group = (
        runs.steps[side.last_steps] == CUT for side in (runs.a, runs.b)
    )
    group_sizes = [
        np.diff(np.flatnonzero(mask), prepend=-1)
        for mask in (a_ends_group, b_ends_group)
    ]
    is_a = np.tile([True, False], len(group_sizes[0])).repeat(
        np.stack(group_sizes, axis=1).ravel()
    )
    label_indices = np.empty(len(is_a), np.int32)
    label_indices[np.flatnonzero(is_a)] = runs.a.ids + a_ends_group * np.int32(ids)
    label_indices[np.flatnonzero(~is_a)] = runs.b.ids + b_ends_group * np.int32(2 * ids)
    text, label_offsets = text_bytes(_labels(ids).take(label_indices))
    bounds = label_offsets[runs.a.offsets + runs.b.offsets].tolist()
    return (text[start:end][:-1] for start, end in pairwise(bounds))


@cache
def _labels(ids: int) -> pa.Array:
    """Format every id with each delimiter: ',' within a side, '|' ending A and ';' ending B."""
    return pa.array(
        [f"{token_id}{sep}" for sep in ",|;" for token_id in range(ids)],
        pa.large_binary(),
    )
