"""Task-level operations on a single shard of a Kneser-Ney model.

An n-gram is a column of word IDs, sharded by its last two words. A shard therefore needs only the
highest-order counts, from which it derives the counts of all shorter suffixes. It cannot compute a
context's *sums* locally, because that context's n-grams are spread across shards. Instead, it sends
its partial sums to the context's shard as a request (``QUESTIONS``) and receives the global sums as
a response (``ANSWERS``). No matter how many words follow a context, a task sees at most one entry
for it per shard. Unigrams are aggregated in the same way.

The log probability of a text is the sum of the *weights* of its n-grams of all orders. A weight is
the log ratio of an n-gram's probability to its backoff probability, plus the log of its backoff
weight as the context of the next word. Lookups are therefore independent of each other. Weights are
computed on demand because counts take less space to store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placekit.llm.arrays import (
    sum_by_key,
    argsort_by_shard,
    row_numbers,
    run_offsets,
    mix64,
)
from placekit.llm.varints import (
    decode_sorted_table,
    decode_varints,
    encode_sorted_table,
    encode_varints,
)

# Reserved word IDs. IDs of in-vocabulary words start at FIRST_WORD.
NO_WORD, START, END, UNKNOWN, FIRST_WORD = range(5)
# Each model row holds one kind of entry for one n-gram length. MERGED counts and SUMS make up most
# of the stored data, and each such row is encoded as a sorted table.
COUNTS, QUESTIONS, ANSWERS, SUMS, MERGED = range(5)
ROWS = "shard long, kind long, length long, origin long, entries binary"
# Fixed-point scale for discounts, so their sums do not depend on the order of addition.
UNIT = 1 << 20

_MAX_BUFFERED_ENTRIES = 600_000


class Level(NamedTuple):
    """A shard's n-grams of one length, with their raw (``seen``) and adjusted (``count``) counts.

    ``ending`` is the index of each n-gram's suffix (all but its first word) in the level below.
    """

    words: np.ndarray
    seen: np.ndarray
    count: np.ndarray
    ending: np.ndarray | None

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct contexts and each n-gram's context index. A unigram is its own key."""
        return _distinct_ngrams(self.words[: _key_length(len(self.words))])


@dataclass(frozen=True)
class Smoothing:
    """Kneser-Ney discounts and unigram statistics.

    ``taken`` maps each n-gram length to its discounts for counts of 1, 2 and 3+. ``word_total`` is
    the sum of the unigram counts, ``even`` is the uniform probability added to each word, and
    ``pooled`` is the number of rare words mapped to the unknown word.
    """

    taken: Mapping[int, tuple[float, ...]]
    min_count: int
    word_total: int = 0
    even: float = 1.0
    pooled: int = 0

    def reserves(self, level: Level) -> np.ndarray:
        """Return each n-gram's fixed-point backoff mass. Rare n-grams are fully discounted."""
        discounts = np.rint(np.multiply(self.taken[len(level.words)], UNIT)).astype(
            np.int64
        )
        is_rare = level.seen < self.min_count
        return np.where(
            is_rare, level.count * UNIT, discounts[np.minimum(level.count, 3) - 1]
        )

    def word_chances(self, count: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, interpolated with a uniform distribution."""
        discounts = np.take(self.taken[1], np.minimum(count, 3) - 1)
        return (count - discounts) / self.word_total + self.even


def suffix_hashes(words: np.ndarray) -> list[np.ndarray]:
    """Return the n-grams' suffix hashes, shortest first. A one-word suffix is just its word ID."""
    return list(
        accumulate(words[::-1], lambda acc, word: mix64(acc).view(np.int64) + word)
    )


def assign_shards(words: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each n-gram or unigram."""
    return (
        (mix64(suffix_hashes(words[-2:])[-1]) >> 32).astype(np.int64) * shards
    ) >> 32


def count_ngrams_by_shard(words: np.ndarray, shards: int) -> dict:
    """Count n-grams and serialize the counts into one row per shard."""
    entries = _merge_entries([np.vstack([words, np.ones_like(words[0])])])
    return _serialize_by_shard(
        entries, assign_shards(entries[:-1], shards), COUNTS, len(words), origin=0
    )


def merge_counts(
    batches: Iterable[pa.RecordBatch], shard: int, order: int
) -> pa.RecordBatch:
    """Merge a shard's counts into one row, aggregating hot n-grams incrementally.

    ``grams_by_count`` holds the number of n-grams with counts 1 to 4 for each length from 2 up.
    """
    buffered: list[np.ndarray] = []
    for batch in batches:
        buffered.append(decode_varints(batch["entries"], order + 1)[0])
        if sum(part.shape[1] for part in buffered[1:]) > _MAX_BUFFERED_ENTRIES:
            buffered = [_merge_entries(buffered)]
    entries = _merge_entries(buffered)
    counts = (np.minimum(level.count, 5) for level in _build_levels(entries)[1:])
    histograms = [np.bincount(count, minlength=6)[1:5].tolist() for count in counts]
    row = _stored(entries, order, shard, MERGED, order)
    return pa.record_batch({**row, "grams_by_count": [histograms]})


def ask(
    counts: Iterable[pa.RecordBatch], order: int, shards: int, smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    """Yield requests with each shard's partial totals and backoff mass per context or unigram."""
    for row in (batch.slice(i, 1) for batch in counts for i in range(len(batch))):
        origin = row["shard"][0].as_py()
        for length, level in enumerate(_build_levels(_read_counts(row, order)), 1):
            keys, key_idx = level.keys()
            backoff_mass = (
                smoothing.reserves(level) if length > 1 else np.zeros_like(level.count)
            )
            entries = np.vstack(
                [
                    keys,
                    _sum_by_group(key_idx, level.count),
                    _sum_by_group(key_idx, backoff_mass),
                ]
            )
            requests = _serialize_by_shard(
                entries, assign_shards(keys, shards), QUESTIONS, length, origin
            )
            yield pa.record_batch(requests)


def answer(questions: pa.Table) -> pa.Table:
    """Return the global sums for a shard's keys, plus responses with the sums in request order."""
    shard, results = questions["shard"][0].as_py(), []
    for length in pc.unique(questions["length"]).to_pylist():
        rows = _filter_rows(questions, QUESTIONS, length)
        entries, offsets = decode_varints(rows["entries"], _key_length(length) + 2)
        keys, key_idx = _distinct_ngrams(entries[:-2])
        sums = np.stack(
            [_sum_by_group(key_idx, partial_sums) for partial_sums in entries[-2:]]
        )
        origin_shards = rows["origin"].to_numpy()[row_numbers(offsets)]
        results += [
            _serialize_by_shard(
                sums.take(key_idx, axis=1), origin_shards, ANSWERS, length, shard
            ),
            _stored(np.vstack([keys, sums]), len(keys), shard, SUMS, length),
        ]
    return pa.concat_tables(map(pa.table, results))


def key_sums(rows: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the hash, total and backoff mass of each aggregation key for an n-gram length."""
    entries = _deserialize_entries(
        _filter_rows(rows, SUMS, length), _key_length(length), figures=2
    )
    return suffix_hashes(entries[:-2])[-1], *entries[-2:]


def key_weights(
    rows: pa.Table | pa.RecordBatch, order: int, smoothing: Smoothing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, log weights): unigram weights first, then the contexts' backoff weights."""
    word_ids, count, _ = key_sums(rows, 1)
    words_per_id = np.where(word_ids == UNKNOWN, max(1, smoothing.pooled), 1)
    yield word_ids, np.log(
        smoothing.word_chances(count) / smoothing.even / words_per_id
    )
    for length in range(2, order + 1):
        context_hashes, total, backoff_mass = key_sums(rows, length)
        yield context_hashes, np.log(backoff_mass / UNIT / total)


def weights(
    shard: pa.Table, order: int, shards: int, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all n-grams and contexts in a shard, and their weights."""
    parts = list(key_weights(shard, order, smoothing))
    unigrams, *higher_levels = _build_levels(_read_counts(shard, order))
    probs = smoothing.word_chances(_lookup_key_sums(shard, unigrams, shards)[0])
    for level in higher_levels:
        total, backoff_mass = _lookup_key_sums(shard, level, shards)
        discounted_probs = (level.count - smoothing.reserves(level) / UNIT) / total
        backoff_probs = backoff_mass / UNIT / total * probs[level.ending]
        parts.append(
            (suffix_hashes(level.words)[-1], np.log1p(discounted_probs / backoff_probs))
        )
        probs = discounted_probs + backoff_probs
    return sum_by_key(*map(np.concatenate, zip(*parts)))


def _build_levels(entries: np.ndarray) -> list[Level]:
    """Build one level per n-gram length from the highest-order counts, unigrams first.

    Lower orders use continuation counts: the number of distinct words preceding an n-gram. N-grams
    at the start of a text have no preceding word, so they keep their raw counts.
    """
    words = entries[:-1]
    raw_counts = entries[-1]
    adjusted_counts = entries[-1]
    levels = []
    while len(words) > 1:
        suffixes, suffix_idx = _distinct_ngrams(words[1:])
        levels.append(Level(words, raw_counts, adjusted_counts, suffix_idx))
        words = suffixes
        raw_counts = _sum_by_group(suffix_idx, raw_counts)
        adjusted_counts = np.where(
            words[0] == START, raw_counts, np.bincount(suffix_idx)
        )
    return [Level(words, raw_counts, adjusted_counts, None), *reversed(levels)]


def _lookup_key_sums(shard: pa.Table, level: Level, shards: int) -> np.ndarray:
    """Look up the total and backoff mass of each n-gram's key. Responses are in request order."""
    keys, key_idx = level.keys()
    rows = _filter_rows(shard, ANSWERS, len(level.words)).sort_by("origin")
    sums = np.empty((2, keys.shape[1]), np.int64)
    sums[:, argsort_by_shard(assign_shards(keys, shards))] = decode_varints(
        rows["entries"], 2
    )[0]
    return sums.take(key_idx, axis=1)


def _key_length(length: int) -> int:
    return max(1, length - 1)


def _distinct_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by hash, and each input n-gram's index into them."""
    hashes = suffix_hashes(words)[-1]
    sort_idx = np.argsort(hashes)
    inverse_idx = np.empty(len(hashes), np.intp)
    offsets = run_offsets(hashes[sort_idx])
    inverse_idx[sort_idx] = row_numbers(offsets)
    return words.take(sort_idx[offsets[:-1]], axis=1), inverse_idx


def _sum_by_group(group_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(group_idx.max(initial=-1) + 1, np.int64)
    np.add.at(sums, group_idx, values)
    return sums


def _merge_entries(partial_counts: list[np.ndarray]) -> np.ndarray:
    entries = np.hstack(partial_counts)
    words, inverse_idx = _distinct_ngrams(entries[:-1])
    return np.vstack([words, _sum_by_group(inverse_idx, entries[-1])])


def _serialize_by_shard(
    entries: np.ndarray, shard: np.ndarray, kind: int, length: int, origin: int
) -> dict:
    sort_idx = argsort_by_shard(shard)
    offsets = run_offsets(shard[sort_idx])
    metadata = {"kind": kind, "length": length, "origin": origin}
    return {
        "shard": shard[sort_idx[offsets[:-1]]],
        **{name: np.full(len(offsets) - 1, value) for name, value in metadata.items()},
        "entries": encode_varints(entries.take(sort_idx, axis=1), offsets),
    }


def _stored(
    entries: np.ndarray, key_length: int, shard: int, kind: int, length: int
) -> dict:
    metadata = {"shard": shard, "kind": kind, "length": length, "origin": shard}
    row = {**metadata, "entries": encode_sorted_table(entries, key_length)}
    return {name: [value] for name, value in row.items()}


def _deserialize_entries(
    rows: pa.Table | pa.RecordBatch, key_length: int, figures: int
) -> np.ndarray:
    num_fields = key_length + figures
    tables = (
        decode_sorted_table(table.as_py(), num_fields, key_length)
        for table in rows["entries"]
    )
    return np.hstack([np.empty((num_fields, 0), np.int64), *tables])


def _read_counts(rows: pa.Table | pa.RecordBatch, order: int) -> np.ndarray:
    """Decode the n-gram counts from both partial (COUNTS) and merged (MERGED) rows."""
    partial_counts, _ = decode_varints(
        _filter_rows(rows, COUNTS, order)["entries"], order + 1
    )
    return np.hstack(
        [
            partial_counts,
            _deserialize_entries(_filter_rows(rows, MERGED, order), order, figures=1),
        ]
    )


def _filter_rows(
    rows: pa.Table | pa.RecordBatch, kind: int, length: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(
        pc.and_(pc.equal(rows["kind"], kind), pc.equal(rows["length"], length))
    )
