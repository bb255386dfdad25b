"""Train a word n-gram model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

The model is stored as n-gram counts. They are shuffled once into shards keyed by the last two words,
and one exchange between shards gives each its context totals (see :mod:`placekit.llm.ngram_shards`).
Common words are encoded by frequency rank, which takes a byte or two, and all others by a 64-bit
hash, so the number of words and n-grams is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    least,
    lit,
    xxhash64,
)

from placekit.llm import ngram_shards
from placekit.llm.arrays import (
    HashIndex,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    row_numbers,
)
from placekit.llm.frames import scratch, stage, text_or_empty
from placekit.llm.ngram_shards import (
    END,
    FIRST_WORD,
    ROWS,
    START,
    SUMS,
    UNKNOWN,
    Smoothing,
)
from placekit.llm.texts import hashed_words
from placekit.llm.workers import map_batches, map_texts

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary broadcast to every task: hashes of the ``common`` words in rank order.

    If ``pools_rare`` is set, each text carries a ``known`` list of its other in-vocabulary words.
    Otherwise an out-of-vocabulary word can keep its hash, since no weight will match it.
    """

    common: np.ndarray
    order: int
    pools_rare: bool

    @cached_property
    def ranks(self) -> HashIndex:
        """Hash-to-rank index of the common words, built once per worker to avoid broadcasting it."""
        return HashIndex(self.common)

    def is_common(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that are ranks or special tokens rather than hashes."""
        return codes.view(np.uint64) < FIRST_WORD + len(self.common)

    def encode(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes of all words and the per-text offsets."""
        hashes, offsets = hashed_words(texts["text"])
        ranks = self.ranks.find(hashes)
        if self.pools_rare:
            hashes[~np.isin(hashes, from_lists(texts["known"])[0])] = UNKNOWN
        return np.where(ranks < 0, hashes, FIRST_WORD + ranks), offsets

    def grams(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each start token, word and end token, and per-text offsets."""
        codes, offsets = self.encode(texts)
        sizes = np.diff(offsets)
        starts = sizes_to_offsets(sizes + self.order + 1)
        padded = np.full(starts[-1], START)
        padded[concat_ranges(starts[:-1] + self.order, sizes)] = codes
        padded[starts[1:] - 1] = END
        indices = concat_ranges(starts[:-1], sizes + 2) + np.arange(self.order)[:, None]
        return padded[indices], sizes_to_offsets(sizes + 2)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: sharded ``rows``, smoothing parameters and common-word weights by code.

    ``other_words`` holds the vocabulary beyond the common words, if texts must be annotated with it.
    """

    vocabulary: Broadcast[Vocabulary]
    other_words: DataFrame | None
    word_weights: Broadcast[np.ndarray]
    smoothing: Smoothing
    rows: DataFrame
    shards: int


def train(
    documents: DataFrame,
    order: int = 3,
    common_words: int = 1_000_000,
    min_count: int = 1,
    shard_grams: int = 600_000,
) -> NgramModel:
    """Count all n-grams of every ``text``, and estimate the model from them.

    Texts are split on whitespace without normalization. The vocabulary holds all words that occur
    at least ``min_count`` times; the rest share the probability of a single unknown token. N-grams
    below that count are still counted, but all their mass goes to the lower order. Null text is
    treated as empty, duplicate rows are counted each time, and empty input gives a uniform model.

    The other arguments only affect performance. The ``common_words`` most frequent words are
    broadcast. The rest are stored with the higher-order n-grams, in shards that each count about
    ``shard_grams`` n-grams.
    """
    if order < 2:
        raise ValueError("need an order of 2 or more")
    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))
    common_hashes, other_words, num_known, num_unknown, num_tokens = _select_vocabulary(
        texts, common_words, min_count
    )
    local_vocabulary = Vocabulary(common_hashes, order, pools_rare=num_unknown > 0)
    vocabulary = spark.sparkContext.broadcast(local_vocabulary)
    shards = 1 + num_tokens // shard_grams

    counts = _count(
        with_known_words(texts, vocabulary, other_words), vocabulary, shards
    )
    smoothing = Smoothing(
        _estimate_discounts(counts, order), min_count, pooled=num_unknown
    )
    counts = counts.drop("grams_by_count")
    build_requests = partial(
        ngram_shards.ask, order=order, shards=shards, smoothing=smoothing
    )
    requests = map_batches(counts, build_requests, ROWS).groupBy("shard")
    sums = stage(requests.applyInArrow(ngram_shards.answer, ROWS))

    word_sums = sums.where((col("kind") == SUMS) & (col("length") <= 2))
    smoothing = _with_lowest_order(smoothing, word_sums, num_known)
    word_weights = spark.sparkContext.broadcast(
        _common_weights(word_sums, vocabulary, smoothing)
    )
    return NgramModel(
        vocabulary, other_words, word_weights, smoothing, counts.union(sums), shards
    )


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def with_known_words(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], other_words: DataFrame | None
) -> DataFrame:
    """Add a ``known`` column with the hashes of the ``other_words`` found in each row's ``text``."""
    empty_array = array().cast("array<long>")
    if other_words is None:
        return texts.withColumn("known", empty_array)

    def extract_uncommon_words(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hashed_words(batch["text"])
        is_uncommon = vocabulary.value.ranks.find(hashes) < 0
        digests = batch["digest"].to_numpy()[row_numbers(offsets)]
        return {"digest": digests[is_uncommon], "word": hashes[is_uncommon]}

    texts = texts.withColumn("digest", xxhash64("text"))
    occurrences = map_texts(texts, extract_uncommon_words, "digest long, word long")
    known_words = occurrences.join(other_words, "word", "left_semi")
    known_words = stage(
        known_words.groupBy("digest").agg(collect_set("word").alias("known"))
    )
    annotated_texts = texts.join(known_words, "digest", "left").drop("digest")
    return stage(annotated_texts.withColumn("known", coalesce("known", empty_array)))


def _select_vocabulary(
    texts: DataFrame, common_words: int, min_count: int
) -> tuple[np.ndarray, DataFrame | None, int, int, int]:
    """Return common words by rank, other known words, and known-word, unknown-word and token counts."""
    with scratch(texts.sparkSession) as stage_temp:
        counts = map_texts(texts, _count_words, "word long, seen long")
        counts = stage_temp(counts.groupBy("word").agg(F.sum("seen").alias("seen")))
        agg_exprs = (
            "count(*)",
            f"count_if(seen >= {min_count})",
            "coalesce(sum(seen), 0)",
        )
        num_distinct, num_known, num_tokens = counts.selectExpr(*agg_exprs).first()
        known_words = counts.where(col("seen") >= min_count)
        top_words = stage_temp(
            known_words.orderBy(desc("seen"), "word").limit(common_words)
        )
        ranked = top_words.toArrow().sort_by(
            [("seen", "descending"), ("word", "ascending")]
        )
        common_hashes = ranked["word"].to_numpy()
        other_words = known_words.select("word").join(top_words, "word", "left_anti")
        other_words = (
            stage(other_words) if common_words < num_known < num_distinct else None
        )
    return common_hashes, other_words, num_known, num_distinct - num_known, num_tokens


def _count_words(batch: pa.RecordBatch) -> dict:
    words, counts = np.unique(hashed_words(batch["text"])[0], return_counts=True)
    return {"word": words, "seen": counts}


def _count(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], shards: int
) -> DataFrame:
    """Count the highest-order n-grams, returning one row per shard."""
    order = vocabulary.value.order

    def count_batch(batch: pa.RecordBatch) -> dict:
        ngrams, _ = vocabulary.value.grams(batch)
        return ngram_shards.count_ngrams_by_shard(
            ngrams.compress(ngrams[-1] != START, axis=1), shards
        )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield ngram_shards.merge_counts(batches, key[0].as_py(), order)

    partial_counts = map_texts(texts, count_batch, ROWS).groupBy("shard")
    return stage(
        partial_counts.applyInArrow(
            merge_shard, f"{ROWS}, grams_by_count array<array<long>>"
        )
    )


def _estimate_discounts(counts: DataFrame, order: int) -> dict[int, tuple[float, ...]]:
    """Estimate the discounts for each n-gram length from 2 to ``order``."""
    lengths = range(2, order + 1)
    low_counts = range(1, 5)
    keys = [(length, count) for length in lengths for count in low_counts]
    agg_exprs = (
        f"coalesce(sum(grams_by_count[{n - 2}][{count - 1}]), 0)" for n, count in keys
    )
    count_of_counts = dict(zip(keys, counts.selectExpr(*agg_exprs).first()))
    return {
        n: discounts({count: count_of_counts[n, count] for count in low_counts})
        for n in lengths
    }


def _with_lowest_order(
    smoothing: Smoothing, sums: DataFrame, num_known: int
) -> Smoothing:
    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, num_words = np.unique(
                ngram_shards.key_sums(batch, 1)[1], return_counts=True
            )
            yield pa.record_batch({"count": count, "words": num_words})

    count_bins = map_batches(
        sums, compute_histograms, "count long, words long"
    ).groupBy(least("count", lit(5)))
    rows = sorted(count_bins.agg(F.sum("words"), expr("sum(count * words)")).collect())
    unigram_discounts = discounts({row[0]: row[1] for row in rows})
    total = sum(row[2] for row in rows)
    discounted_mass = sum(
        num_words * unigram_discounts[min(count, 3) - 1] for count, num_words, _ in rows
    )
    # Spread the discounted mass uniformly over the known words, the unknown token and the end token.
    uniform_prob = (discounted_mass / total if total else 1) / (num_known + 2)
    return replace(
        smoothing,
        taken={**smoothing.taken, 1: unigram_discounts},
        word_total=total,
        even=uniform_prob,
    )


def _common_weights(
    sums: DataFrame, vocabulary: Broadcast[Vocabulary], smoothing: Smoothing
) -> np.ndarray:
    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code, weight in ngram_shards.key_weights(batch, 2, smoothing):
                is_common = vocabulary.value.is_common(code)
                yield pa.record_batch(
                    {"code": code[is_common], "weight": weight[is_common]}
                )

    weights = map_batches(sums, compute_weights, "code long, weight double").toArrow()
    size = FIRST_WORD + len(vocabulary.value.common)
    return np.bincount(
        weights["code"].to_numpy(), weights["weight"].to_numpy(), size
    ).astype(float)
