"""Document quality filtering by perplexity under an n-gram model trained on trusted text.

The model grows with its training data, so it is joined rather than broadcast. It is sharded by the
last two words of each n-gram, which co-locates a token's higher-order n-grams. Unigrams are joined
the same way, except for the most frequent ones, whose weights are broadcast.
N-grams are shuffled to their shards as packed bytes, and partial sums are returned in arrays: one
sum per document and shard, which approaches one per token for a very large model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from placekit.llm import ngram_shards
from placekit.llm.arrays import (
    HashIndex,
    sum_by_key,
    bounded_slices,
    argsort_by_shard,
    from_lists,
    sizes_to_offsets,
    pack_by_shard,
    row_numbers,
    run_offsets,
    to_lists,
)
from placekit.llm.frames import salted_join, stage, text_or_empty
from placekit.llm.kneser_ney import NgramModel, Vocabulary, with_known_words
from placekit.llm.ngram_shards import END, NO_WORD, START, suffix_hashes, assign_shards
from placekit.llm.varints import (
    compressed,
    decompressed,
    decode_varints,
    encode_varints,
)
from placekit.llm.workers import map_texts
from placekit.operators.frames import union_all
from placekit.operators.lookup import with_group_aggregates

# Shard load is estimated from a 1-in-N sample of the documents.
_SAMPLED_ONE_IN = 50
_REQUESTS = "shard long, copy long, documents array<long>, sizes binary, grams binary"
_NGRAM_BATCH_SIZE = 1 << 16
_SUMS = {"document": "long", "weight": "double"}
_PARTIAL_SUMS = ", ".join(
    ["shard long", *(f"{name} array<{dtype}>" for name, dtype in _SUMS.items())]
)


def classify_quality(
    documents: DataFrame,
    model: NgramModel,
    keep_quantile: float = 0.9,
    trained_on: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`perplexities` with a per-language ``threshold`` and a ``keep`` flag.

    The threshold is the discrete ``keep_quantile`` quantile of the language's perplexities. All
    rows at or below it are kept, including ties. Null languages form their own group.

    Documents whose ``doc_id`` is in ``trained_on`` are excluded from the quantile, as the model has
    nearly memorised them. A language with no other documents has no threshold and keeps all rows.
    """
    scored = perplexities(documents, model)
    train_ids = (
        (scored.limit(0) if trained_on is None else trained_on)
        .select("doc_id")
        .distinct()
    )
    scored = stage(
        scored.join(train_ids.withColumn("seen", lit(True)), "doc_id", "left")
    )
    # The aggregation buffer holds a count per distinct value; rounding bounds the cardinality.
    unseen_expr = "nvl2(seen, NULL, perplexity)"
    quantile = expr(
        f"percentile_disc({keep_quantile}) WITHIN GROUP (ORDER BY {unseen_expr})"
    )
    result = with_group_aggregates(scored, ["lang"], quantile.alias("threshold")).drop(
        "seen"
    )
    return result.withColumn("keep", expr("coalesce(perplexity <= threshold, true)"))


def perplexities(
    documents: DataFrame,
    model: NgramModel,
    task_tokens: int = 2_000_000,
    max_waves: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``tokens`` and per-token ``perplexity`` for each input row.

    End-of-text counts as a token, so a null or empty text has one token. Texts are scored in full,
    duplicate rows get the same score, other columns are ignored, and empty input gives empty
    output. The log perplexity is rounded to four decimal places.

    The remaining arguments only tune execution. Shards are replicated until each task handles about
    ``task_tokens`` tokens, and are processed in up to ``max_waves`` sequential waves, so that only
    one wave's counts and lookups are shuffled at a time.
    """
    text = text_or_empty()
    keyed_df = documents.select(
        "doc_id", "lang", text.alias("text"), xxhash64("doc_id", text).alias("document")
    )
    sums = _sum_weights(
        keyed_df.select("document", "text"), model, task_tokens, max_waves
    )
    log_prob = col("weight") + col("tokens") * math.log(model.smoothing.even)
    keyed_df = keyed_df.drop("text").withColumn("partition", spark_partition_id())
    return salted_join(keyed_df, sums, "document", "rows", "partition").select(
        "doc_id",
        "lang",
        expr("tokens div rows").alias("tokens"),
        exp(F.round(-log_prob / col("tokens"), 4)).alias("perplexity"),
    )


def _sum_weights(
    texts: DataFrame, model: NgramModel, task_tokens: int, max_waves: int
) -> DataFrame:
    """Return the row count (``rows``) and total ``tokens`` and ``weight`` per ``document``."""
    vocabulary = model.vocabulary
    word_weights = model.word_weights
    order = vocabulary.value.order
    shards = model.shards
    weight_fn = partial(
        ngram_shards.weights, order=order, shards=shards, smoothing=model.smoothing
    )
    texts = with_known_words(texts, vocabulary, model.other_words)
    task_counts = _estimate_shard_lookups(texts, vocabulary, shards) / task_tokens
    num_waves = min(shards, max_waves)
    copies = np.maximum(1, np.rint(task_counts)).astype(np.int64)
    num_copies = from_json(lit(str(copies.tolist())), "array<long>")[
        col("shard").cast("int")
    ]
    replicated = model.rows.withColumn(
        "copy", explode(sequence(lit(0), num_copies - 1))
    )

    def score_common_words(batch: pa.RecordBatch) -> dict:
        (codes, offsets), weight_by_code = (
            vocabulary.value.encode(batch),
            word_weights.value,
        )
        weights = weight_by_code[
            np.where(vocabulary.value.is_common(codes), codes, NO_WORD)
        ]
        totals = (
            np.bincount(row_numbers(offsets), weights, len(batch))
            + weight_by_code[[START, END]].sum()
        )
        token_counts = np.diff(offsets) + 1
        return {"document": batch["document"], "tokens": token_counts, "weight": totals}

    def score_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        partials = (
            _lookup_weights(requests, order, *weight_fn(shard)) if len(requests) else ()
        )
        empty_columns = [np.empty(0, dtype) for dtype in _SUMS.values()]
        sums = dict(
            zip(_SUMS, sum_by_key(*map(np.concatenate, zip(empty_columns, *partials))))
        )
        return pa.table(pack_by_shard(sums["document"] % copies.sum(), **sums))

    def score_wave(wave: int) -> DataFrame:
        in_wave = np.arange(shards) % num_waves == wave
        request_fn = partial(
            _build_shard_requests, vocabulary=vocabulary, copies=copies * in_wave
        )
        requests = map_texts(texts, request_fn, _REQUESTS).groupBy("shard", "copy")
        wave_shards = replicated.where(col("shard") % num_waves == wave).groupBy(
            "shard", "copy"
        )
        sums = (
            requests.cogroup(wave_shards)
            .applyInArrow(score_shard, _PARTIAL_SUMS)
            .groupBy("shard")
        )
        return stage(
            sums.applyInArrow(
                _merge_partial_sums, ", ".join(map(" ".join, _SUMS.items()))
            )
        )

    ngram_sums = union_all([score_wave(wave) for wave in range(num_waves)])
    common_sums = map_texts(
        texts, score_common_words, "document long, tokens long, weight double"
    )
    grouped = common_sums.unionByName(ngram_sums, allowMissingColumns=True).groupBy(
        "document"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("tokens", "weight"))
    return stage(grouped.agg(count("tokens").alias("rows"), *sum_exprs))


def _estimate_shard_lookups(
    texts: DataFrame, vocabulary: Broadcast, shards: int
) -> np.ndarray:
    """Estimate the lookups per shard, so that shards with a hot n-gram can be replicated."""

    def count_fn(batch: pa.RecordBatch) -> dict:
        *_, shard_ids = _build_lookups(batch, vocabulary.value, shards)
        return dict(zip(("shard", "tokens"), np.unique(shard_ids, return_counts=True)))

    sample = map_texts(
        texts.sample(1 / _SAMPLED_ONE_IN, seed=0), count_fn, "shard long, tokens long"
    )
    lookup_counts = np.zeros(shards)
    for shard_id, sample_count in sample.groupBy("shard").sum("tokens").collect():
        lookup_counts[shard_id] = sample_count * _SAMPLED_ONE_IN
    return lookup_counts


def _build_lookups(
    batch: pa.RecordBatch, vocabulary: Vocabulary, shards: int
) -> tuple[np.ndarray, ...]:
    """Return lookup n-grams, document keys and shard ids. Unigrams are left-padded with NO_WORD."""
    ngrams, offsets = vocabulary.grams(batch)
    doc_keys = batch["document"].to_numpy().repeat(np.diff(offsets))
    rare_indices = np.flatnonzero(~vocabulary.is_common(ngrams[-1]))
    unigrams = ngrams.take(rare_indices, axis=1)
    unigrams[:-1] = NO_WORD
    shard_ids = np.append(
        assign_shards(ngrams, shards), assign_shards(unigrams[-1:], shards)
    )
    return (
        np.hstack([ngrams, unigrams]),
        np.append(doc_keys, doc_keys[rare_indices]),
        shard_ids,
    )


def _build_shard_requests(
    batch: pa.RecordBatch, vocabulary: Broadcast[Vocabulary], copies: np.ndarray
) -> dict:
    """Build one request row per shard replica, with its n-grams and their count per document.

    Shards with zero copies are handled in another wave. Routing depends only on the token and its
    document, so task retries are safe.
    """
    ngrams, doc_keys, shard_ids = _build_lookups(batch, vocabulary.value, len(copies))
    wave_indices = np.flatnonzero(copies[shard_ids])
    doc_keys = doc_keys[wave_indices]
    shard_ids = shard_ids[wave_indices]
    replica_ids = doc_keys % copies[shard_ids]
    task_ids = sizes_to_offsets(copies)[shard_ids] + replica_ids
    sort_order = argsort_by_shard(task_ids)
    task_ids = task_ids[sort_order]
    doc_keys = doc_keys[sort_order]
    task_offsets = run_offsets(task_ids)
    doc_offsets = run_offsets(task_ids, doc_keys)
    task_doc_offsets = np.searchsorted(doc_offsets, task_offsets)
    packed = encode_varints(
        ngrams.take(wave_indices[sort_order], axis=1), task_offsets
    ).to_pylist()
    return {
        "shard": shard_ids[sort_order[task_offsets[:-1]]],
        "copy": replica_ids[sort_order[task_offsets[:-1]]],
        "documents": to_lists(doc_keys[doc_offsets[:-1]], task_doc_offsets),
        "sizes": encode_varints(np.diff(doc_offsets)[None], task_doc_offsets),
        "grams": pa.array(map(compressed, packed), pa.binary()),
    }


def _lookup_weights(
    requests: pa.Table, order: int, ngram_hashes: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # A lookup miss returns index -1, which selects the appended zero weight.
    index, weights = HashIndex(ngram_hashes), np.append(weights, 0)
    sizes, offsets = decode_varints(requests["sizes"], 1)
    ngrams_per_row = np.diff(sizes_to_offsets(sizes[0])[offsets])
    for row_slice in bounded_slices(ngrams_per_row, _NGRAM_BATCH_SIZE):
        batch = requests[row_slice]
        ngrams, _ = decode_varints(
            pa.array(map(decompressed, batch["grams"].to_pylist())), order
        )
        unigram_hashes, bigram_hashes, *longer_hashes = suffix_hashes(ngrams)
        suffixes = (
            np.where(ngrams[-2] == NO_WORD, unigram_hashes, bigram_hashes),
            *longer_hashes,
        )
        ngram_weights = sum(weights[index.find(hashes)] for hashes in suffixes)
        starts = sizes_to_offsets(
            sizes[0, offsets[row_slice.start] : offsets[row_slice.stop]]
        )[:-1]
        yield from_lists(batch["documents"])[0], np.add.reduceat(ngram_weights, starts)


def _merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    columns = (from_lists(partial_sums[name])[0] for name in _SUMS)
    return pa.table(dict(zip(_SUMS, sum_by_key(*columns))))
