"""Toxicity detection for documents and sentences, trained on document-level labels.

Each sentence gets a probability from the character n-grams of its words, and a document is toxic
if any sentence is (noisy-OR). A toxic sentence is therefore not diluted in a long document, and
the model learns to identify toxic sentences without sentence-level labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from placekit.llm import noisy_or
from placekit.llm.arrays import (
    find_sorted,
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    row_numbers,
    run_offsets,
    sorted_distinct,
    to_lists,
)
from placekit.llm.frames import stage
from placekit.llm.sentences import Sentences, character_ngrams
from placekit.llm.texts import split_chunks
from placekit.llm.workers import map_texts, make_text_udf

_SENTENCE_SCHEMA = "struct<start: long, end: long, score: double>"
_PREDICTION_SCHEMA = f"struct<score: double, sentences: array<{_SENTENCE_SCHEMA}>>"
# The z-score for the Wilson lower bound on an n-gram's toxic rate, used to rank n-grams.
_WILSON_Z = 2.0


@dataclass(frozen=True)
class TrainingLimits:
    """Sample size limits and regularization for training.

    The limits apply only to labelled rows. Up to ``max_documents`` are sampled by a hash of their
    id. About ``max_screened`` of those are screened for candidate n-grams associated with toxicity,
    and ``penalty`` controls which candidates the model keeps. If the candidates occur more than
    ``max_occurrences`` times, the weights are fitted on a random sample of documents with about
    that many occurrences.
    """

    max_documents: int = 100_000
    max_screened: int = 15_000
    max_occurrences: int = 2_000_000
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted n-grams that indicate toxicity, their weights, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, text: Column | str, threshold: float) -> Column:
        """Return a struct of the document's toxicity ``score`` (0 to 1) and flagged ``sentences``.

        If the document score reaches the threshold, every sentence that also reaches it is flagged,
        or the highest-scoring one if none does. Each has ``start`` and ``end`` (0-based character
        offsets) and its own ``score``. Null or empty texts and sentences with no weighted n-gram
        score 0, so length alone never raises a score. Scores depend only on the text, so identical
        texts get identical scores.
        """
        predict = partial(self._judge, threshold=threshold)
        return make_text_udf(SparkSession.active(), predict, _PREDICTION_SCHEMA)(text)

    def _judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = Sentences(texts)
        sentence_indices, feature_indices = _extract_features(sentences, self.grams)
        doc_indices = row_numbers(sentences.offsets)
        weight_sums = np.bincount(
            sentence_indices, self.weights[feature_indices], len(doc_indices)
        )
        hazards = noisy_or.hazards(self.bias + weight_sums) * (weight_sums > 0)
        sentence_scores = noisy_or.probability(hazards)
        doc_scores = noisy_or.probability(np.bincount(doc_indices, hazards, len(texts)))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, sentence_scores)
        is_flagged = (doc_scores[doc_indices] >= threshold) & (
            sentence_scores >= np.minimum(max_scores[doc_indices], threshold)
        )
        span_fields = [
            values[is_flagged] for values in (*sentences.spans(), sentence_scores)
        ]
        spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "score"])
        spans = to_lists(spans, sizes_to_offsets(is_flagged)[sentences.offsets])
        return pa.StructArray.from_arrays([doc_scores, spans], ["score", "sentences"])


def train(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train a model on document ``text``, joined by ``doc_id`` to ``toxic`` labels (0 or 1).

    Null ids, null labels, and null or empty texts are dropped. Texts are deduplicated, and a text
    is toxic if any of its labels is. Other columns are ignored. If there are no toxic examples,
    the model scores every text 0.
    """
    examples = _sample_examples(documents, labels, limits.max_documents)
    count, toxic_rate = examples.selectExpr(
        "count(*)", "sum(toxic * length) / sum(length)"
    ).first()
    if not toxic_rate:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)
    screening_sample = examples.where(pmod("draw", lit(count)) < limits.max_screened)
    grams, lower_bounds = _select_toxic_ngrams(screening_sample, toxic_rate)
    bags = _collect_bags(examples, grams, limits.max_occurrences)
    weights, bias = noisy_or.fit(bags, lower_bounds, limits.penalty)
    return ToxicityModel(grams[weights > 0], weights[weights > 0], bias)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").where("text != ''")
    examples = texts.join(broadcast(labels), "doc_id").groupBy("text")
    return stage(
        examples.agg(F.max("toxic").alias("toxic")).withColumns(
            {"length": length("text"), "draw": xxhash64("text")}
        )
    )


def _select_toxic_ngrams(examples: DataFrame, toxic_rate: float) -> list[np.ndarray]:
    """Return the n-grams whose toxic rate has a high Wilson lower bound, and those bounds."""
    counts = map_texts(examples, _count_ngrams, "gram long, seen double, toxic double")
    counts = counts.groupBy("gram").agg(
        F.sum("seen").alias("n"), F.sum("toxic").alias("toxic")
    )
    z = _WILSON_Z
    margin = f"{z} * sqrt(toxic * (n - toxic) / n + {z * z / 4})"
    ranked = counts.withColumn(
        "bound", expr(f"(toxic + {z * z / 2} - {margin}) / (n + {z * z})")
    )
    # Require more than twice the baseline odds of toxicity.
    ranked = ranked.where(col("bound") > 2 * toxic_rate / (1 + toxic_rate))
    candidates = ranked.select("gram", "bound").toArrow().sort_by("gram")
    return [column.to_numpy() for column in candidates.columns]


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    """Count total and toxic n-gram occurrences over the distinct words of each document."""
    positions, offsets, vocabulary = split_chunks(batch["text"])
    doc_word_pairs = sorted_distinct(row_numbers(offsets) * len(vocabulary) + positions)
    doc_indices, word_indices = np.divmod(doc_word_pairs, len(vocabulary))
    total_counts = np.bincount(word_indices)
    toxic_counts = np.bincount(word_indices, batch["toxic"].to_numpy()[doc_indices])
    grams, gram_to_word = character_ngrams(vocabulary)
    grams, gram_indices = np.unique(grams, return_inverse=True)
    sums = (
        np.bincount(gram_indices, counts[gram_to_word]).astype(float)
        for counts in (total_counts, toxic_counts)
    )
    return {"gram": grams, **dict(zip(("seen", "toxic"), sums))}


def _extract_features(
    sentences: Sentences, known_grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (sentence index, ``known_grams`` index) pairs as two arrays."""
    positions, _, vocabulary = sentences.chunks
    grams, word_indices = character_ngrams(vocabulary)
    features = find_sorted(known_grams, grams)
    word_indices = word_indices[features >= 0]
    features = features[features >= 0]
    counts_per_word = np.bincount(word_indices, minlength=len(vocabulary))
    counts_per_chunk = counts_per_word[positions]
    occurrences = features[np.argsort(word_indices)][
        concat_ranges(sizes_to_offsets(counts_per_word)[positions], counts_per_chunk)
    ]
    sentence_indices = np.repeat(row_numbers(sentences.starts), counts_per_chunk)
    return np.divmod(
        sorted_distinct(sentence_indices * len(known_grams) + occurrences),
        len(known_grams),
    )


def _reduce_to_bags(batch: pa.RecordBatch, grams: np.ndarray) -> dict:
    """Reduce each text to its sentence count and the n-gram features of each sentence."""
    sentences = Sentences(batch["text"])
    sentence_indices, feature_indices = _extract_features(sentences, grams)
    offsets = np.searchsorted(sentence_indices, sentences.offsets)
    return {
        "draw": batch["draw"],
        "toxic": batch["toxic"],
        "sentences": np.diff(sentences.offsets),
        "sentence": to_lists(sentence_indices.astype(np.int32), offsets),
        "feature": to_lists(feature_indices.astype(np.int32), offsets),
    }


def _collect_bags(examples: DataFrame, grams: np.ndarray, limit: int) -> noisy_or.Bags:
    schema = (
        "draw long, toxic int, sentences long, sentence array<int>, feature array<int>"
    )
    bags = stage(map_texts(examples, partial(_reduce_to_bags, grams=grams), schema))
    occurrences = bags.agg(F.sum(size("feature"))).first()[0]
    bags = (
        bags.where(pmod("draw", lit(max(1, occurrences))) < limit)
        .toArrow()
        .sort_by("draw")
    )
    sentence_indices, offsets = from_lists(bags["sentence"])
    instance_offsets = run_offsets(row_numbers(offsets), sentence_indices)
    bag_indices = row_numbers(offsets)[instance_offsets[:-1]]
    return noisy_or.Bags(
        labels=bags["toxic"].to_numpy(),
        featureless=bags["sentences"].to_numpy()
        - np.bincount(bag_indices, minlength=len(bags)),
        bag=bag_indices,
        instance=row_numbers(instance_offsets),
        feature=from_lists(bags["feature"])[0].astype(np.intp),
    )
