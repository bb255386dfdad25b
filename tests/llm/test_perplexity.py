"""Tests for the sharded language model against a recursive Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from placekit.llm import kneser_ney, queries
from placekit.llm.perplexity import classify_quality, perplexities
from tests.llm.support import create_df, add_conflicting_columns

SCHEMA = "doc_id long, lang string, text string"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, min_count):
        word_counts = Counter(word for text in texts for word in (text or "").split())
        self.known = {word for word, count in word_counts.items() if count >= min_count}
        self.order, self.min_count, self.unknown = (
            order,
            min_count,
            len(word_counts) - len(self.known),
        )
        self.seen = Counter()
        predecessors = defaultdict(set)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for i in range(order):
                self.seen[ngram[i:]] += 1
                predecessors[ngram[i + 1 :]].add(ngram[i])
        self.after = defaultdict(dict)
        histograms = defaultdict(Counter)
        for ngram, raw_count in self.seen.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == "<s>"
                else len(predecessors[ngram])
            )
            self.after[ngram[:-1]][ngram] = count
            histograms[len(ngram)][count] += 1
        self.discounts = {
            size: kneser_ney.discounts(counts) for size, counts in histograms.items()
        }

    def grams(self, text):
        words = [
            word if word in self.known else "<unk>" for word in (text or "").split()
        ]
        padded = ["<s>"] * (self.order - 1) + words + ["</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.after[ngram[:-1]]
        discounted_probs = {
            candidate: (count - self.discounts[len(ngram)][min(count, 3) - 1])
            / sum(counts.values())
            for candidate, count in counts.items()
            if len(ngram) == 1 or self.seen[candidate] >= self.min_count
        }
        return discounted_probs.get(ngram, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        loss = sum(
            count * -math.log(self.probability(ngram))
            for ngram, count in ngrams.items()
        )
        oov_count = sum(
            count for ngram, count in ngrams.items() if ngram[-1] == "<unk>"
        )
        return math.exp(
            (loss + oov_count * math.log(max(1, self.unknown))) / ngrams.total()
        )


def generate_pareto_text(rng, num_words):
    return " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(num_words))


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 3}) == kneser_ney.discounts(
        {1: 9, 2: 1, 3: 9, 4: 1}
    )


@pytest.mark.parametrize(
    ("session", "order", "min_count", "size"),
    [("spark", 3, 2, 250_000), ("large_spark", 4, 1, 150)],
)
def test_perplexities_match_reference(request, session, order, min_count, size):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    train_texts = [generate_pareto_text(rng, rng.randrange(25)) for _ in range(150)] + [
        None,
        "",
        "w1",
        "w1",
    ]
    rows = [(i, "en", generate_pareto_text(rng, i)) for i in range(30)]
    rows += [
        (30, None, None),
        (None, "en", "never seen"),
        (31, "en", "w1 w2 " * 40_000),
    ]
    rows += [rows[9]] * 40 + [(9, "fr", train_texts[0])]
    model = kneser_ney.train(
        create_df(spark, list(enumerate(train_texts))), order, 999, min_count, size
    )
    actual = perplexities(
        add_conflicting_columns(create_df(spark, rows, SCHEMA)), model, size // 50, 2
    ).collect()

    reference = ReferenceKneserNey(train_texts, order, min_count)
    context = ("w1",) * (order - 1)
    words = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in words
    ) == pytest.approx(1)
    expected = {row[:2]: reference.perplexity(row[2]) for row in rows}
    assert {row[:2]: row.perplexity for row in actual} == pytest.approx(
        expected, rel=1e-4
    )
    token_counts = Counter((*row[:2], len((row[2] or "").split()) + 1) for row in rows)
    assert Counter(row[:3] for row in actual) == token_counts


@pytest.mark.parametrize(
    ("order", "common_words", "min_count"),
    [(3, 4, 1), (3, 4, 2), (2, 0, 1), (5, 3_000_000, 1)],
)
def test_perplexity_is_independent_of_broadcast_vocabulary_size(
    spark, order, common_words, min_count
):
    rng = random.Random(1)
    train_texts = [generate_pareto_text(rng, 20) for _ in range(80)]
    texts = [
        *train_texts[:10],
        *(generate_pareto_text(rng, 30) for _ in range(10)),
        "never seen",
        "",
    ]
    train_df = create_df(spark, list(enumerate(train_texts)))
    model = kneser_ney.train(train_df, order, common_words, min_count, 200)
    eval_df = create_df(
        spark, [(doc_id, "en", text) for doc_id, text in enumerate(texts)], SCHEMA
    )
    actual = [row.perplexity for row in sorted(perplexities(eval_df, model).collect())]
    reference = ReferenceKneserNey(train_texts, order, min_count)
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-4
    )


def test_query_scores_with_all_training_ngrams(spark, tmp_path):
    rng = random.Random(2)
    texts = [generate_pareto_text(rng, 20) for _ in range(40)]
    rows = [(doc_id, "en", text) for doc_id, text in enumerate(texts)]
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, int(doc_id < 30), 0) for doc_id in range(40)]
    labels = create_df(spark, label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    actual = (
        queries.quality_by_perplexity(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    expected = map(ReferenceKneserNey(texts[:30], 3, 1).perplexity, texts)
    assert [row.perplexity for row in actual] == pytest.approx(list(expected), rel=1e-4)


def test_empty_training_set_gives_equal_scores_and_keeps_all_documents(spark):
    model = kneser_ney.train(create_df(spark, []))
    classified = classify_quality(
        create_df(spark, [(1, None, "a b"), (2, None, "")], SCHEMA), model, 0.1
    )
    assert [(round(row.perplexity), row.keep) for row in classified.collect()] == [
        (2, True)
    ] * 2
    assert classify_quality(create_df(spark, [], SCHEMA), model).count() == 0


def test_per_language_threshold_rejects_most_held_out_low_quality_documents(
    spark, data_root, tmp_path
):
    labels = queries.read_table(spark, data_root / "sf0.1", "labels")
    labels.where(~queries.is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    classified = queries.quality_by_perplexity(spark, tmp_path).join(
        labels, "doc_id", "left"
    )
    classified = classified.withColumn("held_out", queries.is_held_out()).collect()
    unseen = [
        row for row in classified if row.held_out or (row.quality, row.toxic) != (1, 0)
    ]
    for lang, threshold in {(row.lang, row.threshold) for row in classified}:
        scores = sorted(row.perplexity for row in unseen if row.lang == lang)
        assert threshold == scores[math.ceil(0.9 * len(scores)) - 1]
    held_out_rows = [row for row in classified if row.held_out]
    confusion_matrix = Counter((row.quality, row.keep) for row in held_out_rows)
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
