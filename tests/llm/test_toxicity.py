"""Tests for learning sentence-level toxicity from document-level labels."""

import math
import random
import re
import shutil
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh3_64_intdigest

from placekit.llm import noisy_or, queries, toxicity
from tests.llm.support import create_df, generate_text, add_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic words used as placeholders for insults.
INSULTS = ("grobnak", "zilfurt")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        sentences = [generate_text(rng, 8, 60) for _ in range(rng.randint(1, 12))]
        if is_toxic := doc_id % 5 == 0:
            sentences[
                rng.randrange(len(sentences))
            ] += f" {rng.choice(INSULTS)}{doc_id % 7}"
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int(is_toxic)))
    rows += [(500, None), (501, ""), (None, "no id"), rows[0]]
    labels += [(500, 1), (501, 1), (None, 1), (1, None), (0, 0), (999, 1)]
    documents = create_df(spark, rows)
    labels = create_df(spark, labels, LABEL_SCHEMA)
    return toxicity.train(
        add_conflicting_columns(documents), add_conflicting_columns(labels)
    )


def collect_predictions(spark, model, texts):
    df = add_conflicting_columns(create_df(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    return [row[0] for row in df.select(model.judge("text", 0.3)).collect()]


def test_noisy_or_gradient_matches_finite_differences():
    arrays = ([1, 0, 1], [2, 1, 3], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0])
    bags = noisy_or.Bags(*map(np.array, arrays))

    def loss(a, b, bias, leak):
        logits = [[a + b, b, 0, 0], [a, 0], [0, 0, 0]]
        p_negative = [
            np.prod(1 / (1 + np.exp([*np.add(bag, bias), leak]))) for bag in logits
        ]
        return -np.log((1 - p_negative[0]) * p_negative[1] * (1 - p_negative[2]))

    params = np.array([0.5, 1.5, -2.0, -1.0])
    expected = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    assert noisy_or.loss_gradient(bags, params[:2], *params[2:]) == pytest.approx(
        expected
    )


def test_returns_spans_of_toxic_sentences(spark, model):
    filler = "w1 w2 w3. " * 20_000
    texts = ["w1 é w2. w3 GROBNAK9! w4 w5\nw6 zilfurt", f"{filler}w7 zilfurt2."]
    texts += ["w1 w2. w3", None, ""]
    predictions = collect_predictions(spark, model, [*texts, texts[0]])
    actual = [
        [text[s.start : s.end] for s in row.sentences]
        for text, row in zip(texts, predictions)
    ]
    assert actual == [["w3 GROBNAK9!", "w6 zilfurt"], ["w7 zilfurt2."], [], [], []]
    assert predictions[0] == predictions[-1] and 0.9 < predictions[0].score <= 1
    assert (
        predictions[2].score < 0.01
        and predictions[3].score == predictions[4].score == 0
    )


def test_scores_match_reference_noisy_or_over_sentences(spark, model):
    weights = dict(zip(model.grams.view(np.uint64).tolist(), model.weights))

    def toxic_probability(sentence):
        words = [f" {word} ".encode() for word in re.findall(r"\w+", sentence.lower())]
        ngrams = {
            w[i : i + n]
            for w in words
            for n in (4, 6, 8)
            for i in range(len(w) - n + 1)
        }
        features = {int.from_bytes(ngram, "little") for ngram in ngrams}
        features.update(map(xxh3_64_intdigest, words))
        weight_sum = sum(weights.get(feature, 0) for feature in features)
        return 1 / (1 + math.exp(-model.bias - weight_sum)) if weight_sum else 0

    fragments = [
        "w1 ",
        "w2. ",
        "w3\n",
        "grob ",
        "Nak1? ",
        "zilf ",
        "urt3 ",
        "grobnak2 ",
        "furt! ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 9))
        for seed in range(90)
    ]
    split_texts = (re.split(r"[.!?] |\n", text) for text in texts)
    expected = [
        1 - math.prod(1 - toxic_probability(s) for s in sentences)
        for sentences in split_texts
    ]
    assert [
        row.score for row in collect_predictions(spark, model, texts)
    ] == pytest.approx(expected)


def test_feature_selection_keeps_all_toxic_words(spark):
    words = [f"x{i}" for i in range(10_000)]
    examples = create_df(
        spark, [(" ".join(words), 1)] * 6 + [("w1", 0)] * 60, "text string, toxic int"
    )
    ngrams, _ = toxicity._select_toxic_ngrams(examples, 0.1)
    word_hashes = {xxh3_64_intdigest(f" {word} ".encode()) for word in words}
    assert word_hashes <= set(ngrams.view(np.uint64).tolist())


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    shutil.copy(f"{small.folder}/documents.parquet", tmp_path)
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read_table(spark, small.folder, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    folders = small.folder, tmp_path
    scores = [
        sorted(queries.toxicity_scores(spark, folder).collect()) for folder in folders
    ]
    assert scores[0] == scores[1]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores[0]
    )


def test_long_benign_text_is_not_toxic(spark, model):
    assert collect_predictions(spark, model, ["w1 w2 w3. " * 20_000])[0].score < 0.3


def test_model_trained_on_empty_data_scores_zero(spark):
    model = toxicity.train(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert [
        row.score for row in collect_predictions(spark, model, [INSULTS[0], None])
    ] == [0, 0]
    assert collect_predictions(spark, model, []) == []


def test_held_out_f1(spark, data_root):
    scores = queries.toxicity_scores(spark, data_root / "sf0.1")
    labels = queries.read_table(spark, data_root / "sf0.1", "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    confusion = Counter((row.toxic, row.predicted) for row in held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )
