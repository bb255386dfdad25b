"""Tests for best-fit decreasing packing against a sequential reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers

from placekit.llm import queries
from placekit.llm.best_fit import split_into_windows, pack_best_fit, plan_best_fit
from placekit.llm.packing import assemble_sequences
from placekit.llm.tokenizer import tokenizer_file
from tests.llm.support import create_df, generate_text, add_conflicting_columns

PIECE_SCHEMA = "doc_id long, piece int, length long"


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time, longest first, yielding (length, window, offset) for each."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = (
            (space, i)
            for i, space in enumerate([*free_space, capacity])
            if space >= length
        )
        space, window = min(candidates)
        free_space[window : window + 1] = [space - length]
        yield length, window, capacity - space


def expected_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_file(queries.TRAINING_TOKENIZER)
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


@pytest.mark.parametrize("capacity", [1, 2, 7, 16, 100])
def test_plan_matches_sequential_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        choices = rng.choices(range(1, capacity + 1), k=rng.randint(1, 30))
        lengths = rng.choices(choices, k=rng.randrange(200))
        planned = [
            (
                run.length,
                run.first_window + window,
                run.first_offset + slot * run.length,
            )
            for run in plan_best_fit(Counter(lengths), capacity)
            for window, slot in (divmod(i, run.each) for i in range(run.pieces))
        ]
        assert planned == list(pack_sequentially(lengths, capacity))


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    plan = list(plan_best_fit(histogram, 4096))
    assert len(plan) < 20_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )


def test_packing_breaks_ties_by_id_and_preserves_duplicates(either_spark):
    rng = random.Random(0)
    rows = [(i // 2, i % 2, rng.randint(1, 20)) for i in range(300)]
    rows += [(None, 0, 3)] * 200
    packed = pack_best_fit(
        create_df(either_spark, rng.sample(rows, len(rows)), PIECE_SCHEMA), 20
    )
    rows.sort(key=lambda row: (-row[2], -1 if row[0] is None else row[0], row[1]))
    placements = pack_sequentially([row[2] for row in rows], 20)
    assert Counter(map(tuple, packed.collect())) == Counter(
        (*row[:2], *placement) for row, placement in zip(rows, placements)
    )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rng = random.Random(1)
    rows = [(str(i), generate_text(rng, rng.randrange(30))) for i in range(100)]
    rows += [
        ("null", None),
        ("empty", ""),
        (None, "no id"),
        ("full", "a " * 63),
        rows[5],
    ]
    rows += [
        ("over", "a " * 64),
        ("long", generate_text(rng, 20_000)),
        ("5", "a used id"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id string, text string")
    )
    pieces = split_into_windows(documents, queries.training_tokenizer(spark), 64, 2)
    packed = pack_best_fit(
        add_conflicting_columns(pieces).selectExpr("*", "'x' offset", "'y' serial"), 64
    )
    actual = packed.collect()
    expected = Counter(expected_pieces(rows, 64))
    assert (
        Counter((row.doc_id, row.start, row.doc_tokens, row.ids) for row in actual)
        == expected
    )
    assert all(
        (row.row, row.serial, row["a.b"]) == ("row", "y", "a.b") for row in actual
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces = split_into_windows(
        create_df(spark, []), queries.training_tokenizer(spark), 8, 2
    )
    assert pack_best_fit(pieces, 8).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            create_df(
                spark, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)], PIECE_SCHEMA
            ),
            8,
        )


def test_sample_corpus_matches_sequential_packing(spark, medium):
    packed = queries.best_fit_packing(spark, medium.folder).collect()
    texts = [(row["doc_id"], row["text"]) for row in medium.documents]
    assert sorted(row[:5] for row in packed) == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), token_count)
        for doc_id, start, token_count, ids in expected_pieces(texts, 4096)
    ]
    lengths = [row.length for row in packed]
    placements = sorted((row.length, row.sequence_id, row.offset) for row in packed)
    assert placements == sorted(pack_sequentially(lengths, 4096))
    assert (
        len({row.sequence_id for row in packed}) <= math.ceil(sum(lengths) / 4096) + 1
    )
