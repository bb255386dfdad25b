"""Tests for cross-tokenizer alignment against a byte-by-byte reference implementation."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
import tokenizers

from placekit.llm import queries
from placekit.llm.byte_tokenizers import ByteTokenizer, Tokens
from placekit.llm.fragments import Fragment
from placekit.llm.token_alignment import TokenizerPair, align_tokens
from placekit.llm.token_links import count_links, score_documents
from placekit.llm.tokenizer import tokenizer_file
from tests.llm.support import create_df, generate_text, add_conflicting_columns

# Synthetic edge cases: assorted whitespace, special tokens, and multi-token characters.
TEXT_FRAGMENTS = [
    *"ab.,;{'é😀語 \t\r\n\xa0 \x00\x01\x1c",
    *(
        "  ",
        "'s",
        "the",
        " of",
        "3.5",
        ");\r",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "=" * 9,
    ),
]


@cache
def plain_tokenizers():
    a, b = map(tokenizer_file, queries.ALIGNED_TOKENIZERS)
    a = tokenizers.Tokenizer.from_file(a)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=b)


def map_bytes_to_tokens(text):
    """Return the (token index, token ID) covering each byte, as one list per tokenizer."""
    if not text or "▁" in text:
        return [], []
    a, b = plain_tokenizers()
    encoded = a.encode(f" {text}", add_special_tokens=False)
    pieces = b.encode(text)
    decoded_pieces = (
        "?" if b.is_byte(piece) else b.id_to_piece(piece) for piece in pieces
    )
    decoded_pieces = (piece.replace("▁", " ").encode() for piece in decoded_pieces)
    return [
        [
            (i, token_id)
            for i, (token_id, token_bytes) in enumerate(side)
            for _ in token_bytes
        ]
        for side in (zip(encoded.ids, encoded.tokens), zip(pieces, decoded_pieces))
    ]


def get_alignment_groups(text):
    a, b = map_bytes_to_tokens(text)
    boundaries = [i for i in range(1, len(a)) if a[i] != a[i - 1] and b[i] != b[i - 1]]
    for start, end in pairwise([0, *boundaries, len(a)] if a else []):
        yield start, end, *(
            [token_id for _, token_id in dict.fromkeys(s[start:end])] for s in (a, b)
        )


def brute_force(rows):
    byte_maps = [map_bytes_to_tokens(text) for _, text in rows]
    links = [
        [(a[1], b[1]) for a, b in set(zip(*sides, strict=True))] for sides in byte_maps
    ]
    counts = Counter(pair for pairs in links for pair in pairs)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    for (doc_id, text), sides, pairs in zip(rows, byte_maps, links):
        groups = [
            "|".join(",".join(map(str, ids)) for ids in g[2:])
            for g in get_alignment_groups(text)
        ]
        yield (
            doc_id,
            *(len(set(side)) for side in sides),
            len(groups),
            len(pairs),
            sum(counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )


@pytest.fixture(scope="module")
def pairing(spark):
    return TokenizerPair(
        *(ByteTokenizer(spark, tokenizer_file(n)) for n in queries.ALIGNED_TOKENIZERS)
    )


def test_fragment_merge_is_associative_for_random_splits():
    rng = random.Random(0)

    def split_and_merge(start, end, sides):
        if end - start > 1 and rng.random() < 0.8:
            split = rng.randrange(start + 1, end)
            return (
                split_and_merge(start, split, sides)
                + Fragment()
                + split_and_merge(split, end, sides)
            )
        masks = ((start < side.ends) & (side.ends <= end) for side in sides)
        token_slices = (
            Tokens(side.ids[mask], side.ends[mask]) for side, mask in zip(sides, masks)
        )
        return Fragment() + Fragment.of_range(start, end, *token_slices)

    for _ in range(200):
        ends = [np.array([*accumulate(rng.choices([1, 2, 5], k=12)), 61]) for _ in "ab"]
        sides = [Tokens(np.arange(13, dtype=np.uint16), side) for side in ends]
        expected = Fragment.of_range(0, 61, *sides)
        actual = split_and_merge(0, 61, sides)
        assert (actual.prefix, actual.suffix) == (expected.prefix, expected.suffix)
        assert sum(actual.closed, actual.prefix) == sum(
            expected.closed, expected.prefix
        )


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "common"), [(1 << 15, 16, 10**6), (7, 12, 20)]
)
def test_edge_case_documents_match_brute_force(
    spark, pairing, chunk_bytes, fan_in, common
):
    rng = random.Random(1)
    rows = [
        (str(i), "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for i in range(300)
    ]
    rows += [
        ("null", None),
        ("empty", ""),
        ("space", " "),
        (None, "no id"),
        rows[7],
        ("7", "same"),
    ]
    rows += [
        ("changed", "a▁b"),
        ("changed and long", "a▁b" * 20_000),
        ("no cuts", "=" * 999),
    ]
    rows += [("long", generate_text(rng, 8000))] * 2
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id string, text string")
    )
    alignment = align_tokens(documents, pairing, chunk_bytes, fan_in)
    scored = score_documents(alignment, count_links(alignment), common)
    assert Counter(map(tuple, scored.collect())) == Counter(brute_force(rows))
    groups = [
        (doc_id, *group)
        for doc_id, text in rows
        for group in get_alignment_groups(text)
    ]
    assert sorted(map(tuple, alignment.groups().collect()), key=str) == sorted(
        groups, key=str
    )


def test_links_tied_for_highest_count_are_all_marked_best(spark, pairing):
    counts = count_links(align_tokens(create_df(spark, [(1, "語")]), pairing)).collect()
    piece_id = plain_tokenizers()[1].piece_to_id("語")
    links = [(row["count"], row.is_best) for row in counts if row.b_id == piece_id]
    assert len(links) > 1 and set(links) == {(1, True)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens(spark, pairing, rows):
    alignment = align_tokens(create_df(spark, rows), pairing)
    assert score_documents(alignment, count_links(alignment)).collect() == list(
        brute_force(rows)
    )
    assert alignment.groups().count() == 0


def test_sample_corpus_matches_brute_force(spark, small):
    expected = brute_force([(row["doc_id"], row["text"]) for row in small.documents])
    assert sorted(queries.tokenizer_alignment(spark, small.folder).collect()) == list(
        expected
    )
