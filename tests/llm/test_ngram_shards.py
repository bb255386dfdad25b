"""Tests for varint encoding and count aggregation across language model shards."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from placekit.llm import ngram_shards
from placekit.llm.arrays import HashIndex, sizes_to_offsets
from placekit.llm.texts import hashed_words, split_words
from placekit.llm.varints import (
    decode_sorted_table,
    decode_varints,
    encode_sorted_table,
    encode_varints,
)

INTEGERS = st.integers(0, 20_000) | st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.lists(st.tuples(INTEGERS, INTEGERS), max_size=5), max_size=5))
def test_varints_round_trip(rows):
    entries = (
        np.array([entry for row in rows for entry in row], np.int64).reshape(-1, 2).T
    )
    offsets = sizes_to_offsets(np.array([len(row) for row in rows], np.int64))
    decoded, decoded_offsets = decode_varints(encode_varints(entries, offsets), 2)
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        entries.tolist(),
        offsets.tolist(),
    )


def test_varints_encode_small_integers_compactly():
    encoded = encode_varints(
        np.array([[0, 127, 128, 300, -1]]), np.arange(6)
    ).to_pylist()
    assert encoded == [
        b"\x00",
        b"\x7f",
        b"\x80\x01",
        b"\xac\x02",
        b"\xff" * 9 + b"\x01",
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 2) | INTEGERS] * 4), max_size=20),
    st.integers(1, 3),
)
def test_sorted_tables_round_trip(rows, num_keys):
    entries = np.array(rows, np.int64).reshape(-1, 4).T
    decoded = decode_sorted_table(encode_sorted_table(entries, num_keys), 4, num_keys)
    assert sorted(map(tuple, decoded.T.tolist())) == sorted(rows)


def test_merging_counts_reduces_encoded_size():
    # Synthetic word ranks that follow Zipf's law.
    ngrams = (50_000 ** np.random.default_rng(0).random((3, 100_000))).astype(
        np.int64
    ) + 4
    unmerged = pa.record_batch(ngram_shards.count_ngrams_by_shard(ngrams, 1))
    merged = ngram_shards.merge_counts([unmerged], 0, 3)
    assert merged["entries"].nbytes < 0.55 * unmerged["entries"].nbytes

    smoothing = ngram_shards.Smoothing(
        dict.fromkeys((2, 3), (0.5, 0.75, 1.5)), min_count=1
    )
    expected, actual = (
        list(ngram_shards.ask([batch], 3, 1, smoothing)) for batch in (unmerged, merged)
    )
    assert expected == actual


def test_hot_context_is_sharded_evenly_and_aggregated_from_one_entry_per_shard():
    num_shards, num_continuations = 8, 8000
    ngrams = np.stack(
        [
            np.full(num_continuations, 10),
            np.full(num_continuations, 11),
            12 + np.arange(num_continuations),
        ]
    )
    counts = pa.record_batch(
        ngram_shards.count_ngrams_by_shard(np.hstack([ngrams, ngrams]), num_shards)
    )
    assert (
        np.diff(decode_varints(counts["entries"], 4)[1]).max()
        < 1.2 * num_continuations / num_shards
    )

    smoothing = ngram_shards.Smoothing(
        dict.fromkeys((2, 3), (0.5, 0.75, 1.5)), min_count=1
    )
    requests = pa.Table.from_batches(
        ngram_shards.ask([counts], 3, num_shards, smoothing)
    )
    context_requests = requests.filter(requests["length"].to_numpy() == 3)
    assert decode_varints(context_requests["entries"], 4)[0].shape == (4, num_shards)
    _, total, backoff_mass = ngram_shards.key_sums(
        ngram_shards.answer(context_requests), 3
    )
    assert total.tolist() == [2 * num_continuations]
    assert backoff_mass.tolist() == [0.75 * num_continuations * ngram_shards.UNIT]


@given(st.lists(INTEGERS, unique=True, max_size=60), st.lists(INTEGERS, max_size=20))
def test_hash_index_finds_only_indexed_keys(indexed_keys, other_keys):
    lookup_keys = [*other_keys, *indexed_keys, 0]
    actual = HashIndex(np.array(indexed_keys, np.int64)).find(
        np.array(lookup_keys, np.int64)
    )
    assert actual.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in lookup_keys
    ]


def test_hashed_words_match_split_words():
    chars = [chr(code) for code in (*range(0x3100), 0xFEFF, 0x1F600)]
    length_cases = [
        f"{'a' * size}{suffix}" for size in range(42) for suffix in ("", "b", "\0", "é")
    ]
    texts = pa.array(
        [
            None,
            "",
            *(f"a{char}b {char}" for char in chars),
            " ".join(length_cases),
            *length_cases,
        ]
    )
    for batch in (texts, texts[5:], texts[:2], texts[:0]):
        (hashes, offsets), words = hashed_words(batch), split_words(batch)
        assert offsets.tolist() == words.offsets.tolist()
        pairs = set(zip(hashes.tolist(), words.positions.tolist()))
        assert (
            len(pairs)
            == len(set(hashes.tolist()))
            == len(set(words.positions.tolist()))
        )
