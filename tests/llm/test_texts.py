"""Tests for splitting text into words, chunks, sentences and tokens."""

import json

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from placekit.llm.sentences import Sentences
from placekit.llm.texts import split_chunks, split_words, text_slices
from placekit.llm.tokenizer import Tokenizer, tokenizer_file

TEXT_FRAGMENTS = [
    *" \n\t\r.,'sa1É́Σ\xa0\x85 　日😀!",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


def decode_words(words):
    return split_by_offsets(
        words.vocabulary.take(words.positions).tolist(), words.offsets
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_split_on_whitespace_and_chunking_is_lossless(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(split_words(column)) == [(text or "").split() for text in texts]
    assert list(map("".join, decode_words(split_chunks(column)))) == [
        text or "" for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer(spark, tokenizer_file(name))
    reference = tokenizers.Tokenizer.from_file(tokenizer_file(name))

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=400)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            split_by_offsets(*tokenizer.encode(pa.array(texts, pa.string())))
            == expected
        )

    assert_matches_reference()


def test_tokenizer_falls_back_to_full_text_when_chunking_is_unsafe(spark, tmp_path):
    config = json.loads(
        open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "One,\ntwo."
    ids, _ = Tokenizer(spark, path).encode(pa.array([text]))
    assert ids.tolist() == tokenizers.Tokenizer.from_file(str(path)).encode(text).ids


def test_sentences_split_on_terminal_punctuation_and_newlines():
    texts = ['Été 3.5 ans. "Two!" three\nfour', None, "", " five?"]
    sentences = Sentences(pa.array(texts))
    spans = split_by_offsets(list(zip(*sentences.spans())), sentences.offsets)
    actual = [
        [text[start:end] for start, end in text_spans]
        for text, text_spans in zip(texts, spans)
    ]
    assert actual == [["Été 3.5 ans.", '"Two!"', "three", "four"], [], [], ["five?"]]


def test_oversized_text_gets_a_separate_slice():
    texts = pa.array(["a", None, "b" * 3_000_000, "c"])
    assert list(text_slices(texts)) == [slice(0, 2), slice(2, 3), slice(3, 4)]
