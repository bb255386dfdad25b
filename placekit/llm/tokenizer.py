"""Tokenization and token counting using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession

from placekit.llm.arrays import sizes_to_offsets, concat_ranges
from placekit.llm.memory import IdleCache
from placekit.llm.texts import Words, split_chunks, word_hashes
from placekit.llm.workers import make_text_udf

TOKEN_ID = np.dtype("<u4")
_SLOT = np.dtype([("key", "u8"), ("start", "u4"), ("size", "u4")])
_SLOTS = 1 << 22
_IDS_PER_SLOT = 3
_ENCODE_BATCH_SIZE = 128
# Chunked encoding is enabled only if it gives the same ids as encoding this text in one piece.
_PROBE_TEXT = "It's 3.50,  isn't it?\n\nNew York, of the U.S.A.\t...Été  à\xa0 l'île.\r\n  x = 1 \n"

# Evict idle encoders: each uses well over 100 MB, which the worker's next job may need.
_encoder_cache = IdleCache(seconds=10)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A tokenizer whose vocabulary file is broadcast to the executors.

    No special tokens are added, and null text yields no tokens. ``version`` combines the file's
    name with a hash of its content.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def count(self, text: Column | str) -> Column:
        """Return a column with the number of tokens in each text."""
        return make_text_udf(SparkSession.active(), self._count, "long")(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. For use on executors."""
        encoder = self._encoder()
        chunk_offsets, starts, sizes = encoder.look_up(texts)
        return (
            encoder.ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[chunk_offsets],
        )

    def _count(self, texts: pa.Array) -> pa.Array:
        chunk_offsets, _, sizes = self._encoder().look_up(texts)
        return pa.array(np.diff(sizes_to_offsets(sizes)[chunk_offsets]))

    def _encoder(self) -> ChunkEncoder:
        cache_key = type(self), self.version
        return _encoder_cache.get(
            cache_key, lambda: self._new_encoder(self._definition.value)
        )

    def _new_encoder(self, definition: bytes) -> ChunkEncoder:
        return JsonEncoder(definition, _SLOTS)


class ChunkEncoder(ABC):
    """Encodes each distinct chunk once and caches the result across tasks.

    Most tokenizers never merge across word boundaries, and most words in a corpus repeat. The
    cache is a fixed-size, direct-mapped table keyed by each chunk's 64-bit hash.
    """

    def __init__(self, num_slots: int):
        self._slots = np.zeros(num_slots, _SLOT)
        self.ids = np.empty(_IDS_PER_SLOT * num_slots, TOKEN_ID)
        self._used = 0
        # The id and text of a separator token that no other token can span.
        self._divider: tuple[int, str] | None = None
        self._cut: Callable[[pa.Array], Words] = split_chunks

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's chunk offset, and each chunk's start and size in ``ids``."""
        if self._used >= _IDS_PER_SLOT * len(self._slots):
            self._slots["key"], self._used = 0, 0
        positions, offsets, distinct_chunks = self._split(texts)
        keys = word_hashes(distinct_chunks)
        slot_indices = (keys % len(self._slots)).astype(np.intp)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero(entries["key"] != keys)
        chunks = distinct_chunks.take(misses).to_numpy(zero_copy_only=False).tolist()
        if chunks:
            batch_starts = range(0, len(chunks), _ENCODE_BATCH_SIZE)
            encoded = (
                self._encode(chunks[i : i + _ENCODE_BATCH_SIZE]) for i in batch_starts
            )
            ids, sizes = map(np.concatenate, zip(*encoded))
            starts = self._used + sizes_to_offsets(sizes)
            if starts[-1] > len(self.ids):
                self.ids = np.resize(self.ids, starts[-1])
            self.ids[self._used : starts[-1]], self._used = ids, starts[-1]
            entries[misses] = np.rec.fromarrays(
                [keys[misses], starts[:-1], sizes], _SLOT
            )
            self._slots[slot_indices[misses]] = entries[misses]
        return offsets, *(
            entries[field].astype(np.intp)[positions] for field in ("start", "size")
        )

    @cached_property
    def _split(self) -> Callable[[pa.Array], Words]:
        probe = self._cut(pa.array([_PROBE_TEXT]))
        chunked_ids, _ = self._encode(probe.vocabulary.take(probe.positions).tolist())
        return (
            self._cut
            if np.array_equal(chunked_ids, self._ids(_PROBE_TEXT))
            else _as_single_chunks
        )

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each chunk's token count.

        Tokenizer calls are expensive, so chunks are encoded in one call with a separator after
        each. Falls back to one call per chunk if any chunk contains the separator itself.
        """
        if self._divider and (ids := self._encode_together(chunks)) is not None:
            is_separator = ids == self._divider[0]
            ends = np.flatnonzero(is_separator)
            if len(ends) == len(chunks):
                return ids[~is_separator], np.diff(ends, prepend=-1) - 1
        ids_per_chunk = [self._ids(chunk) for chunk in chunks]
        return np.concatenate(ids_per_chunk), np.array(
            [len(ids) for ids in ids_per_chunk]
        )

    def _encode_together(self, chunks: list[str]) -> np.ndarray | None:
        return self._ids(self._divider[1].join([*chunks, ""]))

    @abstractmethod
    def _ids(self, text: str) -> np.ndarray:
        """Return the token ids for a single text."""


class JsonEncoder(ChunkEncoder):
    """A chunk encoder backed by a ``tokenizers`` JSON vocabulary file."""

    def __init__(self, definition: bytes, num_slots: int):
        super().__init__(num_slots)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separators = (
            (token_id, token.content)
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        )
        self._divider = min(separators, default=None)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)


def _as_single_chunks(texts: pa.Array) -> Words:
    encoded = texts.fill_null("").dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), np.arange(len(texts) + 1), encoded.dictionary
    )
