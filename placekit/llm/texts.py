"""Split Arrow text columns into dictionary-encoded words, to process each distinct word once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from placekit.llm.arrays import bounded_slices, sizes_to_offsets, mix64

# Intermediate arrays use tens of times as much memory as the input text.
_SLICE_BYTES = 1 << 20

_SPACE, _STOP, _ALPHANUMERIC = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \t\r\n")] = _SPACE
_BYTE_KINDS[list(b".,")] = _STOP
_BYTE_KINDS[[code for code in range(128) if chr(code).isalnum()]] = _ALPHANUMERIC

# UTF-8 encodings of non-ASCII whitespace as little-endian integers, keyed by byte length.
_WIDE_SPACES = {
    size: [
        int.from_bytes(chr(code).encode(), "little")
        for code in codes
        if chr(code).isspace()
    ]
    for size, codes in ((2, range(0x80, 0x800)), (3, range(0x800, 0x3001)))
}
# Maximum word length in bytes for vectorized hashing, which reads eight bytes at a time.
_SHORT_WORD = 32


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: vocabulary indices and per-text offsets."""

    positions: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Batch texts into slices of bounded byte size without splitting any text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on Unicode whitespace."""
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return Words(indices[is_word], offsets, words.dictionary)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as defined by :func:`split_words`, and per-text offsets.

    Words are hashed without being copied out of the text, which is several times faster.
    """
    data, offsets = text_bytes(texts)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    in_word = (data - 0x09 > 4) & (data - 0x1C > 4)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    for size, spaces in _WIDE_SPACES.items():
        matches = lead_offsets[
            np.isin(windows[lead_offsets].view(np.int64) & 256**size - 1, spaces)
        ]
        in_word[matches[:, None] + np.arange(size)] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    hashes, active = mix64(sizes), slice(None)
    for pos in range(0, _SHORT_WORD, 8):
        excess_bytes = np.maximum(pos + 8 - sizes[active], 0).view(np.uint64)
        hashes[active] = mix64(
            hashes[active] + (windows[starts[active] + pos] << 8 * excess_bytes)
        )
        active = np.flatnonzero(sizes > pos + 8)
    long_words = (
        data[start : start + size] for start, size in zip(starts[active], sizes[active])
    )
    hashes[active] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(active)
    )
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def split_chunks(texts: pa.Array, is_joined: np.ndarray | None = None) -> Words:
    """Split texts losslessly into chunks, each a word with its leading whitespace.

    A comma or full stop after a letter or digit starts a new chunk. Byte pairs flagged in the
    square lookup table ``is_joined`` are never split.
    """
    data, offsets = text_bytes(texts)
    byte_kinds = _BYTE_KINDS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_kinds[1:] == _SPACE) & (data[:-1] > 0x20)
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= (byte_kinds[1:] == _STOP) & (byte_kinds[:-1] == _ALPHANUMERIC)
    if is_joined is not None:
        bounds = np.flatnonzero(is_boundary)
        is_boundary[bounds[is_joined[data[bounds - 1], data[bounds]]]] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return Words(
        chunks.indices.to_numpy(), np.searchsorted(bounds, offsets), chunks.dictionary
    )


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word in the vocabulary."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
