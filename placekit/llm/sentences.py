"""Vectorized sentence segmentation and character n-gram extraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placekit.llm.arrays import sizes_to_offsets, row_numbers
from placekit.llm.texts import split_chunks, text_bytes, word_hashes

# Sizes are in bytes. N-grams match word stems in inflections unseen in the training data.
_NGRAM_SIZES = (4, 6, 8)


class Sentences:
    """Sentences stored as ranges of text chunks. A null or empty text has no sentences.

    A sentence ends at a line break, or at one of ``. ! ?`` followed by whitespace.
    """

    def __init__(self, texts: pa.Array):
        self.chunks = split_chunks(texts)
        indices, offsets, vocabulary = self.chunks
        self._lengths = pc.utf8_length(vocabulary).to_numpy()
        trimmed_lengths = pc.utf8_length(
            pc.utf8_ltrim_whitespace(vocabulary)
        ).to_numpy()
        self._padding = self._lengths - trimmed_lengths
        is_end = _to_numpy_mask(
            pc.match_substring_regex(vocabulary, r"""[.!?]["')\]»”]*$""")
        )
        is_start = np.append(
            _to_numpy_mask(pc.match_substring(vocabulary, "\n"))[indices], True
        )
        is_start[1:-1] |= is_end[indices[:-1]] & (self._padding > 0)[indices[1:]]
        is_start[:-1] &= (trimmed_lengths > 0)[indices]
        is_start[offsets] = True
        # Indices of each sentence's first chunk and each text's first sentence.
        self.starts = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.starts, offsets)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's zero-based start and end character offsets within its text."""
        indices, offsets, _ = self.chunks
        char_offsets = sizes_to_offsets(self._lengths[indices])
        text_start = char_offsets[offsets[row_numbers(self.offsets)]]
        first_chunk = self.starts[:-1]
        start = char_offsets[first_chunk] + self._padding[indices[first_chunk]]
        return start - text_start, char_offsets[self.starts[1:]] - text_start


def character_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer features for all n-grams and whole words, and each feature's word index.

    Words are lowercased. Word boundaries and runs of non-alphanumeric characters become one space.
    """
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(vocabulary), space, separator
    )
    words = pc.replace_substring_regex(padded, r"[^\pL\pM\pN]+", " ")
    data, offsets = text_bytes(words)
    byte_to_word = row_numbers(offsets)
    remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(data))
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    ngrams = [
        windows[remaining_bytes >= size] & (1 << 8 * size) - 1 for size in _NGRAM_SIZES
    ]
    word_indices = [byte_to_word[remaining_bytes >= size] for size in _NGRAM_SIZES]
    ngrams.append(word_hashes(words))
    word_indices.append(np.arange(len(words)))
    return np.concatenate(ngrams).view(np.int64), np.concatenate(word_indices)


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
