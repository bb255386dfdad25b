"""Tokenizers whose tokens spell the bytes of a text: byte-level BPE and SentencePiece."""

from __future__ import annotations

import re
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from placekit.llm.arrays import to_binaries
from placekit.llm.texts import split_chunks, text_bytes
from placekit.llm.tokenizer import TOKEN_ID, ChunkEncoder, JsonEncoder, Tokenizer

# Two tokenizers share a worker, so each remembers fewer chunks than one alone would.
_SLOTS = 1 << 20
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class Tokens(NamedTuple):
    """Token ids, and the byte offset at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray


class ByteTokenizer(Tokenizer):
    """A byte-level vocabulary of the ``tokenizers`` library, or a SentencePiece model.

    Texts are encoded as they are: no space is put in front, and the strings of special tokens are
    plain text. The methods that are new here are for use inside tasks.
    """

    def tokens(self, texts: pa.Array) -> list[Tokens | None]:
        """The tokens of each text, or None where they do not spell it byte for byte."""
        ids, offsets = self.encode(texts)
        spelled, ends = text_bytes(self._encoder().spellings.take(ids))
        is_exact = pc.equal(
            to_binaries(spelled, ends[offsets]), texts.cast(pa.binary())
        )
        ids = ids.astype(self.id_type())
        return [
            (
                Tokens(ids[first:last], ends[first + 1 : last + 1] - ends[first])
                if exact
                else None
            )
            for (first, last), exact in zip(
                pairwise(offsets.tolist()), is_exact.to_pylist()
            )
        ]

    def sizes(self) -> np.ndarray:
        """The number of bytes that each id spells."""
        return self._encoder().sizes

    def id_type(self) -> np.dtype:
        """The smallest type that holds every id."""
        return np.min_scalar_type(len(self.sizes()) - 1)

    def _new_encoder(self, definition: bytes) -> ChunkEncoder:
        is_json = definition.lstrip().startswith(b"{")
        return _ByteLevelEncoder(definition) if is_json else _PieceEncoder(definition)


class _ByteLevelEncoder(JsonEncoder):
    def __init__(self, definition: bytes):
        super().__init__(definition, _SLOTS)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content for token in added if token.special]
        # Printable Latin-1 characters stand for their bytes, and those from U+0100 for the others.
        unprintable = (
            code for code in range(256) if code == 32 or not chr(code).isprintable()
        )
        to_bytes = dict(enumerate(unprintable, 256))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        spelled = (
            (text or "").translate(to_bytes).encode("latin1", "replace")
            for text in entries
        )
        self.spellings = pa.array(spelled, pa.large_binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy()

    def _encode_together(self, chunks: list[str]) -> np.ndarray | None:
        text = "".join(chunks)
        if any(token in text for token in self._special):
            return None
        self._tokenizer.encode_special_tokens = False
        return super()._ids(self._divider[1].join([*chunks, ""]))

    def _ids(self, text: str) -> np.ndarray:
        self._tokenizer.encode_special_tokens = True
        return super()._ids(text)


class _PieceEncoder(ChunkEncoder):
    def __init__(self, definition: bytes):
        super().__init__(_SLOTS)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        spelled = [
            self._spelling(piece_id) for piece_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(spelled, pa.large_binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy()

        # No merge reaches across two bytes that stand side by side in no piece.
        is_joined = np.zeros((256, 256), bool)
        is_joined[*zip(*(pair for piece in spelled for pair in pairwise(piece)))] = True
        self._cut = partial(split_chunks, is_joined=is_joined)
        loner = chr(
            np.argmin(is_joined.any(axis=0)[1:] | is_joined.any(axis=1)[1:]) + 1
        )
        self._lead = self._model.encode(loner)
        if not self._lead or spelled[self._lead[-1]] != loner.encode():
            raise ValueError("the model must keep every byte of a text")
        self._divider = self._lead[-1], loner

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if byte := re.fullmatch("<0x([0-9A-F]{2})>", piece):
            return bytes.fromhex(byte[1])
        return piece.replace(_PIECE_SPACE, " ").encode()

    def _ids(self, text: str) -> np.ndarray:
        """The divider goes first, to take the space that the model puts before every text."""
        return np.array(
            self._model.encode(self._divider[1] + text)[len(self._lead) :], TOKEN_ID
        )
