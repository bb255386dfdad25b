"""Varint (LEB128) encoding for tables of mostly small integers, with one binary value per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from placekit.llm.arrays import from_binaries, sizes_to_offsets, to_binaries

_BITS, _LOW, _MORE = 7, 0x7F, 0x80
_SIZE_BYTES = 4


def encode_varints(entries: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode the columns of 64-bit ``entries`` as varints, one binary value per offset range."""
    values = entries.T.ravel().view(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(_BITS, int(values.max(initial=0)).bit_length(), _BITS):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _MORE
        pending = np.flatnonzero(values > _LOW)
        positions = positions[pending] + 1
        values = values[pending] >> _BITS
    data[byte_offsets[1:] - 1] &= _LOW
    return to_binaries(data, byte_offsets[offsets * len(entries)])


def decode_varints(
    binaries: pa.Array | pa.ChunkedArray, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a ``(num_fields, n)`` array, and return it with each input's offset."""
    if not len(binaries):
        return np.empty((num_fields, 0), np.int64), np.zeros(1, np.int64)
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    data, offsets = from_binaries(binaries, np.uint8)
    bounds = np.append(0, np.flatnonzero(data < _MORE) + 1)
    byte = data[bounds[:-1]]
    values = (byte & _LOW).astype(np.uint64)
    pending = np.flatnonzero(byte > _LOW)
    byte_index = 1
    while len(pending):
        byte = data[bounds[pending] + byte_index]
        values[pending] |= (byte & _LOW).astype(np.uint64) << _BITS * byte_index
        pending = pending[byte > _LOW]
        byte_index = byte_index + 1
    return (
        values.view(np.int64).reshape(-1, num_fields).T,
        np.searchsorted(bounds, offsets) // num_fields,
    )


def compressed(data: bytes) -> bytes:
    """Compress varints with zstd, which adds the entropy coding that a shuffle's LZ4 lacks."""
    return len(data).to_bytes(_SIZE_BYTES) + pa.compress(data, "zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    """Decompress the output of :func:`compressed`."""
    size = int.from_bytes(data[:_SIZE_BYTES])
    return pa.decompress(data[_SIZE_BYTES:], size, "zstd", asbytes=True)


def encode_sorted_table(entries: np.ndarray, num_keys: int) -> bytes:
    """Sort and encode a large table in about half the bytes of :func:`encode_varints`.

    Input order is not preserved: entries are sorted by their first ``num_keys`` fields, with the
    last as the primary sort key. A key is delta-encoded against the previous entry as long as all
    higher-priority keys are unchanged. Fields are then stored in columnar order and compressed.
    """
    encoded = entries.take(np.lexsort(entries[:num_keys].view(np.uint64)), axis=1)
    has_same_prefix = np.ones_like(encoded[0, 1:], bool)
    for key in encoded[:num_keys][::-1]:
        deltas = np.diff(key)
        np.copyto(key[1:], deltas, where=has_same_prefix)
        has_same_prefix &= deltas == 0
    data = b"".join(
        encode_varints(row[None], np.array([0, len(row)]))[0].as_py() for row in encoded
    )
    return compressed(data)


def decode_sorted_table(table: bytes, num_fields: int, num_keys: int) -> np.ndarray:
    """Decode the output of :func:`encode_sorted_table`, returning the entries in sorted order."""
    entries = decode_varints(pa.array([decompressed(table)]), 1)[0].reshape(
        num_fields, -1
    )
    is_restart = np.arange(entries.shape[1]) == 0
    for key in entries[:num_keys][::-1]:
        restarts = np.flatnonzero(is_restart)
        sums = np.cumsum(key)
        is_restart |= key != 0
        key[:] = sums - (sums - key)[restarts].repeat(
            np.diff(restarts, append=len(key))
        )
    return entries
