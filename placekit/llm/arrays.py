"""Utilities for ragged NumPy arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHED_VALUES = 1 << 14
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order and the per-key sums of each value array."""
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_sorted(known: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted array ``known``, or -1 if absent."""
    if not len(known):
        return np.full(len(queries), -1)
    # Searching in ascending order is much faster when the array does not fit in the CPU cache.
    order = np.argsort(queries) if len(known) > _CACHED_VALUES else slice(None)
    queries, positions = queries[order], np.empty(len(queries), np.intp)
    candidates = np.minimum(np.searchsorted(known, queries), len(known) - 1)
    positions[order] = np.where(known[candidates] == queries, candidates, -1)
    return positions


class HashIndex:
    """Linear-probing hash table with a low load factor for distinct, unsorted 64-bit integers."""

    def __init__(self, known: np.ndarray):
        # Empty slots hold -1, so append a sentinel to ensure that -1 is always a valid index.
        self._known = np.append(known, np.int64(0))
        self._bits = (3 * len(known) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(known), dtype=np.int32)
        slots = self._first_slots(known)
        while len(pending):
            existing = self._slots[slots]
            self._slots[slots] = np.where(existing < 0, pending, existing)
            collisions = np.flatnonzero(self._slots[slots] != pending)
            pending = pending[collisions]
            slots = slots[collisions] + 1 & len(self._slots) - 1

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query value in ``known``, or -1 if absent."""
        slots = self._first_slots(queries)
        positions = self._slots[slots].astype(np.intp)
        pending = np.flatnonzero((positions >= 0) & (self._known[positions] != queries))
        while len(pending):
            slots[pending] = next_slots = slots[pending] + 1 & len(self._slots) - 1
            positions[pending] = candidates = self._slots[next_slots]
            pending = pending[
                (candidates >= 0) & (self._known[candidates] != queries[pending])
            ]
        return positions

    def _first_slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(
            np.int64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly with the bijective SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(binaries: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array with no nulls into flat ``dtype`` values and offsets."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, binaries.offset * 8)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def argsort_by_shard(shard: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small shard ids, downcast so that NumPy uses radix sort."""
    return np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )


def pack_by_shard(shard: np.ndarray, **columns: np.ndarray) -> dict:
    """Pack entries into one row of lists per ``shard``, which greatly reduces shuffle cost."""
    order = argsort_by_shard(shard)
    offsets = run_offsets(shard[order])
    lists = {name: to_lists(values[order], offsets) for name, values in columns.items()}
    return {"shard": shard[order[offsets[:-1]]], **lists}
