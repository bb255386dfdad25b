"""Random-projection trees over a bounded set of unit vectors, searched with one priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np


def normalized(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows scaled by a power of two to avoid overflow, their norms and unit vectors."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.sqrt((scaled * scaled).sum(axis=1))
    return scaled, norms, (scaled / norms[:, None]).astype(np.float32)


class _Split(NamedTuple):
    normal: np.ndarray
    offset: float
    below: _Split | np.ndarray
    above: _Split | np.ndarray


class Forest:
    """A forest of random-projection trees over unit vectors.

    Each node projects its rows onto the line between two of them and splits at the median.
    """

    def __init__(
        self, unit_vectors: np.ndarray, num_trees: int, leaf_rows: int, seed: int = 0
    ):
        self._leaf_rows = max(1, leaf_rows)
        self._random = np.random.default_rng(seed)
        self._roots = [
            self._grow(unit_vectors, np.arange(len(unit_vectors)))
            for _ in range(num_trees)
        ]

    def file_away(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every leaf of every tree with the indices of the given vectors assigned to it."""
        stack = [(root, np.arange(len(unit_vectors))) for root in self._roots]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, _Split):
                is_above = unit_vectors[rows] @ node.normal > node.offset
                stack += [(node.above, rows[is_above]), (node.below, rows[~is_above])]
            else:
                yield node, rows

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all leaves, ordered by the sum of squared distances to the hyperplanes crossed."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), root) for root in self._roots]
        while queue:
            distance, _, node = heapq.heappop(queue)
            while isinstance(node, _Split):
                normal, offset, below, above = node
                margin = float(query.dot(normal)) - offset
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(
                    queue, (distance + margin * margin, next(tiebreaker), far_child)
                )
            yield node

    def leaves_needed(
        self, trials: np.ndarray, ground_truth: list[np.ndarray], recall: float
    ) -> int:
        """Return how many leaves the trial queries must probe to reach the given recall."""
        probe_counts = []
        for query, neighbours in zip(trials, ground_truth):
            missing = set(neighbours.tolist())
            for num_probes, leaf in enumerate(self.leaves(query), 1):
                found = missing.intersection(leaf.tolist())
                probe_counts += [num_probes] * len(found)
                missing -= found
                if not missing:
                    break
        return int(np.quantile(probe_counts or [1], recall, method="higher"))

    def _grow(self, vectors: np.ndarray, rows: np.ndarray) -> _Split | np.ndarray:
        if len(rows) <= self._leaf_rows:
            return rows
        node_vectors = vectors[rows]
        normal = np.subtract(*node_vectors[self._random.integers(len(rows), size=2)])
        if not np.linalg.norm(normal):
            normal = self._random.standard_normal(len(normal), np.float32)
        normal /= np.linalg.norm(normal)
        projections = node_vectors @ normal
        sort_order = np.lexsort((rows, projections))
        mid = len(rows) // 2
        offset = (
            float(projections[sort_order[mid - 1]] + projections[sort_order[mid]]) / 2
        )
        below = rows[sort_order[:mid]]
        above = rows[sort_order[mid:]]
        return _Split(
            normal, offset, self._grow(vectors, below), self._grow(vectors, above)
        )
