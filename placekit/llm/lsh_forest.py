"""A MinHash LSH forest over word shingles (Bawa et al., "LSH Forest", 2005).

Each tree labels a text with a sequence of MinHash values. Sorting by label forms a prefix trie, in
which texts with a common prefix are adjacent. Two texts with Jaccard similarity s share a prefix
of depth d with probability s^d, so a shorter prefix increases recall at the cost of more false
positives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, posexplode, xxhash64

from placekit.llm.arrays import sizes_to_offsets, concat_ranges, mix64, to_lists
from placekit.llm.buckets import drop_singleton_buckets
from placekit.llm.texts import split_words, word_hashes

LABELS_TYPE = "array<struct<trunk: long, branch: int>>"
# The low bits of a bucket ID hold the tree index.
TREE_MASK = 0xFF

# A label is a trunk (the prefix that must always match) followed by this many one-byte levels.
_BRANCH_LEVELS = 3
_LONGEST_TRUNK = 8
# Increases of fewer candidate pairs than this are ignored when choosing depths.
_NOTABLE_PAIRS = 10_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Forest:
    """An LSH forest configured with a similarity threshold and a recall target.

    ``target_recall`` is the probability of finding a pair whose similarity is exactly
    ``threshold``. Recall is higher for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 24
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.trees > TREE_MASK
        ):
            raise ValueError(
                f"need words, a threshold in (0, 1] and up to {TREE_MASK} trees"
            )
        if self.recall([1] * self.trees) < self.target_recall:
            raise ValueError(
                "so few trees cannot reach the target recall at this threshold"
            )

    def recall(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold collides in any tree at ``depths``."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    @property
    def trunk(self) -> int:
        """The minimum prefix depth: one less than the largest uniform depth meeting the target."""
        depths = range(1, _LONGEST_TRUNK + 2)
        max_depth = max(
            d for d in depths if self.recall([d] * self.trees) >= self.target_recall
        )
        return max(1, max_depth - 1)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all lowercased word shingles and each text's offset.

        A text that is empty or shorter than ``shingle_words`` yields a single shingle.
        """
        words = split_words(texts)
        sizes = np.diff(words.offsets)
        starts = sizes_to_offsets(np.maximum(sizes, self.shingle_words))
        vocab_hashes = word_hashes(pc.utf8_lower(words.vocabulary))
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], sizes)] = vocab_hashes[words.positions]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for i in range(self.shingle_words):
            shingle_hashes *= _MULTIPLIER
            shingle_hashes += padded[i : i + len(shingle_hashes)]
        counts = np.diff(starts) - self.shingle_words + 1
        return mix64(
            shingle_hashes[concat_ranges(starts[:-1], counts)]
        ), sizes_to_offsets(counts)

    def labels(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash label for every tree."""
        shingles, offsets = self.shingles(texts)
        trunk_depth = self.trunk
        shape = (trunk_depth + _BRANCH_LEVELS, self.trees)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        factors = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1
        )
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = np.empty((*shape, len(texts)), np.uint64)
        for idx in np.ndindex(shape):
            np.multiply(values, factors[idx], out=permuted)
            minhashes[idx] = np.minimum.reduceat(permuted, offsets[:-1])
        prefix, branch = np.zeros((2, self.trees, len(texts)), np.uint64)
        for level in minhashes[:trunk_depth]:
            prefix = mix64(prefix + level)
        for level in minhashes[trunk_depth:]:
            branch = branch << 8 | mix64(level) >> 56
        fields = [prefix.T.ravel().view(np.int64), branch.T.ravel().astype(np.int32)]
        labels = pa.StructArray.from_arrays(fields, ["trunk", "branch"])
        return to_lists(labels, np.arange(len(texts) + 1) * self.trees)

    def buckets(self, texts: DataFrame) -> DataFrame:
        """Assign staged texts (``node``, ``length``, ``labels``) to a ``bucket`` in each tree.

        A bucket is a label prefix at the depth chosen for its tree. Texts that do not share a
        trunk with any other text are dropped.
        """
        labels_df = texts.select(
            "node", "length", posexplode("labels").alias("tree", "label")
        )
        labels_df = labels_df.select(
            _tag_with_tree(col("label.trunk"), col("tree")).alias("bucket"),
            "label.branch",
            "node",
            "length",
        )
        trie_df = drop_singleton_buckets(labels_df, "branch")
        trie_df = trie_df.withColumn(
            "tree", col("bucket").bitwiseAND(TREE_MASK).cast("int")
        )
        depths = self.choose_depths(self._candidate_pairs(trie_df), texts.count())
        trie_df = trie_df.withColumn("depth", get(lit(depths), "tree"))
        return trie_df.select(self._prefix().alias("bucket"), "node", "length")

    def choose_depths(
        self, pair_counts: Mapping[tuple[int, int], float], texts: int
    ) -> list[int]:
        """Reduce the trees' prefix depths one level at a time until the target recall is met.

        ``pair_counts`` maps (tree, depth) to the number of candidate pairs. Trees are shortened
        round-robin, but a tree is deferred if its next step would add many candidates, for example
        because of shared boilerplate.
        """
        depths = [self.trunk + _BRANCH_LEVELS] * self.trees
        min_depth = self.trunk

        def cost(tree: int) -> tuple[float, int]:
            added_pairs = pair_counts.get(
                (tree, depths[tree] - 1), 0
            ) - pair_counts.get((tree, depths[tree]), 0)
            return added_pairs // max(texts, _NOTABLE_PAIRS), -depths[tree]

        while self.recall(depths) < self.target_recall:
            depths[
                min(
                    (tree for tree in range(self.trees) if depths[tree] > min_depth),
                    key=cost,
                )
            ] -= 1
        return depths

    def _candidate_pairs(self, trie_df: DataFrame) -> dict[tuple[int, int], float]:
        depths = lit(list(range(self.trunk, self.trunk + _BRANCH_LEVELS + 1)))
        prefixes_df = trie_df.withColumn("depth", explode(depths))
        sizes_df = prefixes_df.groupBy("tree", "depth", self._prefix()).count()
        pair_counts_df = sizes_df.groupBy("tree", "depth").agg(
            expr("sum(count / 2 * (count - 1))")
        )
        return {(tree, depth): count for tree, depth, count in pair_counts_df.collect()}

    def _prefix(self) -> Column:
        branch_prefix = expr(
            f"shiftright(branch, 8 * ({self.trunk + _BRANCH_LEVELS} - depth))"
        )
        return _tag_with_tree(xxhash64("bucket", branch_prefix), col("tree"))


def _tag_with_tree(hash_col: Column, tree_col: Column) -> Column:
    return hash_col.bitwiseAND(~TREE_MASK).bitwiseOR(tree_col)
