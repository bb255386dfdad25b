"""Tests for which pairs are compared when an oversized cell is split into tiles."""

from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, lit

from placekit.llm import buckets

NODES = range(120)


@pytest.fixture(scope="module")
def items(spark):
    members = spark.range(len(NODES)).selectExpr(
        "7L bucket", "id node", "1 length", "true indexed"
    )
    return buckets.assign_cells(members, block_rows=10)


def count_pairs(block_assignments):
    def list_pairs(tiles):
        rows = tiles.rows.to_pylist()
        pairs = [
            sorted([left["node"], right["node"]])
            for start, end in pairwise(tiles.offsets)
            for left, right in combinations(rows[start:end], 2)
            if sorted([left["block"], right["block"]]) == [left["low"], left["high"]]
        ]
        return {"pairs": [[[-1, -1], *pairs]]}

    results = buckets.compare_in_tiles(
        block_assignments, list_pairs, "pairs array<array<long>>"
    ).collect()
    return Counter(tuple(pair) for row in results for pair in row.pairs[1:])


def test_each_pair_is_compared_exactly_once(items):
    assert count_pairs(buckets.assign_all_pairs_blocks(items)) == Counter(
        combinations(NODES, 2)
    )


def test_first_pass_compares_all_items_with_first_block(items):
    block_assignments = buckets.assign_first_pass_blocks(items)
    first_block = {row.node for row in block_assignments.where("block = 0").collect()}
    assert 0 < len(first_block) < 30
    assert count_pairs(block_assignments) == Counter(
        pair for pair in combinations(NODES, 2) if first_block & set(pair)
    )


@pytest.mark.parametrize("still_open", [0, 25, len(NODES)])
def test_only_pairs_with_an_open_item_are_compared(items, still_open):
    oversized_cells = buckets.explode_oversized_cells(items).withColumn(
        "is_open", col("node") < still_open
    )
    expected = Counter(pair for pair in combinations(NODES, 2) if pair[0] < still_open)
    assert (
        count_pairs(
            buckets.assign_open_item_blocks(oversized_cells, lit(1), block_rows=10)
        )
        == expected
    )
