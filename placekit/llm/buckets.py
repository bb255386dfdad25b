"""Co-locate hash bucket members for comparison without materialising candidate pairs.

A ``node`` is an item with a unique id that belongs to several buckets. Similar items share many
buckets, so buckets with the same minimum node are merged into one *cell*, and each member is
shuffled to it once. Large cells are split into *blocks*. Each pair of blocks forms a *tile*: a
bounded unit of work that can run in any task.

The number of tiles is quadratic in cell size. When one match is enough to resolve an item, most
tiles can be skipped. A first pass compares every block with a single block, resolving most of a
near-duplicate cluster. Only unresolved (*open*) items are then compared with the rest of the cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from placekit.llm.arrays import run_offsets
from placekit.llm.frames import salted_join, stage
from placekit.llm.workers import map_batches

# Approximate maximum characters per block, regardless of item count.
_BLOCK_CHARACTERS = 3 << 20
_TILE = ("cell", "low", "high")


class Tiles(NamedTuple):
    """A batch of complete tiles and their row offsets.

    A tile pairs each row whose ``block`` is ``low`` with each row whose ``block`` is
    ``high``. The two may be the same block.
    """

    rows: pa.RecordBatch
    offsets: np.ndarray


def drop_singleton_buckets(entries: DataFrame, *order: str) -> DataFrame:
    """Sort entries by ``bucket`` and ``order``, and drop nearly all single-entry buckets.

    Range partition boundaries can fall inside a bucket, which spreads hot buckets across tasks.
    The first and last entries of each batch are kept, since their neighbours are in other batches.
    """
    ordered = entries.repartitionByRange("bucket", *order, "node")
    ordered = ordered.sortWithinPartitions("bucket", *order)
    return stage(map_batches(ordered, _filter_adjacent_duplicates, entries.schema))


def assign_cells(members: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``node`` that shares a bucket, with a ``seats`` list of (bucket, cell, blocks).

    ``members`` has ``bucket``, ``node``, the item's ``length`` and ``indexed``. A bucket is kept
    only if at least one member is indexed; non-indexed members only probe it.
    """
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("cell"),
        count("*").alias("size"),
        F.max("indexed").alias("any"),
    )
    buckets = stage(buckets.where("size > 1 AND any").drop("any"))
    joined = salted_join(members, buckets, "bucket", "size", "node")
    joined = stage(joined.select("bucket", "node", "length", "cell"))

    fraction = _block_fraction(col("length"), block_rows)
    cells = (
        joined.groupBy("cell", "node", "length")
        .count()
        .groupBy("cell")
        .agg(
            ceil(F.sum(fraction)).cast("int").alias("blocks"),
            F.sum("count").alias("size"),
        )
    )
    joined = salted_join(
        joined, stage(cells.where("blocks > 1")), "cell", "size", "node", "left"
    )
    assignment = struct("bucket", "cell", coalesce("blocks", lit(1)).alias("blocks"))
    return joined.groupBy("node").agg(collect_list(assignment).alias("seats"))


def assign_all_pairs_blocks(items: DataFrame) -> DataFrame:
    """Hash items into blocks so that each pair in a cell is compared in exactly one tile.

    Expands ``seats`` to one row per item and ``cell``. ``block`` is an index into the cell's
    ``blocks``, of which the first ``open_blocks`` are compared with every block.
    """
    cells = expr(
        "array_distinct(transform(seats, seat -> struct(seat.cell, seat.blocks)))"
    )
    block_cols = {
        "block": pmod(F.hash("node"), col("blocks")),
        "open_blocks": col("blocks"),
    }
    return items.select("*", inline(cells)).withColumns(block_cols)


def assign_first_pass_blocks(items: DataFrame) -> DataFrame:
    """Assign blocks for comparison with each cell's first block. Most cells have only one."""
    return assign_all_pairs_blocks(items).withColumn("open_blocks", lit(1))


def explode_oversized_cells(items: DataFrame) -> DataFrame:
    """Return one row per item and ``cell`` where :func:`assign_first_pass_blocks` skips pairs."""
    return (
        assign_all_pairs_blocks(items)
        .where("blocks > 1")
        .select(*items.columns, "cell")
    )


def assign_open_item_blocks(
    members: DataFrame, length: Column, block_rows: int
) -> DataFrame:
    """Assign blocks in oversized cells so that a pair is compared if either item ``is_open``."""
    members = stage(members)
    fraction = _block_fraction(length, block_rows)
    block_counts = (
        ceil(F.sum(when(col("is_open") == is_open, fraction).otherwise(0))).alias(name)
        for name, is_open in (("open_blocks", True), ("settled_blocks", False))
    )
    cells = members.groupBy("cell").agg(*block_counts, count("*").alias("members"))
    joined = salted_join(
        members, stage(cells.where("open_blocks > 0")), "cell", "members", "node"
    )
    block = """if(is_open, pmod(hash(node), open_blocks),
        open_blocks + pmod(hash(node), settled_blocks))"""
    return joined.selectExpr(
        "*", f"{block} AS block", "open_blocks + settled_blocks AS blocks"
    )


def compare_in_tiles(
    assignments: DataFrame, compare: Callable[[Tiles], dict], schema: str, *columns: str
) -> DataFrame:
    """Repartition block assignments by tile and apply ``compare`` to build the result columns."""
    partners = expr("sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)")
    rows = (
        assignments.withColumn("partner", explode(partners))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE, "block", "node", *columns)
    )

    def compare_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(compare(tiles)) for tiles in _iter_complete_tiles(batches)
        )

    return map_batches(
        rows.repartition(*_TILE).sortWithinPartitions(*_TILE), compare_all, schema
    )


def _block_fraction(length: Column, block_rows: int) -> Column:
    return greatest(lit(1 / block_rows), least(length / _BLOCK_CHARACTERS, lit(1)))


def _filter_adjacent_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        same_bucket = np.ones(len(buckets) + 1, bool)
        same_bucket[1:-1] = buckets[1:] == buckets[:-1]
        yield batch.filter(same_bucket[:-1] | same_bucket[1:])


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(rows[name].to_numpy() for name in _TILE))
        pending = [rows[offsets[-2] :]]
        if len(offsets) > 2:
            yield Tiles(rows[: offsets[-2]], offsets[:-1])
    for rows in pending:
        yield Tiles(rows, np.array([0, len(rows)]))
