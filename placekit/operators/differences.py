"""Diff two versions of a register without shuffling the unchanged parts.

The key hash space is split recursively into ranges, as in a Merkle tree. A range's digest is the
sum of its old entry hashes minus the sum of its new ones, so it supports partial aggregation and
is zero where nothing changed. Only ranges with a nonzero digest are expanded at each level, and
only the entries in the final ranges are compared field by field.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    to_json,
    transform,
    xxhash64,
)

from placekit.functions.text import blank_if_missing, quoted, text_array
from placekit.operators.frames import checkpoint, materialize_with_metrics
from placekit.operators.ordering import (
    group_size,
    with_row_number,
    with_window_measures,
    rows_before,
)
from placekit.session import get_broadcast_threshold

# Number of additional key hash bits used at each level of the tree.
_LEVEL_BITS = 12
# Stop splitting at this average number of entries per range. Single-hash ranges count as empty.
_LEAF_ENTRIES = 8
# Estimated size of one range in a broadcast hash table.
_BYTES_PER_RANGE = 32


class Comparison:
    """Row-level diff between the ``old`` and ``new`` entries, each identified by ``row_id``.

    All other columns are compared as exact strings. Missing values, and columns absent from one
    side, count as ''. Identical entries are matched one-to-one, lowest ids first. Of the rest, the
    k-th old and k-th new entry with the same ``key`` form a changed entry, and any unpaired entries
    are reported as removed or added.
    """

    def __init__(self, old: DataFrame, new: DataFrame, key: str = "facility_id"):
        self._key = key
        self._columns = sorted({*old.columns, *new.columns} - {"row_id"})
        entries = self._as_entries(old, False).union(self._as_entries(new, True))
        candidates, self._entries = _entries_in_differing_ranges(entries)
        unmatched = with_row_number(
            _uncancelled(candidates), ["key", "is_new"], ["row_id"], "slot"
        )
        old, new = (
            unmatched.where(col("is_new") == is_new).selectExpr(
                "key", "slot", f"row_id AS {side}_row_id", f"fields AS {side}_fields"
            )
            for side, is_new in (("old", False), ("new", True))
        )
        self._pairs = checkpoint(old.join(new, ["key", "slot"], "full"))

    def changes(self) -> DataFrame:
        """Return one row per 'added', 'removed' or 'changed' entry, with ``changed_columns``."""
        return self._pairs.select(
            "old_row_id",
            "new_row_id",
            col("key").alias(self._key),
            expr(
                "nvl2(old_fields, nvl2(new_fields, 'changed', 'removed'), 'added') AS change"
            ),
            coalesce(self._differing()["column"], array()).alias("changed_columns"),
        )

    def changed_fields(self) -> DataFrame:
        """Return one row per entry and changed ``column``, with ``old_value`` and ``new_value``."""
        key = col("key").alias(self._key)
        return self._pairs.select(
            "old_row_id", "new_row_id", key, inline(self._differing())
        )

    def counts(self) -> DataFrame:
        """Return one row of ``added``, ``removed``, ``changed`` and ``equal`` entry counts."""
        count_exprs = (
            f"count_if(change = '{kind}') {kind}"
            for kind in ("added", "removed", "changed")
        )
        equal_count = expr(f"({self._entries}L - added - removed) div 2 - changed")
        return self.changes().selectExpr(*count_exprs).withColumn("equal", equal_count)

    def _as_entries(self, register: DataFrame, is_new: bool) -> DataFrame:
        values = (
            quoted(name) if name in register.columns else "NULL"
            for name in self._columns
        )
        values = expr(f"array({', '.join(f'string({value})' for value in values)})")
        return register.select(
            col("row_id").cast("bigint"),
            lit(is_new).alias("is_new"),
            blank_if_missing(col(quoted(self._key)).cast("string")).alias("key"),
            transform(values, lambda value: blank_if_missing(value)).alias("fields"),
        )

    def _differing(self) -> Column:
        fields = arrays_zip(
            text_array(self._columns).alias("column"),
            col("old_fields").alias("old_value"),
            col("new_fields").alias("new_value"),
        )
        return F.filter(fields, lambda field: field["old_value"] != field["new_value"])


def _entries_in_differing_ranges(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return the entries in hash ranges that differ between versions, and the total entry count.

    The traversal stops early if the differing ranges exceed the broadcast threshold.
    """
    entries = entries.withColumn("place", xxhash64("key"))
    hash_cols = {
        f"lane{seed}": xxhash64(lit(seed), to_json("fields")) for seed in range(2)
    }
    hashes, entry_metrics = materialize_with_metrics(
        entries.withColumns(hash_cols).select("place", "is_new", *hash_cols)
    )
    digests = [
        expr(f"sum(if(is_new, -1, 1) * {name}::decimal(19)) AS {name}")
        for name in hash_cols
    ]
    candidates = entries
    splittable_count = expr("if(min(place) = max(place), 0, count(*)) AS mixed")
    for bits in range(_LEVEL_BITS, 64, _LEVEL_BITS):
        prefix = shiftrightunsigned("place", 64 - bits)
        ranges = hashes.groupBy(prefix.alias("range")).agg(*digests, splittable_count)
        ranges, range_metrics = materialize_with_metrics(
            ranges.where("lane0 != 0 OR lane1 != 0"), mixed=F.sum("mixed")
        )
        if range_metrics["rows"] * _BYTES_PER_RANGE > get_broadcast_threshold(
            entries.sparkSession
        ):
            break
        ranges = broadcast(ranges.select("range"))
        candidates, hashes = (
            df.join(ranges, prefix == col("range"), "left_semi")
            for df in (entries, hashes)
        )
        if range_metrics["mixed"] <= _LEAF_ENTRIES * range_metrics["rows"]:
            break
    return candidates, entry_metrics["rows"]


def _uncancelled(entries: DataFrame) -> DataFrame:
    """Apply EXCEPT ALL in both directions, keeping the highest row ids among identical entries."""
    with_counts = with_window_measures(
        entries,
        ["place", "fields"],
        ["is_new", "row_id"],
        before=rows_before(),
        olds=replace(group_size(), value=expr("int(NOT is_new)")),
        news=replace(group_size(), value=expr("int(is_new)")),
    )
    unmatched = with_counts.where("if(is_new, before - olds >= olds, before >= news)")
    return unmatched.select("key", "is_new", "row_id", "fields")
