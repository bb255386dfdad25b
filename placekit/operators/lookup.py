"""Lookup joins for data with skewed join keys.

A table is broadcast only after its size has been measured. Above the broadcast threshold,
the rows are shuffled once and each hot key is salted across as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from placekit.functions.text import quoted
from placekit.operators.frames import materialize_with_metrics
from placekit.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_max_task_rows,
)

# Summary column holding the row count for each key.
GROUP_ROWS = "_group_rows"
# Caps the number of hot keys: a hot key must have more than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
# Estimated hash table overhead per column in bytes, excluding the value itself.
_COLUMN_OVERHEAD = 32
# Column that uniquely identifies materialized rows, including duplicates.
SERIAL = "_serial"
# Estimated hash table bytes for a 64-bit bitmap word and its index.
_WORD_BYTES = 2 * (_COLUMN_OVERHEAD + 8)


class GroupSummary:
    """One row per key, prepared for joining. :data:`GROUP_ROWS` holds each key's row count."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self.table, self._join, metrics = _checkpoint_and_choose_join(
            table, joined=F.sum(GROUP_ROWS)
        )
        self._rows_per_salt = max(
            get_max_task_rows(table.sparkSession), metrics["joined"] // _MAX_HOT_KEYS
        )

    def onto(self, rows: DataFrame) -> DataFrame:
        """Left join the summary columns onto ``rows`` using null-safe key equality."""
        if self._join == "broadcast":
            return _null_safe_left_join(
                rows, broadcast(self.table.drop(GROUP_ROWS)), self._keys
            )
        num_salts = f"greatest(ceil({GROUP_ROWS} / {self._rows_per_salt}), 1)"
        hot_keys = self.table.selectExpr(*self._keys, f"{num_salts} AS _salts").where(
            "_salts > 1"
        )
        id_cols = ["row_id"] if "row_id" in rows.columns else map(quoted, rows.columns)
        salt = pmod(xxhash64(*id_cols), coalesce("_salts", lit(1)))
        salted = _null_safe_left_join(rows, broadcast(hot_keys), self._keys).withColumn(
            "_salt", salt
        )
        replicated = self.table.selectExpr(
            f"* EXCEPT ({GROUP_ROWS})",
            f"explode(sequence(0, {num_salts} - 1)) AS _salt",
        )
        joined = _null_safe_left_join(
            salted, replicated.hint(self._join), [*self._keys, "_salt"]
        )
        return joined.drop("_salt", "_salts")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, min_rows: int = 1
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one task.

    Groups smaller than ``min_rows`` get nulls, which keeps the join small when most keys
    are unique. ``rows`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    summary = rows.groupBy(*keys).agg(count("*").alias(GROUP_ROWS), *aggregates)
    return GroupSummary(summary.where(f"{GROUP_ROWS} >= {min_rows}"), keys).onto(rows)


def path_sections(depth: int, shortest: int = 1) -> list[str]:
    """Return one section predicate per path length for a :class:`Lookup` keyed by path."""
    return [f"size(key) = {length}" for length in range(shortest, depth + 1)]


class _ProbeSpec(NamedTuple):
    """The key expression, section predicate and output column for one lookup."""

    key: str
    section: str
    value: str


class Lookup:
    """A reusable lookup table with the columns ``key`` (unique) and ``value``.

    ``sections`` are predicates on ``key``, such as one per place level. If the table is too large
    to broadcast, its smallest sections are still broadcast while their combined size fits the
    threshold. Those sections contain the most frequent keys.
    """

    def __init__(self, table: DataFrame, sections: Sequence[str] = ()):
        table = table.select("key", "value")
        size_exprs = {
            f"section{i}": expr(f"sum(if({section}, {_row_bytes_sql(table)}, 0))")
            for i, section in enumerate(sections)
        }
        self._table, self._join, metrics = _checkpoint_and_choose_join(
            table, **size_exprs
        )
        self.entries: int = metrics["rows"]
        by_size = sorted(zip((metrics[name] for name in size_exprs), sections))
        totals = accumulate(size for size, _ in by_size)
        threshold = get_broadcast_threshold(table.sparkSession)
        self._small = {
            section
            for (_, section), total in zip(by_size, totals)
            if total <= threshold
        }

    def is_broadcast(self, section: str) -> bool:
        """Return whether lookups in ``section`` use a broadcast join."""
        return self._join == "broadcast" or section in self._small

    def probe(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        output_col: str,
        sections: Sequence[str] = (),
        made_from: str | None = None,
        are_distinct: bool = False,
    ) -> DataFrame:
        """Add the array ``output_col`` with one value per key expression, null if unmatched.

        ``sections`` gives the section to search for each key. For a large table, only distinct
        key combinations are looked up, and the input rows are shuffled once. If all keys derive
        from one column, pass it as ``made_from`` to shuffle it instead of the keys. Set
        ``are_distinct`` to join rows directly if their key combinations are unique or nearly so.
        """
        key_sections = enumerate(zip_longest(keys, sections, fillvalue="true"))
        probes = [
            _ProbeSpec(key, section, f"_value{i}") for i, (key, section) in key_sections
        ]
        if self._join == "broadcast":
            for spec in probes:
                rows = _join_lookup_value(rows, spec, broadcast(self._table))
        else:
            shuffle_probes = [
                spec for spec in reversed(probes) if spec.section not in self._small
            ]
            if not shuffle_probes or are_distinct or rows.isStreaming:
                rows = self._joined(rows, shuffle_probes)
            else:
                rows = self._joined_by_combination(rows, shuffle_probes, made_from)
            rows = self._joined(
                rows, [spec for spec in probes if spec not in shuffle_probes]
            )
        value_cols = ", ".join(spec.value for spec in probes)
        return rows.selectExpr(
            f"* EXCEPT ({value_cols})", f"array({value_cols}) AS {output_col}"
        )

    def along_path(
        self,
        rows: DataFrame,
        path: str,
        depth: int,
        output_col: str,
        shortest: int = 1,
        are_distinct: bool = False,
    ) -> DataFrame:
        """Look up each prefix of the array ``path``, which has at most ``depth`` elements."""
        prefixes = [
            *(f"slice({path}, 1, {length})" for length in range(shortest, depth)),
            path,
        ]
        sections = path_sections(depth, shortest)
        joined = self.probe(rows, prefixes, output_col, sections, path, are_distinct)
        return joined.withColumn(
            output_col, expr(f"slice({output_col}, 1, size({path}) + {1 - shortest})")
        )

    def _joined(self, rows: DataFrame, probes: Sequence[_ProbeSpec]) -> DataFrame:
        for spec in probes:
            join_hint = "broadcast" if spec.section in self._small else self._join
            rows = _join_lookup_value(
                rows, spec, self._table.where(spec.section).hint(join_hint)
            )
        return rows

    def _joined_by_combination(
        self, rows: DataFrame, probes: Sequence[_ProbeSpec], made_from: str | None
    ) -> DataFrame:
        key_exprs = {}
        if not made_from:
            key_exprs = {f"_wanted{i}": expr(spec.key) for i, spec in enumerate(probes)}
            probes = [spec._replace(key=name) for spec, name in zip(probes, key_exprs)]
        keyed = rows.withColumns(key_exprs)
        join_keys = list(key_exprs) or [made_from]
        key_counts = keyed.groupBy(*join_keys).agg(count("*").alias(GROUP_ROWS))
        return (
            GroupSummary(self._joined(key_counts, probes), join_keys)
            .onto(keyed)
            .drop(*key_exprs)
        )


def with_serials(rows: DataFrame) -> DataFrame:
    """Add :data:`SERIAL`. The ids are stable only after the rows are staged or checkpointed."""
    return rows.withColumn(SERIAL, monotonically_increasing_id())


def filter_by_serials(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the rows whose :data:`SERIAL` is in ``selected``, then drop that column.

    The selection is encoded as a bitmap with one bit per row, so it can be broadcast to filter
    tens of millions of wide rows without shuffling them.
    """
    bitmap, join_hint, _ = _checkpoint_and_choose_join(_build_bitmap(selected, SERIAL))
    return rows.join(bitmap.hint(join_hint), _has_bit(SERIAL), "left_semi").drop(SERIAL)


def join_by_serial(rows: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Left join ``value_col`` onto rows by :data:`SERIAL`, which must be unique in ``values``.

    The values of 64 rows are packed into one map, so small values can be broadcast to
    millions of wide rows. The serial column is dropped.
    """
    word, bit = _word_and_bit(SERIAL)
    value_map = expr(f"map_from_entries(collect_list(({bit}, {value_col}))) AS _values")
    packed, join_hint, _ = _checkpoint_and_choose_join(
        values.groupBy(expr(f"{word} AS _word")).agg(value_map)
    )
    joined = rows.join(packed.hint(join_hint), expr(f"{word} = _word"), "left")
    return joined.withColumn(value_col, expr(f"_values[{bit}]")).drop(
        "_word", "_values", SERIAL
    )


def bloom_prefilter(rows: DataFrame, key: str, filter_keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in the ``key`` column of ``filter_keys``, plus false positives.

    The Bloom filter is sized to fit the broadcast threshold, so the rows are not shuffled.
    The false positive rate rises as the filter fills.
    """
    num_bits = get_broadcast_threshold(rows.sparkSession) // _WORD_BYTES * 64
    if not num_bits:
        return rows
    probe_hash, build_hash = (
        f"pmod(xxhash64({name}), {num_bits}L)" for name in (key, "key")
    )
    return rows.join(
        broadcast(_build_bitmap(filter_keys, build_hash)),
        _has_bit(probe_hash),
        "left_semi",
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that would produce too many rows for one task.

    For each hot key, left rows are spread across salts and right rows are replicated per salt.
    """
    all_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    key_counts = all_keys.groupBy(*keys).agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    spark = left.sparkSession
    num_salts = f"least(lefts, ceil(lefts / {get_max_task_rows(spark)} * rights), {get_shuffle_partitions(spark)})"
    hot_keys = key_counts.selectExpr(*keys, f"{num_salts} AS _salts").where(
        "_salts > 1"
    )
    hot_keys, metrics = materialize_with_metrics(
        hot_keys.orderBy(desc("_salts"), *keys).limit(_MAX_HOT_KEYS)
    )
    if not metrics["rows"]:
        return left.join(right.hint("merge"), list(keys))
    num_salts, row_hash = coalesce("_salts", lit(1)), xxhash64(
        *map(quoted, left.columns)
    )
    salted_left, replicated_right = (
        rows.join(broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for rows, salt in (
            (left, pmod(row_hash, num_salts)),
            (right, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def _word_and_bit(position: str) -> tuple[str, str]:
    return f"shiftright({position}, 6)", f"int({position} & 63)"


def _build_bitmap(rows: DataFrame, position: str) -> DataFrame:
    word, bit = _word_and_bit(position)
    bits = expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    return rows.groupBy(expr(f"{word} AS _word")).agg(bits)


def _has_bit(position: str) -> Column:
    word, bit = _word_and_bit(position)
    return expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1")


def _checkpoint_and_choose_join(
    table: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, str, dict]:
    """Checkpoint a table and choose a join strategy based on its size.

    Use a broadcast join if the table fits the broadcast threshold, a shuffle hash join if an
    average partition does, and otherwise a sort-merge join, which can spill to disk.
    """
    table, metrics = materialize_with_metrics(
        table, bytes=expr(f"sum({_row_bytes_sql(table)})"), **metric_exprs
    )
    threshold = get_broadcast_threshold(table.sparkSession)
    num_partitions = get_shuffle_partitions(table.sparkSession)
    if metrics["bytes"] <= threshold:
        return table, "broadcast", metrics
    return (
        table,
        "shuffle_hash" if metrics["bytes"] <= threshold * num_partitions else "merge",
        metrics,
    )


def _row_bytes_sql(table: DataFrame) -> str:
    sizes = " + ".join(
        _value_bytes_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    return f"{_COLUMN_OVERHEAD * len(table.columns)}L + {sizes}"


def _value_bytes_sql(value: str, dtype: DataType) -> str:
    """Build SQL to estimate a value's byte size. Only deeply nested values are cast to string."""
    if isinstance(dtype, StructType):
        return " + ".join(
            _value_bytes_sql(f"{value}.{quoted(f.name)}", f.dataType) for f in dtype
        )
    if isinstance(dtype, (StringType, BinaryType)):
        return f"nvl(octet_length({value}), 0)"
    if isinstance(dtype, AtomicType):
        return "8"
    if isinstance(dtype, ArrayType) and isinstance(
        dtype.elementType, (StringType, NumericType)
    ):
        text = f"concat_ws('', {value})" if dtype.elementType == StringType() else "''"
        return f"nvl(8L * array_size({value}), 0) + octet_length({text})"
    return f"nvl(octet_length(string({value})), 0)"


def _null_safe_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe key equality, preserving the column order of ``rows``."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return rows.join(table.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )


def _join_lookup_value(
    rows: DataFrame, spec: _ProbeSpec, table: DataFrame
) -> DataFrame:
    entries = table.toDF("_entry_key", spec.value)
    return rows.join(entries, expr(f"{spec.key} = _entry_key"), "left").drop(
        "_entry_key"
    )
