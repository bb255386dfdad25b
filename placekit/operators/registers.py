"""Upsert and merge rows into a facility register.

Files are logically applied in order but processed together, because the result of a
sequence of upserts depends only on the last file that contains each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    size,
    sort_array,
)

from placekit.functions.facilities import migrated_id
from placekit.functions.text import is_present, quoted
from placekit.operators.frames import (
    aggregate,
    checkpoint,
    materialize_with_metrics,
    union_all,
)
from placekit.operators.lookup import (
    GROUP_ROWS,
    Lookup,
    GroupSummary,
    with_group_aggregates,
)
from placekit.operators.ordering import (
    with_row_number,
    with_window_measures,
    rows_before,
)

_MAX_ID = 2**63 - 1


def file_order(rows: DataFrame) -> GroupSummary:
    """Compute each file's ``_batch``: its minimum row id, which sets the order files apply in."""
    files = rows.groupBy("source_file").agg(
        count("*").alias(GROUP_ROWS), F.min("row_id").alias("_batch")
    )
    return GroupSummary(files, ["source_file"])


class Upsert:
    """An upsert in which each ``_batch`` replaces all earlier rows with matching keys."""

    def __init__(
        self, incoming: DataFrame, stored: Sequence[DataFrame], keys: Sequence[str]
    ):
        key_tables = [
            incoming.select(*keys, "_batch"),
            *(rows.select(*keys) for rows in stored),
        ]
        key_summary = (
            union_all(key_tables)
            .groupBy(*keys)
            .agg(
                expr(f"count(*) AS {GROUP_ROWS}"),
                expr("bool_or(_batch IS NULL) AS _was_stored"),
                expr("min(_batch) AS _first"),
                expr("max(_batch) AS _last"),
            )
        )
        self._fates = GroupSummary(key_summary.where("_last IS NOT NULL"), keys)

    def mark(self, incoming: DataFrame) -> DataFrame:
        """Add ``_is_update`` (key predates the batch) and ``_survives`` (key's last batch)."""
        return self._fates.onto(incoming).selectExpr(
            "* EXCEPT (_was_stored, _first, _last)",
            "_was_stored OR _batch > _first AS _is_update",
            "_batch = _last AS _survives",
        )

    def untouched(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose key is not in any incoming batch."""
        return (
            self._fates.onto(stored)
            .where("_last IS NULL")
            .drop("_was_stored", "_first", "_last")
        )


def appended(
    entries: DataFrame,
    is_new: str,
    keep_gaps: bool = True,
    other_entries: DataFrame | None = None,
) -> DataFrame:
    """Checkpoint entries and add a ``_stored_id`` that orders new entries after existing ones.

    Existing entries keep their ``row_id``, and new entries keep their ``row_id`` order.
    ``keep_gaps`` avoids ranking the new entries by preserving the gaps between their ids, unless
    that would overflow. If ``entries`` is only part of a register, pass the remainder as
    ``other_entries`` so that new ids come after those too.
    """
    max_other_id = (
        None if other_entries is None else other_entries.agg(F.max("row_id")).first()[0]
    )
    entries, id_bounds = materialize_with_metrics(
        entries,
        last_kept=greatest(expr(f"max(if({is_new}, NULL, row_id))"), lit(max_other_id)),
        first=expr(f"min(if({is_new}, row_id, NULL))"),
        last=expr(f"max(if({is_new}, row_id, NULL))"),
    )
    if (
        keep_gaps
        and max(id_bounds["last_kept"], 0) + id_bounds["last"] - id_bounds["first"]
        < _MAX_ID
    ):
        offset_sql = f"row_id - ({id_bounds['first']}) + 1"
    else:
        new_entries = with_row_number(entries.where(is_new), [], ["row_id"], "_number")
        entries = union_all([entries.where(f"({is_new}) IS NOT TRUE"), new_entries])
        offset_sql = "_number"
    stored_id = expr(f"if({is_new}, {offset_sql} + ({id_bounds['last_kept']}), row_id)")
    return entries.withColumn("_stored_id", stored_id).drop("_number")


def pair_by_occurrence(
    stored: DataFrame, incoming: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_slot`` to both sides that pairs each key's k-th incoming and k-th stored row.

    Occurrences are numbered in ``row_id`` order, restarting for each ``_batch``. Only keys and ids
    are ranked, and only occurrences after the first are joined back. Each side is read twice.
    """
    batch_columns = ["_batch"] if "_batch" in incoming.columns else []
    sides = (
        stored.select(key, "row_id"),
        incoming.select(key, "row_id", *batch_columns),
    )
    ids = union_all(
        [rows.withColumn("_side", lit(side)) for side, rows in enumerate(sides)]
    )
    ranked = with_window_measures(
        ids, [key, "_side", *batch_columns], ["row_id"], value=rows_before()
    )
    slot_lookup = Lookup(
        ranked.where("value > 0").selectExpr("array(_side, row_id) AS key", "value")
    )
    slot = expr("coalesce(_slot[0], 0)")
    return tuple(
        slot_lookup.probe(rows, [f"array({side}, row_id)"], "_slot").withColumn(
            "_slot", slot
        )
        for side, rows in enumerate((stored, incoming))
    )


def merge_fields(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge incoming rows into the stored rows matched by :func:`pair_by_occurrence`.

    Non-null incoming fields overwrite stored values, and unmatched rows are inserted. If the
    incoming rows have a ``_batch`` column, batches are applied in order.

    In the result, ``row_id`` is null for inserted entries. ``_incoming_id`` is the id of the
    first row merged in, or null if no incoming row matched.
    """
    batch_columns = ["_batch"] if "_batch" in incoming.columns else []
    combined = union_all([stored, incoming.withColumn("_is_incoming", lit(True))])
    columns = combined.drop("_slot", "_is_incoming", *batch_columns).columns
    fields = [quoted(name) for name in columns if name not in ("row_id", key)]

    existing = combined.where("_is_incoming IS NULL")
    updates = combined.where("_is_incoming")
    if batch_columns:
        latest_non_null = (
            f"max_by({field}, nvl2({field}, _batch, NULL)) AS {field}"
            for field in fields
        )
        updates = aggregate(
            updates,
            [key, "_slot"],
            F.min("row_id").alias("row_id"),
            *map(expr, latest_non_null),
        )
    merged = (
        existing.alias("old")
        .join(updates.alias("new"), [key, "_slot"], "full")
        .selectExpr(
            "old.row_id",
            key,
            *(f"coalesce(new.{field}, old.{field}) AS {field}" for field in fields),
            "new.row_id AS _incoming_id",
        )
    )
    return merged.selectExpr(*map(quoted, columns), "_incoming_id")


def rekey(register: DataFrame) -> DataFrame:
    """Migrate every id to the name_subcounty format, using both values as stored.

    Adds ``_old_id``, ``_changed``, ``_entries`` (the number of entries sharing the new id) and
    ``_kept`` (true for the first of those entries).
    """
    id_columns = {
        "_old_id": col("facility_id"),
        "facility_id": migrated_id("school_name", "subcounty"),
    }
    with_counts = with_group_aggregates(
        checkpoint(register.withColumns(id_columns)),
        ["facility_id"],
        F.min("row_id").alias("_first"),
        count("*").alias("_entries"),
        min_rows=2,
    )
    return with_counts.selectExpr(
        "* EXCEPT (_first, _entries)",
        "NOT (_old_id <=> facility_id) AS _changed",
        "coalesce(_entries, 1) AS _entries",
        "coalesce(row_id = _first, true) AS _kept",
    )


def duplicate_ids(register: DataFrame) -> DataFrame:
    """Return each duplicate facility id with its row ids and (cleaned) districts."""
    groups = aggregate(
        register.where(is_present("facility_id")),
        ["facility_id"],
        count("*").alias("entries"),
        F.min("row_id").alias("kept_row_id"),
        sort_array(collect_list("row_id")).alias("row_ids"),
        sort_array(collect_set("district")).alias("districts"),
    )
    return groups.where("entries > 1").withColumn(
        "cross_district", size("districts") > 1
    )
