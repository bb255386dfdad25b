"""Validate rows against the location master, a flat list of accepted places, and update it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from placekit.functions.checks import collect_findings
from placekit.functions.places import LEVELS, fold_variants, unified_code
from placekit.functions.text import is_present, present
from placekit.operators.frames import (
    aggregate,
    checkpoint,
    union_all,
    with_text_columns,
)
from placekit.operators.lookup import Lookup, with_group_aggregates
from placekit.operators.places import get_place_levels, level_structs

PLACE_RECOMMENDATIONS = (
    "Add the unknown places to the location master",
    "Standardise the spelling variants of place names",
)


class PlaceValidator:
    """Validates cleaned place names against a master. An empty master accepts every name."""

    def __init__(self, master: DataFrame):
        # Keep null names so that the lookup is empty only if the master has no rows.
        names = (
            master.select(inline(level_structs())).select("level", "name").distinct()
        )
        accepted = names.selectExpr("array(level, name) AS key", "true AS value")
        self._accepted = Lookup(accepted, _level_sections(LEVELS))

    def check(self, rows: DataFrame) -> DataFrame:
        """Add ``is_valid`` and ``unknown``, an array of each unmatched ``level`` and ``name``."""
        levels = get_place_levels(rows)
        keys = [f"array('{level}', {level})" for level in levels]
        unknown = F.filter(
            level_structs(levels),
            lambda place, i: isnotnull(place["name"]) & isnull(get("_accepted", i)),
        )
        if not self._accepted.entries:
            unknown = F.slice(unknown, 1, 0)
        checked = self._accepted.probe(rows, keys, "_accepted", _level_sections(levels))
        checked = checked.withColumn("unknown", unknown)
        return checked.withColumn("is_valid", size("unknown") == 0).drop("_accepted")

    def count_valid(self, rows: DataFrame) -> int:
        """Count the rows that :meth:`check` would mark as valid.

        Each level is dropped after validation, so only counts for the lower levels are shuffled.
        """
        levels = get_place_levels(rows) if self._accepted.entries else []
        counts = rows.selectExpr(*levels, "1L AS records")
        total = F.sum("records").alias("records")
        for i, (level, section) in enumerate(zip(levels, _level_sections(levels))):
            if not self._accepted.is_broadcast(section):
                counts = counts.groupBy(*levels[i:]).agg(total)
            key = f"array('{level}', {level})"
            counts = self._accepted.probe(
                counts, [key], "_accepted", [section], are_distinct=True
            )
            counts = counts.where(f"{level} IS NULL OR _accepted[0]").drop(
                level, "_accepted"
            )
        return counts.agg(total).first()[0] or 0


def _level_sections(levels: Sequence[str]) -> list[str]:
    return [f"key[0] = '{level}'" for level in levels]


def place_recommendations(invalid_count_col: str) -> Column:
    """Return recommendations for unknown places; empty if the invalid record count is 0."""
    return collect_findings(
        dict.fromkeys(PLACE_RECOMMENDATIONS, col(invalid_count_col) > 0)
    )


def validation_summary(checked: DataFrame, *keys: str) -> DataFrame:
    """Count valid and invalid records and add recommendations, overall or per key."""
    counts = checked.groupBy(*keys).agg(
        count_if("is_valid").alias("valid_records"),
        count_if(~col("is_valid")).alias("invalid_records"),
    )
    return counts.withColumn(
        "recommendations", place_recommendations("invalid_records")
    )


def unknown_names(checked: DataFrame, *keys: str) -> DataFrame:
    """Count records by level and unknown name, overall or per key."""
    failures = checked.select(*keys, inline("unknown"))
    return failures.groupBy(*keys, "level", "name").agg(count("*").alias("records"))


def accepted_names(master: DataFrame) -> DataFrame:
    """Return the master's distinct ``level`` and ``name`` pairs in their original spelling."""
    names = master.select(inline(level_structs())).select("level", "name")
    return names.where(is_present("name")).distinct()


def resolve_variants(master: DataFrame) -> DataFrame:
    """Group the master's spelling ``variants`` by level and standard name."""
    names = accepted_names(master).withColumn("standard_name", fold_variants("name"))
    variants = sort_array(collect_list("name")).alias("variants")
    return aggregate(names, ["level", "standard_name"], variants)


def _distinct_places(rows: DataFrame) -> DataFrame:
    return (
        with_text_columns(rows, LEVELS)
        .groupBy(*LEVELS)
        .agg(F.max("row_id").alias("last_row"), count("*").alias("records"))
    )


def unified_codes(rows: DataFrame) -> DataFrame:
    """Group cleaned places by readable location code, keeping the names from the last row."""
    places = _distinct_places(rows.where(isnotnull("district")))
    codes = aggregate(
        places.withColumn("location_code", unified_code()),
        ["location_code"],
        max_by(struct(*LEVELS), "last_row").alias("names"),
        F.sum("records").alias("records"),
    )
    return codes.select("location_code", "names.*", "records")


def merge_into_master(master: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge rows with cleaned place names into the master and deduplicate the result.

    ``row_id`` is an existing record's id or, for a new record, the id of its last input row.
    Each ``location_code`` has one owner (``owns_code``). In order of precedence, this is the
    record of the last incoming row, the current owner, or the last existing record.
    """
    is_owner = col("owns_code") if "owns_code" in master.columns else lit(False)
    existing = master.select(
        *(present(level).alias(level) for level in LEVELS),
        "record_id",
        is_owner.alias("owned"),
    )
    records = checkpoint(
        union_all([existing, _distinct_places(rows)])
        .groupBy(*LEVELS)
        .agg(*(F.max(name).alias(name) for name in ("last_row", "owned", "record_id")))
        .where(isnotnull(coalesce(*LEVELS)))
        .withColumn("location_code", unified_code())
    )
    priority = struct("last_row", "owned", "record_id")
    records = with_group_aggregates(
        records, ["location_code"], F.max(priority).alias("best"), min_rows=2
    )
    owns_code = isnotnull("location_code") & (priority == coalesce("best", priority))
    return records.select(
        coalesce("record_id", "last_row").alias("row_id"),
        *LEVELS,
        isnull("record_id").alias("is_new"),
        "location_code",
        owns_code.alias("owns_code"),
    )
