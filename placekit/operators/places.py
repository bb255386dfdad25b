"""Clean a table's place columns and summarise place name usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from placekit.functions.places import (
    LEVELS,
    QUALIFIED_LEVELS,
    alias_target,
    base_name,
    place_name,
    resolve_alias,
)
from placekit.functions.text import is_present, trim
from placekit.operators.frames import compute_once, union_all, with_text_columns
from placekit.operators.lookup import Lookup
from placekit.sources.rules import Rules


def get_place_levels(rows: DataFrame) -> list[str]:
    """Return the place levels present in a table, from highest to lowest."""
    return [level for level in LEVELS if level in rows.columns]


def clean_places(rows: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Standardise place names, convert missing values to null, and resolve district aliases."""
    cleaned = compute_once(
        rows, {level: place_name(level) for level in get_place_levels(rows)}
    )
    if "district" not in rows.columns:
        return cleaned
    aliases = rules.many_aliases(rows.sparkSession)
    if aliases is None:
        return cleaned.withColumn(
            "district", resolve_alias("district", rules.targets("district"))
        )
    alias_lookup = Lookup(
        aliases.select("alias", alias_target("district")).toDF("key", "value")
    )
    resolved = alias_lookup.probe(cleaned, ["district"], "_target")
    return resolved.withColumn("district", expr("coalesce(_target[0], district)")).drop(
        "_target"
    )


def to_base_places(rows: DataFrame) -> DataFrame:
    """Reduce cleaned subcounties and parishes to their base names."""
    qualified_levels = [level for level in QUALIFIED_LEVELS if level in rows.columns]
    return compute_once(
        rows, {level: base_name(level, level) for level in qualified_levels}
    )


def level_structs(levels: list[str] | tuple[str, ...] = LEVELS) -> Column:
    """Build an array with a struct of ``depth``, ``level`` and ``name`` for each place column."""
    return array(
        *(
            expr(
                f"struct({LEVELS.index(level) + 1} AS depth, '{level}' AS level, {level} AS name)"
            )
            for level in levels
        )
    )


def place_usage(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``records`` per ``dataset`` and combination of raw place names.

    Places repeat heavily, so downstream cleaning and lookups run on far fewer rows.
    """
    combined = union_all(
        [
            with_text_columns(rows, LEVELS).select(lit(name).alias("dataset"), *LEVELS)
            for name, rows in datasets.items()
        ]
    )
    return combined.groupBy("dataset", *LEVELS).agg(count("*").alias("records"))


def names_in_use(usage: DataFrame) -> DataFrame:
    """Return the distinct trimmed names per level, with their ``records`` and ``sources``."""
    names = usage.select("dataset", "records", inline(level_structs())).where(
        is_present("name")
    )
    return names.groupBy("level", trim("name").alias("name")).agg(
        F.sum("records").alias("records"),
        sort_array(collect_set("dataset")).alias("sources"),
    )


def cross_check_districts(
    datasets: Mapping[str, DataFrame], reference: DataFrame
) -> DataFrame:
    """Per dataset, count the district spellings found in ``reference`` and list unmatched ones."""
    spark = reference.sparkSession
    usage = place_usage(
        {name: rows.select("district") for name, rows in datasets.items()}
    )
    known_districts = reference.select("district", lit(True).alias("known")).distinct()
    joined = usage.select("dataset", "district").join(
        known_districts, "district", "left"
    )
    # Placeholder rows ensure that datasets with no districts still appear in the output.
    placeholders = spark.range(1).select(explode(lit(list(datasets))).alias("dataset"))
    has_district = is_present("district")
    unmatched = when(has_district & isnull("known"), col("district"))
    return (
        union_all([joined, placeholders])
        .groupBy("dataset")
        .agg(
            count_if(has_district & isnotnull("known")).alias("matched_districts"),
            count(unmatched).alias("unmatched_districts"),
            sort_array(collect_list(unmatched)).alias("unmatched"),
        )
    )
