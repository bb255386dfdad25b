"""Select the effective population record for each area and year, and check its plausibility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    struct,
    when,
)

from placekit.functions.checks import sum_matches_total, collect_findings
from placekit.functions.places import level_name
from placekit.operators.frames import (
    aggregate,
    checkpoint,
    compute_once,
    latest_per_key,
)
from placekit.operators.lookup import GROUP_ROWS, Lookup, GroupSummary
from placekit.operators.places import to_base_places, clean_places
from placekit.operators.range_joins import as_of_join
from placekit.sources.rules import Rules

# Plausible range of people per household.
HOUSEHOLD_SIZE_RANGE = (1, 15)

AREA_KEY = ["district", "subcounty", "parish"]


def current_area_lines(
    statistics: DataFrame,
    rules: Rules,
    metric_columns: Sequence[str] = ("population_total", "households_total"),
) -> DataFrame:
    """Return the latest record per area (keyed by base names) and year, at all three levels."""
    return latest_per_key(
        _area_lines(statistics, rules, metric_columns), [*AREA_KEY, "year"]
    )


def _area_lines(
    statistics: DataFrame, rules: Rules, metric_columns: Sequence[str]
) -> DataFrame:
    records = statistics.select(
        "row_id", "received_at", *AREA_KEY, "year", *metric_columns
    )
    cleaned = to_base_places(clean_places(records.where("year IS NOT NULL"), rules))
    return cleaned.where(
        "district IS NOT NULL AND (subcounty IS NOT NULL OR parish IS NULL)"
    )


def with_population_as_of(
    rows: DataFrame, statistics: DataFrame, rules: Rules
) -> DataFrame:
    """Add the best population match for each row's place and ``year``, as of ``received_at``.

    Candidates are positive populations for the row's place or an ancestor, in the same or an
    earlier year. They are ranked by deepest level, then latest year, then latest record. Adds
    ``area_row_id``, ``level`` ('none' if unmatched), ``population_year``, ``population``,
    ``valid_from`` and ``valid_to``, the time when a better match arrived.

    A *version* is a place and year with the timestamp of its first record. Each place has only a
    few, so a lookup selects the best version and an as-of join then finds its effective record.
    """
    valid_records = _area_lines(
        statistics.where("population_total > 0"), rules, ["population_total"]
    )
    keyed = valid_records.withColumns(
        {"place": array_compact(array(*AREA_KEY)), "valid_from": col("received_at")}
    )
    version_key = ["place", "population_year"]
    keyed = keyed.withColumnRenamed("year", "population_year").drop(*AREA_KEY)
    records = checkpoint(latest_per_key(keyed, [*version_key, "valid_from"]))

    # Place, year and timestamp repeat within a file, so look up each distinct key only once.
    lookup_key = [*AREA_KEY, "year", "received_at"]
    queries = rows.groupBy(*lookup_key).agg(count("*").alias(GROUP_ROWS))
    queries = to_base_places(
        clean_places(queries.withColumn("question", struct(*lookup_key)), rules)
    )
    matches = as_of_join(
        _with_best_version(queries, records),
        records,
        version_key,
        "received_at",
        "line",
    )
    matches = matches.where("line IS NOT NULL").select(
        "question.*",
        GROUP_ROWS,
        col("line.row_id").alias("area_row_id"),
        level_name(F.size("place")).alias("level"),
        "population_year",
        col("line.population_total").alias("population"),
        "line.valid_from",
        least("line.valid_to", "outranked_at").alias("valid_to"),
    )
    return GroupSummary(matches, lookup_key).onto(rows).fillna({"level": "none"})


def _with_best_version(queries: DataFrame, records: DataFrame) -> DataFrame:
    """Add the best version's key and expiry time (``outranked_at``), dropping unmatched queries."""
    versions = records.groupBy("place", "population_year").agg(
        F.min("valid_from").alias("since")
    )
    version_list = expr(
        "collect_list((size(place) AS depth, population_year, since)) AS value"
    )
    version_lookup = Lookup(
        aggregate(versions, ["place"], version_list).withColumnRenamed("place", "key")
    )
    queries = queries.withColumn("path", array(*AREA_KEY))
    probed = version_lookup.along_path(queries, "path", len(AREA_KEY), "found")
    candidates = expr(
        "filter(flatten(array_compact(found)), one -> one.population_year <= year)"
    )
    best_version = expr("array_max(filter(fitting, one -> one.since <= received_at))")
    resolved = compute_once(
        compute_once(probed, {"fitting": candidates}), {"best": best_version}
    )
    return resolved.where("best IS NOT NULL").selectExpr(
        "question",
        GROUP_ROWS,
        "received_at",
        "slice(path, 1, best.depth) AS place",
        "best.population_year",
        "array_min(filter(fitting, one -> one > best).since) AS outranked_at",
    )


def check_rollups(records: DataFrame) -> DataFrame:
    """Compare each district and subcounty population with the sum of its direct children.

    Each record is exploded into its own group and its parent's group to avoid a join.
    """
    group_memberships = expr("""inline(filter(array(
            if(parish IS NULL, struct(subcounty AS unit, true AS is_own), NULL),
            if(subcounty IS NULL, NULL,
                struct(if(parish IS NULL, NULL, subcounty) AS unit, false AS is_own))
        ), role -> role IS NOT NULL))""")
    rollups = (
        records.select("district", "year", "population_total", group_memberships)
        .groupBy("district", "unit", "year")
        .agg(
            expr("bool_or(is_own) AS has_line"),
            expr("sum(population_total) FILTER (WHERE is_own) AS reported"),
            expr("count_if(NOT is_own) AS children"),
            expr("sum(population_total) FILTER (WHERE NOT is_own) AS children_sum"),
        )
    )
    totals_match = sum_matches_total(col("reported"), col("children_sum"))
    return rollups.where("has_line").select(
        "district",
        coalesce("unit", lit("")).alias("subcounty"),
        "year",
        "reported",
        "children",
        "children_sum",
        when(totals_match, "ok")
        .when(~totals_match, "mismatch")
        .otherwise("unchecked")
        .alias("status"),
    )


def implausible_populations(records: DataFrame) -> DataFrame:
    """Return one row per record and ``issue``.

    Flags populations that are not positive, change by more than a factor of two from the previous
    reported year, or imply a household size outside ``HOUSEHOLD_SIZE_RANGE``.
    """
    # Each area has one current record per year, so window partitions stay small.
    area_window = Window.partitionBy(*AREA_KEY).orderBy("year")
    time_series = records.where("population_total IS NOT NULL").withColumn(
        "previous_total", lag("population_total").over(area_window)
    )
    population, previous, households = (
        col(name).cast("bigint")
        for name in ("population_total", "previous_total", "households_total")
    )
    min_population, max_population = (
        households * size for size in HOUSEHOLD_SIZE_RANGE
    )
    issues = collect_findings(
        {
            "not_positive": population <= 0,
            "jump": (population > 0)
            & (previous > 0)
            & ((population > 2 * previous) | (previous > 2 * population)),
            "household_size": (population > 0)
            & (households > 0)
            & ~population.between(min_population, max_population),
        }
    )
    return time_series.select(
        "row_id",
        explode(issues).alias("issue"),
        "year",
        "population_total",
        "previous_total",
        "households_total",
    )
