"""Validation checks for coordinates, totals and percentages, and the derived quality score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    nanvl,
    try_divide,
    when,
)

from placekit.functions.text import Text, built_once, is_present, number, quoted

# The country's bounding box in degrees (bounds are inclusive).
LATITUDE_RANGE = (-1.5, 4.0)
LONGITUDE_RANGE = (29.5, 35.0)
QUALITY_THRESHOLD = 80

# A quality score component: the names of its valid-count and total-count columns.
Share = tuple[str, str]


@built_once
def coordinate_status(latitude: Text, longitude: Text) -> Column:
    """Classify coordinate strings as 'valid', 'outside' the country, 'bad_format' or 'missing'."""
    lat, lon = number(latitude), number(longitude)
    return (
        when(lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE), "valid")
        .when(isnotnull(lat) & isnotnull(lon), "outside")
        .when(is_present(latitude) & is_present(longitude), "bad_format")
        .otherwise("missing")
    )


@built_once
def percentage_status(figure: Text, text: Text) -> Column:
    """Classify a percentage (double or string) as 'valid', 'out_of_range' or 'bad_format'.

    Returns null for missing values, including NaN.
    """
    value = coalesce(nanvl(figure, lit(None)), number(text))
    return (
        when(value.between(0, 100), "valid")
        .when(isnotnull(value), "out_of_range")
        .when(is_present(text), "bad_format")
    )


def row_sum(columns: Sequence[str]) -> Column:
    """Sum the columns row-wise using at least 64-bit arithmetic, treating null as 0."""
    return expr(" + ".join(f"coalesce({quoted(name)}, 0L)" for name in columns))


def has_any_value(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is non-null."""
    return isnotnull(coalesce(*columns)) if columns else lit(False)


def sum_matches_total(total: Column, component_sum: Column) -> Column:
    """Check whether a sum is within 1% or 0.01 of its total; null if the total is null.

    The comparison avoids division, so it is exact for integers.
    """
    return F.abs(total - component_sum) * 100 <= greatest(F.abs(total), lit(1))


def quality_score(primary: Share, optional: Share) -> Column:
    """Average two pass rates as percentages, ignoring any whose total count is zero."""
    primary_pct, optional_pct = (
        try_divide(col(valid) * 100.0, total) for valid, total in (primary, optional)
    )
    return coalesce(
        (primary_pct + optional_pct) / 2, primary_pct, optional_pct, lit(0.0)
    )


def below_threshold(primary: Share, optional: Share) -> Column:
    """Check whether the quality score is below the threshold, using exact decimal arithmetic."""
    valid, total, optional_valid, optional_total = (
        col(name).cast("decimal(17,0)") for name in (*primary, *optional)
    )
    is_mean_below = (
        valid * optional_total + optional_valid * total
    ) * 50 < total * optional_total * QUALITY_THRESHOLD
    return when(optional_total > 0, is_mean_below).otherwise(
        valid * 100 < total * QUALITY_THRESHOLD
    )


def collect_findings(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the messages whose condition is true, preserving input order."""
    return array_compact(
        array(*(when(condition, message) for message, condition in conditions.items()))
    )
