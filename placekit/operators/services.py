"""Compute the share of each district's schools and health facilities that offer each service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    get,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from placekit.functions.facilities import expand_school_name, facility_id
from placekit.functions.places import strip_qualifiers
from placekit.functions.text import is_present, text_array, trim
from placekit.operators.facilities import identify
from placekit.operators.frames import checkpoint, compute_once, latest_per_key
from placekit.operators.places import clean_places
from placekit.sources.rules import Rules
from placekit.sources.schemas import SCHOOL_AMENITIES, SERVICE_COLUMNS, STOCK_COLUMNS


def service_scorecard(
    school_surveys: DataFrame, health_surveys: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate each facility's latest survey by ``sector``, ``district`` and ``indicator``.

    Counts the district's ``facilities``, those that ``answered`` yes or no, and those with the
    service ``available``. ``share`` is available / answered, and ``national_share`` is the same
    ratio across all districts. Missing answers are never filled from older surveys, and rows
    without a district, subcounty or name are excluded.
    """
    health_indicators = (*SERVICE_COLUMNS, *STOCK_COLUMNS)
    health_visits = identify(
        _filter_identifiable_rows(
            health_surveys.drop("parish", "village"), "health_facility_name"
        ),
        rules,
    )
    education_counts = _count(
        "education", _identify_schools(school_surveys, rules), SCHOOL_AMENITIES
    )
    counts = checkpoint(
        education_counts.union(_count("health", health_visits, health_indicators))
    )
    # One row per indicator, so this is small enough to broadcast.
    national_shares = counts.groupBy("sector", "indicator").agg(
        expr("try_divide(sum(available), sum(answered)) AS national_share")
    )
    return counts.join(broadcast(national_shares), ["sector", "indicator"]).selectExpr(
        *counts.columns, "try_divide(available, answered) AS share", "national_share"
    )


def _filter_identifiable_rows(rows: DataFrame, name_column: str) -> DataFrame:
    return rows.where(
        is_present("district") & is_present("subcounty") & is_present(name_column)
    )


def _identify_schools(submissions: DataFrame, rules: Rules) -> DataFrame:
    """Add ``facility_id`` using the survey job's cleaning, which differs from other sources."""
    name_columns = {
        "_name": expand_school_name("school_name"),
        "_place": strip_qualifiers("subcounty", "subcounty"),
    }
    cleaned = compute_once(
        _filter_identifiable_rows(submissions, "school_name"), name_columns
    ).withColumnsRenamed({"submission_id": "row_id", "submitted_at": "received_at"})
    keyed = cleaned.withColumn("facility_id", facility_id("_name", "_place"))
    return clean_places(keyed.drop("subcounty", "parish", "village"), rules)


def _count(sector: str, surveys: DataFrame, indicators: Sequence[str]) -> DataFrame:
    cleaned_answers = transform(array(*indicators), lambda answer: lower(trim(answer)))
    availability = transform(
        cleaned_answers, lambda answer: when(answer.isin("yes", "no"), answer == "yes")
    )
    facility_key = ["district", "facility_id"]
    responses = surveys.select(
        *facility_key, "received_at", "row_id", availability.alias("has")
    )
    return (
        latest_per_key(responses, facility_key)
        .select("district", posexplode("has").alias("at", "has"))
        .groupBy("district", "at")
        .agg(
            expr("count(*) AS facilities"),
            expr("count(has) AS answered"),
            expr("count_if(has) AS available"),
        )
        .withColumns(
            {"sector": lit(sector), "indicator": get(text_array(indicators), "at")}
        )
        .select(
            "sector", "district", "indicator", "facilities", "answered", "available"
        )
    )
