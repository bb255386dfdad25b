"""Detect survey rows that describe the same facility, using labelled pairs for training.

Implements the Fellegi-Sunter (1969) record linkage model: rows are compared field by field,
and the match weight of each agreement level is estimated from the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from placekit.functions.checks import coordinate_status
from placekit.functions.facilities import facility_level, name_slug
from placekit.functions.places import base_name, place_name
from placekit.functions.text import (
    any_of_pattern,
    comparison_form,
    is_present,
    number,
    present,
    slug,
)
from placekit.models.naive_bayes import with_class_probabilities
from placekit.operators.frames import checkpoint
from placekit.operators.lookup import GROUP_ROWS, Lookup, GroupSummary

# Stop words that describe the type of facility rather than identify it.
GENERIC_WORDS = (
    "health",
    "centre",
    "center",
    "clinic",
    "hospital",
    "hosp",
    "medical",
    "general",
    "referral",
    "hc",
    "h",
    "c",
    "ii",
    "iii",
    "iv",
    "hcii",
    "hciii",
    "hciv",
    "st",
    "and",
    "ltd",
)

_PAIR_KEY = ["low_id", "high_id"]


def _build_profile() -> Column:
    name = when(is_present("health_facility_name"), name_slug("health_facility_name"))
    stripped_name = regexp_replace(
        name, rf"(?<![^-]){any_of_pattern(GENERIC_WORDS)}(?:-|\z)", ""
    )
    has_valid_coords = (
        coordinate_status("geo_points_latitude", "geo_points_longitude") == "valid"
    )
    fields = {
        "name": nullif(btrim(stripped_name, lit("-")), lit("")),
        **{
            level: slug(base_name(place_name(level), level))
            for level in ("district", "subcounty", "parish", "village")
        },
        "latitude": when(has_valid_coords, number("geo_points_latitude")),
        "longitude": when(has_valid_coords, number("geo_points_longitude")),
        "level": facility_level("health_center_level"),
        "ownership": comparison_form("ownership"),
        "officer": comparison_form("officer_in_charge"),
        "phone": present(regexp_replace("oic_phone_number", r"\A[^1-9]++|[^0-9]", "")),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _agreement_features() -> list[str]:
    """Return SQL expressions for the symmetric agreement levels of profiles ``a`` and ``b``.

    Correlated fields are combined into one feature so that they are not counted as
    independent evidence.
    """

    def compare(field: str) -> str:
        return f"coalesce(int(a.{field} = b.{field}), 2)"

    edit_distance = "levenshtein(a.name, b.name, 2)"
    name_bin = f"""CASE WHEN {edit_distance} >= 0 THEN 0
        WHEN arrays_overlap(split(a.name, '-'), split(b.name, '-')) THEN 1
        WHEN a.name != b.name THEN 2 ELSE 3 END"""
    distance_deg = "hypot(a.latitude - b.latitude, a.longitude - b.longitude)"
    distance_bin = f"""CASE WHEN {distance_deg} < 0.002 THEN 0 WHEN {distance_deg} < 0.01 THEN 1
        WHEN {distance_deg} IS NOT NULL THEN 2 ELSE 3 END"""
    place_bin = """CASE WHEN a.district != b.district AND a.subcounty != b.subcounty THEN 0
        WHEN a.village = b.village THEN 1 WHEN a.parish = b.parish THEN 2
        WHEN a.subcounty = b.subcounty THEN 3 ELSE 4 END"""
    return [
        f"4 * {name_bin} + {distance_bin}",
        place_bin,
        f"3 * {compare('officer')} + {compare('phone')}",
        f"3 * {compare('level')} + {compare('ownership')}",
    ]


def score_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each pair's leave-one-out match ``score``, or 0 if either row is missing."""
    pairs = pairs.withColumns(
        {
            "low_id": least("left_row_id", "right_row_id"),
            "high_id": greatest("left_row_id", "right_row_id"),
        }
    )
    distinct_pairs = pairs.groupBy(*_PAIR_KEY).agg(
        count("*").alias(GROUP_ROWS),
        expr("array(count_if(NOT same_facility), count_if(same_facility)) AS votes"),
    )
    profiles = Lookup(
        rows.select(col("row_id").alias("key"), _build_profile().alias("value"))
    )
    profile_pairs = profiles.probe(distinct_pairs, _PAIR_KEY, "both").selectExpr(
        "* EXCEPT (both)", "both[0] AS a", "both[1] AS b"
    )
    features = _agreement_features()
    comparisons = checkpoint(
        profile_pairs.dropna(subset=["a", "b"]).selectExpr(
            "* EXCEPT (a, b)", f"array({', '.join(features)}) AS bins"
        )
    )
    scores = with_class_probabilities(comparisons, len(features), classes=2).selectExpr(
        *_PAIR_KEY, GROUP_ROWS, "chances[1] AS score"
    )
    return (
        GroupSummary(scores, _PAIR_KEY)
        .onto(pairs)
        .selectExpr(
            "pair_id",
            "same_facility",
            "coalesce(score, 0D) AS score",
            "coalesce(score >= 0.5, false) AS predicted_same",
        )
    )


def precision_and_recall(scored: DataFrame) -> DataFrame:
    """Compute precision and recall of the leave-one-out predictions on labelled pairs."""
    true_positives = "count_if(predicted_same AND same_facility)"
    return scored.where("same_facility IS NOT NULL").selectExpr(
        "count(*) AS pairs",
        f"try_divide({true_positives}, count_if(predicted_same)) AS precision",
        f"try_divide({true_positives}, count_if(same_facility)) AS recall",
    )
