"""Clean facility survey rows and track facility changes across survey visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count, expr, max_by, struct, when

from placekit.functions.facilities import (
    PROPER_NAME_MARKERS,
    VERBATIM_COLUMNS,
    facility_id,
    facility_level,
    is_proper_name_column,
    name_slug,
)
from placekit.functions.text import (
    blank_if_missing,
    blank_if_null,
    camel_case,
    comparison_form,
    contains_any,
    head_count,
    text_array,
)
from placekit.operators.frames import compute_once, latest_per_key, map_columns
from placekit.operators.ordering import (
    next_value,
    group_size,
    with_window_measures,
    previous_value,
    rows_before,
)
from placekit.operators.places import to_base_places, clean_places
from placekit.sources.conventions import Conventions
from placekit.sources.rules import Rules


def clean_fields(
    rows: DataFrame,
    conventions: Conventions = Conventions(),
    except_for: Sequence[str] = (),
) -> DataFrame:
    """Camel-case names, parse staff counts as integers and replace missing text with ''."""
    excluded_cols = ("source_file", *except_for)
    string_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in excluded_cols
    ]
    staff_cols = [name for name in string_cols if name in conventions.staff_columns]
    name_cols = [
        name
        for name in string_cols
        if name not in staff_cols and is_proper_name_column(name)
    ]
    return map_columns(
        rows,
        {
            head_count: staff_cols,
            lambda text: blank_if_null(camel_case(text)): name_cols,
            blank_if_missing: [
                name for name in string_cols if name not in staff_cols + name_cols
            ],
        },
    )


def field_kind(name: Column, conventions: Conventions) -> Column:
    """Classify the field in ``name`` as 'staff', 'proper' or null, as :func:`clean_fields` does."""
    is_proper_name = contains_any(name, PROPER_NAME_MARKERS) & ~name.isin(
        *VERBATIM_COLUMNS
    )
    is_staff_count = array_contains(text_array(conventions.staff_columns), name)
    return when(is_staff_count, "staff").when(is_proper_name, "proper")


def clean_cell(kind: Column, cell: Column) -> Column:
    """Apply the :func:`clean_fields` rules to one raw cell, based on its :func:`field_kind`."""
    return (
        when(kind == "staff", head_count(cell).cast("string"))
        .when(kind == "proper", camel_case(cell))
        .otherwise(cell)
    )


def identify(rows: DataFrame, rules: Rules) -> DataFrame:
    """Clean place names in health survey rows and add ``facility_name`` and ``facility_id``."""
    cleaned = compute_once(
        clean_places(rows, rules), {"facility_name": camel_case("health_facility_name")}
    )
    return compute_once(
        cleaned, {"facility_id": facility_id("facility_name", "subcounty")}
    )


def change_history(facilities: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of facility level, ownership and officer, versioned from 1."""
    facility_key = ["district", "facility_id"]
    order_cols = ["received_at", "row_id"]
    state = struct(
        facility_level("health_center_level").alias("facility_level"),
        comparison_form("ownership").alias("ownership"),
        comparison_form("officer_in_charge").alias("officer_in_charge"),
    )
    visits = facilities.dropna(subset=["district", "subcounty", "facility_name"])
    visits = with_window_measures(
        visits.select(*facility_key, *order_cols, state.alias("state")),
        facility_key,
        order_cols,
        state_before=previous_value("state"),
        visits_before=rows_before(),
        visits=group_size(),
    )
    periods = with_window_measures(
        visits.where("NOT (state <=> state_before)").drop("state_before"),
        facility_key,
        order_cols,
        periods_before=rows_before(),
        next=next_value(struct("received_at", "visits_before")),
    )
    return periods.selectExpr(
        *facility_key,
        "int(periods_before + 1) AS version_no",
        "state.*",
        "received_at AS valid_from",
        "next.received_at AS valid_to",
        "coalesce(next.visits_before, visits) - visits_before AS reports",
    )


def coverage(rows: DataFrame, area_records: DataFrame, rules: Rules) -> DataFrame:
    """Compare each subcounty's facility and midwife counts with its latest positive population."""
    area_key = ["district", "subcounty"]
    with_base_places = to_base_places(
        clean_places(rows.drop("parish", "village"), rules)
    )
    cleaned = compute_once(
        with_base_places, {"name": camel_case("health_facility_name")}
    )
    visits = cleaned.dropna(subset=[*area_key, "name"]).select(
        *area_key,
        name_slug("name").alias("slug"),
        "received_at",
        "row_id",
        "enrolled_midwives",
    )
    facility_totals = (
        latest_per_key(visits, [*area_key, "slug"])
        .groupBy(*area_key)
        .agg(
            count("*").alias("facilities"),
            F.sum(head_count("enrolled_midwives")).alias("midwives"),
        )
    )
    latest_population = (
        area_records.where(
            "subcounty IS NOT NULL AND parish IS NULL AND population_total > 0"
        )
        .groupBy(*area_key)
        .agg(
            F.max("year").alias("population_year"),
            max_by("population_total", "year").cast("bigint").alias("population"),
        )
    )
    joined = facility_totals.join(latest_population, area_key, "full").fillna(
        0, ["facilities", "midwives"]
    )
    return joined.withColumn(
        "facilities_per_10000", expr("10000 * facilities / population")
    )
