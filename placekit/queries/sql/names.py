"""SQL for cleaning names and deriving facility IDs."""

from placekit.functions.facilities import SCHOOL_ABBREVIATIONS
from placekit.functions.places import QUALIFIERS
from placekit.queries.sql import fragments as f
from placekit.sources.schemas import STAFF_COLUMNS


def strip_qualifiers(level: str) -> str:
    stripped = f.apply_replacements(
        f.title_case(level), dict.fromkeys(QUALIFIERS[level], "")
    )
    return f"coalesce({f.normalize_whitespace(stripped)}, '')"


def expand_abbreviations(expr: str) -> str:
    # Without lookarounds, a match consumes its boundary characters, so adjacent
    # abbreviations need a second pass.
    expr = f.title_case(expr)
    boundary = r"[^\p{L}\p{N}_]"
    for abbreviation, expansion in SCHOOL_ABBREVIATIONS.items():
        pattern = f"(?i)(^|{boundary}){abbreviation}($|{boundary})"
        for _ in range(2):
            expr = rf"regexp_replace({expr}, '{pattern}', '\1{expansion}\2', 'g')"
    return f"coalesce({expr}, '')"


STRIPPED_PLACES = ", ".join(
    f"{strip_qualifiers(level)} AS {level}" for level in f.LEVELS
)
EXPANDED_NAME = f"{expand_abbreviations('school_name')} AS school_name"

CLEAN_PLACE_NAMES = f"""
    SELECT row_id, district, subcounty, parish, village FROM {f.cleaned("health_facilities", 4)}"""

BASE_PLACE_NAMES = (
    f"SELECT row_id, subcounty, parish FROM {f.with_base_names('health_facilities', 3)}"
)

STRIP_PLACE_QUALIFIERS = f"SELECT submission_id, {STRIPPED_PLACES} FROM {f.SUBMISSIONS}"

EXPAND_SCHOOL_NAMES = f"SELECT submission_id, {EXPANDED_NAME} FROM {f.SUBMISSIONS}"

CLEAN_FACILITY_FIELDS = f"""
    SELECT row_id,
        coalesce({f.title_case("health_facility_name")}, '') AS health_facility_name,
        coalesce({f.title_case("health_center_level")}, '') AS health_center_level,
        {f.fill_null_columns("ownership")},
        coalesce({f.title_case("officer_in_charge")}, '') AS officer_in_charge,
        coalesce({f.title_case("oic_phone_number")}, '') AS oic_phone_number,
        coalesce({f.title_case("oic_email")}, '') AS oic_email,
        {", ".join(f"{f.head_count(column)} AS {column}" for column in STAFF_COLUMNS)}
    FROM health_facilities"""

FACILITY_IDS = f"""
    SELECT row_id,
        {f.facility_id("school_name", "subcounty")} AS facility_id,
        {f.facility_id("school_name", "district")} AS district_facility_id
    FROM {f.cleaned("education_facilities", 2)}"""

_EXAM_SCHOOLS = f"""(
    SELECT min(row_id) AS row_id, source_file, count(*) AS records,
        first(year ORDER BY row_id) FILTER (year IS NOT NULL) AS first_year,
        district, county, subcounty, parish, school_name, ownership
    FROM (
        SELECT * REPLACE ({f.present("parish")} AS parish),
            count({f.present("parish")}) OVER (PARTITION BY source_file) AS parishes
        FROM exam_results)
    WHERE (parish IS NOT NULL OR parishes = 0)
        AND {f.present("district")} || {f.present("county")} || {f.present("subcounty")}
            || {f.present("school_name")} || {f.present("ownership")} IS NOT NULL
    GROUP BY ALL)"""

EXTRACT_SCHOOLS = f"""
    SELECT row_id, source_file, records, first_year, district, county, subcounty,
        coalesce(parish, '') AS parish, '' AS village, school_name, ownership,
        'Primary' AS institution_type, 'education' AS thematic_area, '' AS latitude,
        '' AS longitude, location_code, {f.facility_id("school_name", "subcounty")} AS facility_id
    FROM {f.coded(f.cleaned(_EXAM_SCHOOLS, 3), 3)}"""

DUPLICATE_FACILITY_IDS = f"""
    SELECT facility_id, count(*) AS entries, min(row_id) AS kept_row_id,
        list(row_id ORDER BY row_id) AS row_ids,
        list_sort(list_distinct(list(district))) AS districts,
        count(DISTINCT district) > 1 AS cross_district
    FROM {f.cleaned("education_facilities", 1)}
    WHERE {f.present("facility_id")} IS NOT NULL
    GROUP BY facility_id HAVING count(*) > 1"""

MIGRATED_ID = f"{f.place_slug('school_name')} || '_' || {f.place_slug('subcounty')}"

ORPHANS_AFTER_REKEY = f"""
    SELECT facility_id, count(*) FILTER (NOT is_exam) AS enrolment_rows,
        count(*) FILTER (is_exam) AS exam_rows, max(year) AS last_year,
        coalesce(facility_id IN (SELECT facility_id FROM education_facilities), false)
            AS lost_by_rekey
    FROM (
        SELECT *, {f.facility_id("school_name", f.place("subcounty"))} AS facility_id
        FROM (SELECT school_name, subcounty, year, false AS is_exam FROM enrolment
            UNION ALL SELECT school_name, subcounty, year, true FROM exam_results)
        WHERE {f.present("school_name")} IS NOT NULL)
    WHERE facility_id NOT IN (SELECT {MIGRATED_ID} FROM education_facilities)
    GROUP BY facility_id"""
