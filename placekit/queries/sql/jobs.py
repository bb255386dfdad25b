"""SQL for the expected output of the end-to-end table jobs."""

from placekit.queries.sql import fragments as f
from placekit.queries.sql import locations, names, quality

_SCHOOL_ID = f"{f.facility_id('school_name', 'subcounty')} AS facility_id"
_CODE_COLUMNS = f"{f.fill_null_columns('location_code')}, {_SCHOOL_ID}"
_CODED_ENROLMENT = f.coded(f.cleaned("enrolment", 3), 3)


def _prefix(label: str) -> str:
    district = "coalesce(first(district ORDER BY row_id), 'unknown')"
    return f"replace(lower({district}), ' ', '_') || '{label}'"


PROCESS_PRIMARY_ENROLMENT = f"""
    SELECT row_id, source_file,
        {f.fill_null_columns("district county subcounty parish school_name ownership")},
        year, {f.fill_null_columns("gender")}, {f.PRIMARY_GRADE_COLUMNS}, subtotal AS total, {_CODE_COLUMNS}
    FROM {_CODED_ENROLMENT} WHERE {f.filename_matches("primary")} AND {f.filename_matches("enroll?ment")}"""

PROCESS_SECONDARY_ENROLMENT = f"""
    SELECT row_id, source_file, {f.fill_null_columns("district county subcounty school_name ownership")},
        year, {f.fill_null_columns("gender")}, {f.SECONDARY_GRADE_COLUMNS}, subtotal AS total, {_CODE_COLUMNS}
    FROM {_CODED_ENROLMENT} WHERE {f.filename_matches("secondary")} AND {f.filename_matches("enroll?ment")}"""

PROCESS_EXAM_RESULTS = f"""
    SELECT row_id,
        regexp_replace(split_part(source_file, '/', -1), '[.]csv$', '') || '_cleaned.csv'
            AS output_name,
        {f.fill_null_columns("district county subcounty parish school_name ownership")},
        year, division_1, division_2, division_3, division_4, ungraded, absent, total, {_CODE_COLUMNS}
    FROM {f.coded(f.cleaned("exam_results", 3), 3)}
    WHERE {f.filename_matches("ple")} AND {f.filename_matches("analysis")}"""

_RAW_SCHOOLS = f"""(
    SELECT min(row_id) AS row_id, source_file, file_order, institution_type, district, county,
        subcounty, school_name, ownership,
        first(parish ORDER BY row_id) FILTER ({f.present("parish")} IS NOT NULL) AS parish
    FROM (
        SELECT *, min(row_id) OVER file AS file_order,
            CASE WHEN {f.filename_matches("primary")} THEN 'Primary'
                WHEN {f.filename_matches("secondary")} THEN 'Secondary'
                WHEN count(coalesce({f.PRIMARY_GRADE_COLUMNS})) OVER file > 0 THEN 'Primary'
                WHEN count(coalesce({f.SECONDARY_GRADE_COLUMNS})) OVER file > 0 THEN 'Secondary'
                ELSE 'Unknown' END AS institution_type
        FROM enrolment WINDOW file AS (PARTITION BY source_file))
    WHERE {f.present("district")} || {f.present("county")} || {f.present("subcounty")}
        || {f.present("school_name")} || {f.present("ownership")} IS NOT NULL
    GROUP BY ALL)"""
_SCHOOLS = f"(SELECT *, {_SCHOOL_ID} FROM {f.cleaned(_RAW_SCHOOLS, 3)})"
_ENTRY_COLUMNS = "facility_id district county subcounty parish school_name ownership institution_type"

PROCESS_ENROLMENT_ANY_LEVEL = f"""
    WITH schools AS {f.coded(_SCHOOLS, 3)}
    SELECT origin, row_id, {f.fill_null_columns(_ENTRY_COLUMNS + " location_code")}
    FROM (
        SELECT 'stored' AS origin, * FROM education_facilities ANTI JOIN schools USING (facility_id)
        UNION ALL BY NAME
        SELECT 'enrolment' AS origin, * FROM schools
        QUALIFY file_order = max(file_order) OVER (PARTITION BY facility_id))"""

ENROLMENT_PROCESSING_REPORTS = f"""
    WITH files AS (
        SELECT source_file, {_prefix("_enrollment")} AS report_prefix, count(*) AS records
        FROM {f.cleaned("enrolment", 1)} GROUP BY source_file),
    judged AS (
        SELECT source_file, len({locations.unknown_places(3)}) > 0 AS is_invalid,
            file_order > min(file_order) OVER (PARTITION BY facility_id)
            OR coalesce(facility_id IN (SELECT facility_id FROM education_facilities), false)
                AS is_update
        FROM {_SCHOOLS})
    SELECT files.*, count(is_update) AS schools, count(*) FILTER (NOT is_update) AS new_schools,
        count(*) FILTER (is_update) AS updated_schools,
        count(*) FILTER (is_invalid) AS invalid_schools
    FROM files LEFT JOIN judged USING (source_file) GROUP BY ALL"""

_IS_COUNT_FILE = f.filename_matches("number_of_institutions|institutions_count")

PROCESS_INSTITUTION_COUNTS = f"""
    SELECT row_id, source_file, {f.fill_null_columns("district subcounty")}, year, {f.fill_null_columns("level")},
        government, private, community, total, {f.fill_null_columns("location_code")},
        'education' AS thematic_area
    FROM {f.coded(f.cleaned("institution_counts", 2), 2)} WHERE {_IS_COUNT_FILE}"""

INSTITUTION_COUNT_REPORTS = f"""
    SELECT source_file, {_prefix("_institutions_count")} AS report_prefix,
        count(*) AS records, count(DISTINCT coalesce(subcounty, '')) AS unique_subcounties,
        count(DISTINCT year) AS unique_years, count(DISTINCT {f.blank("level")}) AS unique_levels,
        count(*) FILTER (len(places) > 0) AS invalid_records
    FROM (SELECT *, {locations.unknown_places(2)} AS places
        FROM {f.cleaned("institution_counts", 2)})
    WHERE {_IS_COUNT_FILE} GROUP BY source_file"""

CLEAN_AREA_STATISTICS = f"""
    SELECT row_id, {f.fill_null_columns("district subcounty parish")}, year, population_total, location_code,
        'demographics' AS thematic_area,
        ({quality.POPULATION_MISMATCH} OR {quality.HOUSEHOLDS_MISMATCH}) IS NOT true AS totals_ok,
        ({f.present("water_access_percent")} IS NULL
            OR coalesce({f.number("water_access_percent")} BETWEEN 0 AND 100, false))
        AND len(list_filter([literacy_rate, electricity_share],
            lambda share: share NOT BETWEEN 0 AND 100 AND NOT isnan(share))) = 0 AS percentages_ok
    FROM {f.coded(f.cleaned("area_statistics", 3), 3)}"""

REKEY_EDUCATION_FACILITIES = f"""
    SELECT new_id AS facility_id, row_id, e.facility_id AS old_facility_id,
        new_id IS DISTINCT FROM e.facility_id AS changed,
        count(*) OVER (PARTITION BY new_id) - 1 AS removed, school_name, district, subcounty
    FROM (SELECT *, {names.MIGRATED_ID} AS new_id FROM education_facilities) e
    QUALIFY row_id = min(row_id) OVER (PARTITION BY new_id)"""

_CLEANED_SURVEY_SELECT = (
    f"SELECT * REPLACE ({names.STRIPPED_PLACES}, {names.EXPANDED_NAME})"
)
_MERGED_COLUMNS = ", ".join(
    f"if(submission_id IS NULL, old.{column}, new.{column}) AS {column}"
    for column in (*f.LEVELS, "school_name", "ownership", "location_code")
)


def _build_survey_merge_sql(register: str) -> str:
    return f"""
    WITH new AS (
        SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY submission_id) AS slot
        FROM (SELECT *, {_SCHOOL_ID} FROM {f.coded(f"({_CLEANED_SURVEY_SELECT} FROM {f.SUBMISSIONS})", 4)})),
    old AS (
        SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY row_id) AS slot
        FROM {register}),
    merged AS (
        SELECT row_id, submission_id, facility_id, county, total_learners, {_MERGED_COLUMNS},
            if(submission_id IS NULL, institution_type, 'Primary') AS institution_type,
            coalesce({f.present("new.latitude")}, old.latitude) AS latitude,
            coalesce({f.present("new.longitude")}, old.longitude) AS longitude
        FROM old FULL JOIN new USING (facility_id, slot))
    SELECT row_id, submission_id,
        if(row_id IS NULL, 'added', if(submission_id IS NULL, 'kept', 'updated')) AS action,
        {f.fill_null_columns("facility_id district county subcounty parish village school_name ownership")},
        {f.fill_null_columns("institution_type latitude longitude location_code")}, total_learners
    FROM ({_CLEANED_SURVEY_SELECT} FROM merged)"""


MERGE_SCHOOL_SURVEYS = _build_survey_merge_sql("education_facilities")

_COLUMN_DEFAULTS = {
    "latitude": "",
    "longitude": "",
    "thematic_area": "education",
    "village": "",
}
_COMPARISON_COLUMNS = sorted(
    [*_ENTRY_COLUMNS.split(), "location_code", *_COLUMN_DEFAULTS]
)
_DEFAULTED_COLUMNS = ", ".join(
    f"if(origin = 'stored', stored.{column}, '{default}') AS {column}"
    for column, default in _COLUMN_DEFAULTS.items()
)
_UPSERTED = f"""(
    SELECT entries.*, {_DEFAULTED_COLUMNS}
    FROM ({PROCESS_ENROLMENT_ANY_LEVEL}) entries
    LEFT JOIN education_facilities stored USING (row_id))"""
_RENUMBERED = f"""(
    SELECT * REPLACE (row_number() OVER (ORDER BY origin != 'stored', row_id) AS row_id)
    FROM {_UPSERTED})"""

UPDATE_SCHOOL_REGISTER = (
    f"SELECT * EXCLUDE (row_id) FROM ({_build_survey_merge_sql(_RENUMBERED)})"
)


def _number_duplicate_entries(rows: str) -> str:
    return f"""
        SELECT row_id, {f.blank("facility_id")} AS id, [{", ".join(map(f.blank, _COMPARISON_COLUMNS))}] fields,
            row_number() OVER (PARTITION BY fields ORDER BY row_id) AS repeat
        FROM {rows}"""


def _select_unmatched_entries(left_table: str, right_table: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_id) AS slot
        FROM {left_table} ANTI JOIN {right_table} USING (fields, repeat))"""


COMPARE_SCHOOL_REGISTERS = f"""
    WITH upserted AS {_UPSERTED},
    earlier AS ({_number_duplicate_entries("education_facilities")}),
    later AS ({_number_duplicate_entries("upserted")})
    SELECT a.row_id AS old_row_id, b.row_id AS new_row_id, id AS facility_id,
        CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        list_filter({_COMPARISON_COLUMNS}, lambda name, no: a.fields[no] != b.fields[no]) AS changed_columns
    FROM {_select_unmatched_entries("earlier", "later")} a
    FULL JOIN {_select_unmatched_entries("later", "earlier")} b USING (id, slot)"""

UPDATE_HEALTH_REGISTER = f"""
    WITH keyed AS (
        SELECT row_id, source_file,
            {f.facility_id(f.title_case("health_facility_name"), "subcounty")} AS facility_id,
            received_at > max(received_at) OVER () - INTERVAL 8760 HOURS AS is_recent
        FROM {f.cleaned("health_facilities", 2)})
    SELECT * EXCLUDE (turn)
    FROM (
        SELECT *, (is_recent, min(row_id) OVER (PARTITION BY is_recent, source_file)) AS turn
        FROM keyed)
    QUALIFY turn = max(turn) OVER (PARTITION BY facility_id)"""
