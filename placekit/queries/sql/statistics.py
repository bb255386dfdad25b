"""SQL for enrolment, exam and coverage statistics, trends and change history."""

from placekit.queries.sql import fragments as f
from placekit.queries.sql import names
from placekit.queries.sql.quality import CURRENT_AREA_ROWS
from placekit.sources.schemas import SCHOOL_AMENITIES, SERVICE_COLUMNS, STOCK_COLUMNS


def select_school_years(table: str) -> str:
    return f"""(
        SELECT *, {f.facility_id(f.title_case("school_name"), "subcounty")} AS school_id
        FROM {f.with_base_names(table, 2)}
        WHERE district || subcounty || {f.present("school_name")} || year IS NOT NULL)"""


CURRENT_ENROLMENT = f"""
    SELECT district, school_id, year, gender, row_id, subcounty,
        CASE WHEN coalesce({f.PRIMARY_GRADE_COLUMNS}) IS NOT NULL THEN 'primary'
            WHEN coalesce({f.SECONDARY_GRADE_COLUMNS}) IS NOT NULL THEN 'secondary' ELSE 'unknown' END AS stage,
        coalesce(subtotal, list_sum([{f.PRIMARY_GRADE_COLUMNS}, {f.SECONDARY_GRADE_COLUMNS}]))::BIGINT AS learners,
        count(*) OVER line AS versions
    FROM (SELECT * REPLACE (lower({f.trim_whitespace("gender")}) AS gender)
        FROM {select_school_years("enrolment")})
    WHERE gender IN ('boys', 'girls')
    WINDOW line AS (PARTITION BY district, school_id, year, gender)
    QUALIFY row_number() OVER (line {f.NEWEST_FIRST}) = 1"""

_ROLLUP_UNITS = f"""(
    SELECT ['subcounty', 'district', 'country'][grouping(district) + grouping(subcounty) + 1]
            AS level,
        district, subcounty, year, count(DISTINCT (district, school_id)) AS schools,
        coalesce(sum(learners) FILTER (gender = 'boys'), 0)::BIGINT AS boys,
        coalesce(sum(learners) FILTER (gender = 'girls'), 0)::BIGINT AS girls
    FROM ({CURRENT_ENROLMENT}) GROUP BY year, ROLLUP (district, subcounty))"""

ENROLMENT_ROLLUP = f"""
    SELECT level, coalesce(district, '') AS district, coalesce(subcounty, '') AS subcounty, year,
        if(level = 'country', NULL, location_code) AS location_code, schools, boys, girls,
        girls / nullif(boys, 0) AS girls_per_boy
    FROM {f.coded(_ROLLUP_UNITS, 2, are_base_names=True)}"""

ENROLMENT_TRENDS = f"""
    WITH years AS (
        SELECT district, school_id, year, sum(learners)::BIGINT AS size
        FROM ({CURRENT_ENROLMENT}) GROUP BY ALL HAVING count(learners) = 2)
    SELECT own.district, own.school_id, own.year, own.size AS learners,
        earlier.size AS previous_learners,
        if(earlier.size > 0, (own.size - earlier.size) / earlier.size, NULL) AS growth,
        coalesce(growth NOT BETWEEN -0.5 AND 1, false) AS sudden
    FROM years own LEFT JOIN years earlier ON earlier.district = own.district
        AND earlier.school_id = own.school_id AND earlier.year = own.year::BIGINT - 1"""

SCHOOL_YEAR_PROFILE = f"""
    WITH sizes AS (
        SELECT district, school_id, year, sum(learners)::BIGINT AS learners
        FROM ({CURRENT_ENROLMENT}) GROUP BY ALL),
    exams AS (
        SELECT district, school_id, year,
            coalesce(list_sum([division_1, division_2, division_3, division_4]), 0)::BIGINT
                AS passed,
            passed + coalesce(ungraded, 0) AS candidates,
            if(candidates > 0, passed / candidates, NULL) AS pass_rate
        FROM {select_school_years("exam_results")}
        QUALIFY row_number() OVER (PARTITION BY district, school_id, year {f.NEWEST_FIRST}) = 1)
    SELECT district, school_id, year, learners, candidates, passed, pass_rate,
        if(pass_rate IS NULL, NULL, rank() OVER (
            PARTITION BY district, year ORDER BY pass_rate DESC NULLS LAST)) AS district_rank
    FROM sizes FULL JOIN exams USING (district, school_id, year)"""

RECONCILE_INSTITUTION_COUNTS = f"""
    WITH told AS (
        SELECT district, subcounty, year, lower({f.trim_whitespace("level")}) AS stage,
            first(total {f.NEWEST_FIRST})::BIGINT AS reported
        FROM {f.with_base_names("institution_counts", 2)}
        WHERE district || subcounty || year IS NOT NULL GROUP BY ALL),
    seen AS (
        SELECT district, subcounty, year, stage, count(DISTINCT school_id) AS schools
        FROM ({CURRENT_ENROLMENT}) GROUP BY ALL)
    SELECT district, subcounty, year, stage, reported, coalesce(schools, 0) AS observed,
        reported - observed AS difference,
        CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'more_reported'
            WHEN -1 THEN 'fewer_reported' ELSE 'not_reported' END AS status
    FROM told FULL JOIN seen USING (district, subcounty, year, stage)
    WHERE stage IN ('primary', 'secondary')"""

HEALTH_COVERAGE = f"""
    WITH visits AS (
        SELECT * FROM {f.with_base_names("health_facilities", 2)}
        WHERE district || subcounty || {f.present("health_facility_name")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY district, subcounty,
            {f.name_slug(f.title_case("health_facility_name"))} {f.NEWEST_FIRST}) = 1),
    supply AS (
        SELECT district, subcounty, count(*) AS sites,
            sum({f.head_count("enrolled_midwives")})::BIGINT AS staff
        FROM visits GROUP BY ALL),
    demand AS (
        SELECT district, subcounty, max(year) AS population_year,
            arg_max(population_total, year)::BIGINT AS population
        FROM {CURRENT_AREA_ROWS}
        WHERE subcounty IS NOT NULL AND parish IS NULL AND population_total > 0 GROUP BY ALL)
    SELECT district, subcounty, coalesce(sites, 0) AS facilities, coalesce(staff, 0) AS midwives,
        population_year, population, 10000 * facilities / population AS facilities_per_10000
    FROM supply FULL JOIN demand USING (district, subcounty)"""

FACILITY_CHANGE_HISTORY = f"""
    WITH visits AS (
        SELECT district, received_at, row_id,
            {f.facility_id(f.title_case("health_facility_name"), "subcounty")} AS facility_id,
            [upper(replace({f.normalize_whitespace(f.present("health_center_level"))}, ' ', '')),
                {f.normalize_text("ownership")}, {f.normalize_text("officer_in_charge")}] AS state
        FROM {f.cleaned("health_facilities", 2)}
        WHERE district || subcounty || {f.present("health_facility_name")} IS NOT NULL),
    starts AS (
        SELECT *, row_number() OVER in_order AS visit,
            count(*) OVER (PARTITION BY district, facility_id) AS visits
        FROM visits
        WINDOW in_order AS (PARTITION BY district, facility_id ORDER BY received_at, row_id)
        QUALIFY state IS DISTINCT FROM lag(state) OVER in_order)
    SELECT district, facility_id, (row_number() OVER in_order)::INT AS version_no,
        state[1] AS facility_level, state[2] AS ownership, state[3] AS officer_in_charge,
        received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
        coalesce(lead(visit) OVER in_order, visits + 1) - visit AS reports
    FROM starts WINDOW in_order AS (PARTITION BY district, facility_id ORDER BY visit)"""

ENROLMENT_POPULATION_AS_OF = f"""
    WITH fitting AS (
        SELECT e.row_id, e.received_at AS asked_at, {{
            'depth': 1 + (a.subcounty IS NOT NULL)::INT + (a.parish IS NOT NULL)::INT,
            'year': a.year, 'since': a.received_at, 'id': a.row_id, 'people': a.population_total
        }} AS line
        FROM {f.with_base_names("enrolment", 3)} e JOIN {f.with_base_names("area_statistics", 3)} a USING (district)
        WHERE a.population_total > 0 AND a.year <= e.year
            AND (a.subcounty = e.subcounty OR coalesce(a.subcounty, a.parish) IS NULL)
            AND (a.parish = e.parish OR a.parish IS NULL)),
    chosen AS (
        SELECT row_id, max(line) AS best FROM fitting WHERE line.since <= asked_at GROUP BY ALL)
    SELECT row_id, best.id AS area_row_id,
        coalesce({f.LEVEL_LIST}[best.depth], 'none') AS level,
        best.year AS population_year, best.people AS population,
        best.since AS valid_from, min(line.since) FILTER (line > best) AS valid_to
    FROM enrolment LEFT JOIN chosen USING (row_id) LEFT JOIN fitting USING (row_id)
    GROUP BY row_id, best"""


def _select_latest_answers(
    sector: str, rows: str, name_column: str, dedup_key: str, columns: tuple[str, ...]
) -> str:
    answers = ", ".join(f"lower({f.trim_whitespace(column)})" for column in columns)
    return f"""
        SELECT '{sector}' AS sector, district, unnest({list(columns)}) AS indicator,
            unnest([{answers}]) AS answer
        FROM (
            SELECT * FROM {rows}
            WHERE district || {f.present("subcounty")} || {f.present(name_column)} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY district, {dedup_key} {f.NEWEST_FIRST}) = 1)"""


_SCHOOL_ANSWERS = _select_latest_answers(
    "education",
    f.cleaned(
        "(SELECT *, submission_id row_id, submitted_at received_at FROM school_surveys)",
        1,
    ),
    "school_name",
    f.facility_id(
        names.expand_abbreviations("school_name"), names.strip_qualifiers("subcounty")
    ),
    SCHOOL_AMENITIES,
)
_HEALTH_ANSWERS = _select_latest_answers(
    "health",
    f.cleaned("health_facilities", 2),
    "health_facility_name",
    f.facility_id(f.title_case("health_facility_name"), "subcounty"),
    (*SERVICE_COLUMNS, *STOCK_COLUMNS),
)

DISTRICT_SERVICE_SCORECARD = f"""
    SELECT sector, district, indicator, count(*) AS facilities,
        count(*) FILTER (answer IN ('yes', 'no')) AS answered,
        count(*) FILTER (answer = 'yes') AS available, available / nullif(answered, 0) AS share,
        sum(available) OVER country / nullif(sum(answered) OVER country, 0) AS national_share
    FROM ({_SCHOOL_ANSWERS} UNION ALL {_HEALTH_ANSWERS})
    GROUP BY sector, district, indicator
    WINDOW country AS (PARTITION BY sector, indicator)"""
