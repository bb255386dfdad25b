"""SQL for assigning location codes and maintaining the location master."""

from placekit.queries.sql import fragments as f

_FACILITIES = f.cleaned("health_facilities", 4)
_PLACE_COLUMNS = "district, subcounty, parish, village"
_DATASETS = {
    "health_facilities": f"{_PLACE_COLUMNS} FROM health_facilities",
    "school_surveys": f"{_PLACE_COLUMNS} FROM {f.SUBMISSIONS}",
    "enrolment": "district, subcounty, parish, NULL FROM enrolment",
    "exam_results": "district, subcounty, parish, NULL FROM exam_results",
    "institution_counts": "district, subcounty, NULL, NULL FROM institution_counts",
    "area_statistics": "district, subcounty, parish, NULL FROM area_statistics",
}
_ALL_ROWS = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, {sql}" for name, sql in _DATASETS.items()
    )
)
_UNPIVOT_LEVELS = f"unnest({f.LEVEL_LIST}) AS level, unnest([{_PLACE_COLUMNS}]) AS name"
_UNIFIED_CODE = f"""if(district IS NULL, NULL, 'UG.' || array_to_string(list_transform(
    [{_PLACE_COLUMNS}], lambda name: coalesce(replace({f.slug("name")}, '-', '_'), 'unknown')), '.'))"""


def unknown_places(depth: int) -> str:
    """Return SQL listing a cleaned row's (level, name) pairs missing from the location master.

    The list is empty if the master is empty.
    """
    level_checks = ", ".join(
        f"""{{'level': '{level}', 'name': {level}, 'fails': EXISTS (FROM location_master)
            AND NOT coalesce({level} IN (SELECT m.{level} FROM location_master m), false)}}"""
        for level in f.LEVELS[:depth]
    )
    return f"list_filter([{level_checks}], lambda place: place.fails AND place.name IS NOT NULL)"


ASSIGN_LOCATION_CODES = f"""
    SELECT row_id, location_code, matched_level FROM {f.coded(_FACILITIES, 4)}"""

LOCATION_MATCH_RATES = f"""
    SELECT dataset, matched_level, count(*) AS records, count(DISTINCT location_code) AS codes,
        count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
    FROM {f.coded(f.cleaned(_ALL_ROWS, 4), 4)} GROUP BY dataset, matched_level"""

PLACE_ABBREVIATIONS = f"""
    WITH names AS (
        SELECT level, name, min(row_id) AS first_row, upper(name) AS capitals
        FROM (SELECT row_id, {_UNPIVOT_LEVELS} FROM {_FACILITIES})
        WHERE name IS NOT NULL GROUP BY level, name),
    typed AS (
        SELECT *,
            CASE WHEN contains(capitals, 'TOWN COUNCIL') THEN 'TOWN_COUNCIL'
                WHEN regexp_matches(capitals, 'SUB ?COUNTY') THEN 'SUBCOUNTY'
                WHEN contains(capitals, 'WARD') THEN 'WARD'
                WHEN contains(capitals, 'PARISH') THEN 'PARISH'
                WHEN regexp_matches(capitals, 'VILLAGE|CELL') THEN 'VILLAGE'
                ELSE 'GENERIC' END AS place_type,
            list_filter(string_split(capitals, ' '), lambda w:
                w NOT IN ('COUNCIL', 'COUNTY')) AS few,
            list_filter(few, lambda w:
                w NOT IN ('TOWN', 'SUBCOUNTY', 'SUB', 'WARD', 'PARISH', 'VILLAGE', 'CELL'))
                AS fewer,
            CASE WHEN len(fewer) > 0 THEN fewer ELSE few END AS core
        FROM names),
    bases AS (
        SELECT *, concat(if(len(core) = 1, core[1][1:2], core[1][1] || core[2][1]),
            if(place_type IN ('TOWN_COUNCIL', 'SUBCOUNTY', 'WARD'), place_type[1], '')) AS base
        FROM typed)
    SELECT level, name, place_type, base, concat(base, nullif(row_number() OVER (PARTITION BY base
        ORDER BY first_row, list_position({f.LEVEL_LIST}, level)) - 1, 0)) AS abbreviation
    FROM bases"""

FALLBACK_LOCATION_CODES = f"""
    SELECT row_id, 'UG.' || string_agg(coalesce(abbreviation, 'UNK'), '.'
        ORDER BY list_position({f.LEVEL_LIST}, level)) AS location_code
    FROM (SELECT row_id, {_UNPIVOT_LEVELS} FROM {_FACILITIES})
    LEFT JOIN ({PLACE_ABBREVIATIONS}) USING (level, name)
    GROUP BY row_id"""

UNIFIED_LOCATION_CODES = f"""
    SELECT location_code, {_PLACE_COLUMNS}, count(*) OVER (PARTITION BY location_code) AS records
    FROM (SELECT *, {_UNIFIED_CODE} AS location_code FROM {_FACILITIES} WHERE district IS NOT NULL)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY location_code)"""

EXTRACT_LOCATIONS = f"""
    SELECT level, {f.trim_whitespace("name")} AS name, count(*) AS records,
        list(DISTINCT dataset ORDER BY dataset) AS sources
    FROM (SELECT dataset, {_UNPIVOT_LEVELS} FROM {_ALL_ROWS})
    WHERE {f.present("name")} IS NOT NULL GROUP BY 1, 2"""

CROSS_REFERENCE_DISTRICTS = f"""
    WITH used AS (
        SELECT DISTINCT dataset, district,
            coalesce(district IN (SELECT district FROM location_master), false) AS is_known
        FROM {_ALL_ROWS} WHERE {f.present("district")} IS NOT NULL)
    SELECT dataset, count(*) FILTER (is_known) AS matched_districts,
        count(*) FILTER (NOT is_known) AS unmatched_districts,
        coalesce(list(district ORDER BY district) FILTER (NOT is_known), []) AS unmatched
    FROM unnest({list(_DATASETS)}) names(dataset) LEFT JOIN used USING (dataset) GROUP BY dataset"""

VALIDATE_LOCATIONS = f"""
    SELECT row_id, len(places) = 0 AS is_valid,
        list_transform(places, lambda place: place.level) AS unknown_levels,
        list_transform(places, lambda place: place.name) AS unknown_names
    FROM (SELECT row_id, {unknown_places(4)} AS places FROM {_FACILITIES})"""

UPDATE_LOCATION_MASTER = f"""
    WITH records AS (
        SELECT {_PLACE_COLUMNS}, min(claim)[1] = 1 AS is_new, max(claim) AS claim
        FROM (SELECT {_PLACE_COLUMNS}, [1, row_id] AS claim FROM {_FACILITIES}
            UNION ALL
            SELECT {", ".join(map(f.present, f.LEVELS))}, [0, record_id] FROM location_master)
        WHERE coalesce({_PLACE_COLUMNS}) IS NOT NULL GROUP BY {_PLACE_COLUMNS})
    SELECT {f.fill_null_columns(" ".join(f.LEVELS))}, is_new, location_code,
        location_code IS NOT NULL AND claim = max(claim) OVER (PARTITION BY location_code)
            AS owns_code
    FROM (SELECT *, {_UNIFIED_CODE} AS location_code FROM records)"""
