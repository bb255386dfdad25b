"""SQL for validating coordinates, totals and percentages, and for scoring data quality."""

from placekit.queries.sql import fragments as f
from placekit.queries.sql import locations, matching
from placekit.queries.sql.matching import COORDINATE_COLUMNS

_NUMERIC_COLUMNS = """year, population_male, population_female, population_total, households_rural,
    households_urban, households_total, literacy_rate, electricity_share, area_km2"""


def has_total_mismatch(total: str, components: str) -> str:
    """Return a SQL predicate for a total that differs from its component sum by more than 1%.

    The predicate is null if the total is null.
    """
    return f"100 * abs({total} - coalesce(list_sum([{components}]), 0)) > abs({total}::BIGINT)"


POPULATION_MISMATCH = has_total_mismatch(
    "population_total", "population_female, population_male"
)
HOUSEHOLDS_MISMATCH = has_total_mismatch(
    "households_total", "households_rural, households_urban"
)
SUBTOTAL_MISMATCH = has_total_mismatch(
    "subtotal", f"{f.PRIMARY_GRADE_COLUMNS}, {f.SECONDARY_GRADE_COLUMNS}"
)

CURRENT_AREA_ROWS = f"""(
    SELECT * FROM {f.with_base_names("area_statistics", 3)}
    WHERE district IS NOT NULL AND year IS NOT NULL AND (subcounty IS NOT NULL OR parish IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY district, subcounty, parish, year {f.NEWEST_FIRST}) = 1)"""

VALIDATE_COORDINATES = f"""
    SELECT row_id, {f.coordinate_status(*COORDINATE_COLUMNS)} AS status,
        {f.number(COORDINATE_COLUMNS[0])} AS latitude, {f.number(COORDINATE_COLUMNS[1])} AS longitude
    FROM health_facilities"""

DISTRICT_COORDINATE_OUTLIERS = f"""
    WITH offsets AS (
        SELECT row_id, district,
            quantile_disc(north, 0.5) OVER own AS centre_latitude,
            quantile_disc(east, 0.5) OVER own AS centre_longitude,
            greatest(abs(north - centre_latitude), abs(east - centre_longitude)) AS offset_degrees
        FROM {matching.valid_points(f.cleaned("health_facilities", 1), *COORDINATE_COLUMNS)}
        WHERE district IS NOT NULL
        WINDOW own AS (PARTITION BY district) QUALIFY count(*) OVER own >= 5)
    SELECT *, quantile_disc(offset_degrees, 0.5) OVER (PARTITION BY district) AS typical_offset
    FROM offsets QUALIFY offset_degrees > greatest(0.1, 5 * typical_offset)"""

CHECK_ENROLMENT_TOTALS = f"""
    SELECT row_id, source_file, subtotal::BIGINT AS total,
        coalesce(list_sum([{f.PRIMARY_GRADE_COLUMNS}, {f.SECONDARY_GRADE_COLUMNS}]), 0)::BIGINT AS component_sum,
        total - component_sum AS difference
    FROM enrolment WHERE {SUBTOTAL_MISMATCH}"""

CHECK_AREA_TOTALS = f"""
    SELECT source_file, total_column, components, count(*) FILTER (NOT fails) AS passed,
        count(*) FILTER (fails) AS failed, count(*) FILTER (fails IS NULL) AS skipped
    FROM (
        SELECT source_file, 'population_total' AS total_column,
            ['population_female', 'population_male'] AS components, {POPULATION_MISMATCH} AS fails
        FROM area_statistics
        UNION ALL
        SELECT source_file, 'households_total', ['households_rural', 'households_urban'],
            {HOUSEHOLDS_MISMATCH}
        FROM area_statistics)
    GROUP BY ALL"""

CHECK_PERCENTAGES = f"""
    WITH cells AS (
        SELECT source_file, row_id, column_name, nullif(figure, 'NaN'::DOUBLE) AS figure,
            false AS is_malformed
        FROM area_statistics UNPIVOT INCLUDE NULLS (figure FOR column_name IN ({_NUMERIC_COLUMNS}))
        UNION ALL
        SELECT source_file, row_id, 'water_access_percent',
            {f.number("water_access_percent")} AS figure,
            figure IS NULL AND {f.present("water_access_percent")} IS NOT NULL
        FROM area_statistics),
    counts AS (
        SELECT source_file, column_name,
            (list((figure BETWEEN 0 AND 100)::INT ORDER BY row_id) FILTER (
                figure IS NOT NULL AND column_name != 'water_access_percent'))[1:10] AS probe,
            count(*) FILTER (figure BETWEEN 0 AND 100) AS valid_values,
            count(*) FILTER (figure NOT BETWEEN 0 AND 100) AS out_of_range,
            count(*) FILTER (is_malformed) AS bad_format
        FROM cells GROUP BY source_file, column_name)
    SELECT source_file, column_name, regexp_matches(column_name, '%|percent|rate') AS by_name,
        coalesce(5 * list_sum(probe) >= 4 * len(probe), false) AS by_values,
        valid_values, out_of_range, bad_format
    FROM counts WHERE by_name OR by_values"""

CHECK_AREA_ROLLUPS = f"""
    WITH lines AS {CURRENT_AREA_ROWS}
    SELECT own.district, coalesce(own.subcounty, '') AS subcounty, own.year,
        own.population_total::BIGINT AS reported, count(child.row_id) AS children,
        sum(child.population_total)::BIGINT AS children_sum,
        CASE WHEN reported + children_sum IS NULL THEN 'unchecked'
            WHEN 100 * abs(reported - children_sum) <= abs(reported) THEN 'ok'
            ELSE 'mismatch' END AS status
    FROM lines own LEFT JOIN lines child
        ON child.district = own.district AND child.year = own.year AND child.subcounty IS NOT NULL
        AND own.subcounty IS NOT DISTINCT FROM if(child.parish IS NULL, NULL, child.subcounty)
    WHERE own.parish IS NULL GROUP BY own.district, own.subcounty, own.year, own.population_total"""

CHECK_POPULATION_PLAUSIBILITY = f"""
    SELECT row_id, unnest(list_distinct([
            if(population_total <= 0, 'not_positive', NULL),
            if(population_total > 0 AND previous_total > 0
                AND population_total / previous_total NOT BETWEEN 0.5 AND 2, 'jump', NULL),
            if(population_total > 0 AND households_total > 0
                AND population_total / households_total NOT BETWEEN 1 AND 15,
                'household_size', NULL)])) AS issue,
        year, population_total, previous_total, households_total
    FROM (
        SELECT *, lag(population_total) OVER (
            PARTITION BY district, subcounty, parish ORDER BY year) AS previous_total
        FROM {CURRENT_AREA_ROWS} WHERE population_total IS NOT NULL)"""

FACILITY_QUALITY_REPORT = f"""
    WITH files AS (
        SELECT source_file, count(*) AS records,
            count(*) FILTER (len(places) = 0) AS valid_locations,
            count(*) FILTER (status != 'missing') AS with_coordinates,
            count(*) FILTER (status = 'valid') AS valid_coordinates
        FROM (SELECT source_file, {locations.unknown_places(4)} AS places,
                {f.coordinate_status(*COORDINATE_COLUMNS)} AS status
            FROM {f.cleaned("health_facilities", 4)})
        GROUP BY source_file),
    twins AS (
        SELECT source_file, count(*) AS n FROM ({matching.EXACT_DUPLICATE_FACILITIES}) GROUP BY 1),
    pairs AS (
        SELECT scope AS source_file, count(*) AS n
        FROM ({matching.select_similar_names("source_file")}) GROUP BY 1)
    SELECT files.*, coalesce(twins.n, 0) AS duplicate_groups, coalesce(pairs.n, 0) AS similar_pairs,
        list_avg([100 * valid_locations / records,
            100 * valid_coordinates / nullif(with_coordinates, 0)]) AS quality_score,
        list_filter([
            if(round(quality_score, 9) < 80,
                'Data quality is below recommended threshold (80%)', NULL),
            if(with_coordinates < records, 'Some facilities are missing coordinate data', NULL),
            if(valid_coordinates < with_coordinates,
                'Some facilities have invalid coordinates', NULL)
        ], lambda advice: advice IS NOT NULL) AS recommendations
    FROM files LEFT JOIN twins USING (source_file) LEFT JOIN pairs USING (source_file)"""

AREA_QUALITY_REPORT = f"""
    WITH files AS (
        SELECT source_file, count(*) AS records,
            count(*) FILTER (len(places) = 0) AS valid_locations
        FROM (SELECT source_file, {locations.unknown_places(3)} AS places
            FROM {f.cleaned("area_statistics", 3)})
        GROUP BY source_file),
    percentages AS (
        SELECT source_file,
            sum(weight * (valid_values + out_of_range + bad_format))::BIGINT AS percentage_values,
            sum(weight * valid_values)::BIGINT AS valid_percentages
        FROM (SELECT *, by_name::INT + by_values::INT AS weight FROM ({CHECK_PERCENTAGES}))
        GROUP BY source_file)
    SELECT *, list_avg([100 * valid_locations / records,
            100 * valid_percentages / nullif(percentage_values, 0)]) AS quality_score,
        round(quality_score, 9) < 80 AS below_threshold
    FROM files JOIN percentages USING (source_file)"""


def _select_coordinates(
    dataset: str, rows: str, record_id: str, latitude: str, longitude: str
) -> str:
    points = matching.valid_points(f.cleaned(rows, 1), latitude, longitude)
    return f"SELECT '{dataset}' dataset, {record_id} record_id, district, east, north FROM {points}"


# Each district's convex hull is represented by its edges: the directed segments between two
# points with no other point to their right.
CHECK_DISTRICT_BOUNDS = f"""
    WITH health AS ({_select_coordinates("health_facilities", "health_facilities", "row_id", *COORDINATE_COLUMNS)}),
    schools AS (
        {_select_coordinates("school_surveys", f.SUBMISSIONS, "submission_id", "latitude", "longitude")}),
    records AS (FROM health UNION ALL FROM schools),
    typical AS (
        SELECT DISTINCT district AS outline, east AS x, north AS y
        FROM (FROM health QUALIFY count(*) OVER (PARTITION BY district) >= 5)
        WHERE record_id NOT IN (SELECT row_id FROM ({DISTRICT_COORDINATE_OUTLIERS}))),
    edges AS (
        SELECT outline, a.x, a.y, b.x - a.x AS dx, b.y - a.y AS dy
        FROM typical a JOIN typical b USING (outline) JOIN typical c USING (outline)
        GROUP BY outline, a.x, a.y, b.x, b.y
        HAVING min((b.x - a.x) * (c.y - a.y) - (b.y - a.y) * (c.x - a.x)) > -1e-15
            AND (dx != 0 OR dy != 0 OR count(*) = 1)),
    offsets AS (
        SELECT *, east - x AS px, north - y AS py,
            least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
        FROM records LEFT JOIN edges ON true),
    distances AS (
        SELECT dataset, record_id, district, outline, if(min(dx * py - dy * px) > 0, 0,
            min(sqrt((px - along * dx) ^ 2 + (py - along * dy) ^ 2))) AS distance
        FROM offsets GROUP BY ALL),
    judged AS (
        SELECT dataset, record_id, district, min(distance) FILTER (outline = district) AS own,
            coalesce(list(outline ORDER BY outline) FILTER (distance <= 1e-9), []) AS holders
        FROM distances GROUP BY ALL)
    SELECT dataset, record_id, district,
        CASE WHEN own <= 1e-9 THEN 'inside' WHEN own > 0 THEN 'outside' ELSE 'no_outline' END
            AS status,
        if(status = 'inside', 0, own) AS distance_degrees,
        if(status = 'inside', [], holders) AS found_in
    FROM judged"""
