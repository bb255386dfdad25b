"""Brute-force SQL for duplicate detection, fuzzy name matching and nearest-neighbour search."""

from placekit.queries.sql import fragments as f

COORDINATE_COLUMNS = ("geo_points_latitude", "geo_points_longitude")


def select_similar_names(blocking_key: str) -> str:
    """Return a query for all pairs of similar facility names that share a blocking key."""
    return f"""
        WITH names AS (
            SELECT scope, name, min(row_id) AS first_row, count(*) AS uses,
                list_distinct(string_split(name, ' ')) AS words
            FROM (SELECT {blocking_key} AS scope, row_id, {f.normalize_text("health_facility_name")} AS name
                FROM health_facilities)
            WHERE name IS NOT NULL GROUP BY scope, name)
        SELECT a.scope, a.first_row AS first_row_id1, b.first_row AS first_row_id2,
            a.name AS name1, b.name AS name2, a.uses AS rows1, b.uses AS rows2,
            len(list_intersect(a.words, b.words))::INT AS shared_words,
            shared_words / greatest(len(a.words), len(b.words)) AS similarity_score
        FROM names a JOIN names b ON a.scope = b.scope AND a.first_row < b.first_row
        WHERE shared_words >= 2 AND 5 * shared_words >= 4 * least(len(a.words), len(b.words))"""


def valid_points(rows: str, latitude: str, longitude: str) -> str:
    """Return a subquery of rows with valid coordinates, parsed into ``north`` and ``east``."""
    return f"""(
        SELECT *, {f.number(latitude)} AS north, {f.number(longitude)} AS east FROM {rows}
        WHERE {f.coordinate_status(latitude, longitude)} = 'valid')"""


EXACT_DUPLICATE_FACILITIES = f"""
    SELECT min(row_id) AS first_row_id, source_file, facility_name, district, subcounty, parish,
        village, count(*) AS entries, list(row_id ORDER BY row_id) AS row_ids
    FROM (SELECT *, {f.title_case("health_facility_name")} AS facility_name
        FROM {f.cleaned("health_facilities", 4)})
    WHERE facility_name || district || subcounty || parish || village IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1"""

SIMILAR_FACILITY_NAMES = f"SELECT * EXCLUDE (scope) FROM ({select_similar_names('1')})"

NEAREST_HEALTH_FACILITY = f"""
    WITH distances AS (
        SELECT submission_id, h.row_id AS health_row_id, 2 * 6371 * asin(sqrt(
            pow(sin(radians(h.north - s.north) / 2), 2) + cos(radians(h.north))
            * cos(radians(s.north)) * pow(sin(radians(h.east - s.east) / 2), 2))) AS distance_km
        FROM {valid_points(f.SUBMISSIONS, "latitude", "longitude")} s
        LEFT JOIN {valid_points("health_facilities", *COORDINATE_COLUMNS)} h ON true)
    SELECT *, coalesce(distance_km <= 5, false) AS within_5_km FROM distances
    QUALIFY row_number() OVER (
        PARTITION BY submission_id ORDER BY round(distance_km, 9), health_row_id) = 1"""
