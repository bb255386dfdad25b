"""Brute-force reference implementations for health facility, coordinate and population jobs."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby
from statistics import mean, median_low

from tests.brute_force import places
from tests.brute_force import text as t

STAFF = (
    "laboratory_assistants laboratory_technicians medical_officers nursing_assistants "
    "clinical_officers enrolled_midwives nursing_officers vhtschws comprehensive_enrolled_nurse "
    "enrolled_nurses health_information_assistants"
).split()
TOTALS = {
    "population_total": ["population_female", "population_male"],
    "households_total": ["households_rural", "households_urban"],
}


def _group_by_file(rows):
    return t.group_by(rows, lambda row: row["source_file"])


def _name(row):
    return t.camel(row["health_facility_name"])


def _id(row):
    return t.facility_id(_name(row), t.place(row["subcounty"]))


def _parse_coordinates(row):
    return t.number(row["geo_points_latitude"]), t.number(row["geo_points_longitude"])


def _compute_word_overlap(one, other):
    one = set(one.split(" "))
    other = set(other.split(" "))
    shared_count = len(one & other)
    is_similar = shared_count >= 2 and 5 * shared_count >= 4 * min(len(one), len(other))
    return (
        (shared_count, shared_count / max(len(one), len(other))) if is_similar else None
    )


def _find_similar_pairs(rows):
    rows_by_name = t.group_by(
        rows, lambda row: t.normalize_text(row["health_facility_name"])
    )
    for left, right in combinations(filter(None, rows_by_name), 2):
        if overlap := _compute_word_overlap(left, right):
            ids = rows_by_name[left][0]["row_id"], rows_by_name[right][0]["row_id"]
            yield *ids, left, right, len(rows_by_name[left]), len(
                rows_by_name[right]
            ), *overlap


def _compute_score(*check_counts):
    return mean(
        Fraction(100 * passed, total) for passed, total in check_counts if total
    )


def clean_facility_fields(data):
    text_columns = "health_center_level ownership officer_in_charge oic_phone_number oic_email".split()
    for row in data.health_facilities:
        cleaned = (
            row[name] if name == "ownership" else t.camel(row[name])
            for name in text_columns
        )
        staff_counts = (t.head_count(row[name]) for name in STAFF)
        yield row["row_id"], t.blank(_name(row)), *map(t.blank, cleaned), *staff_counts


def clean_health_facilities(data):
    code_lookup = places.build_code_lookup(
        places.extend_tree_with_facilities(data, places.load_stored_tree(data))
    )
    register = {}
    for rows in _group_by_file(data.health_facilities).values():
        register.update(t.group_by(rows, _id))
    for facility_id, rows in register.items():
        for row in rows:
            names = t.places(data, row)
            fields = (
                *names,
                _name(row),
                places.look_up(code_lookup, t.to_base_names(names))[0],
            )
            yield row["row_id"], row["source_file"], *map(
                t.blank, fields
            ), facility_id, "health"


def stream_facility_upsert(data):
    for facility_id, rows in t.group_by(data.health_facilities, _id).items():
        latest = t.newest(rows)
        first_seen_at = min(row["received_at"] for row in rows)
        names = t.places(data, latest)
        fields = map(
            t.blank, (_name(latest), *names, places.get_location_code(data, names))
        )
        yield facility_id, latest["row_id"], latest["received_at"], first_seen_at, len(
            rows
        ), *fields


def validate_coordinates(data):
    return [
        (row["row_id"], t.health_status(row), *_parse_coordinates(row))
        for row in data.health_facilities
    ]


def exact_duplicate_facilities(data):
    def get_dedup_key(row):
        return row["source_file"], _name(row), *t.places(data, row)

    for key, rows in t.group_by(data.health_facilities, get_dedup_key).items():
        if None not in key and len(rows) > 1:
            yield rows[0]["row_id"], *key, len(rows), [row["row_id"] for row in rows]


def similar_facility_names(data):
    return _find_similar_pairs(data.health_facilities)


def facility_duplicate_clusters(data):
    def normalize_name(row):
        return t.normalize_text(row["health_facility_name"])

    def get_blocking_key(row):
        area = t.to_base_names(t.places(data, row))[:2]
        return area if all(area) and normalize_name(row) else row["row_id"]

    for rows in t.group_by(data.health_facilities, get_blocking_key).values():
        rows_by_name = t.group_by(rows, normalize_name)
        for cluster in t.find_connected_components(rows_by_name, _compute_word_overlap):
            ids = [row["row_id"] for name in cluster for row in rows_by_name[name]]
            canonical_name = min(
                cluster, key=lambda name: (-len(rows_by_name[name]), name)
            )
            yield from ((row_id, min(ids), len(ids), canonical_name) for row_id in ids)


def facility_quality_report(data):
    duplicate_group_counts = Counter(
        group[1] for group in exact_duplicate_facilities(data)
    )
    for file, rows in _group_by_file(data.health_facilities).items():
        status_counts = Counter(map(t.health_status, rows))
        valid_location_count = sum(
            not places.unknown_places(data, t.places(data, row)) for row in rows
        )
        coordinate_count = len(rows) - status_counts["missing"]
        score = _compute_score(
            (valid_location_count, len(rows)),
            (status_counts["valid"], coordinate_count),
        )
        warnings = {
            "Data quality is below recommended threshold (80%)": score < 80,
            "Some facilities are missing coordinate data": status_counts["missing"],
            "Some facilities have invalid coordinates": status_counts["bad_format"]
            + status_counts["outside"],
        }
        counts = (
            len(rows),
            valid_location_count,
            coordinate_count,
            status_counts["valid"],
            duplicate_group_counts[file],
            len(list(_find_similar_pairs(rows))),
        )
        yield file, *counts, float(score), list(filter(warnings.get, warnings))


def facility_change_history(data):
    def get_tracked_attributes(row):
        level = t.normalize_text(row["health_center_level"])
        level = level and "".join(t.words(row["health_center_level"].upper()))
        return (
            level,
            t.normalize_text(row["ownership"]),
            t.normalize_text(row["officer_in_charge"]),
        )

    valid_rows = [
        row
        for row in data.health_facilities
        if _name(row) and all(t.places(data, row)[:2])
    ]
    for facility_key, rows in t.group_by(
        valid_rows, lambda row: (t.places(data, row)[0], _id(row))
    ).items():
        rows.sort(key=lambda row: (row["received_at"], row["row_id"]))
        versions = [
            (attributes, list(group))
            for attributes, group in groupby(rows, get_tracked_attributes)
        ]
        start_times = [group[0]["received_at"] for _, group in versions] + [None]
        for i, (attributes, group) in enumerate(versions):
            yield *facility_key, i + 1, *attributes, start_times[i], start_times[
                i + 1
            ], len(group)


def district_coordinate_outliers(data):
    valid_rows = [
        row for row in data.health_facilities if t.health_status(row) == "valid"
    ]
    for district, rows in t.group_by(
        valid_rows, lambda row: t.places(data, row)[0]
    ).items():
        centre = [median_low(axis) for axis in zip(*map(_parse_coordinates, rows))]
        offsets = [
            max(abs(a - b) for a, b in zip(_parse_coordinates(row), centre))
            for row in rows
        ]
        median_offset = median_low(offsets)
        for row, offset in zip(rows, offsets):
            if (
                district
                and len(rows) >= 5
                and offset > 0.1
                and offset > 5 * median_offset
            ):
                yield row["row_id"], district, *centre, offset, median_offset


def distance_km(one, other):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(b - a) / 2) for a, b in zip(one, other)
    )
    cos_lat_product = math.cos(math.radians(one[0])) * math.cos(math.radians(other[0]))
    return (
        2
        * 6371
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


def nearest_health_facility(data):
    sites = [row for row in data.health_facilities if t.health_status(row) == "valid"]
    sites = [(_parse_coordinates(row), row["row_id"]) for row in sites]
    for row in data.submissions:
        if t.coordinate_status(row["latitude"], row["longitude"]) == "valid":
            school_coords = t.number(row["latitude"]), t.number(row["longitude"])
            candidates = (
                (round(distance_km(school_coords, site), 9), row_id)
                for site, row_id in sites
            )
            distance, row_id = min(candidates, default=(None, None))
            yield row[
                "submission_id"
            ], row_id, distance, distance is not None and distance <= 5


def _has_total_mismatch(row, total):
    parts_sum = sum(row[part] or 0 for part in TOTALS[total])
    return row[total] is not None and abs(row[total] - parts_sum) > Fraction(
        abs(row[total]), 100
    )


def _classify_percentage(value):
    if t.missing(value):
        return None
    number = t.number(value) if isinstance(value, str) else value
    return "bad" if number is None else "valid" if 0 <= number <= 100 else "out"


def _get_latest_area_rows(data):
    def get_area_year_key(row):
        return *t.to_base_names(t.places(data, row))[:3], row["year"]

    rows_by_key = t.group_by(data.area_statistics, get_area_year_key)
    return {
        (district, subcounty, parish, year): t.newest(rows)
        for (district, subcounty, parish, year), rows in rows_by_key.items()
        if district and year is not None and (subcounty or not parish)
    }


def check_area_totals(data):
    for file, rows in _group_by_file(data.area_statistics).items():
        for total_column, part_columns in TOTALS.items():
            failed = sum(_has_total_mismatch(row, total_column) for row in rows)
            skipped = sum(row[total_column] is None for row in rows)
            yield file, total_column, part_columns, len(
                rows
            ) - failed - skipped, failed, skipped


def check_percentages(data):
    numeric_columns = [
        "year",
        *TOTALS,
        *sum(TOTALS.values(), []),
        "literacy_rate",
        "electricity_share",
    ]
    for file, rows in _group_by_file(data.area_statistics).items():
        for column in (*numeric_columns, "area_km2", "water_access_percent"):
            statuses = list(
                filter(None, (_classify_percentage(row[column]) for row in rows))
            )
            sample = [] if column == "water_access_percent" else statuses[:10]
            matches_by_values = bool(sample) and Fraction(
                sample.count("valid"), len(sample)
            ) >= Fraction(4, 5)
            matches_by_name = "percent" in column or "rate" in column
            if matches_by_name or matches_by_values:
                yield file, column, matches_by_name, matches_by_values, *map(
                    statuses.count, ("valid", "out", "bad")
                )


def area_quality_report(data):
    checks_by_file = t.group_by(check_percentages(data), lambda row: row[0])
    for file, rows in _group_by_file(data.area_statistics).items():
        valid_location_count = sum(
            not places.unknown_places(data, t.places(data, row)) for row in rows
        )
        pct_count = sum(
            (row[2] + row[3]) * sum(row[4:]) for row in checks_by_file[file]
        )
        valid_pct_count = sum(
            (row[2] + row[3]) * row[4] for row in checks_by_file[file]
        )
        score = _compute_score(
            (valid_location_count, len(rows)), (valid_pct_count, pct_count)
        )
        yield file, len(rows), valid_location_count, pct_count, valid_pct_count, float(
            score
        ), score < 80


def clean_area_statistics(data):
    pct_columns = ("water_access_percent", "literacy_rate", "electricity_share")
    for row in data.area_statistics:
        names = t.places(data, row)
        yield (
            row["row_id"],
            *map(t.blank, names[:3]),
            *t.pick(row, "year", "population_total"),
            places.get_location_code(data, names),
            "demographics",
            not any(_has_total_mismatch(row, total_column) for total_column in TOTALS),
            all(
                _classify_percentage(row[name]) in (None, "valid")
                for name in pct_columns
            ),
        )


def check_area_rollups(data):
    latest_rows = _get_latest_area_rows(data)
    child_keys = [key for key in latest_rows if key[1]]
    children_by_parent = t.group_by(
        child_keys, lambda key: (key[0], key[1] if key[2] else None, None, key[3])
    )
    for key in (key for key in latest_rows if key[2] is None):
        child_totals = [
            latest_rows[child]["population_total"]
            for child in children_by_parent.get(key, [])
        ]
        non_null_totals = [total for total in child_totals if total is not None]
        reported = latest_rows[key]["population_total"]
        child_sum = sum(non_null_totals) if non_null_totals else None
        status = "unchecked"
        if reported is not None and non_null_totals:
            status = (
                "ok" if 100 * abs(reported - child_sum) <= abs(reported) else "mismatch"
            )
        yield key[0], key[1] or "", key[3], reported, len(
            child_totals
        ), child_sum, status


def check_population_plausibility(data):
    latest_rows = {
        key: row
        for key, row in _get_latest_area_rows(data).items()
        if row["population_total"] is not None
    }
    for keys in t.group_by(latest_rows, lambda key: key[:3]).values():
        prev_population = None
        for row in (latest_rows[key] for key in sorted(keys, key=lambda key: key[3])):
            population = row["population_total"]
            households = row["households_total"]
            issues = {
                "not_positive": population <= 0,
                "jump": population > 0 < (prev_population or 0)
                and not 0.5 <= population / prev_population <= 2,
                "household_size": population > 0 < (households or 0)
                and not 1 <= population / households <= 15,
            }
            for issue in filter(issues.get, issues):
                yield row["row_id"], issue, row[
                    "year"
                ], population, prev_population, households
            prev_population = population


def health_coverage(data):
    population_by_area = {
        key[:2]: (key[3], row["population_total"])
        for key, row in sorted(
            _get_latest_area_rows(data).items(), key=lambda item: item[0][3]
        )
        if key[1] and not key[2] and (row["population_total"] or 0) > 0
    }
    named_rows = filter(_name, data.health_facilities)
    rows_by_area = t.group_by(
        named_rows, lambda row: t.to_base_names(t.places(data, row))[:2]
    )
    for area in filter(all, {*rows_by_area, *population_by_area}):
        facility_groups = t.group_by(
            rows_by_area.get(area, []), lambda row: t.name_slug(_name(row))
        ).values()
        midwife_count = sum(
            t.head_count(t.newest(rows)["enrolled_midwives"])
            for rows in facility_groups
        )
        year, population = population_by_area.get(area, (None, None))
        yield *area, len(
            facility_groups
        ), midwife_count, year, population, population and 10000 * len(
            facility_groups
        ) / population


def facility_issues(data):
    for file, rows in _group_by_file(data.health_facilities).items():
        unknown_places = [
            (place, row["row_id"])
            for row in rows
            for place in places.unknown_places(data, t.places(data, row))
        ]
        for (level, name), occurrences in t.group_by(
            unknown_places, lambda item: item[0]
        ).items():
            yield file, f"unknown_{level}", occurrences[0][1], len(occurrences), name
        for row in (
            row for row in rows if t.health_status(row) in ("bad_format", "outside")
        ):
            raw_coords = f"{row['geo_points_latitude']} {row['geo_points_longitude']}"
            yield file, f"coordinates_{t.health_status(row)}", row[
                "row_id"
            ], 1, raw_coords
        for first_row_id, name, row_count in {
            pair[1:6:2] for pair in _find_similar_pairs(rows)
        }:
            yield file, "similar_name", first_row_id, row_count, name
    for first_row_id, file, name, *_, row_count, _ in exact_duplicate_facilities(data):
        yield file, "exact_duplicate", first_row_id, row_count, name
