"""Brute-force file and bounds validation, register diffs, total repair and service scorecard."""

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import product, zip_longest

from tests.brute_force import facilities, files, schools
from tests.brute_force import text as t

REGISTER = """facility_id district county subcounty parish school_name ownership institution_type
    location_code thematic_area village latitude longitude""".split()
AMENITIES = """separate_gender_toilets teacher_toilets_available disability_accessible_toilets
    water_available handwashing_available electricity_available ict_lab_available""".split()


def _parse_exact_number(cell):
    value = t.number(cell) or 0
    return Fraction(t.trim(cell)) if 0 < abs(value) < math.inf else value


def _check_sum_columns(names, figures, records):
    for total_idx in (i for i in figures if "total" in names[i] or "sum" in names[i]):
        base_name = names[total_idx].replace("total", "").replace("sum", "").strip("_")
        part_indices = [i for i in figures if i != total_idx and base_name in names[i]]
        for record in (
            record for record in records if part_indices and record[total_idx]
        ):
            total = _parse_exact_number(record[total_idx])
            parts_sum = sum(_parse_exact_number(record[i]) for i in part_indices)
            yield 100 * abs(total - parts_sum) <= max(abs(total), 1)


def _check_percentage_columns(header, figures, records):
    for i, name in enumerate(map(str.lower, header)):
        results = [files._is_percentage(record[i]) for record in records if record[i]]
        matches_by_values = i in figures and 5 * sum(results[:10]) >= 4 * len(
            results[:10]
        )
        if (
            files._count_keyword_matches(name, "% percent rate")
            or matches_by_values
            and name != "row_id"
        ):
            yield from results


def validate_files_by_type(data):
    column_groups = t.group_by(
        files.infer_csv_schemas(data), lambda row: (row[0], row[3] != "string")
    )
    for file_id, path, header, records in files._get_readable_files(data, "raw/"):
        names = [name.lower() for name in files._standardize_names(data, path, header)]
        roles = dict(
            zip((*t.LEVELS, "name", "north", "east"), files._resolve_roles(names))
        )
        rows = [
            {role: col_no and record[col_no - 1] for role, col_no in roles.items()}
            for record in records
        ]
        data_type = files._classify_data_type(path, header, records)[0]
        results_by_rule = {"location": [any(roles[level] for level in t.LEVELS)]}
        if data_type == "facility":
            keys = [
                (t.camel(row["name"]), t.places(data, row))
                for row in rows
                if row["name"]
            ]
            statuses = (t.coordinate_status(row["north"], row["east"]) for row in rows)
            results_by_rule["name"] = [roles["name"] is not None]
            results_by_rule["coordinates"] = [status == "valid" for status in statuses]
            results_by_rule["unique_names"] = [
                key not in keys[:i] for i, key in enumerate(keys)
            ]
        else:
            numeric_indices = [
                row[1] - 1 for row in column_groups.get((file_id, True), [])
            ]
            summable_indices = [i for i in numeric_indices if names[i] != "row_id"]
            results_by_rule["sum_consistency"] = list(
                _check_sum_columns(names, summable_indices, records)
            )
            results_by_rule["percentage_bounds"] = list(
                _check_percentage_columns(header, numeric_indices, records)
            )
        for rule, results in results_by_rule.items():
            yield file_id, rule, data_type, len(results), results.count(False)


def _cross_product(start, end, point):
    return (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
        point[0] - start[0]
    )


def _find_hull_edges(points):
    """Return the convex hull edges (those with no point to their right), using exact arithmetic."""
    scaled = {
        point: tuple(int(Fraction(coord) * 2**80) for coord in point)
        for point in points
    }
    return [
        (start, end)
        for start, end in product(scaled, repeat=2)
        if (start != end or len(scaled) == 1)
        and all(
            _cross_product(scaled[start], scaled[end], other) >= 0
            for other in scaled.values()
        )
    ]


def _distance(edges, point):
    def distance_to_edge(start, end):
        segment = complex(*end) - complex(*start)
        offset = complex(*point) - complex(*start)
        return abs(
            offset - min(1, max(0, (offset / segment).real if segment else 0)) * segment
        )

    is_inside = all(_cross_product(*edge, point) > 0 for edge in edges)
    return 0.0 if is_inside else min(distance_to_edge(*edge) for edge in edges)


def classify_points(points_by_district, queries):
    """Yield the status, hull distance and containing districts for each (district, point) query."""
    edges = {
        district: _find_hull_edges(points)
        for district, points in points_by_district.items()
    }
    distance = cache(lambda district, point: _distance(edges[district], point))
    for district, point in queries:
        if district in edges and distance(district, point) <= 1e-9:
            yield "inside", 0.0, []
        else:
            outside_result = (
                ("outside", distance(district, point)) if district in edges else None
            )
            containing_districts = sorted(
                other for other in edges if distance(other, point) <= 1e-9
            )
            yield *(outside_result or ("no_outline", None)), containing_districts


def check_district_bounds(data):
    sources = (
        ("health_facilities", data.health_facilities, "row_id", "geo_points_"),
        ("school_surveys", data.submissions, "submission_id", ""),
    )
    records = [
        (
            dataset,
            row[id_column],
            t.places(data, row)[0],
            tuple(map(t.number, raw_coords)),
        )
        for dataset, rows, id_column, prefix in sources
        for row in rows
        for raw_coords in [(row[f"{prefix}latitude"], row[f"{prefix}longitude"])]
        if t.coordinate_status(*raw_coords) == "valid"
    ]
    outlier_ids = {row[0] for row in facilities.district_coordinate_outliers(data)}
    points_by_district = {
        district: [record[3] for record in group if record[1] not in outlier_ids]
        for (dataset, district), group in t.group_by(
            records, lambda record: record[::2]
        ).items()
        if dataset == "health_facilities" and district and len(group) >= 5
    }
    results = classify_points(points_by_district, [record[2:] for record in records])
    return [(*record[:3], *result) for record, result in zip(records, results)]


def _fit_to_parent_totals(lines, male, female):
    """Fit (weight, male, female) rows to the parent totals by bisecting on the male factor."""
    scale = (male + female) / sum(line[0] for line in lines)
    low, high = 1e-20, 1e20
    for _ in range(70):
        factor = math.sqrt(low * high)
        fitted = [
            [
                scale * weight * part / (factor * row_male + row_female)
                for part in (factor * row_male, row_female)
            ]
            for weight, row_male, row_female in lines
        ]
        male_sum, female_sum = map(sum, zip(*fitted))
        low, high = (
            (factor, high) if male_sum * female < female_sum * male else (low, factor)
        )
    return fitted


def repair_area_totals(data):
    usable, repaired = {}, {}
    for (*names, year), row in facilities._get_latest_area_rows(data).items():
        male, female, total = (
            row[f"population_{name}"] for name in ("male", "female", "total")
        )
        if total is not None and (male is None) != (female is None):
            male, female = (
                (total - female, female) if male is None else (male, total - male)
            )
        if min(male or 0, female or 0) <= 0:
            yield row["row_id"], "unusable", total, None, None, None
            continue
        is_consistent = total is not None and 100 * abs(total - male - female) <= abs(
            total
        )
        usable[year, *filter(None, names)] = row, (
            total if is_consistent else male + female,
            male,
            female,
        )
    for parent, keys in t.group_by(
        sorted(usable, key=len), lambda key: key[:-1]
    ).items():
        rows, counts = zip(*map(usable.get, keys))
        anchored = [
            [weight * part / sum(parts) for part in parts] for weight, *parts in counts
        ]
        status = "fitted" if parent in repaired else "anchor"
        repaired |= zip(
            keys,
            (
                _fit_to_parent_totals(counts, *repaired[parent])
                if parent in repaired
                else anchored
            ),
        )
        for key, row in zip(keys, rows):
            yield row["row_id"], status, row["population_total"], *repaired[key], sum(
                repaired[key]
            )


def diff_register_entries(old, new):
    """Yield the added, removed and changed entries between two registers keyed by row ID."""
    indexes = [
        t.group_by(sorted(register), lambda row_id: register[row_id]["facility_id"])
        for register in (old, new)
    ]
    for key in {*indexes[0], *indexes[1]}:
        old_ids, new_ids = (list(index.get(key, [])) for index in indexes)
        for old_id in list(old_ids):
            if matching_ids := [
                new_id for new_id in new_ids if old[old_id] == new[new_id]
            ]:
                old_ids.remove(old_id)
                new_ids.remove(matching_ids[0])
        for old_id, new_id in zip_longest(old_ids, new_ids):
            if None in (old_id, new_id):
                yield old_id, new_id, key, "added" if old_id is None else "removed", []
            else:
                changed_columns = sorted(
                    name
                    for name in old[old_id]
                    if old[old_id][name] != new[new_id][name]
                )
                yield old_id, new_id, key, "changed", changed_columns


def compare_school_registers(data):
    stored = data.education_facilities
    old = {
        row["row_id"]: {name: t.blank(row[name]) for name in REGISTER} for row in stored
    }
    new = {
        row_id: (
            old[row_id]
            if origin == "stored"
            else dict(zip(REGISTER, [*row, "education", "", "", ""]))
        )
        for origin, row_id, *row in schools.process_enrolment_any_level(data)
        for row_id in [row_id if origin == "stored" else row_id + Fraction(1, 2)]
    }
    for old_id, new_id, *change in diff_register_entries(old, new):
        yield old_id, None if new_id is None else math.floor(new_id), *change


def update_health_register(data):
    max_received_at = max(
        (row["received_at"] for row in data.health_facilities), default=None
    )
    batches = t.group_by(
        data.health_facilities,
        lambda row: (max_received_at - row["received_at"]).days < 365,
    )
    register = {}
    for is_recent in sorted(batches):
        for rows in facilities._group_by_file(batches[is_recent]).values():
            for key, group in t.group_by(rows, facilities._id).items():
                register[key] = [
                    (row["row_id"], row["source_file"], key, is_recent) for row in group
                ]
    return [row for rows in register.values() for row in rows]


def district_service_scorecard(data):
    def get_school_id(row):
        subcounty = t.strip_qualifiers(row["subcounty"], "subcounty")
        return t.facility_id(t.expand_school(row["school_name"]), subcounty)

    columns = list(data.health_facilities[0]) if data.health_facilities else []
    service_columns = [name for name in columns if name.endswith("_yn")][:24]
    stock_prefixes = ("zinc", "rapid", "act_", "amoxicillin", "digital_clinical")
    service_columns += [name for name in columns if name.startswith(stock_prefixes)]
    surveys = [
        row | {"row_id": row["submission_id"], "received_at": row["submitted_at"]}
        for row in data.submissions
    ]
    for sector, rows, name_column, get_id, indicators in (
        ("education", surveys, "school_name", get_school_id, AMENITIES),
        (
            "health",
            data.health_facilities,
            "health_facility_name",
            facilities._id,
            service_columns,
        ),
    ):
        valid_rows = [
            r
            for r in rows
            if not any(t.missing(r[c]) for c in (*t.LEVELS[:2], name_column))
        ]
        rows_by_facility = t.group_by(
            valid_rows, lambda row: (t.places(data, row)[0], get_id(row))
        )
        latest_rows = [
            (district, t.newest(group))
            for (district, _), group in rows_by_facility.items()
        ]
        for indicator in indicators:
            answers = [
                (district, t.trim(row[indicator] or "").lower())
                for district, row in latest_rows
            ]
            yes_counts = Counter(
                district for district, answer in answers if answer == "yes"
            )
            answered_counts = Counter(
                district for district, answer in answers if answer in ("yes", "no")
            )
            national_share = (
                yes_counts.total() / answered_counts.total()
                if answered_counts
                else None
            )
            for district, facility_count in Counter(
                district for district, _ in answers
            ).items():
                counts = facility_count, answered_counts[district], yes_counts[district]
                share = (
                    yes_counts[district] / answered_counts[district]
                    if answered_counts[district]
                    else None
                )
                yield sector, district, indicator, *counts, share, national_share
