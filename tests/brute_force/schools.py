"""Brute-force references for the school register, surveys, enrolment, exams and institution counts."""

from collections import Counter
from copy import copy
from fractions import Fraction
from functools import cache

from tests.brute_force import places
from tests.brute_force import text as t
from tests.brute_force.text import LEVELS, PRIMARY_GRADES, SECONDARY_GRADES

EXAM_COUNTS = (
    "division_1 division_2 division_3 division_4 ungraded absent total".split()
)
IDENTITY = ("district", "county", "subcounty", "school_name", "ownership")


def _group_by_file(rows):
    return t.group_by(rows, lambda row: row["source_file"])


def _id(row):
    return t.facility_id(row["school_name"], t.place(row["subcounty"]))


def _prefix(data, row, label):
    return (t.places(data, row)[0] or "unknown").lower().replace(" ", "_") + label


def _cleaned(data, row):
    names = t.places(data, row)
    identifiers = {
        "location_code": places.get_location_code(data, names),
        "facility_id": _id(row),
    }
    return {**row, **dict(zip(LEVELS, names)), **identifiers}


def _get_text_fields(row, names):
    return [t.blank(row[name]) for name in names.split()]


def _select_rows_for_job(data, rows, job):
    return [
        _cleaned(data, row)
        for row in rows
        if job in t.get_jobs_for_filename(row["source_file"])
    ]


def _schools(rows, keys):
    valid_rows = [row for row in rows if not any(t.missing(row[key]) for key in keys)]
    return list(t.group_by(valid_rows, lambda row: t.pick(row, *keys)).values())


def _extract_enrolment_schools(data, rows):
    for group in _schools(rows, IDENTITY):
        parish = next(
            (row["parish"] for row in group if not t.missing(row["parish"])), None
        )
        yield _cleaned(data, {**group[0], "parish": parish})


def _has_any_grade(row, grades):
    return any(row[grade] is not None for grade in grades)


def expand_school_names(data):
    return [
        (row["submission_id"], t.expand_school(row["school_name"]))
        for row in data.submissions
    ]


def facility_ids(data):
    for row in data.education_facilities:
        yield row["row_id"], _id(row), t.facility_id(
            row["school_name"], t.places(data, row)[0]
        )


def register_csv_roundtrip(data):
    for row in data.education_facilities:
        yield tuple(None if value == "" else value for value in row.values())


def duplicate_facility_ids(data):
    for key, rows in t.group_by(
        data.education_facilities, lambda row: row["facility_id"]
    ).items():
        if len(rows) > 1 and not t.missing(key):
            row_ids = [row["row_id"] for row in rows]
            districts = sorted({t.places(data, row)[0] for row in rows} - {None})
            yield key, len(row_ids), row_ids[0], row_ids, districts, len(districts) > 1


def rekey_education_facilities(data):
    def build_new_id(row):
        return f"{t.slug_or_unknown(row['school_name'])}_{t.slug_or_unknown(row['subcounty'])}"

    for new_id, (row, *duplicates) in t.group_by(
        data.education_facilities, build_new_id
    ).items():
        stored_values = t.pick(row, "school_name", "district", "subcounty")
        old_id = row["facility_id"]
        yield new_id, row["row_id"], old_id, old_id != new_id, len(
            duplicates
        ), *stored_values


def orphans_after_rekey(data):
    new_ids = {row[0] for row in rekey_education_facilities(data)}
    old_ids = {row["facility_id"] for row in data.education_facilities}
    named_rows = [
        row
        for row in data.enrolment + data.exam_results
        if not t.missing(row["school_name"])
    ]
    for key, rows in t.group_by(named_rows, _id).items():
        if key not in new_ids:
            exam_count = sum("absent" in row for row in rows)
            latest_year = max(
                (row["year"] for row in rows if row["year"] is not None), default=None
            )
            yield key, len(rows) - exam_count, exam_count, latest_year, key in old_ids


def extract_schools(data):
    for file, rows in _group_by_file(data.exam_results).items():
        has_parish = any(not t.missing(row["parish"]) for row in rows)
        for group in _schools(rows, (*IDENTITY, "parish") if has_parish else IDENTITY):
            row = _cleaned(data, group[0])
            year = next(
                (record["year"] for record in group if record["year"] is not None), None
            )
            yield (
                *(row["row_id"], file, len(group), year),
                *_get_text_fields(
                    row,
                    "district county subcounty parish village school_name ownership",
                ),
                *(
                    "Primary",
                    "education",
                    "",
                    "",
                    row["location_code"],
                    row["facility_id"],
                ),
            )


def _process_enrolment(data, job, texts, grades):
    for row in _select_rows_for_job(data, data.enrolment, job):
        yield (
            *(row["row_id"], row["source_file"], *_get_text_fields(row, texts)),
            *(row["year"], t.blank(row["gender"]), *t.pick(row, *grades, "subtotal")),
            *_get_text_fields(row, "location_code facility_id"),
        )


def process_primary_enrolment(data):
    text_columns = "district county subcounty parish school_name ownership"
    return _process_enrolment(data, "primary_enrolment", text_columns, PRIMARY_GRADES)


def process_secondary_enrolment(data):
    return _process_enrolment(
        data, "secondary_enrolment", " ".join(IDENTITY), SECONDARY_GRADES
    )


def process_exam_results(data):
    for row in _select_rows_for_job(data, data.exam_results, "exam"):
        yield (
            row["row_id"],
            t.file_name(row["source_file"]).removesuffix(".csv") + "_cleaned.csv",
            *_get_text_fields(
                row, "district county subcounty parish school_name ownership"
            ),
            *t.pick(row, "year", *EXAM_COUNTS),
            *_get_text_fields(row, "location_code facility_id"),
        )


def process_enrolment_any_level(data):
    stored = [{**row, "origin": "stored"} for row in data.education_facilities]
    register = t.group_by(stored, lambda row: row["facility_id"])
    for file, rows in _group_by_file(data.enrolment).items():
        type_checks = [
            ("Primary", "primary" in t.file_name(file).lower()),
            ("Secondary", "secondary" in t.file_name(file).lower()),
            ("Primary", any(_has_any_grade(row, PRIMARY_GRADES) for row in rows)),
            ("Secondary", any(_has_any_grade(row, SECONDARY_GRADES) for row in rows)),
        ]
        institution_type = next(
            (label for label, matched in type_checks if matched), "Unknown"
        )
        labels = {"origin": "enrolment", "institution_type": institution_type}
        schools = [school | labels for school in _extract_enrolment_schools(data, rows)]
        register.update(t.group_by(schools, lambda row: row["facility_id"]))
    text_columns = "district county subcounty parish school_name ownership institution_type location_code"
    for row in (row for rows in register.values() for row in rows):
        yield row["origin"], row["row_id"], *_get_text_fields(
            row, "facility_id " + text_columns
        )


def enrolment_processing_reports(data):
    existing_ids = {row["facility_id"] for row in data.education_facilities}
    for file, rows in _group_by_file(data.enrolment).items():
        schools = list(_extract_enrolment_schools(data, rows))
        updated = sum(school["facility_id"] in existing_ids for school in schools)
        invalid = sum(
            bool(places.unknown_places(data, t.pick(row, *LEVELS))) for row in schools
        )
        counts = len(rows), len(schools), len(schools) - updated, updated, invalid
        yield file, _prefix(data, rows[0], "_enrollment"), *counts
        existing_ids.update(school["facility_id"] for school in schools)


def process_institution_counts(data):
    for row in data.institution_counts:
        if "institutions" in t.get_jobs_for_filename(row["source_file"]):
            names = t.places(data, row)
            yield (
                *(
                    row["row_id"],
                    row["source_file"],
                    *map(t.blank, names[:2]),
                    row["year"],
                ),
                t.blank(row["level"]),
                *t.pick(row, "government", "private", "community", "total"),
                *(t.blank(places.get_location_code(data, names)), "education"),
            )


def institution_count_reports(data):
    for file, rows in t.group_by(
        process_institution_counts(data), lambda row: row[1]
    ).items():
        prefix = (rows[0][2] or "unknown").lower().replace(
            " ", "_"
        ) + "_institutions_count"
        distinct_counts = (len({row[i] for row in rows} - {None}) for i in (3, 4, 5))
        unknown = (
            places.unknown_places(data, (row[2] or None, row[3] or None))
            for row in rows
        )
        yield file, prefix, len(rows), *distinct_counts, sum(map(bool, unknown))


def merge_school_surveys(data):
    def clean_names(row):
        names = {level: t.strip_qualifiers(row[level], level) for level in LEVELS}
        return {**row, **names, "school_name": t.expand_school(row["school_name"])}

    survey_defaults = {"submission_id": None, "total_learners": None, "action": "kept"}
    register = [row | survey_defaults for row in data.education_facilities]
    unmatched_by_id = t.group_by(register, lambda row: row["facility_id"])
    for row in map(clean_names, data.submissions):
        key = t.facility_id(row["school_name"], row["subcounty"])
        if unmatched_by_id.get(key):
            entry = unmatched_by_id[key].pop(0)
            entry["action"] = "updated"
        else:
            entry = dict.fromkeys(("row_id", "county", "latitude", "longitude"))
            register.append(entry)
            entry.update(action="added", facility_id=key)
        present_coords = [
            name for name in ("latitude", "longitude") if not t.missing(row[name])
        ]
        for name in (
            *LEVELS,
            "school_name",
            "ownership",
            "submission_id",
            "total_learners",
            *present_coords,
        ):
            entry[name] = row[name]
        entry["location_code"] = places.get_location_code(data, t.pick(row, *LEVELS))
        entry["institution_type"] = "Primary"
    text_columns = "action facility_id district county subcounty parish village school_name ownership"
    text_columns += " institution_type latitude longitude location_code"
    for row in map(clean_names, register):
        yield row["row_id"], row["submission_id"], *_get_text_fields(
            row, text_columns
        ), row["total_learners"]


def update_school_register(data):
    columns = "facility_id district county subcounty parish school_name ownership institution_type"
    columns = [*columns.split(), "location_code", "village", "latitude", "longitude"]
    upserted = sorted(process_enrolment_any_level(data), key=lambda row: row[1])
    retained_ids = {row[1] for row in upserted if row[0] == "stored"}
    added = (
        dict(zip(columns, (*row[2:], "", "", "")))
        for row in upserted
        if row[0] != "stored"
    )
    updated_data = copy(data)
    updated_data.education_facilities = [
        *(row for row in data.education_facilities if row["row_id"] in retained_ids),
        *(row | {"row_id": None} for row in added),
    ]
    return (row[1:] for row in merge_school_surveys(updated_data))


def stream_survey_progress(data):
    def get_group_key(row):
        return row["submitted_at"].date(), t.places(data, row)[0] or ""

    for key, rows in t.group_by(data.submissions, get_group_key).items():
        status_counts = Counter(
            t.coordinate_status(row["latitude"], row["longitude"]) for row in rows
        )
        learners = sum(row["total_learners"] or 0 for row in rows)
        invalid = status_counts["bad_format"] + status_counts["outside"]
        yield *key, len(rows), status_counts["missing"], invalid, learners


def check_enrolment_totals(data):
    for row in data.enrolment:
        total = row["subtotal"]
        grade_sum = sum(row[grade] or 0 for grade in PRIMARY_GRADES + SECONDARY_GRADES)
        if total is not None and abs(total - grade_sum) > Fraction(abs(total), 100):
            yield row["row_id"], row["source_file"], total, grade_sum, total - grade_sum


def stream_enrolment_coding(data):
    def get_group_key(row):
        return places.get_location_code(data, t.places(data, row)), row["year"]

    failed_ids = {row[0] for row in check_enrolment_totals(data)}
    for (code, year), rows in t.group_by(data.enrolment, get_group_key).items():
        if year is not None:
            learners = sum(row["subtotal"] or 0 for row in rows)
            failures = sum(row["row_id"] in failed_ids for row in rows)
            yield code, year, len(rows), learners, failures, t.newest(rows)[
                "received_at"
            ]


def _get_school_year_key(data, row):
    district, subcounty = t.to_base_names(t.places(data, row))[:2]
    if (
        district
        and subcounty
        and not t.missing(row["school_name"])
        and row["year"] is not None
    ):
        return (
            district,
            t.facility_id(t.camel(row["school_name"]), subcounty),
            row["year"],
        )
    return None


@cache
def current_enrolment(data):
    def get_dedup_key(row):
        return _get_school_year_key(data, row), t.trim(row["gender"] or "").lower()

    result = []
    for (school_year, gender), rows in t.group_by(
        data.enrolment, get_dedup_key
    ).items():
        if school_year and gender in ("boys", "girls"):
            row = t.newest(rows)
            learners = row["subtotal"]
            if learners is None and _has_any_grade(
                row, PRIMARY_GRADES + SECONDARY_GRADES
            ):
                learners = sum(
                    row[grade] or 0 for grade in PRIMARY_GRADES + SECONDARY_GRADES
                )
            stage = "secondary" if _has_any_grade(row, SECONDARY_GRADES) else "unknown"
            stage = "primary" if _has_any_grade(row, PRIMARY_GRADES) else stage
            subcounty = t.base_subcounty(t.place(row["subcounty"]))
            result.append(
                (
                    *school_year,
                    gender,
                    row["row_id"],
                    subcounty,
                    stage,
                    learners,
                    len(rows),
                )
            )
    return result


def enrolment_rollup(data):
    key_funcs = {
        "subcounty": lambda row: (row[0], row[5], row[2]),
        "district": lambda row: (row[0], "", row[2]),
        "country": lambda row: ("", "", row[2]),
    }
    for level, key_func in key_funcs.items():
        for key, rows in t.group_by(current_enrolment(data), key_func).items():
            boys, girls = (
                sum(r[7] or 0 for r in rows if r[3] == gender)
                for gender in ("boys", "girls")
            )
            code = (
                places.look_up(places.stored_codes(data), key[:2])[0]
                if key[0]
                else None
            )
            school_count = len({row[:2] for row in rows})
            yield level, *key, code, school_count, boys, girls, (
                girls / boys if boys else None
            )


def _group_learner_counts(data):
    groups = t.group_by(current_enrolment(data), lambda row: row[:3])
    return {
        key: [row[7] for row in rows if row[7] is not None]
        for key, rows in groups.items()
    }


def enrolment_trends(data):
    totals = {
        key: sum(counts)
        for key, counts in _group_learner_counts(data).items()
        if len(counts) == 2
    }
    for (*school, year), current in totals.items():
        previous = totals.get((*school, year - 1))
        growth = (current - previous) / previous if (previous or 0) > 0 else None
        yield *school, year, current, previous, growth, growth is not None and not -0.5 <= growth <= 1


def school_year_profile(data):
    learners = _group_learner_counts(data)
    results = {}
    for key, rows in t.group_by(
        data.exam_results, lambda row: _get_school_year_key(data, row)
    ).items():
        counts = [count or 0 for count in t.pick(t.newest(rows), *EXAM_COUNTS[:5])]
        if key:
            pass_rate = sum(counts[:4]) / sum(counts) if sum(counts) > 0 else None
            results[key] = sum(counts), sum(counts[:4]), pass_rate
    keys_with_rate = [key for key in results if results[key][2] is not None]
    peer_groups = t.group_by(keys_with_rate, lambda key: key[::2])
    for key in {*learners, *results}:
        result, rank = results.get(key, (None, None, None)), None
        if result[2] is not None:
            rank = 1 + sum(
                results[peer][2] > result[2] for peer in peer_groups[key[::2]]
            )
        yield *key, sum(learners[key]) if learners.get(key) else None, *result, rank


def reconcile_institution_counts(data):
    def get_join_key(row):
        return (
            *t.to_base_names(t.places(data, row))[:2],
            row["year"],
            t.trim(row["level"] or "").lower(),
        )

    reports_by_key = t.group_by(data.institution_counts, get_join_key)
    enrolment_by_key = t.group_by(
        current_enrolment(data), lambda row: (row[0], row[5], row[2], row[6])
    )
    for key in {*reports_by_key, *enrolment_by_key}:
        if None not in key and key[3] in ("primary", "secondary"):
            reported = (
                t.newest(reports_by_key[key])["total"]
                if key in reports_by_key
                else None
            )
            observed = len({row[1] for row in enrolment_by_key.get(key, [])})
            if reported is None:
                yield *key, None, observed, None, "not_reported"
            else:
                diff = reported - observed
                status = (
                    "equal"
                    if diff == 0
                    else "more_reported" if diff > 0 else "fewer_reported"
                )
                yield *key, reported, observed, diff, status
