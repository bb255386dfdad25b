"""Brute-force CSV parsing, file classification, header standardization and batch job results."""

import re
from statistics import mean

from tests.brute_force import places
from tests.brute_force import text as t

# Header prefixes to strip, header abbreviations, and theme classification keywords.
PREFIXES = [
    "Number of ",
    "Total number of ",
    "Does the ",
    "Is there ",
    "What is the ",
    "Where is the ",
]
SHORTENED = {
    "Number": "num",
    "Percentage": "pct",
    "Available": "avail",
    "Functional": "func",
    "Infrastructure": "infra",
}
THEMES = {
    "health": "health medical clinic hospital hc facility centre center",
    "education": "school education learning university college",
    "water": "water borehole well source supply",
    "demographics": "population census demographic people",
    "economic": "market business economic income trade",
    "infrastructure": "infrastructure road bridge building",
}


def parse_csv(content):
    """Parse CSV text into (header, records), or return None if it is empty or malformed."""
    content = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    records, cells, cell, pos, record_start = [], [], "", 0, 0
    at_cell_start = True
    while pos <= len(content):
        line_ending = next(
            (end for end in ("\r\n", "\n") if content.startswith(end, pos)), None
        )
        if line_ending or pos == len(content):
            if pos > record_start:
                records.append([*cells, cell])
            pos = record_start = pos + len(line_ending or " ")
            cells, cell, at_cell_start = [], "", True
        elif content[pos] == ",":
            cells, cell, pos, at_cell_start = [*cells, cell], "", pos + 1, True
        elif content[pos] == '"' and at_cell_start:
            pos += 1
            while not content.startswith('"', pos) or content.startswith('""', pos):
                if pos >= len(content):
                    return None
                cell += content[pos]
                pos += 2 if content[pos] == '"' else 1
            pos, at_cell_start = pos + 1, False
        else:
            cell, pos, at_cell_start = cell + content[pos], pos + 1, False
    if not records or any(len(record) > len(records[0]) for record in records):
        return None
    header, *rows = records
    return header, [
        [None if t.missing(cell) else cell for cell in row]
        + [None] * (len(header) - len(row))
        for row in rows
    ]


def _parse_files_under(data, folder="", suffix=".csv"):
    for file in data.raw_files:
        if file["path"].startswith(folder) and file["path"].endswith(suffix):
            yield file["file_id"], file["path"], *(
                parse_csv(file["content"]) or (None, None)
            )


def _get_readable_files(data, folder="", suffix=".csv"):
    return [
        file for file in _parse_files_under(data, folder, suffix) if file[2] is not None
    ]


def _count_keyword_matches(text, keywords):
    return sum(keyword in text.lower() for keyword in keywords.split())


def _classify_data_type(path, header, records, edited=False):
    def header_contains_any(keywords):
        return any(_count_keyword_matches(name, keywords) for name in header)

    file_name = t.file_name(path)
    facility_score = _count_keyword_matches(
        file_name, "facility health school clinic hospital centre center"
    )
    facility_score += 3 * header_contains_any(
        "facility clinic hospital centre"
    ) + 2 * header_contains_any("lat geo")
    aggregated_score = _count_keyword_matches(
        file_name, "population demographic economic summary total count"
    )
    aggregated_score += 2 * header_contains_any("total sum count")
    if edited:
        facility_score += _count_keyword_matches(file_name, "borehole")
        aggregated_score += _count_keyword_matches(file_name, "census")
    aggregated_score += 2 * any(
        "%" in (cell or "") for record in records[:1] for cell in record
    )
    return (
        "aggregated" if aggregated_score > facility_score else "facility",
        facility_score,
        aggregated_score,
    )


def _classify_theme(path, header, edited=False):
    themes = THEMES | {"exams": "analysis division"} if edited else THEMES
    for source, text in (("name", t.file_name(path)), ("headers", " ".join(header))):
        best_theme = max(
            themes, key=lambda theme: _count_keyword_matches(text, themes[theme])
        )
        if _count_keyword_matches(text, themes[best_theme]):
            return best_theme, _count_keyword_matches(text, themes[best_theme]), source
    return "general", 0, "none"


def _get_fallback_name(name, edited):
    for prefix in PREFIXES + ["Name of the "] * edited:
        name = name.removeprefix(prefix)
    for suffix in [" (Yes/No)", " available", " present"] + [" (average)"] * edited:
        name = name.removesuffix(suffix)
    for word, abbreviation in [*SHORTENED.items()] + [("Population", "pop")] * edited:
        name = name.replace(word, abbreviation)
    sanitized = "".join(c for c in name if c.isalnum() or c == "_" or not t.words(c))
    return "_".join(t.words(sanitized.lower().replace("_", " "))) or "unknown_column"


def _standardize_name(data, name, kind, matches_selector, edited=False):
    rules = [rule for rule in data.mapping_rules if rule["source_text"] == name]
    matching_rules = [rule for rule in rules if rule["rule_kind"] == "global"]
    matching_rules += [
        rule
        for rule in rules
        if rule["rule_kind"] == kind and matches_selector(rule["selector"])
    ]
    return (
        matching_rules[0]["target_text"]
        if matching_rules
        else _get_fallback_name(name, edited)
    )


def _standardize_names(data, path, header, edited=False):
    file_name = t.file_name(path).lower()
    return [
        _standardize_name(data, name, "file", file_name.__contains__, edited)
        for name in header
    ]


def _resolve_roles(names, edited=False):
    def find_columns(*patterns):
        matches = [
            col_no
            for col_no, name in enumerate(names, 1)
            if any(p in name.lower() for p in patterns)
        ]
        return matches or [None]

    snake_case_aliases = ["sub_county", "town_council"] * edited
    return (
        find_columns("district")[0],
        find_columns("subcounty", "sub county", "town council", *snake_case_aliases)[0],
        find_columns("parish", "ward")[0],
        find_columns("village", "cell")[0],
        find_columns("name", "health facility", *["health_facility"] * edited)[0],
        find_columns("latitude" if edited else "lat")[-1],
        find_columns("lon", "lng")[-1],
    )


def _get_column_action(data, name):
    lower_name = name.lower()
    for rule in data.mapping_rules:
        pattern = rule["source_text"].lower()
        is_partial_match = (
            pattern in lower_name
            and "latitude" not in lower_name
            and "longitude" not in lower_name
        )
        if rule["rule_kind"] == "survey_drop" and (
            pattern == lower_name or is_partial_match
        ):
            return "drop", None
    for rule in data.mapping_rules:
        if rule["rule_kind"] == "survey" and rule["source_text"] == name:
            return "rename", rule["target_text"]
    return "keep", name


def read_csv_files(data):
    return [
        (file_id, row_no, cells)
        for file_id, _, _, records in _get_readable_files(data)
        for row_no, cells in enumerate(records, 1)
    ]


def infer_csv_schemas(data):
    for file_id, _, header, records in _get_readable_files(data):
        for i, name in enumerate(header):
            non_null_cells = [record[i] for record in records if record[i] is not None]
            dtype = "string"
            if non_null_cells and all(
                t.number(cell) is not None for cell in non_null_cells
            ):
                is_integer = all(
                    re.fullmatch("[+-]?[0-9]{1,18}", t.trim(cell))
                    for cell in non_null_cells
                )
                dtype = "bigint" if is_integer else "double"
            yield file_id, i + 1, name, dtype, len(non_null_cells), len(records) - len(
                non_null_cells
            )


def discover_input_files(data):
    for file in data.raw_files:
        path = file["path"]
        jobs = [
            job
            for job, folder, suffix in (
                ("facility", "raw/facilities/", ".csv"),
                (
                    "school_survey",
                    "raw/facilities/education/",
                    "primary_school_dataset.csv",
                ),
                (
                    "combine_exams",
                    "processed/ple_analysis/",
                    "_ple_analysis_cleaned.csv",
                ),
                *(
                    (job, "raw/trends/", ".csv")
                    for job in t.get_jobs_for_filename(path)
                ),
            )
            if path.startswith(folder) and path.endswith(suffix)
        ]
        yield from ((file["file_id"], job, path) for job in jobs or ["none"])


def detect_data_type(data):
    return [
        (file_id, *_classify_data_type(*rest))
        for file_id, *rest in _get_readable_files(data)
    ]


def detect_thematic_area(data):
    return [
        (file_id, *_classify_theme(path, header))
        for file_id, path, header, _ in _get_readable_files(data)
    ]


def detect_institution_type(data):
    for file_id, path, header, _ in _get_readable_files(data, "raw/trends/"):
        levels = ("Primary", "Secondary")
        matches = [
            (level, "name")
            for level in levels
            if level.lower() in t.file_name(path).lower()
        ]
        for level in levels:
            if any(
                re.fullmatch(level[0].lower() + "[0-9]+", name.lower())
                for name in header
            ):
                matches.append((level, "headers"))
        yield file_id, *(matches[0] if matches else ("Unknown", "none"))


def standardize_headers(data):
    for file_id, path, header, _ in _get_readable_files(data):
        names = _standardize_names(data, path, header)
        for col_no, (raw_name, name) in enumerate(zip(header, names), 1):
            yield file_id, col_no, raw_name, name, names.count(name) > 1


def standardize_headers_by_context(data):
    for file_id, path, header, records in _get_readable_files(data):
        contexts = {
            "data_type": _classify_data_type(path, header, records)[0],
            "theme": _classify_theme(path, header)[0],
        }
        for col_no, name in enumerate(header, 1):
            names = (
                _standardize_name(data, name, kind, value.__eq__)
                for kind, value in contexts.items()
            )
            yield file_id, col_no, name, *names


def select_survey_columns(data):
    survey_files = _get_readable_files(
        data, "raw/facilities/education/", "primary_school_dataset.csv"
    )
    for file_id, _, header, _ in survey_files:
        yield from (
            (file_id, col_no, name, *_get_column_action(data, name))
            for col_no, name in enumerate(header, 1)
        )
        renamed_columns = [
            name for name in header if _get_column_action(data, name)[0] == "rename"
        ]
        for rule in data.mapping_rules:
            if (
                rule["rule_kind"] == "survey"
                and rule["source_text"] not in renamed_columns
            ):
                yield file_id, 0, rule["source_text"], "absent", rule["target_text"]


def resolve_column_roles(data):
    for file_id, path, header, _ in _get_readable_files(data):
        yield file_id, *_resolve_roles(_standardize_names(data, path, header))


def preview_settings_change(data):
    def infer_metadata(path, header, records, edited):
        names = _standardize_names(data, path, header, edited)
        roles = (f"{role}_col" for role in (*t.LEVELS, "name", "latitude", "longitude"))
        return {
            ("data_type", 0): _classify_data_type(path, header, records, edited)[0],
            ("thematic_area", 0): _classify_theme(path, header, edited)[0],
            **{("standard_name", col_no): name for col_no, name in enumerate(names, 1)},
            **{
                (role, 0): col_no and str(col_no)
                for role, col_no in zip(roles, _resolve_roles(names, edited))
            },
        }

    for file_id, *file in _get_readable_files(data):
        old, new = infer_metadata(*file, edited=False), infer_metadata(
            *file, edited=True
        )
        yield from (
            (file_id, *key, old[key], new[key]) for key in old if old[key] != new[key]
        )


def batch_clean_facility_files(data):
    for file_id, path, header, records in _parse_files_under(data, "raw/facilities/"):
        if not records:
            yield file_id, path, "error", *[None] * 6
            continue
        district_col, subcounty_col, _, _, name_col, lat_col, lon_col = _resolve_roles(
            _standardize_names(data, path, header)
        )
        ids, valid_coord_count = set(), 0
        for cells in ([None, *record] for record in records):
            if lat_col and lon_col:
                valid_coord_count += (
                    t.coordinate_status(cells[lat_col], cells[lon_col]) == "valid"
                )
            if name_col and subcounty_col:
                ids.add(
                    t.facility_id(
                        t.camel(cells[name_col]), t.place(cells[subcounty_col])
                    )
                )
            elif name_col and district_col:
                district = t.places(data, {"district": cells[district_col]})[0]
                ids.add(t.facility_id(t.camel(cells[name_col]), district))
        data_type = _classify_data_type(path, header, records)[0]
        theme = _classify_theme(path, header)[0]
        register_name = theme.replace("general", "facilities") + "_facilities_cleaned"
        yield file_id, path, "completed", data_type, theme, register_name, len(
            records
        ), valid_coord_count, len(ids)


def batch_school_survey_files(data):
    existing_ids = {row["facility_id"] for row in data.education_facilities}
    survey_files = _parse_files_under(
        data, "raw/facilities/education/", "primary_school_dataset.csv"
    )
    for file_id, path, header, records in survey_files:
        names = [_get_column_action(data, name)[1] for name in header or []]
        if not records or "school_name" not in names or "subcounty" not in names:
            yield file_id, path, "failed", None, None, None
            continue
        ids = {
            t.facility_id(
                t.expand_school(record[names.index("school_name")]),
                t.strip_qualifiers(record[names.index("subcounty")], "subcounty"),
            )
            for record in records
        }
        yield file_id, path, "success", len(records), len(ids), len(ids & existing_ids)
        existing_ids |= ids


def batch_trend_files(data):
    for job in (
        "primary_enrolment",
        "secondary_enrolment",
        "any_enrolment",
        "exam",
        "institutions",
    ):
        files = [
            file
            for file in _parse_files_under(data, "raw/trends/")
            if job in t.get_jobs_for_filename(file[1])
        ]
        record_counts = []
        for _, _, header, records in files:
            names = set(header or [])
            if job == "exam":
                names |= {
                    name.lower()
                    for name in names & {"Subcounty", "School_name", "Ownership"}
                }
            has_required_columns = names >= {
                "district",
                "county",
                "subcounty",
                "school_name",
                "ownership",
            }
            if records and (has_required_columns or job == "institutions"):
                record_counts.append(len(records))
        yield job, len(files), len(record_counts), len(files) - len(record_counts), sum(
            record_counts
        )


def combine_exam_files(data):
    count_columns = (
        "division_1 division_2 division_3 division_4 ungraded absent total".split()
    )
    columns = (
        "district county subcounty parish school_name ownership year gender".split()
    )
    columns += [*count_columns, "location_code", "facility_id"]

    def parse_field(header, record, name):
        cell = record[header.index(name)] if name in header else None
        if name not in ("year", *count_columns):
            return cell
        number = t.number(cell)
        is_int32 = (
            number is not None and number.is_integer() and -(2**31) <= number < 2**31
        )
        return int(number) if is_int32 else None

    files = _get_readable_files(
        data, "processed/ple_analysis/", "_ple_analysis_cleaned.csv"
    )
    for file_id, path, header, records in files:
        for row_no, record in enumerate(records, 1):
            values = (parse_field(header, record, name) for name in columns)
            yield file_id, row_no, t.file_name(path), len(records), *values


def stream_file_intake(data):
    month_by_file = {
        file["file_id"]: file["modified_at"].date().replace(day=1)
        for file in data.raw_files
    }

    def get_group_key(file):
        file_id, path, header, records = file
        if header is None:
            return month_by_file[file_id], "unreadable", "unreadable"
        return (
            month_by_file[file_id],
            _classify_data_type(path, header, records)[0],
            _classify_theme(path, header)[0],
        )

    for key, files in t.group_by(
        _parse_files_under(data, "raw/"), get_group_key
    ).items():
        yield *key, len(files), sum(len(file[3] or []) for file in files)


def batch_clean_aggregated_files(data):
    unassigned_ids = {
        file_id for file_id, job, _ in discover_input_files(data) if job == "none"
    }
    numeric_columns = {
        (row[0], row[1] - 1) for row in infer_csv_schemas(data) if row[3] != "string"
    }
    for file_id, path, header, records in _get_readable_files(data, "raw/"):
        has_grades = any(re.fullmatch("[ps][0-9]+", name.lower()) for name in header)
        is_facility = _classify_data_type(path, header, records)[0] == "facility"
        if file_id not in unassigned_ids or has_grades or is_facility:
            continue
        if not records:
            yield file_id, path, "no data record", *[None] * 5
            continue
        names = [name.lower() for name in header]
        numeric_indices = [
            i for i in range(len(header)) if (file_id, i) in numeric_columns
        ]
        pct_indices = [
            i
            for i, name in enumerate(names)
            if _count_keyword_matches(name, "% percent rate share")
        ]
        total_mismatch_count = sum(
            _has_total_mismatch(names, numeric_indices, record) for record in records
        )
        invalid_pct_count = sum(
            False in (_is_percentage(row[i]) for i in pct_indices) for row in records
        )
        score = _aggregated_score(
            data,
            _resolve_roles(_standardize_names(data, path, header)),
            names,
            numeric_indices,
            records,
        )
        theme = _classify_theme(path, header)[0]
        yield file_id, path, None, theme, len(
            records
        ), total_mismatch_count, invalid_pct_count, score


def _is_percentage(cell):
    return (
        None
        if cell is None
        else t.number(cell) is not None and 0 <= t.number(cell) <= 100
    )


def _has_total_mismatch(names, figures, record):
    for total_idx in (
        i
        for i in figures
        if _count_keyword_matches(names[i], "total sum") and record[i]
    ):
        base_name = re.sub("total|sum", "", names[total_idx]).strip("_ ")
        part_indices = [
            i for i in figures if names[i] != names[total_idx] and base_name in names[i]
        ]
        total = t.number(record[total_idx])
        parts_sum = sum(t.number(record[i]) or 0 for i in part_indices)
        if part_indices and 100 * abs(total - parts_sum) > max(abs(total), 1):
            return True
    return False


def _aggregated_score(data, roles, names, figures, records):
    locations = (
        {level: row[col_no - 1] for level, col_no in zip(t.LEVELS, roles) if col_no}
        for row in records
    )
    location_results = [
        not places.unknown_places(data, t.places(data, row)) for row in locations
    ]
    pct_results = []
    for i, name in enumerate(names):
        column_results = [
            _is_percentage(record[i]) for record in records if record[i] is not None
        ]
        matches_by_values = i in figures and 5 * sum(column_results[:10]) >= 4 * len(
            column_results[:10]
        )
        pct_results += column_results * (
            bool(_count_keyword_matches(name, "% percent rate")) + matches_by_values
        )
    return 100.0 * mean(
        mean(results) for results in (location_results, pct_results) if results
    )
