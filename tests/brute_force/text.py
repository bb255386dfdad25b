"""Scalar cleaning and parsing rules, and helpers shared by the brute-force references."""

import math
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal
from functools import cache

import regex

LEVELS = ("district", "subcounty", "parish", "village")
PRIMARY_GRADES = [f"p{grade}" for grade in range(1, 8)]
SECONDARY_GRADES = [f"s{grade}" for grade in range(1, 7)]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def pick(row, *columns):
    return tuple(row[column] for column in columns)


def newest(rows):
    return max(rows, key=lambda row: (row["received_at"], row["row_id"]))


def words(text):
    return regex.findall(r"\P{White_Space}+", text)


@cache
def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def missing(text):
    if isinstance(text, (int, float)):
        return math.isnan(text)
    return text is None or trim(text).lower() in (
        "",
        "na",
        "n/a",
        "nan",
        "none",
        "null",
    )


def blank(text):
    return "" if missing(text) else text


def normalize_text(text):
    return None if missing(text) else " ".join(words(text.lower()))


def number(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return float(trim(text)) if text and re.fullmatch(pattern, trim(text)) else None


def head_count(text):
    if number(text) is None or not 1e-3 < abs(number(text)) < 1e20:
        return 0
    value = int(Decimal(trim(text)))
    return value if -(2**63) <= value < 2**63 else 0


@cache
def camel(text):
    if missing(text):
        return None
    return " ".join(
        (
            word
            if len(word) <= 3 and not any(char.islower() for char in word)
            else word[0].upper() + word[1:].lower()
        )
        for word in words(text)
    )


@cache
def place(text):
    return None if missing(text) else camel(text).replace("Towncouncil", "Town Council")


def places(data, row):
    names = [place(row.get(level)) for level in LEVELS]
    if names[0] in data.aliases:
        names[0] = camel(data.aliases[names[0]])
    return tuple(names)


@cache
def base_subcounty(name):
    name = trim(name)
    for abbreviation in (" TC", " tc", " Tc"):
        name = name.replace(abbreviation, " Town Council")
    for abbreviation in ("TC ", "tc ", "Tc "):
        name = name.replace(abbreviation, "Town Council ")
    for suffix in (
        " Subcounty",
        " subcounty",
        " Sub County",
        " sub county",
        " SC",
        " sc",
    ):
        if name.endswith(suffix):
            return trim(name[: -len(suffix)])
    return trim(name[3:]) if name.startswith(("SC ", "sc ")) else name


def base_parish(name):
    name = trim(name)
    return trim(name[:-7]) if name.endswith((" Parish", " parish")) else name


def to_base_names(names):
    rules = (str, base_subcounty, base_parish, str)
    return tuple(
        None if name is None else rule(name) for rule, name in zip(rules, names)
    )


# Substrings the school survey job removes from names at each level, applied in order.
QUALIFIERS = {
    "district": [],
    "subcounty": [
        " Subcounty",
        " subcounty",
        " Sub County",
        " sub county",
        " TC",
        " tc",
        "TC ",
        "tc ",
        "Tc",
        " SC",
        " sc",
        "SC ",
        "sc ",
        "Sc",
        "Subcounty ",
        "subcounty ",
        "Sub County ",
        "sub county ",
        "TC",
        "tc",
        "SC",
        "sc",
    ],
    "parish": [" Parish", " parish", "Parish ", "parish ", "Parish", "parish"],
    "village": [" Village", " village", "Village ", "village ", "Village", "village"],
}


def strip_qualifiers(text, level):
    name = camel(text) or ""
    for qualifier in QUALIFIERS[level]:
        name = name.replace(qualifier, "")
    return " ".join(words(name))


def expand_school(text):
    name = camel(text) or ""
    for abbreviation, expansion in (
        ("P/S", "Primary School"),
        ("PS", "Primary School"),
        ("SCH", "School"),
        ("CU", "Church of Uganda"),
        ("C/U", "Church of Uganda"),
        ("RC", "Roman Catholic"),
        ("R/C", "Roman Catholic"),
        ("NPS", "Nursery and Primary School"),
        ("NURSERY", "Nursery"),
    ):
        name = re.sub(
            rf"(?<!\w){abbreviation}(?!\w)", expansion, name, flags=re.IGNORECASE
        )
    return name


@cache
def slug(text):
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return "-".join(re.findall("[a-z0-9]+", unaccented.lower()))


def slug_or_unknown(text):
    return "unknown" if missing(text) else slug(text)


@cache
def name_slug(name):
    if missing(name):
        return "unknown"
    name = "".join(char for char in trim(name) if char not in "'’\"`´.,;()[]{}")
    name = name.replace("&", "and")
    name = name.replace("Sch ", "School ").replace("Prim ", "Primary ")
    name = (
        name.replace("Sec ", "Secondary ")
        .replace("Jr ", "Junior ")
        .replace("Sr ", "Senior ")
    )
    return slug(name)


def facility_id(name, place_name):
    return f"{name_slug(name)}_{slug_or_unknown(place_name)}"


def coordinate_status(latitude, longitude):
    if missing(latitude) or missing(longitude):
        return "missing"
    if number(latitude) is None or number(longitude) is None:
        return "bad_format"
    in_bounds = -1.5 <= number(latitude) <= 4 and 29.5 <= number(longitude) <= 35
    return "valid" if in_bounds else "outside"


def health_status(row):
    return coordinate_status(row["geo_points_latitude"], row["geo_points_longitude"])


def edit_distance(left, right):
    """Return the Levenshtein distance if it is at most 3, otherwise some value greater than 3."""
    if abs(len(left) - len(right)) > 3:
        return abs(len(left) - len(right))
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(costs[j] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return costs[-1]


def find_connected_components(items, has_edge):
    """Group items into connected components, using ``has_edge`` to test adjacency."""
    components = []
    for item in items:
        adjacent = [
            group
            for group in components
            if any(has_edge(item, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent]
        components.append([item, *(other for group in adjacent for other in group)])
    return components


def file_name(path):
    return path.rsplit("/", 1)[-1]


def get_jobs_for_filename(path):
    name = file_name(path).lower()
    is_enrolment = "enrolment" in name or "enrollment" in name
    jobs = [
        f"{level}_enrolment"
        for level in ("primary", "secondary")
        if is_enrolment and level in name
    ]
    jobs += ["any_enrolment"] if jobs else []
    jobs += ["exam"] if "ple" in name and "analysis" in name else []
    is_institution_count = (
        "number_of_institutions" in name or "institutions_count" in name
    )
    return jobs + (["institutions"] if is_institution_count else [])
