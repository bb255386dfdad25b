"""Brute-force references for place names, the hierarchy, location codes and the location master."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

from tests.brute_force import text as t
from tests.brute_force.text import LEVELS

DATASETS = (
    "health_facilities school_surveys enrolment exam_results institution_counts area_statistics"
).split()
LISTS = ("subcounties", "parishes", "villages", None)


@dataclass
class Node:
    id: str | None
    name: str | None
    code: str | None
    children: list = field(default_factory=list)
    district_no: int = 0
    is_new: bool = False


def load_stored_tree(data):
    def build_node(entry, depth):
        entry = entry or {}
        children = [
            build_node(child, depth + 1) for child in entry.get(LISTS[depth]) or []
        ]
        fields = (entry.get(name) for name in ("id", "name", "code"))
        return Node(*fields, children, entry.get("district_no", 0))

    return [build_node(row, 0) for row in data.location_hierarchy]


def walk_tree(tree):
    """Yield each node's four-level position and its path from the district, in document order."""

    def descend(position, path):
        yield (*position, 0, 0, 0)[:4], path
        for i, child in enumerate(path[-1].children, 1):
            yield from descend((*position, i), [*path, child])

    for district in tree:
        yield from descend((district.district_no,), [district])


def _describe_node(position, path):
    return *position, LEVELS[len(path) - 1], path[-1].id, path[-1].name, path[-1].code


def _build_standard_id(names):
    return "-".join(["dspv"[len(names) - 1], *(t.slug(name or "") for name in names)])


def insert_paths(tree, paths):
    """Merge paths of base names into the tree in input order."""
    for names in paths:
        siblings, code = tree, ""
        for depth, name in enumerate(names):
            if name is None:
                break
            node_id = _build_standard_id(names[: depth + 1])
            node = next(
                (node for node in reversed(siblings) if node.id == node_id), None
            )
            if node is None:
                suffixes = (
                    re.search(r"[0-9]+\Z", other.code or "") for other in siblings
                )
                number = (
                    max(
                        [len(siblings), *(int(match[0]) for match in suffixes if match)]
                    )
                    + 1
                )
                node = Node(
                    node_id, name, f"{code}{'DSPV'[depth]}{number:02d}", is_new=True
                )
                node.district_no = (
                    max((other.district_no for other in siblings), default=0) + 1
                )
                siblings.append(node)
            elif node.is_new and depth == 3:
                node.name = name
            siblings, code = node.children, node.code or ""
    return tree


def extend_tree_with_facilities(data, tree):
    return insert_paths(
        tree, (t.to_base_names(t.places(data, row)) for row in data.health_facilities)
    )


def build_code_lookup(tree):
    return {
        t.to_base_names([node.name for node in path]): path[-1].code
        for _, path in walk_tree(tree)
    }


@cache
def stored_codes(data):
    return build_code_lookup(load_stored_tree(data))


def look_up(codes, base_names):
    for depth in range(len(base_names), 0, -1):
        if all(base_names[:depth]) and codes.get(base_names[:depth]):
            return codes[base_names[:depth]], LEVELS[depth - 1]
    return "UG.UNK.UNK", "none"


def get_location_code(data, names):
    return look_up(stored_codes(data), t.to_base_names(names))[0]


@cache
def _accepted(data):
    return {(level, row[level]) for row in data.location_master for level in LEVELS}


def unknown_places(data, names):
    pairs = [(level, name) for level, name in zip(LEVELS, names) if name is not None]
    return [
        pair for pair in pairs if data.location_master and pair not in _accepted(data)
    ]


def _get_table_rows(data, table):
    return data.submissions if table == "school_surveys" else getattr(data, table)


def clean_place_names(data):
    return [(row["row_id"], *t.places(data, row)) for row in data.health_facilities]


def base_place_names(data):
    return [
        (row["row_id"], *t.to_base_names(t.places(data, row))[1:3])
        for row in data.health_facilities
    ]


def strip_place_qualifiers(data):
    for row in data.submissions:
        yield row["submission_id"], *(
            t.strip_qualifiers(row[level], level) for level in LEVELS
        )


def flatten_hierarchy(data):
    for position, path in walk_tree(load_stored_tree(data)):
        names = ([node.name for node in path] + [None] * 3)[:4]
        parent_id = path[-2].id if len(path) > 1 else None
        yield *_describe_node(position, path), parent_id, *names, len(path[-1].children)


def build_hierarchy(data):
    for _, (*ancestors, node) in walk_tree(extend_tree_with_facilities(data, [])):
        yield node.code, ancestors[-1].code if ancestors else None, LEVELS[
            len(ancestors)
        ], node.id, node.name


def stream_hierarchy_growth(data):
    for _, path in walk_tree(extend_tree_with_facilities(data, [])):
        slug_path = "/".join(t.slug(node.name) for node in path)
        yield slug_path, *_describe_node((), path), (
            path[-2].code if len(path) > 1 else None
        )


def extend_hierarchy(data):
    for position, path in walk_tree(
        extend_tree_with_facilities(data, load_stored_tree(data))
    ):
        yield *_describe_node(position, path), path[-1].is_new


def export_hierarchy_json(data):
    def to_tuple(node, depth):
        children = (
            [[to_tuple(child, depth + 1) for child in node.children]]
            if depth < 3
            else []
        )
        return node.id, node.name, node.code, *children

    return [
        (node.code, node.id, node.name, to_tuple(node, 0)[3])
        for node in extend_tree_with_facilities(data, [])
    ]


def validate_hierarchy(data):
    counts = [[0, 0, 0] for _ in LEVELS]
    for _, path in walk_tree(load_stored_tree(data)):
        counts[len(path) - 1][0] += 1
        for name_count in Counter(
            child.name or "" for child in path[-1].children
        ).values():
            counts[len(path)][1] += name_count > 1
            counts[len(path)][2] += name_count - 1
    passed = not any(count[1] for count in counts)
    return [(level, *count, passed) for level, count in zip(LEVELS, counts)]


def audit_hierarchy_codes(data):
    nodes = list(walk_tree(load_stored_tree(data)))
    code_counts = Counter(path[-1].code for _, path in nodes)
    for position, path in nodes:
        node = path[-1]
        parent_code = path[-2].code if len(path) > 1 else None
        code_pattern = (
            re.escape(parent_code or "") + "DSPV"[len(path) - 1] + "[0-9]{2,}"
        )
        is_outside_parent = (
            node.code and parent_code and not re.fullmatch(code_pattern, node.code)
        )
        issues = {
            "no_code": not node.code,
            "code_reused": node.code and code_counts[node.code] > 1,
            "code_outside_parent": is_outside_parent,
            "id_not_standard": node.id
            != _build_standard_id([part.name for part in path]),
        }
        for issue in filter(issues.get, issues):
            yield *position, issue, LEVELS[len(path) - 1], node.id, node.code


def build_merged_tree(data):
    def merge(siblings, names):
        prefix = "dspv?"[len(names)] + "-"
        for name, group in t.group_by(siblings, lambda node: node.name or "").items():
            group.sort(
                key=lambda node: (
                    -len(node.children),
                    (node.id or "").startswith(prefix),
                )
            )
            children = merge(
                [child for node in group for child in node.children], [*names, name]
            )
            yield Node(
                _build_standard_id([*names, name]), name, group[0].code, list(children)
            )

    tree = load_stored_tree(data)
    for district in tree:
        district.name = district.name or ""
        district.id = _build_standard_id([district.name])
        district.children = list(merge(district.children, [district.name]))
    return tree


def clean_hierarchy_duplicates(data):
    return [_describe_node(*entry) for entry in walk_tree(build_merged_tree(data))]


def recode_school_register(data):
    codes = build_code_lookup(build_merged_tree(data))
    for row in data.education_facilities:
        old_code, new_code = (
            row["location_code"],
            look_up(codes, t.to_base_names(t.places(data, row)))[0],
        )
        conditions = {
            "unchanged": old_code == new_code,
            "unmatched": new_code == "UG.UNK.UNK",
            "assigned": old_code == "UG.UNK.UNK" or t.missing(old_code),
            "refined": any(
                new_code.startswith(f"{old_code}{letter}") for letter in "SPV"
            ),
            "coarsened": any(
                f"{old_code}".startswith(new_code + letter) for letter in "SPV"
            ),
        }
        change_type = next(filter(conditions.get, conditions), "moved")
        yield row["row_id"], row["facility_id"], old_code, new_code, change_type


def reconcile_place_paths(data):
    paths_by_leaf = t.group_by(
        filter(all, stored_codes(data)), lambda path: (len(path), path[-1])
    )
    for table in ("health_facilities", "enrolment", "exam_results"):
        for row in getattr(data, table):
            names = t.to_base_names(t.places(data, row))
            depth = max(
                (i for i, name in enumerate(names, 1) if name is not None), default=0
            )
            candidates = paths_by_leaf.get((depth, names[depth - 1]), [])
            matches = [
                p
                for p in candidates
                if all(name in (None, stored) for name, stored in zip(names, p))
            ]
            if len(matches) == 1:
                status = "completed" if None in names[:depth] else "consistent"
                names = (*matches[0], *names[depth:])
            elif depth:
                status = (
                    "ambiguous" if matches else "conflict" if candidates else "unknown"
                )
            else:
                status = "empty"
            code = look_up(stored_codes(data), names)[0]
            yield table, row["row_id"], status, len(matches), *names, code


def assign_location_codes(data):
    for row in data.health_facilities:
        yield row["row_id"], *look_up(
            stored_codes(data), t.to_base_names(t.places(data, row))
        )


def location_match_rates(data):
    for table in DATASETS:
        rows = _get_table_rows(data, table)
        matches = [
            look_up(stored_codes(data), t.to_base_names(t.places(data, row)))
            for row in rows
        ]
        for level, group in t.group_by(matches, lambda match: match[1]).items():
            yield table, level, len(group), len(set(group)), len(group) / len(rows)


def unmatched_location_report(data):
    known_paths = {path for path in stored_codes(data) if all(path)}
    paths_by_parent = t.group_by(known_paths, lambda path: path[:-1])
    unmatched_counts = Counter()
    for row in data.health_facilities:
        names = t.to_base_names(t.places(data, row))
        path = next(
            (
                names[:depth]
                for depth in range(1, 5)
                if names[:depth] not in known_paths
            ),
            (None,),
        )
        if path[-1] is not None:
            unmatched_counts[path] += 1
    for path, record_count in unmatched_counts.items():
        candidates = [
            (t.edit_distance(path[-1].lower(), sibling[-1].lower()), sibling[-1])
            for sibling in paths_by_parent.get(path[:-1], [])
        ]
        distance, name = min(
            (pair for pair in candidates if pair[0] <= 2), default=(None, None)
        )
        yield LEVELS[len(path) - 1], *(*path, "", "", "")[
            :4
        ], record_count, name, distance


def place_abbreviations(data):
    place_pairs = (zip(LEVELS, t.places(data, row)) for row in data.health_facilities)
    base_counts = Counter()
    for level, name in dict.fromkeys(
        pair for pairs in place_pairs for pair in pairs if pair[1]
    ):
        upper = name.upper()
        keywords = (
            "TOWN COUNCIL",
            "SUBCOUNTY",
            "SUB COUNTY",
            "WARD",
            "PARISH",
            "VILLAGE",
            "CELL",
        )
        keyword = next((keyword for keyword in keywords if keyword in upper), "GENERIC")
        place_type = {"SUB COUNTY": "SUBCOUNTY", "CELL": "VILLAGE"}.get(
            keyword, keyword.replace(" ", "_")
        )
        stop_words = (
            "TOWN COUNCIL SUBCOUNTY SUB COUNTY WARD PARISH VILLAGE CELL".split()
        )
        tokens = [word for word in t.words(upper) if word not in stop_words]
        tokens = tokens or [
            word for word in t.words(upper) if word not in ("COUNCIL", "COUNTY")
        ]
        base = (
            tokens[0][:2]
            if len(tokens) == 1
            else "".join(word[0] for word in tokens[:2])
        )
        base += (
            place_type[0] if place_type in ("TOWN_COUNCIL", "SUBCOUNTY", "WARD") else ""
        )
        yield level, name, place_type, base, f"{base}{base_counts[base] or ''}"
        base_counts[base] += 1


def fallback_location_codes(data):
    abbreviations = {row[:2]: row[4] for row in place_abbreviations(data)}
    for row in data.health_facilities:
        segments = (
            abbreviations.get(pair, "UNK") for pair in zip(LEVELS, t.places(data, row))
        )
        yield row["row_id"], ".".join(["UG", *segments])


def _build_unified_code(names):
    segments = (t.slug(name).replace("-", "_") if name else "unknown" for name in names)
    return ".".join(["UG", *segments]) if names[0] else None


def unified_location_codes(data):
    paths = (t.places(data, row) for row in data.health_facilities)
    return [
        (code, *group[-1], len(group))
        for code, group in t.group_by(paths, _build_unified_code).items()
        if code
    ]


def update_location_master(data):
    stored = [
        tuple(t.blank(row[level]) for level in LEVELS) for row in data.location_master
    ]
    incoming = [
        tuple(map(t.blank, t.places(data, row))) for row in data.health_facilities
    ]
    last_by_code = {_build_unified_code(record): record for record in stored + incoming}
    new_records = set(incoming) - set(stored)
    for record in filter(any, set(stored) | new_records):
        code = _build_unified_code(record)
        yield *record, record in new_records, code, code is not None and last_by_code[
            code
        ] == record


def export_master_json(data):
    records = list(update_location_master(data))
    for depth, section in enumerate(("districts", *LISTS[:3])):
        for position, name in enumerate(
            sorted({record[depth] for record in records} - {""}), 1
        ):
            yield section, position, "", *(
                name if level == depth else "" for level in range(4)
            )
    for *names, _, code, owns_code in records:
        yield "hierarchy", None, "", *names
        if owns_code:
            yield "location_codes", None, code, *names


def extract_locations(data):
    occurrences = [
        (level, t.trim(row[level]), table)
        for table in DATASETS
        for row in _get_table_rows(data, table)
        for level in LEVELS
        if not t.missing(row.get(level))
    ]
    for key, group in t.group_by(
        occurrences, lambda occurrence: occurrence[:2]
    ).items():
        yield *key, len(group), sorted({occurrence[2] for occurrence in group})


def cross_reference_districts(data):
    known = {row["district"] for row in data.location_master}
    for table in DATASETS:
        used = {
            row["district"]
            for row in getattr(data, table)
            if not t.missing(row["district"])
        }
        yield table, len(used & known), len(used - known), sorted(used - known)


def resolve_location_variants(data):
    def canonicalize(name):
        result = lowered = name.lower()
        for canonical, variants in (
            ("towncouncil", ("town council", "tc", "town_council")),
            ("subcounty", ("sub county", "sub_county", "sub-county")),
            ("health centre", ("health center", "hc", "health_centre")),
        ):
            for variant in [variant for variant in variants if variant in lowered][:1]:
                result = lowered.replace(variant, canonical)
        return "".join(
            char if prev_char.islower() or prev_char.isupper() else char.upper()
            for prev_char, char in zip(" " + result, result)
        )

    names = [pair for pair in _accepted(data) if not t.missing(pair[1])]
    for key, group in t.group_by(
        names, lambda pair: (pair[0], canonicalize(pair[1]))
    ).items():
        yield *key, sorted(name for _, name in group)


def validate_locations(data):
    for row in data.health_facilities:
        unknown = unknown_places(data, t.places(data, row))
        yield row["row_id"], not unknown, [pair[0] for pair in unknown], [
            pair[1] for pair in unknown
        ]


def place_spelling_clusters(data):
    def is_fuzzy_match(left, right):
        left, right = left[2].lower(), right[2].lower()
        return left == right or (
            min(len(left), len(right)) >= 5 and t.edit_distance(left, right) == 1
        )

    rows = data.enrolment + data.exam_results + data.health_facilities
    record_counts = Counter(t.to_base_names(t.places(data, row))[:3] for row in rows)
    for parishes in t.group_by(
        filter(all, record_counts), lambda path: path[:2]
    ).values():
        for cluster in t.find_connected_components(parishes, is_fuzzy_match):
            canonical = min(cluster, key=lambda path: (-record_counts[path], path))[2]
            yield from (
                (*path, record_counts[path], canonical, len(cluster))
                for path in cluster
            )
