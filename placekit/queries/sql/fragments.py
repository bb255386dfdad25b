"""Scalar expressions and subqueries shared by the reference SQL queries."""

from __future__ import annotations

LEVELS = ("district", "subcounty", "parish", "village")
LEVEL_LIST = str(list(LEVELS))
PRIMARY_GRADE_COLUMNS = "p1, p2, p3, p4, p5, p6, p7"
SECONDARY_GRADE_COLUMNS = "s1, s2, s3, s4, s5, s6"
NEWEST_FIRST = "ORDER BY received_at DESC, row_id DESC"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def present(text: str) -> str:
    null_pattern = (
        f"(?i)^{_WHITESPACE_PATTERN}*(na|n/a|nan|none|null)?{_WHITESPACE_PATTERN}*$"
    )
    return f"nullif(regexp_replace({text}, '{null_pattern}', ''), '')"


def blank(text: str) -> str:
    return f"coalesce({present(text)}, '')"


def fill_null_columns(columns: str) -> str:
    return ", ".join(f"{blank(column)} AS {column}" for column in columns.split())


def number(text: str) -> str:
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({text}, '^{_WHITESPACE_PATTERN}*({number_pattern}){_WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"


def head_count(text: str) -> str:
    return f"coalesce(try_cast(trunc({number(text)}) AS BIGINT), 0)"


def normalize_text(text: str) -> str:
    return f"lower({normalize_whitespace(present(text))})"


def apply_replacements(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, '{old}', '{new}')"
    return text


def title_case(text: str) -> str:
    return f"""array_to_string(list_transform(string_split({normalize_whitespace(present(text))}, ' '),
        lambda w: if(length(w) <= 3 AND w = upper(w), w, upper(w[1]) || lower(w[2:]))), ' ')"""


def place(text: str) -> str:
    return apply_replacements(title_case(text), {"Towncouncil": "Town Council"})


def base(text: str, level: str) -> str:
    if level == "parish":
        return trim_whitespace(
            f"regexp_replace({trim_whitespace(text)}, ' [Pp]arish$', '')"
        )
    if level != "subcounty":
        return text
    text = apply_replacements(
        trim_whitespace(text), dict.fromkeys((" TC", " tc", " Tc"), " Town Council")
    )
    text = apply_replacements(
        text, dict.fromkeys(("TC ", "tc ", "Tc "), "Town Council ")
    )
    qualifier_pattern = (
        "(?s)^(?:(.*) (?:[Ss]ubcounty|Sub County|sub county|SC|sc)|(?:SC|sc) (.*))$"
    )
    return trim_whitespace(rf"regexp_replace({text}, '{qualifier_pattern}', '\1\2')")


def slug(text: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({text})), '[^a-z0-9]+', '-', 'g'), '-')"


def place_slug(text: str) -> str:
    return f"coalesce({slug(present(text))}, 'unknown')"


def name_slug(text: str) -> str:
    stripped_name = (
        f"""translate({trim_whitespace(present(text))}, '''’"`´.,;()[]{{}}', '')"""
    )
    expansions = {"Sch ": "School ", "Prim ": "Primary ", "Sec ": "Secondary "}
    expansions |= {"Jr ": "Junior ", "Sr ": "Senior "}
    return f"coalesce({slug(apply_replacements(stripped_name, {'&': 'and'} | expansions))}, 'unknown')"


def facility_id(name: str, place_name: str) -> str:
    return f"{name_slug(name)} || '_' || {place_slug(place_name)}"


def coordinate_status(latitude: str, longitude: str) -> str:
    return f"""CASE WHEN {present(latitude)} IS NULL OR {present(longitude)} IS NULL THEN 'missing'
        WHEN {number(latitude)} IS NULL OR {number(longitude)} IS NULL THEN 'bad_format'
        WHEN {number(latitude)} BETWEEN -1.5 AND 4 AND {number(longitude)} BETWEEN 29.5 AND 35
        THEN 'valid' ELSE 'outside' END"""


def cleaned(rows: str, depth: int) -> str:
    """Build a subquery that cleans the first ``depth`` place levels of ``rows``."""
    select_exprs = ", ".join(f"{place(level)} AS {level}" for level in LEVELS[:depth])
    return f"""(
        SELECT r.* REPLACE (coalesce({title_case("a.target_text")}, r.district) AS district)
        FROM (SELECT * REPLACE ({select_exprs}) FROM {rows}) r
        LEFT JOIN mapping_rules a ON a.rule_kind = 'district' AND a.source_text = r.district)"""


def with_base_names(rows: str, depth: int) -> str:
    """Build a subquery that cleans the first ``depth`` place levels and derives base names."""
    select_exprs = ", ".join(
        f"{base(level, level)} AS {level}" for level in LEVELS[:depth]
    )
    return f"(SELECT * REPLACE ({select_exprs}) FROM {cleaned(rows, depth)})"


SUBMISSIONS = "(SELECT DISTINCT * FROM school_surveys)"


def _explode_children(parent_table: str, children_expr: str) -> str:
    return f"""
        SELECT pos || [no] AS pos, ids || [c.id] AS ids, names || [c.name] AS names,
            codes || [c.code] AS codes, {children_expr} AS below
        FROM (SELECT * EXCLUDE (below), unnest(below) AS c, generate_subscripts(below, 1) AS no
            FROM {parent_table})"""


NODES = f"""(
    WITH d AS (
        SELECT [district_no] AS pos, [id] AS ids, [name] AS names, [code] AS codes,
            subcounties AS below
        FROM location_hierarchy),
    s AS ({_explode_children("d", "c.parishes")}),
    p AS ({_explode_children("s", "c.villages")}),
    v AS ({_explode_children("p", "NULL")})
    SELECT * EXCLUDE (below), coalesce(len(below), 0) AS children FROM d
    UNION ALL SELECT * EXCLUDE (below), coalesce(len(below), 0) FROM s
    UNION ALL SELECT * EXCLUDE (below), coalesce(len(below), 0) FROM p
    UNION ALL SELECT * EXCLUDE (below), 0 FROM v)"""

_NODE_BASE_NAMES = ", ".join(
    base(f"names[{i}]", level) for i, level in enumerate(LEVELS, start=1)
)
KNOWN_PLACES = f"""(
    SELECT path, nullif(last(codes[-1] ORDER BY pos), '') AS code
    FROM (SELECT *, [{_NODE_BASE_NAMES}][1:len(pos)] AS path FROM {NODES})
    WHERE len(list_filter(path, lambda name: name != '')) = len(path)
    GROUP BY path)"""


def coded(rows: str, depth: int, are_base_names: bool = False) -> str:
    """Build a subquery that adds ``location_code`` and ``matched_level`` to already cleaned rows."""
    path_exprs = ", ".join(
        level if are_base_names else base(level, level) for level in LEVELS[:depth]
    )
    depths = range(depth, 0, -1)
    joins = " ".join(
        f"LEFT JOIN known k{i} ON k{i}.path = r.path[1:{i}]" for i in depths
    )
    when_clauses = " ".join(
        f"WHEN k{i}.code IS NOT NULL THEN '{LEVELS[i - 1]}'" for i in depths
    )
    return f"""(
        WITH known AS MATERIALIZED {KNOWN_PLACES}
        SELECT r.* EXCLUDE (path), CASE {when_clauses} ELSE 'none' END AS matched_level,
            coalesce({", ".join(f"k{i}.code" for i in depths)}, 'UG.UNK.UNK') AS location_code
        FROM (SELECT *, [{path_exprs}] AS path FROM {rows}) r {joins})"""


def filename_matches(pattern: str, path_column: str = "source_file") -> str:
    return f"regexp_matches(lower(split_part({path_column}, '/', -1)), '{pattern}')"
