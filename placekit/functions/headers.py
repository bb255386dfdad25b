"""Map raw file headers to standard column names and detect column roles."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    btrim,
    coalesce,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    transform,
    when,
)

from placekit.functions.text import (
    Text,
    column,
    contains_any,
    file_name,
    lookup_value,
    replace_each,
)
from placekit.sources.conventions import Conventions
from placekit.sources.rules import Rules

UNKNOWN_COLUMN = "unknown_column"
COORDINATE_ROLES = ("latitude", "longitude")
# Column holding the ordered array of rename rules that match any of a file's headers.
JOINED_RULES_COLUMN = "_own_rules"


def fallback_name(header: Text, conventions: Conventions = Conventions()) -> Column:
    """Derive a snake_case column name from the header text: 'Number of Beds' becomes 'beds'."""
    prefix_pattern = "".join(
        f"(?:{re.escape(prefix)})?" for prefix in conventions.prefixes
    )
    name = regexp_replace(header, rf"\A{prefix_pattern}", "")
    for suffix in conventions.suffixes:
        name = regexp_replace(name, rf"{re.escape(suffix)}\z", "")
    name = replace_each(name, conventions.abbreviations)
    name = regexp_replace(name, r"(?U)[^\p{L}\p{N}_\s]", "")
    name = btrim(regexp_replace(lower(name), r"(?U)[\s_]++", "_"), lit("_"))
    return regexp_replace(name, r"\A\z", UNKNOWN_COLUMN)


def standard_name_by_file(header: Text, path: Text, rules: Rules) -> Column:
    """Resolve the standard name from global rules, then file-specific rules, then the fallback.

    Rules joined in as a table are read from the :data:`JOINED_RULES_COLUMN` column.
    """
    return _standard_name(header, rules, "file", lower(file_name(path)).contains)


def standard_name_by_context(
    header: Text, kind: str, context: Text, rules: Rules
) -> Column:
    """Like :func:`standard_name_by_file`, but 'data_type' or 'theme' rules replace file rules."""
    return _standard_name(
        header, rules, kind, lambda selector: column(context) == selector
    )


def _standard_name(
    header: Text, rules: Rules, kind: str, matches_selector: Callable[[Column], Column]
) -> Column:
    def get_joined_target(
        rule_kind: str, predicate: Callable[[Column], Column]
    ) -> Column:
        def is_applicable(rule: Column) -> Column:
            return (
                (rule.kind == rule_kind)
                & (rule.source == column(header))
                & predicate(rule.selector)
            )

        return get(F.filter(JOINED_RULES_COLUMN, is_applicable), 0)["target"]

    if rules.joins_renames():
        candidates = [
            get_joined_target("global", isnotnull),
            get_joined_target(kind, matches_selector),
        ]
    else:
        candidates = [lookup_value(header, rules.targets("global"))]
        for selector, rename_map in rules.in_order(kind):
            candidates.append(
                when(matches_selector(lit(selector)), lookup_value(header, rename_map))
            )
    return coalesce(*candidates, fallback_name(header, rules.conventions))


def rename_header(header: Text, rename_map: Mapping[str, str]) -> Column:
    """Rename a header using ``rename_map``, leaving unmapped headers unchanged."""
    return coalesce(lookup_value(header, rename_map), header)


def is_form_metadata(header: Text, rules: Rules) -> Column:
    """Check whether a questionnaire column matches a drop rule. Coordinates must match exactly."""
    drop_patterns = [pattern.lower() for pattern in rules.targets("survey_drop")]
    lower_header = lower(header)
    return lower_header.isin(drop_patterns) | (
        contains_any(lower_header, drop_patterns)
        & ~contains_any(lower_header, COORDINATE_ROLES)
    )


def questionnaire_name(header: Text, rules: Rules) -> Column:
    """Map a questionnaire header to its register column name, or null if it is dropped."""
    return when(
        ~is_form_metadata(header, rules), rename_header(header, rules.targets("survey"))
    )


def role_position(column_names: Text, role: str, conventions: Conventions) -> Column:
    """Return the 1-based position of the column matching a role, or null if there is none.

    Uses the last match for coordinate roles and the first match for all others.
    """
    keywords = conventions.roles[role]
    match_indices = transform(
        column_names, lambda name, i: when(contains_any(lower(name), keywords), i)
    )
    return (
        array_max(match_indices)
        if role in COORDINATE_ROLES
        else array_min(match_indices)
    ) + 1
