"""Normalize place names and derive their base names, abbreviations and human-readable codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    contains,
    element_at,
    get,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    substr,
    substring,
    upper,
    when,
)

from placekit.functions.text import (
    Text,
    any_of_pattern,
    blank_if_null,
    built_once,
    camel_case,
    column,
    contains_any,
    is_present,
    lookup_value,
    replace_each,
    slug,
    squeeze,
    text_array,
    title_case,
    trim,
)

LEVELS = ("district", "subcounty", "parish", "village")
# Levels at which a place's base name can differ from its full name.
QUALIFIED_LEVELS = ("subcounty", "parish")
COUNTRY_CODE = "UG"
UNKNOWN_ABBREVIATION = "UNK"
UNKNOWN_CODE = "UG.UNK.UNK"

# Abbreviations of "Town Council", and the qualifiers stripped to get a subcounty's base name.
TOWN_COUNCIL_FORMS = ("TC", "tc", "Tc")
SUBCOUNTY_SUFFIXES = (
    " Subcounty",
    " subcounty",
    " Sub County",
    " sub county",
    " SC",
    " sc",
)
SUBCOUNTY_PREFIXES = ("SC ", "sc ")

# Substrings the school survey job strips from place names, in this order and even inside words.
QUALIFIERS = {
    "district": (),
    "subcounty": (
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
    ),
    "parish": (" Parish", " parish", "Parish ", "parish ", "Parish", "parish"),
    "village": (" Village", " village", "Village ", "village ", "Village", "village"),
}

# Canonical spellings and their known variants. Later entries take precedence.
SPELLING_VARIANTS = {
    "towncouncil": ("town council", "tc", "town_council"),
    "subcounty": ("sub county", "sub_county", "sub-county"),
    "health centre": ("health center", "hc", "health_centre"),
}

# Keywords that identify each place type, and the letter each type appends to an abbreviation.
PLACE_TYPES = {
    "TOWN_COUNCIL": ("TOWN COUNCIL",),
    "SUBCOUNTY": ("SUBCOUNTY", "SUB COUNTY"),
    "WARD": ("WARD",),
    "PARISH": ("PARISH",),
    "VILLAGE": ("VILLAGE", "CELL"),
}
TYPE_LETTERS = {"TOWN_COUNCIL": "T", "SUBCOUNTY": "S", "WARD": "W"}
# Stop words for abbreviations. If a name has only TYPE_WORDS, just FILLER_WORDS are skipped.
TYPE_WORDS = (
    "TOWN",
    "COUNCIL",
    "SUBCOUNTY",
    "SUB",
    "COUNTY",
    "WARD",
    "PARISH",
    "VILLAGE",
    "CELL",
)
FILLER_WORDS = ("COUNCIL", "COUNTY")


def level_name(depth: Column) -> Column:
    """Return the name of the hierarchy level at a 1-based depth."""
    return element_at(text_array(LEVELS), depth)


@built_once
def place_name(text: Text) -> Column:
    """Normalize the spelling of a place name; return null if it is missing."""
    return replace_each(camel_case(text), {"Towncouncil": "Town Council"})


def alias_target(district: Text) -> Column:
    """Camel-case an alias rule's target district, treating null placeholders as valid names."""
    name = squeeze(district)
    is_acronym = (length(name) <= 3) & (upper(name) == name)
    return coalesce(
        camel_case(district), when(is_acronym, name).otherwise(initcap(name))
    )


def resolve_alias(district: Text, aliases: Mapping[str, str]) -> Column:
    """Replace a normalized district name with its :func:`alias_target` if it is an alias."""

    def to_camel_case(target: str) -> str:
        words = target.split()
        return " ".join(
            w if len(w) <= 3 and w == w.upper() else w.capitalize() for w in words
        )

    targets = {alias: to_camel_case(target) for alias, target in aliases.items()}
    return coalesce(lookup_value(district, targets), district)


@built_once
def base_name(name: Text, level: str) -> Column:
    """Convert a trimmed place name to the base name the hierarchy stores and matches on.

    'Abo Subcounty' and 'SC Abo' both become 'Abo', while 'Abo TC' becomes
    'Abo Town Council' and remains a distinct place.
    """
    if level == "parish":
        normalized = regexp_replace(name, r" [Pp]arish\z", "")
    elif level == "subcounty":
        abbr_pattern = any_of_pattern(TOWN_COUNCIL_FORMS)
        normalized = regexp_replace(name, f" {abbr_pattern}", " Town Council")
        normalized = regexp_replace(normalized, f"{abbr_pattern} ", "Town Council ")
        suffix = any_of_pattern(SUBCOUNTY_SUFFIXES)
        prefix = any_of_pattern(SUBCOUNTY_PREFIXES)
        normalized = regexp_replace(
            normalized, rf"(?s)\A(?:(.*){suffix}|{prefix}(.*))\z", "$1$2"
        )
    else:
        return column(name)
    return when(contains(name, lit(" ")), trim(normalized)).otherwise(column(name))


def base_path(names: Sequence[Text]) -> Column:
    """Return the base names of a place and its ancestors as an array, district first."""
    return array(*(base_name(name, level) for name, level in zip(names, LEVELS)))


@built_once
def strip_qualifiers(text: Text, level: str) -> Column:
    """Camel-case a place name and strip its level's qualifiers; return '' if it is missing."""
    stripped = aggregate(
        text_array(QUALIFIERS[level]),
        camel_case(text),
        lambda acc, qualifier: replace(acc, qualifier),
    )
    return blank_if_null(squeeze(stripped))


def classify_code_change(old_code: Text, new_code: Text) -> Column:
    """Classify a location code change: for example, 'D12' to 'D12S01' is 'refined'."""

    def is_descendant(code: Text, ancestor: Text) -> Column:
        next_letter = substr(code, length(ancestor) + 1, lit(1))
        return startswith(code, ancestor) & next_letter.isin("S", "P", "V")

    return (
        when(column(old_code) == column(new_code), "unchanged")
        .when(column(new_code) == UNKNOWN_CODE, "unmatched")
        .when(~is_present(old_code) | (column(old_code) == UNKNOWN_CODE), "assigned")
        .when(is_descendant(new_code, old_code), "refined")
        .when(is_descendant(old_code, new_code), "coarsened")
        .otherwise("moved")
    )


def fold_variants(name: Text) -> Column:
    """Normalize the first matching variant and title-case: 'abo TC' becomes 'Abo Towncouncil'."""
    lower_name = lower(name)
    candidates = (
        when(
            contains(lower_name, lit(variant)),
            replace_each(lower_name, {variant: canonical}),
        )
        for canonical, variants in reversed(SPELLING_VARIANTS.items())
        for variant in variants
    )
    return title_case(coalesce(*candidates, lower_name))


def place_type(name: Text) -> Column:
    """Infer the administrative unit type from a name, defaulting to 'GENERIC'."""
    upper_name = upper(name)
    candidates = (
        when(contains_any(upper_name, keywords), unit_type)
        for unit_type, keywords in PLACE_TYPES.items()
    )
    return coalesce(*candidates, lit("GENERIC"))


def abbreviation_base(name: Text, unit_type: Text) -> Column:
    """Abbreviate a normalized name to two letters, followed by its type letter if it has one."""
    words = split(upper(name), " ")
    significant_words = F.filter(words, lambda word: ~word.isin(*TYPE_WORDS))
    selected_words = when(size(significant_words) > 0, significant_words).otherwise(
        F.filter(words, lambda word: ~word.isin(*FILLER_WORDS))
    )
    first_word = get(selected_words, 0)
    second_word = get(selected_words, 1)
    initials = concat(substring(first_word, 1, 1), substring(second_word, 1, 1))
    prefix = coalesce(initials, substring(first_word, 1, 2))
    return concat_ws("", prefix, lookup_value(unit_type, TYPE_LETTERS))


def unified_code(names: Sequence[Text] = LEVELS) -> Column:
    """Build a readable code such as 'UG.abo.lek.unknown.mir_zone'; null if the district is null."""
    segments = (coalesce(slug(name, "_"), lit("unknown")) for name in names)
    return when(isnotnull(names[0]), concat_ws(".", lit(COUNTRY_CODE), *segments))
