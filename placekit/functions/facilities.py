"""Name normalization, ID generation and field conventions for schools and health facilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, regexp_replace, translate, upper, when

from placekit.functions.text import (
    Text,
    blank_if_missing,
    blank_if_null,
    built_once,
    camel_case,
    is_plain_ascii,
    present,
    replace_each,
    slugify_unicode,
    slugify_ascii,
    trim,
)

UNKNOWN_SLUG = "unknown"

# Abbreviations in school names, replaced in this order as case-insensitive whole words.
SCHOOL_ABBREVIATIONS = {
    "P/S": "Primary School",
    "PS": "Primary School",
    "SCH": "School",
    "CU": "Church of Uganda",
    "C/U": "Church of Uganda",
    "RC": "Roman Catholic",
    "R/C": "Roman Catholic",
    "NPS": "Nursery and Primary School",
    "NURSERY": "Nursery",
}

# Punctuation to strip and abbreviations to expand before building an ID from a name.
ID_PUNCTUATION = "'’\"`´.,;()[]{}"
ID_SHORT_FORMS = {
    "Sch": "School",
    "Prim": "Primary",
    "Sec": "Secondary",
    "Jr": "Junior",
    "Sr": "Senior",
}

# A string column's values are camel-cased if its name contains one of these substrings.
PROPER_NAME_MARKERS = (
    "name",
    "facility",
    "clinic",
    "hospital",
    "centre",
    "center",
    "oic",
    "officer",
    "in_charge",
)
# Standard columns whose case is preserved because they hold codes such as HCIII.
VERBATIM_COLUMNS = ("facility_level",)


@built_once
def expand_school_name(text: Text) -> Column:
    """Camel-case a school name and expand its abbreviations; return '' if it is missing."""
    name = camel_case(text)
    for abbr, expansion in SCHOOL_ABBREVIATIONS.items():
        # Put the literal first so the word-boundary lookarounds only run where it matches.
        pattern = rf"(?i){abbr}(?<![\p{{L}}\p{{N}}_]{abbr})(?![\p{{L}}\p{{N}}_])"
        name = regexp_replace(name, pattern, expansion)
    return blank_if_null(name)


@built_once
def place_slug(text: Text) -> Column:
    """Slugify a string as is; return 'unknown' if it is missing."""
    return when(is_plain_ascii(text), slugify_ascii(text)).otherwise(
        slugify_unicode(blank_if_missing(text, UNKNOWN_SLUG))
    )


@built_once
def name_slug(name: Text) -> Column:
    """Slugify a facility name after stripping punctuation and expanding abbreviations."""
    stripped = translate(trim(blank_if_missing(name, UNKNOWN_SLUG)), ID_PUNCTUATION, "")
    replacements = {"&": "and"} | {
        f"{abbr} ": f"{expansion} " for abbr, expansion in ID_SHORT_FORMS.items()
    }
    return when(
        is_plain_ascii(name, except_after=ID_SHORT_FORMS), slugify_ascii(name)
    ).otherwise(slugify_unicode(replace_each(stripped, replacements)))


@built_once
def facility_id(name: Text, place: Text) -> Column:
    """Build a slug ID: "St. Abo's Sec School" in 'Lek' becomes 'st-abos-secondary-school_lek'."""
    return concat_ws("_", name_slug(name), place_slug(place))


def migrated_id(name: Text, subcounty: Text) -> Column:
    """Build the migrated ID by slugifying both values as stored, so "Abo's" becomes 'abo-s'."""
    return concat_ws("_", place_slug(name), place_slug(subcounty))


@built_once
def facility_level(text: Text) -> Column:
    """Uppercase a level and remove whitespace ('hc II' becomes 'HCII'); null if missing."""
    return upper(regexp_replace(present(text), r"(?U)\s++", ""))


def is_proper_name_column(column_name: str) -> bool:
    """Check whether a column holds facility or officer names and should be camel-cased."""
    lower_name = column_name.lower()
    return lower_name not in VERBATIM_COLUMNS and any(
        marker in lower_name for marker in PROPER_NAME_MARKERS
    )
