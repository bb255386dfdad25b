"""Keywords used to classify files, standardise headers and assign column roles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from placekit.sources.schemas import STAFF_COLUMNS

# Keywords per theme; ties resolve to the theme listed first.
THEME_KEYWORDS = {
    "health": (
        "health",
        "medical",
        "clinic",
        "hospital",
        "hc",
        "facility",
        "centre",
        "center",
    ),
    "education": ("school", "education", "learning", "university", "college"),
    "water": ("water", "borehole", "well", "source", "supply"),
    "demographics": ("population", "census", "demographic", "people"),
    "economic": ("market", "business", "economic", "income", "trade"),
    "infrastructure": ("infrastructure", "road", "bridge", "building"),
}

# File name keywords that indicate facility records or aggregated data.
FACILITY_NAME_KEYWORDS = (
    "facility",
    "health",
    "school",
    "clinic",
    "hospital",
    "centre",
    "center",
)
AGGREGATED_NAME_KEYWORDS = (
    "population",
    "demographic",
    "economic",
    "summary",
    "total",
    "count",
)

# Questionnaire wording to strip or abbreviate, in this order, when no rule matches a header.
HEADER_PREFIXES = (
    "Number of ",
    "Total number of ",
    "Does the ",
    "Is there ",
    "What is the ",
    "Where is the ",
)
HEADER_SUFFIXES = (" (Yes/No)", " available", " present")
HEADER_ABBREVIATIONS = {
    "Number": "num",
    "Percentage": "pct",
    "Available": "avail",
    "Functional": "func",
    "Infrastructure": "infra",
}

# Substrings of a standardised column name that match the column to a role.
ROLE_KEYWORDS = {
    "district": ("district",),
    "subcounty": ("subcounty", "sub county", "town council"),
    "parish": ("parish", "ward"),
    "village": ("village", "cell"),
    "name": ("name", "health facility"),
    "latitude": ("lat",),
    "longitude": ("lon", "lng"),
}
ROLE_COLUMNS = tuple(f"{role}_col" for role in ROLE_KEYWORDS)

# Staff count columns, by both their source names and the names assigned by header rules.
STAFF_COUNTS = (
    *STAFF_COLUMNS,
    "laboratory_technician",
    "staff_lab_assistant",
    "staff_lab_technician",
    "staff_medical_officers",
    "staff_nursing_assistants",
    "staff_clinical_officer",
    "staff_midwives",
    "staff_nursing_officers",
    "staff_vht_chw",
    "staff_comprehensive_nurse",
    "staff_enrolled_nurses",
    "staff_health_info",
)

# Settings file sections that configure conventions.
SECTIONS = (
    "thematic_detection",
    "facility_indicators",
    "aggregated_indicators",
    "fallback_rules",
    "standard_location_columns",
    "facility_name_columns",
    "coordinate_columns",
    "staff_columns",
    "data_types",
)

# Validation checks that can be enabled per data type.
CHECKS = ("coordinates", "unique_names", "sum_consistency", "percentage_bounds")


class ValidationRequirements(NamedTuple):
    """Required columns and validation checks for the files of a data type."""

    required_columns: tuple[str, ...]
    checks: tuple[str, ...]

    def edited(self, overrides: Mapping) -> ValidationRequirements:
        """Return a copy with ``overrides`` applied.

        ``required_columns`` replaces the whole list; ``validation`` toggles individual checks.
        """
        check_flags = dict.fromkeys(self.checks, True) | (
            overrides.get("validation") or {}
        )
        if unknown := check_flags.keys() - set(CHECKS):
            raise ValueError(f"there is no check {', '.join(sorted(unknown))}")
        required = _normalize_keywords(
            overrides.get("required_columns", self.required_columns) or ()
        )
        if conflicts := set(required) & set(CHECKS):
            raise ValueError(f"{', '.join(sorted(conflicts))} is a check, not a column")
        return ValidationRequirements(
            required, tuple(check for check in CHECKS if check_flags.get(check))
        )


VALIDATION_REQUIREMENTS = {
    "facility": ValidationRequirements(
        ("name", "location"), ("coordinates", "unique_names")
    ),
    "aggregated": ValidationRequirements(
        ("location",), ("sum_consistency", "percentage_bounds")
    ),
}


@dataclass(frozen=True)
class Conventions:
    """The active keyword configuration. Theme, file name and role keywords are lowercase."""

    themes: Mapping[str, Sequence[str]] = field(default_factory=THEME_KEYWORDS.copy)
    facility_keywords: Sequence[str] = FACILITY_NAME_KEYWORDS
    aggregated_keywords: Sequence[str] = AGGREGATED_NAME_KEYWORDS
    prefixes: Sequence[str] = HEADER_PREFIXES
    suffixes: Sequence[str] = HEADER_SUFFIXES
    abbreviations: Mapping[str, str] = field(default_factory=HEADER_ABBREVIATIONS.copy)
    roles: Mapping[str, Sequence[str]] = field(default_factory=ROLE_KEYWORDS.copy)
    staff_columns: Sequence[str] = STAFF_COUNTS
    demands: Mapping[str, ValidationRequirements] = field(
        default_factory=VALIDATION_REQUIREMENTS.copy
    )

    def with_sections(self, sections: Mapping) -> Conventions:
        """Return a copy with the overrides in ``sections`` applied and other values unchanged."""
        fallback = sections.get("fallback_rules", {})
        themes = sections.get("thematic_detection", self.themes)
        roles = {
            **self.roles,
            "name": sections.get("facility_name_columns", self.roles["name"]),
            **sections.get("standard_location_columns", {}),
            **sections.get("coordinate_columns", {}),
        }
        if unknown := roles.keys() - ROLE_KEYWORDS.keys():
            raise ValueError(f"there is no column role {', '.join(sorted(unknown))}")
        data_types = sections.get("data_types", {})
        if unknown := data_types.keys() - VALIDATION_REQUIREMENTS.keys():
            raise ValueError(f"there is no data type {', '.join(sorted(unknown))}")
        return replace(
            self,
            themes={
                theme: _normalize_keywords(keywords)
                for theme, keywords in themes.items()
            },
            facility_keywords=_normalize_keywords(
                sections.get("facility_indicators", self.facility_keywords)
            ),
            aggregated_keywords=_normalize_keywords(
                sections.get("aggregated_indicators", self.aggregated_keywords)
            ),
            prefixes=fallback.get("remove_prefixes", self.prefixes),
            suffixes=fallback.get("remove_suffixes", self.suffixes),
            abbreviations=fallback.get("abbreviations", self.abbreviations),
            roles={
                role: _normalize_keywords(keywords) for role, keywords in roles.items()
            },
            staff_columns=sections.get("staff_columns", self.staff_columns),
            demands={
                name: current.edited(data_types.get(name) or {})
                for name, current in self.demands.items()
            },
        )


def _normalize_keywords(keywords: Sequence[str]) -> tuple[str, ...]:
    if isinstance(keywords, str):
        raise ValueError(f"expected a list of keywords, but found {keywords!r}")
    return tuple(dict.fromkeys(str(keyword).lower() for keyword in keywords))
