"""Settings that rename headers, drop form metadata, resolve aliases and define keywords."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from placekit.sources import standard_forms
from placekit.sources.conventions import SECTIONS, Conventions

log = logging.getLogger(__name__)

# Maximum number of district aliases to inline in a query plan. Larger sets are joined as a table.
MAX_LITERAL_ALIASES = 200
# The equivalent limit for rules that rename headers to their standard names.
MAX_LITERAL_RENAMES = 500
_RENAME_KINDS = ("global", "file", "data_type", "theme")

# Maps each settings section that holds rules to its rule kind.
_KIND_BY_SECTION = {
    "global_mappings": "global",
    "file_patterns": "file",
    "data_type_mappings": "data_type",
    "thematic_mappings": "theme",
    "survey_mappings": "survey",
    "survey_drops": "survey_drop",
    "district_mappings": "district",
}


class Rule(NamedTuple):
    """A single mapping rule.

    ``kind`` is 'global', 'file', 'data_type', 'theme' or 'survey' for a header rename,
    'survey_drop' for a header pattern to drop, or 'district' for an alias. ``selector``
    restricts a rule to a file name substring, a data type or a theme.
    """

    kind: str
    selector: str
    source: str
    target: str = ""


@dataclass(frozen=True)
class Rules:
    """Rules in order of precedence, with fallback conventions for when no rule applies.

    When loaded from a large table, district aliases are kept in ``alias_table`` and rules for
    standard header names in ``rename_table``, instead of in ``entries``.
    """

    entries: tuple[Rule, ...] = ()
    conventions: Conventions = field(default_factory=Conventions)
    alias_table: DataFrame | None = None
    rename_table: DataFrame | None = None

    @classmethod
    def standard(cls) -> Rules:
        """Return the default rules for the standard facility and school forms."""
        return cls().with_sections(
            {
                "global_mappings": standard_forms.COMMON_HEADERS,
                "survey_mappings": standard_forms.QUESTIONNAIRE_HEADERS,
                "survey_drops": standard_forms.QUESTIONNAIRE_DROP_PATTERNS,
            }
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Rules:
        """Load rules from a table of rule_no, rule_kind, selector, source_text and target_text."""
        df = df.select("rule_no", "rule_kind", "selector", "source_text", "target_text")
        df = df.fillna("")
        aliases_df = None
        renames_df = None
        rows = df.take(MAX_LITERAL_ALIASES + 1)
        if len(rows) > MAX_LITERAL_ALIASES:
            rows = df.where(
                ~col("rule_kind").isin("district", *_RENAME_KINDS)
            ).collect()
            renames_df = df.where(col("rule_kind").isin(*_RENAME_KINDS)).toDF(
                "rule_no", *Rule._fields
            )
            aliases_df = (
                df.where("rule_kind = 'district'")
                .groupBy(col("source_text").alias("alias"))
                .agg(min_by("target_text", "rule_no").alias("district"))
            )
        rows.sort(key=lambda row: row.rule_no)
        return cls(
            tuple(Rule(*row[1:]) for row in rows), Conventions(), aliases_df, renames_df
        )

    def with_yaml(self, *paths: str) -> Rules:
        """Apply :meth:`with_sections` to local YAML files or folders of them (requires PyYAML)."""
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML settings needs the package PyYAML"
            ) from error

        rules = self
        for path in map(Path, paths):
            files = sorted(path.glob("*.yaml")) if path.is_dir() else [path]
            if not files:
                raise FileNotFoundError(f"no '.yaml' file in {path}")
            for file in files:
                rules = rules.with_sections(
                    yaml.safe_load(file.read_text("utf-8")) or {}
                )
        return rules

    def with_sections(self, sections: Mapping) -> Rules:
        """Return a copy with each section overriding its rule kind. Unknown sections are logged."""
        for name in sorted(sections.keys() - {*_KIND_BY_SECTION, *SECTIONS}):
            log.warning("the settings section %s is unknown and has no effect", name)
        overrides = {
            kind: sections[name]
            for name, kind in _KIND_BY_SECTION.items()
            if name in sections
        }
        new_rules = (
            rule
            for kind, section in overrides.items()
            for rule in _parse_section_rules(kind, section)
        )
        renames_df = self.rename_table
        return replace(
            self,
            entries=(
                *new_rules,
                *(rule for rule in self.entries if rule.kind not in overrides),
            ),
            conventions=self.conventions.with_sections(sections),
            alias_table=None if "district" in overrides else self.alias_table,
            rename_table=(
                None
                if renames_df is None
                else renames_df.where(~col("kind").isin([*overrides]))
            ),
        )

    def targets(self, kind: str) -> dict[str, str]:
        """Map source to target for all rules of a kind. Earlier rules take precedence."""
        return _resolve_rule_targets(
            [rule for rule in self.entries if rule.kind == kind]
        )

    def in_order(self, kind: str) -> list[tuple[str, dict[str, str]]]:
        """Group consecutive rules of a kind by selector, in order of precedence."""
        rules = (rule for rule in self.entries if rule.kind == kind)
        groups = groupby(rules, key=lambda rule: rule.selector)
        return [
            (selector, _resolve_rule_targets(list(group))) for selector, group in groups
        ]

    def many_aliases(self, spark: SparkSession) -> DataFrame | None:
        """Return the ``alias`` to ``district`` lookup table, or None if small enough to inline."""
        aliases = self.targets("district")
        if len(aliases) <= MAX_LITERAL_ALIASES:
            return self.alias_table
        return spark.createDataFrame(
            list(aliases.items()), "alias string, district string"
        )

    def joins_renames(self) -> bool:
        """Return whether there are too many header rename rules to inline in a query plan."""
        rename_count = sum(rule.kind in _RENAME_KINDS for rule in self.entries)
        return self.rename_table is not None or rename_count > MAX_LITERAL_RENAMES

    def renames(self, spark: SparkSession) -> DataFrame:
        """Return the header rename rules as a table of ``rule_no`` and the :class:`Rule` fields."""
        rows = [
            (rule_no, *rule)
            for rule_no, rule in enumerate(self.entries)
            if rule.kind in _RENAME_KINDS
        ]
        if not rows and self.rename_table is not None:
            return self.rename_table
        schema = ", ".join(
            ["rule_no bigint", *(f"{name} string" for name in Rule._fields)]
        )
        df = spark.createDataFrame(rows, schema)
        return df if self.rename_table is None else df.union(self.rename_table)


def _parse_section_rules(kind: str, section: Mapping | list) -> list[Rule]:
    if kind == "survey_drop":
        return [Rule(kind, "", pattern) for pattern in section]
    if kind == "district":
        return [
            Rule(kind, "", alias, name) for name in section for alias in section[name]
        ]
    if kind in ("global", "survey"):
        return [Rule(kind, "", *pair) for pair in section.items()]
    return [
        Rule(kind, key.strip("*"), *pair)
        for key in section
        for pair in section[key].items()
    ]


def _resolve_rule_targets(rules: list[Rule]) -> dict[str, str]:
    targets: dict[str, str] = {}
    for rule in rules:
        targets.setdefault(rule.source, rule.target)
    return targets
