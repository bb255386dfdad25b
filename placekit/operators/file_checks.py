"""Validate raw files against the required columns and checks for their data type.

Each rule produces one result row per file, record or cell. A result has a ``file_id``, a ``rule``,
a ``record_no`` (null for file-level rules) and an ``issue`` (null if the check passes).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
)

from placekit.functions.checks import (
    sum_matches_total,
    coordinate_status,
    collect_findings,
)
from placekit.functions.headers import COORDINATE_ROLES
from placekit.functions.places import LEVELS
from placekit.functions.text import camel_case, contains_any, number, replace_each, trim
from placekit.operators import catalogue, percentages
from placekit.operators.frames import (
    checkpoint,
    compute_once,
    run_concurrently,
    stage,
    union_all,
)
from placekit.operators.lookup import with_group_aggregates
from placekit.operators.places import clean_places
from placekit.operators.totals import TOTAL_MARKERS
from placekit.sources.conventions import ROLE_COLUMNS, ROLE_KEYWORDS, Conventions
from placekit.sources.raw_csv import get_file_metadata, explode_records
from placekit.sources.rules import Rules

# Values are summed exactly when they fit this type, and as doubles otherwise.
_DECIMAL_TYPE = "decimal(33, 12)"


class FileChecks:
    """Results of running all validation rules on the chunks of readable files."""

    def __init__(self, chunks: DataFrame, rules: Rules):
        conventions = rules.conventions
        described = catalogue.describe_files(chunks, rules).withColumn(
            "rules", _rules(conventions)
        )
        described = stage(described)

        def filter_by_any_rule(*rule_names: str) -> DataFrame:
            return described.where(arrays_overlap("rules", lit(list(rule_names))))

        def run_numeric_checks() -> DataFrame:
            typed = catalogue.with_numeric_flags(
                filter_by_any_rule("sum_consistency", "percentage_bounds")
            )
            return _check_sums(_filter_by_rule(typed, "sum_consistency")).unionByName(
                _check_percentages(_filter_by_rule(typed, "percentage_bounds"))
            )

        results = run_concurrently(
            chunks.sparkSession,
            lambda: _check_required_columns(get_file_metadata(described), conventions),
            lambda: _check_coordinates(filter_by_any_rule("coordinates")),
            lambda: _check_unique_names(filter_by_any_rule("unique_names"), rules),
            run_numeric_checks,
        )
        self.files = get_file_metadata(described).select(
            "file_id", "path", "data_type", "records", "rules"
        )
        self._items = stage(union_all(results))

    def counts(self) -> DataFrame:
        """Return ``checked`` and ``failed`` counts per file and ``rule`` of its ``data_type``."""
        rule_counts = self._items.groupBy("file_id", "rule").agg(
            count("*").alias("checked"), count("issue").alias("failed")
        )
        expected = self.files.select(
            "file_id", explode("rules").alias("rule"), "data_type"
        )
        return expected.join(rule_counts, ["file_id", "rule"], "left").fillna(0)

    def failures(self) -> DataFrame:
        """Return the failed check results."""
        return self._items.where("issue IS NOT NULL")


def _rules(conventions: Conventions) -> Column:
    types_by_rule = {}
    for data_type, requirements in conventions.demands.items():
        for rule in (*requirements.required_columns, *requirements.checks):
            types_by_rule.setdefault(rule, []).append(data_type)
    conditions = {
        rule: col("data_type").isin(types) for rule, types in types_by_rule.items()
    }
    return collect_findings(conditions).cast("array<string>")


def _filter_by_rule(chunks: DataFrame, rule: str) -> DataFrame:
    return chunks.where(array_contains("rules", rule))


def _items(rows: DataFrame, rule: str, issue: Column) -> DataFrame:
    return rows.select(
        "file_id", lit(rule).alias("rule"), "record_no", issue.alias("issue")
    )


def _check_required_columns(files: DataFrame, conventions: Conventions) -> DataFrame:
    """Check required columns by role, or else by name; any place column satisfies 'location'."""
    roles = {"location": LEVELS} | {role: [role] for role in ROLE_KEYWORDS}
    has_role = {
        name: isnotnull(coalesce(*(f"{role}_col" for role in accepted_roles)))
        for name, accepted_roles in roles.items()
    }
    other_names = array_except("names", lit(list(roles)))
    required = {
        name for spec in conventions.demands.values() for name in spec.required_columns
    }
    return (
        files.select(
            "file_id",
            concat(collect_findings(has_role), other_names).alias("has"),
            "rules",
        )
        .withColumn("rule", explode("rules"))
        .where(col("rule").isin(sorted(required)))
        .selectExpr(
            "file_id",
            "rule",
            "if(array_contains(has, rule), NULL, 'no column') AS issue",
        )
    )


def _check_coordinates(chunks: DataFrame) -> DataFrame:
    records = explode_records(chunks, "file_id", *ROLE_COLUMNS)
    records = records.withColumns(
        {axis: catalogue.role_cell(axis) for axis in COORDINATE_ROLES}
    )
    checked = compute_once(records, {"status": coordinate_status(*COORDINATE_ROLES)})
    issue = expr(
        "if(status = 'valid', NULL, concat_ws(' ', status, latitude, longitude))"
    )
    return _items(checked, "coordinates", issue)


def _check_unique_names(chunks: DataFrame, rules: Rules) -> DataFrame:
    records = explode_records(
        chunks.where("name_col IS NOT NULL"), "file_id", *ROLE_COLUMNS
    )
    cells = (catalogue.role_cell(role).alias(role) for role in ("name", *LEVELS))
    named = records.select("file_id", "record_no", *cells).where("name IS NOT NULL")
    named = checkpoint(
        clean_places(named, rules).withColumn("name", camel_case("name"))
    )
    first_record = F.min("record_no").alias("first")
    grouped = with_group_aggregates(
        named, ["file_id", "name", *LEVELS], first_record, min_rows=2
    )
    issue = expr("if(first < record_no, name || ' repeats record ' || first, NULL)")
    return _items(grouped, "unique_names", issue)


def _check_sums(chunks: DataFrame) -> DataFrame:
    """Check totals against their components, using indices to keep same-named columns distinct."""
    indices = sequence(lit(0), size("names") - 1)
    names = transform("names", lambda name: lower(name))
    numeric_indices = F.filter(
        indices, lambda i: get("is_numeric", i) & (names[i] != "row_id")
    )

    def with_components(i: Column) -> Column:
        base = btrim(replace_each(names[i], dict.fromkeys(TOTAL_MARKERS, "")), lit("_"))
        parts = F.filter(numeric_indices, lambda j: (j != i) & contains(names[j], base))
        return struct(i.alias("at"), names[i].alias("name"), parts.alias("parts"))

    total_indices = F.filter(
        numeric_indices, lambda i: contains_any(names[i], TOTAL_MARKERS)
    )
    totals = F.filter(
        transform(total_indices, with_components),
        lambda total: size(total["parts"]) > 0,
    )
    chunks = compute_once(chunks, {"totals": totals}).where("size(totals) > 0")
    cells = explode_records(chunks, "file_id", "totals").select("*", inline("totals"))

    def is_consistent(parse: Callable[[Column], Column], dtype: str) -> Column:
        def add(acc: Column, i: Column) -> Column:
            return (acc + parse(coalesce(get("cells", i), lit("0")))).try_cast(dtype)

        component_sum = aggregate("parts", lit(0).cast(dtype), add)
        return sum_matches_total(parse(get("cells", "at")), component_sum)

    is_valid = coalesce(
        is_consistent(lambda text: trim(text).try_cast(_DECIMAL_TYPE), _DECIMAL_TYPE),
        is_consistent(number, "double"),
    )
    issue = when(
        ~is_valid, expr("name || ' ' || cells[at] || ' is not the sum of its parts'")
    )
    return _items(cells.where("cells[at] IS NOT NULL"), "sum_consistency", issue)


def _check_percentages(chunks: DataFrame) -> DataFrame:
    labelled = chunks.withColumns(
        {
            "header": expr(
                "transform(header, (name, at) -> name || ' (' || (at + 1) || ')')"
            ),
            "is_numeric": expr(
                "zip_with(is_numeric, header, (flag, name) -> flag AND lower(name) != 'row_id')"
            ),
        }
    )
    renames = {"file_id": "source_file", "record_no": "row_id"}
    records = explode_records(
        labelled, "file_id", "header", "is_numeric"
    ).withColumnsRenamed(renames)
    measures = percentages.with_record_measures(records)
    measures = stage(measures.select(*renames.values(), "_measures"))
    cells = percentages.percentage_cells(
        measures, percentages.percentage_columns(measures)
    )
    cells = cells.withColumnsRenamed({new: old for old, new in renames.items()})
    issue = expr(
        "if(status = 'valid', NULL, concat_ws(' ', status, column_name, text))"
    )
    return _items(cells, "percentage_bounds", issue)
