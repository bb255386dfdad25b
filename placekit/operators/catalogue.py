"""Classify parsed files and describe their columns, for any number of files in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from placekit.functions import files, headers
from placekit.functions.checks import collect_findings
from placekit.functions.text import is_number, lookup_value, matches, text_array
from placekit.operators.frames import aggregate, compute_once
from placekit.operators.lookup import GROUP_ROWS, Lookup, GroupSummary
from placekit.sources.conventions import ROLE_COLUMNS, ROLE_KEYWORDS, Conventions
from placekit.sources.raw_csv import CHUNK_RECORDS, explode_records
from placekit.sources.rules import Rules

_INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]{1,18}+\s*+\z"


def jobs_per_file(listing: DataFrame) -> DataFrame:
    """Return one row per file and matching batch ``job``, using 'none' if no job matches."""
    jobs = explode_outer(collect_findings(files.batch_jobs("path"))).alias("job")
    return listing.select("file_id", jobs, "path").fillna({"job": "none"})


def with_classification_scores(
    parsed: DataFrame, conventions: Conventions
) -> DataFrame:
    """Add ``data_type`` with its two scores, and ``thematic_area`` with its score and basis.

    A file is 'aggregated' only if that score exceeds its facility score. The theme falls back
    to the headers only if the file name contains no keyword.
    """
    text_cols = {
        "_name": files.lowercase_file_name("path"),
        "_headers": files.lowercase_headers("header"),
    }
    scored = compute_once(
        compute_once(parsed, text_cols),
        {
            "facility_score": files.facility_score(*text_cols, conventions),
            "aggregated_score": files.aggregated_score(
                *text_cols, "first_record", conventions
            ),
            "_by_name": files.theme_scores("_name", conventions),
            "_by_headers": files.theme_scores("_headers", conventions),
        },
    ).withColumn("_scores", expr("if(array_max(_by_name) > 0, _by_name, _by_headers)"))
    return scored.withColumn(
        "thematic_area", files.best_theme("_scores", conventions)
    ).selectExpr(
        "* EXCEPT (_name, _headers, _by_name, _by_headers, _scores)",
        "if(aggregated_score > facility_score, 'aggregated', 'facility') AS data_type",
        "array_max(_scores) AS score",
        """CASE WHEN array_max(_by_name) > 0 THEN 'name'
            WHEN array_max(_by_headers) > 0 THEN 'headers' ELSE 'none' END AS basis""",
    )


def classify(parsed: DataFrame, conventions: Conventions) -> DataFrame:
    """Add ``data_type`` and ``thematic_area`` without the scoring columns."""
    scoring_cols = ("facility_score", "aggregated_score", "score", "basis")
    return with_classification_scores(parsed, conventions).drop(*scoring_cols)


def school_levels(parsed: DataFrame) -> DataFrame:
    """Infer each file's ``institution_type`` and record whether it came from the name or headers."""
    candidates = parsed.select(
        "file_id",
        files.school_level_by_name("path").alias("by_name"),
        files.school_level_by_header("header").alias("by_header"),
    )
    return candidates.selectExpr(
        "file_id",
        "coalesce(by_name, by_header, 'Unknown') AS institution_type",
        "nvl2(by_name, 'name', nvl2(by_header, 'headers', 'none')) AS basis",
    )


def with_standard_names(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Add ``names``, the standard name of each header."""
    names = transform(
        "header", lambda header: headers.standard_name_by_file(header, "path", rules)
    )
    return compute_once(_join_header_rules(parsed, rules), {"names": names}).drop(
        headers.JOINED_RULES_COLUMN
    )


def _join_header_rules(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Join the rename rules once per distinct header row if there are too many to inline."""
    if not rules.joins_renames():
        return parsed
    rules_by_header = rules.renames(parsed.sparkSession).groupBy(
        col("source").alias("key")
    )
    rules_by_header = Lookup(
        rules_by_header.agg(collect_list(struct("*")).alias("value"))
    )
    distinct_headers = parsed.groupBy("header").agg(count("*").alias(GROUP_ROWS))
    exploded = distinct_headers.withColumn("text", explode(array_distinct("header")))
    rules_agg = expr(
        f"sort_array(flatten(collect_list(found[0]))) AS {headers.JOINED_RULES_COLUMN}"
    )
    matched_rules = aggregate(
        rules_by_header.probe(exploded, ["text"], "found"),
        ["header", GROUP_ROWS],
        rules_agg,
    )
    return GroupSummary(matched_rules, ["header"]).onto(parsed)


def with_roles(standardized: DataFrame, conventions: Conventions) -> DataFrame:
    """Add a column per role, such as ``district_col``, holding its position in ``names``."""
    positions = (
        headers.role_position("names", role, conventions) for role in ROLE_KEYWORDS
    )
    return compute_once(standardized, dict(zip(ROLE_COLUMNS, positions)))


def describe_files(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Add the file metadata that jobs need: data type, theme, standard column names and roles."""
    standardized = with_standard_names(classify(parsed, rules.conventions), rules)
    return with_roles(standardized, rules.conventions)


def diff_file_descriptions(
    parsed: DataFrame, old_rules: Rules, new_rules: Rules
) -> DataFrame:
    """Compare the :func:`describe_files` output for readable files under the old and new rules.

    Returns one row per file and changed ``aspect``, with ``old_value`` and ``new_value`` as strings.
    The 'standard_name' aspect has one row per changed column; other aspects have ``column_no`` 0.
    """
    file_aspects = ("data_type", "thematic_area", *ROLE_COLUMNS)
    description = expr(
        f"concat(array({', '.join(f'string({name})' for name in file_aspects)}), names)"
    )
    readable = parsed.where("error IS NULL").select(
        "file_id", "path", "header", "first_record"
    )
    baseline = describe_files(readable, old_rules).select(
        *readable.columns, description.alias("old")
    )
    comparison = describe_files(baseline, new_rules).withColumn("new", description)
    pairs = comparison.select("file_id", "path", posexplode(arrays_zip("old", "new")))
    return pairs.where("NOT (col.old <=> col.new)").select(
        "file_id",
        "path",
        coalesce(get(text_array(file_aspects), "pos"), lit("standard_name")).alias(
            "aspect"
        ),
        greatest(col("pos") - len(file_aspects) + 1, lit(0)).alias("column_no"),
        col("col.old").alias("old_value"),
        col("col.new").alias("new_value"),
    )


def role_cell(role: str) -> Column:
    """Return a record's cell for ``role``. Requires the columns added by :func:`with_roles`."""
    return try_element_at("cells", f"{role}_col")


def _explode_headers(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    columns = parsed.select(
        "file_id", *extra_cols, posexplode("header").alias("at", "header")
    )
    return columns.selectExpr("file_id", "at + 1 AS column_no", "header", *extra_cols)


def standard_columns(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Return each column's ``standard_name``, flagging duplicates within a file as ``collides``."""
    columns = _explode_headers(with_standard_names(parsed, rules), "names")
    return columns.selectExpr(
        "* EXCEPT (names)",
        "names[column_no - 1] AS standard_name",
        "size(array_remove(names, names[column_no - 1])) < size(names) - 1 AS collides",
    )


def columns_by_context(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Return each column's name under its file's data type rules and under its theme rules."""
    classified = _join_header_rules(classify(parsed, rules.conventions), rules)
    extra_cols = [
        name for name in classified.columns if name not in ("file_id", "header")
    ]
    return _explode_headers(classified, *extra_cols).select(
        "file_id",
        "column_no",
        "header",
        headers.standard_name_by_context(
            "header", "data_type", "data_type", rules
        ).alias("name_by_type"),
        headers.standard_name_by_context(
            "header", "theme", "thematic_area", rules
        ).alias("name_by_theme"),
    )


def questionnaire_columns(parsed: DataFrame, rules: Rules) -> DataFrame:
    """List the action for each questionnaire export column, plus any missing expected columns."""
    renames = rules.targets("survey")

    def build_entry(
        column_no: Column, header: Column, action: Column, new_name: Column
    ) -> Column:
        fields = {
            "column_no": column_no,
            "header": header,
            "action": action,
            "new_name": new_name,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def map_header(header: Column, index: Column) -> Column:
        action = (
            when(headers.is_form_metadata(header, rules), "drop")
            .when(isnotnull(lookup_value(header, renames)), "rename")
            .otherwise("keep")
        )
        return build_entry(
            index + 1, header, action, headers.questionnaire_name(header, rules)
        )

    data_headers = F.filter(
        "header", lambda header: ~headers.is_form_metadata(header, rules)
    )
    missing = transform(
        array_except(text_array(renames), data_headers),
        lambda header: build_entry(
            lit(0), header, lit("absent"), lookup_value(header, renames)
        ),
    )
    return parsed.select(
        "file_id", inline(concat(transform("header", map_header), missing))
    )


def infer_column_types(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column, and count its filled and missing cells."""
    # Append a null line to each chunk so that files with no records still report their columns.
    padded = chunks.withColumn("lines", array_append("lines", lit(None)))
    cells = explode_records(padded, "file_id", "records", "header").select(
        "file_id",
        "records",
        isnull("cells").alias("is_header"),
        posexplode(coalesce("cells", "header")).alias("at", "text"),
    )
    type_rank = (
        when(col("is_header") | isnull("text"), None)
        .when(matches("text", _INTEGER_PATTERN), 0)
        .when(is_number("text"), 1)
        .otherwise(2)
    )
    header = when(col("is_header"), col("text")).alias("header")
    # Grouping by the header keeps the aggregation buffer fixed-width for the pass over all cells.
    partial_stats = cells.groupBy("file_id", "records", "at", header).agg(
        F.max(type_rank).alias("breadth"), count(type_rank).alias("filled")
    )
    column_stats = partial_stats.groupBy("file_id", "records", "at").agg(
        F.max("header").alias("header"),
        F.max("breadth").alias("breadth"),
        F.sum("filled").alias("filled_cells"),
    )
    return column_stats.selectExpr(
        "file_id",
        "at + 1 AS column_no",
        "header",
        "array('bigint', 'double', 'string')[coalesce(breadth, 2)] AS column_type",
        "filled_cells",
        "records - filled_cells AS missing_cells",
    )


def with_numeric_flags(chunks: DataFrame) -> DataFrame:
    """Add ``is_numeric``, an array flagging the columns that are numeric across the whole file."""
    flags = sort_array(
        collect_list(expr("struct(column_no, column_type != 'string' AS flag)"))
    )
    per_file = (
        infer_column_types(chunks)
        .groupBy("file_id")
        .agg(
            flags["flag"].alias("is_numeric"),
            expr(f"1 + max(filled_cells) div {CHUNK_RECORDS}").alias(GROUP_ROWS),
        )
    )
    return GroupSummary(per_file, ["file_id"]).onto(chunks)
