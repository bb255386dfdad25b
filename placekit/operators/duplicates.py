"""Exact and fuzzy duplicate detection for facilities and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    sort_array,
)

from placekit.functions.places import LEVELS
from placekit.functions.text import comparison_form
from placekit.operators.components import connected_components
from placekit.operators.edit_distance import edit_distance_join
from placekit.operators.frames import checkpoint, compute_once
from placekit.operators.lookup import GROUP_ROWS, GroupSummary, with_group_aggregates
from placekit.operators.word_overlap import distinct_names, similarity_edges

# Minimum length for typo matching. Shorter parish names are too often one edit apart by chance.
MIN_TYPO_LENGTH = 5
_AREA_KEY = ["district", "subcounty"]


def exact_duplicates(facilities: DataFrame, list_rows: bool = False) -> DataFrame:
    """Find groups of rows with the same non-null source file, name and four place levels.

    ``list_rows`` adds each group's ``row_ids``, which collects the whole group into one row.
    """
    keys = ["source_file", "facility_name", *LEVELS]
    row_id_aggs = (
        [sort_array(collect_list("row_id")).alias("row_ids")] if list_rows else []
    )
    groups = (
        facilities.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("entries"),
            *row_id_aggs,
        )
    )
    return groups.where("entries > 1").selectExpr(
        "first_row_id", "* EXCEPT (first_row_id)"
    )


def rows_with_similar_names(
    rows: DataFrame, name_column: str, pairs: DataFrame
) -> DataFrame:
    """Return the ``name`` and ``row_id`` of each row whose name appears in a similar pair."""
    unpivot_expr = f"stack(2, name1, rows1, true, name2, rows2, true) AS (name, {GROUP_ROWS}, is_paired)"
    paired_names = GroupSummary(pairs.selectExpr(unpivot_expr).distinct(), ["name"])
    normalized = compute_once(rows, {"name": comparison_form(name_column)})
    return paired_names.onto(normalized).where("is_paired").select("name", "row_id")


def cluster_facilities(rows: DataFrame, name_column: str) -> DataFrame:
    """Cluster rows into facilities by transitively matching equal or similar names per subcounty.

    ``rows`` must have base place names. Each row is labelled with its cluster's minimum row id,
    size and most frequent name.
    """
    rows = checkpoint(
        rows.select("row_id", *_AREA_KEY, comparison_form(name_column).alias("name"))
    )
    names = distinct_names(rows.dropna(subset=_AREA_KEY), "name", _AREA_KEY)
    edges = similarity_edges(names, _AREA_KEY).selectExpr(
        *_AREA_KEY, "one.first_row_id AS one", "other.first_row_id AS other"
    )
    components = connected_components(edges, _AREA_KEY)
    labelled = checkpoint(
        names.join(components, col("first_row_id") == col("node"), "left").select(
            *_AREA_KEY,
            "name",
            "rows",
            coalesce("component", "first_row_id").alias("cluster_id"),
        )
    )
    clusters = with_group_aggregates(
        labelled,
        ["cluster_id"],
        F.sum("rows").alias("cluster_size"),
        expr("min(struct(-rows, name)).name AS canonical_name"),
        min_rows=2,
    ).withColumn("cluster_size", coalesce("cluster_size", "rows"))
    clusters_by_name = clusters.where("cluster_size > 1").withColumnRenamed(
        "rows", GROUP_ROWS
    )
    return (
        GroupSummary(clusters_by_name, [*_AREA_KEY, "name"])
        .onto(rows)
        .selectExpr(
            "row_id",
            "coalesce(cluster_id, row_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(canonical_name, name) AS canonical_name",
        )
    )


def cluster_parish_spellings(spellings: DataFrame) -> DataFrame:
    """Cluster near-identical parish names per subcounty and map them to the most frequent spelling.

    Matching is transitive. ``spellings`` has base place names and their ``records`` counts.
    """
    parishes = checkpoint(
        spellings.groupBy(*_AREA_KEY, "parish").agg(F.sum("records").alias("records"))
    )
    names = parishes.select(*_AREA_KEY, col("parish").alias("name"))
    similar_pairs = edit_distance_join(names, names, _AREA_KEY, max_edits=1).where(
        f"""name < candidate AND (edits = 0
            OR least(length(lower(name)), length(lower(candidate))) >= {MIN_TYPO_LENGTH})"""
    )
    edges = similar_pairs.select(
        *_AREA_KEY,
        array(*_AREA_KEY, "name").alias("one"),
        array(*_AREA_KEY, "candidate").alias("other"),
    )
    node = array(*_AREA_KEY, "parish")
    labelled = checkpoint(
        parishes.join(
            connected_components(edges, _AREA_KEY), node == col("node"), "left"
        ).select(*parishes.columns, coalesce("component", node).alias("group"))
    )
    return with_group_aggregates(
        labelled,
        ["group"],
        expr("min(struct(-records, parish)).parish AS standard_parish"),
        count("*").alias("spellings"),
        min_rows=2,
    ).selectExpr(
        *parishes.columns,
        "coalesce(standard_parish, parish) AS standard_parish",
        "coalesce(spellings, 1) AS spellings",
    )
