"""Assign location codes to rows using the hierarchy or place name abbreviations."""

from __future__ import annotations

import threading
from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from placekit.functions.places import (
    COUNTRY_CODE,
    LEVELS,
    QUALIFIED_LEVELS,
    UNKNOWN_ABBREVIATION,
    UNKNOWN_CODE,
    abbreviation_base,
    base_path,
    level_name,
    place_type,
)
from placekit.functions.text import blank_if_null, trim
from placekit.operators.edit_distance import edit_distance_join
from placekit.operators.frames import (
    aggregate,
    checkpoint,
    compute_once,
    union_all,
    with_text_columns,
)
from placekit.operators.hierarchy import DEPTH, above, own
from placekit.operators.lookup import Lookup, path_sections, bloom_prefilter
from placekit.operators.ordering import with_window_measures, rows_before
from placekit.operators.places import get_place_levels, level_structs


def _with_paths(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a ``path`` of base names, dropping nodes with a null or empty name in their path."""
    names = {level: get("names", i) for i, level in enumerate(LEVELS)}
    trimmed = {level: trim(names[level]) for level in QUALIFIED_LEVELS}
    named = nodes.select("position", "code", "names", *extra_cols).withColumns(
        names | trimmed
    )
    paths = compute_once(
        named, {"path": F.slice(base_path(LEVELS), 1, size("position"))}
    )
    # A null name makes array_contains return null, which also drops the row.
    return paths.where("NOT array_contains(path, '')")


def _prefilter_paths(paths: DataFrame, rows: DataFrame) -> DataFrame:
    """Bloom-filter nodes to the path prefixes in ``rows``; some false positives may remain."""
    keyed = compute_once(rows, {"_path": base_path(_path_levels(rows))})
    prefixes = "transform(_path, (name, at) -> slice(_path, 1, at + 1))"
    return bloom_prefilter(
        paths, "path", keyed.selectExpr(f"explode({prefixes}) AS key")
    )


def known_places(nodes: DataFrame, probe_rows: DataFrame | None = None) -> DataFrame:
    """Return each matchable ``path`` of base names with the ``code`` of its last node by position.

    If ``probe_rows`` is given, most paths it does not reference are filtered out.
    """
    paths = (
        _with_paths(nodes)
        if probe_rows is None
        else _prefilter_paths(_with_paths(nodes), probe_rows)
    )
    return aggregate(paths, ["path"], max_by("code", "position").alias("code"))


def _path_levels(rows: DataFrame) -> list[str]:
    """Return the levels from district down, stopping before the first missing column."""
    return list(takewhile(lambda level: level in rows.columns, LEVELS))


class LocationCoder:
    """Assigns location codes to rows using an optional hierarchy.

    The lookup table is built lazily and reused by all steps that share the coder.
    Pass ``abbreviate`` to override :func:`abbreviations`, e.g. to extend stored abbreviations.
    """

    def __init__(
        self,
        nodes: DataFrame | None,
        abbreviate: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._nodes = nodes
        self._abbreviate = abbreviate or abbreviations
        self._only_for: DataFrame | None = None
        self._table: Lookup | None = None
        self._preparing = threading.Lock()

    def only_for(self, rows: DataFrame) -> LocationCoder:
        """Return a coder for these rows only, with its lookup table prefiltered to their paths."""
        coder = LocationCoder(self._nodes, self._abbreviate)
        coder._only_for = rows
        return coder

    def _codes(self) -> Lookup:
        with self._preparing:
            if self._table is None:
                place_codes = known_places(self._nodes, self._only_for).where(
                    "code != ''"
                )
                self._table = Lookup(
                    place_codes.toDF("key", "value"), path_sections(DEPTH)
                )
            return self._table

    def assign(
        self,
        rows: DataFrame,
        level_column: str | None = None,
        are_base_names: bool = False,
        are_distinct: bool = False,
    ) -> DataFrame:
        """Add the ``location_code`` of the most specific matching place in the hierarchy.

        Expects cleaned place columns. Unmatched rows get 'UG.UNK.UNK'.
        ``level_column`` receives the matched level, or 'none'. Set ``are_distinct`` when there
        are only a few rows per place, to skip grouping by place again.
        """
        levels = _path_levels(rows)
        codes = {}
        if self._nodes is not None and levels:
            path = array(*levels) if are_base_names else base_path(levels)
            rows = compute_once(rows, {"_path": path})
            rows = self._codes().along_path(
                rows, "_path", len(levels), "_codes", are_distinct=are_distinct
            )
            codes = {
                level: get("_codes", LEVELS.index(level)) for level in reversed(levels)
            }
        new_cols = {"location_code": coalesce(*codes.values(), lit(UNKNOWN_CODE))}
        if level_column:
            matched_levels = (
                when(isnotnull(code), level) for level, code in codes.items()
            )
            new_cols[level_column] = coalesce(*matched_levels, lit("none"))
        return rows.withColumns(new_cols).drop("_path", "_codes")

    def assign_or_abbreviate(
        self, rows: DataFrame, all_rows: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`assign`, but fall back to abbreviated place names if there is no hierarchy.

        If ``rows`` is a subset, pass ``all_rows`` to build abbreviations from the full dataset.
        """
        if self._nodes is None:
            return _with_abbreviated_codes(
                rows, self._abbreviate(rows if all_rows is None else all_rows)
            )
        return self.assign(rows)


def assign_codes_by_batch(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Like :meth:`LocationCoder.assign`, but with a point-in-time lookup for each ``_batch``.

    A row only matches nodes whose ``_batch`` is null or lower than its own.
    """
    last_node = F.max(struct("position", "code", "_batch")).alias("node")
    paths = _prefilter_paths(_with_paths(nodes, "_batch"), rows)
    versions = aggregate(paths, ["path", "_batch"], last_node)
    history = aggregate(versions, ["path"], sort_array(collect_list("node")))
    keyed = compute_once(rows, {"_path": base_path(LEVELS)})
    history_lookup = Lookup(history.toDF("key", "value"), path_sections(DEPTH))
    joined = history_lookup.along_path(keyed, "_path", DEPTH, "_found")
    codes = """array_compact(transform(_found, nodes -> nullif(try_element_at(
        filter(nodes, node -> node._batch IS NULL OR node._batch < _batch), -1).code, '')))"""
    code = coalesce(own(expr(codes)), lit(UNKNOWN_CODE))
    return joined.withColumn("location_code", code).drop("_path", "_found")


def abbreviations(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return a ``place_type`` and an ``abbreviation`` for each distinct level and cleaned name.

    Names that share a ``base`` are numbered in order of first occurrence: AB, AB1, AB2.
    Earlier results passed as ``stored`` are preserved, and numbering continues from them.
    """
    occurrences = rows.select(
        "row_id", inline(level_structs(get_place_levels(rows)))
    ).where("name != ''")
    names = occurrences.groupBy("depth", "level", "name").agg(
        F.min("row_id").alias("first_row")
    )
    names = names.withColumn("place_type", place_type("name"))
    names = names.withColumn("base", abbreviation_base("name", "place_type"))
    if stored is not None:
        names = union_all([stored, names.join(stored, ["level", "name"], "left_anti")])
    order_cols = ["first_row", "depth", "abbreviation"]
    ranked = with_window_measures(
        with_text_columns(names, order_cols),
        ["base"],
        order_cols,
        earlier=rows_before(),
    )
    abbreviation = expr(
        "nvl(abbreviation, concat_ws('', base, string(nullif(earlier, 0))))"
    )
    return ranked.select(
        "level", "name", "place_type", "base", abbreviation.alias("abbreviation")
    )


def _with_abbreviated_codes(
    rows: DataFrame, abbreviation_table: DataFrame
) -> DataFrame:
    """Add a ``location_code`` such as 'UG.ZE.ABT.AB.UNK' without using a hierarchy."""
    lookup = Lookup(
        abbreviation_table.selectExpr("array(level, name) key", "abbreviation value")
    )
    keys = [f"array('{level}', {level})" for level in LEVELS]
    segments = (
        coalesce(get("_short", i), lit(UNKNOWN_ABBREVIATION)) for i in range(DEPTH)
    )
    coded = lookup.probe(with_text_columns(rows, LEVELS), keys, "_short").withColumn(
        "location_code", concat_ws(".", lit(COUNTRY_CODE), *segments)
    )
    return coded.drop(
        "_short", *(level for level in LEVELS if level not in rows.columns)
    )


def match_rates(coded_usage: DataFrame) -> DataFrame:
    """Summarise records, distinct codes and dataset share per ``dataset`` and ``matched_level``."""
    per_level = coded_usage.groupBy("dataset", "matched_level").agg(
        F.sum("records").alias("records"),
        count_distinct("location_code").alias("codes"),
    )
    return per_level.selectExpr(
        "*", "records / sum(records) OVER (PARTITION BY dataset) AS share"
    )


def unmatched_places(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the first unmatched name in each path, with the closest known sibling, if any.

    A sibling is suggested if its case-insensitive edit distance is at most two.
    """
    known = checkpoint(known_places(nodes).select("path"))
    levels = _path_levels(rows)
    paths = compute_once(rows.groupBy(*levels).count(), {"path": base_path(levels)})
    joined = Lookup(known.selectExpr("path AS key", "true AS value")).along_path(
        paths, "path", len(levels), "found"
    )
    matched_depth = size(array_compact("found"))
    unmatched = checkpoint(
        joined.where(isnotnull(get("path", matched_depth)))
        .groupBy(F.slice("path", 1, matched_depth + 1).alias("path"))
        .agg(F.sum("count").alias("records"))
    )

    def split_path(places: DataFrame) -> DataFrame:
        return places.select(above("path").alias("parent"), own("path").alias("name"))

    candidates = edit_distance_join(
        split_path(unmatched), split_path(known), ["parent"], max_edits=2
    )
    best_matches = candidates.groupBy(
        array_append("parent", col("name")).alias("path")
    ).agg(F.min(struct("edits", "candidate")).alias("best"))
    return unmatched.join(best_matches, "path", "left").select(
        level_name(size("path")).alias("level"),
        *(blank_if_null(get("path", i)).alias(level) for i, level in enumerate(LEVELS)),
        "records",
        col("best.candidate").alias("suggestion"),
        col("best.edits").alias("edit_distance"),
    )
