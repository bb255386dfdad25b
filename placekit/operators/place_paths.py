"""Validate each row's place hierarchy and fill in missing levels implied by lower levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, size, struct

from placekit.functions.places import LEVELS, base_path
from placekit.operators.frames import aggregate, compute_once, with_text_columns
from placekit.operators.hierarchy import DEPTH, above, own
from placekit.operators.lookup import Lookup, salted_join

_NAMES = f"array({', '.join(LEVELS)})"
_DEEPEST_LEVEL = f"greatest({', '.join(f'nvl2({level}, {depth}, 0)' for depth, level in enumerate(LEVELS, 1))})"
_HAS_SINGLE_NAME = "size(array_compact(key)) = 1"


def reconcile(rows: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Reduce cleaned places to base names and add ``status`` and ``candidates`` columns.

    A candidate is a known path that ends at the row's deepest name and matches its other non-null
    names. With one candidate, the row is 'consistent' or is 'completed' from that path. With
    several, it is 'ambiguous'. With none, it is a 'conflict' if the deepest name exists under
    other parents, 'empty' if the row has no names, and 'unknown' otherwise.

    Each path is indexed by every combination of missing ancestors (at most eight), so a row
    needs only two lookups regardless of how many places share its names.
    """
    masked_paths_sql = """transform(sequence(0, shiftleft(1, size(path) - 1) - 1), gaps ->
        transform(path, (name, at) -> if(getbit(gaps, at) = 1, NULL, name)))"""
    patterns = known_paths.selectExpr("path", f"explode({masked_paths_sql}) AS key")
    candidate_summary = struct(
        count("*").alias("paths"), F.min("path").alias("path")
    ).alias("value")
    path_lookup = Lookup(
        aggregate(patterns, ["key"], candidate_summary), [_HAS_SINGLE_NAME]
    )

    rows = with_text_columns(rows, LEVELS)
    with_names = compute_once(
        rows, {"_names": F.slice(base_path(LEVELS), 1, expr(_DEEPEST_LEVEL))}
    )
    leaf_key_sql = (
        "transform(_names, (name, at) -> if(at = size(_names) - 1, name, NULL))"
    )
    probed = path_lookup.probe(
        with_names,
        [leaf_key_sql, "_names"],
        "_found",
        [_HAS_SINGLE_NAME],
        made_from="_names",
    )
    status_sql = """CASE
        WHEN size(_names) = 0 THEN 'empty'
        WHEN _found[1].paths > 1 THEN 'ambiguous'
        WHEN _found[1].path = _names THEN 'consistent'
        WHEN _found[1].paths = 1 THEN 'completed'
        WHEN _found[0].paths > 0 THEN 'conflict'
        ELSE 'unknown' END"""
    resolved_path = expr("if(_found[1].paths = 1, _found[1].path, _names)")
    output_columns = {
        "status": expr(status_sql),
        "candidates": expr("coalesce(_found[1].paths, 0)"),
        **{LEVELS[i]: get(resolved_path, i) for i in range(DEPTH)},
    }
    return probed.withColumns(output_columns).drop("_names", "_found")


def find_path_conflicts(reconciled: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Count ``records`` per conflicting path, with one row per ``known_parents`` of its leaf."""
    conflicts = (
        reconciled.where("status = 'conflict'")
        .groupBy(*LEVELS)
        .agg(count("*").alias("records"))
        .selectExpr(
            "*",
            f"{_DEEPEST_LEVEL} AS depth",
            f"element_at({_NAMES}, {_DEEPEST_LEVEL}) AS name",
        )
    )
    known_parents = known_paths.select(size("path"), own("path"), above("path"))
    known_parents = known_parents.toDF("depth", "name", "known_parents")
    return salted_join(conflicts, known_parents, ["depth", "name"]).drop(
        "depth", "name"
    )
