"""Incrementally add places to a hierarchy without changing existing codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, lit, regexp_substr

from placekit.functions.places import LEVELS
from placekit.functions.text import slug
from placekit.operators.frames import aggregate, checkpoint, compute_once, union_all
from placekit.operators.hierarchy import DEPTH, LEVEL_LETTERS, NODE_COLUMNS, above
from placekit.operators.lookup import Lookup, path_sections, bloom_prefilter
from placekit.operators.ordering import with_row_number
from placekit.operators.places import to_base_places

# An anchor is the stored node that a branch of new nodes attaches to. This virtual
# root is the anchor for districts when the hierarchy is empty.
_EMPTY_ROOT = """named_struct(
    'position', CAST(array() AS array<bigint>), 'names', CAST(array() AS array<string>),
    'code', '', 'last_position', 0L, 'last_number', 0L)"""


def extract_places(rows: DataFrame) -> DataFrame:
    """Extract distinct places (``ids``, ``name``, ``first_row``) from cleaned place columns.

    Each row yields places from its district down to its first missing level. Places are
    deduplicated by slug, keeping the first spelling (the last for villages). If the rows have
    a ``_batch`` column, each place takes its batch and name from the earliest batch it appears in.
    """
    batch = (
        "_batch" if "_batch" in rows.columns else lit(0).cast("long").alias("_batch")
    )
    spellings = (
        rows.select(batch, "row_id", *LEVELS)
        .groupBy("_batch", *LEVELS)
        .agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
    )
    slugged = compute_once(
        to_base_places(spellings), {"slugs": array(*map(slug, LEVELS))}
    )
    id_exprs = (
        f"concat_ws('-', '{letter}', slice(slugs, 1, {depth}))"
        for depth, letter in enumerate(LEVEL_LETTERS.lower(), start=1)
    )
    null_checks = ", ".join(f"{level} IS NULL" for level in LEVELS)
    first_null_pos = f"int(array_position(array({null_checks}, true), true))"
    names = f"slice(array({', '.join(LEVELS)}), 1, {first_null_pos} - 1)"
    occurrences = (
        slugged.withColumn("path", array(*map(expr, id_exprs)))
        .selectExpr(
            "path",
            "_batch",
            "first_row",
            "last_row",
            f"posexplode({names}) AS (at, name)",
        )
        .withColumn("ids", expr("slice(path, 1, at + 1)"))
    )
    return aggregate(
        occurrences,
        ["ids"],
        expr(
            f"min_by(name, struct(_batch, if(at = {DEPTH - 1}, ~last_row, first_row))) name"
        ),
        F.min("_batch").alias("_batch"),
        F.min("first_row").alias("first_row"),
    )


def new_nodes(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build nodes for the places in ``rows`` that are not already in ``stored``.

    New siblings follow stored ones in order of first occurrence. Numbering starts above
    both the stored siblings' count and their highest number, so gaps are never reused.
    """
    if stored is None:
        added = extract_places(rows).withColumn("anchor", expr(_EMPTY_ROOT))
    else:
        added = _unmatched_places(rows, stored)
    added = with_row_number(
        added.withColumn("parent", above("ids")), ["parent"], ["first_row"], "rank"
    )
    is_branch_root = "size(parent) = size(anchor.position)"
    segment = f"""struct(
        rank + if({is_branch_root}, anchor.last_position, 0) AS position,
        name,
        format_string('%s%02d', substr('{LEVEL_LETTERS}', size(ids), 1),
            rank + if({is_branch_root}, anchor.last_number, 0)) AS code)"""
    # Villages have no children, so their path segments are left out of the lookup.
    non_villages, villages = (
        added.where(f"size(parent) {op} {DEPTH - 1}") for op in ("<", "=")
    )
    segments = Lookup(
        non_villages.selectExpr("ids AS key", f"{segment} AS value"),
        path_sections(DEPTH - 1),
    )
    cols = "ids", "anchor", "_batch"
    added = union_all(
        [non_villages.select(*cols), villages.selectExpr(*cols, f"{segment} AS own")]
    )
    branches = segments.along_path(
        added, f"slice(ids, 1, {DEPTH - 1})", DEPTH - 1, "steps", are_distinct=True
    )
    full_path = "nvl2(own, array_append(steps, own), steps)"
    relative_path = expr(f"slice({full_path}, size(anchor.position) + 1, {DEPTH})")
    return branches.withColumn("steps", relative_path).selectExpr(
        "concat(anchor.position, steps.position) AS position",
        "ids",
        "concat(anchor.names, steps.name) AS names",
        "concat_ws('', anchor.code, steps.code) AS code",
        "_batch",
    )


def extend(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Return the stored nodes unchanged, plus new nodes flagged with ``is_new``."""
    added = new_nodes(rows, stored).withColumn("is_new", lit(True))
    if stored is None:
        return added
    return union_all([stored.selectExpr(*NODE_COLUMNS, "false AS is_new"), added])


def filter_relevant_nodes(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep all districts and the subtrees of those in ``rows``, as needed by :func:`new_nodes`."""
    ids = concat(lit("d-"), slug("district")).alias("key")
    districts = (
        rows.select("district")
        .dropna()
        .distinct()
        .select(ids, lit(True).alias("value"))
    )
    flagged = Lookup(districts.distinct()).probe(stored, ["ids[0]"], "_is_named")
    return flagged.where("size(position) = 1 OR _is_named[0]").drop("_is_named")


def _build_anchor_lookup(stored: DataFrame, places: DataFrame | None = None) -> Lookup:
    """Map each id path to its last stored node and that node's last child position and number.

    Each node is emitted twice: as itself and as a child of its parent. The empty path
    represents the root, whose children are the districts. Villages make up most nodes and
    have no children, so they store only their position and skip the child aggregation.
    If ``places`` is given, a Bloom filter drops most paths that will not be looked up.
    """
    code_number = regexp_substr("code", lit(r"(?<![0-9])[0-9]++\z")).try_cast("bigint")
    stacked = stored.withColumn("number", code_number).selectExpr("""stack(2,
            position, struct(ids, names, code), NULL, NULL,
            slice(position, 1, size(position) - 1), NULL, element_at(position, -1), number
        ) AS (position, node, child_position, child_number)""")
    parents = aggregate(
        stacked.where(f"size(position) < {DEPTH}"),
        ["position"],
        expr("first(node, true) AS node"),
        expr("coalesce(max(child_position), 0) AS last_position"),
        expr("greatest(count(child_position), max(child_number)) AS last_number"),
    ).selectExpr(
        "coalesce(node.ids, array()) AS key",
        """struct(position, coalesce(node.names, array()) AS names, node.code,
            last_position, last_number) AS value""",
    )
    villages = stored.where(f"size(position) = {DEPTH}").selectExpr(
        "coalesce(ids, array()) AS key", "struct(position) AS value"
    )
    entries = union_all([parents, villages])
    if places is not None:
        probe_keys = places.selectExpr(
            "explode(array(ids, slice(ids, 1, size(ids) - 1))) AS key"
        )
        entries = bloom_prefilter(entries, "key", probe_keys)
    deduplicated = aggregate(entries, ["key"], F.max("value").alias("value"))
    return Lookup(deduplicated, path_sections(DEPTH, shortest=0))


def _unmatched_places(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return places that match no stored node, each anchored to its deepest matched ancestor.

    A place matches the last node with its id path only if that node is a child of
    the matched parent, rather than of an earlier duplicate of the parent.
    """
    places = checkpoint(extract_places(rows))
    anchors = _build_anchor_lookup(stored, places)
    joined = anchors.along_path(
        places, "ids", DEPTH, "found", shortest=0, are_distinct=True
    )
    anchor = expr(
        f"""aggregate(slice(found, 2, {DEPTH}), coalesce(found[0], {_EMPTY_ROOT}), (parent, node) ->
            if(slice(node.position, 1, size(node.position) - 1) = parent.position, node, parent))"""
    )
    anchored = compute_once(joined, {"anchor": anchor})
    return anchored.where("size(anchor.position) < size(ids)").drop("found")
