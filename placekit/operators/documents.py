"""Serialize and parse the hierarchy and master JSON documents without loading them into one task.

A document is a sorted DataFrame of lines in the ``value`` column, one node or entry per line.
When it is written as text, concatenating the part files in name order yields the full document.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    when,
)

from placekit.functions.places import LEVELS
from placekit.functions.text import blank_if_null, text_array
from placekit.operators.frames import union_all
from placekit.operators.hierarchy import CHILD_LISTS, DEPTH, own
from placekit.operators.location_master import accepted_names
from placekit.operators.ordering import (
    WindowMeasure,
    with_row_number,
    with_window_measures,
    previous_value,
    sum_before,
)

# JSON keys of the master's name lists, in level order.
NAME_LISTS = ("districts", *CHILD_LISTS)

_RECORDS, _CODES = "hierarchy", "location_codes"
_MAX_SORT_KEY = 2**63 - 1

_OPENING = f'{{"{NAME_LISTS[0]}":['
_CLOSING = "]}"
_NODE_ENDS = (*(f',"{name}":[' for name in CHILD_LISTS), "}")
_SECTION_HEADERS = (
    _OPENING,
    *(f'],"{name}":[' for name in (*CHILD_LISTS, _RECORDS)),
    f'],"{_CODES}":{{',
)

# Regular expressions for validating and parsing document lines.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALUE_PATTERN = f"(?:{_STRING_PATTERN}|null)"
_NODE_PATTERN = rf'\A[ ,](\{{"id":{_VALUE_PATTERN},"name":{_VALUE_PATTERN},"code":{_VALUE_PATTERN})(.*)\z'
_RECORD_PATTERN = rf"\{{(?:{_STRING_PATTERN}:{_VALUE_PATTERN}(?:,{_STRING_PATTERN}:{_VALUE_PATTERN})*+)?\}}"
_LAST_LINE_PATTERN = rf'\}},"last_updated":{_STRING_PATTERN}\}}'


def serialize_hierarchy(nodes: DataFrame) -> DataFrame:
    """Serialize nodes as ``{"districts": [...]}``, nesting children under their parent."""
    depth = size("position")
    fields = struct(own("ids").alias("id"), own("names").alias("name"), "code")
    first_district = nodes.select(F.min(col("position")[0])).scalar()
    opening = concat(
        _separator(own("position") == when(depth == 1, first_district).otherwise(1)),
        lit("{"),
        _strip_brackets(to_json(fields, {"ignoreNullFields": "false"})),
        element_at(text_array(_NODE_ENDS), depth),
    )
    lines = nodes.select("position", opening.alias("opening")).selectExpr(
        f"""stack(2, position, opening, array_append(position, {_MAX_SORT_KEY}L), ']}}')
            AS (place, value)"""
    )
    envelope = nodes.sparkSession.range(1).selectExpr(
        f"""stack(2, array_repeat(0L, 0), '{{"districts":[',
            array_repeat({_MAX_SORT_KEY}L, {DEPTH}), ']}}') AS (place, value)"""
    )
    lines = lines.where(size("place") <= DEPTH).union(envelope)
    return lines.orderBy(*(get("place", i) for i in range(DEPTH))).select("value")


def parse_hierarchy(lines: DataFrame) -> DataFrame | None:
    """Parse hierarchy nodes from a text scan.

    Return None unless the scan is exactly one complete :func:`serialize_hierarchy` document.
    """
    line = col("value")
    depth = col("depth")
    prev_line = col("before")
    lines = _with_line_position(lines).withColumn(
        "depth",
        array_position(text_array(_NODE_ENDS), regexp_extract(line, _NODE_PATTERN, 2)),
    )
    if not _all(lines, (depth > 0) | line.isin(_OPENING, _CLOSING)):
        return None

    node_json = concat(regexp_extract(line, _NODE_PATTERN, 1), lit("}"))
    node = when(depth > 0, from_json(node_json, "id string, name string, code string"))
    nesting_delta = line.endswith("[").cast("int") - (line == _CLOSING).cast("int")
    levels = range(1, DEPTH + 1)
    counts = {
        f"count{level}": sum_before((depth == level).cast("int")) for level in levels
    }
    measures = {
        "before": previous_value(line),
        "open": sum_before(nesting_delta),
        **counts,
    }
    lines = with_window_measures(lines, [], ["place"], **measures)
    is_valid = (
        when(depth > 0, (col("open") == depth) & _has_valid_separator(line, prev_line))
        .when(line == _OPENING, prev_line.isNull())
        .otherwise(col("open") > 0)
    )
    if not _all(lines, is_valid) or lines.agg(F.sum(nesting_delta)).first()[0] != 0:
        return None

    lines = lines.select(
        "place", "depth", struct(node.alias("node"), *counts).alias("own")
    )
    ancestors = {
        f"at{level}": previous_value(when(depth == level, col("own")))
        for level in levels
    }
    nodes = with_window_measures(lines.where(depth > 0), [], ["place"], **ancestors)
    path = [
        when(depth == level, col("own")).otherwise(col(f"at{level}"))
        for level in levels
    ]
    # Sibling positions are relative to the number of same-level nodes that precede the parent.
    offsets = [0, *(parent[f"count{level}"] for level, parent in zip(levels[1:], path))]
    paths = {
        "position": [
            step[count] - offset + 1
            for count, step, offset in zip(counts, path, offsets)
        ],
        "ids": [step["node"]["id"] for step in path],
        "names": [step["node"]["name"] for step in path],
    }
    path_length = depth.cast("int")
    arrays = (
        F.slice(array(*steps), 1, path_length).alias(name)
        for name, steps in paths.items()
    )
    return nodes.select(*arrays, "own.node.code")


def serialize_master(records: DataFrame, updated_at: datetime) -> DataFrame:
    """Serialize a merged master as sorted name lists, records and a code-to-record map."""
    record = struct(*LEVELS)
    sections = [
        accepted_names(records).select(
            array_position(text_array(LEVELS), col("level")) - 1,
            "name",
            _strip_brackets(to_json(array("name"))),
        ),
        records.select(lit(DEPTH), _to_json(record), _to_json(record)),
        records.where("owns_code").select(
            lit(DEPTH + 1),
            "location_code",
            _strip_brackets(_to_json(create_map("location_code", record))),
        ),
    ]
    entries = union_all(
        [section.toDF("section", "key", "json") for section in sections]
    )
    entries = with_row_number(entries, ["section"], ["key"], "number").select(
        "section",
        "number",
        concat(_separator(col("number") == 1), "json").alias("value"),
    )
    envelope_lines = [
        *_SECTION_HEADERS,
        f'}},"last_updated":"{updated_at.isoformat()}"}}',
    ]
    envelope = records.sparkSession.range(1).select(
        posexplode(text_array(envelope_lines)).alias("section", "value")
    )
    return union_all([entries, envelope]).orderBy("section", "number").select("value")


def parse_master_entries(lines: DataFrame) -> DataFrame:
    """Parse a text scan of :func:`serialize_master` output into one row per name, record and code.

    The columns are ``section``, a name's ``position`` in its list, ``location_code`` and the
    four levels. Missing codes and levels are ''.
    """
    section = col("section")
    entries = _with_section(_with_line_position(lines)).where(_is_entry())
    entries = _parse_entries(
        with_row_number(entries, ["section"], ["place"], "position")
    )
    names = (
        when(section == list_name, col("name")).otherwise(
            coalesce(f"record.{level}", f"coded.value.{level}")
        )
        for level, list_name in zip(LEVELS, NAME_LISTS)
    )
    return entries.select(
        "section",
        when(isnotnull("name"), col("position")).alias("position"),
        blank_if_null("coded.key").alias("location_code"),
        *(blank_if_null(name).alias(level) for level, name in zip(LEVELS, names)),
    )


def parse_master(lines: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Parse a text scan into the master's records and its listed (``level``, ``name``) pairs.

    Return None unless the scan is exactly one complete :func:`serialize_master` document.
    """
    line = col("value")
    section = col("section")
    lines = _with_line_position(lines)
    # Collecting one more non-entry line than a valid master has is enough to reject the input.
    envelope_lines = (
        lines.where(~_is_entry())
        .select("place", "value")
        .take(len(_SECTION_HEADERS) + 2)
    )
    envelope_lines = tuple(row.value for row in sorted(envelope_lines))
    if envelope_lines[:-1] != _SECTION_HEADERS or not re.fullmatch(
        _LAST_LINE_PATTERN, envelope_lines[-1]
    ):
        return None

    entries = _with_section(lines, before=previous_value(line)).where(_is_entry())
    is_valid = (
        when(section.isin(*NAME_LISTS), line.rlike(rf"\A.{_VALUE_PATTERN}\z"))
        .when(section == _RECORDS, line.rlike(rf"\A.{_RECORD_PATTERN}\z"))
        .when(
            section == _CODES, line.rlike(rf"\A.{_STRING_PATTERN}:{_RECORD_PATTERN}\z")
        )
    )
    if not _all(entries, is_valid & _has_valid_separator(line, col("before"))):
        return None
    entries = _parse_entries(entries)
    level = get(text_array(LEVELS), array_position(text_array(NAME_LISTS), section) - 1)
    listed_names = entries.where(section.isin(*NAME_LISTS)).select(
        level.alias("level"), "name"
    )
    return entries.where(section == _RECORDS).select("record.*"), listed_names


def _with_line_position(lines: DataFrame) -> DataFrame:
    sort_keys = [
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    ]
    return lines.selectExpr("value", f"struct({', '.join(sort_keys)}) AS place")


def _is_entry() -> Column:
    return left("value", lit(1)).isin(" ", ",")


def _with_section(lines: DataFrame, **measures: WindowMeasure) -> DataFrame:
    section_name = when(~_is_entry(), regexp_extract("value", r'"(\w+)"', 1))
    return with_window_measures(
        lines, [], ["place"], section=previous_value(section_name), **measures
    )


def _parse_entries(entries: DataFrame) -> DataFrame:
    def parse_json(prefix: str, schema: str, suffix: str) -> Column:
        text = concat(lit(prefix), substr("value", lit(2)), lit(suffix))
        return from_json(text, schema)

    section = col("section")
    record_schema = f"struct<{', '.join(f'{n}: string' for n in LEVELS)}>"
    return entries.withColumns(
        {
            "name": when(
                section.isin(*NAME_LISTS), parse_json("[", "array<string>", "]")[0]
            ),
            "record": when(section == _RECORDS, parse_json("", record_schema, "")),
            "coded": when(
                section == _CODES,
                map_entries(parse_json("{", f"map<string, {record_schema}>", "}"))[0],
            ),
        }
    )


def _all(rows: DataFrame, condition: Column) -> bool:
    return rows.where(~coalesce(condition, lit(False))).isEmpty()


def _has_valid_separator(line: Column, prev_line: Column) -> Column:
    return line.startswith(
        _separator(prev_line.endswith("[") | prev_line.endswith("{"))
    )


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "true"})


def _separator(is_first: Column) -> Column:
    return when(is_first, " ").otherwise(",")


def _strip_brackets(text: Column) -> Column:
    return regexp_replace(text, r"\A.|.\z", "")
