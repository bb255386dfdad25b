"""Tests for importing the documents that the library exports. All places are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from placekit.operators import documents
from placekit.operators.frames import checkpoint
from placekit.operators.hierarchy import CHILD_LISTS, NODE_COLUMNS, flatten
from placekit.plans import exchange
from placekit.plans.workspace import Workspace
from placekit.sources.schemas import DISTRICT_SCHEMA

NAMES = ['Mír "old"', "", None, 'a\\\n,"villages":[']


def places(depth=0, count=4):
    nodes = [
        {"id": f"{depth}-{n}", "name": NAMES[n], "code": NAMES[-n]}
        for n in range(count)
    ]
    for children_key in CHILD_LISTS[depth : depth + 1]:
        for i, node in enumerate(nodes):
            node[children_key] = places(depth + 1, (i + 3) % 4)
    return nodes


def write_part_files(folder, lines):
    folder.mkdir()
    for start in range(0, len(lines), 7):
        (folder / f"part-{start:05}.txt").write_text(
            "\n".join(lines[start : start + 7]) + "\n"
        )
    return str(folder)


@pytest.fixture(scope="module")
def hierarchy(spark):
    districts = [{"district_no": i, **node} for i, node in enumerate(places(), 1)]
    nodes = flatten(
        spark.createDataFrame(districts, f"district_no bigint, {DISTRICT_SCHEMA}")
    )
    nodes = checkpoint(nodes.select(*NODE_COLUMNS))
    lines = [row.value for row in documents.serialize_hierarchy(nodes).collect()]
    return sorted(nodes.collect()), lines


@pytest.fixture(scope="module")
def master(spark):
    records = spark.sql(
        """SELECT * FROM VALUES ('Abo', 'Lek', 'Mír "old"', 'Tuk [', 'D01', true),
            ('Kel', NULL, '', NULL, 'D02', false)
            AS t(district, subcounty, parish, village, location_code, owns_code)"""
    )
    lines = [
        row.value
        for row in documents.serialize_master(records, datetime.now(UTC)).collect()
    ]
    return [*lines[:2], ',"Only listed"', *lines[2:]]


def test_imports_hierarchy_from_multiple_part_files(large_spark, hierarchy, tmp_path):
    (nodes, lines), workspace = hierarchy, Workspace(
        large_spark, str(tmp_path / "workspace")
    )
    exchange.import_hierarchy(workspace, write_part_files(tmp_path / "parts", lines))
    assert sorted(workspace.nodes().select(*NODE_COLUMNS).collect()) == nodes


def test_parses_single_hierarchy_file_across_input_splits(spark, hierarchy, tmp_path):
    (nodes, lines), session = hierarchy, spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "joined.json").write_text("\n".join(lines))
    lines_df = session.read.text(str(tmp_path / "joined.json"))
    assert lines_df.rdd.getNumPartitions() > 3
    assert sorted(documents.parse_hierarchy(lines_df).collect()) == nodes


def test_master_from_part_files_matches_indented_json(spark, master, tmp_path):
    (tmp_path / "indented.json").write_text(
        json.dumps(json.loads("".join(master)), indent=2)
    )
    parts_workspace, indented_workspace = (
        Workspace(spark, str(tmp_path / name)) for name in ("own", "foreign")
    )
    exchange.import_master(
        parts_workspace, write_part_files(tmp_path / "parts", master)
    )
    exchange.import_master(indented_workspace, tmp_path / "indented.json")
    records = sorted(parts_workspace.master().collect())
    assert len(records) == 3 and records == sorted(
        indented_workspace.master().collect()
    )


def test_parsers_return_none_for_corrupt_documents(spark, hierarchy, master, tmp_path):
    # Simulate two kinds of corruption: a missing last line and a truncated line.
    for parse, lines in (documents.parse_hierarchy, hierarchy[1]), (
        documents.parse_master,
        master,
    ):
        for i, corrupt_lines in enumerate(
            [lines[:-1], [lines[0], lines[1][:-2], *lines[2:]]]
        ):
            folder = write_part_files(tmp_path / f"{parse.__name__}{i}", corrupt_lines)
            assert parse(spark.read.text(folder)) is None


def test_json_lines_import_preserves_order_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "tree.jsonl").write_text("\n".join(map(json.dumps, places())))
    (tmp_path / "tree.json").write_text(json.dumps({"districts": places()}, indent=2))
    workspace = Workspace(session, tmp_path / "work")
    imported = []
    for name in ("tree.jsonl", "tree.json"):
        exchange.import_hierarchy(workspace, tmp_path / name)
        imported.append(sorted(map(str, workspace.nodes().collect())))
    assert imported[0] == imported[1]

    (tmp_path / "master.jsonl").write_text('{"district": "Kel"}\n{"district": "Abo"}\n')
    exchange.import_master(workspace, tmp_path / "master.jsonl")
    assert sorted(row[:2] for row in workspace.master().collect()) == [
        (1, "Abo"),
        (2, "Kel"),
    ]
