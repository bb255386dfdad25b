"""Jobs that import existing files into a workspace and export results for tools outside Spark."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from placekit.functions.places import LEVELS
from placekit.functions.text import quoted, trim
from placekit.operators import documents
from placekit.operators.catalogue import infer_column_types
from placekit.operators.frames import (
    checkpoint,
    empty_frame,
    stage,
    union_all,
    with_text_columns,
)
from placekit.operators.hierarchy import flatten
from placekit.operators.location_master import accepted_names, merge_into_master
from placekit.operators.ordering import with_row_number
from placekit.operators.tabulate import Tabulation
from placekit.plans.facilities import bucketed_name, build_register_output
from placekit.plans.workspace import MASTER_RECORDS, SCHOOL_REGISTER, Workspace
from placekit.sources.folder import read_csv_folder
from placekit.sources.formats import write_files
from placekit.sources.raw_csv import get_file_metadata
from placekit.sources.schemas import DISTRICT_SCHEMA, REGISTER_COLUMNS
from placekit.sources.store import Output

MASTER_DOCUMENT = "exports/location_master"

_JSONL_SUFFIX = ".jsonl"
_NAME_LISTS = dict(zip(LEVELS, documents.NAME_LISTS))


def read_csv_table(
    spark: SparkSession, location: str, infer_types: bool = True
) -> DataFrame:
    """Read the CSV files at a location into one DataFrame, unioned by column name.

    Adds a ``row_id`` in read order and the ``source_file``. A column is inferred as numeric only
    if all its non-empty cells in all files are numeric. Raises ValueError for an unreadable file.
    """
    chunks = stage(read_csv_folder(spark, location).withColumn("names", col("header")))
    unreadable = get_file_metadata(chunks).where("error IS NOT NULL").first()
    if unreadable:
        raise ValueError(f"cannot read {unreadable.path}: {unreadable.error}")
    tabulation = Tabulation(chunks)
    table = tabulation.widen(tabulation.records())
    if not infer_types:
        return table
    # The type names happen to sort from narrowest to widest, so max picks the widest type.
    numeric_types = (
        infer_column_types(chunks)
        .where(col("header").isin(table.columns[2:]) & (col("filled_cells") > 0))
        .groupBy("header")
        .agg(F.max("column_type").alias("column_type"))
        .where("column_type != 'string'")
    )
    return table.withColumns(
        {
            name: trim(quoted(name)).cast(dtype)
            for name, dtype in numeric_types.collect()
        }
    )


def import_hierarchy(workspace: Workspace, path: str) -> None:
    """Import a JSON document ``{"districts": [...]}`` as the workspace's hierarchy.

    This library's exports (part files or concatenated) and '.jsonl' paths with one district per
    line are read in parallel. Any other layout is parsed as a single row.
    """
    nodes = documents.parse_hierarchy(workspace.spark.read.text(str(path)))
    if nodes is None:
        nodes = _read_foreign_hierarchy(workspace.spark, path)
    workspace.publish(*workspace.write_hierarchy(nodes))


def import_master(workspace: Workspace, path: str) -> None:
    """Import a JSON document with four name lists and ``hierarchy`` records as the location master.

    Listed names that appear in no record are added as standalone records. This library's exports
    (part files or concatenated) and '.jsonl' paths with one record per line are read in parallel.
    Any other layout is parsed as a single row.
    """
    native_export = documents.parse_master(workspace.spark.read.text(str(path)))
    records, listed_names = native_export or _read_external_master(
        workspace.spark, path
    )
    unmatched = listed_names.subtract(accepted_names(records)).selectExpr(
        *(f"if(level = '{level}', name, NULL) AS {level}" for level in LEVELS)
    )
    master = with_row_number(
        records.unionByName(unmatched).distinct(), [], LEVELS, "record_id"
    )
    workspace.publish(
        Output(MASTER_RECORDS, master.select("record_id", *LEVELS), "json")
    )


def import_register(
    workspace: Workspace, location: str, theme: str | None = None
) -> None:
    """Import CSV files as the facility register for ``theme``, or the school register if None."""
    rows = read_csv_table(workspace.spark, location, infer_types=False)
    if theme is None:
        output = Output(
            SCHOOL_REGISTER,
            with_text_columns(rows.drop("source_file"), REGISTER_COLUMNS),
        )
    else:
        rows = with_text_columns(rows, ["facility_id"]).withColumn(
            "thematic_area", lit(theme)
        )
        output = build_register_output(rows, theme)
    workspace.publish(output, withdraw=[bucketed_name(theme)] if theme else [])


def export_hierarchy(nodes: DataFrame, folder: str) -> None:
    """Write text part files that form ``{"districts": [...]}`` when concatenated in name order."""
    write_files(documents.serialize_hierarchy(nodes), str(folder), "text")


def export_master(workspace: Workspace) -> DataFrame:
    """Publish the master as one JSON document, overwriting the previous export.

    Returns the entries as read back. See :mod:`placekit.operators.documents` for both layouts.
    """
    empty_df = empty_frame(workspace.spark, "row_id bigint")
    records = checkpoint(merge_into_master(workspace.master(), empty_df))
    lines = documents.serialize_master(records, datetime.now(UTC))
    workspace.publish(Output(MASTER_DOCUMENT, lines, "text"))
    return documents.parse_master_entries(workspace.read(MASTER_DOCUMENT))


def _read_foreign_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    if str(path).endswith(_JSONL_SUFFIX):
        split_columns = "_metadata.file_path", "_metadata.file_block_start"
        lines = spark.read.schema(DISTRICT_SCHEMA).json(str(path), mode="FAILFAST")
        lines = lines.withColumn(
            "place", struct(*split_columns, monotonically_increasing_id())
        )
        return flatten(with_row_number(lines, [], ["place"], "district_no"))
    document = _read_document(
        spark, path, f"districts array<struct<{DISTRICT_SCHEMA}>>"
    )
    districts = document.select(posexplode("districts").alias("at", "district"))
    return flatten(districts.selectExpr("at + 1L district_no", "district.*"))


def _read_external_master(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    lists_schema = ", ".join(f"{name} array<string>" for name in _NAME_LISTS.values())
    record_schema = ", ".join(f"{level} string" for level in LEVELS)
    if str(path).endswith(_JSONL_SUFFIX):
        records = spark.read.schema(record_schema).json(str(path), mode="FAILFAST")
        return records, empty_frame(spark, "level string, name string")
    document = _read_document(
        spark, path, f"{lists_schema}, hierarchy array<struct<{record_schema}>>"
    )
    records = document.select(inline("hierarchy"))
    listed_names = union_all(
        [
            document.select(
                lit(level).alias("level"), explode(list_column).alias("name")
            )
            for level, list_column in _NAME_LISTS.items()
        ]
    )
    return records, listed_names


def _read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(str(path), multiLine=True, mode="FAILFAST")
