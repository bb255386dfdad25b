"""Tests that jobs on large tables compress their text output."""

import csv
import gzip
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from placekit.operators.frames import stage
from placekit.operators.schools import PRIMARY_ENROLMENT
from placekit.plans import yearly
from placekit.plans.workspace import SCHOOL_REGISTER, Workspace
from placekit.session import COMPRESSION_THRESHOLD_KEY
from placekit.sources.tables import Tables
from tests.support import collect_sorted_rows


def test_large_seed_data_produces_equivalent_gzipped_csv(spark, small, tmp_path):
    def run_job(threshold):
        session = spark.newSession()
        session.conf.set(COMPRESSION_THRESHOLD_KEY, str(threshold))
        tables = Tables(session, small.folder)
        workspace = Workspace(session, tmp_path / str(threshold), tables)
        yearly.process_school_rows(
            PRIMARY_ENROLMENT, tables.read("enrolment"), workspace
        )
        return workspace

    def read_records(workspace, name, pattern, opener):
        records = []
        for part_file in Path(workspace.folders(name)[0]).glob(pattern):
            with opener(part_file, "rt", newline="", encoding="utf-8") as file:
                records += list(csv.reader(file))[1:]
        return sorted(records)

    uncompressed = run_job(1 << 30)
    compressed = run_job(1000)
    for name in ("cleaned/primary_enrolment", SCHOOL_REGISTER):
        gzip_records = read_records(compressed, name, "*.csv.gz", gzip.open)
        assert gzip_records and gzip_records == read_records(
            uncompressed, name, "*.csv", open
        )
        assert collect_sorted_rows(compressed.read(name)) == collect_sorted_rows(
            uncompressed.read(name)
        )
    assert (
        compressed.read("reports/processing").count()
        == uncompressed.read("reports/processing").count()
        > 0
    )


def test_staged_rows_are_compressed_with_zstd(spark):
    (part_file,) = stage(spark.range(100, numPartitions=1)).inputFiles()
    assert (
        pq.read_metadata(urlparse(part_file).path).row_group(0).column(0).compression
        == "ZSTD"
    )
