"""Aggregated data job: clean area statistics, assign location codes, check totals and percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from placekit.functions.places import LEVELS
from placekit.functions.text import blank_if_missing
from placekit.operators import catalogue, percentages, quality, totals
from placekit.operators.frames import checkpoint, run_concurrently, stage
from placekit.operators.location_master import unknown_names
from placekit.operators.places import clean_places, get_place_levels
from placekit.operators.tabulate import Tabulation
from placekit.plans.batch import BatchResult, run_batch
from placekit.plans.workspace import Workspace, filter_by_source_file, report_prefix
from placekit.sources.rules import Rules
from placekit.sources.store import Output

AREA_STATISTICS = "area_statistics"
AGGREGATED_FILES = "aggregated"

_ADDED_COLUMNS = ("location_code", "thematic_area", "totals_ok", "percentages_ok")


def prepare_area_rows(
    rows: DataFrame, rules: Rules, theme: str = "demographics"
) -> DataFrame:
    """Clean place names in typed rows and add the data type, theme and arrays used by the checks."""
    metadata = {"data_type": lit("aggregated"), "thematic_area": lit(theme)}
    rows_with_totals = totals.with_totals(clean_places(rows, rules))
    return percentages.with_measures(rows_with_totals).withColumns(metadata)


def quality_output(reports: DataFrame, workspace: Workspace) -> Output:
    """Build the output for area quality reports, named by first district, theme and timestamp."""
    prefix = report_prefix("first_district", "thematic_area")
    return workspace.report_output("area_quality", reports, prefix)


def clean_area_statistics(
    rows: DataFrame, workspace: Workspace, source_file: str | None = None
) -> DataFrame:
    """Run the job on typed rows from one or all source files and return the stored rows.

    Rows that fail a check are kept and flagged.
    """
    rows = filter_by_source_file(rows, source_file)
    prepared = prepare_area_rows(rows, workspace.rules)
    flagged, _, outputs = _run_quality_checks(prepared, workspace)
    cleaned = flagged.select(*rows.columns, *_ADDED_COLUMNS).withColumns(
        {level: blank_if_missing(level) for level in get_place_levels(rows)}
    )
    workspace.publish(workspace.cleaned_output(AREA_STATISTICS, cleaned), *outputs)
    return workspace.cleaned_rows(AREA_STATISTICS, source_file)


def clean_aggregated_files(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the job on raw files, detecting place and numeric columns; return per-file outcomes."""

    def process_batch(valid_chunks: DataFrame) -> BatchResult:
        table = Tabulation(catalogue.with_numeric_flags(valid_chunks))
        metadata_columns = ("data_type", "thematic_area", "header", "is_numeric")
        position_columns = (f"{level}_col" for level in LEVELS)
        records = table.records(
            *metadata_columns, *position_columns, merge_equal_names=True
        )
        with_places = records.withColumns(
            {level: catalogue.role_cell(level) for level in LEVELS}
        )
        rows_with_totals = totals.with_record_totals(
            clean_places(with_places, workspace.rules)
        )
        prepared = stage(percentages.with_record_measures(rows_with_totals))
        flagged, reports, outputs = _run_quality_checks(prepared, workspace)
        cleaned = table.widen(
            flagged.withColumn("cells", col("merged_cells")),
            after=(*LEVELS, *_ADDED_COLUMNS),
        )
        failure_counts = flagged.groupBy("source_file").agg(
            expr("count_if(NOT totals_ok) AS failed_totals"),
            expr("count_if(NOT percentages_ok) AS failed_percentages"),
        )
        details = reports.select("source_file", "thematic_area", "quality_score")
        return BatchResult(
            [workspace.cleaned_output(AGGREGATED_FILES, cleaned), *outputs],
            details.join(failure_counts, "source_file"),
        )

    chunks = catalogue.describe_files(chunks, workspace.rules).withColumn(
        "job", lit(AGGREGATED_FILES)
    )
    return run_batch("aggregated_files", chunks, workspace, process_batch)


def _run_quality_checks(
    prepared: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, list[Output]]:
    """Return rows with location codes and check flags, per-file reports, and outputs to publish."""
    coder, validator = run_concurrently(
        workspace.spark, workspace.coder, workspace.validator
    )
    validated = validator.check(prepared)
    check_flags = {
        "totals_ok": totals.all_totals_valid(),
        "percentages_ok": percentages.all_shares_valid(),
    }
    flagged, reports = run_concurrently(
        workspace.spark,
        lambda: coder.assign(prepared).withColumns(check_flags),
        lambda: checkpoint(
            quality.area_reports(validated, percentages.percentage_columns(prepared))
        ),
    )
    unmatched_names = unknown_names(validated, "source_file")
    unmatched_output = workspace.file_findings_output(
        "unmatched_places", unmatched_names, reports
    )
    return flagged, reports, [quality_output(reports, workspace), unmatched_output]
