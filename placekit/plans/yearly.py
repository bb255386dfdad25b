"""Jobs for yearly school statistics: enrolment, leaving exams and institution counts.

Each job cleans the rows, assigns location codes and writes a report per file. Jobs with
school-level data also upsert the schools into the school register.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit, min_by, regexp_replace

from placekit.functions.facilities import facility_id
from placekit.functions.files import trend_jobs
from placekit.functions.text import file_name, lookup_value, present
from placekit.operators import registers, schools
from placekit.operators.frames import (
    fill_null_strings,
    checkpoint,
    run_concurrently,
    stage,
    union_all,
)
from placekit.operators.location_codes import LocationCoder
from placekit.operators.location_master import PlaceValidator, place_recommendations
from placekit.operators.lookup import SERIAL, filter_by_serials, with_serials
from placekit.operators.places import clean_places
from placekit.operators.schools import ANY_ENROLMENT, EXAM, FILE_KEY, SchoolJob
from placekit.plans.school_register import RegisterUpdate
from placekit.plans.workspace import Workspace, filter_by_source_file, report_prefix
from placekit.sources.rules import Rules
from placekit.sources.schemas import REGISTER_COLUMNS
from placekit.sources.store import Output, StagedOutput

INSTITUTIONS = "institutions"
COMBINED_EXAMS = "combined/exam_results"


class SchoolUpsert:
    """An upsert of schools from rows tagged with a ``job`` into the workspace's register."""

    def __init__(
        self, rows: DataFrame, jobs: Sequence[SchoolJob], workspace: Workspace
    ):
        def extract_schools() -> tuple[DataFrame, DataFrame]:
            extraction = schools.extract(rows, jobs, workspace.rules)
            return extraction.files, checkpoint(with_serials(extraction.schools))

        (self._files, self._schools), self._validator = run_concurrently(
            workspace.spark, extract_schools, workspace.validator
        )
        self._labels = {job.name: job.report_label for job in jobs}
        self._register = RegisterUpdate(workspace, self._schools)
        self._upsert = registers.Upsert(
            self._schools, [self._register.at_stake], ["facility_id"]
        )
        incoming_keys = self._schools.select(SERIAL, *FILE_KEY, "_batch", "facility_id")
        self._marked = checkpoint(
            self._upsert.mark(incoming_keys).drop("_batch", "facility_id")
        )

    def reports(self) -> DataFrame:
        """Return per-file counts of records and of new, updated and invalid schools."""
        # Aggregate the counts separately so that each join carries only its own join key.
        validated_df = self._validator.check(self._schools)
        upsert_counts = self._marked.groupBy(*FILE_KEY).agg(
            expr("count(*) AS schools"),
            expr("count_if(NOT _is_update) AS new_schools"),
            expr("count_if(_is_update) AS updated_schools"),
        )
        invalid_counts = validated_df.groupBy(*FILE_KEY).agg(
            expr("count_if(NOT is_valid) AS invalid_schools")
        )
        prefix = report_prefix("district", lookup_value("job", self._labels))
        return (
            self._files.select(*FILE_KEY, prefix.alias("report_prefix"), "records")
            .join(upsert_counts, FILE_KEY, "left")
            .join(invalid_counts, FILE_KEY, "left")
            .fillna(0)
            .withColumn("recommendations", place_recommendations("invalid_schools"))
        )

    def entries(self, coder: LocationCoder) -> tuple[DataFrame, list[Output]]:
        """Return the register after the upsert and the outputs that persist it.

        Entries flagged ``_is_added`` keep the row ID of the incoming school.
        """
        upserted_df = filter_by_serials(self._schools, self._marked.where("_survives"))
        columns = (name for name in upserted_df.columns if name in REGISTER_COLUMNS)
        upserted_df = stage(upserted_df.select("row_id", *columns))
        added_entries = schools.as_register_entries(
            upserted_df, coder, among=self._schools
        )
        entry_dfs = [
            self._upsert.untouched(self._register.at_stake).withColumn(
                "_is_added", lit(False)
            ),
            added_entries.selectExpr("row_id", *REGISTER_COLUMNS, "true AS _is_added"),
        ]
        changed_df = self._register.appended(union_all(entry_dfs), "_is_added")
        full_register = self._register.whole(changed_df, _is_added=lit(False))
        return full_register, self._register.outputs(changed_df.drop("_is_added"))


@dataclass(frozen=True)
class SchoolJobResult:
    """A job's stored ``cleaned`` rows and the register from :meth:`SchoolUpsert.entries`."""

    cleaned: DataFrame
    entries: DataFrame


def build_processing_output(reports: DataFrame, workspace: Workspace) -> Output:
    """Build the JSON output for processing reports, named by prefix and run timestamp."""
    return workspace.report_output(
        "processing", reports, "report_prefix", upserted="schools"
    )


def upsert_schools(
    rows: DataFrame,
    jobs: Sequence[SchoolJob],
    coder: LocationCoder,
    workspace: Workspace,
) -> tuple[DataFrame, list[StagedOutput]]:
    """Upsert schools and return the register entries and the staged register and report outputs."""
    upsert = SchoolUpsert(rows, jobs, workspace)

    def write_register() -> tuple[DataFrame, list[StagedOutput]]:
        entries, outputs = upsert.entries(coder)
        write_tasks = (partial(workspace.write, output) for output in outputs)
        return entries, run_concurrently(workspace.spark, *write_tasks)

    def write_reports() -> StagedOutput:
        return workspace.write(build_processing_output(upsert.reports(), workspace))

    (entries, register_outputs), report_output = run_concurrently(
        workspace.spark, write_register, write_reports
    )
    return entries, [*register_outputs, report_output]


def preview_register(
    job: SchoolJob, rows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the register a job would produce. New entries keep the incoming school's row ID."""
    tagged_df = rows.withColumn("job", lit(job.name))
    upsert, coder = run_concurrently(
        workspace.spark,
        lambda: SchoolUpsert(tagged_df, [job], workspace),
        workspace.coder,
    )
    entries, _ = upsert.entries(coder)
    return entries.select("row_id", *REGISTER_COLUMNS)


def assign_school_codes(
    rows: DataFrame, rules: Rules, coder: LocationCoder
) -> DataFrame:
    """Clean the place names in yearly rows and add ``location_code`` and ``facility_id``."""
    coded_df = coder.assign(clean_places(rows, rules))
    return coded_df.withColumn("facility_id", facility_id("school_name", "subcounty"))


def write_cleaned(
    job: SchoolJob, cleaned_df: DataFrame, workspace: Workspace
) -> list[StagedOutput]:
    """Stage a job's cleaned rows. Exam rows also go to the combined output with their file name."""
    if job is not EXAM:
        return [workspace.write(workspace.cleaned_output(job.name, cleaned_df))]
    cleaned_df = checkpoint(cleaned_df)
    combined_output = Output(
        COMBINED_EXAMS, with_output_name(cleaned_df), key=("source_file",)
    )
    return [
        workspace.write(workspace.cleaned_output(job.name, cleaned_df)),
        workspace.write(combined_output),
    ]


def with_output_name(cleaned_df: DataFrame) -> DataFrame:
    """Derive ``output_name`` from ``source_file``, e.g. 'a/b.csv' becomes 'b_cleaned.csv'."""
    stem = regexp_replace(file_name("source_file"), r"\.csv\z", "")
    return cleaned_df.withColumn("output_name", concat(stem, lit("_cleaned.csv")))


def process_school_rows(
    job: SchoolJob,
    rows: DataFrame,
    workspace: Workspace,
    source_file: str | None = None,
) -> SchoolJobResult:
    """Run an enrolment or exam job on one file, or on all files whose names match the job.

    The ``ANY_ENROLMENT`` job matches every file.
    """
    rows = _filter_job_rows(
        rows, None if job is ANY_ENROLMENT else job.name, source_file
    )
    rules, coder = workspace.rules, workspace.coder()

    def clean_rows() -> list[StagedOutput]:
        renamed_df = rows.withColumnRenamed("subtotal", "total")
        cleaned_df = fill_null_strings(assign_school_codes(renamed_df, rules, coder))
        return write_cleaned(job, cleaned_df, workspace)

    tagged_df = rows.withColumn("job", lit(job.name))
    cleaned_outputs, (entries, upsert_outputs) = run_concurrently(
        workspace.spark,
        clean_rows,
        lambda: upsert_schools(tagged_df, [job], coder, workspace),
    )
    workspace.publish(*cleaned_outputs, *upsert_outputs)
    return SchoolJobResult(workspace.cleaned_rows(job.name, source_file), entries)


def assign_institution_count_codes(
    rows: DataFrame, rules: Rules, coder: LocationCoder
) -> DataFrame:
    """Clean the place names in subcounty counts and add ``location_code`` and ``thematic_area``."""
    coded_df = coder.assign(clean_places(rows.drop("parish", "village"), rules))
    return coded_df.withColumn("thematic_area", lit("education"))


def build_institution_reports(
    cleaned_df: DataFrame, validator: PlaceValidator
) -> DataFrame:
    """Build a report per file of cleaned institution counts. Blank counts as a distinct value."""
    # Pre-aggregate so distinct counts run on a few combinations per file instead of every row.
    grouped_df = cleaned_df.groupBy(
        "source_file", "district", "subcounty", "year", present("level").alias("stage")
    ).agg(count("*").alias("records"), F.min("row_id").alias("row_id"))
    prefix = report_prefix(min_by("district", "row_id"), lit("institutions_count"))
    reports = (
        validator.check(grouped_df)
        .groupBy("source_file")
        .agg(
            prefix.alias("report_prefix"),
            expr("sum(records) AS records"),
            expr("count(DISTINCT coalesce(subcounty, '')) AS unique_subcounties"),
            expr("count(DISTINCT year) AS unique_years"),
            expr("count(DISTINCT coalesce(stage, '')) AS unique_levels"),
            expr("sum(if(is_valid, 0, records)) AS invalid_records"),
        )
    )
    return reports.withColumn(
        "recommendations", place_recommendations("invalid_records")
    )


def report_on_institution_counts(
    rows: DataFrame, workspace: Workspace, source_file: str | None = None
) -> DataFrame:
    """Build institution count reports for one file, or for all files whose names match the job."""
    cleaned_df = clean_places(
        _filter_job_rows(rows, INSTITUTIONS, source_file), workspace.rules
    )
    return build_institution_reports(cleaned_df, workspace.validator())


def build_institution_output(reports: DataFrame, workspace: Workspace) -> Output:
    """Build the JSON output for institution count reports, named by prefix and run timestamp."""
    return workspace.report_output(INSTITUTIONS, reports, "report_prefix")


def process_institution_counts(
    rows: DataFrame, workspace: Workspace, source_file: str | None = None
) -> DataFrame:
    """Run the job on one file, or on all files whose names match it, and return the stored rows."""
    rules = workspace.rules

    def clean_rows() -> StagedOutput:
        filtered_df = _filter_job_rows(rows, INSTITUTIONS, source_file)
        coded_df = assign_institution_count_codes(filtered_df, rules, workspace.coder())
        return workspace.write(
            workspace.cleaned_output(INSTITUTIONS, fill_null_strings(coded_df))
        )

    def write_reports() -> StagedOutput:
        reports = report_on_institution_counts(rows, workspace, source_file)
        return workspace.write(build_institution_output(reports, workspace))

    workspace.publish(*run_concurrently(workspace.spark, clean_rows, write_reports))
    return workspace.cleaned_rows(INSTITUTIONS, source_file)


def _filter_job_rows(
    rows: DataFrame, job: str | None, source_file: str | None
) -> DataFrame:
    if source_file is None and job is not None:
        return rows.where(trend_jobs("source_file")[job])
    return filter_by_source_file(rows, source_file)
