"""Command-line interface: ``python -m placekit <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from placekit import queries
from placekit.operators.catalogue import diff_file_descriptions
from placekit.plans import (
    areas,
    audits,
    columns,
    exchange,
    facilities,
    maintenance,
    router,
    school_surveys,
    summaries,
    trend_files,
)
from placekit.plans.workspace import SCHOOL_REGISTER, Workspace, filter_by_source_file
from placekit.session import build_session
from placekit.sources.folder import read_csv_folder, stream_csv_folder
from placekit.sources.formats import write_files
from placekit.sources.raw_csv import ENCODINGS, get_file_metadata, stage_chunks
from placekit.sources.rules import Rules
from placekit.sources.tables import Tables
from placekit.streaming import alerts, exams, intake, pace, sessions

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Commands that run a single job on the CSV files at a given path.
_FILE_JOBS = {
    "facilities": (
        facilities.load_facility_files,
        "load facility files into their registers",
    ),
    "questionnaires": (
        school_surveys.merge_questionnaire_files,
        "merge school questionnaires",
    ),
    "aggregated": (
        areas.clean_aggregated_files,
        "clean and check figures summed up by place",
    ),
}
# Commands that audit the CSV files at a given path without modifying any register.
_FILE_AUDITS = {
    "validate": (
        audits.validate_files,
        "hold files to the columns and checks of their data type",
    ),
    "learn-columns": (
        columns.learn_columns,
        "learn what the standard columns of files hold",
    ),
    "name-columns": (columns.name_columns, "name the columns of files by their cells"),
}
# Event-time streams, as name -> (streaming job, input tables, result reader).
_STREAMS = {
    "sessions": (sessions.follow_sessions, ["school_surveys"], sessions.read_sessions),
    "pace": (pace.follow_pace, ["school_surveys"], pace.read_pace),
    "overdue": (alerts.watch_deliveries, ["health_facilities"], alerts.read_alerts),
    "exams": (exams.match_exams, ["exam_results", "enrolment"], exams.read_matches),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write it to ``--output``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("placekit").setLevel(logging.INFO)
    result_df = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result_df is not None and options.output:
        write_files(result_df, options.output, options.format)
    elif result_df is not None:
        result_df.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placekit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_settings_arguments(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--seed", help="folder of tables to start from")
        sub.add_argument(
            "--settings", help="local YAML file with settings, or a folder of them"
        )

    def add_command(
        name: str, summary: str, handler: Command, in_workspace: bool = True
    ):
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument("--output", help="write the result into this new folder")
        sub.add_argument("--format", choices=("csv", "json", "parquet"), default="csv")
        sub.add_argument(
            "--show", type=int, default=20, help="rows to show without --output"
        )
        if in_workspace:
            sub.add_argument(
                "--workspace", required=True, help="folder of the stored results"
            )
            sub.add_argument("--folder-per-file", action="store_true")
            sub.add_argument("--compress", action=argparse.BooleanOptionalAction)
            add_settings_arguments(sub)
        return sub

    def add_folder_command(
        name: str, summary: str, handler: Command, in_workspace: bool = True
    ):
        sub = add_command(name, summary, handler, in_workspace)
        sub.add_argument("location", help="the data folder")
        sub.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
        return sub

    def add_file_command(name: str, summary: str, handler: Command):
        sub = add_command(name, summary, handler)
        sub.add_argument(
            "location", help="a CSV file, a pattern, or a folder to search"
        )
        sub.add_argument(
            "--data-folder", default="/", help="record paths relative to this"
        )
        sub.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
        return sub

    add_folder_command(
        "folder", "route every file of a data folder to its job", _process_folder
    )
    sub = add_folder_command(
        "preview", "list what edited settings would change", _preview_changes, False
    )
    sub.add_argument(
        "edited", nargs="+", help="local YAML files or folders with the edits"
    )
    add_settings_arguments(sub)
    for name, (job, summary) in _FILE_JOBS.items():
        add_file_command(name, summary, _run_file_job).set_defaults(file_job=job)
    for name, (job, summary) in _FILE_AUDITS.items():
        add_file_command(name, summary, _run_file_audit).set_defaults(file_job=job)
    sub = add_file_command(
        "trends", "process enrolment, exam and institution count files", _run_trend_jobs
    )
    sub.add_argument(
        "--job", choices=trend_files.JOB_NAMES, help="instead of going by file names"
    )
    add_file_command("combine-exams", "combine cleaned exam files", _combine)
    sub = add_folder_command(
        "watch", "log and classify files as they land in a data folder", _watch
    )
    sub.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )

    for name, summary, handler in (
        (
            "merge-duplicates",
            "merge equally named places of the hierarchy",
            _merge_duplicates,
        ),
        ("rekey", "move the school register's ids to the subcounty form", _rekey),
    ):
        add_command(name, summary, handler).add_argument(
            "--backup", required=True, help="backup folder"
        )

    sub = add_command(
        "recode", "give the school register current location codes", _recode
    )
    sub.add_argument("--backup", required=True, help="backup folder")
    sub.add_argument("--hierarchy", help="nested JSON document to import first")
    sub.add_argument("--register", help="CSV of the school register to import first")
    sub.set_defaults(master=None, theme=None)
    sub = add_command(
        "reconcile", "check and complete the places of CSV files", _reconcile
    )
    sub.add_argument("location", help="a CSV file, a pattern, or a folder to search")

    def add_table_command(name: str, summary: str, handler: Command, **options):
        sub = add_command(name, summary, handler)
        sub.add_argument("tables", help="a folder of Parquet tables", **options)
        return sub

    add_table_command(
        "bounds",
        "check surveyed coordinates against the districts' outlines",
        _check_bounds,
    )
    add_table_command("repair-totals", "make population figures add up", _repair_totals)
    sub = add_table_command(
        "scorecard", "renew or read the service scorecard", _read_scorecard, nargs="?"
    )
    sub.add_argument("--district", help="only this district")
    add_table_command(
        "overlap",
        "add enrolment to the sketches, and compare years",
        _report_overlaps,
        nargs="?",
    )
    sub = add_table_command(
        "follow", "read tables as streams, from where the last run stopped", _run_stream
    )
    sub.add_argument("stream", choices=_STREAMS)
    sub.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    sub = add_command(
        "compare",
        "list what changed in a register between two versions",
        _compare_versions,
    )
    sub.add_argument("old", type=int, help="a version of the workspace")
    sub.add_argument("new", type=int, nargs="?", help="by default the newest")
    sub.add_argument(
        "--register", default=SCHOOL_REGISTER, help="the name of its data set"
    )
    sub = add_command(
        "find", "look up facilities in a register by their ids", _find_facilities
    )
    sub.add_argument("ids", nargs="+")
    sub.add_argument("--theme", default="health")

    sub = add_command("import", "start a workspace from existing files", _import)
    sub.add_argument("--hierarchy", help="nested JSON document")
    sub.add_argument("--master", help="JSON document with name lists and records")
    sub.add_argument(
        "--register", help="CSV of the school register, or of a --theme's register"
    )
    sub.add_argument("--theme", help="such as health, water or general")
    sub = add_command(
        "export-hierarchy",
        "write the hierarchy as one JSON document",
        _export_hierarchy,
    )
    sub.add_argument("folder")
    add_command(
        "export-master", "publish the master as one JSON document", _export_master
    )
    sub = add_command("read", "read a stored data set, or list them all", _read)
    sub.add_argument("dataset", nargs="?")
    sub.add_argument("--source-file", help="only the rows of this file")
    sub = add_command(
        "query",
        "run a ready-made query on a folder of tables",
        _query,
        in_workspace=False,
    )
    sub.add_argument("name", choices=sorted(queries.by_name()), metavar="name")
    sub.add_argument("tables")
    return parser


def _workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    seed_tables = Tables(spark, options.seed) if options.seed else None
    rules = _rules(spark, options) if options.settings else None
    storage_options = options.folder_per_file, options.compress
    return Workspace(spark, options.workspace, seed_tables, rules, *storage_options)


def _rules(spark: SparkSession, options: argparse.Namespace) -> Rules:
    rules = Tables(spark, options.seed).rules if options.seed else Rules.standard()
    return rules.with_yaml(options.settings) if options.settings else rules


def _read_csv_chunks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_csv_folder(
        spark, options.location, options.data_folder, options.encoding
    )


def _process_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    chunks_df = read_csv_folder(spark, options.location, encoding=options.encoding)
    return router.process_data_folder(chunks_df, _workspace(spark, options)).orderBy(
        "file_id"
    )


def _preview_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    files_df = get_file_metadata(
        read_csv_folder(spark, options.location, encoding=options.encoding)
    )
    current_rules = _rules(spark, options)
    changes_df = diff_file_descriptions(
        files_df, current_rules, current_rules.with_yaml(*options.edited)
    )
    return changes_df.orderBy("file_id", "aspect", "column_no")


def _run_file_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    outcomes_df = options.file_job(
        _read_csv_chunks(spark, options), _workspace(spark, options)
    )
    return outcomes_df.drop("fingerprint").orderBy("file_id")


def _run_file_audit(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return options.file_job(
        stage_chunks(_read_csv_chunks(spark, options)), _workspace(spark, options)
    )


def _run_trend_jobs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    chunks_df = _read_csv_chunks(spark, options)
    if options.job:
        chunks_df = chunks_df.withColumn("job", lit(options.job))
    else:
        chunks_df = trend_files.assign_jobs_by_filename(chunks_df)
    outcomes_df = trend_files.process_trend_files(chunks_df, _workspace(spark, options))
    return outcomes_df.drop("fingerprint").orderBy("file_id", "job")


def _combine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    trend_files.combine_exam_files(_read_csv_chunks(spark, options), workspace)
    return workspace.read(trend_files.COMBINED_EXAM_FILES)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    workspace = _workspace(spark, options)
    file_stream = stream_csv_folder(spark, options.location, options.encoding)
    intake.watch_files(file_stream, workspace, options.every).awaitTermination()
    return workspace.read(intake.INTAKE_TOTALS)


def _merge_duplicates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    maintenance.merge_hierarchy_duplicates(workspace, options.backup)
    return workspace.read("reports/hierarchy_levels")


def _rekey(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rekeyed_df = maintenance.rekey_school_register(
        _workspace(spark, options), options.backup
    )
    return rekeyed_df.selectExpr(
        "count(*) AS entries", "count_if(changed) AS changed", "sum(removed) removed"
    )


def _recode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    _import(spark, options)
    workspace = _workspace(spark, options)
    maintenance.recode_school_register(workspace, options.backup)
    return workspace.read("reports/code_changes")


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = exchange.read_csv_table(spark, options.location, infer_types=False)
    return maintenance.reconcile_places(
        {options.location: df}, _workspace(spark, options)
    )


def _check_bounds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return audits.check_survey_bounds(
        Tables(spark, options.tables), _workspace(spark, options)
    )


def _repair_totals(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    statistics_df = Tables(spark, options.tables).spread("area_statistics")
    return audits.repair_areas(statistics_df, _workspace(spark, options))


def _read_scorecard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    if options.tables:
        survey_dfs = map(
            Tables(spark, options.tables).spread,
            ("school_surveys", "health_facilities"),
        )
        summaries.publish_scorecard(*survey_dfs, workspace)
    return summaries.read_scorecard(workspace, options.district)


def _report_overlaps(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    if options.tables:
        summaries.update_school_sketches(
            Tables(spark, options.tables).spread("enrolment"), workspace
        )
    return summaries.estimate_school_overlaps(workspace).orderBy("year_a", "year_b")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace, (job, table_names, read_result) = (
        _workspace(spark, options),
        _STREAMS[options.stream],
    )
    streams = map(Tables(spark, options.tables).stream, table_names)
    job(*streams, workspace, options.every).awaitTermination()
    return read_result(workspace)


def _compare_versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    return audits.compare_versions(
        workspace, options.register, options.old, options.new
    )


def _find_facilities(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return facilities.find_facilities(
        _workspace(spark, options), options.theme, options.ids
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = _workspace(spark, options)
    if options.hierarchy:
        exchange.import_hierarchy(workspace, options.hierarchy)
    if options.master:
        exchange.import_master(workspace, options.master)
    if options.register:
        exchange.import_register(workspace, options.register, options.theme)


def _export_hierarchy(spark: SparkSession, options: argparse.Namespace) -> None:
    nodes_df = _workspace(spark, options).nodes()
    if nodes_df is None:
        raise SystemExit(f"there is no readable hierarchy in {options.workspace}")
    exchange.export_hierarchy(nodes_df, options.folder)


def _export_master(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = _workspace(spark, options)
    entries_df = exchange.export_master(workspace)
    print(*workspace.folders(exchange.MASTER_DOCUMENT))
    return entries_df.groupBy("section").count()


def _read(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    workspace = _workspace(spark, options)
    if options.dataset is None:
        print("\n".join(workspace.names()))
        return None
    df = workspace.read(options.dataset)
    if df is None:
        raise SystemExit(
            f"no data set {options.dataset}; there are: {', '.join(workspace.names())}"
        )
    return filter_by_source_file(df, options.source_file)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return queries.by_name()[options.name](spark, options.tables)
