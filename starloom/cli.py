"""Command-line interface: ``python -m starloom COMMAND ...``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import JOBS
from starloom.models import staff
from starloom.plans import runs, upkeep
from starloom.plans.audits import loads as audits
from starloom.plans.dimensions import courses, students
from starloom.plans.facts import enrolment_lines
from starloom.plans.facts.cancellations import append_requests
from starloom.plans.facts.changes import load_conformed_changes, merge_section_changes
from starloom.plans.facts.decisions import load_plan_approvals, upsert_decisions
from starloom.plans.ingest import ingest_lines, read_line_dump
from starloom.plans.reports import demand, sketches, star
from starloom.schemas import (
    ARCHIVE,
    CANCELLATIONS,
    DECISION_LOG,
    FACTS,
    LINES,
    PAYMENTS,
    PLANS,
)
from starloom.session import build_session
from starloom.sources.databases import Database, DatabaseSource, DatabaseWarehouse
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.warehouse import ParquetWarehouse, Warehouse
from starloom.streaming import (
    cancellations,
    course_versions,
    decisions,
    lines,
    payments,
)
from starloom.streaming.runtime import run_available_now, read_file_stream

# Loads that run outside the initial load and refresh: name -> (load function, option names).
ADDITIONAL_LOADS = {
    "course-history": (courses.rebuild_course_history, ["load_date"]),
    "student-history": (students.rebuild_student_history, ["load_date"]),
    "staff": (staff.load_staff, []),
    "enrolment-lines": (enrolment_lines.load_enrolment_lines, []),
    "stable-enrolments": (enrolment_lines.append_stable_enrolments, ["batch"]),
    "plan-approvals": (load_plan_approvals, []),
    "plan-decisions": (upsert_decisions, []),
    "requests": (append_requests, ["batch", "load_date", "skip_future_marks"]),
    "section-changes": (merge_section_changes, ["batch"]),
    "conformed-changes": (load_conformed_changes, []),
    "daily-seats": (demand.load_daily_seats, []),
    "student-sketches": (sketches.append_student_sketches, []),
}

AUDITS = {
    "row-counts": audits.row_counts,
    "unmatched-dates": audits.unmatched_dates,
    "resume-points": audits.resume_points,
    "drift": audits.drift,
    "key-integrity": audits.key_integrity,
}

REPORTS = {
    "tables": lambda facts, warehouse: runs.table_summary(warehouse),
    "approvals": lambda facts, warehouse: star.aggregate_approvals_by_department(
        facts["fact_approval"], warehouse
    ),
    "cancellations": lambda facts, warehouse: star.aggregate_cancellations_by_grade_band(
        facts["fact_cancellation"], warehouse
    ),
    "drill-across": star.drill_across,
}

# Streaming jobs: name -> (job function, streaming input tables, whether it needs static tables).
STREAMS = {
    "latest-decisions": (decisions.keep_latest_decisions, [DECISION_LOG], False),
    "hourly-decisions": (decisions.count_hourly_decisions, [DECISION_LOG], False),
    "section-seats": (lines.watch_section_seats, [LINES], True),
    "enrolments": (lines.append_enrolments, [LINES], True),
    "cancellations": (cancellations.append_cancellations, [CANCELLATIONS], True),
    "paid-plans": (payments.keep_paid_plans, [PLANS, PAYMENTS], False),
    "section-versions": (course_versions.maintain_section_versions, [ARCHIVE], False),
}


def _create_database(spark: SparkSession, settings_file: str) -> Database:
    return Database(spark, **json.loads(Path(settings_file).read_text()))


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source_db:
        return DatabaseSource(spark, _create_database(spark, args.source_db))
    return ParquetSource(spark, args.source)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.warehouse_db:
        return DatabaseWarehouse(
            spark, args.warehouse, _create_database(spark, args.warehouse_db)
        )
    return ParquetWarehouse(spark, args.warehouse)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_initial_load(spark: SparkSession, args: Namespace) -> None:
    """Populate an empty warehouse, or resume an interrupted initial load."""
    source = _create_source(spark, args)
    warehouse = _create_warehouse(spark, args)
    runs.first_load(source, warehouse, args.load_date, args.only, args.log_days)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh a warehouse, or resume an interrupted refresh."""
    runs.refresh(
        _create_source(spark, args),
        _create_warehouse(spark, args),
        args.load_date,
        args.only,
        args.log_days,
        args.insert_students,
        args.run_id,
        args.skip_future_marks,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload a date range in all four fact tables to correct drift from incremental loads."""
    upkeep.backfill(
        _create_source(spark, args),
        _create_warehouse(spark, args),
        args.first_day,
        args.last_day,
    )


def _run_purge(spark: SparkSession, args: Namespace) -> None:
    """Purge students deleted from the source, along with all their fact rows."""
    upkeep.purge_students(
        _create_source(spark, args), _create_warehouse(spark, args), args.max_share
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Run an additional load for a history, snapshot or stricter fact table."""
    load_fn, option_names = ADDITIONAL_LOADS[args.name]
    if "batch" in option_names and args.batch is None:
        raise SystemExit(f"{args.name} loads numbered batches: give --batch")
    options = {option: getattr(args, option) for option in option_names}
    load_fn(_create_source(spark, args), _create_warehouse(spark, args), **options)


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """Compare a stored warehouse with its source."""
    _write_or_show(
        AUDITS[args.name](_create_source(spark, args), _create_warehouse(spark, args)),
        args,
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Generate a report from a stored warehouse."""
    warehouse = _create_warehouse(spark, args)
    facts = {name: warehouse.read(spec) for name, spec in FACTS.items()}
    _write_or_show(REPORTS[args.name](facts, warehouse), args)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a CSV dump of plan lines into a typed table, quarantining invalid rows."""
    ingest_lines(read_line_dump(spark, args.dump), _create_warehouse(spark, args))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have landed since a streaming job last ran."""
    job, tables, needs_source = STREAMS[args.name]
    if needs_source and not args.source:
        raise SystemExit(f"{args.name} also reads static tables: give --source")
    inputs = [
        read_file_stream(spark, spec, f"{args.landing}/{spec.name}") for spec in tables
    ]
    if needs_source:
        inputs.append(ParquetSource(spark, args.source))
    run_available_now(
        job(*inputs, ParquetWarehouse(spark, args.warehouse)), args.checkpoint
    )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a folder of source tables, without touching a warehouse."""
    _write_or_show(JOBS[args.name](spark, args.source), args)


def _build_parser() -> ArgumentParser:
    source_parser = ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--source-db", metavar="FILE", help="JSON settings of the source database"
    )

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder for tables and findings"
    )
    warehouse_parser.add_argument(
        "--warehouse-db",
        metavar="FILE",
        help="JSON settings of a database to hold the tables",
    )

    load_parser = ArgumentParser(
        add_help=False, parents=[source_parser, warehouse_parser]
    )
    load_parser.add_argument(
        "--load-date", type=date.fromisoformat, default=date.today()
    )

    pipeline_parser = ArgumentParser(add_help=False, parents=[load_parser])
    pipeline_parser.add_argument(
        "--only", nargs="+", default=(), metavar="LOAD", help="run just these loads"
    )
    pipeline_parser.add_argument(
        "--log-days", action="store_true", help="put decision days in the calendar"
    )

    watermark_parser = ArgumentParser(add_help=False)
    watermark_parser.add_argument(
        "--skip-future-marks",
        action="store_true",
        help="resume dated loads from the last stored day up to the load date",
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = ArgumentParser(
        prog="starloom", description="Build, refresh and audit the warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if the environment sets none"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("first-load", _run_initial_load, pipeline_parser)

    refresh_parser = add_command("refresh", _refresh, pipeline_parser, watermark_parser)
    refresh_parser.add_argument(
        "--insert-students", action="store_true", help="also add new students"
    )
    refresh_parser.add_argument(
        "--run-id", help="tells two refreshes with one load date apart"
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, source_parser, warehouse_parser
    )
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)

    add_command(
        "purge-students", _run_purge, source_parser, warehouse_parser
    ).add_argument(
        "--max-share",
        type=float,
        default=0.25,
        help="refuse to erase more of the students",
    )

    additional_load_parser = add_command(
        "load", _run_load, load_parser, watermark_parser
    )
    additional_load_parser.add_argument("name", choices=ADDITIONAL_LOADS)
    additional_load_parser.add_argument(
        "--batch", type=int, help="the number of this batch"
    )

    add_command(
        "audit", _run_audit, source_parser, warehouse_parser, output_parser
    ).add_argument("name", choices=AUDITS)
    add_command("report", _run_report, warehouse_parser, output_parser).add_argument(
        "name", choices=REPORTS
    )
    add_command("ingest", _run_ingest, warehouse_parser).add_argument(
        "dump", help="folder of CSV files"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    stream_parser.add_argument(
        "--warehouse", required=True, help="folder for tables and findings"
    )
    stream_parser.add_argument("--source", help="folder of the static source tables")

    run_parser = add_command("run", _run_job, output_parser)
    run_parser.add_argument(
        "name", choices=JOBS, metavar="JOB", help="one of: %(choices)s"
    )
    run_parser.add_argument("--source", required=True, help="folder of source tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
