"""Verify that streaming jobs match batch results regardless of arrival order or failure point."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.cli import STREAMS
from starloom.schemas import ARCHIVE, DECISION_LOG
from starloom.sources.extracts import ParquetSource
from starloom.sources.files import Folder
from starloom.streaming import (
    cancellations,
    course_versions,
    decisions,
    lines,
    payments,
    runtime,
)
from starloom.streaming import sql as expected
from starloom.streaming.runtime import run_available_now, read_file_stream
from tests.messy_source import messy_tables
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    write_source_tables,
)

TABLES = messy_tables(seed=1)

STREAM_TEST_CASES = {
    "latest-decisions": (
        decisions.CURRENT_DECISIONS.read,
        expected.STREAM_LATEST_DECISION,
    ),
    "hourly-decisions": (
        decisions.HOURLY_DECISIONS.read,
        expected.STREAM_HOURLY_DECISIONS,
    ),
    "section-seats": (lines.SECTION_SEATS.read, expected.STREAM_SECTION_SEATS),
    "paid-plans": (payments.PAID_PLANS.read, expected.STREAM_PAID_PLANS),
    "enrolments": (
        lambda warehouse: warehouse.read(lines.STREAMED_ENROLMENTS).drop(
            "pengambilan_kelas_id"
        ),
        expected.STREAM_ENROLMENT_APPEND,
    ),
    "cancellations": (
        lambda warehouse: warehouse.read(cancellations.STREAMED_CANCELLATIONS),
        expected.STREAM_CANCELLATION_FACTS,
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return ParquetSource(
        spark, write_source_tables(tmp_path_factory.mktemp("source"), TABLES)
    )


def write_landing_file(landing_dir, spec, rows):
    folder = Path(landing_dir) / spec.name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec.types, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def run_streaming_job(job_name, source, warehouse, folder):
    job, specs, needs_source = STREAMS[job_name]
    streams = [
        read_file_stream(source.spark, spec, str(folder / spec.name)) for spec in specs
    ]
    run_available_now(
        job(*streams, *[source] * needs_source, warehouse), str(folder / "checkpoint")
    )


@contextmanager
def stop_after_any_commit():
    original_mark = Folder.mark

    def mark_and_raise(folder, marker):
        original_mark(folder, marker)
        raise Stopped(folder.path)

    with patch.object(Folder, "mark", mark_and_raise):
        yield


def run_with_restarts(*job_args):
    """Fail the job after each commit, restart it until it succeeds, and return the restart count."""
    for restart_count in range(4):
        try:
            with stop_after_any_commit():
                run_streaming_job(*job_args)
            return restart_count
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
    pytest.fail("a restarted batch keeps writing")


@pytest.mark.parametrize("name", STREAM_TEST_CASES)
def test_output_is_exactly_once_with_restarts_and_late_data(
    source, warehouse, tmp_path, name
):
    specs, (read_output, expected_sql) = STREAMS[name][1], STREAM_TEST_CASES[name]
    for spec in specs:
        write_landing_file(tmp_path, spec, TABLES[spec][::2])
    assert run_with_restarts(name, source, warehouse, tmp_path) > 0
    for spec in specs:
        write_landing_file(tmp_path, spec, TABLES[spec][1::2])
    assert run_with_restarts(name, source, warehouse, tmp_path) > 0
    assert_tables_equal(
        read_output(warehouse).toArrow(), run_sql(source.folder, expected_sql)
    )


def test_every_request_is_either_loaded_or_quarantined(source, warehouse, tmp_path):
    (spec,) = STREAMS["cancellations"][1]
    write_landing_file(tmp_path, spec, TABLES[spec])
    run_streaming_job("cancellations", source, warehouse, tmp_path)
    loaded_df = warehouse.read(cancellations.STREAMED_CANCELLATIONS).select(
        spec.columns
    )
    quarantined_df = (
        warehouse.findings(cancellations.QUARANTINED_REQUESTS)
        .read()
        .select(spec.columns)
    )
    assert collect_sorted_rows(loaded_df.union(quarantined_df)) == collect_sorted_rows(
        source.read(spec)
    )


def test_existing_enrolments_keep_their_surrogate_keys(source, warehouse, tmp_path):
    (spec,) = STREAMS["enrolments"][1]
    snapshots = []
    for rows in (TABLES[spec][:200], TABLES[spec]):
        write_landing_file(tmp_path, spec, rows)
        run_streaming_job("enrolments", source, warehouse, tmp_path)
        snapshots.append(collect_sorted_rows(warehouse.read(lines.STREAMED_ENROLMENTS)))
    before, after = snapshots
    assert after[: len(before)] == before
    assert [row[0] for row in after] == list(range(1, len(after) + 1))
    reasons = collect_sorted_rows(
        warehouse.findings(lines.UNRESOLVED_LINES).read().select("reason")
    )
    assert {("unknown_section",), ("unknown_plan",)} <= set(reasons)


def test_replayed_extract_adds_no_new_versions(source, warehouse, tmp_path):
    for extract_dates in (
        ["2023-08-21"],
        ["2024-02-10", "2024-08-20"],
        ["2026-01-01", "2026-03-01"],
    ):
        write_landing_file(
            tmp_path,
            ARCHIVE,
            [row for row in TABLES[ARCHIVE] if row[0] in extract_dates],
        )
        run_with_restarts("section-versions", source, warehouse, tmp_path)
    write_landing_file(tmp_path, ARCHIVE, TABLES[ARCHIVE])
    assert run_with_restarts("section-versions", source, warehouse, tmp_path) == 0
    versions = warehouse.read(course_versions.SECTION_VERSIONS).toArrow()
    assert_tables_equal(
        versions, run_sql(source.folder, expected.STREAM_COURSE_VERSIONS)
    )


def test_periodic_compaction_removes_superseded_rows(
    source, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "APPENDS_BEFORE_REWRITE", 2)
    for hour in (10, 11, 12, 9):
        write_landing_file(
            tmp_path, DECISION_LOG, [(1, f"at {hour}", f"2024-08-01 {hour:02d}:00:00")]
        )
        run_streaming_job("latest-decisions", source, warehouse, tmp_path)
    current_decisions = decisions.CURRENT_DECISIONS
    assert collect_sorted_rows(current_decisions.read(warehouse).select("status")) == [
        ("at 12",)
    ]
    assert warehouse.read(current_decisions.stored).count() == 2
