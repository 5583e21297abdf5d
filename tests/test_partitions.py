"""Verify that a small batch neither reads nor rewrites unaffected partitions.

Each test loads an old and a recent plan, deliberately corrupts the old plan's data files, and then
updates the recent plan. Any read of the old partition would fail. The student data is synthetic.
"""

from contextlib import contextmanager
from pathlib import Path

import pytest

from starloom import schemas
from starloom.plans.dimensions.courses import load_courses
from starloom.plans.dimensions.students import load_students, refresh_students
from starloom.plans.facts import decisions, enrolment_lines
from starloom.streaming import lines, payments
from tests.campus import FIRST_LOAD_DATE, create_campus_source
from tests.support import collect_sorted_rows
from tests.test_streaming import run_streaming_job, write_landing_file

RECENT_ID = 900_000
PLANS = [(1, 101, 2, "2020-02-05"), (RECENT_ID, RECENT_ID, 1, "2024-08-12")]
STUDENTS = [
    (101, "eka", "eka@example.org", 1, 10),
    (RECENT_ID, "ayu", "ayu@example.org", 1, 10),
]
INITIAL_LINES = [(1, 1, "ADD", "2020-02-01"), (RECENT_ID, 1, "ADD", "2024-08-01")]
INCREMENTAL_LINES = [
    (RECENT_ID, 1, "DROP", "2024-08-20"),
    (RECENT_ID, 3, "ADD", "2024-08-20"),
]


@pytest.fixture
def source_with(spark, tmp_path_factory):
    def create_source(spec, rows):
        tables = {schemas.PLANS: PLANS, schemas.STUDENTS: STUDENTS, spec: rows}
        return create_campus_source(spark, tmp_path_factory.mktemp("source"), tables)

    return create_source


@contextmanager
def old_rows_unreadable(warehouse, *specs):
    original_contents = {}
    for table in map(warehouse.table, specs):
        for partition_dir in table.paths(
            table.parts_of(table.read().where("nrp = 101"))
        ):
            original_contents |= {
                file: file.read_bytes()
                for file in Path(partition_dir).glob("*.parquet")
            }
    assert len(original_contents) >= len(specs)
    for file in original_contents:
        file.write_text("damaged")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
    active_paths = {path for spec in specs for path in warehouse.table(spec).paths()}
    assert {str(file.parent) for file in original_contents} < active_paths


def test_decision_upsert_skips_unaffected_partitions(source_with, warehouse):
    spec = decisions.FACT_PLAN_DECISION
    log_rows = [
        (1, "old", "2020-02-05 09:00:00"),
        (RECENT_ID, "first", "2024-08-12 09:00:00"),
    ]
    decisions.upsert_decisions(source_with(schemas.DECISION_LOG, log_rows), warehouse)
    log_rows.append((RECENT_ID, "second", "2024-08-12 10:00:00"))
    with old_rows_unreadable(warehouse, spec):
        decisions.upsert_decisions(
            source_with(schemas.DECISION_LOG, log_rows), warehouse
        )
    assert collect_sorted_rows(warehouse.read(spec)[["frs_id", "status"]]) == [
        (1, "old"),
        (RECENT_ID, "second"),
    ]


def test_student_key_repair_skips_unaffected_partitions(source_with, warehouse):
    initial_source = source_with(schemas.STUDENTS, STUDENTS[:1])
    load_students(initial_source, warehouse)
    decisions.load_plan_keys(initial_source, warehouse)
    refresh_students(
        source_with(schemas.STUDENTS, STUDENTS), warehouse, insert_new=True
    )
    with old_rows_unreadable(warehouse, decisions.FACT_PLAN):
        decisions.repair_student_keys(warehouse)
    assert collect_sorted_rows(warehouse.read(decisions.FACT_PLAN)) == [
        (1, 101, 2, 1),
        (RECENT_ID, RECENT_ID, 1, 2),
    ]


def test_stable_enrolment_append_skips_unaffected_partitions(source_with, warehouse):
    initial_source, next_source = (
        source_with(schemas.LINES, rows) for rows in (INITIAL_LINES, INCREMENTAL_LINES)
    )
    load_courses(initial_source, warehouse, FIRST_LOAD_DATE, log=False)
    enrolment_lines.append_stable_enrolments(initial_source, warehouse, 1)
    with old_rows_unreadable(warehouse, enrolment_lines.FACT_STABLE_ENROLMENT):
        assert (
            enrolment_lines.append_stable_enrolments(next_source, warehouse, 2)[
                "loaded"
            ]
            == 1
        )


def test_enrolment_stream_skips_unaffected_partitions(source_with, warehouse, tmp_path):
    source = source_with(schemas.LINES, [])
    spec = lines.STREAMED_ENROLMENTS
    write_landing_file(tmp_path, schemas.LINES, INITIAL_LINES)
    run_streaming_job("enrolments", source, warehouse, tmp_path)
    write_landing_file(tmp_path, schemas.LINES, INCREMENTAL_LINES)
    with old_rows_unreadable(warehouse, spec):
        run_streaming_job("enrolments", source, warehouse, tmp_path)
    assert collect_sorted_rows(warehouse.read(spec))[2:] == [
        (3, RECENT_ID, 3, "2024-08-12", 2)
    ]


def test_payment_stream_skips_unaffected_partitions(source_with, warehouse, tmp_path):
    source = source_with(schemas.LINES, [])
    write_landing_file(tmp_path, schemas.PLANS, PLANS)
    write_landing_file(
        tmp_path,
        schemas.PAYMENTS,
        [(101, 2, "2020-01-20"), (RECENT_ID, 1, "2024-07-20")],
    )
    run_streaming_job("paid-plans", source, warehouse, tmp_path)
    write_landing_file(tmp_path, schemas.PAYMENTS, [(RECENT_ID, 1, "2024-08-20")])
    with old_rows_unreadable(
        warehouse, payments.PAID_PLANS.stored, payments.PAYMENT_SUBTOTALS
    ):
        run_streaming_job("paid-plans", source, warehouse, tmp_path)
    paid_plans_df = payments.PAID_PLANS.read(warehouse).select("frs_id", "payments")
    assert collect_sorted_rows(paid_plans_df) == [(1, 1), (RECENT_ID, 2)]
