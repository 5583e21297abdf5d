"""Test job shuffle volume per plan line with automatic broadcast joins disabled.

The students and their email addresses are synthetic.
"""

from random import Random

import pytest

from starloom import schemas
from starloom.jobs import JOBS
from starloom.operators import joins
from tests.campus import create_campus_source
from tests.support import create_df, collect_sorted_rows, settings
from tests.test_hot_lines import task_metrics

STUDENTS, SECTIONS, PER_PLAN = 150, 300, 20
DAYS = ("2024-02-05", "2025-02-05")
LINE_COUNT = STUDENTS * len(DAYS) * PER_PLAN


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    plans = [
        (2 * nrp + n, nrp, n, day)
        for nrp in range(STUDENTS)
        for n, day in enumerate(DAYS)
    ]
    tables = {
        schemas.STUDENTS: [
            (nrp, "eka", "eka@example.org", 1, 10) for nrp in range(STUDENTS)
        ],
        schemas.COURSES: [(f"IF{n}", "kalkulus", 2) for n in range(SECTIONS)],
        schemas.SECTIONS: [(n, f"IF{n}", "a", "sari", 30) for n in range(SECTIONS)],
        schemas.PLANS: plans,
        schemas.LINES: [
            (plan_id, section_id, "ADD", day)
            for plan_id, _, _, day in plans
            for section_id in Random(plan_id).sample(range(SECTIONS), PER_PLAN)
        ],
    }
    return create_campus_source(spark, tmp_path_factory.mktemp("source"), tables).folder


def measure_shuffle_per_line(spark, job_name, source_dir, folder, unit="Records"):
    with settings(spark, autoBroadcastJoinThreshold="-1"), task_metrics(
        spark, folder
    ) as stages:
        JOBS[job_name](spark, source_dir)
    write_metrics = [
        task["Shuffle Write Metrics"] for tasks in stages.values() for task in tasks
    ]
    return (
        sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)
        / LINE_COUNT
    )


def test_recommendations_are_shuffled_as_arrays(spark, source_dir, tmp_path):
    assert (
        measure_shuffle_per_line(spark, "course_recommendations", source_dir, tmp_path)
        < 12
    )


def test_stable_enrolments_are_resolved_per_plan_and_section(
    spark, source_dir, tmp_path
):
    assert (
        measure_shuffle_per_line(
            spark, "fact_enrolment_stable_append", source_dir, tmp_path
        )
        < 6
    )


def test_large_enrolment_batch_is_shuffled_once(
    spark, source_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BATCH", 100, raising=False)
    assert (
        measure_shuffle_per_line(spark, "stream_enrolment_append", source_dir, tmp_path)
        < 7
    )


def test_large_batch_anti_join_preserves_duplicates_and_matches_null_keys(spark):
    column_types = {"load": "int", "a": "int", "b": "int"}
    batch_df = create_df(
        spark,
        [(1, 1, 1), (2, 1, None), (3, None, 1), (4, 2, 2), (4, 2, 2)],
        **column_types,
    )
    existing_df = create_df(spark, [(0, 1, 1), (0, 1, 1), (0, 1, None)], **column_types)
    unmatched_df = joins.anti_join_small_batch(
        batch_df, existing_df, ["a", "b"], joins.SMALL_BATCH + 1
    )
    assert collect_sorted_rows(unmatched_df) == [(3, None, 1), (4, 2, 2), (4, 2, 2)]
