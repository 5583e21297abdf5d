"""Test how often jobs shuffle all lines when sections exceed the auto-broadcast threshold."""

from contextlib import contextmanager

import pytest

from starloom import schemas
from starloom.jobs import JOBS
from starloom.operators.joins import size_aware_join
from starloom.operators.rows import collapse_hot_key_duplicates
from starloom.plans.facts import sql
from starloom.plans.reports.star import drill_across
from starloom.sources.scratch import stage
from tests.campus import create_campus_source
from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings
from tests.test_hot_lines import task_metrics

STUDENTS, SECTIONS, PER_PLAN = 150, 300, 20
LINE_COUNT = STUDENTS * PER_PLAN
DAY = "2024-02-05"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    tables = {
        # The students and their email addresses are fictional.
        schemas.STUDENTS: [
            (nrp, "eka", "eka@example.org", 1, 10) for nrp in range(STUDENTS)
        ],
        schemas.COURSES: [(f"IF{n}", "kalkulus", 2) for n in range(SECTIONS)],
        schemas.SECTIONS: [(n, f"IF{n}", "a", "sari", 30) for n in range(SECTIONS)],
        schemas.PLANS: [(nrp, nrp, 1, DAY) for nrp in range(STUDENTS)],
        schemas.LINES: [
            (n // PER_PLAN, n % SECTIONS, "ADD", DAY) for n in range(LINE_COUNT)
        ],
    }
    return create_campus_source(spark, tmp_path_factory.mktemp("source"), tables)


@contextmanager
def shuffles_of_all_lines(spark, folder, at_most, broadcast_threshold="1k"):
    broadcast_settings = settings(spark, autoBroadcastJoinThreshold=broadcast_threshold)
    with broadcast_settings, task_metrics(spark, folder) as stages:
        yield
    records_shuffled = [
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        for tasks in stages.values()
    ]
    assert (
        records_shuffled
        and sum(count >= LINE_COUNT for count in records_shuffled) <= at_most
    )


@pytest.mark.parametrize("size, threshold", [(10**9, "1"), (3, "-1")])
def test_join_skips_broadcast_when_too_large_or_disabled(spark, size, threshold):
    with settings(spark, autoBroadcastJoinThreshold=threshold):
        result_df = size_aware_join(
            spark.range(5), spark.range(3), size, "id", "left_anti"
        )
        assert "Broadcast" not in get_physical_plan(result_df)
        assert collect_sorted_rows(result_df) == [(3,), (4,)]


def test_collapses_duplicates_only_for_hot_keys(spark):
    df = create_df(spark, [(1,), (1,), *[(2,)] * 2000, *[(None,)] * 1500], key="bigint")
    assert collect_sorted_rows(collapse_hot_key_duplicates(df, "key")) == [
        (None, 1500),
        (1, 1),
        (1, 1),
        (2, 2000),
    ]


def test_staged_files_use_zstd_compression(spark):
    files = stage(spark.range(10)).rows.inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_plan_credits_aggregates_before_shuffling(spark, source, tmp_path):
    with shuffles_of_all_lines(spark, tmp_path, at_most=0):
        JOBS["plan_credits"](spark, source.folder).toArrow()


def test_demand_forecast_shuffles_lines_at_most_twice(spark, source, tmp_path):
    with shuffles_of_all_lines(spark, tmp_path, at_most=2):
        JOBS["course_demand_forecast"](spark, source.folder).toArrow()


def test_course_pairs_shuffles_lines_at_most_twice(spark, source, tmp_path):
    with shuffles_of_all_lines(spark, tmp_path, at_most=2):
        JOBS["course_pairs"](spark, source.folder).toArrow()


def test_top_dropped_courses_shuffles_lines_at_most_three_times(
    spark, source, tmp_path
):
    with shuffles_of_all_lines(spark, tmp_path, at_most=3):
        JOBS["top_dropped_courses"](spark, source.folder).toArrow()


def test_unpaid_approved_plans_shuffles_lines_at_most_once(spark, source, tmp_path):
    with shuffles_of_all_lines(spark, tmp_path, at_most=1):
        JOBS["unpaid_approved_plans"](spark, source.folder).toArrow()
