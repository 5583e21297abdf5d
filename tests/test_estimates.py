"""Test that approximate results stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from starloom.plans.reports import sketches, sql
from starloom.schemas import LINES, PLANS, SECTIONS
from starloom.sources.extracts import ParquetSource
from tests.messy_source import messy_tables
from tests.support import (
    collect_sorted_rows,
    run_sql,
    arrow_to_tuples,
    write_source_tables,
)


def long_tail():
    """Build tables with more sections and students than the sketches can count exactly."""
    lines = [(n, n, "ADD", "2024-02-01") for n in range(60_000)]
    for section, size in ((1, 30_000), (2, 460), (3, 220)):
        lines += [(n, section, "ADD", "2024-02-01") for n in range(size)]
    return {
        LINES: lines,
        PLANS: [(n, n * 7, 1, None) for n in range(60_000)],
        SECTIONS: [(n, f"C{n}", "A", None, None) for n in range(1, 4)],
    }


@pytest.fixture(scope="module", params=["sample", "messy", "long_tail", "empty"])
def source_dir(request, larger_sample_dir, tmp_path_factory):
    if request.param == "sample":
        return larger_sample_dir
    tables = {"messy": messy_tables, "long_tail": long_tail, "empty": dict}[
        request.param
    ]()
    return write_source_tables(tmp_path_factory.mktemp(request.param), tables)


def test_distinct_students(spark, source_dir):
    exact = {
        row[:2]: row[2]
        for row in arrow_to_tuples(run_sql(source_dir, sql.EXACT_DISTINCT_STUDENTS))
    }
    estimates = collect_sorted_rows(
        sketches.approx_distinct_students(spark, source_dir)
    )
    assert len(estimates) == len(exact)
    for course, year, student_count in estimates:
        assert student_count == pytest.approx(exact[course, year], rel=0.05, abs=2)


def test_overlapping_loads_merge_into_the_same_estimates(spark, warehouse, tmp_path):
    source = ParquetSource(spark, write_source_tables(tmp_path, messy_tables()))
    sketches.append_student_sketches(source.where(LINES, col("frs_id") < 50), warehouse)
    sketches.append_student_sketches(source.where(LINES, col("frs_id") > 20), warehouse)
    full_load_df = sketches.approx_distinct_students(spark, source.folder)
    assert collect_sorted_rows(
        sketches.estimate_distinct_students(warehouse)
    ) == collect_sorted_rows(full_load_df)


def test_turnaround_quantiles(spark, source_dir):
    exact = {
        row[:2]: row[2]
        for row in arrow_to_tuples(run_sql(source_dir, sql.EXACT_TURNAROUND_WAITS))
    }
    estimates = collect_sorted_rows(
        sketches.approx_turnaround_quantiles(spark, source_dir)
    )
    assert [row[:3] for row in estimates] == sorted(
        (*t, p) for t in exact for p in (50, 90, 99)
    )
    for year, half, pct, plan_count, hours in estimates:
        waits = exact[year, half]
        low = waits[max(floor(plan_count * (pct - 0.5) / 100), 1) - 1]
        high = waits[min(ceil(plan_count * (pct + 0.5) / 100), plan_count) - 1]
        assert plan_count == len(waits) and low - 1e-9 <= hours <= high + 1e-9


def test_busiest_sections(spark, source_dir):
    busiest = collect_sorted_rows(sketches.approx_busiest_sections(spark, source_dir))
    estimates = {row[:2]: row[2:] for row in busiest}
    for year, section, line_count, year_total in arrow_to_tuples(
        run_sql(source_dir, sql.EXACT_SECTION_LINES)
    ):
        estimate = estimates.pop((year, section), None)
        if estimate:
            assert line_count >= 0.0025 * year_total
            assert estimate == (
                pytest.approx(line_count, abs=0.001 * year_total),
                year_total,
            )
        else:
            assert line_count < 0.005 * year_total
    assert not estimates
