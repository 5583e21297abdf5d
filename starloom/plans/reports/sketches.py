"""Approximate reports based on fixed-size, mergeable sketches built before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from starloom.functions.dates import TERM_COLUMNS, hours_between, term_columns
from starloom.operators.joins import all_not_null, lookup_join
from starloom.plans.loading import LoadReport, report_load
from starloom.plans.registration import get_course_adds, read_plans
from starloom.plans.reports.study_plans import get_plan_milestones
from starloom.schemas import LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

STUDENT_SKETCHES = TableSpec(
    "sketch_course_students", kode_mata_kuliah="string", tahun="int", sketch="binary"
)

# 2^14 HyperLogLog buckets give a relative standard error of 0.8%.
BUCKET_BITS = 14

PERCENTILES = (50, 90, 99)
# Limits each percentile's relative rank error to 1 / 2000.
PERCENTILE_ACCURACY = 2000

# The count error is under 0.05% of a year's lines, so the threshold keeps every section with at
# least 0.5% of them and none with less than 0.25%. At most 400 sections can reach 0.25%.
MAX_TRACKED_SECTIONS = 10_000
HEAVY_HITTER_SHARE = 0.00375
MAX_HEAVY_HITTERS = 400


def append_student_sketches(source: Source, warehouse: Warehouse) -> LoadReport:
    """Append a HyperLogLog sketch of the students who added each course in each year.

    Overlapping loads are safe because merging sketches does not double-count students.
    """
    table = warehouse.table(STUDENT_SKETCHES)
    adds = lookup_join(
        get_course_adds(source),
        read_plans(source).dropna(subset="nrp"),
        "frs_id",
        "inner",
    )
    sketches = adds.groupBy("kode_mata_kuliah", year("tanggal").alias("tahun")).agg(
        hll_sketch_agg("nrp", BUCKET_BITS).alias("sketch")
    )
    return report_load(table, loaded=table.append(sketches))


def estimate_distinct_students(warehouse: Warehouse) -> DataFrame:
    """Merge stored sketches into estimates per course and year, per course, per year and overall."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("students")
    return (
        warehouse.read(STUDENT_SKETCHES).cube("kode_mata_kuliah", "tahun").agg(estimate)
    )


def approx_distinct_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct students per course and year, with subtotals."""
    warehouse = create_scratch_warehouse(spark)
    append_student_sketches(ParquetSource(spark, source_dir), warehouse)
    return estimate_distinct_students(warehouse)


def approx_turnaround_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of the hours from a plan's first log entry to its approval, per term."""
    approved_plans = get_plan_milestones(ParquetSource(spark, source_dir)).dropna(
        subset="approved_at"
    )
    wait_hours = hours_between(col("submitted_at"), col("approved_at"))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    term_stats = approved_plans.groupBy(*term_columns("approved_at")).agg(
        count("*").alias("plans"),
        lit(list(PERCENTILES)).alias("pct"),
        percentile_approx(wait_hours, probabilities, PERCENTILE_ACCURACY).alias(
            "wait_hours"
        ),
    )
    exploded = term_stats.select(
        *TERM_COLUMNS, "plans", inline(arrays_zip("pct", "wait_hours"))
    )
    return exploded.select(*TERM_COLUMNS, "pct", "plans", "wait_hours")


def approx_busiest_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the heavy-hitter sections by share of each year's plan lines, in a single pass."""
    lines = (
        ParquetSource(spark, source_dir)
        .read(LINES)
        .where(all_not_null("kelas_id", "tanggal"))
    )
    yearly_top_k = lines.groupBy(year("tanggal").alias("tahun")).agg(
        expr(
            f"approx_top_k(kelas_id, {MAX_HEAVY_HITTERS}, {MAX_TRACKED_SECTIONS})"
        ).alias("top"),
        count("*").alias("year_lines"),
    )
    top_sections = yearly_top_k.select(
        "tahun", inline("top").alias("kelas_id", "n_lines"), "year_lines"
    )
    return top_sections.where(col("n_lines") >= HEAVY_HITTER_SHARE * col("year_lines"))
