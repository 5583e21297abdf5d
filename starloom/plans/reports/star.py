"""Star schema reports, built from stored or freshly computed fact rows and their dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lit,
    median,
)

from starloom.functions.dates import TERM_COLUMNS, term_columns
from starloom.functions.numbers import total, sum_if
from starloom.operators.joins import all_not_null, lookup_join
from starloom.operators.measures import with_rank
from starloom.operators.rows import union_by_name
from starloom.plans.audits.loads import reload_facts
from starloom.plans.dimensions.advisors import load_advisors
from starloom.plans.dimensions.days import load_calendar
from starloom.plans.dimensions.labels import load_actions
from starloom.plans.dimensions.students import load_students
from starloom.plans.facts.approvals import DECISION_DATE_KEY, build_approval_rows
from starloom.plans.facts.cancellations import REQUEST_DAY_KEY, cancellation_rows
from starloom.plans.facts.common import load_scratch_courses, build_scratch_star
from starloom.plans.facts.decisions import build_plan_approval_rows
from starloom.plans.facts.enrolment_lines import build_enrolment_line_rows
from starloom.schemas import DIM_ADVISOR, DIM_DATE, DIM_STUDENT
from starloom.sources.extracts import ParquetSource
from starloom.sources.warehouse import Warehouse

GRADE_BAND_WIDTH = 0.5


def _with_term(fact_df: DataFrame, warehouse: Warehouse, date_key: str) -> DataFrame:
    """Add term columns by date key, broadcasting the bounded date dimension to avoid a shuffle."""
    terms = warehouse.read(DIM_DATE).select(
        col("waktu_id").alias(date_key), *TERM_COLUMNS
    )
    return lookup_join(fact_df, broadcast(terms), date_key)


def _with_student_attribute(
    df: DataFrame, warehouse: Warehouse, attribute: str
) -> DataFrame:
    students = warehouse.read(DIM_STUDENT).select("mahasiswa_id", attribute)
    return lookup_join(df, students, "mahasiswa_id")


def _approval_measures() -> list[Column]:
    is_approved = col("is_frs_disetujui") == 1
    return [
        count_if(is_approved).alias("approved_plans"),
        sum_if(is_approved, "jumlah_sks").alias("approved_credits"),
    ]


def aggregate_approvals_by_department(
    approvals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Count plans, approvals and approved credits per department and term."""
    enriched = _with_term(approvals, warehouse, DECISION_DATE_KEY)
    enriched = _with_student_attribute(enriched, warehouse, "nama_jurusan")
    totals = enriched.groupBy("nama_jurusan", *TERM_COLUMNS).agg(
        count("*").alias("plans"), *_approval_measures()
    )
    return totals.withColumn("approval_rate", col("approved_plans") / col("plans"))


def build_enrolment_cube(enrolments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cube enrolments by department, year and half-year.

    The cube expands each input row eightfold, so lines are pre-aggregated per student and term.
    """
    additive_measures = {
        "n_lines": count("*"),
        "drop_lines": F.sum("is_drop"),
        "paid_lines": F.sum("sudah_bayar_flag"),
        "credits": sum_if(col("is_drop") == 0, "sks_diambil"),
    }
    student_term_totals = (
        _with_term(enrolments, warehouse, "waktu_id")
        .groupBy("mahasiswa_id", *TERM_COLUMNS)
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
    )
    cube = (
        _with_student_attribute(student_term_totals, warehouse, "nama_jurusan")
        .cube("nama_jurusan", *TERM_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in additive_measures),
            count_distinct("mahasiswa_id").alias("students"),
        )
    )
    return cube.select(
        "rollup_level", "nama_jurusan", *TERM_COLUMNS, *additive_measures, "students"
    )


def drill_across(facts: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Aggregate the four fact tables per student and term, using a union to avoid join fan-out."""
    approved_flag = col("is_frs_disetujui")
    measures_by_fact = {
        ("fact_enrolment", "waktu_id"): {"enrolment_rows": lit(1)},
        ("fact_approval", DECISION_DATE_KEY): {
            "approved_plans": approved_flag,
            "approved_credits": approved_flag * col("jumlah_sks"),
        },
        ("fact_cancellation", REQUEST_DAY_KEY): {"cancellations": lit(1)},
        ("fact_change", "waktu_id"): {
            "adds": col("jumlah_add"),
            "drops": col("jumlah_drop"),
        },
    }
    measure_names = [
        name for fact_measures in measures_by_fact.values() for name in fact_measures
    ]
    unioned = union_by_name(
        facts[fact_name].select(
            "mahasiswa_id",
            col(date_key).alias("waktu_id"),
            *(fact_measures.get(name, lit(0)).alias(name) for name in measure_names),
        )
        for (fact_name, date_key), fact_measures in measures_by_fact.items()
    )
    totals = (
        _with_term(
            unioned.where(all_not_null("mahasiswa_id", "waktu_id")),
            warehouse,
            "waktu_id",
        )
        .groupBy("mahasiswa_id", *TERM_COLUMNS)
        .agg(*(total(name).alias(name) for name in measure_names))
    )
    return _with_student_attribute(totals, warehouse, "nrp").select(
        "nrp", *TERM_COLUMNS, *measure_names
    )


def aggregate_cancellations_by_grade_band(
    cancellations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Summarise cancellation requests and verification time per department and prior grade band.

    The exact median stores one count per distinct duration, so the calendar range bounds its memory.
    """
    verification_days = col("lama_verifikasi_pembatalan")
    grade = col("ipk_terakhir")
    grade_band = (floor(grade / GRADE_BAND_WIDTH) * GRADE_BAND_WIDTH).alias(
        "grade_band"
    )
    return (
        _with_student_attribute(cancellations, warehouse, "nama_jurusan")
        .groupBy("nama_jurusan", grade_band)
        .agg(
            count("*").alias("requests"),
            count_distinct("mahasiswa_id").alias("students"),
            count_if(verification_days < 0).alias("after_approval"),
            avg(verification_days).alias("mean_days"),
            median(verification_days).alias("median_days"),
        )
    )


def rank_advisors_by_workload(
    plan_approvals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Aggregate plans per advisor and term, and rank advisors by plan count within each term."""
    totals = (
        plan_approvals.dropna(subset="dosen_wali_id")
        .groupBy("dosen_wali_id", *term_columns("tanggal"))
        .agg(
            count("*").alias("plans"),
            count_distinct("mahasiswa_id").alias("students"),
            *_approval_measures(),
        )
    )
    ranked = with_rank(totals, TERM_COLUMNS, "plans", "load_rank")
    enriched = ranked.join(warehouse.read(DIM_ADVISOR), "dosen_wali_id", "left")
    return enriched.select("dosen_wali_id", "nama", *ranked.columns[1:])


def approvals_by_department_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approved plans and approved credits per department and term."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_calendar
    )
    return aggregate_approvals_by_department(
        build_approval_rows(source, warehouse), warehouse
    )


def enrolment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise enrolments by department, year and half-year, including all subtotals."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_calendar
    )
    return build_enrolment_cube(build_enrolment_line_rows(source, warehouse), warehouse)


def student_term_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the measures of all four fact tables in one row per student and term."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_actions, load_calendar
    )
    return drill_across(reload_facts(source, warehouse), warehouse)


def cancellations_by_grade_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cancellation requests by department and prior mean grade."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(source, load_students, load_calendar)
    return aggregate_cancellations_by_grade_band(
        cancellation_rows(source, warehouse), warehouse
    )


def advisor_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each advisor's students, plans, approvals and credits per term."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(source, load_students, load_advisors)
    return rank_advisors_by_workload(
        build_plan_approval_rows(source, warehouse), warehouse
    )
