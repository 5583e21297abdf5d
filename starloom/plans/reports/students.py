"""Reports on student grade progress and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor, try_divide, when

from starloom.functions.dates import (
    FIRST_HALF_SEMESTER,
    SECOND_HALF_SEMESTER,
    in_calendar_range,
    term_number,
)
from starloom.functions.numbers import round_half_even
from starloom.operators.joins import lookup_join
from starloom.operators.measures import running_totals, with_rank
from starloom.plans.dimensions.students import clean_students
from starloom.plans.registration import STUDENT_SEMESTER_KEY, round_mean_grade
from starloom.schemas import GRADES, PLANS
from starloom.sources.extracts import ParquetSource


def grade_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each student's semester mean, prior mean and rank within department and semester."""
    source = ParquetSource(spark, source_dir)
    departments = clean_students(source).select(
        col("nrp").cast("bigint"), "nama_jurusan"
    )
    totals = running_totals(source.read(GRADES), *STUDENT_SEMESTER_KEY, "nilai")
    semester_stats = lookup_join(totals, departments, "nrp").select(
        *STUDENT_SEMESTER_KEY,
        "nama_jurusan",
        col("own_count").alias("n_grades"),
        round_half_even(col("own_sum") / col("own_count")).alias("semester_mean"),
        round_mean_grade(try_divide("prior_sum", "prior_count")),
    )
    return with_rank(
        semester_stats, ["nama_jurusan", "semester"], "semester_mean", "department_rank"
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each cohort with an approved plan in each subsequent term.

    A student's cohort is the term of their earliest first-semester plan. In both windows, each
    partition holds at most one row per term of the calendar range.
    """
    plans = ParquetSource(spark, source_dir).read(PLANS)
    student_terms = (
        plans.where(col("nrp").isNotNull() & in_calendar_range("tanggal_disetujui"))
        .groupBy("nrp", term_number("tanggal_disetujui").alias("term"))
        .agg(bool_or(col("semester") == 1).alias("starts"))
    )
    term = col("term")
    cohort = col("cohort")
    terms_since = col("terms_since")
    first_term = F.min(when(col("starts"), term)).over(Window.partitionBy("nrp"))
    retention_counts = (
        student_terms.withColumn("cohort", first_term)
        .where(term >= cohort)
        .groupBy("cohort", (term - cohort).alias("terms_since"))
        .agg(count("*").alias("students"))
    )
    cohort_size = F.max(when(terms_since == 0, col("students"))).over(
        Window.partitionBy("cohort")
    )
    return retention_counts.select(
        floor(cohort / 2).cast("int").alias("cohort_year"),
        when(cohort % 2 == 0, FIRST_HALF_SEMESTER)
        .otherwise(SECOND_HALF_SEMESTER)
        .alias("cohort_half"),
        "terms_since",
        "students",
        cohort_size.alias("cohort_size"),
        (col("students") / cohort_size).alias("retention"),
    )
