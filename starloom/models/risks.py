"""Risk models for plan cancellations and section drops."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, log

from starloom.functions.numbers import flag, total, sum_if
from starloom.models.linear import EvaluationResult, evaluate_risk, fit_probability
from starloom.operators.joins import lookup_join
from starloom.operators.measures import prior_mean
from starloom.plans.registration import (
    STUDENT_SEMESTER_KEY,
    aggregate_cancellations,
    count_actions,
    read_valid_grades,
    aggregate_payments,
    read_plans,
    get_section_course_codes,
    read_sections,
)
from starloom.schemas import LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage

SCORING_START_DATE = date(2025, 1, 1)

# Prior weights, in enrolments, for smoothing course and section drop rates towards the parent rate.
COURSE_PRIOR_WEIGHT = 15
SECTION_PRIOR_WEIGHT = 200


def _get_approved_plans(source: Source, cutoff_date: date) -> DataFrame:
    """Return approved plans with each student's prior mean grade and a ``training`` flag."""
    approved = read_plans(source).dropna(subset="tanggal_disetujui")
    prior_grades = prior_mean(
        read_valid_grades(source), approved, *STUDENT_SEMESTER_KEY, "nilai"
    )
    return lookup_join(approved, prior_grades, STUDENT_SEMESTER_KEY).withColumns(
        {
            "training": col("tanggal_disetujui") < cutoff_date,
            "grade": coalesce("mean", lit(0.0)),
            "ungraded": flag(col("mean").isNull()),
        }
    )


def score_cancellations(
    source: Source, cutoff_date: date = SCORING_START_DATE
) -> EvaluationResult:
    """Score plans approved on or after ``cutoff_date`` with a model trained on earlier plans.

    Features are limited to what is known on the approval date: prior grades and payment status.
    """
    features = ["grade", "ungraded", "paid"]
    plans = lookup_join(
        _get_approved_plans(source, cutoff_date),
        aggregate_payments(source),
        STUDENT_SEMESTER_KEY,
    )
    plans = plans.join(aggregate_cancellations(source), "frs_id", "left").withColumns(
        {
            "paid": flag(col("first_paid_day") <= col("tanggal_disetujui")),
            "cancelled": flag(col("requests") > 0),
        }
    )
    plans = stage(plans.select("frs_id", "training", "cancelled", *features)).rows
    risk = fit_probability(plans.where("training"), features, "cancelled")
    scored = plans.where("NOT training").select(
        "frs_id", "cancelled", risk.alias("risk")
    )
    return evaluate_risk("cancellation_risk", scored, "cancelled")


def _with_drop_history(enrolments: DataFrame, source: Source) -> DataFrame:
    """Add training-set enrolment and drop counts for each row's section and course."""
    section_stats = (
        enrolments.groupBy("kelas_id")
        .agg(
            count_if("training").alias("section_seen"),
            sum_if(col("training"), "dropped").alias("section_drops"),
        )
        .join(get_section_course_codes(source), "kelas_id", "left")
    )
    course_stats = section_stats.groupBy("kode_mata_kuliah").agg(
        total("section_seen").alias("course_seen"),
        total("section_drops").alias("course_drops"),
    )
    return lookup_join(
        enrolments,
        lookup_join(section_stats, course_stats, "kode_mata_kuliah"),
        "kelas_id",
    )


def _smoothed_drop_rate(level: str, prior_rate: Column, prior_weight: int) -> Column:
    """Return the drop rate smoothed towards ``prior_rate``, leave-one-out for training rows."""
    is_training = flag(col("training"))
    drop_count = coalesce(col(f"{level}_drops") - is_training * col("dropped"), lit(0))
    enrolment_count = coalesce(col(f"{level}_seen") - is_training, lit(0))
    return (drop_count + prior_weight * prior_rate) / (enrolment_count + prior_weight)


def score_drops(
    source: Source, cutoff_date: date = SCORING_START_DATE
) -> EvaluationResult:
    """Score enrolments in plans approved from ``cutoff_date`` using prior grades and drop rates."""
    features = ["grade", "ungraded", "drop_odds"]
    added = count_actions(source.read(LINES), "frs_id", "kelas_id").where("adds > 0")
    added = lookup_join(added, read_sections(source), "kelas_id", "left_semi")
    enrolments = stage(
        lookup_join(added, _get_approved_plans(source, cutoff_date), "frs_id", "inner")
        .withColumn("dropped", flag(col("drops") > 0))
        .select("frs_id", "kelas_id", "training", "dropped", "grade", "ungraded"),
        rate=(sum_if(col("training"), "dropped") + 1) / (count_if("training") + 2),
    )
    course_rate = _smoothed_drop_rate(
        "course", lit(enrolments.metrics["rate"]), COURSE_PRIOR_WEIGHT
    )
    section_rate = _smoothed_drop_rate("section", course_rate, SECTION_PRIOR_WEIGHT)
    rows = _with_drop_history(enrolments.rows, source)
    rows = rows.withColumn("drop_odds", log(section_rate / (1 - section_rate)))
    risk = fit_probability(rows.where("training"), features, "dropped")
    scored = rows.where("NOT training").select(
        "frs_id", "kelas_id", "dropped", risk.alias("risk")
    )
    return evaluate_risk("drop_risk", scored, "dropped")


def cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict which approved plans will get a cancellation request, so advisors can act early."""
    return score_cancellations(ParquetSource(spark, source_dir)).rows


def drop_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict which enrolments will be dropped, to estimate how far a section can be overbooked."""
    return score_drops(ParquetSource(spark, source_dir)).rows
