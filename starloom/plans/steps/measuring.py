"""Aggregation, row selection and key assignment steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit

from starloom.functions.numbers import is_finite, round_half_even
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.measures import pooled_prior_mean
from starloom.operators.rows import first_per_key
from starloom.plans.dimensions.advisors import clean_advisors
from starloom.plans.dimensions.days import build_calendar
from starloom.plans.facts.approvals import sum_added_credits
from starloom.plans.registration import (
    STUDENT_SEMESTER_KEY,
    count_actions,
    round_mean_grade,
    get_latest_decisions,
    aggregate_payments,
    read_plans,
    get_section_credits,
)
from starloom.schemas import CANCELLATIONS, DECISION_LOG, GRADES, LINES, PLANS
from starloom.sources.extracts import ParquetSource


def highest_plan_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest plan id (0 if none), the high-water mark for an incremental copy."""
    max_key = coalesce(F.max("id"), lit(0)).alias("max_key")
    return ParquetSource(spark, source_dir).read(PLANS).agg(max_key)


def newest_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the plan with the highest id."""
    return read_plans(ParquetSource(spark, source_dir)).orderBy(desc("frs_id")).limit(1)


def last_cancelled_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the highest plan id referenced by a cancellation request; return no rows if not found."""
    source = ParquetSource(spark, source_dir)
    max_plan_id = source.read(CANCELLATIONS).agg(F.max("frs_id")).first()[0]
    return read_plans(source).where(col("frs_id") == lit(max_plan_id)).limit(1)


def earliest_requests(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Return the earliest cancellation requests, to help detect placeholder dates."""
    requests = (
        ParquetSource(spark, source_dir)
        .read(CANCELLATIONS)
        .dropna(subset="tanggal_pengajuan")
    )
    return requests.orderBy("tanggal_pengajuan", "frs_id").limit(top)


def plan_payment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each plan's payments, returning 0 rather than null for unmatched plans."""
    source = ParquetSource(spark, source_dir)
    plan_payments = lookup_join(
        read_plans(source), aggregate_payments(source), STUDENT_SEMESTER_KEY
    )
    return plan_payments.select("frs_id", "payments").fillna(0, "payments")


def plan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the credits of ADD lines per plan id, without subtracting drops."""
    source = ParquetSource(spark, source_dir)
    return sum_added_credits(source, get_section_credits(source)).fillna(0, "sks")


def plan_action_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count adds and drops per plan and section."""
    return count_actions(
        ParquetSource(spark, source_dir).read(LINES), "frs_id", "kelas_id"
    )


def pooled_grade_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each student's grades, weighting each by the number of plans in later semesters."""
    source = ParquetSource(spark, source_dir)
    weights = read_plans(source).withColumn("weight", lit(1))
    means = pooled_prior_mean(
        source.read(GRADES), weights, *STUDENT_SEMESTER_KEY, "nilai"
    )
    return means.select("nrp", round_mean_grade(col("mean")))


def overall_grade_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each student's finite grades, rounded half-even to two decimal places."""
    grades = (
        ParquetSource(spark, source_dir).read(GRADES).where(is_finite(col("nilai")))
    )
    return grades.groupBy("nrp").agg(round_half_even(avg("nilai")).alias("mean_grade"))


def status_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct raw statuses, each of which becomes a row of the status dimension."""
    return (
        ParquetSource(spark, source_dir).read(DECISION_LOG).select("status").distinct()
    )


def numbered_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless sequential keys to plans by approval date, with unapproved plans first."""
    plans = read_plans(ParquetSource(spark, source_dir))
    return assign_sequential_keys(
        plans, "plan_key", order_by=["tanggal_disetujui", "frs_id"]
    ).rows


def mailbox_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate advisors by email, keeping the lowest id, as the advisor refresh does."""
    return first_per_key(
        clean_advisors(ParquetSource(spark, source_dir)), ["email"], ["id"]
    )


def deciding_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plan's latest decision log entry, as used by the approval fact table."""
    return get_latest_decisions(ParquetSource(spark, source_dir).read(DECISION_LOG))


def days_in_key_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar dates in the order in which a first load assigns surrogate keys."""
    return (
        build_calendar(ParquetSource(spark, source_dir))
        .select("tanggal")
        .orderBy("tanggal")
    )
