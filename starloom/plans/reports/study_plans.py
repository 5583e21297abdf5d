"""Reports on the study plan lifecycle: submission, approval, payment and cancellation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    to_date,
    when,
)

from starloom.functions.dates import hours_between, whole_days_between
from starloom.functions.numbers import flag
from starloom.operators.joins import all_not_null, lookup_join
from starloom.operators.sequences import pair_consecutive_rows
from starloom.plans.registration import (
    APPROVED,
    STUDENT_SEMESTER_KEY,
    aggregate_cancellations,
    count_actions,
    trim_upper_status,
    normalise_status,
    aggregate_payments,
    read_plans,
    get_section_credits,
    join_section_lookup,
)
from starloom.schemas import DECISION_LOG, LINES
from starloom.sources.extracts import ParquetSource, Source


def get_plan_milestones(source: Source) -> DataFrame:
    """Return each plan's first log time (``submitted_at``) and first approval time (``approved_at``)."""
    entries = source.read(DECISION_LOG).where(all_not_null("frs_id", "tanggal"))
    return entries.groupBy("frs_id").agg(
        F.min("tanggal").alias("submitted_at"),
        F.min(when(trim_upper_status() == APPROVED, col("tanggal"))).alias(
            "approved_at"
        ),
    )


def plan_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each plan's milestones and its time to approval and to cancellation in whole days."""
    source = ParquetSource(spark, source_dir)
    line_date_ranges = (
        source.read(LINES)
        .groupBy("frs_id")
        .agg(
            F.min("tanggal").alias("first_line_day"),
            F.max("tanggal").alias("last_line_day"),
        )
    )
    approved_at = col("approved_at")
    return (
        lookup_join(
            read_plans(source), aggregate_payments(source), STUDENT_SEMESTER_KEY
        )
        .join(line_date_ranges, "frs_id", "left")
        .join(get_plan_milestones(source), "frs_id", "left")
        .join(aggregate_cancellations(source), "frs_id", "left")
        .select(
            "frs_id",
            *STUDENT_SEMESTER_KEY,
            "first_line_day",
            "last_line_day",
            "submitted_at",
            "approved_at",
            col("first_paid_day").alias("paid_day"),
            "cancel_day",
            whole_days_between(col("submitted_at"), approved_at).alias(
                "days_to_approval"
            ),
            whole_days_between(approved_at, col("cancel_day")).alias("days_to_cancel"),
        )
    )


def decision_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the frequency and duration of each type of plan status transition."""
    decision_log = ParquetSource(spark, source_dir).read(DECISION_LOG)
    entries = decision_log.where(all_not_null("frs_id", "tanggal")).withColumn(
        "status", normalise_status()
    )
    transitions = pair_consecutive_rows(
        entries, ["frs_id"], ["tanggal", "status"], to_date("tanggal")
    )
    duration_hours = hours_between(col("earlier.tanggal"), col("later.tanggal"))
    return transitions.groupBy(
        col("earlier.status").alias("from_status"),
        col("later.status").alias("to_status"),
    ).agg(
        count("*").alias("transitions"),
        count_distinct("frs_id").alias("plans"),
        avg(duration_hours).alias("mean_hours"),
        F.max(duration_hours).alias("max_hours"),
    )


def unpaid_approved_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the plans that were not paid by their approval date, with their enrolled credits."""
    source = ParquetSource(spark, source_dir)
    enrolments = count_actions(source.read(LINES), "frs_id", "kelas_id").where(
        "adds > drops"
    )
    credits_by_plan = join_section_lookup(
        enrolments, get_section_credits(source), source, "inner"
    ).groupBy("frs_id")
    payment_date = col("first_paid_day")
    approval_date = col("tanggal_disetujui")
    payment_state = when(payment_date.isNotNull(), "late").when(
        col("payments") > 0, "undated"
    )
    return (
        lookup_join(
            read_plans(source), aggregate_payments(source), STUDENT_SEMESTER_KEY
        )
        .where(
            approval_date.isNotNull()
            & (payment_date.isNull() | (payment_date > approval_date))
        )
        .join(credits_by_plan.agg(F.sum("sks").alias("sks")), "frs_id", "left")
        .join(aggregate_cancellations(source), "frs_id", "left")
        .select(
            "frs_id",
            *STUDENT_SEMESTER_KEY,
            payment_state.otherwise("unpaid").alias("payment_state"),
            datediff(payment_date, approval_date).alias("days_late"),
            flag(col("requests") > 0).alias("cancelled"),
            coalesce("sks", lit(0)).alias("credits_held"),
        )
    )
