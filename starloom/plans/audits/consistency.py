"""Consistency checks for individually valid rows that conflict with others in the same plan."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    to_date,
    when,
    year,
)

from starloom.operators.joins import all_not_null, lookup_join
from starloom.operators.rows import union_with_labels
from starloom.plans.registration import (
    APPROVED,
    count_actions,
    trim_upper_status,
    get_latest_decisions,
    read_plans,
)
from starloom.schemas import CANCELLATIONS, DATE_COLUMNS, DECISION_LOG, LINES, PLANS
from starloom.sources.extracts import ParquetSource

# Sentinel values that source systems write for missing dates.
PLACEHOLDER_DATES = (date(1899, 12, 30), date(1900, 1, 1), date(1970, 1, 1))

# Measured from a plan's first log entry: outliers exceed the threshold; repairs must be within the tolerance.
OUTLIER_THRESHOLD_DAYS = 365
REPAIR_TOLERANCE_DAYS = 120


def audit_approval_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List plans whose approval date conflicts with their latest logged decision.

    The enrolment fact uses the plan and the approval fact uses the log, so they disagree on these.
    """
    source = ParquetSource(spark, source_dir)
    decisions = get_latest_decisions(source.read(DECISION_LOG).dropna(subset="tanggal"))
    approval_date = col("tanggal_disetujui")
    decision_date = to_date("tanggal")
    is_approved_in_log = trim_upper_status().eqNullSafe(APPROVED)
    conflict = (
        when(approval_date.isNull(), when(is_approved_in_log, "approval_not_recorded"))
        .when(decision_date.isNull(), "approval_not_logged")
        .when(~is_approved_in_log, "decided_otherwise")
        .when(decision_date != approval_date, "approved_on_another_day")
    )
    return (
        read_plans(source)
        .join(decisions, "frs_id", "left")
        .where(conflict.isNotNull())
        .select(
            "frs_id",
            "tanggal_disetujui",
            "status",
            col("tanggal").alias("decided_at"),
            conflict.alias("conflict"),
        )
    )


def audit_early_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find plan-section pairs whose cumulative drops exceed their adds at the end of any day."""
    keys = ("frs_id", "kelas_id")
    lines = (
        ParquetSource(spark, source_dir)
        .read(LINES)
        .where(all_not_null(*keys, "tanggal"))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("tanggal")
    return (
        count_actions(lines, *keys, "tanggal")
        .withColumn(
            "surplus", F.sum(col("drops") - col("adds")).over(cumulative_window)
        )
        .where("surplus > 0")
        .groupBy(*keys)
        .agg(
            F.min("tanggal").alias("first_day"), F.max("surplus").alias("surplus_drops")
        )
    )


def _shift_year_to_anchor(event_date: Column, anchor_date: Column) -> Column:
    """Shift a date by whole years to within ``REPAIR_TOLERANCE_DAYS`` of the anchor, or return null."""
    year_diff = year(anchor_date) - year(event_date)
    candidates = (
        add_months(event_date, (year_diff + offset) * 12) for offset in (-1, 0, 1)
    )
    return coalesce(
        *(
            when(F.abs(datediff(c, anchor_date)) <= REPAIR_TOLERANCE_DAYS, c)
            for c in candidates
        )
    )


def wrong_year_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """List dates more than a year from their plan's first log entry, with proposed corrections.

    Loads accept a wrong year such as 2004 or 2204 and assign the row to that term. Rows with
    unknown plans are excluded, since their ID is more likely to be wrong than their date.
    """
    source = ParquetSource(spark, source_dir)
    dates_by_source = {
        spec.name: source.read(spec)
        .select(spec.key, DATE_COLUMNS[spec])
        .toDF("frs_id", "tanggal")
        for spec in (PLANS, LINES, CANCELLATIONS)
    }
    grouped_dates = union_with_labels("source_name", dates_by_source).groupBy(
        "source_name", "frs_id", "tanggal"
    )
    first_log_dates = source.read(DECISION_LOG).groupBy("frs_id")
    first_log_dates = first_log_dates.agg(to_date(F.min("tanggal")).alias("logged_day"))
    first_log_dates = first_log_dates.join(read_plans(source), "frs_id", "left_semi")
    event_date = col("tanggal")
    anchor_date = col("logged_day")
    proposed_date = when(
        ~event_date.isin(*PLACEHOLDER_DATES),
        _shift_year_to_anchor(event_date, anchor_date),
    )
    return (
        lookup_join(
            grouped_dates.agg(count("*").alias("n_rows")),
            first_log_dates,
            "frs_id",
            "inner",
        )
        .where(F.abs(datediff(event_date, anchor_date)) > OUTLIER_THRESHOLD_DAYS)
        .withColumn("proposed_day", proposed_date)
    )
