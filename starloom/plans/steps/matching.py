"""Join and lookup steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.numbers import flag
from starloom.functions.text import normalise_upper
from starloom.operators.joins import (
    deduplicated_join,
    lookup_join,
    with_date_keys,
    semi_join,
    anti_join,
)
from starloom.operators.measures import running_totals
from starloom.operators.rows import collapse_duplicates, repeat_rows
from starloom.plans.dimensions.advisors import clean_advisors
from starloom.plans.dimensions.courses import NATURAL_KEY, get_section_natural_keys
from starloom.plans.dimensions.days import read_date_keys, load_calendar
from starloom.plans.dimensions.labels import load_actions
from starloom.plans.facts.cancellations import valid_requests
from starloom.plans.facts.common import build_scratch_star
from starloom.plans.registration import (
    STUDENT_SEMESTER_KEY,
    trim_upper_action,
    aggregate_payments,
    read_plans,
    read_sections,
)
from starloom.plans.timeline import EARLIER_LOAD_DATE, with_archived_extracts
from starloom.schemas import CANCELLATIONS, COURSES, DIM_ACTION, GRADES, LINES
from starloom.sources.extracts import ParquetSource
from starloom.sources.scratch import stage


def sections_with_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each section's course by its raw code; unmatched rows get null title and credits."""
    source = ParquetSource(spark, source_dir)
    return lookup_join(read_sections(source), source.read(COURSES), "kode_mata_kuliah")


def lines_with_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each line to its plan, dropping unmatched lines."""
    source = ParquetSource(spark, source_dir)
    return deduplicated_join(source.read(LINES), read_plans(source), "frs_id", "inner")


def request_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the request and approval date keys of each valid request in the same date dimension."""
    source = ParquetSource(spark, source_dir)
    return with_date_keys(
        repeat_rows(valid_requests(source).drop(*STUDENT_SEMESTER_KEY)),
        read_date_keys(build_scratch_star(source, load_calendar)),
        waktu_pengajuan_id="tanggal_pengajuan",
        waktu_verifikasi_id="tanggal_disetujui",
    )


def line_action_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each line to every matching action dimension row, ignoring case and padding."""
    source = ParquetSource(spark, source_dir)
    actions = build_scratch_star(source, load_actions).read(DIM_ACTION)
    action_keys = actions.select(
        DIM_ACTION.key, normalise_upper("status").alias("folded")
    )
    lines = collapse_duplicates(source.read(LINES)).withColumn(
        "folded", trim_upper_action()
    )
    return repeat_rows(lookup_join(lines, action_keys, "folded").drop("folded"))


def plans_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag paid plans and repeat them per payment, showing how instalments fan out enrolments."""
    source = ParquetSource(spark, source_dir)
    plan_payments = lookup_join(
        read_plans(source), aggregate_payments(source), STUDENT_SEMESTER_KEY
    ).select(
        "frs_id",
        flag(col("payments") > 0).alias("sudah_bayar_flag"),
        coalesce("payments", lit(1)).alias("copies"),
    )
    staged = stage(plan_payments, most=coalesce(F.max("copies"), lit(1)))
    return repeat_rows(staged.rows, "copies", staged.metrics["most"])


def new_advisors(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the advisors whose email is absent from an earlier extract, ignoring case."""
    source = ParquetSource(spark, source_dir)
    previous_advisors = clean_advisors(with_archived_extracts(source, since))
    return anti_join(clean_advisors(source), previous_advisors, ["email"])


def new_mailboxes(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """List the distinct advisor emails that are absent from an earlier extract."""
    return new_advisors(spark, source_dir, since).select("email").distinct()


def new_sections(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the sections absent from an earlier extract, using a null-safe match on code and name."""
    source = ParquetSource(spark, source_dir)
    previous_keys = get_section_natural_keys(with_archived_extracts(source, since))
    return anti_join(get_section_natural_keys(source), previous_keys, NATURAL_KEY)


def plans_with_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row for each plan with at least one cancellation request."""
    source = ParquetSource(spark, source_dir)
    return semi_join(read_plans(source), source.read(CANCELLATIONS), ["frs_id"])


def plans_with_prior_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each plan to the count and sum of its student's grades from earlier semesters."""
    source = ParquetSource(spark, source_dir)
    weights = read_plans(source).withColumn("weight", lit(1))
    totals = running_totals(
        source.read(GRADES), *STUDENT_SEMESTER_KEY, "nilai", weights
    )
    matched = lookup_join(
        read_plans(source),
        totals.where("prior_count > 0"),
        STUDENT_SEMESTER_KEY,
        "inner",
    )
    return matched.select("frs_id", *STUDENT_SEMESTER_KEY, "prior_count", "prior_sum")
