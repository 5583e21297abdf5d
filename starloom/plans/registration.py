"""Course registration views and column expressions shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, upper, when

from starloom.functions.dates import in_calendar_range, term_columns
from starloom.functions.numbers import flag, round_half_even, sum_if
from starloom.functions.text import collapse_whitespace, normalise_upper, strip
from starloom.operators.joins import lookup_join, size_aware_join
from starloom.operators.measures import prior_mean
from starloom.operators.rows import (
    collapse_hot_key_duplicates,
    latest_per_key,
    repartition_for_fanout,
)
from starloom.schemas import (
    CANCELLATIONS,
    COURSES,
    GRADES,
    LINES,
    PAYMENTS,
    PLANS,
    SECTIONS,
)
from starloom.sources.extracts import Source
from starloom.sources.sizing import fits_broadcast

ADD = "ADD"
DROP = "DROP"
APPROVED = "DISETUJUI"
STATUSES = ("DIAJUKAN", APPROVED, "DITOLAK", "MENUNGGU", "PERLU REVISI")
UNKNOWN_STATUS = "UNKNOWN"
MAX_GRADE = 4.0

STUDENT_SEMESTER_KEY = ("nrp", "semester")


def trim_upper_action() -> Column:
    """Return a plan line's action, trimmed and upper-cased."""
    return normalise_upper("action", usual=(ADD, DROP))


def trim_upper_status() -> Column:
    """Return a log entry's status, trimmed and upper-cased."""
    return normalise_upper("status", usual=STATUSES)


def normalise_status() -> Column:
    """Normalise the case and whitespace of a log status, mapping null and empty to ``UNKNOWN``."""
    status = coalesce(col("status"), lit(""))
    normalised = regexp_replace(
        collapse_whitespace(normalise_upper(status)), r"\A\z", UNKNOWN_STATUS
    )
    return when(status.isin(*STATUSES), status).otherwise(normalised)


def approval_flag() -> Column:
    """Build the ``is_frs_disetujui`` fact column. Matching ignores case but does not trim."""
    return flag(upper("status") == APPROVED).alias("is_frs_disetujui")


def drop_flag() -> Column:
    """Build the ``is_drop`` fact column. Matching ignores case but does not trim."""
    return flag(upper("action") == DROP).alias("is_drop")


def round_mean_grade(mean: Column) -> Column:
    """Build the ``ipk_terakhir`` fact column: the mean grade to two decimals, or 0 if null."""
    return coalesce(round_half_even(mean), lit(0.0)).alias("ipk_terakhir")


def read_plans(source: Source) -> DataFrame:
    """Read the study plans, renaming ``id`` to the join key ``frs_id``."""
    return source.read(PLANS).withColumnRenamed("id", "frs_id")


def read_sections(source: Source) -> DataFrame:
    """Read the sections, renaming ``id`` to the join key ``kelas_id``."""
    return source.read(SECTIONS).withColumnRenamed("id", "kelas_id")


def join_section_lookup(
    lines: DataFrame,
    lookup: DataFrame,
    source: Source,
    how: str = "left",
    by_plan: bool = False,
) -> DataFrame:
    """Join lines to a narrow per-section ``lookup``; ``by_plan`` partitions the lines by plan."""
    section_count = source.read(SECTIONS).count()
    if not fits_broadcast(lines.sparkSession, section_count):
        # A skewed section can only be split by map task, so repartition to get more map tasks.
        lines = repartition_for_fanout(lines, "frs_id")
    return size_aware_join(
        lines, lookup, section_count, "kelas_id", how, "frs_id" if by_plan else None
    )


def get_plan_terms(source: Source) -> DataFrame:
    """Return the term of each plan whose approval date is within the calendar range."""
    approved_plans = read_plans(source).where(in_calendar_range("tanggal_disetujui"))
    return approved_plans.select("frs_id", *term_columns("tanggal_disetujui"))


def get_section_course_codes(source: Source) -> DataFrame:
    """Return each section's trimmed course code, excluding sections with a null code."""
    course_code = strip("kode_mata_kuliah").alias("kode_mata_kuliah")
    return (
        read_sections(source)
        .where(col("kode_mata_kuliah").isNotNull())
        .select("kelas_id", course_code)
    )


def get_section_credits(source: Source) -> DataFrame:
    """Look up each section's credits (``sks``) by exact raw course code; null if unmatched."""
    courses = source.read(COURSES).select("kode_mata_kuliah", "sks")
    return lookup_join(read_sections(source), courses, "kode_mata_kuliah").select(
        "kelas_id", "sks"
    )


def get_course_lines(source: Source) -> DataFrame:
    """Return the lines that have a plan id, inner-joined to their section's course code.

    Duplicate lines on hot keys are collapsed into one row with a ``copies`` count.
    """
    lines = collapse_hot_key_duplicates(
        source.read(LINES).where(col("frs_id").isNotNull()), "frs_id"
    )
    return lookup_join(lines, get_section_course_codes(source), "kelas_id", "inner")


def get_course_adds(source: Source) -> DataFrame:
    """Return the ADD lines from ``get_course_lines`` that have a non-null date."""
    return get_course_lines(source).where(
        col("tanggal").isNotNull() & (trim_upper_action() == ADD)
    )


def count_actions(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``adds`` and ``drops`` per key, ignoring other actions.

    Lines are weighted by ``copies`` if that column is present.
    """
    add_drop_lines = lines.withColumn("action", trim_upper_action()).where(
        col("action").isin(ADD, DROP)
    )
    weight = col("copies") if "copies" in lines.columns else lit(1)
    return add_drop_lines.groupBy(*keys).agg(
        sum_if(col("action") == ADD, weight).alias("adds"),
        sum_if(col("action") == DROP, weight).alias("drops"),
    )


def count_course_actions(source: Source) -> DataFrame:
    """Count ``adds`` and ``drops`` per plan and course.

    Most groups contain a single line, so the lines are repartitioned before aggregating. This way
    the task that joins a skewed section does not also hold a partial aggregate for each line.
    """
    keys = ("frs_id", "kode_mata_kuliah")
    return count_actions(repartition_for_fanout(get_course_lines(source), *keys), *keys)


def get_latest_decisions(log: DataFrame) -> DataFrame:
    """Return the latest log entry for each plan.

    A null timestamp counts as the latest. Ties are broken by status in descending order.
    """
    entries = log.where(col("frs_id").isNotNull())
    return latest_per_key(
        entries, ["frs_id"], [col("tanggal").isNull(), "tanggal", "status"]
    )


def aggregate_payments(source: Source) -> DataFrame:
    """Return the number of ``payments`` and the ``first_paid_day`` per student and semester."""
    return (
        source.read(PAYMENTS)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            count("*").alias("payments"), F.min("tanggal_bayar").alias("first_paid_day")
        )
    )


def aggregate_cancellations(source: Source) -> DataFrame:
    """Return the number of cancellation ``requests`` and the earliest ``cancel_day`` per plan."""
    return (
        source.read(CANCELLATIONS)
        .groupBy("frs_id")
        .agg(
            count("*").alias("requests"), F.min("tanggal_pengajuan").alias("cancel_day")
        )
    )


def read_valid_grades(source: Source) -> DataFrame:
    """Read the grades between 0 and 4, excluding those entered on another scale."""
    return source.read(GRADES).where(col("nilai").between(0, MAX_GRADE))


def with_prior_grade(df: DataFrame, source: Source) -> DataFrame:
    """Add ``ipk_terakhir``, the student's mean grade over all earlier semesters, to each row."""
    prior_means = prior_mean(source.read(GRADES), df, *STUDENT_SEMESTER_KEY, "nilai")
    return lookup_join(df, prior_means, STUDENT_SEMESTER_KEY).select(
        *df.columns, round_mean_grade(col("mean"))
    )
