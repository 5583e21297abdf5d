"""Row-level transformation steps that return derived columns alongside the row identifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from starloom.functions import dates, text
from starloom.operators.joins import deduplicated_join
from starloom.operators.scd import mark_current
from starloom.plans.dimensions.days import build_calendar
from starloom.plans.registration import (
    approval_flag,
    read_plans,
    get_section_course_codes,
    read_sections,
)
from starloom.plans.timeline import LOAD_DATE
from starloom.schemas import ADVISORS, COURSES, DECISION_LOG, LINES, STUDENTS
from starloom.sources.extracts import ParquetSource


def section_capacities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each section's capacity by ``kelas_id``, the join key used by plan lines."""
    return read_sections(ParquetSource(spark, source_dir)).select(
        "kelas_id", "kapasitas"
    )


def plans_with_text_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each plan's student number to a string to match the student dimension."""
    return read_plans(ParquetSource(spark, source_dir)).withColumn(
        "nrp", col("nrp").cast("string")
    )


def flagged_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the log entries that the fact tables count as approvals."""
    return (
        ParquetSource(spark, source_dir).read(DECISION_LOG).select("*", approval_flag())
    )


def stamped_sections(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Add SCD validity columns that mark each section as a new, current version."""
    return mark_current(read_sections(ParquetSource(spark, source_dir)), load_date)


def stripped_course_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trimmed course code of each section that has one."""
    return get_section_course_codes(ParquetSource(spark, source_dir))


def folded_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw student email and the lower-case value that is stored."""
    students = ParquetSource(spark, source_dir).read(STUDENTS)
    return students.select("nrp", "email", text.fold_lower("email").alias("cleaned"))


def titled_student_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw student name and the title-cased value that is stored."""
    students = ParquetSource(spark, source_dir).read(STUDENTS)
    return students.select("nrp", "nama", text.proper_case("nama").alias("cleaned"))


def labelled_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the capitalised label used by the action dimension to each plan line."""
    label = text.capitalise(text.strip("action"))
    return ParquetSource(spark, source_dir).read(LINES).withColumn("label", label)


def cleaned_course_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw course title, regardless of length, and the cleaned value that is stored."""
    courses = ParquetSource(spark, source_dir).read(COURSES)
    return courses.select(
        "kode_mata_kuliah", "nama", text.clean_text("nama").alias("cleaned")
    )


def compact_advisor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each advisor name, both raw and as formatted in the advisor dimension."""
    advisors = ParquetSource(spark, source_dir).read(ADVISORS)
    return advisors.select("id", "nama", text.compact_degrees("nama").alias("cleaned"))


def punctuated_advisor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each advisor name, both raw and as formatted in the student dimension."""
    advisors = ParquetSource(spark, source_dir).read(ADVISORS)
    return advisors.select(
        "id", "nama", text.punctuate_degrees("nama").alias("cleaned")
    )


def entries_with_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each log entry with the date used for its date dimension lookup."""
    decision_log = ParquetSource(spark, source_dir).read(DECISION_LOG)
    return decision_log.withColumn("day", to_date("tanggal"))


def decision_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build date dimension rows from the decision log, which is not normally a calendar source."""
    return build_calendar(ParquetSource(spark, source_dir), [DECISION_LOG])


def plans_with_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plan with the year and half-year of its approval."""
    return read_plans(ParquetSource(spark, source_dir)).select(
        "*", *dates.term_columns("tanggal_disetujui")
    )


def entry_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each log entry's offset in whole days from the start of its plan's approval date."""
    source = ParquetSource(spark, source_dir)
    entries = deduplicated_join(source.read(DECISION_LOG), read_plans(source), "frs_id")
    offset_days = dates.whole_days_between(col("tanggal_disetujui"), col("tanggal"))
    return entries.select(
        *DECISION_LOG.columns, coalesce(offset_days, lit(0)).alias("days_after")
    )
