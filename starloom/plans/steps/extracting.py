"""Steps that read, filter and write rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import in_calendar_range
from starloom.functions.text import is_email
from starloom.operators.joins import deduplicated_join, anti_join
from starloom.operators.rows import union_with_labels
from starloom.plans.dimensions.courses import (
    NATURAL_KEY,
    get_correction_log,
    log_corrections,
)
from starloom.plans.dimensions.days import (
    CALENDAR_SOURCES,
    build_calendar,
    read_activity_dates,
)
from starloom.plans.facts.common import load_scratch_courses, build_scratch_star
from starloom.plans.registration import ADD, read_plans
from starloom.schemas import (
    CANCELLATIONS,
    DIM_COURSE,
    DIM_DATE,
    LINES,
    PAYMENTS,
    STUDENTS,
)
from starloom.sources.extracts import ParquetSource
from starloom.sources.warehouse import create_scratch_warehouse


def typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the plan lines with their declared schema, failing if a column is missing."""
    source = ParquetSource(spark, source_dir)
    source.require([LINES])
    return source.read(LINES)


def payment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read only the date of each payment that has one, as the date dimension load does."""
    return read_activity_dates(ParquetSource(spark, source_dir), PAYMENTS)


def activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the activity dates of all calendar sources, labelled with the source table name."""
    source = ParquetSource(spark, source_dir)
    return union_with_labels(
        "source_name",
        {t.name: read_activity_dates(source, t) for t in CALENDAR_SOURCES},
    )


def stored_section_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the course dimension, and read back only the natural keys that a refresh compares."""
    warehouse = build_scratch_star(
        ParquetSource(spark, source_dir), load_scratch_courses
    )
    return warehouse.read(DIM_COURSE).select(*NATURAL_KEY)


def days_to_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates that a refresh would insert when the date dimension does not exist yet."""
    dates = build_calendar(ParquetSource(spark, source_dir)).select("tanggal")
    return anti_join(dates, create_scratch_warehouse(spark).read(DIM_DATE), ["tanggal"])


def copied_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the payments to a warehouse table that does not exist yet, and read them back."""
    table = create_scratch_warehouse(spark).table(PAYMENTS)
    table.append(ParquetSource(spark, source_dir).read(PAYMENTS))
    return table.read()


def lecturer_correction_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the text correction logs as CSV, and read back the lecturer log."""
    warehouse = create_scratch_warehouse(spark)
    log_corrections(ParquetSource(spark, source_dir), warehouse)
    return get_correction_log(warehouse, "dosen").read()


def credited_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter to lines whose action is exactly ADD, which count towards a plan's credits."""
    return ParquetSource(spark, source_dir).read(LINES).where(col("action") == ADD)


def reachable_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter to students whose email passes the student dimension's validation."""
    return ParquetSource(spark, source_dir).read(STUDENTS).where(is_email("email"))


def dated_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter to cancellation requests with non-null request and approval dates."""
    source = ParquetSource(spark, source_dir)
    requests = deduplicated_join(
        source.read(CANCELLATIONS), read_plans(source), "frs_id"
    )
    return requests.dropna(subset=["tanggal_pengajuan", "tanggal_disetujui"])


def plausible_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter to payments dated within the calendar range."""
    return (
        ParquetSource(spark, source_dir)
        .read(PAYMENTS)
        .where(in_calendar_range("tanggal_bayar"))
    )
