"""Point-in-time views of the source, for backfills and for testing a refresh on historical data."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.schemas import (
    ADVISORS,
    ARCHIVE,
    DATE_COLUMNS,
    DECISION_LOG,
    SECTIONS,
    STUDENTS,
)
from starloom.sources.extracts import Source
from starloom.sources.tables import TableSpec

# Default job dates: the load date of the live tables, and that of the previous load.
LOAD_DATE = date(2026, 1, 1)
EARLIER_LOAD_DATE = date(2024, 8, 20)
EARLIER_LOAD_TIME = datetime(2024, 8, 20, 12)

# Maps each archived table to the archive column that holds its key.
ARCHIVE_ID_COLUMNS = {ADVISORS: "dosen_wali_id", STUDENTS: "nrp", SECTIONS: "kelas_id"}


def get_archived_rows(archive_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all archived extracts of a table, with its original columns plus ``snapshot_date``."""
    return archive_df.where(col("tabel") == spec.name).select(
        col(ARCHIVE_ID_COLUMNS[spec]).alias(spec.key),
        *spec.columns[1:],
        col("tanggal_ekstrak").alias("snapshot_date"),
    )


def read_snapshots(source: Source, spec: TableSpec, load_date: date) -> DataFrame:
    """Union a table's snapshots from before ``load_date`` with its live rows, dated ``load_date``."""
    history_df = get_archived_rows(source.read(ARCHIVE), spec).where(
        col("snapshot_date") < load_date
    )
    return history_df.unionByName(
        source.read(spec).withColumn("snapshot_date", lit(load_date))
    )


def with_archived_extracts(
    source: Source, snapshot_date: date, *specs: TableSpec
) -> Source:
    """Override the given tables (default: all archived tables) with their extracts for a date."""
    archive_df = source.read(ARCHIVE).where(col("tanggal_ekstrak") == snapshot_date)
    for spec in specs or ARCHIVE_ID_COLUMNS:
        df = get_archived_rows(archive_df, spec)
        source = source.replacing(
            spec, df.dropna(subset="nrp") if spec is STUDENTS else df
        )
    return source


def filter_activity_until(
    source: Source, cutoff_date: date, *specs: TableSpec
) -> Source:
    """Filter the given tables (default: all activity tables) to rows on or before the cutoff."""
    for spec in specs or DATE_COLUMNS:
        source = source.where(spec, col(DATE_COLUMNS[spec]).cast("date") <= cutoff_date)
    return source


def filter_log_before(source: Source, moment: datetime) -> Source:
    """Filter the decision log to entries before the given wall-clock time."""
    cutoff = lit(moment.isoformat()).cast("timestamp_ntz")
    return source.where(DECISION_LOG, col("tanggal") < cutoff)
