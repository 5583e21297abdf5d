"""Sparse calendar dimension containing only dates that appear in the source data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from starloom.functions.dates import calendar_attributes, in_calendar_range
from starloom.functions.numbers import flag
from starloom.operators.rows import union_by_name
from starloom.plans.loading import (
    LoadReport,
    filter_new_rows,
    report_load,
    require_empty,
    read_with_batch_number,
    assign_surrogate_keys,
)
from starloom.plans.timeline import EARLIER_LOAD_DATE, filter_activity_until
from starloom.schemas import (
    CANCELLATIONS,
    DATE_COLUMNS,
    DIM_DATE,
    LINES,
    PAYMENTS,
    PLANS,
)
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

CALENDAR_SOURCES = (PLANS, PAYMENTS, LINES, CANCELLATIONS)


def read_activity_dates(source: Source, spec: TableSpec) -> DataFrame:
    """Read an activity table's non-null dates as a single ``tanggal`` column."""
    date_column = col(DATE_COLUMNS[spec])
    return (
        source.read(spec)
        .where(date_column.isNotNull())
        .select(date_column.cast("date").alias("tanggal"))
    )


def build_calendar(
    source: Source, tables: Sequence[TableSpec] = CALENDAR_SOURCES
) -> DataFrame:
    """Return the distinct in-range dates from ``tables`` with their calendar attributes."""
    dates = union_by_name(read_activity_dates(source, spec) for spec in tables).where(
        in_calendar_range("tanggal")
    )
    return dates.distinct().select("tanggal", *calendar_attributes("tanggal"))


def read_date_keys(warehouse: Warehouse) -> DataFrame:
    """Read the surrogate key and date columns of the calendar dimension."""
    return warehouse.read(DIM_DATE).select("waktu_id", "tanggal")


def look_up_dates(warehouse: Warehouse, keys: Sequence[int | None]) -> DataFrame:
    """Look up each key's date, numbered in request order. ``found`` is 0 for null or unknown keys.

    The keys are literals, so the filter is pushed down to the calendar scan.
    """
    key_array = array(*(lit(key) for key in keys)).cast("array<bigint>")
    requests = warehouse.spark.range(1).select(
        posexplode(key_array).alias("at", "waktu_id")
    )
    dates = read_date_keys(warehouse).where(
        col("waktu_id").isin([k for k in keys if k is not None])
    )
    return requests.join(dates, "waktu_id", "left").select(
        (col("at") + 1).alias("request_no"),
        "waktu_id",
        "tanggal",
        flag(col("tanggal").isNotNull()).alias("found"),
    )


@scratch_scope()
def refresh_calendar(
    source: Source, warehouse: Warehouse, tables: Sequence[TableSpec] = CALENDAR_SOURCES
) -> LoadReport:
    """Append missing dates in date order; late-arriving dates get keys above all existing ones.

    Add the decision log to ``tables`` to keep decisions made on dates with no other activity.
    """
    table = warehouse.table(DIM_DATE)
    new_dates = filter_new_rows(build_calendar(source, tables), table, ["tanggal"])
    keyed_dates = assign_surrogate_keys(
        table,
        new_dates,
        ["tanggal"],
        first_day=F.min("tanggal"),
        last_day=F.max("tanggal"),
    )
    return report_load(
        table,
        **keyed_dates.metrics,
        loaded=table.append(keyed_dates.rows) if keyed_dates.size else 0
    )


def load_calendar(
    source: Source, warehouse: Warehouse, tables: Sequence[TableSpec] = CALENDAR_SOURCES
) -> LoadReport:
    """Run the initial calendar load. The table must be empty so that keys follow date order."""
    require_empty(warehouse.table(DIM_DATE))
    return refresh_calendar(source, warehouse, tables)


def load_calendar_in_batches(
    source: Source, warehouse: Warehouse, since: date
) -> LoadReport:
    """Load approval dates up to ``since``, then all other dates; return the first load's report."""
    initial_report = refresh_calendar(
        filter_activity_until(source, since, PLANS), warehouse, [PLANS]
    )
    refresh_calendar(source, warehouse)
    return initial_report


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load of the calendar dimension."""
    warehouse = create_scratch_warehouse(spark)
    load_calendar(ParquetSource(spark, source_dir), warehouse)
    return warehouse.read(DIM_DATE)


def dim_date_incremental(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Load the calendar incrementally in two batches, preserving the first batch's keys."""
    warehouse = create_scratch_warehouse(spark)
    initial_report = load_calendar_in_batches(
        ParquetSource(spark, source_dir), warehouse, since
    )
    return read_with_batch_number(warehouse.table(DIM_DATE), initial_report)


def calendar_key_lookup(
    spark: SparkSession,
    source_dir: str,
    keys: Sequence[int | None] | None = None,
    since: date = EARLIER_LOAD_DATE,
) -> DataFrame:
    """Load the calendar in two batches and look up ``keys``.

    The default keys include boundary, out-of-range, null and duplicate values.
    """
    warehouse = create_scratch_warehouse(spark)
    load_calendar_in_batches(ParquetSource(spark, source_dir), warehouse, since)
    if keys is None:
        max_key = warehouse.table(DIM_DATE).highest()
        keys = [1, 100, max_key, max_key + 1, 0, None, 100]
    return look_up_dates(warehouse, keys)
