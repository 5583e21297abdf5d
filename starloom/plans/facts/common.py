"""Shared helpers for fact loads: dimension setup, key lookups and high-water marks."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from starloom.operators.joins import lookup_join, size_aware_join
from starloom.plans.dimensions.courses import load_courses
from starloom.plans.dimensions.days import read_date_keys
from starloom.plans.loading import LoadReport
from starloom.plans.registration import read_sections
from starloom.plans.timeline import LOAD_DATE
from starloom.schemas import DATE_COLUMNS, DIM_COURSE
from starloom.session import run_concurrently
from starloom.sources.extracts import Source
from starloom.sources.tables import Table, TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

logger = logging.getLogger(__name__)

LoadFunction = Callable[[Source, Warehouse], LoadReport]

# Composite key that the enrolment and add/drop refreshes use to detect already loaded rows.
FACT_DEDUP_KEY = ("mahasiswa_id", "mata_kuliah_id", "waktu_id")

load_scratch_courses = partial(load_courses, load_date=LOAD_DATE, log=False)


def build_scratch_star(source: Source, *loaders: LoadFunction) -> Warehouse:
    """Create a scratch warehouse and populate it by running independent loaders concurrently."""
    warehouse = create_scratch_warehouse(source.spark)
    run_concurrently(
        source.spark, *(partial(loader, source, warehouse) for loader in loaders)
    )
    return warehouse


def get_section_course_keys(source: Source, warehouse: Warehouse) -> DataFrame:
    """Look up each section's ``course_key`` and ``course_rows`` by raw code; null if unmatched.

    ``course_key`` is the code's lowest surrogate key, used as a fixed-width substitute for the code.
    """
    keys_by_code = warehouse.read(DIM_COURSE).groupBy("kode_mata_kuliah")
    keys_by_code = keys_by_code.agg(
        F.min(DIM_COURSE.key).alias("course_key"), count("*").alias("course_rows")
    )
    sections = lookup_join(read_sections(source), keys_by_code, "kode_mata_kuliah")
    return sections.select("kelas_id", "course_key", "course_rows")


def explode_course_rows(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fan out each row to all dimension rows for its code, with a zero-based ``course_rank``."""
    course_dim = warehouse.read(DIM_COURSE)
    code_window = Window.partitionBy("kode_mata_kuliah").orderBy(DIM_COURSE.key)
    courses = course_dim.dropna(subset="kode_mata_kuliah").select(
        F.min(DIM_COURSE.key).over(code_window).alias("course_key"),
        DIM_COURSE.key,
        "sks",
        (row_number().over(code_window) - 1).alias("course_rank"),
    )
    return size_aware_join(df, courses, course_dim.count(), "course_key").fillna(
        0, "course_rank"
    )


def filter_new_fact_rows(df: DataFrame, fact: Table) -> DataFrame:
    """Return the rows whose ``FACT_DEDUP_KEY`` is not already in the fact table.

    The anti join is null-safe: nulls are coalesced to 0, which is never a valid key. Existing keys
    are shuffled once for both deduplication and the join. Collapse duplicate input rows first,
    since this join does not split skewed partitions.
    """
    key_exprs = [f"coalesce({key}, 0) AS _{key}" for key in FACT_DEDUP_KEY]
    existing_keys = fact.read().selectExpr(*key_exprs).distinct()
    join_condition = " AND ".join(
        f"coalesce({key}, 0) = _{key}" for key in FACT_DEDUP_KEY
    )
    return df.join(existing_keys, expr(join_condition), "left_anti")


def get_high_water_mark(
    warehouse: Warehouse, fact: TableSpec, date_key: str
) -> date | None:
    """Return the date of the fact table's highest date key, or ``None`` if the table is empty."""
    max_date_key = warehouse.read(fact).agg(F.max(date_key).alias("waktu_id"))
    date_row = read_date_keys(warehouse).join(max_date_key, "waktu_id").first()
    return date_row["tanggal"] if date_row else None


def warn_if_future_mark(
    fact: TableSpec, high_water_mark: date | None, load_date: date
) -> None:
    if high_water_mark and high_water_mark > load_date:
        logger.warning(
            "%s resumes after %s, which is past the load date %s, so nothing dated up to then "
            "will load; set skip_future_marks to resume from the last day up to the load date",
            fact.name,
            high_water_mark,
            load_date,
        )


def get_resume_date(
    warehouse: Warehouse,
    fact: TableSpec,
    date_key: str,
    load_date: date,
    skip_future_marks: bool,
) -> date | None:
    """Return the date after which an incremental load resumes, warning if it is after ``load_date``.

    A single mistyped year can push the high-water mark past all valid dates. With
    ``skip_future_marks``, return the latest loaded date on or before ``load_date`` instead.
    """
    if skip_future_marks:
        loaded_keys = (
            warehouse.read(fact).select(col(date_key).alias("waktu_id")).distinct()
        )
        loaded_dates = (
            read_date_keys(warehouse)
            .where(col("tanggal") <= load_date)
            .join(loaded_keys, "waktu_id")
        )
        return loaded_dates.agg(F.max("tanggal")).first()[0]
    high_water_mark = get_high_water_mark(warehouse, fact, date_key)
    warn_if_future_mark(fact, high_water_mark, load_date)
    return high_water_mark


def filter_after_high_water_mark(
    source: Source, spec: TableSpec, high_water_mark: date | None
) -> Source:
    """Filter a source table to rows dated after the high-water mark, if there is one.

    The high-water mark is a literal, which allows predicate pushdown.
    """
    if high_water_mark is None:
        return source
    return source.where(spec, col(DATE_COLUMNS[spec]).cast("date") > high_water_mark)
