"""Course dimension (SCD Type 2): one row per section, versioned on lecturer or capacity changes."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lower, upper

from starloom.functions.numbers import flag
from starloom.functions.text import clean_text, strip
from starloom.operators.joins import lookup_join, anti_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.rows import (
    first_per_key,
    collapse_duplicates,
    repeat_rows,
    sort_skewed_rows,
)
from starloom.operators.scd import (
    EFFECTIVE_DATE_COLUMN,
    EXPIRATION_DATE_COLUMN,
    find_invalid_versions,
    merge_versions,
    mark_current,
    build_version_history,
)
from starloom.plans.loading import (
    LoadIntegrityError,
    LoadReport,
    append_numbered,
    report_load,
)
from starloom.plans.registration import read_sections
from starloom.plans.timeline import (
    EARLIER_LOAD_DATE,
    LOAD_DATE,
    with_archived_extracts,
    read_snapshots,
)
from starloom.schemas import COURSES, DIM_COURSE, LINES, SECTIONS
from starloom.session import run_concurrently
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import FolderTable, TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

NATURAL_KEY = ("kode_mata_kuliah", "nama_kelas")
TRACKED_COLUMNS = ("dosen", "kapasitas")
LOGGED_COLUMNS = ("nama", "nama_kelas", "dosen")


def clean_section_columns() -> dict[str, Column]:
    """Return column expressions that clean the course code, section name and lecturer."""
    return {
        "kode_mata_kuliah": strip("kode_mata_kuliah"),
        "nama_kelas": upper(clean_text("nama_kelas")),
        "dosen": clean_text("dosen"),
    }


def get_section_natural_keys(source: Source) -> DataFrame:
    """Map each ``kelas_id`` to its natural key in the dimension."""
    return (
        read_sections(source)
        .withColumns(clean_section_columns())
        .select("kelas_id", *NATURAL_KEY)
    )


def clean_sections(sections: DataFrame, source: Source) -> DataFrame:
    """Join course title and credits on the raw course code, then clean the section columns."""
    courses = source.read(COURSES).withColumn("nama", clean_text("nama"))
    return lookup_join(sections, courses, "kode_mata_kuliah").withColumns(
        clean_section_columns()
    )


def find_text_corrections(source: Source) -> DataFrame:
    """Return the distinct values in the logged columns that are changed by text cleaning."""
    sections = source.read(SECTIONS)
    codes = sections.select("kode_mata_kuliah").distinct()
    titles = source.read(COURSES).join(codes, "kode_mata_kuliah", "left_semi")
    raw_values = titles.unpivot([], ["nama"], "column_name", "original").unionByName(
        sections.unpivot([], ["nama_kelas", "dosen"], "column_name", "original")
    )
    cleaned = raw_values.distinct().withColumn("cleaned", clean_text("original"))
    return cleaned.where(col("original") != col("cleaned"))


def get_correction_log(warehouse: Warehouse, column: str) -> FolderTable:
    """Return the CSV table that logs text corrections for a column."""
    spec = TableSpec(f"typo_log_{column}", original="string", cleaned="string")
    return warehouse.findings(spec, as_csv=True)


@scratch_scope()
def log_corrections(source: Source, warehouse: Warehouse) -> int:
    """Overwrite the log of each column that has corrections and return the correction count."""
    column_name = col("column_name")
    counts = {column: count_if(column_name == column) for column in LOGGED_COLUMNS}
    corrections = stage(find_text_corrections(source), **counts)

    def overwrite_log(column: str) -> None:
        get_correction_log(warehouse, column).replace(
            corrections.rows.where(column_name == column)
        )

    corrected_columns = [
        column for column in LOGGED_COLUMNS if corrections.metrics[column]
    ]
    run_concurrently(
        source.spark, *(partial(overwrite_log, column) for column in corrected_columns)
    )
    return corrections.size


def load_courses(
    source: Source, warehouse: Warehouse, load_date: date, log: bool = True
) -> LoadReport:
    """Insert sections with a new course code (case-insensitive), in section id order."""
    table = warehouse.table(DIM_COURSE)
    new_rows = mark_current(clean_sections(source.read(SECTIONS), source), load_date)
    if table.exists():
        join_key = lower("kode_mata_kuliah").alias("code")
        new_rows = anti_join(
            new_rows.select("*", join_key), table.read().select(join_key), ["code"]
        )
    sorted_rows = sort_skewed_rows(
        new_rows, ["id", *NATURAL_KEY, *TRACKED_COLUMNS, "nama", "sks"]
    )
    insert_rows = partial(append_numbered, table, sorted_rows)
    if not log:
        return report_load(table, loaded=insert_rows())
    loaded_count, correction_count = run_concurrently(
        source.spark, insert_rows, partial(log_corrections, source, warehouse)
    )
    return report_load(table, corrections=correction_count, loaded=loaded_count)


@scratch_scope()
def refresh_courses(
    source: Source, warehouse: Warehouse, load_date: date
) -> LoadReport:
    """Apply an SCD Type 2 merge: expire changed sections, then insert new versions and sections.

    Sections are deduplicated by course code and section name, keeping the lowest id. Lecturer and
    capacity are tracked; title and credits are not.
    """
    table = warehouse.table(DIM_COURSE)
    snapshot = first_per_key(
        clean_sections(source.read(SECTIONS), source), NATURAL_KEY, ["id"]
    )
    merge_result = merge_versions(
        table.read(), snapshot, NATURAL_KEY, TRACKED_COLUMNS, load_date
    )
    if merge_result.inserted:
        table.replace(merge_result.table)
    return report_load(
        table, expired=merge_result.retired, inserted=merge_result.inserted
    )


def build_course_versions(source: Source, load_date: date) -> DataFrame:
    """Build each section's version history from the archived extracts and the live table."""
    snapshots = read_snapshots(source, SECTIONS, load_date).withColumnRenamed(
        "snapshot_date", EFFECTIVE_DATE_COLUMN
    )
    deduplicated = first_per_key(
        clean_sections(snapshots, source),
        [*NATURAL_KEY, EFFECTIVE_DATE_COLUMN],
        ["id", *TRACKED_COLUMNS, "nama", "sks"],
    )
    return build_version_history(deduplicated, NATURAL_KEY, TRACKED_COLUMNS)


@scratch_scope()
def rebuild_course_history(
    source: Source, warehouse: Warehouse, load_date: date
) -> LoadReport:
    """Overwrite the dimension with its full, validated version history.

    Surrogate keys change, so the fact tables must be reloaded too.
    """
    table = warehouse.table(DIM_COURSE)
    sort_columns = [EFFECTIVE_DATE_COLUMN, *NATURAL_KEY]
    versions = assign_sequential_keys(
        build_course_versions(source, load_date), DIM_COURSE.key, order_by=sort_columns
    ).rows
    if not find_invalid_versions(versions, NATURAL_KEY).isEmpty():
        raise LoadIntegrityError("the rebuilt course versions overlap or leave gaps")
    return report_load(table, loaded=table.replace(versions))


def dim_course(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Run the initial load of the course dimension and log text corrections."""
    warehouse = create_scratch_warehouse(spark)
    load_courses(ParquetSource(spark, source_dir), warehouse, load_date)
    return warehouse.read(DIM_COURSE)


def dim_course_insert_missing(
    spark: SparkSession,
    source_dir: str,
    since: date = EARLIER_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Insert missing courses into an earlier course dimension, flagging them as ``inserted``."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_report = load_courses(
        with_archived_extracts(source, since, SECTIONS), warehouse, since, log=False
    )
    load_courses(source, warehouse, load_date, log=False)
    inserted_flag = flag(col("mata_kuliah_id") > initial_report["loaded"])
    return warehouse.read(DIM_COURSE).withColumn("inserted", inserted_flag)


def dim_course_incremental(
    spark: SparkSession,
    source_dir: str,
    since: date = EARLIER_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Incrementally refresh an earlier course dimension, keeping expired versions."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    load_courses(
        with_archived_extracts(source, since, SECTIONS), warehouse, since, log=False
    )
    refresh_courses(source, warehouse, load_date)
    return warehouse.read(DIM_COURSE)


def dim_course_history(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Rebuild the course dimension with the full history from the archive."""
    warehouse = create_scratch_warehouse(spark)
    rebuild_course_history(ParquetSource(spark, source_dir), warehouse, load_date)
    return warehouse.read(DIM_COURSE)


def line_version_as_of(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Join each plan line to its section's lecturer and capacity as of the line's date."""
    source = ParquetSource(spark, source_dir)
    versions = lookup_join(
        get_section_natural_keys(source),
        build_course_versions(source, load_date),
        NATURAL_KEY,
        "inner",
        nulls_match=True,
    ).select(
        col("kelas_id").alias("section"),
        EFFECTIVE_DATE_COLUMN,
        EXPIRATION_DATE_COLUMN,
        *TRACKED_COLUMNS,
    )
    line_date = col("tanggal")
    is_effective = (col(EFFECTIVE_DATE_COLUMN) <= line_date) & (
        line_date < col(EXPIRATION_DATE_COLUMN)
    )
    section_matches = col("kelas_id") == col("section")
    distinct_lines = collapse_duplicates(source.read(LINES))
    lines = repeat_rows(
        distinct_lines.join(versions, section_matches & is_effective, "left")
    )
    return lines.select(
        *LINES.columns,
        col(EFFECTIVE_DATE_COLUMN).alias("version_date"),
        *TRACKED_COLUMNS,
    )
