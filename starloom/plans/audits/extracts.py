"""Pre-load audits of the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from starloom.functions.dates import in_calendar_range
from starloom.functions.text import fold_lower, normalise_upper, strip
from starloom.operators.quality import (
    column_profile,
    orphan_counts,
    repeated_key_counts,
)
from starloom.operators.rows import union_with_labels
from starloom.operators.scd import build_change_feed
from starloom.plans.dimensions.courses import (
    LOGGED_COLUMNS,
    get_correction_log,
    log_corrections,
)
from starloom.plans.dimensions.days import CALENDAR_SOURCES, read_activity_dates
from starloom.plans.timeline import ARCHIVE_ID_COLUMNS, LOAD_DATE, read_snapshots
from starloom.schemas import (
    ADVISORS,
    CANCELLATIONS,
    COURSES,
    DATE_COLUMNS,
    DECISION_LOG,
    DEPARTMENTS,
    GRADES,
    LINES,
    PAYMENTS,
    PLANS,
    SECTIONS,
    SOURCE_TABLES,
    STUDENTS,
)
from starloom.sources.extracts import ParquetSource
from starloom.sources.warehouse import create_scratch_warehouse

# Foreign keys as (table, column, parent); each references the parent's first column.
FOREIGN_KEYS = (
    (STUDENTS, "jurusan_id", DEPARTMENTS),
    (STUDENTS, "dosen_wali_id", ADVISORS),
    (SECTIONS, "kode_mata_kuliah", COURSES),
    (LINES, "kelas_id", SECTIONS),
    (PLANS, "nrp", STUDENTS),
    (GRADES, "nrp", STUDENTS),
    (PAYMENTS, "nrp", STUDENTS),
    (LINES, "frs_id", PLANS),
    (DECISION_LOG, "frs_id", PLANS),
    (CANCELLATIONS, "frs_id", PLANS),
)

SAMPLE_DAYS = 5


def audit_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log and return the corrections that cleaning makes to course, section and lecturer names."""
    warehouse = create_scratch_warehouse(spark)
    log_corrections(ParquetSource(spark, source_dir), warehouse)
    logs = {
        column: get_correction_log(warehouse, column).read()
        for column in LOGGED_COLUMNS
    }
    return union_with_labels("column_name", logs)


def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned foreign keys, which a load would turn into null keys or dropped rows."""
    read = ParquetSource(spark, source_dir).read
    counts = {
        f"{child.name}.{column}": orphan_counts(
            read(child), column, read(parent), parent.key
        )
        for child, column, parent in FOREIGN_KEYS
    }
    return union_with_labels("reference_name", counts)


def audit_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate business keys, which cause join fan-out or lose rows to deduplication."""
    read = ParquetSource(spark, source_dir).read
    business_keys = {
        ADVISORS: [fold_lower("email")],
        STUDENTS: ["nrp"],
        SECTIONS: [strip("kode_mata_kuliah"), normalise_upper("nama_kelas")],
        PLANS: ["nrp", "semester"],
        PAYMENTS: ["nrp", "semester"],
        CANCELLATIONS: ["frs_id"],
        DECISION_LOG: ["frs_id", "tanggal"],
        LINES: ["frs_id", "kelas_id", "tanggal"],
    }
    counts = {
        spec.name: repeated_key_counts(read(spec), key)
        for spec, key in business_keys.items()
    }
    return union_with_labels("table_name", counts)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column for nulls, distinct values, padding and length."""
    read = ParquetSource(spark, source_dir).read
    profiles = {spec.name: column_profile(read(spec)) for spec in SOURCE_TABLES}
    return union_with_labels("table_name", profiles)


def audit_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each dated table's distinct dates with those the date dimension would contain."""
    source = ParquetSource(spark, source_dir)
    dates_by_source = {
        spec.name: read_activity_dates(source, spec) for spec in DATE_COLUMNS
    }
    dates = (
        union_with_labels("source_name", dates_by_source).distinct().groupBy("tanggal")
    )
    dates = dates.agg(collect_set("source_name").alias("names"))
    has_calendar_source = arrays_overlap(
        "names", lit([spec.name for spec in CALENDAR_SOURCES])
    )
    in_calendar = has_calendar_source & in_calendar_range("tanggal")
    source_names = when(in_calendar, array_append("names", "calendar")).otherwise(
        col("names")
    )
    row_number = F.row_number().over(
        Window.partitionBy("source_name").orderBy("tanggal")
    )
    coverage = dates.select(
        explode(source_names).alias("source_name"),
        "tanggal",
        (~in_calendar).alias("missing"),
    ).withColumn("sample", when(row_number <= SAMPLE_DAYS, col("tanggal")))
    all_sources = spark.range(1).select(
        explode(lit([*dates_by_source, "calendar"])).alias("source_name")
    )
    samples = sort_array(collect_list("sample")).cast("array<string>")
    return (
        coverage.unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            count("tanggal").alias("distinct_days"),
            count_if("missing").alias("missing_days"),
            F.min("tanggal").alias("first_day"),
            F.max("tanggal").alias("last_day"),
            array_join(samples, ",").alias("sample_days"),
        )
    )


def snapshot_change_feed(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Derive inserts, updates and deletes from consecutive extracts; loads do not detect deletes."""
    source = ParquetSource(spark, source_dir)
    feeds = {
        spec.name: build_change_feed(
            read_snapshots(source, spec, load_date).withColumnRenamed(
                spec.key, "member_id"
            ),
            "member_id",
            "snapshot_date",
            load_date,
        )
        for spec in ARCHIVE_ID_COLUMNS
    }
    return union_with_labels("tabel", feeds)
