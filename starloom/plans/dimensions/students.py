"""The student dimension (SCD Type 1): surrogate keys are stable and attributes are overwritten."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from starloom.functions.numbers import flag
from starloom.functions.text import fold_lower, is_email, proper_case, punctuate_degrees
from starloom.operators.joins import lookup_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.rows import first_per_key
from starloom.operators.scd import (
    EFFECTIVE_DATE_COLUMN,
    column_diff,
    overwrite_columns,
    build_version_history,
)
from starloom.plans.loading import LoadReport, report_load
from starloom.plans.timeline import (
    EARLIER_LOAD_DATE,
    LOAD_DATE,
    with_archived_extracts,
    read_snapshots,
)
from starloom.schemas import ADVISORS, DEPARTMENTS, DIM_STUDENT, STUDENTS
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

ATTRIBUTES = ("nama", "email", "nama_jurusan", "nama_dosen_wali")

STUDENT_CHANGES = TableSpec(
    "student_changes",
    nrp="string",
    column_name="string",
    old_value="string",
    new_value="string",
)
KEY_CONFLICTS = TableSpec(
    "student_key_conflicts",
    mahasiswa_id="bigint",
    conflict="int",
    nrp_lama="string",
    nama_lama="string",
    nrp_baru="string",
    nama_baru="string",
)
DIM_STUDENT_HISTORY = TableSpec(
    "dim_student_history",
    version_id="bigint",
    nrp="bigint",
    jurusan_id="bigint",
    dosen_wali_id="bigint",
    row_effective_date="date",
    row_expiration_date="date",
    current_row_flag="string",
)


def _cast_student_number() -> Column:
    return col("nrp").try_cast("bigint")


def clean_students(source: Source) -> DataFrame:
    """Return one cleaned row per student number that has a valid email, with ``nrp`` as a string.

    Emails are validated before deduplication so an invalid duplicate cannot displace a valid row.
    """
    departments = source.read(DEPARTMENTS).withColumn(
        "nama_jurusan", proper_case("nama_jurusan")
    )
    advisors = source.read(ADVISORS).select(
        col("id").alias("dosen_wali_id"),
        punctuate_degrees("nama").alias("nama_dosen_wali"),
    )
    students = lookup_join(
        source.read(STUDENTS).where(is_email("email")), departments, "jurusan_id"
    )
    students = lookup_join(
        students, first_per_key(advisors, ["dosen_wali_id"]), "dosen_wali_id"
    )
    cleaned = students.select(
        col("nrp").cast("string"),
        proper_case("nama").alias("nama"),
        fold_lower("email").alias("email"),
        "nama_jurusan",
        "nama_dosen_wali",
    )
    return first_per_key(cleaned, ["nrp"], ATTRIBUTES)


def read_student_keys(warehouse: Warehouse) -> DataFrame:
    """Map student numbers, cast to the source data type, to their ``mahasiswa_id``."""
    return warehouse.read(DIM_STUDENT).select(
        _cast_student_number().alias("nrp"), "mahasiswa_id"
    )


def find_key_conflicts(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each batch row with a conflict flag and any existing student with the same key."""
    old = existing.select(
        "mahasiswa_id",
        lit(1).alias("conflict"),
        col("nrp").alias("nrp_lama"),
        col("nama").alias("nama_lama"),
    )
    new = batch.withColumnsRenamed({"nrp": "nrp_baru", "nama": "nama_baru"})
    return (
        new.join(old, "mahasiswa_id", "left")
        .fillna(0, "conflict")
        .select(KEY_CONFLICTS.columns)
    )


@scratch_scope()
def load_students(source: Source, warehouse: Warehouse) -> LoadReport:
    """Load the students with sequential surrogate keys starting at 1.

    If any key already exists, nothing is loaded and the batch is written to a findings table.
    """
    table = warehouse.table(DIM_STUDENT)
    batch = assign_sequential_keys(
        clean_students(source), "mahasiswa_id", order_by=[_cast_student_number()]
    )
    in_batch_key_range = col("mahasiswa_id").between(1, batch.size)
    conflict_count = (
        table.read().where(in_batch_key_range).count() if table.exists() else 0
    )
    if conflict_count:
        warehouse.findings(KEY_CONFLICTS).replace(
            find_key_conflicts(batch.rows, table.read())
        )
    return report_load(
        table,
        conflicts=conflict_count,
        loaded=0 if conflict_count else table.append(batch.rows),
    )


@scratch_scope()
def refresh_students(
    source: Source, warehouse: Warehouse, insert_new: bool = False
) -> LoadReport:
    """Overwrite changed attributes and record their old and new values in a findings table.

    New students are inserted only with ``insert_new``; otherwise their facts get a null key.
    """
    table = warehouse.table(DIM_STUDENT)
    existing = table.read()
    snapshot = stage(clean_students(source)).rows
    changes = stage(column_diff(existing, snapshot, ["nrp"], ATTRIBUTES))
    refreshed = overwrite_columns(existing, snapshot, ["nrp"], ATTRIBUTES)
    inserted_count = 0
    if insert_new:
        new_students = snapshot.join(existing, "nrp", "left_anti")
        inserts = assign_sequential_keys(
            new_students, "mahasiswa_id", table.highest(), [_cast_student_number()]
        )
        refreshed = refreshed.unionByName(inserts.rows)
        inserted_count = inserts.size
    if changes.size:
        warehouse.findings(STUDENT_CHANGES).replace(changes.rows)
    if changes.size or inserted_count:
        table.replace(refreshed)
    return report_load(table, changed_values=changes.size, inserted=inserted_count)


@scratch_scope()
def rebuild_student_history(
    source: Source, warehouse: Warehouse, load_date: date
) -> LoadReport:
    """Rebuild the SCD Type 2 history of department and advisor, which a refresh does not retain."""
    table = warehouse.table(DIM_STUDENT_HISTORY)
    tracked_columns = ["jurusan_id", "dosen_wali_id"]
    snapshots = read_snapshots(source, STUDENTS, load_date).dropna(subset="nrp")
    snapshots = snapshots.select(
        "nrp", *tracked_columns, col("snapshot_date").alias(EFFECTIVE_DATE_COLUMN)
    )
    versions = build_version_history(
        first_per_key(snapshots, ["nrp", EFFECTIVE_DATE_COLUMN]),
        ["nrp"],
        tracked_columns,
    )
    keyed_versions = assign_sequential_keys(
        versions, "version_id", order_by=[EFFECTIVE_DATE_COLUMN, "nrp"]
    )
    return report_load(table, loaded=table.replace(keyed_versions.rows))


def dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load of the student dimension."""
    warehouse = create_scratch_warehouse(spark)
    load_students(ParquetSource(spark, source_dir), warehouse)
    return warehouse.read(DIM_STUDENT)


def _refresh_since(source: Source, since: date, insert_new: bool) -> DataFrame:
    """Return the refreshed dimension with a ``changed`` column, which is null for inserted rows."""
    warehouse = create_scratch_warehouse(source.spark)
    load_students(with_archived_extracts(source, since), warehouse)
    before = warehouse.read(DIM_STUDENT).select(
        "mahasiswa_id", struct(*ATTRIBUTES).alias("was")
    )
    refresh_students(source, warehouse, insert_new)
    after = warehouse.read(DIM_STUDENT).join(before, "mahasiswa_id", "left")
    return after.withColumn("changed", struct(*ATTRIBUTES) != col("was"))


def dim_student_incremental(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Refresh an earlier student dimension in place and flag changed rows as ``updated``."""
    after = _refresh_since(ParquetSource(spark, source_dir), since, insert_new=False)
    return after.select(*DIM_STUDENT.columns, flag(col("changed")).alias("updated"))


def dim_student_upsert(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Upsert current students into an earlier student dimension and report each row's outcome."""
    source = ParquetSource(spark, source_dir)
    current_students = clean_students(source).select("nrp", lit(True).alias("live"))
    after = _refresh_since(source, since, insert_new=True).join(
        current_students, "nrp", "left"
    )
    outcome = (
        when(col("changed").isNull(), "inserted")
        .when(col("live").isNull(), "absent")
        .when(col("changed"), "updated")
        .otherwise("kept")
    )
    return after.select(*DIM_STUDENT.columns, outcome.alias("outcome"))


def dim_student_history(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Rebuild each student's department and advisor history from the archived extracts."""
    warehouse = create_scratch_warehouse(spark)
    rebuild_student_history(ParquetSource(spark, source_dir), warehouse, load_date)
    return warehouse.read(DIM_STUDENT_HISTORY)


def student_column_diff(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Return the old and new value of each attribute that a student refresh would overwrite."""
    source = ParquetSource(spark, source_dir)
    before = clean_students(with_archived_extracts(source, since))
    return column_diff(before, clean_students(source), ["nrp"], ATTRIBUTES)


def audit_key_conflicts(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Rerun the initial load on a populated student dimension and report key conflicts."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    load_students(with_archived_extracts(source, since), warehouse)
    before = warehouse.read(DIM_STUDENT)
    if load_students(source, warehouse)["conflicts"]:
        return warehouse.findings(KEY_CONFLICTS).read()
    return find_key_conflicts(warehouse.read(DIM_STUDENT).exceptAll(before), before)
