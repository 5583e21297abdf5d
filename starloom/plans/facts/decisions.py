"""Fact tables with exactly one row per study plan."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from starloom.functions.dates import in_calendar_range
from starloom.operators.joins import lookup_join
from starloom.operators.scd import upsert
from starloom.plans.dimensions.advisors import advisor_keys, load_advisors
from starloom.plans.dimensions.students import (
    load_students,
    refresh_students,
    read_student_keys,
)
from starloom.plans.facts.approvals import sum_added_credits
from starloom.plans.facts.common import build_scratch_star
from starloom.plans.loading import LoadReport, report_load, require_empty
from starloom.plans.registration import (
    approval_flag,
    get_latest_decisions,
    read_plans,
    get_section_credits,
)
from starloom.plans.timeline import (
    EARLIER_LOAD_DATE,
    EARLIER_LOAD_TIME,
    with_archived_extracts,
    filter_log_before,
)
from starloom.schemas import PLAN_PARTITION_EXPR, DECISION_LOG, STUDENTS
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

FACT_PLAN_APPROVAL = TableSpec(
    "fact_plan_approval",
    frs_id="bigint",
    mahasiswa_id="bigint",
    dosen_wali_id="bigint",
    tanggal="date",
    is_frs_disetujui="int",
    jumlah_sks="bigint",
)
FACT_PLAN_DECISION = (
    TableSpec(
        "fact_plan_decision",
        frs_id="bigint",
        nrp="bigint",
        status="string",
        tanggal="timestamp_ntz",
        is_frs_disetujui="int",
    )
    .partitioned_by(PLAN_PARTITION_EXPR)
    .resuming_by("unix_date(CAST(tanggal AS date))")
)
# Plans with a null student key are stored in a separate partition.
_NULL_KEY_PARTITION = 1
FACT_PLAN = TableSpec(
    "fact_plan", frs_id="bigint", nrp="bigint", semester="int", mahasiswa_id="bigint"
).partitioned_by(f"if(mahasiswa_id IS NULL, {_NULL_KEY_PARTITION}, 0)")
UNKNOWN_STUDENTS = TableSpec("unknown_students", nrp="bigint", plans="bigint")


def build_plan_approval_rows(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return each plan's latest decision in the calendar range, with surrogate keys and actual credits."""
    decision_log = source.read(DECISION_LOG).where(
        in_calendar_range(to_date("tanggal"))
    )
    credits = sum_added_credits(source, get_section_credits(source))
    student_advisors = (
        source.read(STUDENTS).groupBy("nrp").agg(F.min("dosen_wali_id").alias("id"))
    )
    student_advisors = lookup_join(
        student_advisors, advisor_keys(source, warehouse), "id"
    )
    df = (
        read_plans(source)
        .join(get_latest_decisions(decision_log), "frs_id")
        .join(credits, "frs_id", "left")
    )
    return lookup_join(
        lookup_join(df, read_student_keys(warehouse), "nrp"), student_advisors, "nrp"
    ).select(
        "frs_id",
        "mahasiswa_id",
        "dosen_wali_id",
        to_date("tanggal").alias("tanggal"),
        approval_flag(),
        coalesce("sks", lit(0)).alias("jumlah_sks"),
    )


def load_plan_approvals(source: Source, warehouse: Warehouse) -> LoadReport:
    """Rebuild the per-plan approval fact table."""
    table = warehouse.table(FACT_PLAN_APPROVAL)
    return report_load(
        table, loaded=table.replace(build_plan_approval_rows(source, warehouse))
    )


@scratch_scope()
def upsert_decisions(source: Source, warehouse: Warehouse) -> LoadReport:
    """Upsert the latest decision for each plan.

    The last loaded date is reprocessed in full to pick up entries logged later that day. Only the
    partitions of affected plans are read, and only those with updates are rewritten.
    """
    table = warehouse.table(FACT_PLAN_DECISION)
    log_date = col("tanggal").cast("date")
    resume_date = (
        date(1970, 1, 1) + timedelta(table.highest()) if table.exists() else None
    )
    decision_log = source.read(DECISION_LOG).where(
        log_date >= resume_date if resume_date else log_date.isNotNull()
    )
    latest = get_latest_decisions(decision_log).join(
        read_plans(source).select("frs_id", "nrp"), "frs_id"
    )
    latest = stage(latest.select("*", approval_flag())).rows
    decision = struct("tanggal", "status")
    previous = col("previous")
    existing = table.read_near(latest).select("frs_id", decision.alias("previous"))
    upserts = latest.join(existing, "frs_id", "left").where(
        previous.isNull() | (decision > previous)
    )
    changes = stage(upserts, updated=count(previous))
    updated_count = changes.metrics["updated"]
    if changes.size:
        partitions = (
            table.parts_of(changes.rows.where(previous.isNotNull()))
            if updated_count
            else []
        )
        table.replace(
            upsert(table.read(partitions), changes.rows, ["frs_id"]), partitions
        )
    return report_load(
        table,
        resume_day=resume_date,
        updated=updated_count,
        inserted=changes.size - updated_count,
    )


def load_plan_keys(source: Source, warehouse: Warehouse) -> LoadReport:
    """Load the empty plan fact table, keeping the student number so null keys can be backfilled."""
    table = warehouse.table(FACT_PLAN)
    require_empty(table)
    return report_load(
        table,
        loaded=table.append(
            lookup_join(read_plans(source), read_student_keys(warehouse), "nrp")
        ),
    )


@scratch_scope()
def repair_student_keys(warehouse: Warehouse) -> LoadReport:
    """Backfill null student keys in the plan fact table and record students that remain unmatched."""
    table = warehouse.table(FACT_PLAN)
    null_key_plans = table.read([_NULL_KEY_PARTITION])
    has_key = col("mahasiswa_id").isNotNull()
    backfill = lookup_join(
        null_key_plans.drop("mahasiswa_id"), read_student_keys(warehouse), "nrp"
    )
    backfill = stage(backfill, repaired=count_if(has_key))
    unmatched = (
        backfill.rows.where(~has_key).groupBy("nrp").agg(count("*").alias("plans"))
    )
    unmatched_count = warehouse.findings(UNKNOWN_STUDENTS).replace(
        unmatched.dropna(subset="nrp")
    )
    if backfill.metrics["repaired"]:
        table.replace(backfill.rows, [_NULL_KEY_PARTITION])
    return report_load(table, **backfill.metrics, unknown_students=unmatched_count)


def fact_approval_per_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one approval row per plan, with advisor keys and actual credits.

    No rows are dropped because of gaps in the date dimension.
    """
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(source, load_students, load_advisors)
    load_plan_approvals(source, warehouse)
    return warehouse.read(FACT_PLAN_APPROVAL)


def fact_approval_upsert(
    spark: SparkSession, source_dir: str, cutoff: datetime = EARLIER_LOAD_TIME
) -> DataFrame:
    """Load decisions logged before ``cutoff``, upsert the rest and report each row's outcome."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    upsert_decisions(filter_log_before(source, cutoff), warehouse)
    before = warehouse.read(FACT_PLAN_DECISION).select(
        "frs_id", col("tanggal").alias("was")
    )
    upsert_decisions(source, warehouse)
    outcome = (
        when(col("was").isNull(), "inserted")
        .when(col("tanggal") > col("was"), "updated")
        .otherwise("kept")
    )
    after = warehouse.read(FACT_PLAN_DECISION).join(before, "frs_id", "left")
    return after.select(*FACT_PLAN_DECISION.columns, outcome.alias("outcome"))


def late_student_key_repair(
    spark: SparkSession, source_dir: str, since: date = EARLIER_LOAD_DATE
) -> DataFrame:
    """Load plans against an earlier student dimension, add late-arriving students and backfill keys."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    initial_report = load_students(with_archived_extracts(source, since), warehouse)
    load_plan_keys(source, warehouse)
    refresh_students(source, warehouse, insert_new=True)
    repair_student_keys(warehouse)
    outcome = (
        when(col("mahasiswa_id").isNull(), "unknown")
        .when(col("mahasiswa_id") <= initial_report["loaded"], "on_time")
        .otherwise("repaired")
    )
    return warehouse.read(FACT_PLAN).withColumn("outcome", outcome)
