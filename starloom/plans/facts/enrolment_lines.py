"""Enrolment facts without join fan-out from other sections, instalments or new course versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    when,
)

from starloom.functions.numbers import flag, sum_if
from starloom.functions.text import is_email
from starloom.operators.joins import all_not_null, lookup_join, with_date_keys
from starloom.operators.keys import reserve_keys
from starloom.operators.rows import collapse_duplicates, repeat_rows
from starloom.operators.scd import EFFECTIVE_DATE_COLUMN, is_current
from starloom.plans.dimensions.courses import (
    NATURAL_KEY,
    load_courses,
    refresh_courses,
    get_section_natural_keys,
)
from starloom.plans.dimensions.days import read_date_keys, load_calendar
from starloom.plans.dimensions.students import load_students, read_student_keys
from starloom.plans.facts.common import load_scratch_courses, build_scratch_star
from starloom.plans.loading import LoadReport, report_load, require_empty
from starloom.plans.registration import (
    STUDENT_SEMESTER_KEY,
    drop_flag,
    aggregate_payments,
    read_plans,
    with_prior_grade,
)
from starloom.plans.timeline import (
    EARLIER_LOAD_DATE,
    LOAD_DATE,
    filter_activity_until,
    with_archived_extracts,
)
from starloom.schemas import DIM_COURSE, FACT_ENROLMENT, LINES, SECTIONS, STUDENTS
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import scratch_scope, stage
from starloom.sources.tables import TableSpec, partition_by_half_year
from starloom.sources.warehouse import Warehouse, create_scratch_warehouse

FACT_ENROLMENT_LINE = TableSpec("fact_enrolment_line", **FACT_ENROLMENT.types)

_BUSINESS_KEY = {
    "nrp": "bigint",
    "kode_mata_kuliah": "string",
    "nama_kelas": "string",
    "tanggal_disetujui": "date",
}
FACT_STABLE_ENROLMENT = TableSpec(
    "fact_stable_enrolment", **_BUSINESS_KEY, version_date="date", batch="int"
).partitioned_by(partition_by_half_year("tanggal_disetujui"))
HELD_ENROLMENTS = TableSpec("held_enrolments", **_BUSINESS_KEY, reason="string")


def _get_current_versions(warehouse: Warehouse) -> DataFrame:
    """Return each section's lowest current surrogate key, its credits and the latest effective date."""
    current = warehouse.read(DIM_COURSE).where(is_current())
    return current.groupBy(*NATURAL_KEY).agg(
        F.min("mata_kuliah_id").alias("mata_kuliah_id"),
        min_by("sks", "mata_kuliah_id").alias("sks_diambil"),
        F.max(EFFECTIVE_DATE_COLUMN).alias("version_date"),
    )


def _compute_plan_measures(source: Source, warehouse: Warehouse) -> DataFrame:
    """Compute plan-level keys and measures. ``waktu_id`` is null without a date dimension match."""
    dated_plans = with_date_keys(
        read_plans(source), read_date_keys(warehouse), waktu_id="tanggal_disetujui"
    )
    plan_measures = lookup_join(
        with_prior_grade(dated_plans, source),
        aggregate_payments(source),
        STUDENT_SEMESTER_KEY,
    )
    is_paid = flag(col("payments") > 0).alias("sudah_bayar_flag")
    keyed_plans = lookup_join(plan_measures, read_student_keys(warehouse), "nrp")
    return keyed_plans.select(
        "frs_id", "mahasiswa_id", "waktu_id", "ipk_terakhir", is_paid
    )


def _build_distinct_line_facts(
    dated_plans: DataFrame, source: Source, warehouse: Warehouse
) -> DataFrame:
    """Build one fact row per distinct plan line, with its occurrence count in ``copies``."""
    section_versions = lookup_join(
        get_section_natural_keys(source),
        _get_current_versions(warehouse),
        NATURAL_KEY,
        nulls_match=True,
    )
    lines = collapse_duplicates(
        source.read(LINES).select("frs_id", "kelas_id", drop_flag())
    )
    return lookup_join(lines, section_versions, "kelas_id").join(dated_plans, "frs_id")


def build_enrolment_line_rows(source: Source, warehouse: Warehouse) -> DataFrame:
    """Build one fact row per line for plans with a date key, without the fact's surrogate key."""
    dated_plans = stage(
        _compute_plan_measures(source, warehouse).dropna(subset="waktu_id")
    ).rows
    df = _build_distinct_line_facts(dated_plans, source, warehouse)
    return repeat_rows(df.select(*FACT_ENROLMENT_LINE.columns[1:], "copies"))


@scratch_scope()
def load_enrolment_lines(source: Source, warehouse: Warehouse) -> LoadReport:
    """Load the empty per-line fact table and count the lines with no matching plan or date key."""
    table = warehouse.table(FACT_ENROLMENT_LINE)
    has_date_key = col("waktu_id").isNotNull()
    require_empty(table)
    plan_measures = _compute_plan_measures(source, warehouse).withColumn(
        "known", lit(True)
    )
    staged_plans = stage(
        collapse_duplicates(source.read(LINES).select("frs_id"), "lines").join(
            plan_measures, "frs_id", "left"
        ),
        no_plan=sum_if(col("known").isNull(), "lines"),
        no_date=sum_if(col("known") & ~has_date_key, "lines"),
        most=F.max("lines"),
    )
    keyed_plans = reserve_keys(
        staged_plans.rows.where(has_date_key), "first_key", 0, "lines", ["frs_id"]
    )
    plan_window = Window.partitionBy("frs_id").orderBy("kelas_id", "is_drop")
    first_key = col("first_key") + F.sum("copies").over(plan_window) - col("copies")
    df = _build_distinct_line_facts(keyed_plans, source, warehouse).withColumn(
        table.spec.key, first_key
    )
    df = repeat_rows(df, most=staged_plans.metrics.pop("most"), key=table.spec.key)
    return report_load(table, **staged_plans.metrics, loaded=table.append(df))


def _collect_sections_per_plan(source: Source) -> DataFrame:
    """Collect each plan's distinct ``sections``, including null, and flag ``known`` students."""
    section_ids = collect_set("kelas_id")
    ids_with_null = when(
        count("kelas_id") < count("*"), array_append(section_ids, lit(None))
    )
    plan_sections = (
        source.read(LINES)
        .groupBy("frs_id")
        .agg(ids_with_null.otherwise(section_ids).alias("sections"))
    )
    students = source.read(STUDENTS).where(is_email("email"))
    known_students = students.select("nrp", lit(True).alias("known")).distinct()
    df = plan_sections.join(
        lookup_join(read_plans(source), known_students, "nrp"), "frs_id", "left"
    )
    return df.select("nrp", "tanggal_disetujui", "known", "sections")


@scratch_scope()
def append_stable_enrolments(
    source: Source, warehouse: Warehouse, batch: int
) -> LoadReport:
    """Append enrolments whose business key (student, section, approval date) is not yet loaded.

    Unresolved rows are quarantined in a findings table with a reason and retried in later batches.
    Only the fact partitions for terms that appear in the source lines are read.
    Students are looked up once per plan and versions once per section, not per enrolment.
    """
    table = warehouse.table(FACT_STABLE_ENROLMENT)
    key_columns = list(_BUSINESS_KEY)
    plan_sections = stage(_collect_sections_per_plan(source)).rows
    versions = lookup_join(
        get_section_natural_keys(source), _get_current_versions(warehouse), NATURAL_KEY
    )
    lines = lookup_join(
        plan_sections.withColumn("kelas_id", explode("sections")), versions, "kelas_id"
    )
    new_enrolments = lines.groupBy(key_columns).agg(
        *(F.max(c).alias(c) for c in ("known", "version_date"))
    )
    if table.exists():
        new_enrolments = new_enrolments.join(
            table.read_near(plan_sections), key_columns, "left_anti"
        )
    reason = (
        when(~all_not_null(*key_columns), "incomplete_key")
        .when(col("known").isNull(), "unknown_student")
        .when(col("version_date").isNull(), "unknown_section")
    )
    candidates = stage(
        new_enrolments.select(*key_columns, "version_date", reason.alias("reason"))
    )
    is_quarantined = col("reason").isNotNull()
    quarantined_count = warehouse.findings(HELD_ENROLMENTS).replace(
        candidates.rows.where(is_quarantined)
    )
    if candidates.size > quarantined_count:
        table.append(
            candidates.rows.where(~is_quarantined).withColumn("batch", lit(batch))
        )
    return report_load(
        table, held_back=quarantined_count, loaded=candidates.size - quarantined_count
    )


def fact_enrolment_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one enrolment row per line, with its matching section and the semester's prior mean grade."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_calendar
    )
    load_enrolment_lines(source, warehouse)
    return warehouse.read(FACT_ENROLMENT_LINE)


def fact_enrolment_stable_append(
    spark: SparkSession,
    source_dir: str,
    since: date = EARLIER_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Append enrolments before and after a course refresh, deduplicating on the business key."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(source.spark)
    load_courses(
        with_archived_extracts(source, since, SECTIONS), warehouse, since, log=False
    )
    historical_source = filter_activity_until(
        with_archived_extracts(source, since, STUDENTS), since, LINES
    )
    append_stable_enrolments(historical_source, warehouse, batch=1)
    refresh_courses(source, warehouse, load_date)
    append_stable_enrolments(source, warehouse, batch=2)
    return warehouse.read(FACT_STABLE_ENROLMENT)
