"""The approval fact table: the latest logged decision for each study plan.

Credits are summed over all dimension rows for a course code, advisors use their source ID, and
duplicate student records produce duplicate rows. See ``decisions`` for one-row-per-plan variants.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, size, to_date

from starloom.functions.numbers import sum_if
from starloom.operators.joins import lookup_join, size_aware_join, with_date_keys
from starloom.operators.keys import reserve_keys
from starloom.operators.rows import collapse_hot_key_duplicates, repeat_rows
from starloom.plans.dimensions.days import read_date_keys, load_calendar
from starloom.plans.dimensions.students import load_students, read_student_keys
from starloom.plans.facts.common import (
    load_scratch_courses,
    filter_after_high_water_mark,
    get_resume_date,
    build_scratch_star,
)
from starloom.plans.loading import (
    LoadReport,
    filter_new_rows,
    report_load,
    require_empty,
    read_with_batch_number,
)
from starloom.plans.registration import (
    ADD,
    approval_flag,
    get_latest_decisions,
    read_plans,
    join_section_lookup,
    read_sections,
)
from starloom.plans.timeline import EARLIER_LOAD_TIME, filter_log_before
from starloom.schemas import DECISION_LOG, DIM_COURSE, FACT_APPROVAL, LINES, STUDENTS
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import StagedResult, scratch_scope, stage
from starloom.sources.warehouse import Warehouse

DECISION_DATE_KEY = "waktu_persetujuan_id"


def sum_credits_by_code(source: Source, course_rows: DataFrame) -> DataFrame:
    """Return each section's total ``sks`` over all course rows matching its raw course code."""
    credits_by_code = course_rows.groupBy("kode_mata_kuliah").agg(
        F.sum("sks").alias("sks")
    )
    return lookup_join(
        read_sections(source), credits_by_code, "kode_mata_kuliah"
    ).select("kelas_id", "sks")


def sum_added_credits(
    source: Source, credits: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Sum each section-level measure in ``credits`` by plan, over lines whose action is exactly ADD.

    If ``among`` is given, only the plans it contains are included.
    """
    lines = source.read(LINES).where(col("action") == ADD).select("frs_id", "kelas_id")
    lines = collapse_hot_key_duplicates(lines, "frs_id")
    if among is not None:
        plan_ids = among.select("frs_id").distinct()
        lines = size_aware_join(
            lines, plan_ids, plan_ids.count(), "frs_id", "left_semi"
        )
    line_credits = join_section_lookup(lines, credits, source, "inner")
    measures = credits.drop("kelas_id").columns
    agg_exprs = [
        F.sum(col(measure) * col("copies")).alias(measure) for measure in measures
    ]
    return line_credits.groupBy("frs_id").agg(*agg_exprs)


def build_approval_candidates(
    source: Source,
    warehouse: Warehouse,
    how: str = "inner",
    among: DataFrame | None = None,
) -> DataFrame:
    """Return one candidate fact row per plan and advisor ID, before filtering and expansion.

    ``copies`` is the number of matching student records and ``tanggal`` is the decision date.
    With ``how="left"``, plans without a log entry are kept, with a null ``logged``. If the log
    covers few plans, pass them as ``among`` to avoid aggregating credits for the rest.
    """
    decisions = get_latest_decisions(source.read(DECISION_LOG)).withColumn(
        "logged", lit(True)
    )
    credits = sum_added_credits(
        source, sum_credits_by_code(source, warehouse.read(DIM_COURSE)), among
    )
    student_counts = source.read(STUDENTS).groupBy("nrp", "dosen_wali_id").count()
    df = (
        read_plans(source)
        .join(decisions, "frs_id", how)
        .join(credits, "frs_id", "left")
    )
    df = lookup_join(
        df, student_counts.join(read_student_keys(warehouse), "nrp", "full"), "nrp"
    )
    return with_date_keys(
        df, read_date_keys(warehouse), **{DECISION_DATE_KEY: "tanggal"}
    ).select(
        "frs_id",
        "logged",
        to_date("tanggal").alias("tanggal"),
        "mahasiswa_id",
        "dosen_wali_id",
        DECISION_DATE_KEY,
        approval_flag(),
        coalesce("sks", lit(0)).alias("jumlah_sks"),
        coalesce("count", lit(1)).alias("copies"),
    )


def _stage_plans(
    source: Source, warehouse: Warehouse, among: DataFrame | None = None
) -> StagedResult:
    return stage(
        build_approval_candidates(source, warehouse, among=among).drop("logged"),
        most_copies=coalesce(F.max("copies"), lit(1)),
        dropped=sum_if(col(DECISION_DATE_KEY).isNull(), "copies"),
        decision_days=size(collect_set("tanggal")),
    )


def _filter_dated_rows(candidates: StagedResult) -> DataFrame:
    return candidates.rows.where(col(DECISION_DATE_KEY).isNotNull()).drop("tanggal")


def build_approval_rows(source: Source, warehouse: Warehouse) -> DataFrame:
    """Build all fact rows from the source and loaded dimensions, without the fact's surrogate key."""
    candidates = _stage_plans(source, warehouse)
    return repeat_rows(
        _filter_dated_rows(candidates).drop("frs_id"),
        most=candidates.metrics["most_copies"],
    )


def _append_approvals(
    candidates: StagedResult, warehouse: Warehouse, only_new: bool = False, **metrics
) -> LoadReport:
    table = warehouse.table(FACT_APPROVAL)
    key = FACT_APPROVAL.key
    df = _filter_dated_rows(candidates)
    if only_new:
        df = stage(filter_new_rows(df, table, ["mahasiswa_id", DECISION_DATE_KEY])).rows
    grain = ["frs_id", "dosen_wali_id"]
    df = reserve_keys(df, key, table.highest(), "copies", grain, table.spec.part())
    return report_load(
        table,
        **metrics,
        decision_days=candidates.metrics["decision_days"],
        calendar_days=read_date_keys(warehouse).count(),
        dropped=candidates.metrics["dropped"],
        loaded=table.append(
            repeat_rows(df, most=candidates.metrics["most_copies"], key=key)
        ),
    )


@scratch_scope()
def load_approvals(source: Source, warehouse: Warehouse) -> LoadReport:
    """Load the empty fact table, dropping and counting decisions with no date dimension match."""
    require_empty(warehouse.table(FACT_APPROVAL))
    return _append_approvals(_stage_plans(source, warehouse), warehouse)


@scratch_scope()
def refresh_approvals(
    source: Source,
    warehouse: Warehouse,
    load_date: date | None = None,
    skip_future_marks: bool = False,
) -> LoadReport:
    """Append decisions logged after the high-water mark, even for plans that are already loaded.

    Credits are summed only for affected plans; if there are none, no lines are read. See
    ``get_resume_date`` for ``skip_future_marks``, which also skips existing (student, date) pairs.
    """
    as_of_date = load_date or date.today()
    high_water_mark = get_resume_date(
        warehouse, FACT_APPROVAL, DECISION_DATE_KEY, as_of_date, skip_future_marks
    )
    incremental_source = filter_after_high_water_mark(
        source, DECISION_LOG, high_water_mark
    )
    new_entries = incremental_source.read(DECISION_LOG)
    if not (entry_count := new_entries.count()):
        return report_load(
            warehouse.table(FACT_APPROVAL),
            mark=high_water_mark,
            past_mark=0,
            dropped=0,
            loaded=0,
        )
    candidates = _stage_plans(incremental_source, warehouse, among=new_entries)
    return _append_approvals(
        candidates,
        warehouse,
        skip_future_marks,
        mark=high_water_mark,
        past_mark=entry_count,
    )


def fact_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the initial load of the approval fact table."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_calendar
    )
    load_approvals(source, warehouse)
    return warehouse.read(FACT_APPROVAL)


def fact_approval_incremental(
    spark: SparkSession, source_dir: str, cutoff: datetime = EARLIER_LOAD_TIME
) -> DataFrame:
    """Load the approvals logged before ``cutoff``, then append those after the high-water mark."""
    source = ParquetSource(spark, source_dir)
    warehouse = build_scratch_star(
        source, load_students, load_scratch_courses, load_calendar
    )
    initial_report = load_approvals(filter_log_before(source, cutoff), warehouse)
    refresh_approvals(source, warehouse)
    return read_with_batch_number(warehouse.table(FACT_APPROVAL), initial_report)
