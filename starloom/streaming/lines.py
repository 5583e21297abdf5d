"""Streaming jobs that derive seat counts and enrolments from plan lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import TERM_COLUMNS, in_calendar_range, term_columns
from starloom.functions.numbers import flag
from starloom.operators.joins import lookup_join, anti_join_small_batch, semi_join
from starloom.operators.rows import collapse_duplicates, repeat_rows
from starloom.plans.loading import append_numbered
from starloom.plans.registration import (
    count_actions,
    read_plans,
    get_section_credits,
    read_sections,
)
from starloom.schemas import LINES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage
from starloom.sources.tables import TableSpec, partition_by_half_year
from starloom.sources.warehouse import ParquetWarehouse, create_scratch_warehouse
from starloom.streaming.runtime import (
    MergeOnReadTable,
    append_idempotent,
    run_available_now,
    create_warehouse_writer,
    replay_table,
    create_temp_checkpoint_dir,
)

SECTION_SEATS = MergeOnReadTable(
    TableSpec(
        "section_seats",
        kelas_id="bigint",
        tahun="int",
        semester_akademik="string",
        jumlah_add="bigint",
        jumlah_drop="bigint",
        balance="bigint",
        kapasitas="int",
        overbooked="int",
    ),
    ["kelas_id", *TERM_COLUMNS],
)
STREAMED_ENROLMENTS = TableSpec(
    "fact_streamed_enrolment",
    pengambilan_kelas_id="bigint",
    nrp="bigint",
    kelas_id="bigint",
    tanggal_disetujui="date",
    sks_diambil="int",
).partitioned_by(partition_by_half_year("tanggal_disetujui"))
UNRESOLVED_LINES = TableSpec("unresolved_lines", **LINES.types, reason="string")

_ENROLMENT_KEY = ("nrp", "kelas_id", "tanggal_disetujui")


def watch_section_seats(
    lines: DataFrame, source: Source, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Track adds, drops and overbooking per section and term. State holds two counts per key.

    Capacities are joined after aggregation, so very large sections cannot skew the join.
    """

    def write_batch(counts_df: DataFrame, batch_warehouse: ParquetWarehouse) -> None:
        balance = col("adds") - col("drops")
        seats_df = (
            stage(counts_df)
            .rows.join(read_sections(source), "kelas_id")
            .withColumns(
                {
                    "jumlah_add": col("adds"),
                    "jumlah_drop": col("drops"),
                    "balance": balance,
                    "overbooked": flag(balance > col("kapasitas")),
                }
            )
        )
        SECTION_SEATS.upsert(seats_df, batch_warehouse)

    valid_df = lines.where(col("kelas_id").isNotNull() & in_calendar_range("tanggal"))
    return create_warehouse_writer(
        count_actions(valid_df, "kelas_id", *term_columns("tanggal")),
        warehouse,
        write_batch,
    )


def _resolve_enrolments(batch_df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate lines, join plans and credits, and add a rejection ``reason`` (null if valid)."""
    plans_df = semi_join(read_plans(source), batch_df, ["frs_id"]).withColumn(
        "has_plan", lit(True)
    )
    sections_df = get_section_credits(source).withColumn("has_section", lit(True))
    reason = (
        when(col("has_section").isNull(), "unknown_section")
        .when(col("has_plan").isNull(), "unknown_plan")
        .when(col("nrp").isNull(), "no_student")
        .when(col("tanggal_disetujui").isNull(), "not_approved")
        .when(~in_calendar_range("tanggal_disetujui"), "approval_out_of_range")
    )
    joined_df = lookup_join(
        lookup_join(collapse_duplicates(batch_df), sections_df, "kelas_id"),
        plans_df,
        "frs_id",
    )
    return joined_df.select(
        *LINES.columns,
        "copies",
        "nrp",
        "tanggal_disetujui",
        col("sks").alias("sks_diambil"),
        reason.alias("reason"),
    )


def append_enrolments(
    lines: DataFrame, source: Source, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Append one row per student, section and approval date, assigning the next surrogate key."""

    def write_batch(batch_df: DataFrame, batch_warehouse: ParquetWarehouse) -> None:
        fact_table = batch_warehouse.table(STREAMED_ENROLMENTS)
        is_resolved = col("reason").isNull()
        if fact_table.written_by_run():
            return
        staged_df, row_count, metrics = stage(
            _resolve_enrolments(batch_df, source), most=F.max("copies")
        )
        unresolved_df = repeat_rows(staged_df.where(~is_resolved), most=metrics["most"])
        append_idempotent(batch_warehouse.findings(UNRESOLVED_LINES), unresolved_df)
        resolved_df = staged_df.where(is_resolved)
        credits = F.max("sks_diambil").alias("sks_diambil")
        enrolments_df = resolved_df.groupBy(*_ENROLMENT_KEY).agg(credits)
        existing_df = fact_table.read_near(resolved_df)
        append_numbered(
            fact_table,
            anti_join_small_batch(
                enrolments_df, existing_df, _ENROLMENT_KEY, row_count
            ),
        )

    return create_warehouse_writer(lines, warehouse, write_batch)


def stream_section_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the plan lines into seat balances per section and term."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        watch_section_seats(replay_table(source, LINES), source, warehouse),
        create_temp_checkpoint_dir(spark),
    )
    return SECTION_SEATS.read(warehouse)


def stream_enrolment_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the plan lines into a fact table with one row per enrolment."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(source.spark)
    run_available_now(
        append_enrolments(replay_table(source, LINES), source, warehouse),
        create_temp_checkpoint_dir(spark),
    )
    return warehouse.read(STREAMED_ENROLMENTS)
