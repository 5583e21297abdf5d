"""Streaming job that validates and loads cancellation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import in_calendar_range
from starloom.operators.joins import lookup_join, semi_join
from starloom.plans.facts.cancellations import verification_days
from starloom.plans.registration import read_plans, with_prior_grade
from starloom.schemas import CANCELLATIONS, GRADES
from starloom.sources.extracts import ParquetSource, Source
from starloom.sources.scratch import stage
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import ParquetWarehouse, create_scratch_warehouse
from starloom.streaming.runtime import (
    append_idempotent,
    run_available_now,
    create_warehouse_writer,
    replay_table,
    create_temp_checkpoint_dir,
)

STREAMED_CANCELLATIONS = TableSpec(
    "fact_streamed_cancellation",
    frs_id="bigint",
    nrp="bigint",
    tanggal_pengajuan="date",
    tanggal_disetujui="date",
    ipk_terakhir="double",
    lama_verifikasi_pembatalan="int",
)
QUARANTINED_REQUESTS = TableSpec(
    "quarantined_requests", **CANCELLATIONS.types, reason="string"
)


def _validate_requests(batch_df: DataFrame, source: Source) -> DataFrame:
    """Join each request to its plan and add a rejection ``reason``, which is null if valid."""
    plans_df = semi_join(read_plans(source), batch_df, ["frs_id"]).withColumn(
        "has_plan", lit(True)
    )
    reason = (
        when(col("has_plan").isNull(), "unknown_plan")
        .when(col("tanggal_pengajuan").isNull(), "undated")
        .when(~in_calendar_range("tanggal_pengajuan"), "request_out_of_range")
        .when(col("tanggal_disetujui").isNull(), "not_approved")
        .when(~in_calendar_range("tanggal_disetujui"), "approval_out_of_range")
    )
    return lookup_join(batch_df, plans_df, "frs_id").withColumn("reason", reason)


def append_cancellations(
    requests: DataFrame, source: Source, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Append valid requests with their plan and prior grade average, and quarantine invalid ones.

    Plans and grades are filtered to the micro-batch's keys before they are shuffled.
    """

    def write_batch(batch_df: DataFrame, batch_warehouse: ParquetWarehouse) -> None:
        checked_df = stage(_validate_requests(batch_df, source)).rows
        is_valid = col("reason").isNull()
        append_idempotent(
            batch_warehouse.findings(QUARANTINED_REQUESTS), checked_df.where(~is_valid)
        )
        valid_df = checked_df.where(is_valid)
        filtered_source = source.replacing(
            GRADES, semi_join(source.read(GRADES), valid_df, ["nrp"])
        )
        enriched_df = with_prior_grade(valid_df, filtered_source).select(
            "*", verification_days()
        )
        append_idempotent(batch_warehouse.table(STREAMED_CANCELLATIONS), enriched_df)

    return create_warehouse_writer(requests, warehouse, write_batch)


def stream_cancellation_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the cancellation requests into validated, enriched fact rows."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    requests = replay_table(source, CANCELLATIONS)
    run_available_now(
        append_cancellations(requests, source, warehouse),
        create_temp_checkpoint_dir(spark),
    )
    return warehouse.read(STREAMED_CANCELLATIONS)
