"""Streaming jobs for the decision log. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import start_of_hour
from starloom.operators.joins import all_not_null, anti_join_small_batch
from starloom.plans.registration import (
    approval_flag,
    get_latest_decisions,
    normalise_status,
)
from starloom.schemas import DECISION_LOG
from starloom.sources.extracts import ParquetSource
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import ParquetWarehouse, create_scratch_warehouse
from starloom.streaming.runtime import (
    MergeOnReadTable,
    append_idempotent,
    run_available_now,
    create_warehouse_writer,
    replay_table,
    create_temp_checkpoint_dir,
)

CURRENT_DECISIONS = MergeOnReadTable(
    TableSpec("current_decisions", **DECISION_LOG.types, is_frs_disetujui="int"),
    ["frs_id"],
)
HOURLY_DECISIONS = MergeOnReadTable(
    TableSpec(
        "hourly_decisions",
        hour_start="timestamp_ntz",
        status="string",
        entries="bigint",
    ),
    ["hour_start", "status"],
)
COUNTED_LOG_ENTRIES = TableSpec("counted_log_entries", **DECISION_LOG.types)


def keep_latest_decisions(
    log: DataFrame, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Upsert each plan's latest timestamped entry. The state store holds one entry per plan."""
    latest_df = get_latest_decisions(log.dropna(subset="tanggal")).select(
        "*", approval_flag()
    )
    return create_warehouse_writer(latest_df, warehouse, CURRENT_DECISIONS.upsert)


def _update_hourly_counts(batch: DataFrame, warehouse: ParquetWarehouse) -> None:
    counted_table = warehouse.table(COUNTED_LOG_ENTRIES)
    event_date = col("tanggal").cast("date")
    min_date = batch.agg(F.min(event_date)).first()[0]
    if min_date is None:
        return
    recent_df = counted_table.read().where(event_date >= min_date)
    append_idempotent(
        counted_table,
        anti_join_small_batch(batch.distinct(), recent_df, COUNTED_LOG_ENTRIES.columns),
    )
    hour = start_of_hour(col("tanggal"))
    status = normalise_status()
    increments = counted_table.read_run().groupBy(
        hour.alias("hour_start"), status.alias("status")
    )
    increments = increments.agg(count("*").alias("entries"))
    totals_df = increments.unionByName(
        HOURLY_DECISIONS.read(warehouse, among=increments)
    )
    totals_df = totals_df.groupBy(*HOURLY_DECISIONS.keys).agg(
        F.sum("entries").alias("entries")
    )
    HOURLY_DECISIONS.upsert(totals_df, warehouse)


def count_hourly_decisions(
    log: DataFrame, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Maintain counts of distinct entries per hour and status.

    Duplicates can arrive arbitrarily late, so counted entries are tracked in a table to avoid
    unbounded operator state. Each micro-batch reads that table only from its earliest date onward.
    """
    entries_df = log.where(all_not_null("frs_id", "tanggal"))
    return create_warehouse_writer(entries_df, warehouse, _update_hourly_counts)


def stream_latest_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the decision log into a table of each plan's current decision."""
    log = replay_table(ParquetSource(spark, source_dir), DECISION_LOG)
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        keep_latest_decisions(log, warehouse), create_temp_checkpoint_dir(spark)
    )
    return CURRENT_DECISIONS.read(warehouse)


def stream_hourly_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the decision log into counts per hour and status, ignoring duplicate entries."""
    log = replay_table(ParquetSource(spark, source_dir), DECISION_LOG)
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        count_hourly_decisions(log, warehouse), create_temp_checkpoint_dir(spark)
    )
    return HOURLY_DECISIONS.read(warehouse)
