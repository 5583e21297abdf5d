"""Streaming job that matches payments to plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.numbers import flag
from starloom.operators.joins import all_not_null, lookup_join, semi_join
from starloom.plans.registration import STUDENT_SEMESTER_KEY
from starloom.schemas import STUDENT_PARTITION_EXPR, PAYMENTS, PLANS
from starloom.sources.extracts import ParquetSource
from starloom.sources.scratch import stage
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

PAID_PLANS = MergeOnReadTable(
    TableSpec(
        "paid_plans",
        frs_id="bigint",
        nrp="bigint",
        semester="int",
        payments="bigint",
        sudah_bayar_flag="int",
        first_paid_day="date",
    ).partitioned_by(STUDENT_PARTITION_EXPR),
    ["frs_id"],
)
PAYMENT_SUBTOTALS = TableSpec(
    "payment_subtotals",
    nrp="bigint",
    semester="int",
    payments="bigint",
    first_paid_day="date",
).partitioned_by(STUDENT_PARTITION_EXPR)


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*STUDENT_SEMESTER_KEY).agg(
        F.sum("payments").alias("payments"),
        F.min("first_paid_day").alias("first_paid_day"),
    )


def _update_paid_plans(batch: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Append payment subtotals, then recompute plans that are new or have new payments."""
    subtotals_table = warehouse.table(PAYMENT_SUBTOTALS)
    is_plan = col("frs_id").isNotNull()
    append_idempotent(
        subtotals_table,
        _aggregate_payments(
            batch.where(all_not_null("payments", *STUDENT_SEMESTER_KEY))
        ),
    )
    plan_columns = ("frs_id", *STUDENT_SEMESTER_KEY)
    new_payments_df = subtotals_table.read_run()
    matched_plans_df = semi_join(
        warehouse.table(PAID_PLANS.stored).read_near(new_payments_df),
        new_payments_df,
        STUDENT_SEMESTER_KEY,
    )
    affected_df = stage(
        batch.where(is_plan)
        .select(*plan_columns)
        .union(matched_plans_df.select(*plan_columns))
        .distinct()
    ).rows
    totals_df = _aggregate_payments(
        semi_join(
            subtotals_table.read_near(affected_df), affected_df, STUDENT_SEMESTER_KEY
        )
    )
    changes_df = lookup_join(affected_df, totals_df, STUDENT_SEMESTER_KEY).fillna(
        0, "payments"
    )
    is_paid = flag(col("payments") > 0)
    PAID_PLANS.upsert(changes_df.withColumn("sudah_bayar_flag", is_paid), warehouse)


def keep_paid_plans(
    plans: DataFrame, payments: DataFrame, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Maintain each plan's payment status, whether the plan or the payment arrives first.

    An outer stream-stream join would need a watermark to bound the delay between them, so both
    streams are unioned into a single sink that persists their state in tables.
    """
    payment_events_df = payments.select(
        *STUDENT_SEMESTER_KEY,
        lit(1).alias("payments"),
        col("tanggal_bayar").alias("first_paid_day"),
    )
    plan_events_df = plans.select(col("id").alias("frs_id"), *STUDENT_SEMESTER_KEY)
    return create_warehouse_writer(
        plan_events_df.unionByName(payment_events_df, allowMissingColumns=True),
        warehouse,
        _update_paid_plans,
    )


def stream_paid_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream plans and payments separately into a table of plans with their paid flag."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    writer = keep_paid_plans(
        replay_table(source, PLANS), replay_table(source, PAYMENTS), warehouse
    )
    run_available_now(writer, create_temp_checkpoint_dir(spark))
    return PAID_PLANS.read(warehouse)
