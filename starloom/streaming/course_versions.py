"""Streaming job that maintains SCD Type 2 section history from full extracts."""

from datetime import date
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.rows import first_per_key
from starloom.operators.scd import EFFECTIVE_DATE_COLUMN, extend_history
from starloom.plans.dimensions.courses import (
    NATURAL_KEY,
    TRACKED_COLUMNS,
    clean_section_columns,
)
from starloom.plans.timeline import get_archived_rows
from starloom.schemas import ARCHIVE, DIM_COURSE, SECTIONS
from starloom.sources.extracts import ParquetSource
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import ParquetWarehouse, create_scratch_warehouse
from starloom.streaming.runtime import (
    REPLAY_BATCHES,
    run_available_now,
    read_file_stream,
    create_warehouse_writer,
    create_temp_checkpoint_dir,
)

SECTION_VERSIONS = TableSpec(
    "dim_section_versions",
    **{
        name: dtype
        for name, dtype in DIM_COURSE.types.items()
        if name not in ("nama", "sks")
    },
)


def _apply_extracts(batch: DataFrame, warehouse: ParquetWarehouse) -> None:
    table = warehouse.table(SECTION_VERSIONS)
    snapshots_df = first_per_key(
        batch, [*NATURAL_KEY, EFFECTIVE_DATE_COLUMN], ["id", *TRACKED_COLUMNS]
    )
    history_df, inserted = extend_history(
        table.read(), snapshots_df, NATURAL_KEY, TRACKED_COLUMNS
    )
    if inserted:
        table.replace(history_df)


def maintain_section_versions(
    archive: DataFrame, warehouse: ParquetWarehouse
) -> DataStreamWriter:
    """Expire and insert section versions. Extracts must arrive complete and in date order.

    A micro-batch may contain several extracts. Reprocessing an extract is a no-op.
    """
    extracts_df = get_archived_rows(archive, SECTIONS).withColumnRenamed(
        "snapshot_date", EFFECTIVE_DATE_COLUMN
    )
    return create_warehouse_writer(
        extracts_df.withColumns(clean_section_columns()), warehouse, _apply_extracts
    )


def _split_extract_date_ranges(archive: DataFrame) -> list[tuple[date, date]]:
    """Split the sorted extract dates into at most ``REPLAY_BATCHES`` inclusive ranges."""
    extract_dates = archive.agg(sort_array(collect_set("tanggal_ekstrak"))).first()[0]
    groups = batched(extract_dates, max(ceil(len(extract_dates) / REPLAY_BATCHES), 1))
    return [(group[0], group[-1]) for group in groups]


def stream_course_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay archived extracts by date range, resuming from the checkpoint for each range."""
    archive = ParquetSource(spark, source_dir).read(ARCHIVE)
    warehouse = create_scratch_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    checkpoint_dir = create_temp_checkpoint_dir(spark)
    writer = maintain_section_versions(
        read_file_stream(spark, ARCHIVE, landing_dir.path), warehouse
    )
    for start_date, end_date in _split_extract_date_ranges(archive):
        extracts_df = archive.where(
            col("tanggal_ekstrak").between(start_date, end_date)
        )
        extracts_df.write.parquet((landing_dir / start_date.isoformat()).path)
        run_available_now(writer, checkpoint_dir)
    return warehouse.read(SECTION_VERSIONS)
