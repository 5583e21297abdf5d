"""Shared streaming utilities: file sources, exactly-once sinks and table replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.joins import semi_join
from starloom.operators.rows import latest_per_key
from starloom.sources.extracts import Source
from starloom.sources.scratch import create_scratch_folder, scratch_scope
from starloom.sources.tables import Table, TableSpec
from starloom.sources.warehouse import ParquetWarehouse

REPLAY_BATCHES = 3
APPENDS_BEFORE_REWRITE = 32


def read_file_stream(
    spark: SparkSession,
    spec: TableSpec,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def create_warehouse_writer(
    stream_df: DataFrame,
    warehouse: ParquetWarehouse,
    batch_handler: Callable[[DataFrame, ParquetWarehouse], object],
) -> DataStreamWriter:
    """Create a writer that calls ``batch_handler`` with each micro-batch and a warehouse for it.

    The warehouse's run id combines the query and batch ids. A batch replayed after a restart
    gets the same run id, so completed writes can be skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, warehouse.for_run(f"{query_id}-{batch_id}"))

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def append_idempotent(table: Table, rows: DataFrame) -> None:
    """Append the rows unless this micro-batch has already written to the table."""
    if not table.written_by_run():
        table.append(rows)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that writes only each micro-batch's changes and reads the latest row per key.

    Changes are appended with an increasing ``revision``. Partitions with many appends are
    compacted to remove superseded rows. A key must not move between partitions.
    """

    spec: TableSpec
    keys: Sequence[str]

    @property
    def stored(self) -> TableSpec:
        versioned_spec = TableSpec(self.spec.name, **self.spec.types, revision="bigint")
        return versioned_spec.partitioned_by(self.spec.partition)

    def read(
        self, warehouse: ParquetWarehouse, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``among``."""
        df = warehouse.read(self.stored)
        df = df if among is None else semi_join(df, among, self.keys)
        return latest_per_key(df, self.keys, ["revision"]).drop("revision")

    def upsert(self, changes_df: DataFrame, warehouse: ParquetWarehouse) -> None:
        """Upsert a micro-batch of changes, which must have at most one row per key."""
        table = warehouse.table(self.stored)
        versioned_df = self.stored.conform(
            changes_df.withColumn("revision", lit(table.version() + 1))
        )
        if table.written_by_run():
            # Spark only commits state for a micro-batch that has been fully consumed.
            changes_df.write.format("noop").mode("append").save()
        elif fragmented_partitions := table.scattered_parts(APPENDS_BEFORE_REWRITE):
            compacted_df = latest_per_key(
                table.read(fragmented_partitions).union(versioned_df),
                self.keys,
                ["revision"],
            )
            table.replace(compacted_df, fragmented_partitions)
        else:
            table.append(versioned_df)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def _create_sized_session(spark: SparkSession, num_files: int) -> SparkSession:
    """Return an equivalent session with shuffle partitions capped at max(file count, core count).

    Each partition has its own state store, which adaptive query execution cannot coalesce.
    """
    max_partitions = max(num_files, spark.sparkContext.defaultParallelism)
    if max_partitions >= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return spark
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": max_partitions}
    ).items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def replay_table(
    source: Source, spec: TableSpec, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored table unchanged in about ``num_batches`` micro-batches, for backfills."""
    spark, df = source.spark, source.read(spec)
    landing_dir = (create_scratch_folder(spark, "landing") / spec.name).path
    df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
        landing_dir
    )
    num_files = len(spark.read.schema(spec.ddl).parquet(landing_dir).inputFiles())
    return read_file_stream(
        _create_sized_session(spark, num_files),
        spec,
        landing_dir,
        ceil(num_files / num_batches),
    )


def create_temp_checkpoint_dir(spark: SparkSession) -> str:
    """Return a new checkpoint directory in the shared scratch space."""
    return create_scratch_folder(spark, "stream").path
