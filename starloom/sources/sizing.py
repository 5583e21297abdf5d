"""Limit task size so that larger sources produce more tasks rather than larger ones.

A row of key columns takes about 4 bytes in Parquet and 12 in a shuffle, but nearly 100 in an
aggregation or sort. Spark sizes tasks by compressed bytes, so by default one can expand to gigabytes.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from starloom.session import clone_session
from starloom.sources.files import Folder

# Target Parquet bytes per task: about a million rows of key columns.
TASK_BYTES = 4 * 2**20
PARQUET_ROW_BYTES = 4

# Slice in contiguous blocks so that partial aggregation still combines adjacent rows sharing a key.
_RUN_ROWS = 1024

# Estimated size of a broadcast row with up to four numeric columns.
BROADCAST_ROW_BYTES = 64
# Heap fraction allowed per broadcast, since concurrent loads each build their own.
BROADCAST_HEAP_SHARE = 1 / 12


def tune_session_for_size(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Return a cloned session tuned to about a million rows per task for a table of this size.

    Stricter existing settings are preserved. If the table fits in one task, return ``spark`` as is.
    """
    if table_bytes <= TASK_BYTES:
        return spark
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * TASK_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in byte_limits.items()
    }
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    settings[skew_factor_key] = min(2.0, float(spark.conf.get(skew_factor_key)))
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    settings[shuffle_partitions_key] = max(
        ceil(2 * table_bytes / TASK_BYTES), int(spark.conf.get(shuffle_partitions_key))
    )
    return clone_session(spark, {name: str(value) for name, value in settings.items()})


def count_required_slices(scan_df: DataFrame, folder: Folder) -> int:
    """Return the slice count that keeps each Parquet scan task within twice the target row count.

    Spark assigns each row group to a single task regardless of size. Counting rows per partition
    reads no columns, and is skipped when no file exceeds ``TASK_BYTES``.
    """
    if not folder.has_file_over(TASK_BYTES):
        return 1
    max_partition_rows = (
        scan_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 1
    )
    return ceil(max_partition_rows * PARQUET_ROW_BYTES / (2 * TASK_BYTES))


def split_scan(scan_df: DataFrame, num_slices: int) -> DataFrame:
    """Split each partition of a Parquet scan across ``num_slices`` tasks, preserving all rows.

    Each task decodes the whole row group and filters to its slice. Repartitioning would decode
    only once, but would sort the whole group in one task and write the table to disk on every read.
    """
    if num_slices == 1:
        return scan_df
    slice_id = expr(f"_metadata.row_index DIV {_RUN_ROWS}") % num_slices
    return reduce(
        lambda a, b: a.union(b),
        (scan_df.where(slice_id == n) for n in range(num_slices)),
    )


def fits_broadcast(spark: SparkSession, rows: int) -> bool:
    """Return whether a broadcast of ``rows`` narrow numeric rows fits on the driver and executors.

    Always returns False if broadcast joins are disabled for the session.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    heap_bytes = jvm.Runtime.getRuntime().maxMemory()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() * 2**20)
    max_result_bytes = (
        sc.getConf().getSizeAsBytes("spark.driver.maxResultSize", "1g") or heap_bytes
    )
    return rows * BROADCAST_ROW_BYTES <= min(
        heap_bytes * BROADCAST_HEAP_SHARE, max_result_bytes, 2**30
    )
