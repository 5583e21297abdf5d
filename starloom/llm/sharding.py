"""Sharding with jump consistent hashing, which minimises data movement when shards are added.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from starloom.operators.rows import get_shuffle_partitions

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)
_CELLS_PER_TASK = 8


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map 64-bit keys to shards. Adding a shard only ever moves keys to the new shard."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (2.0**31 / ((state >> 33) + 1.0))
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def shard_id(key: str, num_shards: int) -> Column:
    """Return the shard id for a key column, hashed as a string so type widening has no effect."""
    if num_shards < 1:
        raise ValueError(f"shards must be positive: {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(col(key).cast("string")))


def assign_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", shuffle_by: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by ``key``, and ``slot``, a contiguous index in the shard.

    Slots are ordered by a hash of ``shuffle_by``, giving a deterministic pseudorandom order. Each
    shard is split into hash ranges (cells) that are numbered separately and offset by cumulative
    row counts, so neither a large shard nor a hot key is processed by a single task.

    Rows with equal keys, including nulls, share a shard. Rows that also tie on ``shuffle_by`` get
    adjacent slots in arbitrary order. Existing ``shard`` and ``slot`` columns are replaced; all
    other columns pass through unchanged. Empty input returns an empty DataFrame.
    """
    cell_bits = ceil(
        _CELLS_PER_TASK * get_shuffle_partitions(rows) / num_shards
    ).bit_length()
    sort_hash = xxhash64(lit("slot"), col(shuffle_by).cast("string"))
    hashed_df = rows.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        shard_id(key, num_shards).alias("shard"),
        shiftright(sort_hash, 64 - cell_bits).alias("cell"),
        sort_hash.alias("lot"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    offsets_df = (
        hashed_df.groupBy("shard", "cell")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    # Safe to broadcast: the number of cells depends on the shard and task counts, not the row count.
    joined_df = hashed_df.join(broadcast(offsets_df), ["shard", "cell"], "left")
    row_number = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("lot"))
    return joined_df.select(
        "row.*", "shard", (col("before") + row_number - 1).alias("slot")
    )


def write_shards(
    rows: DataFrame, folder: str, num_shards: int, **options: str
) -> DataFrame:
    """Assign shards, write Parquet partitioned by ``shard`` to a new folder, and read it back."""
    sharded_df = assign_shards(rows, num_shards, **options)
    sharded_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def find_moved_rows(
    rows: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling up to ``new_num_shards``, with their new ``shard``."""
    return rows.withColumn("shard", shard_id(key, new_num_shards)).where(
        col("shard") >= num_shards
    )
