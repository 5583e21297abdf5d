"""Parallel assignment of gapless surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.operators.rows import get_shuffle_partitions
from starloom.sources.scratch import StagedResult, stage

# ``monotonically_increasing_id`` has the row position in the lower 33 bits, the partition id above.
_POSITION_BITS = 33
_BLOCKS_PER_TASK = 4


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 if there are no rows."""
    return rows.agg(F.max(key)).first()[0] or 0


def has_unique_keys(rows: DataFrame, key: str) -> bool:
    """Return whether an integer key column is unique and non-null.

    Keys are aggregated into 64-bit bitmaps before the shuffle. For consecutive keys, this makes
    the shuffle 64 times smaller than that of a distinct count.
    """
    bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(key, 64).cast("int"))
    violation_count = count("*") - coalesce(bit_count(bit_or(bit)), lit(0))
    blocks = rows.groupBy(shiftright(key, 6)).agg(violation_count.alias("surplus"))
    return blocks.where(col("surplus") > 0).isEmpty()


def assign_sequential_keys(
    rows: DataFrame,
    key: str,
    after: int = 0,
    order_by: Sequence[Column | str] = (),
    **metrics: Column,
) -> StagedResult:
    """Assign consecutive keys from ``after + 1``, sorted by ``order_by`` or else in input order.

    Rows are staged with their partition id and position, and each key is that position plus the
    row count of all earlier partitions. No shuffle is needed without ``order_by``. Positions are
    read back from files, so losing an executor cannot duplicate or skip a key. ``metrics`` are
    additional aggregates to compute while staging.
    """
    ordered = rows.orderBy(*order_by) if order_by else rows
    staged, row_count, metric_values = stage(
        ordered.withColumn("_slot", monotonically_increasing_id()),
        _last_slot=F.max("_slot"),
        **metrics,
    )
    if metric_values.pop("_last_slot") not in (None, row_count - 1):
        staged = _close_slot_gaps(staged, lit(1))
    numbered = staged.select((col("_slot") + after + 1).alias(key), *rows.columns)
    return StagedResult(numbered, row_count, metric_values)


def assign_key_ranges(
    rows: DataFrame, key: str, after: int, count_col: str
) -> DataFrame:
    """Stage rows and assign each the first of ``count_col`` consecutive keys, without a shuffle.

    Each task enumerates every key for its rows, so use ``reserve_keys`` for very large ranges.
    """
    explode_sql = (
        f"posexplode(array_repeat(0, CAST({count_col} AS int))) AS (_nth, _zero)"
    )
    exploded = rows.selectExpr("*", explode_sql).withColumn(
        "_slot", monotonically_increasing_id()
    )
    staged = stage(exploded.where("_nth = 0").drop("_nth", "_zero")).rows
    first_key = col("_slot") + after + 1
    return _close_slot_gaps(staged, col(count_col)).select(
        first_key.alias(key), *rows.columns
    )


def reserve_keys(
    staged: DataFrame,
    key: str,
    after: int,
    count_col: str,
    unique_by: Sequence[str],
    partition_expr: Column | None = None,
) -> DataFrame:
    """Assign each row the first of ``count_col`` consecutive keys, gapless from ``after + 1``.

    This lets rows be keyed before a fan-out, so the expanded rows are written only once. Ranges
    are deterministic, so task retries produce the same keys. Each task gets a similar share of the
    keys and few distinct values of ``partition_expr``, which limits the number of output files.
    """
    num_tasks = get_shuffle_partitions(staged)
    num_blocks = _BLOCKS_PER_TASK * num_tasks
    block_id = pmod(xxhash64(*unique_by), num_blocks)
    with_blocks = staged.withColumn(
        "_block",
        block_id if partition_expr is None else partition_expr * num_blocks + block_id,
    )
    block_window = Window.partitionBy("_block", "_task").orderBy(*unique_by)
    running_total = F.sum(count_col).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    first_key = col("_block_start") + running_total - col(count_col) + (after + 1)
    task_id = expr(f"CAST({num_tasks} * (_block_start / _all_blocks) AS int)")
    with_offsets = _with_block_offsets(with_blocks, col(count_col)).withColumn(
        "_task", task_id
    )
    return with_offsets.repartitionById(num_tasks, "_task").select(
        *staged.columns, first_key.alias(key)
    )


def _close_slot_gaps(staged: DataFrame, keys_per_row: Column) -> DataFrame:
    """Renumber ``_slot`` so that each partition continues from the end of the previous one."""
    slot = col("_slot")
    with_blocks = staged.withColumn("_block", shiftright(slot, _POSITION_BITS))
    position = slot.bitwiseAND((1 << _POSITION_BITS) - 1)
    return _with_block_offsets(with_blocks, keys_per_row).withColumn(
        "_slot", col("_block_start") + position
    )


def _with_block_offsets(rows: DataFrame, keys_per_row: Column) -> DataFrame:
    """Add each block's start offset and the total size. Block count scales with tasks, not rows."""
    block_sizes = rows.groupBy("_block").agg(F.sum(keys_per_row).alias("size"))
    # There are few blocks, so use one partition. The dummy key avoids the unpartitioned window warning.
    global_window = Window.partitionBy(col("size") < 0)
    offset = F.sum("size").over(global_window.orderBy("_block")) - col("size")
    offsets = block_sizes.select(
        "_block",
        offset.alias("_block_start"),
        F.sum("size").over(global_window).alias("_all_blocks"),
    )
    return rows.join(broadcast(offsets), "_block")
