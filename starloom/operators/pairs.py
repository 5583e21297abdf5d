"""Skew-tolerant pair generation and co-occurrence counts within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup_join
from starloom.operators.rows import repartition_for_fanout
from starloom.sources.scratch import stage

BLOCK_SIZE = 256


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on both sides.

    Each side has the join keys and one value column. Values are hashed into blocks of about
    ``BLOCK_SIZE``, and the block pairs are hash-partitioned across tasks before being exploded.
    """
    (left_col,), (right_col,) = (df.drop(*keys).columns for df in (left, right))
    block_counts = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                ceil(count(column) / BLOCK_SIZE).alias(f"{column}_blocks")
                for column in (left_col, right_col)
            )
        )
        .where(least(f"{left_col}_blocks", f"{right_col}_blocks") > 0)
    )
    join_keys = [*keys, f"{left_col}_block", f"{right_col}_block"]

    def build_blocks(df: DataFrame, value_col: str, other_col: str) -> DataFrame:
        block_id = pmod(xxhash64(value_col), f"{value_col}_blocks").alias(
            f"{value_col}_block"
        )
        other_block_ids = sequence(lit(0), col(f"{other_col}_blocks") - 1)
        blocks = lookup_join(df, block_counts, keys, "inner").groupBy(
            *keys, block_id, f"{other_col}_blocks"
        )
        blocks = blocks.agg(collect_list(value_col).alias(value_col))
        return repartition_for_fanout(
            blocks.withColumn(f"{other_col}_block", explode(other_block_ids)),
            *join_keys,
        )

    joined = build_blocks(left, left_col, right_col).join(
        build_blocks(right, right_col, left_col), join_keys
    )
    return joined.withColumn(left_col, explode(left_col)).select(
        *keys, left_col, explode(right_col).alias(right_col)
    )


def _small_group_pairs(members: DataFrame) -> DataFrame:
    """Generate all item pairs within groups of at most ``BLOCK_SIZE`` items."""
    baskets = members.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("at", "item_a"))
    remaining_items = F.slice("items", col("at") + 2, size("items"))
    return exploded.select("item_a", explode(remaining_items).alias("item_b"))


def _count_with_large_groups(
    small_pairs: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Count pairs across all groups; pairs that occur only once, in a large group, may be omitted.

    A repeated pair must also occur outside its first item's largest group, so that group is
    only probed for candidate pairs found elsewhere instead of being expanded. This keeps the
    cost linear for a single group that contains nearly every item.
    """
    largest_groups = large_members.groupBy("item").agg(
        F.max(struct("size", "group")).alias("top")
    )
    largest_groups = largest_groups.select(col("item").alias("item_a"), "top.group")
    right_items = large_members.select("group", col("item").alias("item_b"))
    left_items = lookup_join(
        right_items.toDF("group", "item_a"),
        largest_groups,
        ["group", "item_a"],
        "left_anti",
    )
    large_pairs = blocked_join(left_items, right_items, ["group"]).where(
        "item_a < item_b"
    )
    candidates = (
        small_pairs.unionByName(large_pairs.drop("group"))
        .groupBy("item_a", "item_b")
        .count()
    )
    hits = right_items.withColumn("hit", lit(1))
    probed = lookup_join(
        lookup_join(candidates, largest_groups, "item_a"), hits, ["group", "item_b"]
    )
    return probed.withColumn("count", col("count") + coalesce("hit", lit(0)))


def find_repeated_pairs(members: DataFrame, group: str, item: str) -> DataFrame:
    """Find item pairs that co-occur in at least two groups, with exact counts.

    ``members`` has one row per group and item, and is scanned several times. Returns ``item_a`` <
    ``item_b``, with the group counts ``both``, ``with_a`` and ``with_b``.
    """
    members = members.select(group, item).toDF("group", "item")
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = stage(group_sizes.where(col("size") > BLOCK_SIZE))
    if large_groups.size:
        small_pairs = _small_group_pairs(
            lookup_join(members, large_groups.rows, "group", "left_anti")
        )
        large_members = lookup_join(members, large_groups.rows, "group", "inner")
        pair_counts = _count_with_large_groups(small_pairs, large_members)
    else:
        pair_counts = _small_group_pairs(members).groupBy("item_a", "item_b").count()
    pairs = pair_counts.where("count >= 2").select(
        "item_a", "item_b", col("count").alias("both")
    )
    support_counts = members.groupBy("item").count()
    pairs = lookup_join(pairs, support_counts.toDF("item_a", "with_a"), "item_a")
    return lookup_join(pairs, support_counts.toDF("item_b", "with_b"), "item_b")
