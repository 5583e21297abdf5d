"""Operators on ordered rows within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lead, struct


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], period: Column
) -> DataFrame:
    """Pair consecutive distinct rows per key, as the structs ``earlier`` and ``later``.

    ``period`` must be non-decreasing in the sort order, such as the date of a timestamp. Rows are
    partitioned by key and period, and only period boundaries go through the per-key window, so a
    key with a long history is spread over many tasks.
    """
    entries = df.select(*keys, *order_by).distinct()
    entries = entries.select(
        *keys, period.alias("_period"), struct(*order_by).alias("earlier")
    )
    period_window = Window.partitionBy(*keys, "_period").orderBy("earlier")
    with_next = entries.withColumns(
        {
            "later": lead("earlier").over(period_window),
            "_first": first("earlier").over(period_window),
        }
    )
    is_period_end = col("later").isNull()
    next_period_start = lead("_first").over(
        Window.partitionBy(*keys).orderBy("_period")
    )
    pairs = with_next.unionByName(
        with_next.where(is_period_end).withColumn("later", next_period_start)
    )
    return pairs.where(~is_period_end).select(*keys, "earlier", "later")
