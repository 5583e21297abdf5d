"""Operators to deduplicate, union and replicate rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

MAX_COPIES_PER_ROW = 1024

_KEY_BUCKETS = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a label column that holds each one's name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_names = [item for item in order_by if isinstance(item, str)]
    sort_cols = [
        item if isinstance(item, str) else item.alias(f"_order_{position}")
        for position, item in enumerate(order_by)
    ]
    other_cols = [column for column in df.columns if column not in (*keys, *sort_names)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*sort_cols, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` then the other columns, nulls first.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the last row per key, using the same ordering as ``first_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out such as an explode.

    The partition count is explicit because AQE would coalesce partitions that are still small.
    """
    return df.repartition(get_shuffle_partitions(df), *partition_cols)


def collapse_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Collapse identical rows into one, counted in ``count_col``; the inverse of ``repeat_rows``.

    Identical rows compress so well that AQE, which measures partitions in bytes, misses the join
    skew they cause. Collapsing them reduces the row count before the shuffle.
    """
    return df.groupBy(df.columns).agg(count("*").alias(count_col))


def hot_key_condition(df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every hot key, with some false positives.

    Scans the key column once and collects row counts for 4,096 hash buckets. Any unmatched key
    has at most 1/2,048 of the rows, plus ``MAX_COPIES_PER_ROW``.
    """
    bucket = pmod(xxhash64(key), _KEY_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = 2 * sum(bucket_sizes.values()) / _KEY_BUCKETS + MAX_COPIES_PER_ROW
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def collapse_hot_key_duplicates(
    df: DataFrame, key: str, count_col: str = "copies"
) -> DataFrame:
    """Collapse duplicates that match ``hot_key_condition``; other rows get a count of 1.

    When most rows are unique, collapsing them all would cost a shuffle and memory for no benefit.
    """
    is_hot_key = hot_key_condition(df, key)
    passthrough = df.where(~is_hot_key).withColumn(count_col, lit(1).cast("bigint"))
    return passthrough.union(collapse_duplicates(df.where(is_hot_key), count_col))


def _split_copy_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row into chunks of at most ``MAX_COPIES_PER_ROW`` copies, at offset ``_start``."""
    offsets = sequence(lit(0), col(count_col) - 1, lit(MAX_COPIES_PER_ROW))
    chunk_size = least(col(count_col) - col("_start"), lit(MAX_COPIES_PER_ROW))
    return df.withColumn("_start", explode(offsets)).withColumn(count_col, chunk_size)


def _explode_copies(df: DataFrame, count_col: str, key: str | None = None) -> DataFrame:
    explode_expr = posexplode(array_repeat(lit(0), col(count_col).cast("int")))
    exploded = df.select("*", explode_expr.alias("_copy", "_zero"))
    if key:
        offset = col("_start") if "_start" in df.columns else 0
        exploded = exploded.withColumn(key, col(key) + offset + col("_copy"))
    return exploded.drop("_copy", "_zero", "_start", count_col)


def repeat_rows(
    df: DataFrame,
    count_col: str = "copies",
    most: int | None = None,
    key: str | None = None,
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    Rows with high counts are first split into chunks and repartitioned. This requires a second
    scan, unless ``most``, an upper bound on the counts, rules out such rows. If given, the ``key``
    column is incremented for each successive copy.
    """
    if most is not None and most <= MAX_COPIES_PER_ROW:
        return _explode_copies(df, count_col, key)
    within_limit = col(count_col) <= MAX_COPIES_PER_ROW
    chunks = repartition_for_fanout(
        _split_copy_counts(df.where(~within_limit), count_col)
    )
    return _explode_copies(df.where(within_limit), count_col, key).union(
        _explode_copies(chunks, count_col, key)
    )


def sort_skewed_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort data with many identical rows, which a plain sort would send to a single partition."""
    collapsed = collapse_duplicates(df, "_copies")
    return _explode_copies(
        _split_copy_counts(collapsed, "_copies").orderBy(*order_by, "_start"), "_copies"
    )
