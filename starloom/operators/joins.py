"""Skew-resistant joins that distribute hot keys across the cluster."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    pmod,
    to_date,
    xxhash64,
)

from starloom.operators.rows import (
    collapse_duplicates,
    repeat_rows,
    get_shuffle_partitions,
    repartition_for_fanout,
)
from starloom.sources.sizing import fits_broadcast

# Above this row count, a batch's keys are unlikely to be broadcast.
SMALL_BATCH = 200_000


def _opaque_column_sql(column: str) -> str:
    """Return a SQL identity expression that the optimiser does not simplify to ``column``."""
    return f"greatest(`{column}`, `{column}`)"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup``; duplicate lookup keys multiply rows.

    Adaptive query execution broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which is not
    the case after an aggregate or another join on the same key. Joining on copies of the key
    forces new shuffles. Skew detection uses compressed size, so it misses large numbers of
    identical rows; use ``deduplicated_join`` or ``salted_join`` for those.
    """
    keys = [on] if isinstance(on, str) else list(on)
    equality_op = "<=>" if nulls_match else "="
    left = rows.selectExpr(
        "*", *(f"{_opaque_column_sql(key)} AS `_left_{key}`" for key in keys)
    )
    right = lookup.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = " AND ".join(
        f"`_left_{key}` {equality_op} {_opaque_column_sql('_right_' + key)}"
        for key in keys
    )
    temp_cols = [f"_{side}_{key}" for side in ("left", "right") for key in keys]
    return left.join(right, expr(condition), how).drop(*temp_cols)


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    on: str,
    how: str = "left",
    partition_by: str | None = None,
) -> DataFrame:
    """Run ``lookup_join`` on a narrow lookup of ``size`` rows, broadcast if it fits in memory.

    Spark's broadcast threshold ignores the other side, so it can shuffle a hundred times more than
    it would have to broadcast. ``partition_by`` repartitions the result by that column of ``rows``.
    When broadcasting, that shuffle runs before the join, while the rows are still narrow.
    """

    def maybe_repartition(df: DataFrame) -> DataFrame:
        return repartition_for_fanout(df, partition_by) if partition_by else df

    if fits_broadcast(rows.sparkSession, size):
        return lookup_join(maybe_repartition(rows), broadcast(lookup), on, how)
    return maybe_repartition(lookup_join(rows, lookup, on, how))


def deduplicated_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Deduplicate rows that have no id, run ``lookup_join``, then restore the duplicates."""
    return repeat_rows(
        lookup_join(collapse_duplicates(rows, "_copies"), lookup, on, how), "_copies"
    )


def _with_salt(rows: DataFrame, salt_by: Sequence[Column | str]) -> DataFrame:
    salt = pmod(xxhash64(*salt_by), get_shuffle_partitions(rows)).cast("int")
    return rows.withColumn("_salt", salt)


def _join_on_salts(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Replicate each ``lookup`` row for the salts it lists, then join on the keys and salt."""
    replicated = lookup.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting on ``salt_by`` to distribute each key across tasks.

    Salting is per row, so it works however well a hot key compresses. Lookup rows are replicated
    only for salts that occur with their key, so rare keys cost no extra copies. ``rows`` is read
    twice.
    """
    salted = _with_salt(rows, salt_by)
    salts_by_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    return _join_on_salts(salted, salts_by_key.join(lookup, list(keys)), keys, how)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    having: Column | str = "true",
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows with a null key and groups that fail ``having`` are dropped. ``rows`` is read twice and
    is salted as in ``salted_join``.
    """
    salted = _with_salt(rows, salt_by)
    aggregates = (column.alias(name) for name, column in totals.items())
    groups = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"), *aggregates)
    return _join_on_salts(salted, groups.where(having), keys, "inner")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    return lookup_join(
        rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other``, using null-safe equality."""
    return lookup_join(
        rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match=True
    )


def anti_join_small_batch(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Run ``anti_join`` for a batch that is usually much smaller than the existing table.

    A plain anti join would shuffle ``existing``. Filtering it to the batch's keys first needs only
    a scan, provided those keys can be broadcast. If the batch's ``size`` is too large for that, it
    is joined directly, which does not reshuffle a batch that is already grouped by the keys.
    """
    if size <= SMALL_BATCH:
        return anti_join(batch, semi_join(existing, batch, keys), keys)
    keys_not_null = all_not_null(*keys)
    null_key_rows = anti_join(
        batch.where(~keys_not_null), existing.where(~keys_not_null), keys
    )
    return null_key_rows.unionByName(
        batch.where(keys_not_null).join(existing, list(keys), "left_anti")
    )


def with_date_keys(
    rows: DataFrame, calendar: DataFrame, **roles: Column | str
) -> DataFrame:
    """Add one date key per role; each keyword maps a new key column to a date or timestamp.

    ``calendar`` has two columns, key and date. Regardless of data volume, it has at most one row
    for each of the 132,319 days in the supported range, so it is always broadcast.
    """
    for role, date_col in roles.items():
        dates = broadcast(calendar.toDF(role, "_day"))
        rows = rows.join(dates, to_date(date_col) == col("_day"), "left").drop("_day")
    return rows


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))
