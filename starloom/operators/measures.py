"""Prior-period means and ranks, computed without pairwise self-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide

from starloom.functions.numbers import is_finite, total
from starloom.operators.joins import all_not_null, lookup_join


def running_totals(
    observations: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Sum and count finite values per key and period, with running totals of prior periods.

    Returns the key, the period, ``own_sum``, ``own_count``, ``prior_sum`` and ``prior_count``.
    ``weights`` (key, period, ``weight``) adds periods that may have no observations, along with
    their summed ``weight``. Rows with a null key or period are ignored. The window processes one
    row per period, however many observations a key has.
    """
    rows = observations.where(is_finite(col(value_col))).select(
        key, period_col, value_col
    )
    aggregates = [
        total(value_col).alias("own_sum"),
        count(value_col).alias("own_count"),
    ]
    if weights is not None:
        rows = rows.unionByName(
            weights.select(key, period_col, "weight"), allowMissingColumns=True
        )
        aggregates.append(F.sum("weight").alias("weight"))
    period_totals = (
        rows.where(all_not_null(key, period_col))
        .groupBy(key, period_col)
        .agg(*aggregates)
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return period_totals.select(
        "*",
        F.sum("own_sum").over(prior_window).alias("prior_sum"),
        F.sum("own_count").over(prior_window).alias("prior_count"),
    )


def prior_mean(
    observations: DataFrame,
    targets: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Return the ``mean`` over strictly earlier periods for each key and period in ``targets``."""
    totals = running_totals(
        observations, key, period_col, value_col, targets.withColumn("weight", lit(1))
    )
    mean = try_divide("prior_sum", "prior_count")
    return totals.where(col("weight").isNotNull()).select(
        key, period_col, mean.alias("mean")
    )


def pooled_prior_mean(
    observations: DataFrame,
    weights: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Return the ``mean`` per key, weighting each value by the number of rows in later periods.

    The ``weight`` column of ``weights`` holds the row count for each key and period.
    """
    totals = running_totals(observations, key, period_col, value_col, weights)
    weight = col("weight")
    mean = try_divide(
        F.sum(weight * col("prior_sum")), F.sum(weight * col("prior_count"))
    )
    return totals.where(weight.isNotNull()).groupBy(key).agg(mean.alias("mean"))


def with_rank(
    rows: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Rank rows in each group by descending score, like SQL ``RANK``; null keys form a group.

    The window runs over each group's distinct scores, so it scales to groups of any size for
    low-cardinality scores such as counts and rounded means.
    """
    higher_score_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    higher_count = coalesce(F.sum("count").over(higher_score_window), lit(0))
    ranks = (
        rows.groupBy(*group_cols, score_col)
        .count()
        .select(*group_cols, score_col, (higher_count + 1).alias(rank_col))
    )
    return lookup_join(rows, ranks, [*group_cols, score_col], nulls_match=True)
