"""Slowly changing dimensions (SCD): compare a snapshot with a target table and apply the changes.

A snapshot has one row per natural key, while the target may have several. Comparisons are
null-safe, and members missing from the snapshot are left unchanged.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from starloom.functions.numbers import total
from starloom.operators.joins import lookup_join, anti_join
from starloom.operators.keys import get_max_key, assign_sequential_keys
from starloom.sources.scratch import StagedResult

EFFECTIVE_DATE_COLUMN = "row_effective_date"
EXPIRATION_DATE_COLUMN = "row_expiration_date"
CURRENT_FLAG_COLUMN = "current_row_flag"
CURRENT = "Current"
EXPIRED = "Expired"
OPEN_END_DATE = date(9999, 12, 31)


class MergeResult(NamedTuple):
    """The merged table, with counts of new keys, changed keys and expired or deleted rows."""

    table: DataFrame
    new: int
    changed: int
    retired: int

    @property
    def inserted(self) -> int:
        return self.new + self.changed


def is_current() -> Column:
    return col(CURRENT_FLAG_COLUMN) == CURRENT


def mark_current(df: DataFrame, effective_date: date) -> DataFrame:
    """Mark rows as current from ``effective_date``. A version covers [effective, expiration)."""
    return df.withColumns(
        {
            EFFECTIVE_DATE_COLUMN: lit(effective_date),
            EXPIRATION_DATE_COLUMN: lit(OPEN_END_DATE),
            CURRENT_FLAG_COLUMN: lit(CURRENT),
        }
    )


def column_diff(
    target: DataFrame, snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys, ``column_name``, ``old_value`` and ``new_value`` for each changed value."""
    new_values = snapshot.select(*keys, struct(*columns).alias("_new"))
    diff_structs = [
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("old_value"),
            col("_new")[column].cast("string").alias("new_value"),
        )
        for column in columns
    ]
    return (
        lookup_join(target, new_values, keys, "inner", nulls_match=True)
        .where(struct(*columns) != col("_new"))
        .select(*keys, inline(array(*diff_structs)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def overwrite_columns(
    target: DataFrame, snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """SCD Type 1: update matched rows with snapshot values, including nulls, without inserting."""
    new_values = snapshot.select(*keys, struct(*columns).alias("_new"))
    values = coalesce("_new", struct(*columns))
    joined = lookup_join(target, new_values, keys, nulls_match=True)
    return joined.withColumns({column: values[column] for column in columns}).drop(
        "_new"
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows that match ``changes`` by key, and insert the unmatched changes."""
    return anti_join(target, changes, keys).unionByName(changes.select(target.columns))


def _assign_keys_to_changes(
    target: DataFrame,
    baseline: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[Column | str],
    new_first: bool,
) -> StagedResult:
    """Assign surrogate keys to snapshot rows that are new or differ from any ``baseline`` match."""
    state = struct(*tracked_cols)
    baseline_stats = baseline.groupBy(*keys).agg(
        F.min(state).alias("_least"),
        F.max(state).alias("_greatest"),
        count("*").alias("_stored"),
    )
    is_new = col("_stored").isNull()
    is_changed = (state != col("_least")) | (state != col("_greatest"))
    changes = lookup_join(snapshot, baseline_stats, keys, nulls_match=True).where(
        is_new | is_changed
    )
    surrogate_key = target.columns[0]
    return assign_sequential_keys(
        changes.drop("_least", "_greatest"),
        surrogate_key,
        after=get_max_key(target, surrogate_key),
        order_by=[is_new.desc() if new_first else is_new.asc(), *keys],
        new=count_if(is_new),
        changed=count("_stored"),
        retired=total("_stored"),
    )


def replace_changed(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[Column | str],
) -> MergeResult:
    """Delete and reinsert members whose tracked values changed, then insert new members.

    The first target column is the surrogate key. New keys start above the maximum before
    deletion, so keys are never reused.
    """
    changes = _assign_keys_to_changes(
        target, target, snapshot, keys, tracked_cols, new_first=False
    )
    return MergeResult(upsert(target, changes.rows, keys), **changes.metrics)


def merge_versions(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[Column | str],
    effective_date: date,
) -> MergeResult:
    """SCD Type 2: expire the current rows of changed members and insert new versions.

    The first target column is the surrogate key, assigned to new members before changed ones.
    An old version expires on the effective date of the next.
    """
    current = target.where(is_current())
    changes = _assign_keys_to_changes(
        target, current, snapshot, keys, tracked_cols, new_first=True
    )
    superseded = changes.rows.select(*keys, lit(True).alias("_superseded"))
    should_expire = is_current() & col("_superseded")
    history = lookup_join(target, superseded, keys, nulls_match=True).withColumns(
        {
            EXPIRATION_DATE_COLUMN: when(should_expire, effective_date).otherwise(
                col(EXPIRATION_DATE_COLUMN)
            ),
            CURRENT_FLAG_COLUMN: when(should_expire, EXPIRED).otherwise(
                col(CURRENT_FLAG_COLUMN)
            ),
        }
    )
    inserted = mark_current(changes.rows, effective_date).select(target.columns)
    return MergeResult(
        history.select(target.columns).unionByName(inserted), **changes.metrics
    )


def build_version_history(
    snapshots: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history in one pass from snapshots dated by ``EFFECTIVE_DATE_COLUMN``.

    Each member's window partition holds one row per snapshot.
    """
    window = Window.partitionBy(*keys).orderBy(EFFECTIVE_DATE_COLUMN)
    state = struct(*tracked_cols)
    flagged = snapshots.withColumn("_same", state.eqNullSafe(lag(state).over(window)))
    next_effective_date = lead(EFFECTIVE_DATE_COLUMN).over(window)
    return flagged.where(~col("_same")).select(
        *snapshots.columns,
        coalesce(next_effective_date, lit(OPEN_END_DATE)).alias(EXPIRATION_DATE_COLUMN),
        when(next_effective_date.isNull(), CURRENT)
        .otherwise(EXPIRED)
        .alias(CURRENT_FLAG_COLUMN),
    )


def extend_history(
    target: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> tuple[DataFrame, int]:
    """Extend a ``build_version_history`` result; return it with the number of versions added.

    The first target column is the surrogate key. Snapshots dated on or before the target's latest
    effective date have already been processed and are ignored.
    """
    surrogate_key = target.columns[0]
    max_key, high_watermark = target.agg(
        F.max(surrogate_key), F.max(EFFECTIVE_DATE_COLUMN)
    ).first()
    new_snapshots = (
        snapshots.where(col(EFFECTIVE_DATE_COLUMN) > high_watermark)
        if high_watermark
        else snapshots
    )
    current = target.where(is_current()).drop(
        EXPIRATION_DATE_COLUMN, CURRENT_FLAG_COLUMN
    )
    candidates = current.unionByName(
        new_snapshots.select(current.columns[1:]), allowMissingColumns=True
    )
    versions = build_version_history(candidates, keys, tracked_cols).withColumnRenamed(
        surrogate_key, "_stored"
    )
    is_new = col("_stored").isNull()
    numbered = assign_sequential_keys(
        versions,
        "_fresh",
        max_key or 0,
        [~is_new, EFFECTIVE_DATE_COLUMN, *keys],
        new=count_if(is_new),
    )
    keyed_versions = numbered.rows.withColumn(
        surrogate_key, coalesce("_stored", "_fresh")
    )
    history = target.where(~is_current()).unionByName(
        keyed_versions.select(target.columns)
    )
    return history, numbered.metrics["new"]


def find_invalid_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions with a date gap, an overlap or an incorrect current flag."""
    next_effective_date = lead(EFFECTIVE_DATE_COLUMN).over(
        Window.partitionBy(*keys).orderBy(EFFECTIVE_DATE_COLUMN, EXPIRATION_DATE_COLUMN)
    )
    has_valid_expiration = col(EXPIRATION_DATE_COLUMN).eqNullSafe(
        coalesce(next_effective_date, lit(OPEN_END_DATE))
    )
    is_valid = has_valid_expiration & is_current().eqNullSafe(
        next_effective_date.isNull()
    )
    return versions.withColumn("_sound", is_valid).where(~col("_sound")).drop("_sound")


def build_change_feed(
    snapshots: DataFrame, key: str, date_col: str, last_date: date
) -> DataFrame:
    """Return the ``change_type`` of each member that differs between consecutive snapshots.

    A member's state is the set of its distinct rows. Each row is emitted for its own snapshot date
    and the next; a row present on only one side is a change. ``last_date`` is the date of the
    final snapshot, which may be empty. Only one row per snapshot date is broadcast.
    """
    dates = sort_array(array_union(collect_set(date_col), lit([last_date])))
    indexed_dates = snapshots.agg(dates.alias("dates")).select(
        "dates", posexplode("dates").alias("at", date_col)
    )
    comparison_dates = indexed_dates.select(
        date_col,
        when(col("at") > 0, col(date_col)).alias("_later"),
        get("dates", col("at") + 1).alias("_earlier"),
    )
    value_cols = [column for column in snapshots.columns if column != date_col]
    aligned = (
        snapshots.dropna(subset=key)
        .join(broadcast(comparison_dates), date_col)
        .drop(date_col)
    )
    aligned = aligned.unpivot(
        value_cols, ["_later", "_earlier"], "_side", date_col
    ).dropna(subset=date_col)
    row_presence = aligned.groupBy(*value_cols, date_col).agg(
        bool_or(col("_side") == "_earlier").alias("_was"),
        bool_or(col("_side") == "_later").alias("_is"),
    )
    change_type = (
        when(~bool_or("_was"), "insert")
        .when(~bool_or("_is"), "delete")
        .when(bool_or(col("_was") != col("_is")), "update")
    )
    return (
        row_presence.groupBy(key, date_col)
        .agg(change_type.alias("change_type"))
        .dropna()
    )
