"""Shared load helpers: integrity checks, appends with surrogate keys and load metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starloom.operators.joins import anti_join
from starloom.operators.keys import assign_sequential_keys
from starloom.sources.scratch import StagedResult, scratch_scope
from starloom.sources.tables import Table

logger = logging.getLogger(__name__)


class LoadIntegrityError(RuntimeError):
    """A load stopped writing because it would corrupt its table or found it already corrupt."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics from a single load of a table."""

    table: str
    figures: dict[str, Any]

    def __getitem__(self, metric_name: str) -> Any:
        return self.figures[metric_name]


def report_load(table: Table, **metrics: Any) -> LoadReport:
    """Log the load metrics and return them as a ``LoadReport``."""
    logger.info(
        "%s: %s", table.spec.name, ", ".join(f"{k}={v}" for k, v in metrics.items())
    )
    return LoadReport(table.spec.name, metrics)


def require_empty(table: Table) -> None:
    """Raise if the table has rows, so that rerunning an initial load cannot duplicate them."""
    if table.exists() and not table.read().isEmpty():
        raise LoadIntegrityError(f"{table.spec.name} already has rows")


def assign_surrogate_keys(
    table: Table,
    rows: DataFrame,
    order_by: Sequence[Column | str] = (),
    **metrics: Column,
) -> StagedResult:
    """Assign sequential surrogate keys, starting after the table's current maximum."""
    return assign_sequential_keys(
        rows, table.spec.key, table.highest(), order_by, **metrics
    )


@scratch_scope()
def append_numbered(
    table: Table, rows: DataFrame, order_by: Sequence[Column | str] = ()
) -> int:
    """Append rows with new surrogate keys and return the number of rows appended."""
    staged = assign_surrogate_keys(table, rows, order_by)
    return table.append(staged.rows) if staged.size else 0


def filter_new_rows(rows: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table, using a null-safe anti join."""
    return anti_join(rows, table.read(), keys) if table.exists() else rows


def insert_missing(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
) -> int:
    """Append the rows whose key is not in the table. Incoming rows are not deduplicated."""
    return append_numbered(table, filter_new_rows(rows, table, keys), order_by)


def read_with_batch_number(table: Table, first_report: LoadReport) -> DataFrame:
    """Read a table loaded by two appends, adding each row's ``batch`` number (1 or 2)."""
    batch = when(col(table.spec.key) <= first_report["loaded"], 1).otherwise(2)
    return table.read().withColumn("batch", batch)
