"""Readers for the source tables used by the loads."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from starloom.schemas import SOURCE_TABLES
from starloom.session import run_concurrently
from starloom.sources.files import Folder
from starloom.sources.sizing import (
    split_scan,
    tune_session_for_size,
    count_required_slices,
)
from starloom.sources.tables import TableSpec


class IncompleteSourceError(ValueError):
    """Raised when the source is missing a required table or column."""


@dataclass(frozen=True)
class Source(ABC):
    """Named source tables, read lazily with their declared schemas."""

    spark: SparkSession
    substitutes: dict[str, DataFrame] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def _scan(self, spec: TableSpec) -> DataFrame:
        """Read a table."""

    @abstractmethod
    def _stored_columns(self, spec: TableSpec) -> list[str]:
        """Return the table's actual column names, or an empty list if it does not exist."""

    def read(self, spec: TableSpec) -> DataFrame:
        if spec.name in self.substitutes:
            return self.substitutes[spec.name]
        return self._scan(spec)

    def replacing(self, spec: TableSpec, df: DataFrame) -> Self:
        """Return a copy of the source with one table overridden by ``df``."""
        return replace(
            self, substitutes={**self.substitutes, spec.name: spec.conform(df)}
        )

    def where(self, spec: TableSpec, condition: Column) -> Self:
        """Return a copy of the source with one table filtered by ``condition``."""
        return self.replacing(spec, self.read(spec).where(condition))

    def snapshot(self, specs: Iterable[TableSpec]) -> Self:
        """Return a stable snapshot that is cheap to re-read. This is a no-op for file sources."""
        return self

    def require(self, specs: Iterable[TableSpec]) -> None:
        """Raise if a table or column is missing; a declared schema would silently read nulls."""
        specs = [spec for spec in specs if spec.name not in self.substitutes]
        table_columns = run_concurrently(
            self.spark, *(partial(self._stored_columns, spec) for spec in specs)
        )
        missing = []
        for spec, columns in zip(specs, table_columns, strict=True):
            actual_columns = {column.lower() for column in columns}
            missing_columns = [
                f"{spec.name}.{column}"
                for column in spec.columns
                if column not in actual_columns
            ]
            missing += missing_columns if actual_columns else [spec.name]
        if missing:
            raise IncompleteSourceError(f"the source lacks {', '.join(missing)}")


@dataclass(frozen=True)
class ParquetSource(Source):
    """A source folder containing one ``<table>.parquet`` file or subfolder per table.

    ``spark`` is tuned for the largest table, and those settings apply to all downstream work.
    Tables with row groups too large for one task are read in slices.
    """

    folder: str
    sized: bool = field(default=False, kw_only=True)
    _slices: dict[str, int] = field(
        default_factory=dict, kw_only=True, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.sized:
            max_table_bytes = max(
                Folder(self.spark, self._path(spec)).size() for spec in SOURCE_TABLES
            )
            object.__setattr__(
                self, "spark", tune_session_for_size(self.spark, max_table_bytes)
            )
            object.__setattr__(self, "sized", True)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def _scan(self, spec: TableSpec) -> DataFrame:
        path = self._path(spec)
        scan_df = self.spark.read.schema(spec.ddl).parquet(path)
        if path not in self._slices:
            self._slices[path] = count_required_slices(
                scan_df, Folder(self.spark, path)
            )
        return split_scan(scan_df, self._slices[path])

    def _stored_columns(self, spec: TableSpec) -> list[str]:
        try:
            return self.spark.read.parquet(self._path(spec)).columns
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
