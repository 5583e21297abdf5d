"""The warehouse of stored tables that the loads read and write."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Folder
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import FolderTable, Table, TableSpec


@dataclass(frozen=True)
class Warehouse(ABC):
    """A collection of stored tables, with data quality findings written under ``root``."""

    spark: SparkSession
    root: str
    run_id: str = field(default="", kw_only=True)

    @abstractmethod
    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table, which may not exist yet."""

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def findings(self, spec: TableSpec, as_csv: bool = False) -> FolderTable:
        """Return an audit table of rows that a load corrected, dropped or quarantined."""
        folder = Folder(self.spark, self.root) / "findings" / spec.name
        return FolderTable(folder, spec, self.run_id, as_csv)

    def for_run(self, run_id: str) -> Self:
        """Return a copy that tags each write with ``run_id`` so reruns can detect earlier writes."""
        return replace(self, run_id=run_id)


class ParquetWarehouse(Warehouse):
    """A warehouse with one folder of Parquet files per table under ``root``."""

    def table(self, spec: TableSpec) -> FolderTable:
        return FolderTable(Folder(self.spark, self.root) / spec.name, spec, self.run_id)


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in shared scratch storage for runs with no persistent output."""
    return ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse").path)
