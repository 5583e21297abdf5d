"""Table specifications and storage with atomic writes."""

import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.sources.csv_files import read_csv, write_csv
from starloom.sources.files import Folder

PartitionIds = Collection[int] | None

# Sequential keys dominate fact table size under Snappy and compress much better with zstd.
COMPRESSION = "zstd"

_COMPLETION_MARKER = "_COMPLETE"
_MAX_KEY_MARKER_PREFIX = "_HIGHEST_"
_REPLACES_MARKER_PREFIX = "_REPLACES_"
_PARTITION_PREFIX = "part="
_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>append|replace|update)-[0-9a-f]{8}-(?P<run>.*)"
)


def partition_by_key_range(key_expr: str) -> str:
    """Return SQL that range-partitions by a sequential key, colocating recent rows.

    Ranges widen as keys grow, keeping both partition count and partition size near the square
    root of the table size. There are at most 4,096 partitions for any key values.
    """
    return f"floor(sqrt(abs({key_expr} / 256))) % 4096"


def partition_by_half_year(date_expr: str) -> str:
    """Return SQL that partitions by the half-year of a date."""
    return f"year({date_expr}) * 2 + if(month({date_expr}) > 6, 1, 0)"


class TableSpec:
    """A table's name and schema, given as ordered columns with their Spark types."""

    def __init__(self, name: str, /, **types: str):
        self.name = name
        self.types = types
        self.partition: str | None = None
        self.progress = f"`{self.key}`" if types[self.key] == "bigint" else "0"

    def partitioned_by(self, expression: str | None) -> Self:
        """Partition by an integer SQL expression to limit the data that each batch touches."""
        self.partition = expression
        return self

    def resuming_by(self, expression: str) -> Self:
        """Use an integer SQL expression instead of the key as the ``Table.highest`` high-water mark."""
        self.progress = expression
        return self

    def part(self) -> Column:
        """Return the partition id column. Nulls map to -1, and unpartitioned tables use 0."""
        return expr(f"CAST(coalesce({self.partition or 0}, -1) AS bigint) AS part")

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        """The first column, which in a warehouse table is the surrogate key."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, cast to their declared types."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame whose plan lets the optimiser eliminate joins against it."""
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(0).selectExpr(*nulls).limit(0)


class Table(ABC):
    """The table storage interface used by the loads. Assumes a single writer per table at a time."""

    spec: TableSpec

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, without running a Spark job."""

    @abstractmethod
    def read(self, partition_ids: PartitionIds = None) -> DataFrame:
        """Read all or selected partitions with the declared schema. A missing table reads as empty."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Atomically append ``df`` and return its row count. An empty batch is a no-op."""

    @abstractmethod
    def replace(self, df: DataFrame, partition_ids: PartitionIds = None) -> int:
        """Atomically overwrite the table or selected partitions; return the number of rows written.

        ``df`` may be derived from this table. Rows outside the selected partitions are appended.
        """

    @abstractmethod
    def written_by_run(self) -> bool:
        """Return whether a write has already been committed under this table's run id."""

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the sorted partition ids of ``df``, collecting one value per partition."""
        return sorted(
            partition_id
            for (partition_id,) in df.select(self.spec.part()).distinct().collect()
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions that the rows of ``df`` belong to."""
        return self.read(
            self.parts_of(df) if self.spec.partition and self.exists() else None
        )

    def highest(self) -> int:
        """Return the high-water mark that a load resumes from, or 0. May reflect deleted rows."""
        if not self.exists():
            return 0
        return self.read().selectExpr(f"max({self.spec.progress})").first()[0] or 0


def union_untouched_partitions(
    table: Table, df: DataFrame, partition_ids: Collection[int]
) -> DataFrame:
    """Union ``df`` with the table's rows outside the partitions being overwritten."""
    untouched_df = table.read().where(~table.spec.part().isin(list(partition_ids)))
    return untouched_df.union(table.spec.conform(df))


def _numbers(names: list[str], prefix: str) -> set[int]:
    return {int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)}


def _parse_partition_id(path: str) -> int | None:
    """Return the partition id from a folder path, or None for an unpartitioned write."""
    return min(_numbers(path.split("/")[-1:], _PARTITION_PREFIX), default=None)


@dataclass(frozen=True)
class FolderTable(Table):
    """A file-based table that stores each write in a new, versioned subfolder.

    A completion marker commits the subfolder, so partial writes are never visible and files in
    use by running queries are never overwritten. The current state is the last full overwrite
    plus all later writes. Each write stores its partitions as ``part=N`` subfolders and records
    any partitions it replaces in marker files next to the completion marker.
    """

    folder: Folder
    spec: TableSpec
    run_id: str = ""
    as_csv: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]*", self.run_id):
            raise ValueError(
                f"a run id has only letters, digits, '_', '.', '-': {self.run_id!r}"
            )

    def exists(self) -> bool:
        return bool(self._writes())

    def read(self, partition_ids: PartitionIds = None) -> DataFrame:
        df = self._read(self.paths(partition_ids))
        return (
            df
            if partition_ids is None
            else df.where(self.spec.part().isin(list(partition_ids)))
        )

    def read_run(self) -> DataFrame:
        """Read only the rows written under this table's run id."""
        return self._read(
            [self._path(write) for write in self._writes() if self._is_own(write)]
        )

    def append(self, df: DataFrame) -> int:
        return self._write(df, "append")

    def replace(self, df: DataFrame, partition_ids: PartitionIds = None) -> int:
        if partition_ids is None:
            return self._write(df, "replace")
        if None not in map(_parse_partition_id, self.paths(partition_ids)):
            return self._write(df, "update", partition_ids)
        return self._write(
            union_untouched_partitions(self, df, partition_ids), "replace"
        )

    def highest(self) -> int:
        """Read the high-water mark from marker files, scanning the table if any commit lacks one."""
        max_keys = [
            _numbers(self._listing(write), _MAX_KEY_MARKER_PREFIX)
            for write in self._current_writes()
        ]
        return (
            max(map(max, max_keys), default=0) if all(max_keys) else super().highest()
        )

    def written_by_run(self) -> bool:
        return any(self._is_own(write) for write in self._writes())

    def paths(self, partition_ids: PartitionIds = None) -> list[str]:
        """List the active folders for all or selected partitions. Superseded ones can be expired."""
        writes = self._current_writes()
        if not self.spec.partition:
            return [self._path(write) for write in writes]
        paths, replaced_ids = [], set()
        for write in reversed(writes):
            names = self._listing(write)
            active_ids = _numbers(names, _PARTITION_PREFIX) - replaced_ids
            selected_ids = (
                active_ids
                if partition_ids is None
                else active_ids.intersection(partition_ids)
            )
            paths += [
                f"{self._path(write)}/{_PARTITION_PREFIX}{partition_id}"
                for partition_id in selected_ids
            ]
            if any(name.endswith(".parquet") for name in names):
                paths.append(self._path(write))
            replaced_ids |= _numbers(names, _REPLACES_MARKER_PREFIX)
        return sorted(paths)

    def scattered_parts(self, min_writes: int) -> list[int]:
        """List the partitions fragmented across at least ``min_writes`` writes."""
        counts = Counter(map(_parse_partition_id, self.paths()))
        return sorted(
            {
                partition_id or 0
                for partition_id, count in counts.items()
                if count >= min_writes
            }
        )

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((int(write["number"]) for write in self._writes()), default=0)

    def _is_own(self, write: re.Match) -> bool:
        return bool(self.run_id) and write["run"] == self.run_id

    def _path(self, write: re.Match) -> str:
        return (self.folder / write.string).path

    def _listing(self, write: re.Match) -> list[str]:
        return (self.folder / write.string).children()

    def _current_writes(self) -> list[re.Match]:
        writes = self._writes()
        start = max(
            (i for i, write in enumerate(writes) if write["kind"] == "replace"),
            default=0,
        )
        return writes[start:]

    def _writes(self) -> list[re.Match]:
        committed_names = self.folder.children_marked(_COMPLETION_MARKER)
        for name in committed_names or self.folder.children():
            if not _WRITE_FOLDER_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{self.folder.path} is not a warehouse table: it holds {name}"
                )
        return [_WRITE_FOLDER_PATTERN.fullmatch(name) for name in committed_names]

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return self.spec.empty(spark)
        if self.as_csv:
            return read_csv(spark, paths, self.spec.ddl)
        return spark.read.schema(self.spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, mode: str, replaced_ids: Collection[int] = ()
    ) -> int:
        target = (
            self.folder
            / f"{self.version() + 1:08d}-{mode}-{uuid4().hex[:8]}-{self.run_id}"
        )
        observation = Observation()
        max_key_expr = expr(f"max({self.spec.progress}) AS top")
        observed_df = self.spec.conform(df).observe(
            observation, F.count("*").alias("size"), max_key_expr
        )
        if self.as_csv:
            write_csv(observed_df, target.path)
        elif self.spec.partition:
            partitioned_df = observed_df.select("*", self.spec.part())
            partitioned_df.write.partitionBy("part").parquet(
                target.path, compression=COMPRESSION
            )
        else:
            observed_df.write.parquet(target.path, compression=COMPRESSION)
        metrics = observation.get
        if metrics["size"] or replaced_ids or mode == "replace":
            target.note(f"{_MAX_KEY_MARKER_PREFIX}{metrics['top'] or 0}")
            for partition_id in replaced_ids:
                target.note(f"{_REPLACES_MARKER_PREFIX}{partition_id}")
            target.mark(_COMPLETION_MARKER)
        else:
            file_system, target_path = target.resolve()
            file_system.delete(target_path, True)
        return metrics["size"]
