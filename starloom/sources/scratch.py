"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.sources.files import Folder
from starloom.sources.tables import COMPRESSION

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


class StagedResult(NamedTuple):
    """A materialised DataFrame with the row count and metrics collected while writing it."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Make a fresh folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing ``scratch_scope`` ends, or else when the application does.
    """
    folder = (
        Folder(spark, _get_checkpoint_root(spark)) / f"starloom-{purpose}-{uuid4().hex}"
    )
    file_system, path = folder.resolve()
    file_system.mkdirs(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        file_system.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created within this scope on exit. Also works as a decorator."""
    tracked_folders: list[Folder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = folder.resolve()
            file_system.delete(path, True)


def stage(rows: DataFrame, **metrics: Column) -> StagedResult:
    """Write a DataFrame to a scratch folder and read it back to truncate its lineage.

    The row count and named metrics are observed during the write, without an extra scan.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, "stage") / "rows").path
    observation = Observation()
    aggregates = [column.alias(name) for name, column in metrics.items()]
    observed_df = rows.observe(observation, count("*").alias("_size"), *aggregates)
    observed_df.write.parquet(path, compression=COMPRESSION)
    metric_values = dict(observation.get)
    return StagedResult(
        spark.read.schema(rows.schema).parquet(path),
        metric_values.pop("_size"),
        metric_values,
    )
