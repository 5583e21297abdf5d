"""Shared Spark helpers for corpus operators: table reads, input columns and checkpoints."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from starloom.sources.scratch import (
    StagedResult,
    create_scratch_folder,
    scratch_scope,
    stage,
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table and set a small Arrow batch size on the session if none is configured.

    Sending a batch to a Python worker keeps several copies of it in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Locate a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def decodable_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced so that Python can decode it."""
    return make_valid_utf8(text_or_empty(column))


def text_digest(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return unhex(sha2(text_bytes(column), 256))


def document_key() -> Column:
    """Build a non-null, deterministic key from the document ID and text digest.

    Including the ID spreads duplicate texts across partitions.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, text_digest().alias("digest")).alias("key")


@contextmanager
def _use_checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _CHECKPOINT_SETTINGS}
    try:
        for name, value in _CHECKPOINT_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def checkpoint(df: DataFrame, **metrics: Column) -> StagedResult:
    """Write a DataFrame to shared scratch storage and clean up its shuffle files.

    This limits a job's peak disk usage to that of its largest step instead of the sum of all steps.
    """
    with _use_checkpoint_settings(df.sparkSession):
        return stage(df, **metrics)


def checkpoint_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    path = (create_scratch_folder(spark, "result") / "rows").path
    with scratch_scope(), _use_checkpoint_settings(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
