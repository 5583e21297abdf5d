"""Exact deduplication against a digest index that persists across batches."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    struct,
)

from starloom.llm.corpus import checkpoint, document_key, text_digest
from starloom.operators.joins import salted_join
from starloom.sources.files import Folder
from starloom.sources.scratch import create_scratch_folder

_LAYOUT_PREFIX = "buckets-"
_INDEX_SCHEMA = "digest binary, keep_id bigint"


def compute_digests(documents: DataFrame) -> DataFrame:
    """Hash the texts in one pass and checkpoint ``doc_id``, ``digest`` and a unique ``row`` id."""
    digests = documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_digest().alias("digest"),
        monotonically_increasing_id().alias("row"),
    )
    return checkpoint(digests).rows


class DigestIndex:
    """Index mapping each distinct text's SHA-256 ``digest`` to its canonical id, ``keep_id``.

    The Parquet files are bucketed and sorted by digest, so a batch is joined with them bucket by
    bucket and the index itself is never shuffled. ``buckets`` applies only to a new index and
    defaults to the session's shuffle partitions; allow one bucket per few million texts. If
    ``folder`` is omitted, a scratch folder is used. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        root = (
            Folder(spark, folder) if folder else create_scratch_folder(spark, "digests")
        )
        layout_dirs = [
            name for name in root.children() if name.startswith(_LAYOUT_PREFIX)
        ]
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.spark = spark
        self.buckets = int(
            layout_dirs[0].removeprefix(_LAYOUT_PREFIX)
            if layout_dirs
            else requested_buckets
        )
        file_system, path = (root / f"{_LAYOUT_PREFIX}{self.buckets}").resolve()
        file_system.mkdirs(path)
        self.location = file_system.makeQualified(path).toString()

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the files as a catalog table, which bucketing requires."""
        table_name = f"starloom_digests_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION {location}",
            location=self.location,
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def read(self) -> DataFrame:
        with self._as_table() as table_name:
            return self.spark.table(table_name).select("digest", "keep_id")

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        """Aggregate a batch to one row per digest and sort-merge join it with the index.

        The aggregate is checkpointed first. Otherwise the optimiser pushes the join with a small
        index below the aggregation, sending all duplicates of a text to a single task.
        """
        digest_groups = digests.groupBy("digest").agg(
            F.max(struct("doc_id", "row")).alias("last"), count("*").alias("group_size")
        )
        bucketed = checkpoint(digest_groups).rows.repartition(self.buckets, "digest")
        return bucketed.join(self.read().hint("merge"), "digest", how)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return digests missing from the index, with their largest ``doc_id`` as ``keep_id``."""
        return self._merge(digests, "left_anti").selectExpr(
            "digest", "last.doc_id AS keep_id"
        )

    def admit(self, digests: DataFrame) -> int:
        """Append new digests to the index and return their count. Safe to retry after a failure."""
        observation = Observation()
        new_digests = self.unseen(digests).observe(
            observation, count("*").alias("texts")
        )
        with self._as_table() as table_name:
            new_digests.write.insertInto(table_name)
        return observation.get["texts"]

    def compact_into(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Compact this index into an empty one, with one sorted file per bucket, and return it.

        Every batch adds a file to each bucket, and an index can outgrow its number of
        ``buckets``. The source is left unchanged and can be expired once its readers have migrated.
        """
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        if not compacted.read().isEmpty():
            raise ValueError(f"{folder} already holds an index")
        # Read as plain Parquet, or Spark would skip the shuffle because of the existing bucketing.
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(self.location)
        with compacted._as_table() as table_name:
            entries.repartition(compacted.buckets, "digest").write.insertInto(
                table_name
            )
        return compacted

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Flag which already indexed rows to keep. See ``flag_exact_duplicates`` for the output."""
        joined = salted_join(
            digests, self._merge(digests, "inner"), ["digest"], ["row"]
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")) & expr("row = last.row")
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )


def flag_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Add a batch to the index (a new one by default) and flag which rows to keep.

    Texts are compared byte for byte, with null treated as empty. An already indexed text keeps its
    canonical id. Otherwise the largest ``doc_id`` becomes canonical, with nulls ordered first, and
    exactly one of the rows with that id is kept. Reprocessing a batch is idempotent. Texts are
    hashed without truncation, other columns are ignored, and empty input gives empty output.

    Returns each row's ``doc_id``, the canonical id as ``keep_id``, the number of rows in the batch
    with the same text as ``group_size``, the ``kept`` flag, and the SHA-256 ``digest``.
    """
    index = index or DigestIndex(documents.sparkSession)
    digests = compute_digests(documents)
    index.admit(digests)
    return index.verdicts(digests)


def drop_exact_duplicates(
    documents: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the rows that ``flag_exact_duplicates`` marks as kept, with all their columns.

    Regardless of input size, texts are shuffled once for a hash anti join with the dropped keys,
    which needs no sort. They are deduplicated first only if some rows share both id and text.
    """
    duplicates = flag_exact_duplicates(documents, index).where(
        "group_size > 1 OR NOT kept"
    )
    key_flags = duplicates.groupBy(struct("doc_id", "digest").alias("key")).agg(
        bool_or("kept").alias("stays"), (count("*") > 1).alias("repeats")
    )
    duplicate_keys = checkpoint(
        key_flags.where("repeats OR NOT stays"), repeats=count_if("repeats")
    )
    keyed_rows = documents.select(document_key(), struct("*").alias("row"))
    if duplicate_keys.metrics["repeats"]:
        keyed_rows = keyed_rows.dropDuplicates(["key"])
    dropped_keys = duplicate_keys.rows.where("NOT stays").hint("shuffle_hash")
    return keyed_rows.join(dropped_keys, "key", "left_anti").select("row.*")
