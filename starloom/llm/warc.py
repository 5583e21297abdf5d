"""Read and write WARC archives, with each task processing one file at a time.

Executors open files through Arrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.arrays import SLICE_BYTES, iter_slices
from starloom.llm.corpus import checkpoint, text_bytes, text_digest
from starloom.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    iter_gzip_members,
    encode_header,
    labelled_digest,
    parse_record,
)
from starloom.operators.joins import salted_join, with_group_totals
from starloom.operators.rows import repartition_for_fanout
from starloom.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

MANIFEST = "manifest"
# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _open(uri: str, for_writing: bool = False) -> BinaryIO:
    file_system, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    opener = (
        file_system.open_output_stream if for_writing else file_system.open_input_stream
    )
    return opener(path, compression=None, buffer_size=1 << 20)


def _build_page_record(page: dict, moment: str, level: int) -> bytes:
    payload = page["payload"]
    url = page["url"]
    refers_to = page["response"]
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page['key'].hex()}>",
        "WARC-Date": moment,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if refers_to:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to['key'].hex()}>"
        fields["Refers-To-Page-ID"] = refers_to["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    return build_compressed_record(fields, block, level)


def _write_files(
    batches: Batches, folder: str, moment: str, level: int, file_bytes: int
) -> Batches:
    chunks = (
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    records = (
        _build_page_record(page, moment, level) for page in chain.from_iterable(chunks)
    )
    for first_record in records:
        path = f"{folder}/{uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        with _open(path, for_writing=True) as file:
            for record in chain([first_record], records):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + file.write(record),
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "records": [record_count], "bytes": [bytes_written]}
        )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to the ``response`` that stores it."""
    eligible_pages = pages.where(length("payload") >= min_bytes)
    digests = checkpoint(
        eligible_pages.select("page_id", "key", "digest").distinct()
    ).rows
    aggregates = {"response": F.max(struct("page_id", "key")), "pages": count("*")}
    duplicates = with_group_totals(
        digests, ["digest"], ["key"], "pages > 1", **aggregates
    )
    return checkpoint(
        duplicates.where("key != response.key").select("key", "response")
    ).rows


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html``, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as a response record and the others as revisit records. Null IDs sort lowest, a hash
    of the URL breaks ties, and exact duplicate rows each produce the same record. Null html is
    treated as empty, a null URL is omitted, and spaces and control characters in a URL are
    percent-encoded. Each page is one record regardless of size, other columns are ignored, and
    empty input produces no archives.

    The manifest lists the ``path``, ``records`` and ``bytes`` of each file, and Spark commits it
    with the job. It excludes files left by failed tasks, so read the folder via ``list_archives``.
    """
    spark = pages.sparkSession
    file_system, path = Folder(spark, folder).resolve()
    file_system.mkdirs(path)
    write_partition = partial(
        _write_files,
        folder=file_system.makeQualified(path).toUri().toASCIIString(),
        moment=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        level=level,
        file_bytes=file_bytes,
    )
    keyed_pages = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_bytes("html").alias("payload"),
        text_digest("html").alias("digest"),
    ).withColumn("key", unhex(sha2(to_json(struct("page_id", "url", "digest")), 256)))
    records = keyed_pages.drop("digest").join(
        _find_revisits(keyed_pages, min_revisit_bytes), "key", "left"
    )
    manifest = records.mapInArrow(
        write_partition, "path string, records bigint, bytes bigint"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the manifest, falling back to all ``*.warc.gz`` files."""
    if MANIFEST in Folder(spark, folder).children():
        return spark.read.schema("path string").parquet(f"{folder}/{MANIFEST}")
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(folder)
        .selectExpr("_metadata.file_path AS path")
    )


def _iter_records(path: str) -> Iterator[dict]:
    with _open(path) as file:
        try:
            for offset, member in iter_gzip_members(file):
                try:
                    yield {
                        "path": path,
                        "offset": offset,
                        **parse_record(member)._asdict(),
                    }
                except CorruptArchiveError as error:
                    yield {
                        "path": path,
                        "offset": offset,
                        "error": f"at byte {offset}, {error}",
                    }
        except CorruptArchiveError as error:
            yield {"path": path, "error": str(error)}


def _read_files(batches: Batches, strict: bool) -> Batches:
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(map(_iter_records, paths)):
        if strict and "error" in row:
            raise CorruptArchiveError(f"{row['path']}: {row['error']}")
        rows.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 1024
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(files: DataFrame, strict: bool = True) -> DataFrame:
    """Read each ``path`` sequentially, and verify every record's framing and digests.

    Returns one row per record, with its ``payload``, WARC headers (``fields``) and ``http``
    headers, and the most common headers as separate columns. A revisit has no payload, but
    ``payload_bytes`` and ``payload_digest`` describe the payload it refers to.

    If ``strict``, corrupt data fails the job. Otherwise it produces a row with an ``error``, and
    reading resumes at the next record, or at the next file if the gzip stream itself is corrupt.
    """
    read_partition = partial(_read_files, strict=strict)
    records = repartition_for_fanout(files.select("path")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "try_cast(fields['refers-to-page-id'] AS bigint) AS refers_to",
        "if(fields['warc-type'] = 'revisit', try_cast(http['content-length'] AS bigint),"
        " length(payload)) AS payload_bytes",
        "fields['warc-payload-digest'] AS payload_digest",
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from a response with the same payload digest.

    Takes the output of ``read_archives``. The payload is null if no response matches. Other records
    pass through unchanged. The archives are read once, and a salted join distributes revisits of
    the same payload across all tasks.
    """
    checkpointed = checkpoint(records).rows
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = checkpointed.where(is_revisit).drop("payload")
    join_keys = ["payload_digest"]
    salt_cols = ["path", "offset"]
    responses = checkpointed.where("record_type = 'response'")
    referenced_responses = salted_join(
        responses, revisits[join_keys].distinct(), join_keys, salt_cols, "left_semi"
    )
    payloads = referenced_responses.select(*join_keys, "payload").dropDuplicates(
        join_keys
    )
    return checkpointed.where(~is_revisit).unionByName(
        salted_join(revisits, payloads, join_keys, salt_cols)
    )
