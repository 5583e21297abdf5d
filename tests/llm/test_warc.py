"""Tests for WARC archive round trips and corruption handling."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest

from starloom.llm.queries import archived_pages
from starloom.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starloom.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    iter_gzip_members,
    labelled_digest,
    parse_record,
)
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER_TEXT = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, page_id="bigint", url="string", html="string")
    )


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


def make_resource_record(payload):
    fields = {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)}
    return build_compressed_record(fields, payload, 6)


def corrupt_record(record, old, new):
    """Corrupt a record's contents while keeping its gzip stream valid."""
    return gzip.compress(gzip.decompress(record).replace(old, new))


def test_yields_gzip_members_with_their_offsets():
    records = [
        make_resource_record(random.Random(n).randbytes(n))
        for n in (0, 5, 100_000, 16_200, 1)
    ]
    archive = b"".join(records)
    assert list(iter_gzip_members(BytesIO(archive))) == [
        (archive.index(record), gzip.decompress(record)) for record in records
    ]


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda record: record[:-5], "cut off"),
        (lambda record: record[:-8] + bytes(8), "incorrect data check"),
        (lambda record: corrupt_record(record, b"payload", b"paylode"), "block-digest"),
        (
            lambda record: corrupt_record(
                record, b"load-Digest: sha1:", b"load-Digest: md5:"
            ),
            "payload-",
        ),
        (
            lambda record: corrupt_record(record, b"Length: 7", b"Length: 6"),
            "Content-Length says",
        ),
        (
            lambda record: corrupt_record(record, b"WARC/1.1", b"HTTP/1.1"),
            "no WARC header",
        ),
    ],
)
def test_detects_corrupt_records(damage, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        for _, member in iter_gzip_members(
            BytesIO(damage(make_resource_record(b"payload")))
        ):
            parse_record(member)


def test_resolve_revisits_restores_payloads(spark, tmp_path):
    rows = [
        (n, f"u{n}", FAKE_WARC_HEADER_TEXT if n % 3 else generate_text(n, 20))
        for n in range(60)
    ]
    rows += [
        (60, "u", None),
        (61, "u", ""),
        (61, "u", ""),
        (None, None, FAKE_WARC_HEADER_TEXT),
    ]
    records_df = read_archives(
        write_archives(create_pages_df(spark, rows), str(tmp_path / "archive"))
    )
    resolved_df = resolve_revisits(records_df).selectExpr(
        "page_id", "CAST(payload AS string) AS html"
    )
    assert collect_sorted_rows(resolved_df) == collect_sorted_rows(
        create_pages_df(spark, rows).select("page_id", "html").fillna("")
    )
    orphan_df = resolve_revisits(records_df.where("page_id = 1"))
    assert collect_sorted_rows(orphan_df.select("page_id", "payload")) == [(1, None)]


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(0, 300_000)
    archive_dir = str(tmp_path / "an archive")
    rows = [
        (1, "u 1\r\nX: y", FAKE_WARC_HEADER_TEXT),
        (2, None, FAKE_WARC_HEADER_TEXT),
        (3, "u", None),
        (4, "u", ""),
        (4, "u", ""),
    ]
    rows += [(None, "u", long_text), (5, "u", long_text), (None, "é", "alone")]
    manifest_df = write_archives(
        create_pages_df(spark, rows), archive_dir, file_bytes=1000
    )
    assert manifest_df.count() > 1
    (tmp_path / "an archive" / "left-by-a-lost-task.warc.gz").write_bytes(
        make_resource_record(b"stale")
    )

    records_df = read_archives(list_archives(spark, archive_dir))
    assert collect_sorted_rows(
        records_df[["page_id", "url", "record_type", "refers_to", "payload"]]
    ) == [
        (None, "u", "revisit", 5, b""),
        (None, "é", "response", None, b"alone"),
        (1, "u%201%0D%0AX:%20y", "revisit", 2, b""),
        (2, None, "response", None, FAKE_WARC_HEADER_TEXT.encode()),
        (3, "u", "revisit", 4, b""),
        (4, "u", "response", None, b""),
        (4, "u", "response", None, b""),
        (5, "u", "response", None, long_text.encode()),
    ]
    assert set(
        collect_sorted_rows(records_df[["page_id", "payload_bytes", "payload_digest"]])
    ) == {
        (page_id, len((html or "").encode()), f"sha1:{digest(html)}")
        for page_id, _, html in rows
    }
    references = records_df.selectExpr(
        "fields['warc-record-id']", "fields['warc-refers-to']"
    ).collect()
    assert {target_id for _, target_id in references} - {None} < {
        record_id for record_id, _ in references
    }


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    )
    assert collect_sorted_rows(
        records_df.where("record_type = 'revisit'")[["page_id", "refers_to"]]
    ) == [(3, 4)]


def test_non_strict_mode_tolerates_corrupt_external_archives(spark, tmp_path):
    corrupted = corrupt_record(make_resource_record(b"second"), b"second", b"secund")
    (tmp_path / "a b.warc.gz").write_bytes(
        make_resource_record(b"first")
        + corrupted
        + make_resource_record(b"third")
        + b"!"
    )
    files_df = list_archives(spark, str(tmp_path))
    result_df = read_archives(files_df, strict=False).selectExpr(
        "payload", "error IS NOT NULL"
    )
    assert collect_sorted_rows(result_df) == [
        (None, True),
        (None, True),
        (b"first", False),
        (b"third", False),
    ]
    with pytest.raises(Exception, match="block-digest does not match"):
        read_archives(files_df).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_pages_df(spark, []), str(tmp_path))
        ).collect()
        == []
    )


def test_job_archives_and_deduplicates_sample(spark, sample_dir):
    rows = sorted(read_table_rows(spark, sample_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in rows}
    assert collect_sorted_rows(archived_pages(spark, sample_dir)) == [
        (page_id, len(html.encode()), digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in rows
    ]
