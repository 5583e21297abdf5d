"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, has invalid framing, or fails digest verification."""


class Record(NamedTuple):
    """A record's WARC and HTTP headers, keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    block_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    record = (
        encode_header("WARC/1.1", {**fields, **block_fields})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member's offset and decompressed content, buffering one member at a time."""
    position, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not buffer:
                raise CorruptArchiveError(
                    f"the gzip member at byte {offset} is cut off"
                )
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member at byte {offset}: {error}"
                ) from error
            position += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_READ_BYTES)
            )
        yield offset, b"".join(chunks)


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    if field_name in fields:
        algorithm, _, declared_digest = fields[field_name].partition(":")
        try:
            digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        except (ValueError, TypeError) as error:
            raise CorruptArchiveError(
                f"{field_name} names an unknown algorithm: {algorithm}"
            ) from error
        encoded_digests = (b32encode(digest).decode().rstrip("="), digest.hex().upper())
        if declared_digest.upper().rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(f"{field_name} does not match")


def parse_record(member: bytes) -> Record:
    """Parse one record using its Content-Length, and verify its declared digests."""
    fields, body = _split_header(member)
    length = fields.get("content-length", "")
    if not member.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptArchiveError("there is no WARC header with a Content-Length")
    block = body[: int(length)]
    trailer = body[int(length) :]
    if trailer != _HEADER_TERMINATOR:
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    _verify_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_headers, payload)
