"""Formatter and streaming parser for individual WARC 1.1 (ISO 28500) records."""

import hashlib
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def format_fields(fields: Mapping[str, object]) -> str:
    return "".join([f"{name}: {value}\r\n" for name, value in fields.items()])


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_text = (
        f"WARC/1.1\r\n{format_fields(headers)}Content-Length: {len(block)}\r\n\r\n"
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def parse_records(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the records of an uncompressed or gzipped archive as ``RECORD_SCHEMA`` rows.

    ``fields`` holds the block's HTTP headers or metadata fields, keyed by lowercase name. Payload
    size and digest are computed, not read from headers. A malformed archive raises ``ValueError``.
    """
    is_gzipped = file.size() > 0 and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    uncompressed = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
    stream = io.BufferedReader(uncompressed, 1 << 20)
    while version := stream.readline():
        if version.isspace():
            continue
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        headers = _parse_fields(b"".join(lines))
        length = headers.get("content-length", "")
        if not (version.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut short")
        yield _record_to_row(headers, block)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    content_type = headers.get("content-type", "")
    http_line = None
    fields = {}
    payload = block
    if content_type.startswith("application/http"):
        separator = _BLANK_LINE.search(block)
        start_line, _, raw_headers = block[: separator.start()].partition(b"\n")
        http_line = start_line.decode(errors="replace").strip()
        fields = _parse_fields(raw_headers)
        payload = block[separator.end() :]
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(block), b""
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            ref for ref in headers.get("warc-concurrent-to", "").split(", ") if ref
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_line": http_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, joining repeated fields with commas."""
    fields = {}
    for line in _HEADER_CONTINUATION.sub(" ", lines.decode(errors="replace")).split(
        "\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
