"""Write WARC archives with a request, a response or revisit, and a metadata record per page."""

import datetime as dt
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm import files
from tenorlake.llm.rows import prepare_lookup_table, deduplicate_by_id, sanitize_text
from tenorlake.llm.warc_records import format_fields, format_record
from tenorlake.runtime import materialize

# The metadata field that holds a capture's page id.
PAGE_ID_FIELD = "page-id"

_PAGE_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The characters that RFC 3986 allows in a URI besides letters, digits and "-._~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Write ``page_id, url, html`` as WARC files in a new directory, one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits that reference it. Each task rolls over to a
    new archive after ``file_bytes``.

    Null HTML becomes an empty payload, and long HTML is not truncated. URLs are percent-encoded,
    and a missing URL becomes ``urn:page:<id>``. Rows with a null id are dropped, and duplicate ids
    keep the lexicographically greatest HTML. Empty input produces a directory with no archives. A
    previously written directory is rejected. Other columns are ignored, so they cannot cause name
    collisions.
    """
    output_dir = files.resolve_output_dir(pages.sparkSession, path)
    date = f"{(fetched_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    crawl_id = uuid.uuid4()

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_index, first_row in enumerate(rows):
            file_name = files.task_attempt_file_name(file_index, ".warc.gz")
            bytes_written = 0
            with files.create_file(f"{output_dir}/{file_name}") as stream:
                for page in itertools.chain([first_row], rows):
                    for record in _build_capture_records(page, crawl_id, date):
                        bytes_written += stream.write(
                            zlib.compress(record, level, _GZIP_WBITS)
                        )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "file_bytes": [bytes_written]})

    sanitized_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(
            F.nullif(sanitize_text("url"), F.lit("")),
            F.concat(F.lit("urn:page:"), "page_id"),
        ).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed_df = deduplicate_by_id(sanitized_df, "page_id", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )
    captures = hashed_df.join(
        _find_duplicate_payloads(hashed_df, min_revisit_bytes), "page_id", "left"
    )
    archives = captures.mapInArrow(write_archives, "file string, file_bytes long")
    archives.write.parquet(f"{output_dir}/{files.MANIFEST_DIR}")


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, original`` for pages with a duplicate payload, comparing digests only."""
    large_pages = pages.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", "url", F.unhex("digest").alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates = digests.join(materialize(groups.filter("pages > 1")), "digest")
    return prepare_lookup_table(
        duplicates.filter("page_id != original.page_id").select("page_id", "original")
    )


def _build_capture_records(page: dict, crawl_id: uuid.UUID, date: str) -> list[bytes]:
    def build_record_id(page_id: int, record_type: str) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{page_id}/{record_type}').urn}>"

    def build_record(
        record_type: str, content_type: str, block: bytes, extra_headers: dict[str, str]
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(page["page_id"], record_type),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return format_record(headers | extra_headers, block)

    uri = quote(page["url"], _URI_SAFE_CHARS)
    payload = page["payload"]
    original = page["original"]
    http_headers = format_fields(
        {"Content-Type": _PAGE_CONTENT_TYPE, "Content-Length": len(payload)}
    )
    payload_headers = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if original:
        payload_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original["page_id"], "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
        }
    request = f"GET {uri.partition('#')[0]} HTTP/1.0\r\n\r\n".encode()
    response = f"HTTP/1.0 200 OK\r\n{http_headers}\r\n".encode() + (
        b"" if original else payload
    )
    metadata = format_fields({PAGE_ID_FIELD: page["page_id"]}).encode()
    concurrent_to_header = {
        "WARC-Concurrent-To": build_record_id(page["page_id"], "response")
    }
    return [
        build_record(
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_to_header,
        ),
        build_record(
            "response", "application/http; msgtype=response", response, payload_headers
        ),
        build_record(
            "metadata", "application/warc-fields", metadata, concurrent_to_header
        ),
    ]
