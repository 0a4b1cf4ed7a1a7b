"""Tests for WARC archives. All pages and records are synthetic; some are deliberately malformed."""

import gzip
import hashlib
import shutil
import zlib

import pyarrow as pa
import pytest

from tenorlake.llm.queries import archived_pages
from tenorlake.llm.sql import ARCHIVED_PAGES_SQL
from tenorlake.llm.warc import assemble_captures, read_records
from tenorlake.llm.warc_records import parse_records
from tenorlake.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tenorlake.runtime import materialize
from tests.comparison import assert_matches_sql
from tests.llm.samples import read_parquet_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_type: str, record_id: str, *headers: str, block: str = ""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def concurrent_to_header(record_id: str) -> str:
    return f"WARC-Concurrent-To: <{record_id}>"


def test_edge_case_pages_round_trip_as_complete_captures(spark, tmp_path):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00🙂"
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        forged_record,
        "long " * 300_000,
        *["é" * 50] * 30,
    ]
    urls = [None, "", "http://example.org/é x\r\nWARC-Type: forged"]
    urls += [f"http://example.org/{n}" for n in range(len(urls), len(bodies))]
    rows = [(n, *page) for n, page in enumerate(zip(urls, bodies))]
    pages_df = table(
        spark, PAGES_SCHEMA, [*rows, rows[4], (None, "http://example.org/", "no id")]
    )
    write_warc(pages_df.repartition(2), str(tmp_path), file_bytes=8_000)
    archives = sorted(tmp_path.glob("*.warc.gz"))
    # Simulate an orphan file from a failed task attempt.
    shutil.copy(archives[0], tmp_path / "part-lost.warc.gz")

    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()
    captures.sort(key=lambda capture: int(capture.metadata.fields[PAGE_ID_FIELD]))
    for page_id, (capture, body) in enumerate(zip(captures, bodies, strict=True)):
        payload = (body or "").encode()
        response = capture.response
        assert (response.payload, response.payload_bytes) == (payload, len(payload))
        assert response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert response.record_type == ("revisit" if page_id > 6 else "response")
        assert (capture.original or [None])[0] == (
            captures[4].capture_id if page_id > 6 else None
        )
        assert (
            capture.request.target_uri == response.target_uri and capture.n_records == 3
        )
    assert [capture.response.target_uri for capture in captures[1:3]] == [
        "urn:page:1",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    ]
    first_member = zlib.decompressobj(31).decompress(archives[0].read_bytes())
    assert len(archives) > 2 and first_member.count(b"WARC/1.1\r\n") == 1


def test_joins_third_party_records_across_files_in_both_link_directions(
    spark, tmp_path
):
    content_type = "Content-Type: application/http"
    http_response = "HTTP/1.1 200 OK\nVary: a\nvary:\n b\n\nbody"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "a",
            concurrent_to_header("a-ask"),
            concurrent_to_header("a-note"),
            content_type,
            block=http_response,
        ),
        make_warc_record("request", "b-ask", concurrent_to_header("b")),
        make_warc_record(
            "metadata", "b-note", concurrent_to_header("b-ask"), "WARC-Date: 2024-01-01"
        ),
        make_warc_record(
            "metadata", "b-later", concurrent_to_header("b"), "WARC-Date: 2024-01-02"
        ),
        make_warc_record("request", "unanswered", concurrent_to_header("lost")),
    ]
    gzip_records = [
        make_warc_record("request", "a-ask"),
        make_warc_record("metadata", "a-note"),
        make_warc_record("response", "b"),
    ]
    gzip_records.append(make_warc_record("revisit", "c", "WARC-Refers-To: <elsewhere>"))
    (tmp_path / "one file.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "request.record_id",
        "metadata.record_id",
        "response.payload",
        "response.fields",
    )
    assert sorted(
        captures_df.select("capture_id", *columns, "n_records").collect()
    ) == [
        ("<a>", "<a-ask>", "<a-note>", b"body", {"vary": "a, b"}, 3),
        ("<b>", "<b-ask>", "<b-note>", b"", {}, 4),
        ("<c>", None, None, None, {}, 1),
        ("<unanswered>", "<unanswered>", None, None, None, 1),
    ]


@pytest.mark.parametrize(
    "data", [b"<html>", make_warc_record("resource", "a", block="0123456789")[:-9]]
)
def test_rejects_corrupt_archive(data):
    with pytest.raises(ValueError, match="not a WARC record|cut short"):
        list(parse_records(pa.BufferReader(data)))


def test_archives_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert assemble_captures(read_records(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_query_matches_python_and_sql_references(spark, medium_dir, tmp_path):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_parquet_rows(medium_dir, "pages")
    ]
    payloads = [pages[0][2], pages[0][2], *["é" * 50, "e" * 99, None] * 2]
    pages += [(-index, None, html) for index, html in enumerate(payloads, 1)]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        stored_as = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *stored_as, 3)
        )
    actual_df = materialize(archived_pages(spark, str(tmp_path)))
    assert sorted(actual_df.collect()) == expected
    assert_matches_sql(actual_df, ARCHIVED_PAGES_SQL, str(tmp_path))
