import itertools
import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tenorlake.llm import token_planes
from tenorlake.llm.files import repartition_by_file
from tenorlake.llm.queries import stored_token_ids
from tenorlake.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_parquet_rows,
    table,
)


def build_reference_stream(
    tokenizer, texts: dict[int, str | None], end_id: int = 2
) -> list[tuple]:
    """Return the ``(doc_id, start, n_tokens, ids)`` rows a sequential writer would produce."""
    ordered_texts = [texts[doc_id] or "" for doc_id in sorted(texts)]
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in ordered_texts
    )
    token_ids = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(sorted(texts), offsets, token_ids)
    ]


def make_encoder(spark, end_id: int = 2) -> TextEncoder:
    return TextEncoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id)


@pytest.mark.parametrize("plane_bits, end_id", [(8, 2), (1, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, word_tokenizer, plane_bits, end_id
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 40) for _ in range(100)),
    ]
    texts = dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts)) | {
        5: "b"
    }
    docs_df = table(
        spark, TEXT_SCHEMA, [*texts.items(), (5, "a"), (5, "b"), (None, "no id")]
    )
    output_dir = tmp_path / "with space%20"
    token_planes.write_token_planes(
        docs_df, str(output_dir), make_encoder(spark, end_id), 1001, plane_bits
    )
    # Simulate an orphan file from a failed task attempt.
    shutil.copy(
        next(output_dir.glob("*.planes")), output_dir / "part-0000000-0000-lost.planes"
    )

    expected = build_reference_stream(word_tokenizer, texts, end_id)
    assert (
        sorted(token_planes.read_documents(spark, str(output_dir)).collect())
        == expected
    )
    span = sorted(token_planes.read_span(spark, str(output_dir), 999, 30_030).collect())
    stream_bytes = b"".join(row[3] for row in expected)
    assert (
        span[0].start == 999
        and b"".join(row.ids for row in span) == stream_bytes[4 * 999 : 4 * 30_030]
    )


def test_offsets_are_contiguous_across_tasks_and_shards(
    spark, tmp_path, monkeypatch, word_tokenizer
):
    monkeypatch.setattr(token_planes.byte_slices, "__defaults__", (200,))
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {doc_id: generate_text(rng, 30) for doc_id in rng.sample(range(40), 40)}
    docs_df = table(session, TEXT_SCHEMA, texts.items())
    token_planes.write_token_planes(
        docs_df, str(tmp_path), make_encoder(spark), 64, shard_ids=400
    )
    assert len(list(tmp_path.glob("*.planes"))) >= 8
    actual = token_planes.read_documents(spark, str(tmp_path)).collect()
    assert sorted(actual) == build_reference_stream(word_tokenizer, texts)


def test_split_transposes_ids_into_byte_and_bit_planes():
    ids = np.array([0x0102, 0x0304, 0x8001], "<u2")
    assert token_planes.PlaneLayout(3, 2, 8).split(ids).tolist() == [
        [2, 4, 1],
        [1, 3, 0x80],
    ]
    bits = np.unpackbits(token_planes.PlaneLayout(3, 2, 1).split(ids), axis=1, count=3)
    assert bits.tolist() == [
        [int(token_id) >> plane & 1 for token_id in ids] for plane in range(16)
    ]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    docs_df = table(spark, TEXT_SCHEMA, [])
    token_planes.write_token_planes(docs_df, str(tmp_path), make_encoder(spark))
    assert token_planes.read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_planes.write_token_planes(docs_df, str(tmp_path), make_encoder(spark))


def test_rejects_shard_without_footer():
    with pytest.raises(ValueError, match="not a complete shard"):
        token_planes.ShardReader(pa.BufferReader(bytes(100)))


def test_query_returns_offset_and_checksum_per_document(
    spark, small_dir, word_tokenizer
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_reference_stream(word_tokenizer, texts)
    ]
    assert sorted(stored_token_ids(spark, small_dir).collect()) == expected


def test_repartition_by_file_assigns_one_partition_per_file(spark):
    repartitioned_df = repartition_by_file(
        spark.range(16).selectExpr("string(id) AS uri")
    )
    assert repartitioned_df.columns == ["uri"]
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == 16
