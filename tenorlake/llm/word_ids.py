"""Encode a corpus as sequences of word ids without broadcasting its vocabulary.

The texts are read once and split into shards. Each shard is dictionary-encoded against its own
local vocabulary, which is hash-partitioned into buckets by word. Each bucket aggregates its word
counts, assigns global ids to the frequent words and emits a mapping that each shard uses to replace
its local indices with ids. A word is shuffled once per shard, regardless of how often it occurs.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_slices,
    flatten_to_bytes,
    make_group_udf,
    release_memory,
)
from tenorlake.llm.rows import sanitize_text
from tenorlake.runtime import materialize, repartition_across_cores

UNDETERMINED_LANG = "und"

# Segment delimiters end a text segment; word delimiters end only the current word.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_DELIMITERS = b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS + _WORD_DELIMITERS, b"." * len(_SEGMENT_DELIMITERS) + b"  "
).lower()

# Each row holds either one part of a shard's vocabulary or one chunk of its encoded text.
_SHARD_SCHEMA = "shard long, part int, bucket long, lang string, words string, counts binary, text binary"
# Each row holds a part's id mapping, a bucket's word count for a language, or a frequent word.
_WORD_ID_SCHEMA = (
    "shard long, part int, ids binary, lang string, count long, word string, id long"
)
_WORDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized tables of a corpus's frequent words, with one id per (language, word) pair.

    ``vocabulary`` has ``lang, word, id, count``, and ``languages`` has ``lang, lang_words``, which
    includes rare words. Each row of ``stretches`` is a chunk of complete sequences of two or more
    consecutive frequent words.
    """

    vocabulary: DataFrame
    languages: DataFrame
    stretches: DataFrame


def encode_words(docs: DataFrame, min_count: int, shard_bytes: int) -> EncodedCorpus:
    """Encode ``text, lang`` rows as id sequences, split at segment boundaries and rare words."""
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED_LANG)
    )
    texts = docs.select(lang, F.concat(sanitize_text("text"), F.lit("."))).toDF(
        "lang", "text"
    )
    total_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    buckets = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    split_partition = functools.partial(_split_into_shards, shard_bytes, buckets)
    shards = materialize(texts.mapInArrow(split_partition, _SHARD_SCHEMA))
    vocab_by_bucket = repartition_across_cores(
        shards.filter("text IS NULL").drop("text"), "bucket"
    ).groupBy("bucket")
    bucket_results = materialize(
        vocab_by_bucket.applyInArrow(
            make_group_udf(_assign_word_ids, min_count, buckets), _WORD_ID_SCHEMA
        )
    )
    text_chunks = repartition_across_cores(
        shards.filter("text IS NOT NULL").select("shard", "text"), "shard"
    )
    id_mappings = repartition_across_cores(
        bucket_results.filter("ids IS NOT NULL").select("shard", "part", "ids"), "shard"
    )
    cogrouped = text_chunks.groupBy("shard").cogroup(id_mappings.groupBy("shard"))
    lang_totals = bucket_results.filter("lang IS NOT NULL AND word IS NULL")
    return EncodedCorpus(
        bucket_results.filter("word IS NOT NULL").select("lang", "word", "id", "count"),
        materialize(
            lang_totals.groupBy("lang").agg(F.sum("count").alias("lang_words"))
        ),
        materialize(cogrouped.applyInArrow(_encode_shard_as_ids, "text binary")),
    )


def decode_chunks(chunks: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode chunks into ordered word codes and a mask of words whose sequence continues."""
    planes = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8)
        for chunk in chunks.to_pylist()
    ]
    packed = (
        np.hstack([plane.reshape(4, -1) for plane in planes])
        .T.copy()
        .view("<u4")
        .ravel()
    )
    return packed >> 1, (packed & 1).astype(bool)


def _encode_chunks(codes: np.ndarray, has_next: np.ndarray) -> pa.Array:
    """Encode word codes as compressed byte planes, with a continuation flag in the low bit."""
    planes = (codes.astype("<u4") << 1 | has_next).view(np.uint8).reshape(-1, 4).T
    ends = np.flatnonzero(~has_next) + 1
    ends = ends[np.diff(ends // _WORDS_PER_CHUNK, append=-1) != 0]
    chunks = (
        planes[:, start:end].tobytes() for start, end in itertools.pairwise([0, *ends])
    )
    return pa.array(map(zstandard.ZstdCompressor(1).compress, chunks), pa.binary())


def _split_into_shards(
    size: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    shard = TaskContext.get().partitionId() << 32
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        for row_slice in byte_slices(batch["text"], max(size // 8, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                yield from _build_shard_rows(shard, buffer, buckets).to_batches()
                shard, buffer, buffered_bytes = shard + 1, [], 0
    if buffer:
        yield from _build_shard_rows(shard, buffer, buckets).to_batches()
    release_memory()


def _build_shard_rows(
    shard: int, batches: list[pa.RecordBatch], buckets: int
) -> pa.Table:
    """Build a shard's vocabulary (one part per bucket and language) and dictionary-encoded text."""
    words, has_next, words_per_text = zip(
        *(_split_words(batch["text"]) for batch in batches)
    )
    langs = pa.concat_arrays([batch["lang"] for batch in batches])
    langs, words, indices = _dictionary_encode_words(
        langs, pa.concat_arrays(words), np.concatenate(words_per_text)
    )
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.to_numpy(False)), np.int64, len(words)
    )
    part_keys = (hashes % buckets) << 32 | langs.indices.to_numpy()
    order = np.argsort(part_keys)
    part_starts = np.flatnonzero(np.diff(part_keys[order], prepend=-1))
    offsets = np.append(part_starts, len(order)).astype(np.int32)
    local_indices = np.argsort(order)[indices]
    words_by_part = pa.ListArray.from_arrays(
        offsets, words.take(order).cast(pa.string())
    )
    vocab_columns = {
        "part": np.arange(len(part_starts), dtype=np.int32),
        "bucket": part_keys[order[part_starts]] >> 32,
        "lang": langs.take(order[part_starts]).dictionary_decode(),
        "words": pc.binary_join(words_by_part, " "),
        "counts": to_binary_array(np.bincount(local_indices).astype("<u4"), offsets),
    }
    rows = _union_tables(
        vocab_columns, {"text": _encode_chunks(local_indices, np.concatenate(has_next))}
    )
    return rows.add_column(0, "shard", pa.repeat(shard, len(rows)))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize period-terminated texts into words, continuation flags and per-text word counts."""
    data, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_segment_end = data == ord(".")
    in_word = ~is_segment_end & (data != ord(" "))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    continues_segment = np.ones(len(starts) + 1, bool)
    continues_segment[np.searchsorted(starts, np.flatnonzero(is_segment_end))] = False
    words = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return words, continues_segment[1:], np.diff(np.searchsorted(starts, offsets))


def _dictionary_encode_words(
    langs: pa.Array, words: pa.Array, words_per_row: np.ndarray
) -> tuple[pa.DictionaryArray, pa.Array, np.ndarray]:
    """Return the distinct (language, word) pairs and each input word's index into them."""
    langs = langs.dictionary_encode()
    words = words.dictionary_encode()
    codes = np.repeat(langs.indices.to_numpy().astype(np.int64) << 32, words_per_row)
    pairs = pa.array(codes | words.indices.to_numpy()).dictionary_encode()
    codes = pairs.dictionary.to_numpy()
    langs = pa.DictionaryArray.from_arrays(codes >> 32, langs.dictionary)
    return langs, words.dictionary.take(codes & 0xFFFFFFFF), pairs.indices.to_numpy()


def _assign_word_ids(parts: pa.Table, min_count: int, buckets: int) -> pa.Table:
    """Sum one bucket's word counts and assign ids with ``id % buckets == bucket`` (-1 if rare)."""
    word_lists = pc.split_pattern(parts["words"].combine_chunks(), " ")
    words_per_part = pc.list_value_length(word_lists).to_numpy()
    langs, words, indices = _dictionary_encode_words(
        parts["lang"].combine_chunks(), word_lists.flatten(), words_per_part
    )
    counts = np.zeros(len(words), np.int64)
    lang_totals = np.zeros(len(langs.dictionary), np.int64)
    partial_counts, _ = flatten_to_bytes(parts["counts"].combine_chunks())
    np.add.at(counts, indices, partial_counts.view("<u4").astype(np.int64))
    np.add.at(lang_totals, langs.indices.to_numpy(), counts)
    frequent_indices = np.flatnonzero(counts >= min_count)
    ids = np.full(len(words), -1)
    ids[frequent_indices] = (
        np.arange(len(frequent_indices)) * buckets + parts["bucket"][0].as_py()
    )
    if ids.max() >= 1 << 31:
        raise OverflowError("word ids do not fit into 31 bits; raise min_count")
    ids_by_part = to_binary_array(
        ids.astype("<i4")[indices], lengths_to_offsets(words_per_part)
    )
    return _union_tables(
        {"shard": parts["shard"], "part": parts["part"], "ids": ids_by_part},
        {"lang": langs.dictionary, "count": lang_totals},
        {
            "lang": langs.take(frequent_indices).dictionary_decode(),
            "count": counts[frequent_indices],
            "word": words.take(frequent_indices),
            "id": ids[frequent_indices],
        },
    )


def _encode_shard_as_ids(shard: pa.Table, answers: pa.Table) -> pa.Table:
    local_indices, has_next = decode_chunks(shard["text"])
    id_bytes, _ = flatten_to_bytes(answers.sort_by("part")["ids"].combine_chunks())
    ids = id_bytes.view("<i4").take(local_indices)
    has_next &= (ids >= 0) & np.roll(ids >= 0, -1)
    in_sequence = has_next | np.roll(has_next, 1)
    return pa.table({"text": _encode_chunks(ids[in_sequence], has_next[in_sequence])})


def _union_tables(*tables: dict) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, tables), promote_options="default")
