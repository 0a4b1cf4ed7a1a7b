"""Exact counts of all frequent phrases in a corpus, using counting quotient filters.

The corpus is encoded as word ids, and n-grams are counted in one pass per length:

1. Each shard counts its n-grams in a filter and partitions it by key prefix. An n-gram can only be
   frequent if both of its (n-1)-grams are, so a bitmap filter of bounded size prunes candidates.
   The bitmap has no false negatives, so it saves work without changing any count.
2. Partitions with the same prefix are merged. Permuted keys are uniform, and a phrase has one entry
   per shard regardless of its frequency, so merges are not skewed. A large corpus takes several
   rounds of splitting and merging, which keeps the partitions large and the merges small.
3. Frequent entries are decoded to word ids and then to words.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import make_group_udf, to_list_array, rebatch_by_size
from tenorlake.llm.quotient_filter import CountingFilter, KeySpace, BitmapFilter
from tenorlake.llm.word_ids import encode_words, decode_chunks
from tenorlake.runtime import materialize, repartition_across_cores

_FILTER_SCHEMA = "prefix long, lot long, filter binary"
# Minimum bitmap slots per frequent n-gram, unless the bitmap has reached its size limit.
_SLOTS_PER_NGRAM = 32
# A word id compresses to about a third of the word's text.
_TEXT_BYTES_PER_ID_BYTE = 3


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to ``max_words`` words seen at least ``min_count`` times.

    The other fields only tune performance: text bytes per shard, entries per merge, prefix bits
    added per merge round, and the size limit of the broadcast bitmap filter.
    """

    min_count: int = 100
    max_words: int = 5
    shard_bytes: int = 6 << 20
    merge_entries: int = 1 << 19
    round_bits: int = 9
    sieve_bytes: int = 32 << 20


def count_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Count the frequent words and phrases in ``text, lang`` rows.

    Returns ``lang, words, count, lang_words``, where ``lang_words`` is the language's total word
    count. A null language becomes ``und``. ASCII letters are lowercased. Text is split into
    segments at line breaks and ``.,;:!?``, and into words at spaces and tabs. Phrases never cross
    a segment boundary, and overlapping occurrences are counted.

    Texts are not truncated or deduplicated, and null text is treated as empty. Other columns are
    ignored, so they cannot cause name collisions. Empty input returns no rows.
    """
    corpus = encode_words(docs, config.min_count, config.shard_bytes)
    max_id, total_words = corpus.vocabulary.agg(F.max("id"), F.sum("count")).first()
    phrases = corpus.vocabulary.select("lang", F.array("word").alias("words"), "count")
    bitmap, estimated_count = None, total_words
    for n in range(2, config.max_words + 1):
        if not estimated_count:
            break
        space = KeySpace(n, max(max_id.bit_length(), 1))
        ngrams = materialize(
            _count_frequent_ngrams(
                corpus.stretches, space, bitmap, estimated_count, config
            )
        )
        phrases = phrases.unionByName(_decode_ngrams(ngrams, corpus.vocabulary))
        if n < config.max_words:
            bitmap, estimated_count = _build_bitmap_filter(ngrams, total_words, config)
    return materialize(phrases).join(corpus.languages, "lang")


def _count_frequent_ngrams(
    chunks: DataFrame,
    space: KeySpace,
    sieve: Broadcast | None,
    estimated_count: int,
    config: PhraseCountConfig,
) -> DataFrame:
    """Return ``ids, count, slot`` for the frequent n-grams.

    Merges are sized for about ``estimated_count`` n-gram occurrences.
    """
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    bits_left = (
        max(math.ceil(estimated_count / config.merge_entries), cores) - 1
    ).bit_length()
    bits = min(bits_left, config.round_bits)
    shard_bytes = config.shard_bytes
    count_udf = functools.partial(
        _count_shard_ngrams, space, sieve, bits, shard_bytes // _TEXT_BYTES_PER_ID_BYTE
    )
    filters = chunks.mapInArrow(count_udf, _FILTER_SCHEMA)
    while bits_left := bits_left - bits:
        # Until the prefixes reach full length, only a subset of the shards fits in one merge.
        bits = min(bits_left, config.round_bits)
        bucketed = filters.withColumn(
            "lot", F.pmod(F.xxhash64("lot"), F.lit(1 << bits_left))
        )
        merge_udf = make_group_udf(_merge_and_split_filters, space, bits)
        filters = bucketed.groupBy("prefix", "lot").applyInArrow(
            merge_udf, _FILTER_SCHEMA
        )
    extract_udf = make_group_udf(_merge_and_extract_ngrams, space, config.min_count)
    groups = repartition_across_cores(filters, "prefix").groupBy("prefix")
    return groups.applyInArrow(extract_udf, "ids array<long>, count long, slot long")


def _build_bitmap_filter(
    ngrams: DataFrame, total_words: int, config: PhraseCountConfig
) -> tuple[Broadcast, int]:
    """Broadcast a bitmap filter of frequent n-grams and estimate how many occurrences pass it."""
    num_distinct, occurrences = ngrams.agg(
        F.count("*"), F.expr("nvl(sum(count), 0)")
    ).first()
    num_blocks = (
        min(num_distinct * _SLOTS_PER_NGRAM // 64, config.sieve_bytes // 8) or 1
    )
    bit_mask = F.expr("shiftleft(1L, int(slot & 63))")
    block_masks = ngrams.groupBy(F.expr(f"(slot >> 6) % {num_blocks}")).agg(
        F.bit_or(bit_mask)
    )
    indices, masks = (column.to_numpy() for column in block_masks.toArrow().columns)
    bitmap = np.zeros(num_blocks, np.int64)
    bitmap[indices] = masks
    broadcast_bitmap = ngrams.sparkSession.sparkContext.broadcast(bitmap)
    return broadcast_bitmap, min(
        occurrences + total_words * num_distinct // (64 * num_blocks), total_words
    )


def _decode_ngrams(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = ngrams.select("ids", "count", F.posexplode("ids").alias("place", "id"))
    ordered_words = F.expr(
        "sort_array(collect_list(struct(place, word))).word AS words"
    )
    decoded = exploded.join(vocabulary.drop("count"), "id")
    return decoded.groupBy("ids", "lang", "count").agg(ordered_words).drop("ids")


def _count_shard_ngrams(
    space: KeySpace,
    sieve: Broadcast | None,
    bits: int,
    size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = rebatch_by_size((batch["text"] for batch in batches), max(size, 4))
    for shard_id, chunks in enumerate(shards, TaskContext.get().partitionId() << 32):
        ids, has_next = decode_chunks(chunks)
        # Find the start of each (n-1)-gram. Two consecutive ones form a candidate n-gram.
        starts = np.arange(len(ids))
        for offset in range(space.words - 2):
            starts = starts[has_next[offset:].take(starts)]
        if sieve is not None:
            bitmap_filter = BitmapFilter(
                KeySpace(space.words - 1, space.word_bits), sieve.value
            )
            starts = starts[
                bitmap_filter.may_hold(_extract_ngrams(ids, starts, space.words - 1))
            ]
        starts = starts[:-1][(np.diff(starts) == 1) & has_next.take(starts[:-1])]
        yield _serialize_filter_partitions(
            CountingFilter.of(space, _extract_ngrams(ids, starts, space.words)),
            bits,
            shard_id,
        )


def _extract_ngrams(ids: np.ndarray, starts: np.ndarray, n: int) -> list[np.ndarray]:
    return [ids[offset:].take(starts) for offset in range(n)]


def _serialize_filter_partitions(
    counting_filter: CountingFilter, bits: int, shard_id: int
) -> pa.RecordBatch:
    parts = list(counting_filter.split(bits))
    return pa.record_batch(
        {
            "prefix": pa.array([part.prefix for part in parts], pa.int64()),
            "lot": pa.repeat(shard_id, len(parts)),
            "filter": pa.array([part.to_bytes() for part in parts], pa.binary()),
        }
    )


def _merge_filters(group: pa.Table, space: KeySpace) -> CountingFilter:
    parts = [
        CountingFilter.from_bytes(space, part.as_buffer()) for part in group["filter"]
    ]
    return CountingFilter.merged(parts)


def _merge_and_split_filters(group: pa.Table, space: KeySpace, bits: int) -> pa.Table:
    return pa.table(
        _serialize_filter_partitions(
            _merge_filters(group, space), bits, group["lot"][0].as_py()
        )
    )


def _merge_and_extract_ngrams(
    group: pa.Table, space: KeySpace, min_count: int
) -> pa.Table:
    ngrams, counts = _merge_filters(group, space).frequent(min_count)
    return pa.table(
        {"ids": to_list_array(ngrams), "count": counts, "slot": space.slots(ngrams.T)}
    )
