"""Hierarchical packing of documents into training sequences of several context sizes.

Follows Yao et al., "Hierarchical Balance Packing" (2025). Documents are split into chunks of at
most the longest context, and each chunk is assigned to the smallest tier that fits it. One shuffle
distributes the chunks randomly into pools of bounded size, which also mixes the corpus for
training. Each pool is packed from its longest tier down, filling gaps in long windows with chunks
from shorter tiers, and is then divided into load-balanced training steps.
"""

import bisect
import functools
import itertools
import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_slices,
    flatten_to_bytes,
    iter_slices_by_size,
)
from tenorlake.llm.rows import sanitize_text
from tenorlake.llm.tokens import RESULT_ID_TYPE, TextEncoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier long, context long, step_id long, rank long, ids binary"
)
# Sequence and step ids are pool * IDS_PER_POOL plus an index within the pool.
IDS_PER_POOL = 1 << 32
# Maximum pools per task, regardless of the session's shuffle partition count.
POOLS_PER_TASK = 8


class Piece(NamedTuple):
    """A slice of ``length`` token ids from pool row ``chunk``, starting at offset ``skip``."""

    chunk: int
    skip: int
    length: int


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    contexts: Sequence[int] = (256, 512, 1024),
    ranks: int = 8,
    pool_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences and return one row per document piece.

    A piece contains ``length`` token ``ids`` (little-endian uint32), beginning at ``start`` in a
    document of ``doc_tokens`` tokens. It is assigned to ``tier`` and placed at ``offset`` in
    sequence ``sequence_id``, whose window size is ``context``. Every sequence is exactly full,
    except at most one of the longest context per pool (about ``pool_bytes`` of text). Sequences
    with the same ``step_id`` share a context size and give each of the ``ranks`` devices the same
    token count and a similar attention cost. Only a pool's last step per context may be incomplete.

    Null or empty text encodes to just the end token, and long text spans multiple sequences and
    pools. Every row is packed regardless of its id: duplicates are kept and null ids stay null.
    Ties are broken by ``seed``. Empty input returns no rows. Other columns are ignored, so they
    cannot cause name collisions.
    """
    contexts = sorted(contexts)
    if not contexts or contexts[0] < 1 or any(contexts[-1] % size for size in contexts):
        raise ValueError("contexts must be positive and divide the longest one")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    encoded = texts.withColumn("row_hash", F.xxhash64("doc_id", "text")).mapInArrow(
        functools.partial(_encode_rows, encoder),
        "doc_id long, row_hash long, copy long, ids binary",
    )
    shuffle_key = F.xxhash64(F.lit(seed), "row_hash", "copy", "start")
    chunks = _assign_tiers(encoded, contexts, encoder.id_type.itemsize).withColumns(
        {"draw": shuffle_key, "pool": F.pmod(shuffle_key, F.lit(num_pools))}
    )
    id_type = encoder.id_type

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pool(pa.Table.from_batches(batches), contexts, ranks, id_type)

    partitioned = _repartition_round_robin(chunks.drop("row_hash", "copy"), num_pools)
    return partitioned.groupBy("pool").applyInArrow(pack_group, PIECE_SCHEMA)


def _repartition_round_robin(chunks: DataFrame, num_pools: int) -> DataFrame:
    """Assign pools to partitions round-robin to avoid the skew of hash partitioning."""
    shuffle_partitions = int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(num_pools / POOLS_PER_TASK))
    return chunks.withColumn("pool", F.col("pool").cast("int")).repartitionById(
        num_partitions, "pool"
    )


def _encode_rows(encoder: TextEncoder, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Tokenize texts and number duplicate rows within a partition to spread them across pools."""
    partition_id = TaskContext.get().partitionId()
    seen = Counter()
    for batch in batches:
        for sub_batch in (batch[rows] for rows in byte_slices(batch["text"])):
            copy_ids = []
            for row_hash in sub_batch["row_hash"].to_pylist():
                copy_ids.append(
                    partition_id << 32 | seen[row_hash] if seen[row_hash] else 0
                )
                seen[row_hash] += 1
            ids = to_binary_array(*encoder.encode(sub_batch["text"]))
            columns = [
                sub_batch["doc_id"],
                sub_batch["row_hash"],
                pa.array(copy_ids, pa.int64()),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "row_hash", "copy", "ids"])


def _assign_tiers(encoded: DataFrame, contexts: list[int], id_bytes: int) -> DataFrame:
    """Chunk documents by the longest context and assign each chunk the smallest tier it fits."""
    max_context = contexts[-1]
    tier_cases = (
        F.when(F.col("length") <= size, F.lit(size).cast("long")) for size in contexts
    )
    return (
        encoded.withColumn("doc_tokens", F.expr(f"octet_length(ids) div {id_bytes}"))
        .withColumn(
            "start", F.expr(f"explode(sequence(0L, doc_tokens - 1, {max_context}))")
        )
        .withColumn("length", F.expr(f"least({max_context}, doc_tokens - start)"))
        .withColumn(
            "ids",
            F.expr(f"substring(ids, start * {id_bytes} + 1, length * {id_bytes})"),
        )
        .withColumn("tier", F.coalesce(*tier_cases))
    )


def _pack_pool(
    pool: pa.Table, contexts: list[int], ranks: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield a pool's pieces in small batches, upcasting ids per batch to avoid a full copy."""
    chunk_tokens = [
        ids for column in pool["ids"].chunks for ids in _id_views(column, id_type)
    ]
    chunks = pool.drop_columns("ids").append_column(
        "row", pa.array(np.arange(len(pool)))
    )
    pieces = _place_pieces(chunks.sort_by("draw"), contexts, ranks)
    for rows in iter_slices_by_size(
        pieces["length"].to_numpy() * RESULT_ID_TYPE.itemsize
    ):
        batch = pieces[rows]
        row, skip, length = (
            batch[name].to_numpy() for name in ("row", "skip", "length")
        )
        slices = [
            chunk_tokens[chunk][start:end]
            for chunk, start, end in zip(row, skip, skip + length)
        ]
        ids = to_binary_array(
            np.concatenate(slices, dtype=RESULT_ID_TYPE), lengths_to_offsets(length)
        )
        yield from batch.drop_columns(["row", "skip"]).append_column(
            "ids", ids
        ).to_batches()


def _id_views(column: pa.Array, id_type: np.dtype) -> list[np.ndarray]:
    data, offsets = flatten_to_bytes(column)
    return [data[start:end].view(id_type) for start, end in itertools.pairwise(offsets)]


def _place_pieces(chunks: pa.Table, contexts: list[int], ranks: int) -> pa.Table:
    """Return each piece's placement, with the source ``row`` and ``skip`` offset of its ids."""
    packed = pack_by_tier(
        chunks["length"].to_pylist(), chunks["tier"].to_pylist(), contexts
    )
    base_id = chunks["pool"][0].as_py() * IDS_PER_POOL
    placements = []
    for index, (context, step, rank, pieces) in enumerate(balance_steps(packed, ranks)):
        offset = 0
        for piece in pieces:
            placements.append(
                (*piece, base_id + index, offset, context, base_id + step, rank)
            )
            offset += piece.length
    chunk, skip, length, sequence_id, offset, context, step_id, rank = np.array(
        placements
    ).T
    source = chunks.take(chunk)
    return pa.table(
        {
            "doc_id": source["doc_id"],
            "start": source["start"].to_numpy() + skip,
            "length": length,
            "doc_tokens": source["doc_tokens"],
            "sequence_id": sequence_id,
            "offset": offset,
            "tier": source["tier"],
            "context": context,
            "step_id": step_id,
            "rank": rank,
            "row": source["row"],
            "skip": skip,
        }
    )


class _Tier:
    """The unplaced chunks of one tier, indexed by length."""

    def __init__(self, chunks: Iterable[Piece]):
        self._by_length = defaultdict(list)
        for chunk in chunks:
            self._by_length[chunk.length].append(chunk)
        self._lengths = sorted(self._by_length)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def fill(self, window: list[Piece], context: int) -> list[Piece]:
        """Greedily move whole chunks into the window, longest first, until none fits."""
        remaining = context - _window_length(window)
        while num_fitting := bisect.bisect_right(self._lengths, remaining):
            length = self._lengths[num_fitting - 1]
            window.append(self._by_length[length].pop())
            remaining -= length
            if not self._by_length[length]:
                del self._lengths[num_fitting - 1]
        return window


def pack_by_tier(
    lengths: list[int], chunk_tiers: list[int], contexts: list[int]
) -> dict[int, list[list[Piece]]]:
    """Pack chunks by tier and return the windows per context. ``contexts`` must be ascending."""
    chunks = [Piece(index, 0, length) for index, length in enumerate(lengths)]
    tiers = [
        _Tier(c for c in chunks if chunk_tiers[c.chunk] == context)
        for context in contexts
    ]
    packed, leftovers = {}, []
    for context in reversed(contexts):
        current_tier, windows = tiers.pop(), []
        while current_tier:
            windows.append(current_tier.fill([], context))
        for window in windows:
            for shorter_tier in reversed(tiers):
                shorter_tier.fill(window, context)
        packed[context], remainder = _compact_windows(windows, context)
        leftovers += remainder
    while leftovers:
        packed[contexts[-1]].append(_fill_window([], leftovers, contexts[-1]))
    return packed


def _compact_windows(
    windows: list[list[Piece]], context: int
) -> tuple[list[list[Piece]], list[Piece]]:
    """Split the emptiest windows to fill the others. Return full windows and leftover pieces."""
    pending = deque(sorted(windows, key=_window_length, reverse=True))
    full_windows = []
    leftovers = []
    while pending:
        window = _fill_window(pending.popleft(), leftovers, context)
        while _window_length(window) < context and pending:
            leftovers = pending.pop()
            _fill_window(window, leftovers, context)
        if _window_length(window) < context:
            return full_windows, window
        full_windows.append(window)
    return full_windows, leftovers


def _fill_window(
    window: list[Piece], leftovers: list[Piece], context: int
) -> list[Piece]:
    """Move leftover pieces into the window, splitting the one that overflows it."""
    remaining = context - _window_length(window)
    while remaining and leftovers:
        chunk, skip, length = leftovers.pop()
        if length > remaining:
            leftovers.append(Piece(chunk, skip + remaining, length - remaining))
        window.append(Piece(chunk, skip, min(length, remaining)))
        remaining -= window[-1].length
    return window


def balance_steps(
    packed: dict[int, list[list[Piece]]], ranks: int
) -> Iterator[tuple[int, int, int, list[Piece]]]:
    """Assign each window to a step and rank, yielding ``(context, step, rank, window)``.

    Attention cost is quadratic in piece length. Windows of similar cost are grouped into a step
    and assigned to ranks in zigzag order to avoid stragglers.
    """
    step = 0
    for context, windows in packed.items():
        by_cost = sorted(
            windows, key=lambda window: -sum(piece.length**2 for piece in window)
        )
        windows_per_step = ranks * max(packed) // context
        for start in range(0, len(by_cost), windows_per_step):
            for index, window in enumerate(by_cost[start : start + windows_per_step]):
                round_index, rank = divmod(index, ranks)
                yield context, step, (
                    ranks - 1 - rank if round_index % 2 else rank
                ), window
            step += 1


def _window_length(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)
