"""Storage format for token ids, transposed into separately compressed bit or byte planes.

The high bits of ids are far more compressible than the low bits, so each plane gets its own
zstandard frame. A directory contains shard files and a manifest that records each shard's ``start``
offset in the global token stream. Shards have the following little-endian layout:

    frames           one per plane of each block of ``block_ids`` ids; the last block may be short
    chunk index      int64 file offset of every frame, then the end offset of the last frame
    document index   int64 id of every document, then each one's int64 end offset in the shard's ids
    footer           chunk index offset, document count, block_ids, id bytes, plane bits, magic
"""

import functools
import itertools
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenorlake.llm import files
from tenorlake.llm.arrays import to_binary_array, byte_slices
from tenorlake.llm.rows import deduplicate_by_id, sanitize_text
from tenorlake.llm.tokens import RESULT_ID_TYPE, TextEncoder
from tenorlake.runtime import materialize

MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QQIBB8s"
_SHARD_SCHEMA = (
    "file string, first_doc_id long, documents long, n_tokens long, file_bytes long"
)
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PlaneLayout:
    """Parameters for transposing a block of token ids into planes."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits deep, and a block holds at least one id"
            )

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ids into one row of bytes per plane, least significant plane first."""
        byte_planes = np.ascontiguousarray(
            ids.view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 8:
            return byte_planes
        return np.packbits(
            np.unpackbits(byte_planes, axis=0, bitorder="little"), axis=1
        )

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from the ``planes`` produced by :meth:`split`."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count)
            planes = np.packbits(bits, axis=0, bitorder="little")
        ids = np.zeros((count, RESULT_ID_TYPE.itemsize), np.uint8)
        for byte_index, plane in enumerate(planes):
            ids[:, byte_index] = plane
        return ids.view(RESULT_ID_TYPE).ravel()


def write_token_planes(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    shard_ids: int = 1 << 27,
    level: int = 3,
) -> None:
    """Tokenize ``doc_id, text`` and write the ids to a new directory in ascending ``doc_id`` order.

    Each task streams its document range into shards, rolling over after ``shard_ids`` tokens. Null
    or empty text encodes to just the end token, and long text spans blocks. Rows with a null id are
    dropped, and duplicate ids keep the lexicographically greatest text. Empty input produces a
    directory with no shards. A previously written directory is rejected. Other columns are ignored,
    so they cannot cause name collisions.
    """
    layout = PlaneLayout(block_ids, encoder.id_type.itemsize, plane_bits)
    output_dir = files.resolve_output_dir(docs.sparkSession, path)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in byte_slices(batch["text"])
        )
        for shard_index, first_chunk in enumerate(chunks):
            file_name = files.task_attempt_file_name(shard_index, ".planes")
            with files.create_file(f"{output_dir}/{file_name}") as stream:
                writer = _ShardWriter(stream, layout, level)
                for chunk in itertools.chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"].to_numpy(), *encoder.encode(chunk["text"])
                    )
                    if writer.n_tokens >= shard_ids:
                        break
                summary = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_docs = deduplicate_by_id(texts, "doc_id", "text").orderBy("doc_id")
    shards = materialize(sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA))
    start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(
        f"{output_dir}/{files.MANIFEST_DIR}"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id, start, n_tokens, ids``; ids are little-endian uint32."""
    shards = files.repartition_by_file(
        files.read_manifest(spark, path).select("uri", "start")
    )
    return shards.mapInArrow(
        _read_document_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return tokens in ``[start, stop)`` as ``start, ids``, reading only overlapping blocks."""
    manifest = files.read_manifest(spark, path)
    overlapping = manifest.filter(F.col("start") < stop).filter(
        F.expr("start + n_tokens") > start
    )
    shards = files.repartition_by_file(overlapping.select("uri", "start"))
    return shards.mapInArrow(
        functools.partial(_read_span_batches, start, stop), "start long, ids binary"
    )


class _ShardWriter:
    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int):
        self.n_tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, f"<u{layout.id_bytes}")
        self._frame_offsets = [0]
        self._doc_ids = []
        self._doc_ends = []

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._doc_ends.append(self.n_tokens + offsets[1:])
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> dict[str, int]:
        if len(self._pending):
            self._write_block()
        n_docs = sum(map(len, self._doc_ids))
        layout = self._layout
        indexes = np.concatenate([self._frame_offsets, *self._doc_ids, *self._doc_ends])
        self._stream.write(indexes.astype("<i8").tobytes())
        footer = (n_docs, layout.block_ids, layout.id_bytes, layout.plane_bits, MAGIC)
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self._frame_offsets[-1], *footer)
        )
        return {
            "first_doc_id": int(self._doc_ids[0][0]),
            "documents": n_docs,
            "n_tokens": self.n_tokens,
            "file_bytes": self._stream.tell(),
        }

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            bytes_written = self._stream.write(
                self._compressor.compress(plane.tobytes())
            )
            self._frame_offsets.append(self._frame_offsets[-1] + bytes_written)


class ShardReader:
    """Random-access reader for the token ids in a shard file, backed by its chunk index."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - struct.calcsize(_FOOTER_FORMAT), 0)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete shard of token planes")
        index_offset, n_docs, *layout, _ = struct.unpack(_FOOTER_FORMAT, footer)
        indexes = np.frombuffer(
            file.read_at(footer_offset - index_offset, index_offset), "<i8"
        )
        self._frame_offsets, self.doc_ids, doc_ends = np.split(
            indexes, [-2 * n_docs, -n_docs]
        )
        self.doc_bounds = np.concatenate([[0], doc_ends])
        self.n_tokens = int(doc_ends[-1])
        self._file = file
        self._layout = PlaneLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the shard-relative range ``[start, stop)``."""
        size = self._layout.block_ids
        blocks = [
            self._block(index) for index in range(start // size, (stop - 1) // size + 1)
        ]
        return np.concatenate(blocks)[start % size :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        layout = self._layout
        offsets = self._frame_offsets[block_index * layout.planes :][
            : layout.planes + 1
        ]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            np.frombuffer(self._decompressor.decompress(frames[start:end]), np.uint8)
            for start, end in itertools.pairwise(offsets - offsets[0])
        ]
        count = min(layout.block_ids, self.n_tokens - block_index * layout.block_ids)
        return layout.join(np.stack(planes), count)


def _open_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[ShardReader, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            with files.open_file(row["uri"]) as file:
                yield ShardReader(file), row["start"]


def _read_document_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, shard_start in _open_shards(batches):
        _, batch_starts = np.unique(
            shard.doc_bounds[:-1] // _IDS_PER_BATCH, return_index=True
        )
        for start, end in itertools.pairwise([*batch_starts, len(shard.doc_ids)]):
            offsets = shard.doc_bounds[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        shard.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _read_span_batches(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_start in _open_shards(batches):
        end = min(stop - shard_start, shard.n_tokens)
        for offset in range(max(start - shard_start, 0), end, _IDS_PER_BATCH):
            ids = shard.read(offset, min(offset + _IDS_PER_BATCH, end))
            yield pa.record_batch(
                {"start": [shard_start + offset], "ids": [ids.tobytes()]}
            )
