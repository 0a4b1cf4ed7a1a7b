"""Arrow and NumPy conversion helpers for vectorized batch processing inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Array operations allocate temporaries many times the input size, so process batches in slices.
SLICE_BYTES = 2 << 20
_LARGE_GROUP_BYTES = 256 << 10


def release_memory() -> None:
    """Release unused Arrow and C allocator memory that an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_group_udf(func: Callable[..., pa.Table], *args: object) -> Callable:
    """Wrap ``func(group, *args)`` for ``applyInArrow``, releasing memory after large groups."""

    def wrapper(group):
        result = func(group, *args)
        if group.nbytes > _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return wrapper


def byte_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes each, without splitting any value."""
    return iter_slices_by_size(
        pc.binary_length(values).to_numpy().astype(np.int64), size
    )


def iter_slices_by_size(
    lengths: np.ndarray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices whose ``lengths`` sum to about ``size``.

    Unused memory is released after the last slice has been processed.
    """
    byte_offsets = np.cumsum(lengths) - lengths
    starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(lengths)])
    release_memory()


def rebatch_by_size(batches: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """Split or combine ``batches`` into arrays of about ``size`` bytes, preserving order."""
    pending, pending_bytes = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in byte_slices(batch, size // 4)
    ):
        pending.append(chunk)
        pending_bytes += chunk.nbytes
        if pending_bytes >= size:
            combined = pa.concat_arrays(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_arrays(pending)
    release_memory()


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are counted in elements."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated ranges ``0 .. length - 1`` for each length in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
