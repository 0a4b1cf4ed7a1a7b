"""Double-precision cosine similarity between vectors within a single Spark task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenorlake.llm.arrays import lengths_to_offsets
from tenorlake.llm.linkage import connected_component_labels

# SQL predicate that checks the ``vector`` column is finite and non-zero.
IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
)

_MATMUL_BATCH_ROWS = 256


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None])


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and scaled matrix for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, to_scaled_matrix(vectors.take(rows))


def iter_cosine_batches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each row slice of ``left`` with its cosine similarities to all rows of ``right``."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    for start in range(0, len(left), _MATMUL_BATCH_ROWS):
        rows = slice(start, start + _MATMUL_BATCH_ROWS)
        yield rows, left[rows] @ right.T / np.outer(left_norms[rows], right_norms)


def compute_adjacency_matrix(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    return np.concatenate(
        [cosines >= threshold for _, cosines in iter_cosine_batches(left, right)]
    )


def find_neighbours_in_cell(
    cell: pa.Table, threshold: float, min_cosine: float, list_sizes: list[int]
) -> pa.Table:
    """Find each vector's nearest ``neighbours`` and its component's smallest id within a cell.

    A neighbour list's capacity is the first of ``list_sizes`` that exceeds the vector's link count,
    or the last if none does. Neighbours below ``min_cosine`` are excluded, and vectors with no
    neighbours are dropped.
    """
    ids, rows = np.unique(cell["id"].to_numpy(), return_index=True)
    copies = cell["copies"].to_numpy()[rows]
    matrix = to_scaled_matrix(cell["vector"].take(rows))
    sizes = np.array(list_sizes)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    batches = []
    for batch_rows, cosines in iter_cosine_batches(matrix, matrix):
        np.fill_diagonal(cosines[:, batch_rows], -np.inf)
        adjacency[batch_rows] = cosines >= threshold
        capacity = sizes[
            np.searchsorted(sizes[:-1], adjacency[batch_rows].sum(axis=1), side="right")
        ]
        lengths = np.minimum(capacity, (cosines >= min_cosine).sum(axis=1))
        cosines = cosines[lengths > 0]
        max_length = lengths.max()
        nearest = np.argpartition(-cosines, max_length, axis=1)[:, :max_length]
        order = np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1)
        sources, ranks = np.nonzero(np.arange(max_length) < lengths[lengths > 0, None])
        targets = nearest[sources, order[sources, ranks]]
        entries = pa.StructArray.from_arrays(
            [ids[targets], cosines[sources, targets], copies[targets]],
            ["id", "cosine", "copies"],
        )
        batches.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), entries
            )
        )
    has_links = adjacency.any(axis=1)
    neighbours = pa.concat_arrays(batches)
    roots = ids[connected_component_labels(len(ids), *np.nonzero(np.triu(adjacency)))][
        has_links
    ]
    roots = pa.ListArray.from_arrays(
        lengths_to_offsets(has_links).astype(np.int32), roots
    )
    result = pa.table({"id": ids, "neighbours": neighbours, "roots": roots})
    return result.filter(pc.list_value_length(neighbours).to_numpy() > 0)
