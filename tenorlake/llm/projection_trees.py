"""A forest of random-projection trees with best-first search over a shared priority queue.

Each tree level has a random direction, and each node splits its vectors at their median projection
onto it. Nodes are numbered as in a binary heap: the root is 1, and the children of ``i`` are
``2 * i`` and ``2 * i + 1``. Leaves are numbered consecutively across the forest, tree by tree.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Minimum expected number of sample vectors for a node to get its own split threshold.
_VECTORS_PER_MEDIAN = 16


@dataclass(frozen=True)
class ProjectionForest:
    """Random-projection trees stored as arrays indexed by tree.

    ``directions`` and ``medians`` are per level; ``cuts`` holds the upper nodes' split thresholds.
    Nodes too deep to fit from the sample split at the median of the whole sample, so memory scales
    with sample size and depth rather than leaf count.
    """

    directions: np.ndarray
    cuts: np.ndarray
    medians: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    @property
    def leaf_count(self) -> int:
        return len(self.directions) << self.depth

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector (row) in each tree (column)."""
        tree_ids = np.arange(len(self.directions))
        num_fitted = self.cuts.shape[1]
        nodes = np.ones((len(vectors), len(tree_ids)), np.int64)
        for level, projections in enumerate(
            np.moveaxis(_project(vectors, self.directions), 2, 0)
        ):
            thresholds = (
                self.cuts[tree_ids, nodes]
                if 1 << level < num_fitted
                else self.medians[:, level]
            )
            nodes = 2 * nodes + (projections > thresholds)
        return nodes + ((tree_ids - 1) << self.depth)

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in the forest, nearest to ``vector`` first.

        One priority queue holds the unexplored branches of all trees. A branch's distance is the
        sum of the squared margins of the splits that separate it from the vector.
        """
        thresholds = self.cuts
        medians = self.medians
        num_fitted = self.cuts.shape[1]
        depth = self.depth
        projections = _project(vector[None], self.directions)[0].tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                threshold = (
                    thresholds.item(tree, node)
                    if node < num_fitted
                    else medians.item(tree, level)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << depth)


def fit_forest(
    sample: np.ndarray, trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Fit trees of ``depth`` levels to ``sample``, using vector direction and not magnitude."""
    rng = np.random.default_rng(seed)
    dimension = sample.shape[1]
    directions = rng.standard_normal((trees, depth, dimension))
    # Orthogonalize the directions so that squared margins sum to a true squared distance.
    for start in range(0, depth, dimension):
        block = directions[:, start : start + dimension]
        block[:] = np.linalg.qr(block.transpose(0, 2, 1))[0].transpose(0, 2, 1)
    projected_sample = _project(sample, directions)
    medians = np.median(projected_sample, axis=0)
    fitted_levels = min(depth, (len(sample) // _VECTORS_PER_MEDIAN).bit_length())
    thresholds = np.zeros((trees, 1 << fitted_levels))
    for tree in range(trees):
        nodes = np.ones(len(sample), np.int64)
        for level, projections in enumerate(
            projected_sample[:, tree, :fitted_levels].T
        ):
            order = np.lexsort([projections, nodes])
            unique_nodes, starts, counts = np.unique(
                nodes[order], return_index=True, return_counts=True
            )
            lower, upper = (
                projections[order[starts + offset // 2]]
                for offset in (counts - 1, counts)
            )
            thresholds[tree, 1 << level : 2 << level] = medians[tree, level]
            thresholds[tree, unique_nodes] = (lower + upper) / 2
            nodes = 2 * nodes + (projections > thresholds[tree, nodes])
    return ProjectionForest(directions, thresholds, medians)


def build_single_leaf_forest(dimension: int) -> ProjectionForest:
    """Build a single-leaf forest for datasets too small to split."""
    return ProjectionForest(
        np.zeros((1, 0, dimension)), np.zeros((1, 1)), np.zeros((1, 0))
    )


def _project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return projections of the normalized vectors, indexed by vector, tree and level.

    Unlike a matrix product, ``einsum`` rounds identically however the vectors are batched.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.einsum("vd,tld->vtl", unit_vectors, directions)
