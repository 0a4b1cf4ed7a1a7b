"""Build a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011) and audit its recall.

The graph is initialised from the leaves of a few random projection trees. Each iteration then runs
a local join over neighbours of neighbours: every vector is assigned to a few pivots from its own
neighbour list, and vectors that share a pivot are compared if any of them has a new neighbour. A
saturated list, one that contains only links (neighbours at or above the similarity threshold),
doubles in size. Iteration stops when the lists converge.

The audit then builds an independent forest and measures the fraction of its links already in the
graph. It also searches a bounded sample by brute force. New neighbours from the forest trigger
another round of NN-descent, and forests are added until both metrics reach the target recall.
"""

import functools
import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import to_list_array
from tenorlake.llm.cosines import (
    group_by_dimension,
    compute_adjacency_matrix,
    find_neighbours_in_cell,
)
from tenorlake.llm.linkage import with_components
from tenorlake.runtime import materialize, materialize_all, repartition_across_cores

log = logging.getLogger(__name__)

_LISTS = "id long, neighbours array<struct<id:long, cosine:double, copies:long>>, roots array<long>"
# Small neighbourhoods are batched into cells of about this many vectors for comparison.
_JOIN_CELL = 128
_MIN_TREE_DEPTH = 3
_MIN_TREES = 6
_SOUGHT_PER_PRODUCT = 256


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Neighbour lists grow from ``neighbours`` to ``max_neighbours`` entries and exclude vectors with
    a similarity below ``horizon``. This defaults to the cosine of twice the threshold angle, beyond
    which two vectors cannot both link to a third. Each iteration samples ``pivots`` pivots per
    list. Iteration stops once the fraction of new list entries is at most ``min_gain``.

    The graph is initialised from ``seed_trees`` trees with about ``leaf_size`` vectors per leaf.
    The audit builds up to ``max_forests`` forests of ``trees`` trees each. The default is enough
    trees, counting the seed trees, for an isolated pair at the threshold to share a leaf with
    probability ``recall``. The audit samples up to ``audit_vectors`` ids that are divisible by
    ``audit_every``. ``block`` is the block size for the recount of saturated vectors.
    """

    threshold: float = 0.9
    horizon: float | None = None
    neighbours: int = 8
    max_neighbours: int = 128
    pivots: int = 4
    min_gain: float = 0.001
    seed_trees: int = 2
    leaf_size: int = 2048
    trees: int | None = None
    max_forests: int = 16
    recall: float = 0.99
    audit_every: int = 100
    audit_vectors: int = 2048
    block: int = 512
    seed: int = 0

    @property
    def least_cosine(self) -> float:
        double_angle_cosine = 2 * max(self.threshold, 0) ** 2 - 1
        return min(
            double_angle_cosine if self.horizon is None else self.horizon,
            self.threshold,
        )

    @property
    def list_sizes(self) -> list[int]:
        sizes = (
            self.neighbours << step for step in range(self.max_neighbours.bit_length())
        )
        return [
            *(size for size in sizes if size < self.max_neighbours),
            self.max_neighbours,
        ]

    def trees_at(self, depth: int) -> int:
        """Return the audit forest size. A hyperplane splits a pair with probability angle / pi."""
        if self.trees is not None:
            return self.trees
        p_collision = (1 - math.acos(np.clip(self.threshold, 0, 1)) / math.pi) ** depth
        max_miss_rate, p_split = (
            max(1 - p, math.ulp(1)) for p in (self.recall, p_collision)
        )
        return max(
            math.ceil(math.log(max_miss_rate, p_split)) - self.seed_trees, _MIN_TREES
        )


def build_neighbour_graph(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the neighbour graph and audited recall for materialized ``id, copies, vector`` rows.

    Each vector with neighbours has one row: its ``id``, its ``neighbours`` (nearest first), how
    many of them are ``links``, and ``roots``, ids reachable through links even if truncated from
    every list. Recall is measured before the last forest's links are merged, so it is a
    conservative estimate. It is ``None`` if the audit found no links to evaluate.
    """
    num_points, recall = points.count(), None
    true_links = _sample_ground_truth(points, descent)
    initial_graph = _search_leaves(
        _leaves(points, num_points, 0, descent), points, descent
    )
    graph = _refine_graph(initial_graph, points, 0, descent)
    for forest_id in range(1, descent.max_forests + 1):
        audit_graph = _search_leaves(
            _leaves(points, num_points, forest_id, descent), points, descent
        )
        recall = _audit(graph, audit_graph, true_links, descent)
        log.info("forest %d: audited recall %s", forest_id, recall)
        graph = _refine_graph(
            _merge_neighbour_lists(graph, audit_graph, descent),
            points,
            forest_id,
            descent,
        )
        if recall is None or recall >= descent.recall:
            return graph, recall
    log.warning("recall is %s after %d forests", recall, descent.max_forests)
    return graph, recall


def _refine_graph(
    graph: DataFrame, points: DataFrame, forest_id: int, descent: NNDescentConfig
) -> DataFrame:
    """Join neighbours of neighbours until the neighbour lists converge."""
    for step in itertools.count():
        num_new, num_entries = graph.selectExpr(
            "sum(new)", "sum(size(neighbours))"
        ).first()
        if (
            not (num_new and descent.pivots)
            or num_new <= descent.min_gain * num_entries
        ):
            return graph
        cells = _sample_neighbourhoods(
            graph, (descent.seed, forest_id, step), descent.pivots
        )
        candidates = _compare_within_cells(
            _split_oversized_cells(cells, _find_oversized_cells(cells, descent)),
            points,
            descent,
        )
        graph = _merge_neighbour_lists(graph, candidates, descent)


def _leaves(
    points: DataFrame, num_points: int, forest_id: int, descent: NNDescentConfig
) -> DataFrame:
    """Return ``id, cell`` leaf assignments per tree, using one random hyperplane per level."""
    depth = max(
        math.ceil(math.log2(max(num_points, 1) / descent.leaf_size)), _MIN_TREE_DEPTH
    )
    num_trees = descent.trees_at(depth) if forest_id else descent.seed_trees

    @F.arrow_udf("array<long>")
    def compute_leaf_ids(vectors: pa.Array) -> pa.Array:
        leaf_ids = np.zeros((len(vectors), num_trees), np.int64)
        for indices, matrix in group_by_dimension(vectors):
            rng = np.random.default_rng([descent.seed, forest_id])
            sign_bits = (
                matrix @ rng.standard_normal((matrix.shape[1], num_trees * depth)) > 0
            )
            leaf_ids[indices] = sign_bits.reshape(len(indices), -1, depth) @ (
                1 << np.arange(depth)
            )
        return to_list_array(leaf_ids)

    leaves = points.select(
        "id", F.posexplode(compute_leaf_ids("vector")).alias("tree", "leaf")
    )
    return leaves.select(
        "id", F.xxhash64(F.lit(forest_id), "tree", "leaf").alias("cell")
    )


def _sample_neighbourhoods(
    graph: DataFrame, draw: tuple[int, ...], pivots: int
) -> DataFrame:
    """Return ``id, cell`` for the pivots sampled by at least one vector with a new neighbour.

    All lists are sampled with the same hash, so overlapping lists tend to pick the same pivots.
    """
    members = F.array_append(F.col("neighbours.id"), F.col("id"))
    hashes = F.transform(members, lambda member: F.xxhash64(*map(F.lit, draw), member))
    pivot = F.explode(F.slice(F.sort_array(hashes), 1, pivots)).alias("pivot")
    sampled, active_pivots = materialize_all(
        graph.select("id", pivot), graph.filter("new > 0").select(pivot).distinct()
    )
    cell = F.pmod(
        "pivot", F.lit(max(math.ceil(sampled.count() / _JOIN_CELL), 1))
    ).alias("cell")
    return sampled.join(active_pivots, "pivot").select("id", cell)


def _search_leaves(
    leaves: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Build a graph by comparing the vectors within each leaf, including oversized leaves."""
    leaves = materialize(leaves)
    oversized = _find_oversized_cells(leaves, descent)
    graph = _merge_neighbour_lists(
        None,
        _compare_within_cells(
            _split_oversized_cells(leaves, oversized), points, descent
        ),
        descent,
    )
    if oversized.isEmpty():
        return graph
    tiles = _build_leaf_tiles(
        leaves.join(oversized, "cell", "left_semi"), graph, descent
    )
    candidates = _compare_within_cells(tiles, points, descent)
    return _merge_neighbour_lists(
        None, candidates.unionByName(graph.select(candidates.columns)), descent
    )


def _find_oversized_cells(cells: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return ``cell, parts`` for cells that are too large to compare as a single group."""
    part_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / descent.leaf_size).alias("parts")
    )
    return materialize(part_counts.filter("parts > 2"))


def _split_oversized_cells(cells: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return ``id, cell`` with oversized cells salted into parts, split differently per cell."""
    salt = F.pmod(F.xxhash64("cell", "id"), F.coalesce("parts", F.lit(1)))
    return cells.join(oversized, "cell", "left").select(
        "id", F.xxhash64("cell", salt).alias("cell")
    )


def _build_leaf_tiles(
    leaves: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return ``id, cell`` with one cell for each pair of blocks in a leaf.

    The core of a leaf is its largest group of saturated vectors in one connected component. Pairs
    of core blocks are skipped, as they could neither add a link to a list nor merge components.
    """
    linked = with_components(graph.filter("links > 0").select("id", "links", "roots"))
    saturated = linked.filter(F.col("links") >= descent.max_neighbours).select(
        "id", "component"
    )
    members = materialize(leaves.join(saturated, "id", "left"))
    cores = materialize(
        members.groupBy("cell").agg(F.mode("component", True).alias("core"))
    )
    in_core = F.expr("nvl(component = core, false)")
    flagged = members.join(cores, "cell").withColumn("in_core", in_core)
    block_counts = flagged.groupBy("cell").agg(
        F.ceil(F.count_if(~in_core) / descent.leaf_size).alias("rim_blocks"),
        F.ceil(F.count_if(in_core) / descent.leaf_size).alias("core_blocks"),
    )
    salt_expr = "pmod(xxhash64(id, cell), if(in_core, core_blocks, rim_blocks))"
    block_pairs = flagged.join(
        materialize(block_counts.filter("rim_blocks > 0")), "cell"
    ).selectExpr(
        "id",
        "cell",
        f"if(in_core, rim_blocks, 0) + {salt_expr} AS block",
        "explode(sequence(0L, rim_blocks + if(in_core, 0, core_blocks) - 1)) AS other",
    )
    tile_key = F.xxhash64(
        "cell", F.least("block", "other"), F.greatest("block", "other")
    )
    return block_pairs.filter("block != other").select("id", tile_key.alias("cell"))


def _compare_within_cells(
    cells: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute candidate neighbour lists by comparing the vectors within each cell."""
    cell_key = F.xxhash64("cell", F.size("vector"))
    members = cells.join(points, "id").select(cell_key.alias("cell"), *points.columns)
    settings = descent.threshold, descent.least_cosine, descent.list_sizes
    by_cell = repartition_across_cores(members, "cell").groupBy("cell")
    return by_cell.applyInArrow(
        lambda rows: find_neighbours_in_cell(rows, *settings), _LISTS
    )


def _merge_neighbour_lists(
    graph: DataFrame | None, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge neighbour lists into one per id and count the ``new`` entries.

    Each list is truncated to the smallest size that its links do not saturate. An id has one input
    list per tree, pivot or tile, each of bounded length. A list already saturated at the maximum
    size can only replace links with other links, which does not count as an improvement.
    """
    lists = candidates.selectExpr("id", "neighbours", "roots", "int(NULL) AS links")
    if graph is not None:
        lists = lists.unionByName(graph.drop("new"))
    merged = lists.groupBy("id").agg(
        F.expr("sort_array(flatten(collect_list(neighbours))) AS met"),
        F.expr("array_distinct(flatten(collect_list(roots))) AS roots"),
        F.expr(
            "flatten(collect_list(neighbours.id) FILTER (WHERE links IS NOT NULL)) AS known"
        ),
        F.expr(f"max(links) <=> {descent.max_neighbours} AS was_full"),
    )
    dedup_expr = "filter(met, (one, place) -> NOT one.id <=> get(met, place + 1).id)"
    ranked = merged.selectExpr(
        "id",
        f"sort_array(transform({dedup_expr}, n -> (n.cosine, n.id, n.copies)), false) AS ranked",
        *("roots", "known", "was_full"),
    ).withColumn(
        "links", F.size(F.filter("ranked.cosine", lambda c: c >= descent.threshold))
    )
    unsaturated_sizes = [
        F.when(F.col("links") < size, size) for size in descent.list_sizes
    ]
    top_k = F.slice(
        "ranked", 1, F.coalesce(*unsaturated_sizes, F.lit(descent.max_neighbours))
    )
    fields = ("id", "cosine", "copies")
    neighbours = F.transform(
        top_k, lambda n: F.struct(*[n[name].alias(name) for name in fields])
    )
    capped_links = F.least("links", F.lit(descent.max_neighbours)).alias("links")
    num_new = F.when(F.col("was_full"), 0).otherwise(
        F.size(F.array_except(top_k["id"], "known"))
    )
    columns = (
        neighbours.alias("neighbours"),
        "roots",
        capped_links,
        num_new.alias("new"),
    )
    return materialize(ranked.select("id", *columns))


def _sample_ground_truth(points: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return ``id, true_links`` for sampled vectors with links, by brute force over all points."""
    eligible = points.filter(F.col("id") % descent.audit_every == 0).select(
        "id", "vector"
    )
    sample_key = F.xxhash64(F.lit(descent.seed), "id")
    sample = eligible.orderBy(sample_key).limit(descent.audit_vectors).toArrow()
    ids = sample["id"].to_numpy()
    dimension_groups = group_by_dimension(sample["vector"])
    queries = {
        matrix.shape[1]: (ids[indices], matrix) for indices, matrix in dimension_groups
    }
    queries_bc = points.sparkSession.sparkContext.broadcast(queries)
    search = functools.partial(_brute_force_search, queries_bc, descent.threshold)
    counts = points.select("id", "vector").mapInArrow(search, "id long, links long")
    true_links = materialize(
        counts.groupBy("id").agg(F.sum("links").alias("true_links"))
    )
    queries_bc.destroy()
    return true_links


def _brute_force_search(
    queries: Broadcast, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, matrix in group_by_dimension(batch["vector"]):
            if matrix.shape[1] in queries.value:
                query_ids, query_matrix = queries.value[matrix.shape[1]]
                batch_ids = batch["id"].to_numpy()[indices]
                for query_idx in _prefilter_candidates(query_matrix, matrix, threshold):
                    not_self = query_ids[query_idx, None] != batch_ids
                    links = (
                        compute_adjacency_matrix(
                            query_matrix[query_idx], matrix, threshold
                        )
                        & not_self
                    ).sum(axis=1)
                    yield pa.record_batch(
                        {"id": query_ids[query_idx], "links": links}
                    ).filter(links > 0)


def _prefilter_candidates(
    query_matrix: np.ndarray, matrix: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield batches of ``query_matrix`` row indices, skipping rows that float32 can rule out."""
    left, right = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        for vectors in (query_matrix, matrix)
    )
    tolerance = (matrix.shape[1] + 2) * np.finfo(np.float32).eps
    for start in range(0, len(left), _SOUGHT_PER_PRODUCT):
        max_cosines = (left[start : start + _SOUGHT_PER_PRODUCT] @ right.T).max(axis=1)
        if len(indices := np.flatnonzero(max_cosines >= threshold - tolerance)):
            yield start + indices


def _audit(
    graph: DataFrame, second: DataFrame, true_links: DataFrame, descent: NNDescentConfig
) -> float | None:
    """Return the lower of the graph's recalls against the ground truth sample and a second graph.

    Lists saturated at the maximum size are excluded: they fill easily and would mask other misses.
    """
    actual = graph.selectExpr(
        "id", "links AS held", "slice(neighbours.id, 1, links) AS linked"
    )
    expected = second.filter("links > 0").selectExpr(
        "id", "slice(neighbours.id, 1, links) AS wanted"
    )
    forest_counts = expected.join(actual, "id", "left").selectExpr(
        "'forest' AS measure",
        "held",
        "size(array_intersect(wanted, linked))",
        "size(wanted)",
    )
    sample_links = true_links.join(actual, "id", "left")
    sample_counts = sample_links.selectExpr(
        "'sample'", "held", "held AS found", "true_links"
    )
    counts = (
        forest_counts.union(sample_counts)
        .toDF("measure", "held", "found", "wanted")
        .fillna(0)
    )
    recall = F.sum(F.greatest("found", F.lit(0))) / F.sum("wanted")
    recalls = (
        counts.filter(F.col("held") < descent.max_neighbours)
        .groupBy("measure")
        .agg(recall)
    )
    return min(dict(recalls.collect()).values(), default=None)
