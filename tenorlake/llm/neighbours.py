"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

The forest is fitted on a bounded sample, and every row is assigned to one leaf per tree. Each query
selects leaves from a single priority queue over all trees and is shuffled to them. The rows in
those leaves are reranked exactly, and only the top k are returned. Apart from two bounded samples,
neither rows nor queries are collected to the driver.

The number of leaves to probe is calibrated empirically: sampled queries are searched by brute
force, and the queue is traversed until the target recall is reached. A held-out sample of queries,
excluded from calibration, estimates the recall of the remaining queries.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tenorlake.llm.arrays import to_list_array
from tenorlake.llm.cosines import (
    IS_VALID_VECTOR,
    to_scaled_matrix,
    group_by_dimension,
    iter_cosine_batches,
)
from tenorlake.llm.projection_trees import (
    ProjectionForest,
    fit_forest,
    build_single_leaf_forest,
)
from tenorlake.llm.rows import deduplicate_by_id
from tenorlake.runtime import materialize, repartition_across_cores

_FOUND = "query_id long, vec_id long, score double"
# Adjacent leaves per cell. A query is shuffled once per cell, with a bitmask of leaves to probe.
_CELL_LEAVES = 8
# Tolerance for matrix product rounding, which varies between batches by far less than this.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class ForestIndex:
    """Forest arrays per vector dimension, and materialized ``rows`` of ``id, vector, leaves``."""

    forests: Broadcast
    rows: DataFrame


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of ``neighbours`` per query and the target ``recall``.

    Recall is calibrated on a seeded sample of up to ``audit_queries`` queries and evaluated on up
    to ``held_out_queries`` others. Both samples are broadcast. A task compares at most about
    ``block`` rows against ``block`` queries.
    """

    neighbours: int = 5
    recall: float = 0.96
    audit_queries: int = 512
    held_out_queries: int = 256
    block: int = 1024
    seed: int = 0


def build_index(
    embeddings: DataFrame,
    trees: int = 4,
    leaf_size: int = 64,
    sample_values: int = 1 << 21,
    seed: int = 0,
) -> ForestIndex:
    """Index the valid ``vec_id, embedding`` rows into leaves of up to about ``leaf_size`` rows.

    The trees are fitted on a seeded sample of at most ``sample_values`` vector components in total.
    Vectors that are null, empty or zero, or have a null or non-finite component, are skipped. Rows
    with a null id are dropped, and duplicate ids keep the greatest vector. Other columns are
    ignored and cannot conflict. Empty input produces an empty index.
    """
    vectors = _select_valid_vectors(embeddings)
    num_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = _sample_vectors(
        vectors, max(sample_values // (max_dim or 1), 1), seed
    ).toArrow()
    forests = {}
    for _, matrix in group_by_dimension(sample["vector"]):
        num_leaves = math.ceil(num_rows * len(matrix) / len(sample) / leaf_size)
        if num_leaves > 1:
            forest = fit_forest(matrix, trees, (num_leaves - 1).bit_length(), seed)
            # Use a plain dict: unlike tasks, broadcasts do not ship class definitions to executors.
            forests[matrix.shape[1]] = vars(forest)
    forests_bc = embeddings.sparkSession.sparkContext.broadcast(forests)
    schema = f"{vectors.schema.toNullable().toDDL()}, leaves array<long>"
    indexed = vectors.mapInArrow(functools.partial(_assign_leaves, forests_bc), schema)
    return ForestIndex(forests_bc, materialize(indexed))


def search_index(
    index: ForestIndex, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the nearest neighbours of each ``vec_id, embedding`` query.

    Returns ``query_id, rank, vec_id, score`` and two recall columns. ``score`` is the cosine
    similarity of the original vectors in double precision, and ties go to the smaller id. A query
    never matches its own id or a vector of another dimension, and gets fewer neighbours than
    requested only if no more exist. Queries are filtered and deduplicated as in :func:`build_index`.

    ``audited_recall`` is measured on the queries used to calibrate the probe count, so it is biased
    upwards. ``held_out_recall`` is unbiased; it is null if calibration used all queries.
    """
    pending = materialize(_select_valid_vectors(queries))
    rows = _limit_duplicate_vectors(index.rows, search.neighbours)
    sample_size = search.audit_queries + search.held_out_queries
    sample = _sample_vectors(pending, sample_size, search.seed).toArrow()
    audited = rows.sparkSession.createDataFrame(
        sample[: search.audit_queries], pending.schema
    )
    truth = materialize(_brute_force_search(rows, sample, search.neighbours))
    probes = _probes_for_recall(index.forests, rows, audited, truth, search.recall)
    max_probes = max(
        (
            ProjectionForest(**arrays).leaf_count
            for arrays in index.forests.value.values()
        ),
        default=1,
    )
    completed_results = []
    while True:
        results = materialize(
            _search_leaves(index.forests, rows, pending, probes, search)
        )
        completed_ids = results.filter(F.col("rank") == search.neighbours).selectExpr(
            "query_id AS id"
        )
        pending = pending.join(completed_ids, "id", "left_anti")
        if probes >= max_probes or pending.isEmpty():
            break
        # Retry with more probes for queries whose leaves contained too few rows.
        completed_results.append(
            results.join(completed_ids, F.expr("query_id = id"), "left_semi")
        )
        probes *= 8
    results = functools.reduce(DataFrame.unionByName, completed_results, results)
    return results.select(
        "query_id", "rank", "vec_id", "score", *_recall_columns(results, truth, audited)
    )


def _recall_columns(
    results: DataFrame, truth: DataFrame, audited: DataFrame
) -> list[Column]:
    """Return recall against ``truth`` as columns for the ``audited`` and held-out queries."""
    hits = truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"), truth.columns[:2], "left"
    )
    recalls = hits.join(audited.select("id"), F.expr("query_id = id"), "left").agg(
        F.expr("avg(nvl(hit, 0)) FILTER (WHERE id IS NOT NULL) AS audited_recall"),
        F.expr("avg(nvl(hit, 0)) FILTER (WHERE id IS NULL) AS held_out_recall"),
    )
    metrics = recalls.first().asDict()
    return [
        F.lit(recall).cast("double").alias(name) for name, recall in metrics.items()
    ]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    return deduplicate_by_id(rows, "id", "vector").filter(IS_VALID_VECTOR)


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest seeded hashes, prefiltering to reduce the sort."""
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 1) / 2.0**63
    candidates = vectors.filter(sample_key * vectors.count() <= 2 * size + 64)
    return candidates.orderBy(sample_key, "id").limit(size)


def _limit_duplicate_vectors(rows: DataFrame, neighbours: int) -> DataFrame:
    """Keep the lowest ``neighbours + 1`` ids for each distinct vector.

    Identical vectors tie, so higher ids are never returned; the extra id allows for a self-match.
    Spark also applies this limit in each task before the shuffle, so large groups cause no skew.
    """
    row_num = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    )
    limited = rows.withColumn("copy", row_num).filter(F.col("copy") <= neighbours + 1)
    return materialize(limited.drop("copy"))


def _rank_top_k(candidates: DataFrame, neighbours: int) -> DataFrame:
    """Return each query's top-k rows with their ``rank``, deduplicated across trees."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= neighbours).distinct()


def _brute_force_search(
    rows: DataFrame, sample: pa.Table, neighbours: int
) -> DataFrame:
    queries_by_dim = {
        matrix.shape[1]: (sample["id"].to_numpy()[indices], matrix)
        for indices, matrix in group_by_dimension(sample["vector"])
    }
    queries_bc = rows.sparkSession.sparkContext.broadcast(queries_by_dim)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, matrix in group_by_dimension(batch["vector"]):
                if matrix.shape[1] in queries_bc.value:
                    query_ids, queries = queries_bc.value[matrix.shape[1]]
                    candidates = batch["id"].to_numpy()[indices], matrix
                    for chunk, cosines in iter_cosine_batches(queries, matrix):
                        yield _rescore_top_k(
                            cosines,
                            query_ids[chunk],
                            queries[chunk],
                            *candidates,
                            neighbours,
                        )

    return _rank_top_k(
        rows.select("id", "vector").mapInArrow(score_batches, _FOUND), neighbours
    )


def _probes_for_recall(
    forests: Broadcast,
    rows: DataFrame,
    audited: DataFrame,
    truth: DataFrame,
    recall: float,
) -> int:
    """Return the number of leaves to probe per query to reach the target ``recall``."""

    def count_probes(group: pa.Table) -> pa.Table:
        (vector,), remaining = (
            to_scaled_matrix(group["vector"][:1]),
            group["leaves"].to_pylist(),
        )
        queue = enumerate(_get_forest(forests, len(vector)).nearest_leaves(vector), 1)
        counts = []
        while remaining:
            num_probes, leaf = next(queue)
            remaining = [leaves for leaves in remaining if leaf not in leaves]
            counts += [num_probes] * (len(group) - len(remaining) - len(counts))
        return pa.table({"taken": counts})

    audited_truth = truth.join(audited.withColumnRenamed("id", "query_id"), "query_id")
    pairs = rows.selectExpr("id AS vec_id", "leaves").join(
        F.broadcast(audited_truth), "vec_id"
    )
    probe_counts = (
        repartition_across_cores(pairs, "query_id")
        .groupBy("query_id")
        .applyInArrow(count_probes, "taken long")
    )
    sorted_counts = np.sort(probe_counts.toArrow()["taken"].to_numpy())
    return (
        int(sorted_counts[max(math.ceil(recall * len(sorted_counts)), 1) - 1])
        if len(sorted_counts)
        else 1
    )


def _search_leaves(
    forests: Broadcast,
    rows: DataFrame,
    sought: DataFrame,
    probes: int,
    search: SearchConfig,
) -> DataFrame:
    """Rerank the rows in each query's first ``probes`` leaves.

    Cells with many rows or queries are split into blocks. Each (row block, query block) pair is
    processed as one tile.
    """
    schema = f"{sought.schema.toNullable().toDDL()}, route array<struct<cell:long, wanted:int>>"
    routed = repartition_across_cores(sought, "id").mapInArrow(
        functools.partial(_route_queries, forests, probes), schema
    )
    # This is read twice, so materialize one route per query to traverse the queue only once.
    query_cells = materialize(routed).selectExpr("id", "vector", "inline(route)")
    row_cells = rows.selectExpr("id", "vector", "explode(leaves) AS leaf").selectExpr(
        "id",
        "vector",
        f"leaf DIV {_CELL_LEAVES} AS cell",
        f"int(leaf % {_CELL_LEAVES}) AS leaf",
    )
    cell_entries = row_cells.selectExpr("cell", "true AS is_row").union(
        query_cells.selectExpr("cell", "false")
    )
    block_counts = cell_entries.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_row) / {search.block}) AS row_blocks"),
        F.expr(f"ceil(count_if(NOT is_row) / {search.block}) AS query_blocks"),
    )
    active_cells = materialize(
        block_counts.filter("row_blocks > 0 AND query_blocks > 0")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled = df.join(active_cells, "cell").selectExpr(
            *df.drop("cell").columns,
            "cell AS tile_cell",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        tile_keys = ("tile_cell", "row_block", "query_block")
        return repartition_across_cores(tiled, *tile_keys).groupBy(*tile_keys)

    tiles = group_by_tile(query_cells, "query", "row").cogroup(
        group_by_tile(row_cells, "row", "query")
    )
    neighbours = search.neighbours
    candidates = tiles.applyInArrow(
        lambda tile_queries, tile_rows: _rerank(tile_queries, tile_rows, neighbours),
        _FOUND,
    )
    return _rank_top_k(candidates, neighbours)


def _get_forest(forests: Broadcast, dimension: int) -> ProjectionForest:
    arrays = forests.value.get(dimension)
    return ProjectionForest(**arrays) if arrays else build_single_leaf_forest(dimension)


def _assign_leaves(
    forests: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, matrix in group_by_dimension(batch["vector"]):
            leaves = _get_forest(forests, matrix.shape[1]).leaves_of(matrix)
            yield batch.take(indices).append_column("leaves", to_list_array(leaves))


def _route_queries(
    forests: Broadcast, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each query's ``route``: the cells of its first ``probes`` leaves, with leaf bitmasks."""
    for batch in batches:
        for indices, matrix in group_by_dimension(batch["vector"]):
            forest = _get_forest(forests, matrix.shape[1])
            for chunk in itertools.batched(range(len(indices)), 1 + 16_384 // probes):
                queues = (forest.nearest_leaves(matrix[row]) for row in chunk)
                leaves = np.sort(
                    [list(itertools.islice(queue, probes)) for queue in queues]
                )
                cells, bits = np.divmod(leaves, _CELL_LEAVES)
                cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
                leaf_masks = np.bitwise_or.reduceat(
                    1 << bits.ravel(), cell_starts
                ).astype(np.int32)
                entries = pa.record_batch(
                    {"cell": cells.ravel()[cell_starts], "wanted": leaf_masks}
                )
                offsets = np.searchsorted(
                    cell_starts, np.arange(len(chunk) + 1) * leaves.shape[1]
                )
                routes = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), entries.to_struct_array()
                )
                yield batch.take(indices[list(chunk)]).append_column("route", routes)


def _rerank(tile_queries: pa.Table, rows: pa.Table, neighbours: int) -> pa.Table:
    """Return the top-k rows for each query in a tile, restricted to the leaves it probes."""
    rows_by_dim = {
        matrix.shape[1]: (row_idx, matrix)
        for row_idx, matrix in group_by_dimension(rows["vector"])
    }
    results = []
    for query_idx, queries in group_by_dimension(tile_queries["vector"]):
        if queries.shape[1] in rows_by_dim:
            row_idx, matrix = rows_by_dim[queries.shape[1]]
            ids, leaf = (rows[name].to_numpy()[row_idx] for name in ("id", "leaf"))
            query_ids, leaf_masks = (
                tile_queries[name].to_numpy()[query_idx] for name in ("id", "wanted")
            )
            for chunk, cosines in iter_cosine_batches(queries, matrix):
                cosines[leaf_masks[chunk, None] >> leaf & 1 == 0] = -np.inf
                query_chunk = query_ids[chunk], queries[chunk]
                results.append(
                    _rescore_top_k(cosines, *query_chunk, ids, matrix, neighbours)
                )
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(results, schema)


def _rescore_top_k(
    cosines: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    matrix: np.ndarray,
    neighbours: int,
) -> pa.RecordBatch:
    """Select the top-k pairs per query, rescoring each so that equal similarities tie exactly."""
    cosines[query_ids[:, None] == ids] = -np.inf
    kth = -min(neighbours, len(ids))
    cutoffs = np.maximum(np.partition(cosines, kth, axis=1)[:, kth], -1) - _ROUNDING
    query_idx, row_idx = np.nonzero(cosines >= cutoffs[:, None])
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), 4096):
        left = queries[query_idx[start : start + 4096]]
        right = matrix[row_idx[start : start + 4096]]
        norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        scores[start : start + 4096] = (left * right).sum(axis=1) / norm_products
    order = np.lexsort([ids[row_idx], -scores, query_idx])
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < neighbours
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )
