"""Detect near-duplicate embeddings by thresholding the edges of an NN-descent neighbour graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.cosines import (
    IS_VALID_VECTOR,
    to_scaled_matrix,
    compute_adjacency_matrix,
)
from tenorlake.llm.linkage import propagate_to_duplicates, with_components
from tenorlake.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from tenorlake.llm.rows import deduplicate_by_id
from tenorlake.runtime import materialize, materialize_all, repartition_across_cores


def find_similar_vectors(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Find near-duplicates among ``vec_id, embedding`` rows.

    Returns ``vec_id, n_links, component_id, kept, audited_recall``. ``n_links`` counts the other
    vectors found at or above the cosine threshold. ``component_id`` is the smallest id in the
    connected component, and that vector is marked ``kept``. Identical vectors share one graph node.
    Links are recounted for vectors that saturate the largest neighbour list, so list size does not
    cap the count. ``audited_recall`` is null if the audit found no links.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different dimensions are never linked. Rows with a null id are dropped, and
    duplicate ids keep the greatest vector. Other columns are ignored, so they cannot cause name
    collisions. Empty input returns no rows.
    """
    rows = embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    fingerprint = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    vectors = deduplicate_by_id(rows, "id", "vector").withColumn(
        "fingerprint", F.when(F.expr(IS_VALID_VECTOR), fingerprint)
    )
    members, distinct_vectors = materialize_all(
        vectors.select("id", "fingerprint"),
        vectors.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *map(
                F.expr,
                ["min(id) AS id", "count(*) AS copies", "first(vector) AS vector"],
            )
        ),
    )
    points = distinct_vectors.select("id", "copies", "vector")
    graph, recall = build_neighbour_graph(points, config)
    linked = graph.filter("links > 0").selectExpr(
        "id",
        "roots",
        "aggregate(slice(neighbours.copies, 1, links), 0L, (sum, more) -> sum + more) AS links",
        f"links >= {config.max_neighbours} AS saturated",
    )
    link_counts = _recount_saturated(
        materialize(with_components(linked)), graph, points, config
    )
    return propagate_to_duplicates(
        members, distinct_vectors.join(link_counts, "id", "left")
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.expr("id = component").alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _recount_saturated(
    linked: DataFrame, graph: DataFrame, points: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return ``id, links, component``, recounting links for vectors with full neighbour lists.

    Saturated vectors in the same component are compared pairwise in tiles. Links to unsaturated
    vectors are read from those vectors' neighbour lists.
    """
    saturated = linked.filter("saturated").select("id", "component")
    num_blocks = F.ceil(F.count("*") / config.block).alias("blocks")
    dense_components = materialize(saturated.groupBy("component").agg(num_blocks))
    if dense_components.isEmpty():
        return linked.select("id", "links", "component")
    members = saturated.join(dense_components, "component").join(points, "id")
    tiled = (
        members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    tile_keys = ("component", "low", "high")
    threshold = config.threshold
    tile_counts = (
        repartition_across_cores(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _count_links_in_tile(tile, threshold), "id long, links long"
        )
    )
    unsaturated = graph.filter(F.col("links") < config.max_neighbours).join(
        points.drop("vector"), "id"
    )
    reverse_links = unsaturated.selectExpr(
        "explode(slice(neighbours.id, 1, links)) AS id", "copies AS links"
    )
    exact_counts = (
        tile_counts.unionByName(reverse_links)
        .groupBy("id")
        .agg(F.sum("links").alias("exact"))
    )
    links_sql = "if(saturated, greatest(exact, links), links) AS links"
    return linked.join(exact_counts, "id", "left").selectExpr(
        "id", links_sql, "component"
    )


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    is_low, is_high = (block == tile[side][0].as_py() for side in ("low", "high"))
    matrix = to_scaled_matrix(tile["vector"])
    links = np.zeros(len(ids), np.int64)
    adjacency = compute_adjacency_matrix(matrix[is_low], matrix[is_high], threshold) & (
        ids[is_low, None] != ids[is_high]
    )
    links[is_low], links[is_high] = (
        adjacency @ copies[is_high],
        copies[is_low] @ adjacency,
    )
    return pa.table({"id": ids, "links": links})
