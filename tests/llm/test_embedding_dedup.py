import logging
import math
from unittest.mock import Mock

import numpy as np
import pytest

from tenorlake.llm import nn_descent
from tenorlake.llm.embedding_dedup import find_similar_vectors
from tenorlake.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from tenorlake.llm.queries import similar_embeddings
from tenorlake.runtime import materialize
from tests.llm.samples import summarize_components, read_parquet_rows, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def true_links(vectors: dict[int, list]) -> set[tuple[int, int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = np.vstack(
        [chunk @ normalized.T >= 0.9 for chunk in np.array_split(normalized, 16)]
    )
    left, right = np.nonzero(np.triu(adjacency, 1))
    return set(zip(ids[left].tolist(), ids[right].tolist()))


def collect_component_summary(result_df) -> dict[int, tuple[int, int]]:
    rows = result_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert all(0.99 <= row.audited_recall <= 1 for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def make_clustered_vectors(
    rng: np.random.Generator, cluster_sizes: list[int], noise: float
) -> list[list[float]]:
    centres = rng.standard_normal((len(cluster_sizes), 24)).repeat(
        cluster_sizes, axis=0
    )
    return (centres + noise * rng.standard_normal(centres.shape)).tolist()


def make_pairs_with_cosine(
    rng: np.random.Generator, cosine: float, num_pairs: int
) -> list[list[float]]:
    """Generate vector pairs (at indices 2i and 2i + 1) with the given cosine similarity."""
    bases, _ = np.linalg.qr(rng.standard_normal((num_pairs, 64, 2)))
    pairs = bases @ [[1, cosine], [0, math.sqrt(1 - cosine**2)]]
    return pairs.transpose(0, 2, 1).reshape(-1, 64).tolist()


def make_points_df(spark, vectors: dict[int, list]):
    embeddings_df = table(spark, EMBEDDING_SCHEMA, vectors.items())
    return materialize(
        embeddings_df.selectExpr("vec_id AS id", "1L AS copies", "embedding AS vector")
    )


def test_edges_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    arc_vectors = [
        [math.cos(0.3 * step), math.sin(0.3 * step), *[0.0] * 22] for step in range(8)
    ]
    embeddings = [
        *make_clustered_vectors(rng, [1] * 150 + [2] * 20 + [6, 12, 150], 0.1),
        *arc_vectors,
    ]
    embeddings += [embeddings[-9]] * 30 + [embeddings[0]] * 170
    vectors = dict(zip(rng.permutation(len(embeddings)).tolist(), embeddings))
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        *([value, *embeddings[0][1:]] for value in (None, math.nan, math.inf)),
    ]
    special_cases = dict(enumerate(invalid_vectors * 2, start=1_000))
    # Vectors of other dimensions: a pair with extreme magnitudes, a pair with cosine similarity of
    # exactly 0.9, and a pair just below that threshold.
    special_cases |= {
        2_000: [1e300, 1e300],
        2_001: [1e-300, 1e-300],
        2_002: [1.0, 0, 0, 0],
    }
    special_cases |= {2_003: [9.0, 3, 3, 1], 2_004: [9.0, -3, -3, -1.000001]}
    rows = [
        *vectors.items(),
        *special_cases.items(),
        (0, vectors[0]),
        (None, embeddings[0]),
    ]

    config = NNDescentConfig(neighbours=4, max_neighbours=16, leaf_size=64, block=40)
    result_df = find_similar_vectors(table(spark, EMBEDDING_SCHEMA, rows), config)
    expected_edges = true_links(vectors) | {(2_000, 2_001), (2_002, 2_003)}
    assert collect_component_summary(result_df) == summarize_components(
        [*vectors, *special_cases], expected_edges
    )


def collect_edges(graph_df) -> set[tuple[int, int]]:
    edges = {
        (row.id, neighbour.id)
        for row in graph_df.collect()
        for neighbour in row.neighbours[: row.links]
    }
    return {edge for edge in edges if edge[0] < edge[1]}


def test_nn_descent_refines_single_seed_tree_and_grows_full_neighbour_lists(spark):
    vectors = dict(
        enumerate(
            make_clustered_vectors(
                np.random.default_rng(1), [25] * 16 + [1] * 100, 0.22
            )
        )
    )
    config = NNDescentConfig(
        horizon=-1, neighbours=4, min_gain=0.02, seed_trees=1, max_forests=0
    )
    graph_df, _ = build_neighbour_graph(make_points_df(spark, vectors), config)
    actual_edges = collect_edges(graph_df)
    expected_edges = true_links(vectors)
    assert actual_edges <= expected_edges and len(actual_edges) >= 0.95 * len(
        expected_edges
    )
    for row in graph_df.collect():
        assert len(row.neighbours) == next(
            size for size in config.list_sizes if size > row.links
        )


def test_default_config_relies_on_nn_descent_to_find_edges(spark, monkeypatch):
    vectors = dict(
        enumerate(make_clustered_vectors(np.random.default_rng(7), [30] * 100, 0.3))
    )
    points_df = make_points_df(spark, vectors)
    expected_edges = true_links(vectors)
    monkeypatch.setattr(
        nn_descent, "_audit", audit_spy := Mock(wraps=nn_descent._audit)
    )
    graph_df, recall = build_neighbour_graph(points_df, NNDescentConfig())
    assert audit_spy.call_count == 1 and recall >= 0.99
    assert (
        len(collect_edges(audit_spy.call_args.args[0])) >= 0.99 * len(expected_edges)
        and collect_edges(graph_df) == expected_edges
    )
    no_descent_df, recall = build_neighbour_graph(
        points_df, NNDescentConfig(pivots=0, max_forests=1)
    )
    assert recall < 0.95 and collect_edges(no_descent_df) < expected_edges


def test_audit_adds_trees_and_warns_on_low_recall(spark, caplog):
    vectors = dict(
        enumerate(make_clustered_vectors(np.random.default_rng(2), [2] * 600, 0.3))
    )
    config = NNDescentConfig(
        pivots=0, seed_trees=1, leaf_size=8, trees=1, max_forests=2, audit_every=1
    )
    with caplog.at_level(logging.INFO, "tenorlake"):
        graph_df, audited_recall = build_neighbour_graph(
            make_points_df(spark, vectors), config
        )
    first_audit, second_audit, warning = (
        record for record in caplog.records if "recall" in record.message
    )
    assert (
        first_audit.args[-1] < second_audit.args[-1] == audited_recall < 0.99
        and warning.levelname == "WARNING"
    )
    assert (
        audited_recall
        < len(collect_edges(graph_df)) / len(true_links(vectors))
        < audited_recall + 0.2
    )


@pytest.mark.parametrize("total", [5_000_000, 20_000_000, 1_000_000_000])
def test_pairs_at_threshold_share_a_leaf_in_large_tables(spark, total):
    points_df = make_points_df(
        spark,
        dict(enumerate(make_pairs_with_cosine(np.random.default_rng(3), 0.9, 1_000))),
    )
    seed_leaves_df, audit_leaves_df = (
        nn_descent._leaves(points_df, total, forest, NNDescentConfig())
        for forest in (0, 1)
    )
    leaves_df = seed_leaves_df.union(audit_leaves_df).selectExpr(
        "id DIV 2 AS pair", "cell"
    )
    colocated_pairs_df = (
        leaves_df.groupBy("pair", "cell")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
    )
    assert colocated_pairs_df.count() >= 980


def test_finds_rare_pairs_at_threshold_without_collecting_full_table(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    embeddings = [
        *make_pairs_with_cosine(rng, 0.9 + 1e-12, 100),
        *make_pairs_with_cosine(rng, 0.9 - 1e-12, 100),
    ]
    embeddings += [
        *make_clustered_vectors(rng, [300], 0.01),
        *rng.standard_normal((39_300, 64)).tolist(),
    ]
    embeddings_df = materialize(table(spark, EMBEDDING_SCHEMA, enumerate(embeddings)))
    collected_row_counts = []
    original_to_arrow = type(embeddings_df).toArrow

    def recording_to_arrow(df):
        collected_row_counts.append(len(result := original_to_arrow(df)))
        return result

    monkeypatch.setattr(type(embeddings_df), "toArrow", recording_to_arrow)
    linked_rows = find_similar_vectors(embeddings_df).filter("n_links > 0").collect()
    assert collected_row_counts == [400]
    paired_ids = {row.vec_id for row in linked_rows if row.n_links == 1}
    assert paired_ids <= set(range(200)) and len(paired_ids) >= 196
    assert {row.vec_id for row in linked_rows if row.n_links == 299} == set(
        range(400, 700)
    )
    assert (
        len(linked_rows) == len(paired_ids) + 300
        and linked_rows[0].audited_recall >= 0.99
    )


def test_recall_is_null_when_there_are_no_edges(spark):
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        enumerate(make_pairs_with_cosine(np.random.default_rng(5), 0.5, 50)),
    )
    result_df = find_similar_vectors(embeddings_df)
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert {row.audited_recall for row in result_df.collect()} == {None}


def test_finds_all_edges_in_oversized_leaf(spark, monkeypatch):
    rng = np.random.default_rng(6)
    clustered_vectors = rng.standard_normal((2, 64)).repeat([150, 60], axis=0)
    clustered_vectors += 0.25 * rng.standard_normal(clustered_vectors.shape)
    vectors = dict(
        enumerate(
            [*make_pairs_with_cosine(rng, 0.901, 300), *clustered_vectors.tolist()]
        )
    )
    monkeypatch.setattr(
        nn_descent, "_leaves", lambda df, *_: df.selectExpr("id", "0L AS cell")
    )
    neighbour_options = {
        "neighbours": 1,
        "max_neighbours": 4,
        "pivots": 1,
        "min_gain": 1,
    }
    config = NNDescentConfig(**neighbour_options, leaf_size=64, max_forests=1)
    result_df = find_similar_vectors(
        table(spark, EMBEDDING_SCHEMA, vectors.items()), config
    )
    assert collect_component_summary(result_df) == summarize_components(
        vectors, true_links(vectors)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_similar_embeddings_match_brute_force(spark, small_dir, tmp_path):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(small_dir, "embeddings")
    }
    # The sample table has no similar pairs, so add five near-duplicates for each of 20 vectors.
    near_duplicates = np.array(list(vectors.values())[:20]).repeat(5, axis=0)
    near_duplicates += (
        0.35
        * near_duplicates.std()
        * np.random.default_rng(8).standard_normal(near_duplicates.shape)
    )
    vectors |= dict(enumerate(near_duplicates.tolist(), max(vectors) + 1))
    table(spark, EMBEDDING_SCHEMA, vectors.items()).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected_edges = true_links(vectors)
    assert len(expected_edges) > 100
    assert collect_component_summary(
        similar_embeddings(spark, str(tmp_path))
    ) == summarize_components(vectors, expected_edges)
