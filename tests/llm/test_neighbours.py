import math
from unittest.mock import Mock

import numpy as np
import pytest

from tenorlake.llm import neighbours
from tenorlake.llm.neighbours import SearchConfig, build_index, search_index
from tenorlake.llm.projection_trees import fit_forest
from tenorlake.llm.queries import nearest_embeddings
from tests.llm.samples import read_parquet_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def cosine(left: list, right: list) -> float:
    return (
        math.fsum(x * y for x, y in zip(left, right))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int]
) -> list[tuple[int, int, int]]:
    results = []
    for query_id in query_ids:
        query_vector = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query_vector)
        ]
        candidate_ids.sort(
            key=lambda vec_id: (-cosine(query_vector, vectors[vec_id]), vec_id)
        )
        results += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(candidate_ids[:5], 1)
        ]
    return sorted(results)


def compute_recall(
    results: list, vectors: dict[int, list], query_ids: list[int]
) -> float:
    """Validate all ranks and scores, then return recall against brute-force search."""
    expected, results = brute_force_neighbours(vectors, query_ids), sorted(results)
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in results:
        exact_score = cosine(vectors[row.query_id], vectors[row.vec_id])
        assert row.vec_id != row.query_id and row.score == pytest.approx(
            exact_score, abs=1e-14
        )
    pairs = {(row.query_id, row.vec_id) for row in results}
    assert len(pairs) == len(results)
    return len(pairs & {(query_id, vec_id) for query_id, _, vec_id in expected}) / len(
        expected
    )


@pytest.mark.parametrize("sampled", [40, 4_000])
def test_nearest_leaves_yields_each_leaf_once_starting_with_assigned_leaves(sampled):
    vectors = np.random.default_rng(0).standard_normal((4_000, 4)) + 1
    forest = fit_forest(vectors[:sampled], trees=3, depth=6, seed=0)
    for vector, assigned_leaves in zip(
        vectors[:50], forest.leaves_of(vectors).tolist()
    ):
        probe_order = list(forest.nearest_leaves(vector))
        assert probe_order[:3] == assigned_leaves and sorted(probe_order) == list(
            range(3 * 64)
        )


def test_median_splits_produce_balanced_leaves():
    vectors = np.random.default_rng(1).standard_normal((4_096, 16)) + 3
    leaves = fit_forest(vectors, trees=2, depth=5, seed=0).leaves_of(vectors)
    assert np.bincount(leaves.ravel()).tolist() == [128] * 64


def test_clustered_vectors_need_few_probes_and_recall_holds_for_unaudited_queries(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((800, 32)).repeat(10, axis=0)
    vectors = dict(
        enumerate((centers + 0.2 * rng.standard_normal(centers.shape)).tolist())
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    monkeypatch.setattr(
        neighbours, "_search_leaves", spy := Mock(wraps=neighbours._search_leaves)
    )
    index = build_index(embeddings_df)
    results = search_index(
        index, embeddings_df.filter("vec_id % 50 = 0"), SearchConfig(audit_queries=60)
    ).collect()
    assert index.rows.count() == len(vectors)
    assert 0.9 <= compute_recall(results, vectors, list(vectors)[::50]) < 1
    *_, num_probes, _ = spy.call_args.args
    assert num_probes * 64 < len(vectors) / 8


def test_held_out_recall_reveals_overestimated_audited_recall(spark, monkeypatch):
    vectors = dict(
        enumerate(np.random.default_rng(5).standard_normal((600, 16)).tolist())
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    spy = Mock(wraps=neighbours._probes_for_recall)
    monkeypatch.setattr(neighbours, "_probes_for_recall", spy)
    index = build_index(embeddings_df, leaf_size=8)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    results = search_index(
        index, queries_df, SearchConfig(recall=1, audit_queries=1)
    ).collect()
    (audited_query,) = spy.call_args.args[2].collect()
    held_out_ids = [
        vec_id for vec_id in list(vectors)[::10] if vec_id != audited_query.id
    ]
    expected = compute_recall(
        [row for row in results if row.query_id in held_out_ids], vectors, held_out_ids
    )
    assert results[0].held_out_recall == pytest.approx(expected)
    assert expected < results[0].audited_recall == 1


def test_small_tiles_match_brute_force_with_ties_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(3)
    embeddings = rng.standard_normal((120, 6)).tolist()
    embeddings += [embeddings[0]] * 90 + [[2 * x for x in embeddings[1]]] * 2
    embeddings += (embeddings[2] + 0.001 * rng.standard_normal((60, 6))).tolist()
    embeddings += [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, -1.0], [5.0]]
    vectors = dict(zip((rng.permutation(len(embeddings)) - 50).tolist(), embeddings))
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        *([value, *embeddings[0][1:]] for value in (None, math.nan, math.inf)),
    ]
    edge_cases = [
        *enumerate(invalid_vectors, start=1_000),
        (0, vectors[0]),
        (None, embeddings[0]),
    ]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, [*vectors.items(), *edge_cases])
    index = build_index(embeddings_df, leaf_size=8)
    results = search_index(
        index, embeddings_df, SearchConfig(recall=1, block=40)
    ).collect()
    assert sorted(row[:3] for row in results) == brute_force_neighbours(
        vectors, list(vectors)
    )
    assert {(row.audited_recall, row.held_out_recall) for row in results} == {
        (1.0, None)
    }


def test_search_probes_more_leaves_when_candidates_are_insufficient(spark):
    vectors = dict(
        enumerate(np.random.default_rng(4).standard_normal((60, 8)).tolist())
    )
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    results = search_index(
        build_index(embeddings_df, leaf_size=2), embeddings_df, SearchConfig(recall=0)
    ).collect()
    assert compute_recall(results, vectors, list(vectors)) == pytest.approx(
        results[0].audited_recall
    )


def test_extreme_vector_norms_do_not_overflow(spark):
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [(1, [3e300, 4e300]), (2, [4e-300, 3e-300])]
    )
    results = search_index(build_index(embeddings_df), embeddings_df).collect()
    assert [row.score for row in results] == pytest.approx([0.96] * 2)


@pytest.mark.parametrize("stored", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, stored):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, stored)
    assert search_index(build_index(embeddings_df), embeddings_df).collect() == []


def test_query_meets_target_recall_against_brute_force(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(medium_dir, "embeddings")
    }
    result_df = nearest_embeddings(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    results = result_df.collect()
    recall = compute_recall(
        results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert recall >= 0.9 and recall == pytest.approx(results[0].audited_recall)
