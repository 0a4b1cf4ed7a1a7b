import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tenorlake.llm import jaccard
from tenorlake.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicates,
)
from tenorlake.llm.minhash import Banding, band_hashes, choose_banding, ngram_hashes
from tenorlake.llm.queries import near_copy_classes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    summarize_components,
    generate_text,
    read_parquet_rows,
    table,
)


def brute_force_dedup(texts: dict[int, str | None]) -> list[tuple]:
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, words in words_by_id.items()
        if words
    }
    pairs = itertools.combinations(ngrams, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(ngrams[a] & ngrams[b]) >= 4 * len(ngrams[a] | ngrams[b])
    ]
    summary = summarize_components(texts, edges)
    return sorted(
        (doc_id, min_id, count, doc_id == min_id)
        for doc_id, (count, min_id) in summary.items()
    )


def make_numbered_text(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base_words = generate_text(rng, 80).split()
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 6_000)
    variants = [
        " ".join([*base_words[:i], f"edit{i}", *base_words[i + 1 :]])
        for i in range(0, 80, 2)
    ]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *[variants[0]] * 50,
        variants[1].upper().replace(" ", "\n "),
        # A transitive chain in which only adjacent texts are near-duplicates.
        *(make_numbered_text(8 * step, 8 * step + 100, "c") for step in range(20)),
        # One pair with a Jaccard similarity of exactly 0.8, and one just below that threshold.
        *(make_numbered_text(0, stop, "e") for stop in (84, 104)),
        *(make_numbered_text(0, stop, "b") for stop in (83, 104)),
        *(f"{passage} {generate_text(rng, rng.randint(3, 20))}" for _ in range(30)),
        *(long_text, f"{long_text} tail", f"{long_text} {generate_text(rng, 2_000)}"),
        *("la " * 6, "la " * 60, "one two", "two one"),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize("block_texts, crowd", [(7, 1), (7, 20), (1024, 256)])
def test_clusters_and_edge_counts_match_brute_force(spark, texts, block_texts, crowd):
    rows = [*texts.items(), *list(texts.items())[25:28], (None, "one two")]
    join = JaccardJoin(crowd=crowd, block_texts=block_texts)
    result_df = find_near_duplicates(
        table(spark, TEXT_SCHEMA, rows).repartition(3), join
    )
    assert sorted(result_df.collect()) == brute_force_dedup(texts)


@pytest.mark.parametrize("own_words", [15, 60])
def test_tile_assignments_scale_linearly_for_texts_sharing_boilerplate(
    spark, monkeypatch, own_words
):
    plan_tiles, plans = jaccard._plan_tiles, []
    monkeypatch.setattr(
        jaccard,
        "_plan_tiles",
        lambda *args: plans.append(plan_tiles(*args)) or plans[-1],
    )
    for size in (4_000, 8_000):
        # A shared passage gives a similarity of 0.76 or 0.44. Every tenth text has a near-duplicate.
        corpus = [
            f"{make_numbered_text(0, 100, 'p')} {make_numbered_text(0, own_words, f'{n}w')}"
            for n in range(size)
        ]
        corpus += [f"{text} more" for text in corpus[::10]]
        duplicates_df = find_near_duplicates(
            table(spark, TEXT_SCHEMA, enumerate(corpus))
        ).filter("n_links > 0")
        expected = [
            (doc_id, 10 * n, 1)
            for n in range(size // 10)
            for doc_id in (10 * n, size + n)
        ]
        assert sorted(row[:3] for row in duplicates_df.collect()) == sorted(expected)
        assert plans[-1].count() <= 2 * len(corpus)
    assert plans[1].count() <= 2.2 * plans[0].count()


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    duplicates = [
        (3, make_numbered_text(0, 50, "w")),
        (2, make_numbered_text(0, 51, "w")),
        (2, make_numbered_text(0, 51, "w")),
    ]
    docs_df = table(
        spark, TEXT_SCHEMA, [*duplicates, (4, None), (5, None), (None, "no id")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, TEXT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_chooses_longest_and_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows = choose_banding(threshold, recall, 192)
    assert bands * rows <= 192
    assert Banding(bands, rows).recall(threshold) >= recall
    assert Banding(bands - 1, rows).recall(threshold) < recall
    assert Banding(192 // (rows + 1), rows + 1).recall(threshold) < recall


def test_choose_banding_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)


@pytest.mark.parametrize("banding", [Banding(31, 6), Banding(3, 6)])
def test_band_collision_rate_at_threshold_matches_prediction(banding):
    paired_texts = [
        make_numbered_text(start, start + 94, f"p{n}w")
        for n in range(2_000)
        for start in (0, 10)
    ]
    buckets = band_hashes(*ngram_hashes(pa.array(paired_texts), 5), banding, seed=0)
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.02)
    assert collisions.any(axis=1).mean() == pytest.approx(banding.recall(0.8), abs=0.03)
    assert len(np.unique(buckets[::2])) == buckets[::2].size


def test_query_matches_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    assert sorted(near_copy_classes(spark, small_dir).collect()) == brute_force_dedup(
        texts
    )
