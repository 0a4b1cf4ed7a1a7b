import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm.collocations import mine_collocations, score_phrases
from tenorlake.llm.phrase_counts import PhraseCountConfig, count_phrases
from tenorlake.llm.queries import top_collocations
from tenorlake.llm.quotient_filter import CountingFilter, KeySpace
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, read_parquet_rows, table

LABELLED_TEXT_SCHEMA = "text string, lang string"


def reference_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in range(1, 6):
                ngrams = zip(*(words[offset:] for offset in range(size)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, top_k: int, nested_percent: int = 100
) -> list[tuple]:
    collocations = []
    for lang, counts in reference_counts(rows).items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        nested_phrases = {
            phrase[start : start + size]
            for phrase, count in candidates.items()
            for size in range(2, len(phrase))
            for start in range(len(phrase) - size + 1)
            if 100 * count >= nested_percent * counts[phrase[start : start + size]]
        }
        scored = []
        for words in candidates.keys() - nested_phrases:
            phrase_count, splits = counts[words], [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left_count, right_count = min(
                (1000 * phrase_count * total_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (
                    " ".join(words),
                    phrase_count,
                    left_count,
                    right_count,
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        collocations += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)
        ]
    return sorted(collocations)


def ngram_counts_to_dict(counting_filter: CountingFilter) -> dict[tuple, int]:
    ngrams, counts = counting_filter.frequent(1)
    assert len(np.unique(ngrams, axis=0)) == len(ngrams)
    return dict(zip(map(tuple, ngrams.tolist()), counts.tolist()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    fragments = [
        *"a b C É é ～ 🙂 a b".split(" "),
        "New York",
        "x y z u v w",
        *".,;:!?\r\x0b\t",
    ]
    random_texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(90)]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS * 3,
        "la " * 9,
        "ends",
        "begins",
        f"{generate_text(rng, 60_000)} New York",
    ]
    return [
        *((text, rng.choice(["en", "en", "", "und", None])) for text in texts),
        ("", "mute"),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(2, 5), st.integers(1, 40), st.integers(0, 9), st.integers(0, 300))
def test_filter_split_serialize_and_merge_preserves_counts(
    ngram_size, word_bits, prefix_bits, shard_size
):
    rng = np.random.default_rng(shard_size)
    key_space = KeySpace(ngram_size, word_bits)
    word_ids = np.append(rng.integers(0, 1 << word_bits, 2), [0, (1 << word_bits) - 1])
    shards = rng.choice(word_ids, (3, shard_size, ngram_size))
    filters_by_prefix = defaultdict(list)
    for ngrams in shards:
        for part in CountingFilter.of(key_space, ngrams.T).split(prefix_bits):
            filters_by_prefix[part.prefix].append(
                CountingFilter.from_bytes(key_space, part.to_bytes())
            )
    actual = [
        item
        for filters in filters_by_prefix.values()
        for item in ngram_counts_to_dict(CountingFilter.merged(filters)).items()
    ]
    assert sorted(actual) == sorted(
        Counter(map(tuple, shards.reshape(-1, ngram_size).tolist())).items()
    )


def test_keys_with_same_64_bit_prefix_are_counted_separately():
    key_space = KeySpace(5, 20)
    colliding_ngrams = key_space.invert(np.array([[7, 7], [1, 2]], np.uint64))
    counts = ngram_counts_to_dict(
        CountingFilter.of(key_space, colliding_ngrams[[0, 1, 0, 1, 0]].T)
    )
    assert counts == {tuple(colliding_ngrams[0]): 3, tuple(colliding_ngrams[1]): 2}


def test_filter_is_smaller_than_raw_keys_and_splits_evenly():
    ngrams = np.random.default_rng(0).zipf(1.2, (2, 400_000)) % (1 << 16)
    counting_filter = CountingFilter.of(KeySpace(2, 16), ngrams)
    assert len(counting_filter.to_bytes()) < 3 * len(counting_filter.counts)
    sizes = [len(part.counts) for part in counting_filter.split(6)]
    assert len(sizes) == 64 and max(sizes) < 1.2 * min(sizes)


def test_counts_are_exact_across_shards_and_rounds_with_saturated_prefilters(
    spark, rows
):
    config = PhraseCountConfig(
        2, shard_bytes=2_000, merge_entries=4_000, round_bits=2, sieve_bytes=64
    )
    actual = count_phrases(table(spark, LABELLED_TEXT_SCHEMA, rows), config).collect()
    expected = [
        (lang, list(words), count)
        for lang, counts in reference_counts(rows).items()
        for words, count in counts.items()
        if count >= 2
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)


@pytest.mark.parametrize("top, percent", [(7, 100), (5_000, 60)])
def test_collocations_match_brute_force(spark, rows, top, percent):
    result_df = mine_collocations(
        table(spark, LABELLED_TEXT_SCHEMA, rows),
        top,
        percent,
        PhraseCountConfig(min_count=3),
    )
    assert sorted(result_df.collect()) == brute_force_collocations(
        rows, 3, top, percent
    )


def test_ranks_tied_phrases_across_partitions_under_language_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # All bigrams tie on score. UTF-16 ordering would swap the last two prefixes.
    bigrams = [
        f"{prefix}{i} y{prefix}{i}"
        for prefix in "x\uff41\U0001f600"
        for i in range(150)
    ]
    texts = [(bigram, "en") for bigram in bigrams] + [
        ("rare pair", "de"),
        ("rare pair", None),
    ]
    result_df = mine_collocations(
        table(session, LABELLED_TEXT_SCHEMA, texts),
        400,
        counting=PhraseCountConfig(1, 2),
    )
    assert sorted(result_df.collect()) == brute_force_collocations(texts, 1, 400)
    partition_sizes = Counter(result_df.selectExpr("spark_partition_id()").collect())
    assert max(partition_sizes.values()) < 300


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**15 + 1
    left_count = 3 * 10**15 + 2
    right_count = 10**16
    total_words = 10**17
    counts = [
        ("en", ["x"], left_count, total_words),
        ("en", ["y"], right_count, total_words),
        ("en", ["x", "y"], phrase_count, total_words),
    ]
    schema = "lang string, words array<string>, count long, lang_words long"
    (actual,) = score_phrases(spark.createDataFrame(counts, schema)).collect()
    assert actual == (
        "en",
        "x y",
        phrase_count,
        left_count,
        right_count,
        total_words,
        9_999,
    )


@pytest.mark.parametrize(
    "texts", [[], [(None, None), (" . ", "en")], [("too rare", "en")]]
)
def test_input_without_frequent_phrases_returns_no_rows(spark, texts):
    assert mine_collocations(table(spark, LABELLED_TEXT_SCHEMA, texts)).collect() == []


def test_top_collocations_match_brute_force(spark, medium_dir):
    rows = [
        (doc["text"], doc["lang"]) for doc in read_parquet_rows(medium_dir, "documents")
    ]
    result_df = top_collocations(spark, medium_dir)
    expected = brute_force_collocations(rows, 100, 2_000)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert expected and sorted(result_df.collect()) == expected
