import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tenorlake.runtime import materialize
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text, table


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(12)
    lang_sources = [("aa", "a")] * 10 + [("bb", "b")] * 50 + [("cc", None)] * 20
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, source)
        for n, (lang, source) in enumerate(lang_sources)
    ]
    rows = [
        *clean_rows,
        (80, generate_text(rng, 120_000, "bb"), None, "b"),
        (81, generate_text(rng, 60_000, "cc"), None, None),
        *[(100, None, "aa", "a"), (101, "", None, None), (102, "1 2 3", "aa", "a")],
        *[(-1, *clean_rows[0][1:]), clean_rows[1], (None, *clean_rows[2][1:])],
        (200, f"{clean_rows[3][1]} kata", "aa", "a"),
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def results(spark, corpus):
    stage_dfs = [corpus]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    return stage_dfs[1:]


def ids_of(rows) -> Counter:
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_filter_drops_only_expected_documents(corpus, results):
    identified_ids, exact_dedup_ids, near_dedup_ids = map(ids_of, results[:3])
    assert ids_of(corpus) - identified_ids == Counter([100, 101, 102])
    assert identified_ids - exact_dedup_ids == Counter([-1, 1, None])
    assert near_dedup_ids == Counter(range(82))
    assert all(result.dtypes == corpus.dtypes for result in results[:4])


def test_applies_source_mix_and_packs_all_documents(results):
    mixed_pdf = results[3].toPandas()
    segments_pdf = results[4].toPandas()
    word_counts = (
        mixed_pdf["text"]
        .str.split()
        .str.len()
        .groupby(mixed_pdf["source"].fillna("null"))
        .sum()
    )
    assert word_counts["a"] == 3 * 800
    assert word_counts["b"] / word_counts["null"] == pytest.approx(2, abs=0.1)
    packed_copies = (
        (segments_pdf["length"] / segments_pdf["doc_tokens"])
        .groupby(segments_pdf["doc_id"])
        .sum()
    )
    assert packed_copies.to_dict() == pytest.approx(dict(ids_of(results[3])))


def test_all_stages_handle_empty_input(spark, corpus, results, tmp_path):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and packed_df.dtypes == results[-1].dtypes


def test_run_restores_batch_size_config_on_failure(spark, corpus, tmp_path):
    corpus.drop("text").write.parquet(str(tmp_path / "documents.parquet"))
    session = spark.newSession()
    original_conf = {
        key: session.conf.get(key) for key in corpus_pipeline.SMALL_BATCH_CONF
    }
    with pytest.raises(AnalysisException):
        corpus_pipeline.run(session, str(tmp_path))
    assert {key: session.conf.get(key) for key in original_conf} == original_conf
    assert original_conf != corpus_pipeline.SMALL_BATCH_CONF
