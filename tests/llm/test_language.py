import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm.automaton import (
    cross_parse,
    split_into_chunks,
    build_suffix_automaton,
)
from tenorlake.llm.language import (
    fit_language_model,
    filter_by_language,
    normalize_to_bytes,
)
from tenorlake.llm.queries import document_languages
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    TEXT_SCHEMA,
    generate_text,
    read_parquet_rows,
    table,
)

LABELED_TEXT_SCHEMA = "text string, lang string"


def predict_languages(spark, model, texts):
    docs_df = table(spark, TEXT_SCHEMA, enumerate(texts))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.predict("text")).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    doc_counts = {"aa": 400, "bb": 40, "cc": 4}
    rows = [
        (generate_text(rng, 50, lang), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    edge_cases = [
        (None, "null"),
        ("123 ...", "digits"),
        ("no label", None),
        (generate_text(rng, 50_000), "aa"),
    ]
    labeled_df = table(
        spark, LABELED_TEXT_SCHEMA, [*rows, *edge_cases, *rows[:1] * 300]
    )
    return fit_language_model(labeled_df, sample_texts=100, language_bytes=20_000)


def reference_cross_parse(corpus: bytes, text: bytes) -> tuple[int, int]:
    """Count the phrases in a greedy longest-match parse, and the unknown bytes among them."""
    start = num_phrases = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in corpus:
            end += 1
        start, num_phrases = end, num_phrases + 1
    return num_phrases, sum(byte not in corpus for byte in text)


def run_cross_parse(
    corpus: bytes, texts: list[bytes], *chunk_args: int
) -> list[tuple[int, int]]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array(list(map(len, texts)))
    return list(
        zip(
            *cross_parse(
                build_suffix_automaton(corpus),
                split_into_chunks(data, lengths, *chunk_args),
            )
        )
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text("abc", min_size=1, max_size=40).map(str.encode),
    st.lists(st.text("abcd", max_size=60).map(str.encode), min_size=1),
    st.integers(1, 30),
)
def test_cross_parse_matches_greedy_reference(corpus, texts, chunk_size):
    assert run_cross_parse(corpus, texts, chunk_size) == [
        reference_cross_parse(corpus, text) for text in texts
    ]


def test_substring_matches_span_multiple_chunks():
    rng = random.Random(5)
    corpus = generate_text(rng, 1_500).encode() + b"z" * 700
    texts = [
        corpus[100:5_100],
        b"z" * 9_000,
        generate_text(rng, 2_000).encode(),
        corpus[::-1] + corpus,
    ]
    assert run_cross_parse(corpus, texts) == [
        reference_cross_parse(corpus, text) for text in texts
    ]
    assert run_cross_parse(corpus, texts)[:2] == [(1, 0), (13, 0)]


def test_normalization_collapses_non_letters_and_preserves_text_boundaries():
    data, offsets = normalize_to_bytes(pa.array(["Ab, 12  É!", "", " ?c"]))
    assert data.tobytes().decode() == "ab é  c" and offsets.tolist() == [0, 6, 6, 8]


def test_predictions_are_robust_to_class_imbalance(spark, model):
    rng = random.Random(7)
    languages = ["aa", "bb", "cc"] * 30
    predictions = predict_languages(
        spark, model, [generate_text(rng, 6, lang).title() for lang in languages]
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert all(length <= 20_000 for length, _ in model.automata.value)
    assert [prediction.lang for prediction in predictions] == languages
    assert all(0.9 < prediction.score <= 1 for prediction in predictions)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(8)
    mixed_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'bb')}"
    )
    texts = [None, "", " \n", "12 €🙂", "語" * 9, mixed_text]
    *no_letters, unknown_script, mixed = predict_languages(spark, model, texts)
    assert no_letters == [("und", 0.0, None)] * 4
    assert unknown_script.lang in model.languages and unknown_script.score <= 0.5
    assert mixed.lang == "bb"


def test_filter_keeps_matching_rows_unchanged(spark, model):
    rng = random.Random(9)
    aa_text = generate_text(rng, 30, "aa")
    bb_text = generate_text(rng, 30, "bb")
    rows = [(1, aa_text), (1, aa_text), (None, aa_text), (2, bb_text)]
    rows += [(3, None), (4, "42"), (5, "語" * 9)]
    docs_df = table(spark, TEXT_SCHEMA, rows)
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None, 2]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["bb"]).collect()
    ] == [2]


def test_tied_languages_split_score_and_text_is_filtered_out(spark):
    tied_model = fit_language_model(
        table(spark, LABELED_TEXT_SCHEMA, [("same text", "y"), ("same text", "x")])
    )
    assert predict_languages(spark, tied_model, ["same"])[0][:2] == ("x", 0.5)
    assert filter_by_language(
        table(spark, TEXT_SCHEMA, [(1, "same")]), tied_model
    ).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_nonempty_text(spark):
    empty_model = fit_language_model(table(spark, LABELED_TEXT_SCHEMA, []))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0, None)]
    assert (
        filter_by_language(
            table(spark, TEXT_SCHEMA, [(1, "words"), (2, "")]), empty_model
        ).count()
        == 1
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(medium_dir, "documents")
    }
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_query_matches_reference_parser_on_multi_kilobyte_texts(spark, tmp_path):
    rng = random.Random(10)
    corpora = {lang: generate_text(rng, 900, lang) for lang in ("aa", "bb", "cc")}
    held_out_texts = [
        f"{generate_text(rng, 400, lang_a)} {corpora[lang_b][:3_000]}"
        for lang_a in corpora
        for lang_b in corpora
    ]
    held_out_ids = [n for n in range(200) if zlib.crc32(b"%d" % n) % 4 == 2]
    train_ids = [n for n in range(200) if n not in held_out_ids]
    rows = [
        (doc_id, corpora[lang], lang, None) for doc_id, lang in zip(train_ids, corpora)
    ]
    rows += [
        (doc_id, text, "never learned", None)
        for doc_id, text in zip(held_out_ids, held_out_texts)
    ]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def compute_code_length(text: str, lang: str) -> float:
        num_phrases, num_unknown = reference_cross_parse(
            corpora[lang].encode(), text.encode()
        )
        return (num_phrases - num_unknown) * math.log2(
            len(corpora[lang].encode()) + 256
        ) + 32 * num_unknown

    predictions = {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    }
    for doc_id, text, *_ in rows:
        min_bits, expected_lang = min(
            (compute_code_length(text, lang), lang) for lang in corpora
        )
        assert predictions[doc_id].lang_pred == expected_lang
        assert predictions[doc_id].bits_per_byte == pytest.approx(
            min_bits / len(text.encode())
        )
