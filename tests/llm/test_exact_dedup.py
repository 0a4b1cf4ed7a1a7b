import hashlib
import random
import re
from collections import defaultdict

import pytest

from tenorlake.llm.exact_dedup import (
    verify_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tenorlake.llm.queries import exact_copy_groups
from tenorlake.llm.sql import EXACT_COPY_GROUPS_SQL
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_parquet_rows, table

LONG_TEXT = "word " * 100_000


@pytest.mark.parametrize(
    "keep, choose, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_finds_duplicates_across_partitions(spark, keep, choose, fan_in):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *["hot"] * 100,
        *map(str, rng.choices(range(90), k=170)),
    ]
    texts = dict(
        enumerate(
            [*texts, "Hot", "hot ", LONG_TEXT, LONG_TEXT, LONG_TEXT + "."], start=-20
        )
    )
    texts |= {-(2**63): "hot", 2**63 - 1: "hot", 1000: "x"}
    rows = [*texts.items(), (1000, "x"), (1000, "a lesser text"), (None, "hot")]
    ids_by_digest = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (doc_id, choose(ids), len(ids), doc_id == choose(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        table(spark, TEXT_SCHEMA, rows).repartition(7), keep, fan_in
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_merge_runs_keeps_hash_collisions_separate(spark):
    # Synthetic entries that simulate a SHA-256 collision between different texts.
    rows = [
        (0, b"d", 5, 1, 30),
        (3, b"d", 5, 1, 20),
        (1, b"d", 6, 1, 10),
        (2, b"d", 5, 2, 40),
    ]
    schema = "run int, digest binary, text_bytes int, witness long, rank long"
    merged_df = merge_runs(spark.createDataFrame(rows, schema), runs=4, fan_in=2)
    assert sorted(merged_df.select("rank", "copies").collect()) == [
        (10, 1),
        (20, 2),
        (40, 1),
    ]


def test_verify_duplicates_rejects_group_with_different_texts(spark):
    texts_df = table(
        spark, TEXT_SCHEMA, [(1, LONG_TEXT), (2, LONG_TEXT), (3, LONG_TEXT + ".")]
    ).select("doc_id", "text")
    duplicates_df = texts_df.selectExpr("doc_id", "1 AS keep_id")
    verify_duplicates(texts_df, duplicates_df.where("doc_id < 3"))
    with pytest.raises(ValueError, match="different texts"):
        verify_duplicates(texts_df, duplicates_df)


def test_drop_exact_duplicates_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = table(
        spark,
        TEXT_SCHEMA,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (None, "b")],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, "a", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, TEXT_SCHEMA, [])).collect() == []


def test_exact_copy_groups_match_python_and_sql_references(spark, medium_dir):
    ids_by_text = defaultdict(list)
    for doc in read_parquet_rows(medium_dir, "documents"):
        ids_by_text[doc["text"] or ""].append(doc["doc_id"])
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result_df = exact_copy_groups(spark, medium_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert_matches_sql(result_df, EXACT_COPY_GROUPS_SQL, medium_dir)


def test_query_plans_contain_no_python_operators(spark, small_dir, capsys, monkeypatch):
    dataframe_class = type(spark.range(0))
    get_writer = dataframe_class.write.fget
    write_with_explain = property(lambda df: df.explain() or get_writer(df))
    monkeypatch.setattr(dataframe_class, "write", write_with_explain)
    exact_copy_groups(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 3
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plans)
