import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenorlake.llm.mixing import WORD_PATTERN, fit_budget, mix_sources, plan_mix
from tenorlake.llm.queries import source_mix
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_parquet_rows,
    table,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(source_sizes: Counter) -> dict:
    """Allocate targets by cycling weights 5, 2, 1; cap at 3x source size and redistribute the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        scale = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, docs: dict[int, tuple], slack: int):
    word_counts = {
        doc_id: len(re.findall(WORD_PATTERN, text or ""))
        for doc_id, (text, _) in docs.items()
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, (_, source) in docs.items():
        source_sizes[source] += word_counts[doc_id]
    targets = compute_reference_targets(source_sizes)
    assert sorted(row.doc_id for row in plan) == sorted(docs)
    for row in plan:
        source = docs[row.doc_id][1]
        assert (row.size, row.source_size) == (
            word_counts[row.doc_id],
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= slack + 0.5
        for source in targets
    )


def test_every_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(5)
    sources = ["hot"] * 300 + ["", "B", "a", "￿", "🙂", None] * 40 + ["tiny"]
    docs = [(generate_text(rng, rng.randint(1, 60)), source) for source in sources]
    docs += [
        *((text, "hot") for text in EDGE_CASE_TEXTS),
        *[("same length", "hot")] * 300,
    ]
    docs = dict(
        enumerate([*docs, (generate_text(rng, 3_000), "hot"), (None, "wordless")])
    )
    rows = [(doc_id, *doc) for doc_id, doc in docs.items()]
    docs_df = table(spark, DOCS_SCHEMA, [*rows, *rows[:5], (None, "no id", "a")])
    plan = sorted(plan_mix(docs_df, (5, 2, 1)).collect())
    assert_meets_targets(plan, docs, slack=0)
    assert sorted(plan_mix(docs_df.repartition(5), (5, 2, 1)).collect()) == plan


def test_mix_upsamples_and_downsamples_without_modifying_rows(spark):
    rows = [
        (n, "four", source) for n, source in enumerate([*"uu", *"d" * 20, *"xx", None])
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    mixed_df = mix_sources(
        docs_df, {"u": 5, "d": 4, None: 1}, share=0.4, size=F.length("text"), seed=1
    )
    assert mixed_df.dtypes == docs_df.dtypes
    copy_counts = Counter(row[:3] for row in mixed_df.collect())
    assert copy_counts.keys() <= set(rows)
    copies_by_source = sorted(
        (str(source), count) for (_, _, source), count in copy_counts.items()
    )
    assert copies_by_source == [("None", 1), *[("d", 1)] * 4, ("u", 2), ("u", 3)]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(table(spark, DOCS_SCHEMA, []), [1]).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(table(spark, DOCS_SCHEMA, []), {"a": -1})


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 50), st.integers(1, 5), min_size=1, max_size=5),
    st.data(),
)
def test_knapsack_minimizes_budget_error(histogram, data):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    candidates = itertools.product(*(range(count + 1) for count in counts))
    quota = fit_budget(lengths, counts, budget)
    assert ((0 <= quota) & (quota <= counts)).all()
    min_error = min(abs(lengths @ candidate - budget) for candidate in candidates)
    assert abs(quota @ lengths - budget) == min_error


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**10 // lengths**2 + 1
    budget = int(0.37 * (lengths @ counts))
    quota = fit_budget(lengths, counts, budget)
    assert quota @ lengths == budget
    for bucket in np.split(np.arange(20_000), 10):
        assert quota[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.37, abs=0.001
        )


def test_query_meets_source_targets(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents")
    docs = {row["doc_id"]: (row["text"], row["source"]) for row in rows}
    assert_meets_targets(source_mix(spark, medium_dir).collect(), docs, slack=2)


def test_very_long_text_is_counted_and_sampled_without_truncation(spark):
    rows = [(1, "word " * 500_000, None, "long"), (2, "two words", None, "short")]
    result_df = plan_mix(table(spark, DOCUMENT_SCHEMA, rows), (1,)).select(
        "doc_id", "size", "taken"
    )
    assert sorted(result_df.collect()) == [(1, 500_000, 500_000), (2, 2, 6)]
