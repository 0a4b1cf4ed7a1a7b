"""Mix sources to target weights, fitting each token budget by a subset sum over document lengths.

A source's target is met by full passes over it plus a remainder. The remainder is planned on the
source's histogram of exact document lengths, which stays small regardless of the document count.
The planned number of documents of each length is then sampled by a seeded hash.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.llm.rows import prepare_lookup_table, deduplicate_by_id, sanitize_text
from tenorlake.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of leading hash bits used to split each (source, length) group into buckets for ranking.
_LANE_BITS = 10
# Tokens of each budget reserved for dynamic programming. Long documents increase the reserve.
_KNAPSACK_RESERVE = 1 << 14


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each ``doc_id, source, text`` document the mix includes.

    The budget is ``share`` of the total size, split across sources by ``weights``: either a mapping
    (missing sources have weight 0) or a sequence cycled over the sources in code point order. Each
    target is capped at ``max_passes`` times the source size, and the excess is redistributed by
    weight. ``size`` is the document length in tokens and defaults to the word count. Returns
    ``doc_id, source, size, source_size, target, copies, taken``; ``taken`` is ``copies * size``.

    A null source is treated as a separate source and sorts last. Null or empty texts have size 0
    and are only included in full passes. Documents are never truncated. Ties are broken by
    ``seed``, independently of partitioning. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. Empty input returns no rows. Other columns are ignored and cannot conflict.
    """
    return _build_mix_plan(
        deduplicate_by_id(docs, "doc_id", "text"),
        weights,
        share,
        max_passes,
        size,
        seed,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    plan = _build_mix_plan(docs, weights, share, max_passes, size, seed)
    copy_counts = prepare_lookup_table(
        plan.filter("copies != 1").select("doc_id", "copies")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_counts, "doc_id", "left"
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    return rows.select("row", repeats).select("row.*")


def _build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_passes: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_passes) < 0:
        raise ValueError(
            "weights are needed, and no weight, share or pass count may be negative"
        )
    size = (
        F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
        if size is None
        else size
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
    ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    bucketed_docs = doc_sizes.withColumn("lane", F.shiftright("draw", 64 - _LANE_BITS))
    histogram = materialize(doc_sizes.groupBy("origin", "size").count())
    targets = _compute_source_targets(histogram, weights, share, max_passes)
    quotas = (
        histogram.join(targets, "origin")
        .groupBy("origin")
        .applyInArrow(
            lambda source_histogram: _compute_source_quotas(source_histogram, seed),
            "origin struct<source: string>, size long, source_size long, target double, "
            "passes long, quota long",
        )
    )
    bucket_keys = ["origin", "size", "lane"]
    running_count = F.sum("count").over(
        Window.partitionBy("origin", "size").orderBy("lane")
    )
    buckets = (
        bucketed_docs.groupBy(bucket_keys)
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    # Materialize so that documents are joined on the full bucket key rather than by length alone.
    bucket_quotas = materialize(buckets.join(quotas, ["origin", "size"]))
    bucket_window = Window.partitionBy(bucket_keys).orderBy("draw", "doc_id")
    rank = F.col("before") + F.row_number().over(bucket_window)
    copies = F.col("passes") + (rank <= F.col("quota")).cast("long")
    plan = bucketed_docs.join(bucket_quotas, bucket_keys).withColumn(
        "copies", copies.cast("int")
    )
    return plan.selectExpr(
        *("doc_id", "origin.source", "size", "source_size", "target", "copies"),
        "copies * size AS taken",
    )


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, share: float, max_passes: int
) -> DataFrame:
    """Compute ``origin, source_size, target`` by water-filling over one row per source."""
    sources = histogram.groupBy("origin").agg(
        F.expr("sum(size * count) AS source_size")
    )
    weighted = sources.withColumn(
        "weight", _source_weight(F.col("origin.source"), weights)
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_passes)
    cap_ratio_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    preceding = cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(share)
    # Budget per unit of weight if all preceding sources are capped. The maximum is the final level.
    level = F.try_divide(
        budget - F.coalesce(F.sum(cap).over(preceding), F.lit(0.0)),
        F.sum(weight).over(global_window)
        - F.coalesce(F.sum(weight).over(preceding), F.lit(0.0)),
    )
    with_level = weighted.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
    target = F.least(cap, weight * F.max("level").over(global_window))
    return with_level.select("origin", "source_size", target.alias("target"))


def _source_weight(source: Column, weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(F.lit([float(value) for value in weights]), position % len(weights))


def _compute_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Add a source's number of full ``passes`` and the ``quota`` of extra documents per length."""
    histogram = histogram.sort_by("size")
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    passes, budget = divmod(round(target), source_size) if source_size else (0, 0)
    quota = fit_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), budget, seed
    )
    return (
        histogram.select(["origin", "size", "source_size", "target"])
        .append_column("passes", pa.array(np.full(len(quota), passes)))
        .append_column("quota", pa.array(quota))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length, up to ``counts``, to select to fill ``budget``.

    ``lengths`` must be sorted ascending. The budget minus a reserve is allocated in proportion to
    the counts, which preserves the length distribution and keeps the knapsack small. The knapsack
    then fills the remainder as closely as the unselected documents allow.
    """
    rng = np.random.default_rng(seed)
    reserve = max(_KNAPSACK_RESERVE, 2 * int(lengths[-1]))
    quota = _allocate_proportionally(lengths, counts, max(budget - reserve, 0), rng)
    return quota + _solve_bounded_knapsack(
        lengths, counts - quota, budget - int(quota @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of every length, carrying rounding error to shorter lengths."""
    quota, carry = np.zeros_like(counts), 0.0
    fraction = budget / max(int(counts @ lengths), 1)
    for index in np.flatnonzero(lengths)[::-1]:
        carry += fraction * counts[index] * lengths[index]
        quota[index] = min(
            max(int(carry / lengths[index] + rng.random()), 0), counts[index]
        )
        carry -= quota[index] * lengths[index]
    return quota


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``; ties go to the lower total."""
    limit = budget + min(budget, int(lengths[-1]))
    reachable = np.arange(limit + 1) == 0
    backpointers = np.zeros(limit + 1, np.int32)
    items = []
    for index in rng.permutation(np.flatnonzero(lengths)):
        if reachable[budget]:
            break
        for count in _binary_split(min(counts[index], limit // lengths[index])):
            weight = count * lengths[index]
            new_totals = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_totals], backpointers[new_totals] = True, len(items)
            items.append((index, count))
    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, count = items[backpointers[total]]
        selected[index] += count
        total -= count * lengths[index]
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield powers of two, then the remainder, so that subsets sum to any value up to ``count``."""
    chunk_size = 1
    while count > 0:
        yield min(chunk_size, count)
        count -= chunk_size
        chunk_size *= 2
