"""Traffic and source quality reports for the vendor feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_to_micros,
    time_bucket,
)
from tenorlake.functions.rules import passes_all_rules
from tenorlake.operators.ranking import exact_median
from tenorlake.runtime import materialize
from tenorlake.sources.feed import (
    MESSAGE_VALIDATION_RULES,
    get_distinct_valid_messages,
    normalize_currency,
)

# 2 ** 14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_HLL_PRECISION_BITS = 14


def score_sources(
    feed: DataFrame, sources: DataFrame, late_threshold_seconds: float = 60
) -> DataFrame:
    """Report volume, duplicates, rejects, coverage and publish delay per source in either input."""
    is_valid = passes_all_rules(MESSAGE_VALIDATION_RULES)
    delay = (
        timestamp_to_micros("published_at") - timestamp_to_micros("quoted_at")
    ) / MICROS_PER_SECOND
    messages = feed.groupBy(
        "source_id",
        "quote_id",
        F.when(is_valid, normalize_currency()).alias("currency"),
        F.when(is_valid, delay).alias("delay"),
    ).agg(F.expr("count(*) AS copies"))
    # Aggregate by currency and by delay in one scan of the feed; all metrics derive from the result.
    by_currency = ["source_id", "currency"]
    by_delay = ["source_id", "delay"]
    counts = materialize(
        messages.groupingSets(
            [by_currency, by_delay], "source_id", "currency", "delay"
        ).agg(
            F.expr("grouping(delay) = 1 AS by_currency"),
            F.expr("sum(copies) AS deliveries"),
            F.expr("count(*) AS messages"),
        )
    )
    metrics = {
        "deliveries": "sum(deliveries) FILTER (WHERE by_currency)",
        "messages": "sum(messages) FILTER (WHERE by_currency)",
        "accepted": "sum(messages) FILTER (WHERE currency IS NOT NULL)",
        "currencies": "count(currency)",
        "late": f"sum(messages) FILTER (WHERE delay > {late_threshold_seconds})",
    }
    totals = counts.groupBy("source_id").agg(
        *[F.expr(f"{agg_sql} AS {name}") for name, agg_sql in metrics.items()]
    )
    medians = exact_median(
        counts.filter("delay IS NOT NULL"), ["source_id"], "delay", "messages"
    )
    scorecard = totals.join(medians, "source_id", "left").join(
        sources, "source_id", "full"
    )
    return scorecard.selectExpr(
        "source_id",
        "source_name",
        *[f"nvl({name}, 0) AS {name}" for name in metrics],
        "median AS median_delay",
    )


def estimate_coverage(feed: DataFrame) -> DataFrame:
    """Count messages and estimate the distinct (currency, tenor, minute) slots they cover.

    Returns one row per source and month, plus totals in which either or both are null. The totals
    merge the finest-grained HyperLogLog sketches to avoid rescanning the messages.
    """
    slot_hash = F.xxhash64("currency", "tenor_days", time_bucket("quoted_at", 1))
    messages = get_distinct_valid_messages(
        feed, "source_id", "currency", "tenor_days", "quoted_at"
    )
    sketches = messages.groupBy(
        "source_id", F.expr("trunc(CAST(quoted_at AS DATE), 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS messages"),
        F.hll_sketch_agg(slot_hash, _HLL_PRECISION_BITS).alias("sketch"),
    )
    return sketches.cube("source_id", "month_start").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS slots"),
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return (source, currency) pairs with at least ``min_share`` of deliveries, including duplicates.

    Counts are exact: there are far fewer pairs than messages, so a sketch would not reduce the shuffle.
    """
    pair_counts = (
        feed.filter(MESSAGE_VALIDATION_RULES["bad_currency"])
        .groupBy("source_id", normalize_currency().alias("currency"))
        .agg(F.expr("count(*) AS deliveries"))
    )
    total = pair_counts.agg(F.sum("deliveries")).scalar()
    counts_with_total = pair_counts.withColumn("total_deliveries", total)
    return counts_with_total.filter(f"deliveries >= {min_share} * total_deliveries")
