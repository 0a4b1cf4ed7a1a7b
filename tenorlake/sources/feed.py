"""Validation of the intraday vendor feed, which has at-least-once delivery."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import TENOR_DAYS
from tenorlake.functions.clock import timestamp_to_micros
from tenorlake.functions.pricing import tenor_calendar_days
from tenorlake.functions.rules import first_failed_rule, passes_all_rules
from tenorlake.tables import RATE_KEY

# Messages are ordered by event time, never by arrival time.
MESSAGE_ORDER = ("quoted_at", "quote_id")

# Maps each rejection reason to the condition that a valid message must satisfy.
MESSAGE_VALIDATION_RULES = {
    "bad_currency": r"currency RLIKE r'\A *[A-Za-z]+ *\z'",
    "unknown_tenor": f"tenor IN {tuple(TENOR_DAYS)}",
    "missing_time": "quoted_at IS NOT NULL",
    "missing_value": "abs(quote_value) < double('Infinity')",
    "spot_not_positive": "tenor != 'spot' OR quote_value > 0",
}


def normalize_currency() -> Column:
    return F.expr("upper(trim(currency))")


def get_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return valid, normalized messages, including duplicates.

    This needs no shuffle and is sufficient when duplicates cannot affect the result, as with max.
    """
    normalized_cols = {
        "currency": normalize_currency(),
        "tenor_days": tenor_calendar_days("tenor"),
    }
    return (
        feed.filter(passes_all_rules(MESSAGE_VALIDATION_RULES))
        .withColumns(normalized_cols)
        .selectExpr(
            "quote_id",
            "source_id",
            "CAST(quoted_at AS DATE) AS asof_dt",
            "currency",
            "tenor_days",
            "tenor",
            "quote_value",
            "quoted_at",
            "published_at",
        )
    )


def get_distinct_valid_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Return valid, normalized and deduplicated messages.

    If ``columns`` are given, only those and ``quote_id`` are selected. Duplicates are identical, so
    a plain ``distinct`` removes them, and also deduplicates map-side before the shuffle.
    """
    deliveries = get_valid_deliveries(feed)
    return (
        deliveries.select("quote_id", *columns) if columns else deliveries
    ).distinct()


def get_closing_messages(feed: DataFrame) -> DataFrame:
    """Return the value, time and id of the latest valid message per date, currency and tenor."""
    # A single numeric sort key allows a hash aggregation; a struct would sort the whole feed.
    sort_key = timestamp_to_micros("quoted_at").cast("decimal(18, 0)") * Decimal(
        2**64
    ) + F.col("quote_id")
    agg_exprs = [
        F.max_by(name, "order").alias(name) for name in ("quote_value", *MESSAGE_ORDER)
    ]
    return (
        get_valid_deliveries(feed)
        .withColumn("order", sort_key)
        .groupBy(*RATE_KEY)
        .agg(*agg_exprs)
    )


def filter_spot_messages(feed: DataFrame) -> DataFrame:
    return feed.filter("tenor = 'spot'")


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return distinct invalid messages in raw form, with the first failed rule as ``reason``."""
    validated = feed.withColumn("reason", first_failed_rule(MESSAGE_VALIDATION_RULES))
    return validated.filter("reason IS NOT NULL").distinct()
