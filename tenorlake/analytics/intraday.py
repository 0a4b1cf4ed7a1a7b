"""Prices derived from the intraday feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.pricing import market_carry, outright_forward
from tenorlake.operators.keyed import deduplicate_keep_last
from tenorlake.operators.sequence import with_previous_value
from tenorlake.sources.feed import MESSAGE_ORDER, get_valid_deliveries
from tenorlake.tables import RATE_KEY


def compute_point_in_time_closes(feed: DataFrame) -> DataFrame:
    """Return each daily close as known at midnight, along with its final value.

    Backtesting on ``known_value`` avoids look-ahead bias from late-arriving quotes.
    """
    messages = (
        get_valid_deliveries(feed)
        .selectExpr(
            *RATE_KEY,
            *MESSAGE_ORDER,
            "quote_value",
            "CAST(published_at AS DATE) > asof_dt AS late",
        )
        .distinct()
    )
    quote = "struct(quoted_at, quote_id, quote_value, late)"
    return messages.groupBy(*RATE_KEY).agg(
        F.expr(f"(max({quote}) FILTER (WHERE NOT late)).quote_value AS known_value"),
        F.expr(f"max({quote}).quote_value AS final_value"),
        F.expr("count_if(late) AS late_messages"),
        F.expr(f"max({quote}).late AS restated"),
    )


def compute_consensus_fixing(feed: DataFrame, fixing_hour: int = 16) -> DataFrame:
    """Compute the median of the sources' last quotes up to the fixing hour, per day and tenor.

    Quotes are deduplicated to one per source, so each median covers only a few values.
    """
    cutoff = f"CAST(asof_dt AS TIMESTAMP_NTZ) + INTERVAL '{fixing_hour}' HOUR"
    eligible = get_valid_deliveries(feed).filter(f"quoted_at <= {cutoff}")
    quotes = eligible.select(*RATE_KEY, "source_id", *MESSAGE_ORDER, "quote_value")
    return (
        deduplicate_keep_last(quotes, [*RATE_KEY, "source_id"], MESSAGE_ORDER)
        .groupBy(*RATE_KEY)
        .agg(
            F.expr("count(*) AS sources"),
            F.expr("median(quote_value) AS fixing"),
            F.expr("min(quote_value) AS low"),
            F.expr("max(quote_value) AS high"),
        )
    )


def price_forward_points(feed: DataFrame, max_spot_age_minutes: int = 60) -> DataFrame:
    """Convert each forward-points message to an outright forward and carry using the as-of spot.

    The as-of spot is the currency's latest spot from any source at or before the message. If it is
    stale or missing, the row is kept with null prices.
    """
    quotes_with_spot = with_previous_value(
        get_valid_deliveries(feed).select(
            "currency", "tenor_days", "quote_value", *MESSAGE_ORDER
        ),
        key=["currency"],
        order_by=["quoted_at", "tenor_days", "quote_id"],
        value=F.expr(
            "if(tenor_days = 0, struct(quoted_at, quote_id, quote_value), NULL)"
        ),
        name="spot",
    )
    is_fresh = f"quoted_at - spot.quoted_at <= INTERVAL '{max_spot_age_minutes}' MINUTE"
    return (
        quotes_with_spot.filter("tenor_days > 0")
        .withColumn("spot", F.expr(f"if({is_fresh}, spot, NULL)"))
        .withColumn("forward_rate", outright_forward("spot.quote_value", "quote_value"))
        .withColumn(
            "carry",
            market_carry("currency", "spot.quote_value", "forward_rate", "tenor_days"),
        )
        .selectExpr(
            "quote_id",
            "currency",
            "tenor_days",
            "quoted_at",
            "spot.quote_id AS spot_quote_id",
            "forward_rate",
            "carry",
        )
    )
