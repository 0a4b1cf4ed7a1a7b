"""Micro-batch handlers for hourly spot bars and hourly carry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS, STANDARD_TENOR
from tenorlake.functions.clock import hour_start
from tenorlake.functions.pricing import market_carry, outright_forward
from tenorlake.operators.selection import DateLike
from tenorlake.sources.feed import get_valid_deliveries, filter_spot_messages
from tenorlake.sources.lake import Lake
from tenorlake.streaming.message_log import message_log_spec, unseen_messages
from tenorlake.tables import TableSpec

# The ordering columns come first, so min/max over the struct selects the first/last quote.
_QUOTE_STRUCT = "struct(quoted_at, quote_id, quote_value)"
_QUOTE_TYPE = "struct<quoted_at: timestamp_ntz, quote_id: bigint, quote_value: double>"

BAR_MESSAGES = message_log_spec("hourly_bars")

HOURLY_BARS = TableSpec(
    name="hourly_bars",
    zone="intraday",
    columns=f"currency string, hour_start timestamp_ntz, open {_QUOTE_TYPE}, high_rate double, "
    f"low_rate double, close {_QUOTE_TYPE}, messages bigint",
    key=("currency", "hour_start"),
    dated_by="hour_start",
    intraday=True,
)

HOURLY_LEGS = TableSpec(
    name="hourly_legs",
    zone="state",
    columns="source_id bigint, currency string, hour_start timestamp_ntz, "
    f"spot {_QUOTE_TYPE}, points {_QUOTE_TYPE}",
    key=("source_id", "currency", "hour_start"),
    dated_by="hour_start",
    intraday=True,
)

LIVE_CARRY = TableSpec(
    name="live_carry",
    zone="intraday",
    columns="source_id bigint, currency string, hour_start timestamp_ntz, spot double, "
    "points double, forward_rate double, carry double",
    key=HOURLY_LEGS.key,
    dated_by="hour_start",
    intraday=True,
)


def apply_bars(lake: Lake, feed: DataFrame) -> None:
    """Aggregate the batch's new spot messages into the hourly OHLC bars."""
    with unseen_messages(
        lake.table(BAR_MESSAGES), filter_spot_messages(feed)
    ) as messages:
        partial_bars = messages.withColumn(
            "hour_start", hour_start("quoted_at")
        ).selectExpr(
            *HOURLY_BARS.key,
            f"{_QUOTE_STRUCT} AS open",
            "quote_value AS high_rate",
            "quote_value AS low_rate",
            f"{_QUOTE_STRUCT} AS close",
            "1L AS messages",
        )
        lake.table(HOURLY_BARS).fold(partial_bars, _merge_bars)


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*HOURLY_BARS.key).agg(
        F.expr("min(open) AS open"),
        F.expr("max(high_rate) AS high_rate"),
        F.expr("min(low_rate) AS low_rate"),
        F.expr("max(close) AS close"),
        F.expr("sum(messages) AS messages"),
    )


def read_bars(
    lake: Lake, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Read OHLC bars per currency and hour, optionally within an inclusive date range."""
    return lake.read(HOURLY_BARS, start, end).selectExpr(
        *HOURLY_BARS.key,
        "open.quote_value AS open_rate",
        "high_rate",
        "low_rate",
        "close.quote_value AS close_rate",
        "messages",
    )


def apply_live_carry(lake: Lake, feed: DataFrame) -> None:
    """Update each source's hourly carry from its latest spot and three-month points, once both exist."""
    messages = get_valid_deliveries(
        feed.filter(f"tenor IN ('spot', '{STANDARD_TENOR}')")
    )
    legs = messages.withColumn("hour_start", hour_start("quoted_at")).selectExpr(
        *HOURLY_LEGS.key,
        f"if(tenor_days = {SPOT_DAYS}, {_QUOTE_STRUCT}, NULL) AS spot",
        f"if(tenor_days = {STANDARD_DAYS}, {_QUOTE_STRUCT}, NULL) AS points",
    )
    hourly_carry = (
        lake.table(HOURLY_LEGS)
        .fold(legs, _get_latest_legs)
        .selectExpr(
            *HOURLY_LEGS.key, "spot.quote_value AS spot", "points.quote_value AS points"
        )
        .filter("spot IS NOT NULL AND points IS NOT NULL")
        .withColumn("forward_rate", outright_forward("spot", "points"))
        .withColumn(
            "carry", market_carry("currency", "spot", "forward_rate", STANDARD_DAYS)
        )
    )
    lake.table(LIVE_CARRY).merge(hourly_carry)


def _get_latest_legs(legs: DataFrame) -> DataFrame:
    agg_exprs = [F.expr("max(spot) AS spot"), F.expr("max(points) AS points")]
    return legs.groupBy(*HOURLY_LEGS.key).agg(*agg_exprs)
