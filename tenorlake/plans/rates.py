"""Transform spot quotes and forward points into rate table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS, STANDARD_TENOR, TENOR_DAYS
from tenorlake.functions.pricing import outright_forward, units_per_usd
from tenorlake.sources.deliveries import CELL_ORDER
from tenorlake.sources.feed import MESSAGE_ORDER, get_closing_messages
from tenorlake.tables import PANEL_KEY

FILE_TENORS = ("spot", STANDARD_TENOR)


def tag_tenor(df: DataFrame, tenor: str) -> DataFrame:
    """Add the constant columns ``tenor_days`` and ``tenor``."""
    return df.withColumns(
        {"tenor_days": F.lit(TENOR_DAYS[tenor]), "tenor": F.lit(tenor)}
    )


def with_units_per_usd(rates: DataFrame) -> DataFrame:
    return rates.withColumn("units_per_usd", units_per_usd("currency", "rate"))


def join_spot_points(spot: DataFrame, points: DataFrame) -> DataFrame:
    """Inner join ``spot`` and ``points`` on date and currency, dropping unmatched rows."""
    return spot.join(points, list(PANEL_KEY))


def compute_outright_forwards(spot: DataFrame, points: DataFrame) -> DataFrame:
    """Return outright forwards in market convention as ``asof_dt, currency, forward``."""
    forward = outright_forward("spot", "points").alias("forward")
    return join_spot_points(spot, points).select(*PANEL_KEY, forward)


def union_spot_and_forward(
    spot: DataFrame, forward: DataFrame, tenor: str = STANDARD_TENOR
) -> DataFrame:
    """Union market-convention ``spot`` and ``forward`` series into rate table rows."""
    spot_rates = tag_tenor(spot.withColumnRenamed("spot", "rate"), "spot")
    forward_rates = tag_tenor(forward.withColumnRenamed("forward", "rate"), tenor)
    rates = spot_rates.unionByName(forward_rates).select(
        *PANEL_KEY, "tenor_days", "tenor", "rate"
    )
    return with_units_per_usd(rates)


def compute_closing_rates(
    quotes: DataFrame,
    order_by: Sequence[str],
    tenors: Sequence[str] = tuple(TENOR_DAYS),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute closing rate table rows from quotes ``asof_dt, currency, tenor_days, quote_value``.

    Each tenor's close is the last quote by ``order_by``, even if its value is null. A forward is
    the closing spot plus the closing points, so days without a spot quote have no forwards. A
    single aggregation selects and pivots the closes, and partial aggregation reduces high-volume
    days before the shuffle. Each rate also includes ``extra_cols`` from its own tenor's close.
    """
    fields = dict.fromkeys([*order_by, "quote_value", *extra_cols])
    quote_struct = f"struct({', '.join(fields)})"
    days_by_tenor = {tenor: TENOR_DAYS[tenor] for tenor in tenors}
    closes = quotes.groupBy(*PANEL_KEY).agg(
        *[
            F.expr(
                f"max({quote_struct}) FILTER (WHERE tenor_days = {days}) AS close_{days}"
            )
            for days in days_by_tenor.values()
        ]
    )
    stack_args = ", ".join(
        f"{days}, '{tenor}', close_{days}" for tenor, days in days_by_tenor.items()
    )
    unpivoted_df = closes.filter(f"close_{SPOT_DAYS} IS NOT NULL").selectExpr(
        *PANEL_KEY,
        f"close_{SPOT_DAYS}.quote_value AS spot",
        f"stack({len(days_by_tenor)}, {stack_args}) AS (tenor_days, tenor, close)",
    )
    rate = F.when(F.col("tenor_days") == SPOT_DAYS, F.col("spot")).otherwise(
        outright_forward("spot", "close.quote_value")
    )
    quoted_df = unpivoted_df.filter("close IS NOT NULL")
    columns = (
        "tenor_days",
        "tenor",
        rate.alias("rate"),
        *[f"close.{name}" for name in extra_cols],
    )
    return with_units_per_usd(quoted_df.select(*PANEL_KEY, *columns))


def quotes_from_cells(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert cells from spot and points files into quotes for :func:`compute_closing_rates`."""
    return cells.filter("kind IN ('spot', 'points')").selectExpr(
        *PANEL_KEY,
        f"if(kind = 'spot', {SPOT_DAYS}, {STANDARD_DAYS}) AS tenor_days",
        "quote_value",
        *CELL_ORDER,
        *extra_cols,
    )


def rates_from_cells(cells: DataFrame) -> DataFrame:
    """Compute spot and three-month forward rates from the latest delivered cell for each key."""
    return compute_closing_rates(quotes_from_cells(cells), CELL_ORDER, FILE_TENORS)


def rates_from_feed(feed: DataFrame) -> DataFrame:
    """Compute daily closing spot and forward rates across all sources in the vendor feed."""
    return compute_closing_rates(get_closing_messages(feed), MESSAGE_ORDER)
