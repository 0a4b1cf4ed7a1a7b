"""Settle matured forwards against the spot rate on their IMM date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.imm import imm_date
from tenorlake.functions.numeric import is_valid_price
from tenorlake.operators.selection import (
    DateLike,
    as_date,
    filter_valid_spots,
    filter_date_range,
)
from tenorlake.portfolio.positions import with_maturity
from tenorlake.runtime import materialize
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, SETTLEMENTS


def build_settlements(lake: Lake, positions: DataFrame, until: DateLike) -> None:
    """Rebuild the settlements of all positions that have matured by a cut-off date."""
    rates = lake.read(EXCHANGE_RATE, end=until)
    lake.table(SETTLEMENTS).overwrite(settle(positions, rates, until))


def settle(positions: DataFrame, rates: DataFrame, until: DateLike) -> DataFrame:
    """Settle each position with a non-null notional that matured after its start and by ``until``.

    The fixing is the currency's latest valid spot on or before maturity, with no staleness limit.
    Rows without a fixing or a valid deal rate are kept with a null ``realized_usd``.
    ``book_realized_usd`` is the book's cumulative realized P&L up to and including that maturity.

    Positions are never sorted. They are joined to materialized fixings and totals, which have one
    row per IMM date for each currency or book, so skewed keys can be split across tasks.
    """
    matured = with_maturity(positions).filter(
        "notional_usd IS NOT NULL AND start_dt < maturity_dt"
    )
    matured = filter_date_range(matured, end=as_date(until), column="maturity_dt")
    fixings = materialize(_get_fixings(matured, filter_date_range(rates, end=until)))
    pnl = F.when(
        is_valid_price("deal_rate"),
        F.expr("notional_usd * (deal_rate / fixing_spot - 1)"),
    )
    settled = materialize(
        matured.join(fixings, ["currency", "maturity_dt"], "left").select(
            *(
                "position_id",
                "book_id",
                "currency",
                "maturity_dt",
                "fixing_dt",
                "fixing_spot",
            ),
            pnl.alias("realized_usd"),
        )
    )
    join_keys = ["book_id", "maturity_dt"]
    window = Window.partitionBy("book_id").orderBy("maturity_dt")
    pnl_by_date = settled.groupBy(*join_keys).agg(
        F.expr("sum(nvl(realized_usd, 0)) AS on_date")
    )
    totals = pnl_by_date.select(
        *join_keys, F.sum("on_date").over(window).alias("book_realized_usd")
    )
    return settled.join(materialize(totals), join_keys).select(
        *settled.columns, "book_realized_usd"
    )


def _get_fixings(matured: DataFrame, rates: DataFrame) -> DataFrame:
    """Return ``currency, maturity_dt, fixing_dt, fixing_spot`` for at least the maturities in use.

    Spots are pre-aggregated to the latest one per IMM quarter before the shuffle. Quarters without
    a spot are forward-filled from the previous fixing.
    """
    spots = filter_valid_spots(rates).withColumn(
        "maturity_dt", imm_date(F.date_sub("asof_dt", 1))
    )
    required_maturities = matured.select("currency", "maturity_dt")
    quarterly_fixings = (
        spots.unionByName(required_maturities, allowMissingColumns=True)
        .groupBy("currency", "maturity_dt")
        .agg(
            F.max("asof_dt").alias("fixing_dt"),
            F.max_by("spot", "asof_dt").alias("fixing_spot"),
        )
    )
    window = Window.partitionBy("currency").orderBy("maturity_dt")
    forward_filled = {
        name: F.last(name, True).over(window) for name in ("fixing_dt", "fixing_spot")
    }
    return quarterly_fixings.withColumns(forward_filled)
