"""Maturities, roll history and market value of forward positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.conventions import DAYS_PER_YEAR
from tenorlake.functions.imm import imm_date
from tenorlake.functions.numeric import is_valid_price
from tenorlake.operators.graph import find_roots
from tenorlake.operators.selection import DateLike, as_date, filter_date_range
from tenorlake.plans.carry import panel_from_rates
from tenorlake.runtime import materialize


def with_maturity(positions: DataFrame) -> DataFrame:
    """Add ``maturity_dt``, the IMM date at each position's ``imm_offset``, and ``term_days``."""
    return (
        positions.withColumn("imm_offset", F.expr("nvl(imm_offset, 0)"))
        .withColumn("maturity_dt", imm_date("start_dt", "imm_offset"))
        .withColumn("term_days", F.datediff("maturity_dt", "start_dt"))
    )


def filter_open_positions(positions: DataFrame, as_of: DateLike) -> DataFrame:
    """Return positions with a non-null notional that start by ``as_of`` and mature after it."""
    as_of_sql = f"DATE '{as_date(as_of)}'"
    return with_maturity(positions).filter(
        f"notional_usd IS NOT NULL AND start_dt <= {as_of_sql} AND {as_of_sql} < maturity_dt"
    )


def build_maturity_ladder(positions: DataFrame, as_of: DateLike) -> DataFrame:
    """Aggregate open notionals by book, currency and IMM maturity, with the net remaining after each."""
    maturity_buckets = (
        filter_open_positions(positions, as_of)
        .groupBy("book_id", "currency", "maturity_dt")
        .agg(
            F.expr("count(*) AS positions"),
            F.expr("sum(greatest(notional_usd, 0)) AS long_usd"),
            F.expr("-sum(least(notional_usd, 0)) AS short_usd"),
            F.expr("sum(notional_usd) AS net_usd"),
        )
    )
    window = Window.partitionBy("book_id", "currency").orderBy(F.desc("maturity_dt"))
    return maturity_buckets.withColumn(
        "remaining_usd", F.sum("net_usd").over(window) - F.col("net_usd")
    )


def mark_to_market(
    positions: DataFrame, rates: DataFrame, as_of: DateLike
) -> DataFrame:
    """Compute the undiscounted USD value of each open position.

    The market forward is the spot compounded at the carry from ``mark_dt``, the currency's latest
    date up to ``as_of`` that has both, with no staleness limit. Positions without such a date are
    kept with a null value.
    """
    marks = materialize(
        panel_from_rates(filter_date_range(rates, end=as_of))
        .filter("carry IS NOT NULL")
        .groupBy("currency")
        .agg(
            F.expr("max(asof_dt) AS mark_dt"),
            F.expr("max_by(spot, asof_dt) AS spot"),
            F.expr("max_by(carry, asof_dt) AS carry"),
        )
    )
    days_to_maturity = f"datediff(maturity_dt, DATE '{as_date(as_of)}')"
    market_value = F.expr("notional_usd * (try_divide(deal_rate, market_forward) - 1)")
    return (
        filter_open_positions(positions, as_of)
        .join(marks, "currency", "left")
        .withColumn(
            "market_forward",
            F.expr(f"spot * exp(carry * {days_to_maturity} / {DAYS_PER_YEAR})"),
        )
        .select(
            "position_id",
            "book_id",
            "currency",
            "maturity_dt",
            "mark_dt",
            "market_forward",
            F.when(is_valid_price("deal_rate"), market_value).alias("value_usd"),
        )
    )


def resolve_roll_chains(positions: DataFrame) -> DataFrame:
    """Find the original deal of each position and count the rolls since.

    A chain is ``broken`` if it references a missing position, and ``circular`` if it has a cycle.
    """
    payload_sql = "struct(position_id, start_dt) AS payload"
    chains = find_roots(
        positions.selectExpr(
            "position_id AS node", "rolled_from AS parent", payload_sql
        )
    )
    return chains.selectExpr(
        "node AS position_id",
        "if(ended, root.position_id, NULL) AS root_id",
        "if(ended, root.start_dt, NULL) AS opened_dt",
        "if(ended, int(hops), NULL) AS rolls",
        """CASE WHEN NOT ended THEN 'circular'
                WHEN parent IS NULL THEN 'complete'
                ELSE 'broken' END AS status""",
    )
