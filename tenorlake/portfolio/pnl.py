"""Daily profit and loss per book, both actual and under historical scenarios.

Positions are netted per book and currency before the join to returns, so a book's compute cost
scales with the number of currencies it holds rather than the number of deals.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.operators.matrix import collect_days, pack_series, to_matrix
from tenorlake.operators.selection import DateLike, get_date_bounds, filter_date_range
from tenorlake.plans.returns import RETURN_COMPONENTS
from tenorlake.portfolio.batches import (
    HOLDINGS_PER_BATCH,
    iter_batch_books,
    batch_holdings,
    sum_by_book,
)
from tenorlake.portfolio.positions import filter_open_positions, with_maturity
from tenorlake.runtime import materialize, materialize_all
from tenorlake.tables import PANEL_KEY

_HOLDING_KEY = ("book_id", "currency")
_AMOUNT_COLUMNS = ("positions", "gross_usd", "net_usd")


def compute_holding_periods(positions: DataFrame) -> DataFrame:
    """Return the intervals ``first_dt`` to ``last_dt`` in which a book's currency holding is constant.

    A position accrues returns from the day after its start date through its maturity.
    """
    accruing_positions = with_maturity(positions).where(
        "notional_usd IS NOT NULL AND term_days > 0"
    )
    events = accruing_positions.selectExpr(
        *_HOLDING_KEY,
        "notional_usd",
        "stack(2, start_dt, 1, maturity_dt, -1) AS (change_dt, sign)",
    )
    changes = events.groupBy(*_HOLDING_KEY, "change_dt").agg(
        F.expr("sum(sign) AS positions"),
        F.expr("sum(sign * abs(notional_usd)) AS gross_usd"),
        F.expr("sum(sign * notional_usd) AS net_usd"),
    )
    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy("change_dt")
    periods = changes.select(
        *_HOLDING_KEY,
        F.expr("change_dt + 1 AS first_dt"),
        F.lead("change_dt").over(holding_window).alias("last_dt"),
        *[
            F.sum(column).over(holding_window).alias(column)
            for column in _AMOUNT_COLUMNS
        ],
    )
    return periods.where("positions > 0")


def join_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each holding to its currency's returns from ``first_dt`` to ``last_dt``.

    The range join is rewritten as an equi-join on currency and month, so each row matches at most
    31 returns and a skewed currency key is spread across tasks.
    """
    returns = materialize(returns.select(*PANEL_KEY, *RETURN_COMPONENTS))
    start, end = get_date_bounds(returns).first()
    clipped_bounds = {
        "first_dt": F.greatest("first_dt", F.lit(start)),
        "last_dt": F.least("last_dt", F.lit(end)),
    }
    holdings_by_month = (
        holdings.withColumns(clipped_bounds)
        .where("first_dt <= last_dt")
        .selectExpr(
            "*",
            f"explode(sequence({_month_index_sql('first_dt')}, {_month_index_sql('last_dt')})) AS month",
        )
    )
    returns_by_month = returns.selectExpr(
        "*", f"{_month_index_sql('asof_dt')} AS month"
    )
    joined = holdings_by_month.join(returns_by_month, ["currency", "month"])
    return joined.where("asof_dt BETWEEN first_dt AND last_dt")


def _month_index_sql(date_column: str) -> str:
    return f"year({date_column}) * 12 + month({date_column})"


def attribute_pnl(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Attribute each book's daily P&L to spot moves and carry, assuming constant notionals."""
    holding_returns = join_returns(compute_holding_periods(positions), returns)
    return holding_returns.groupBy("book_id", "asof_dt").agg(
        F.expr("sum(positions) AS positions"),
        F.expr("sum(gross_usd) AS gross_usd"),
        *[
            F.expr(f"sum(net_usd * {x}_return) AS {x}_pnl")
            for x in ("spot", "carry", "total")
        ],
    )


def value_at_risk(
    positions: DataFrame,
    returns: DataFrame,
    as_of: DateLike,
    tail_divisor: int = 100,
    batch_size: int = HOLDINGS_PER_BATCH,
) -> DataFrame:
    """Compute each book's one-day historical VaR and expected shortfall for positions open on ``as_of``.

    Every return date up to ``as_of`` is a scenario, and missing returns are treated as zero. The
    tail is the worst ``1 / tail_divisor`` of the scenarios, rounded up to include at least one.
    """
    net_notional = F.expr("sum(notional_usd) AS amount")
    net_positions = (
        filter_open_positions(positions, as_of).groupBy(*_HOLDING_KEY).agg(net_notional)
    )
    packed_returns = pack_series(filter_date_range(returns, end=as_of), "total_return")
    holdings, series = materialize_all(net_positions, packed_returns)
    days = collect_days(series)

    def compute_scenario_losses(batch: pd.DataFrame) -> pd.DataFrame:
        matrix = to_matrix(batch, days)
        losses = [
            (book_id, -amounts @ matrix[rows])
            for book_id, rows, amounts in iter_batch_books(batch)
        ]
        return pd.DataFrame(losses, columns=["book_id", "losses"])

    batches = batch_holdings(holdings, series, batch_size).groupBy("batch")
    partial_losses = batches.applyInPandas(
        compute_scenario_losses, "book_id bigint, losses array<double>"
    )
    tail_sql = (
        f"slice(sort_array(losses, false), 1, {math.ceil(len(days) / tail_divisor)})"
    )
    return (
        sum_by_book(partial_losses, "losses")
        .withColumn("tail", F.expr(tail_sql))
        .selectExpr(
            "book_id",
            f"{len(days)}L AS scenarios",
            "array_min(tail) AS value_at_risk",
            "try_divide(reduce(tail, 0D, (x, y) -> x + y), size(tail)) AS expected_shortfall",
        )
    )
