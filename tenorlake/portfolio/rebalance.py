"""Monthly long-short portfolios that weight each currency by its signal rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.information import unpivot_signals
from tenorlake.analytics.performance import compound_by_period
from tenorlake.operators.ranking import with_mean_rank
from tenorlake.plans.returns import compute_daily_returns
from tenorlake.runtime import materialize, materialize_all
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, SIGNAL_WEIGHTS

_PORTFOLIO_KEY = ["signal", "month_start"]


def build_signal_weights(lake: Lake) -> None:
    """Rebuild every signal's monthly target weights and trades from the rates and carry."""
    returns = compute_daily_returns(lake.read(EXCHANGE_RATE), lake.read(FX_CARRY))
    lake.table(SIGNAL_WEIGHTS).overwrite(rebalance(returns))


def rebalance(returns: DataFrame) -> DataFrame:
    """Compute ``signal, month_start, currency, weight, trade, contribution`` from daily returns and carry.

    A month's weights use each currency's last signal value from the previous month to avoid
    look-ahead bias. A currency that no longer has a score gets one more row to close its position.
    ``trade`` is the change in weight, ignoring drift, and ``contribution`` is the weight times the
    month's total return. The final month follows the last return, so its contribution is zero.
    """
    next_month = F.add_months(F.trunc("asof_dt", "month"), 1).alias("month_start")
    scores, monthly_returns = materialize_all(
        unpivot_signals(returns)
        .groupBy("signal", next_month, "currency")
        .agg(F.max_by("value", "asof_dt").alias("score")),
        compound_by_period(returns, ["month"]).selectExpr(
            "period_start AS month_start", "currency", "total_return"
        ),
    )
    last_month = F.lit(scores.agg(F.max("month_start")).first()[0]).cast("date")
    stack_sql = (
        "stack(2, month_start, weight, 0D, add_months(month_start, 1), 0D, weight)"
    )
    holdings = (
        with_rank_weights(scores)
        .selectExpr(
            "signal", "currency", f"{stack_sql} AS (month_start, weight, before)"
        )
        .filter(F.col("month_start") <= last_month)
        .groupBy(*_PORTFOLIO_KEY, "currency")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight) - sum(before) AS trade"),
        )
    )
    return holdings.join(
        monthly_returns, ["month_start", "currency"], "left"
    ).selectExpr(*holdings.columns, "nvl(weight * total_return, 0) AS contribution")


def with_rank_weights(scores: DataFrame) -> DataFrame:
    """Add ``weight`` to materialized scores: the centered rank, scaled to 1 long and 1 short.

    Ties share their mean rank, so a portfolio of equal scores gets zero weights. The broadcast
    tables have one row per signal and month, so their size is bounded by the date range.
    """
    mean_ranks = scores.groupBy(*_PORTFOLIO_KEY).agg(
        F.expr("(count(*) + 1) / 2 AS middle")
    )
    ranked = with_mean_rank(scores, _PORTFOLIO_KEY, "score").join(
        F.broadcast(mean_ranks), _PORTFOLIO_KEY
    )
    centered_ranks = materialize(
        ranked.selectExpr(*scores.columns, "score_rank - middle AS tilt")
    )
    long_totals = centered_ranks.groupBy(*_PORTFOLIO_KEY).agg(
        F.expr("sum(greatest(tilt, 0)) AS long_side")
    )
    joined = centered_ranks.join(F.broadcast(long_totals), _PORTFOLIO_KEY)
    return joined.selectExpr(
        *scores.columns, "nvl(try_divide(tilt, long_side), 0) AS weight"
    )
