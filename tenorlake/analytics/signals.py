"""Factor signals and signal-sorted portfolios, computed without look-ahead."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.performance import growth_factor
from tenorlake.conventions import (
    MIN_VARIANCE,
    MIN_VOLATILITY,
    STANDARD_DAYS,
    TRADING_DAYS_PER_YEAR,
)
from tenorlake.functions.numeric import is_finite
from tenorlake.operators.calendar import currency_date_window, join_calendar
from tenorlake.operators.ranking import with_rank
from tenorlake.operators.selection import filter_tenors
from tenorlake.operators.series import trailing_aggregate, with_exponential_mean
from tenorlake.plans.returns import RETURN_COMPONENTS, compute_daily_returns
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, PANEL_KEY, RETURN_FEATURES


def compute_trailing_features(returns: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute one- and three-month momentum, one-month volatility, and the carry-to-risk ratio.

    ``returns`` must include the day's ``carry``, as produced by ``compute_daily_returns``. Only the
    key columns and ``extra_cols`` are passed through to the output.
    """
    daily_volatility = trailing_aggregate(F.stddev_samp("total_return"), 21)
    features = {
        "momentum_21": trailing_aggregate(growth_factor("total_return"), 21) - 1,
        "momentum_65": trailing_aggregate(growth_factor("total_return"), 65) - 1,
        "volatility_21": daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR),
    }
    return returns.withColumns(features).selectExpr(
        *PANEL_KEY,
        *extra_cols,
        *features,
        f"if(volatility_21 >= {MIN_VOLATILITY}, carry / volatility_21, NULL) AS carry_to_risk",
    )


def build_return_features(lake: Lake) -> None:
    """Rebuild the lake's feature table from its rate and carry tables."""
    returns = compute_daily_returns(lake.read(EXCHANGE_RATE), lake.read(FX_CARRY))
    lake.table(RETURN_FEATURES).overwrite(compute_trailing_features(returns))


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility and scale each return by the previous row's daily volatility."""
    squared_return = F.expr("total_return * total_return")
    return (
        with_exponential_mean(returns, squared_return, decay, "variance")
        .withColumn("forecast", F.lag("variance").over(currency_date_window()))
        .selectExpr(
            *PANEL_KEY,
            f"sqrt({TRADING_DAYS_PER_YEAR} * variance) AS volatility",
            f"if(forecast >= {MIN_VARIANCE}, total_return / sqrt(forecast), NULL) AS scaled_return",
        )
    )


def compute_dollar_betas(returns: DataFrame, window_days: int = 65) -> DataFrame:
    """Fit each currency's rolling regression on the dollar factor (cross-sectional mean return)."""
    factor = returns.groupBy("asof_dt").agg(
        F.expr("avg(total_return) AS factor_return")
    )
    moments = {
        "mean_factor": F.avg("factor_return"),
        "mean_return": F.avg("total_return"),
        "variance": F.var_samp("factor_return"),
        "covariance": F.covar_samp("factor_return", "total_return"),
    }
    return (
        join_calendar(returns, factor)
        .withColumns(
            {
                name: trailing_aggregate(moment, window_days)
                for name, moment in moments.items()
            }
        )
        .filter("mean_factor IS NOT NULL")
        .withColumn(
            "beta",
            F.expr(f"if(variance >= {MIN_VARIANCE}, covariance / variance, NULL)"),
        )
        .withColumn("alpha", F.expr("mean_return - beta * mean_factor"))
        .select(*PANEL_KEY, "factor_return", "beta", "alpha")
    )


def _filter_valid_carry(carry: DataFrame) -> DataFrame:
    return filter_tenors(carry, STANDARD_DAYS).filter(is_finite("carry"))


def _with_quintile(carry: DataFrame) -> DataFrame:
    return with_rank(carry, ["asof_dt"], "carry").selectExpr(
        *PANEL_KEY,
        "carry",
        "int(rank) AS carry_rank",
        "int(5 * (rank - 1) DIV group_size + 1) AS quintile",
    )


def compute_carry_signal(carry: DataFrame) -> DataFrame:
    """Compute the cross-sectional rank, quintile and z-score of three-month carry per date.

    Quintile 5 holds the highest carry. Ties share a rank and a quintile.
    """
    valid_carry = _filter_valid_carry(carry)
    daily_stats = valid_carry.groupBy("asof_dt").agg(
        F.expr("avg(carry) AS mean"),
        F.expr("if(min(carry) < max(carry), stddev_samp(carry), NULL) AS spread"),
    )
    ranked = _with_quintile(valid_carry)
    zscore = F.expr("try_divide(carry - mean, spread) AS zscore")
    return join_calendar(ranked, daily_stats).select(*ranked.columns, zscore)


def assign_monthly_baskets(carry: DataFrame) -> DataFrame:
    """``currency, month, quintile``: a currency's quintile on its last date of the month before."""
    valid_carry = _filter_valid_carry(carry)
    last_dates = valid_carry.groupBy(
        "currency", F.expr("add_months(trunc(asof_dt, 'month'), 1) AS month")
    ).agg(F.expr("max(asof_dt) AS asof_dt"))
    # Rank only the formation dates (about one per month); other dates do not affect the baskets.
    formation_dates = F.broadcast(last_dates.select("asof_dt").distinct())
    ranked = _with_quintile(valid_carry.join(formation_dates, "asof_dt", "left_semi"))
    return ranked.join(last_dates, list(PANEL_KEY)).select(
        "currency", "month", "quintile"
    )


def compute_basket_returns(returns: DataFrame, carry: DataFrame) -> DataFrame:
    """Compute equal-weighted daily returns per carry quintile and the excess over quintile 1."""
    holdings = returns.withColumn("month", F.trunc("asof_dt", "month")).join(
        assign_monthly_baskets(carry), ["currency", "month"]
    )
    baskets = holdings.groupBy("asof_dt", "quintile").agg(
        F.expr("count(*) AS members"),
        *[F.expr(f"avg({name}) AS {name}") for name in RETURN_COMPONENTS],
    )
    baseline_return = F.expr("max(if(quintile = 1, total_return, NULL))").over(
        Window.partitionBy("asof_dt")
    )
    return baskets.withColumn("excess_return", F.col("total_return") - baseline_return)
