"""Compounded returns and performance statistics. Missing days are never filled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import MIN_VOLATILITY, TRADING_DAYS_PER_YEAR
from tenorlake.functions.imm import imm_date
from tenorlake.operators.series import running_aggregate
from tenorlake.tables import PANEL_KEY

INDEX_BASE = 100.0

# Returns below this threshold are treated as floating-point noise rather than gains.
_MIN_GAIN = 1e-12


def growth_factor(return_col: str) -> Column:
    """Return the product of ``1 + return``. A sum of logs would fail on non-positive factors."""
    return F.product(F.expr(f"1 + {return_col}"))


def annualized_volatility(return_col: str) -> Column:
    return F.stddev_samp(return_col) * math.sqrt(TRADING_DAYS_PER_YEAR)


def _compounded_return_columns() -> list[Column]:
    """Build aggregates that compound spot and total returns, with carry as the residual."""
    spot = growth_factor("spot_return") - 1
    total = growth_factor("total_return") - 1
    return [
        F.expr("count(*) AS days"),
        spot.alias("spot_return"),
        (total - spot).alias("carry_return"),
        total.alias("total_return"),
    ]


def compound_by_period(
    returns: DataFrame, periods: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Compound each currency's returns by calendar week (from Monday), month, quarter or year."""
    unknown = set(periods) - {"week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"unknown periods {sorted(unknown)}")
    stack_args = ", ".join(
        f"'{period}', trunc(asof_dt, '{period}')" for period in periods
    )
    stacked = returns.selectExpr(
        "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
    )
    return stacked.groupBy("currency", "period", "period_start").agg(
        *_compounded_return_columns()
    )


def compound_by_imm_period(returns: DataFrame) -> DataFrame:
    """Compound each currency's returns from one IMM date to the next (``imm_dt``, exclusive)."""
    return returns.groupBy("currency", imm_date("asof_dt").alias("imm_dt")).agg(
        F.expr("min(asof_dt) AS first_dt"),
        F.expr("max(asof_dt) AS last_dt"),
        *_compounded_return_columns(),
    )


def compute_return_index(returns: DataFrame) -> DataFrame:
    """Compute each currency's total and spot index (base 100), running peak and drawdowns."""
    levels = returns.select(
        *PANEL_KEY,
        (INDEX_BASE * running_aggregate(growth_factor("total_return"))).alias(
            "index_level"
        ),
        (INDEX_BASE * running_aggregate(growth_factor("spot_return"))).alias(
            "spot_index"
        ),
    )
    peak = F.greatest(running_aggregate(F.max("index_level")), F.lit(INDEX_BASE))
    return (
        levels.withColumn("peak_level", peak)
        .withColumn("drawdown", F.expr("index_level / peak_level - 1"))
        .withColumn("max_drawdown", running_aggregate(F.min("drawdown")))
    )


def summarize_performance(returns: DataFrame) -> DataFrame:
    """Summarize annualized return components, risk and best/worst days over a currency's history."""
    annualized = {
        component: F.avg(f"{component}_return") * TRADING_DAYS_PER_YEAR
        for component in ("spot", "carry", "total")
    }
    volatility = annualized_volatility("total_return")
    return returns.groupBy("currency").agg(
        F.expr("count(*) AS days"),
        *[mean.alias(f"annual_{component}") for component, mean in annualized.items()],
        volatility.alias("volatility"),
        F.when(volatility >= MIN_VOLATILITY, annualized["total"] / volatility).alias(
            "sharpe"
        ),
        F.expr(f"count_if(total_return > {_MIN_GAIN}) / count(*) AS hit_rate"),
        F.expr("max(total_return) AS best_day"),
        F.expr("min(total_return) AS worst_day"),
    )


def compute_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of daily total returns per year and overall (null year).

    The estimates use mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "total_return", [pct / 100 for pct in percentiles], accuracy
    )
    return returns.rollup("year").agg(
        F.expr("count(*) AS observations"),
        *[
            quantiles[index].alias(f"p{pct:02d}")
            for index, pct in enumerate(percentiles)
        ],
    )
