"""Imputation of missing or invalid quotes within a currency's history.

All calculations use log rates. The ``method`` column records how each value was imputed:

``forward``
    Spot implied by a same-day forward, minus the premium interpolated from neighbouring days.
``factor``
    Spot derived from the market-wide dollar move scaled by the currency's beta, with the residual
    linearly interpolated between the surrounding known spots.
``premium``
    Forward derived from the same-day spot, quoted or imputed, plus the interpolated premium.

Imputation looks ahead to later dates, so the values are historical backfills, not forecasts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.conventions import MIN_VARIANCE, SPOT_DAYS, TENOR_DAYS
from tenorlake.functions.pricing import units_per_usd
from tenorlake.operators.calendar import (
    currency_date_window,
    fill_forward,
    join_calendar,
    observed_calendar,
)
from tenorlake.operators.selection import (
    filter_valid_curve_points,
    filter_tenors,
    filter_date_range,
)
from tenorlake.operators.series import interpolate_linear, with_local_median
from tenorlake.quality.spot import OUTLIER_THRESHOLD
from tenorlake.runtime import materialize, repartition_by_load
from tenorlake.tables import PANEL_KEY

_FORWARD_TENOR_DAYS = [days for days in TENOR_DAYS.values() if days != SPOT_DAYS]

# A five-point rolling median tracks real trends closely and is robust to two consecutive spikes.
_SPIKE_WINDOW_RADIUS = 2
_MIN_BETA_DAYS = 21
# The windows are ordered in both directions, so a task buffers its rows in several sorts at once.
ROWS_PER_TASK = 250_000


def impute_quotes(rates: DataFrame) -> DataFrame:
    """Return imputed rows, tagged with ``method``, to merge into the rate table and fill its gaps.

    Valid quotes are never replaced, even if they are spikes, but spikes are not used as inputs.
    """
    rates = filter_date_range(filter_tenors(rates, TENOR_DAYS.values()))
    grid = materialize(_build_daily_grid(rates))
    premiums = {
        f"premium_{d}": F.expr(f"log_{d} - log_{SPOT_DAYS}")
        for d in _FORWARD_TENOR_DAYS
    }
    implied_spots = ", ".join(
        f"log_{days} - premium_{days}" for days in _FORWARD_TENOR_DAYS
    )
    imputed_grid = (
        _with_market_level(grid)
        .withColumns(premiums)
        .withColumns({name: interpolate_linear(name) for name in premiums})
        .withColumn("anchor", F.expr(f"coalesce(log_{SPOT_DAYS}, {implied_spots})"))
        .withColumn("own_level", F.expr("anchor - market_level"))
        .withColumn("spot", F.col("market_level") + interpolate_linear("own_level"))
    )
    tenor_exprs = [
        f"{days}, '{tenor}', quoted_{days}, "
        + (
            "spot, if(anchor IS NULL, 'factor', 'forward')"
            if days == SPOT_DAYS
            else f"spot + premium_{days}, 'premium'"
        )
        for tenor, days in TENOR_DAYS.items()
    ]
    stack_expr = f"stack({len(tenor_exprs)}, {', '.join(tenor_exprs)})"
    imputed_quotes = (
        imputed_grid.selectExpr(
            *PANEL_KEY, f"{stack_expr} AS (tenor_days, tenor, quoted, log, method)"
        )
        .filter("NOT quoted AND log IS NOT NULL")
        .withColumn("units_per_usd", F.exp("log"))
    )
    # The conversion between the two quote conventions is its own inverse.
    rate = units_per_usd("currency", "units_per_usd").alias("rate")
    return imputed_quotes.select(
        *PANEL_KEY, "tenor_days", "tenor", rate, "units_per_usd", "method"
    )


def _repartition_by_currency(df: DataFrame) -> DataFrame:
    return repartition_by_load(df, df.count(), ROWS_PER_TASK, "currency")


def _build_daily_grid(rates: DataFrame) -> DataFrame:
    """Build one row per calendar date in each currency's history, with two columns per tenor.

    ``quoted_<days>`` flags a valid quote. ``log_<days>`` is its log rate, or null for a spike.
    """
    log_rates = _repartition_by_currency(filter_valid_curve_points(rates)).withColumn(
        "log", F.log("units_per_usd")
    )
    rates_with_median = with_local_median(
        log_rates, "log", _SPIKE_WINDOW_RADIUS, per=["tenor_days"]
    )
    is_inlier = f"abs(log - local_median) <= {OUTLIER_THRESHOLD}"
    tenor_days = TENOR_DAYS.values()
    curves = rates_with_median.groupBy(*PANEL_KEY).agg(
        *[F.expr(f"bool_or(tenor_days = {d}) AS quoted_{d}") for d in tenor_days],
        *[
            F.expr(f"max(if(tenor_days = {d} AND {is_inlier}, log, NULL)) AS log_{d}")
            for d in tenor_days
        ],
    )
    grid = fill_forward(curves, observed_calendar(rates)).selectExpr(
        *PANEL_KEY,
        "day_no",
        *[f"age = 0 AND quoted_{d} AS quoted_{d}" for d in tenor_days],
        *[f"if(age = 0, log_{d}, NULL) AS log_{d}" for d in tenor_days],
    )
    log_spot = F.col(f"log_{SPOT_DAYS}")
    return grid.withColumn(
        "move", log_spot - F.lag(log_spot).over(currency_date_window())
    )


def _with_market_level(grid: DataFrame) -> DataFrame:
    """Add ``market_level``: the cumulative cross-sectional mean move times the currency's beta."""
    market = (
        grid.groupBy("asof_dt")
        .agg(F.expr("nvl(avg(move), 0) AS market_move"))
        .withColumn("market_sum", F.sum("market_move").over(Window.orderBy("asof_dt")))
    )
    currency_window = Window.partitionBy("currency")
    moments = {
        "moves": F.count("move").over(currency_window),
        "covariance": F.covar_pop("move", "market_move").over(currency_window),
        "variance": F.expr("var_pop(if(move IS NULL, NULL, market_move))").over(
            currency_window
        ),
    }
    beta = f"if(moves >= {_MIN_BETA_DAYS} AND variance > {MIN_VARIANCE}, covariance / variance, 0)"
    return (
        join_calendar(_repartition_by_currency(grid), market)
        .withColumns(moments)
        .withColumn("market_level", F.expr(f"{beta} * market_sum"))
    )
