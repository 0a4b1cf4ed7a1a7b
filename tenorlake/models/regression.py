"""Regressions solved from sufficient statistics that Spark computes in a single aggregation."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.conventions import (
    MAX_DAILY_RETURN,
    MIN_VARIANCE,
    STANDARD_DAYS,
    TRADING_DAYS_PER_YEAR,
)
from tenorlake.functions.numeric import clip
from tenorlake.models.linear import LinearModel
from tenorlake.operators.calendar import currency_date_window
from tenorlake.operators.selection import (
    DateLike,
    as_date,
    filter_valid_curve_points,
    filter_date_range,
)
from tenorlake.plans.carry import pivot_spot_and_forward
from tenorlake.runtime import materialize
from tenorlake.sources.lake import Lake
from tenorlake.tables import PANEL_KEY

FORECAST_MODEL = "return_forecast"
FORECAST_FEATURES = ("daily_carry", "last_return", "month_mean")

_TRADING_DAYS_PER_MONTH = 21


def fit_premium_regression(
    rates: DataFrame, min_samples: int = 21, grace_days: int = 5
) -> DataFrame:
    """Regress the three-month log spot change on the forward premium for each currency.

    A slope of 1 means that forwards are unbiased predictors of spot. The realized spot is the first
    valid one between the forward's maturity and ``grace_days`` after it.
    """
    maturity_window = (
        Window.partitionBy("currency")
        .orderBy(F.unix_date("asof_dt"))
        .rangeBetween(STANDARD_DAYS, STANDARD_DAYS + grace_days)
    )
    # Repartition by currency first so the pivot and the window share one shuffle.
    legs = pivot_spot_and_forward(
        filter_valid_curve_points(rates).repartition("currency")
    )
    samples = (
        legs.filter("spot IS NOT NULL")
        .withColumn("later", F.first("spot").over(maturity_window))
        .filter("forward IS NOT NULL AND later IS NOT NULL")
        .selectExpr("currency", "ln(forward / spot) AS x", "ln(later / spot) AS y")
    )
    x_varies, y_varies = (f"var_samp({name}) >= {MIN_VARIANCE}" for name in "xy")
    slope = f"if({x_varies}, covar_samp(x, y) / var_samp(x), NULL)"
    fits = samples.groupBy("currency").agg(
        F.expr("count(*) AS samples"),
        F.expr(f"{slope} AS slope"),
        F.expr(f"avg(y) - {slope} * avg(x) AS intercept"),
        F.expr(
            f"if({y_varies}, {slope} * covar_samp(x, y) / var_samp(y), NULL) AS r_squared"
        ),
    )
    return fits.filter(f"samples >= {min_samples}")


def build_forecast_samples(returns: DataFrame) -> DataFrame:
    """Pair each day's ``actual`` return with prior-day features, after a one-month warm-up."""
    window = currency_date_window()
    features = {
        "daily_carry": F.lag("carry").over(window) / TRADING_DAYS_PER_YEAR,
        "last_return": F.lag("actual").over(window),
        "month_mean": F.avg("actual").over(
            window.rowsBetween(-_TRADING_DAYS_PER_MONTH, -1)
        ),
        "row_no": F.row_number().over(window),
    }
    return (
        returns.withColumn("actual", clip("total_return", MAX_DAILY_RETURN))
        .withColumns(features)
        .filter(f"row_no > {_TRADING_DAYS_PER_MONTH}")
        .select(*PANEL_KEY, *FORECAST_FEATURES, "actual")
    )


def fit_ridge(
    samples: DataFrame, features: tuple[str, ...], target: str, penalty: float
) -> LinearModel | None:
    """Minimize MSE plus ``penalty`` times the squared weights. Return ``None`` for empty input."""
    columns = [*features, target]
    means, covariances = samples.selectExpr(
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in features for b in columns)})",
    ).first()
    if means[-1] is None:
        return None
    moments = np.reshape(covariances, (len(features), len(columns)))
    weights = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(len(features)), moments[:, -1]
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())))


def forecast_returns(
    lake: Lake, returns: DataFrame, test_from: DateLike, penalty: float = 1e-9
) -> DataFrame:
    """Fit a pooled model on dates before ``test_from``, save it, and forecast from that date on."""
    samples = materialize(build_forecast_samples(returns))
    train_df = samples.filter(F.col("asof_dt") < as_date(test_from))
    model = fit_ridge(train_df, FORECAST_FEATURES, "actual", penalty)
    forecast = F.lit(None).cast("double")
    if model is not None:
        model.save(lake, FORECAST_MODEL)
        forecast = model.predict()
    return filter_date_range(samples, test_from).select(
        *PANEL_KEY, forecast.alias("forecast"), "actual"
    )
