"""Per-currency GARCH(1,1) volatility with variance targeting (fixed long-run variance)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import MAX_DAILY_RETURN, MIN_VARIANCE, TRADING_DAYS_PER_YEAR
from tenorlake.functions.numeric import clip
from tenorlake.operators.matrix import pack_series
from tenorlake.runtime import repartition_across_cores

# Alpha and beta are searched over all multiples of 0.01 that sum to at most 0.99. Spikes make the
# likelihood multimodal, so a gradient search could get stuck in a local optimum.
_PARAM_GRID = np.arange(100) / 100
_PROBE_INDICES = np.array([0, 1, 2, 4, 7, 12, 20, 33, 55, 99])

_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")


def fit_garch(returns: DataFrame, min_days: int = 65) -> DataFrame:
    """Estimate maximum-likelihood alpha and beta and next-day annualized volatility per currency."""
    packed_series = pack_series(
        returns.withColumn("square", F.pow(clip("total_return", MAX_DAILY_RETURN), 2)),
        "square",
        F.expr("avg(square) AS long_run_variance"),
    ).selectExpr(
        "currency", "bigint(size(days)) AS days", "long_run_variance", "series"
    )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = list(
                map(_fit_currency, batch.pop("series"), batch["long_run_variance"])
            )
            yield batch.join(
                pd.DataFrame(fits, columns=_FIT_COLUMNS, index=batch.index)
            )

    double_fields = ", ".join(
        f"{name} double" for name in ("long_run_variance", *_FIT_COLUMNS)
    )
    eligible_series = packed_series.where(
        f"days >= {min_days} AND long_run_variance > {MIN_VARIANCE}"
    )
    return repartition_across_cores(eligible_series).mapInPandas(
        fit_batches, f"currency string, days bigint, {double_fields}"
    )


def _fit_currency(
    squares: np.ndarray, long_run: float
) -> tuple[float, float, float, float]:
    """Fit one currency by grid search.

    In units of the long-run variance, each day's variance is ``1 + alpha * shock``, where the shock
    is a decaying sum that depends only on beta, so the recurrence is run once for all alphas.
    """
    scaled_squares = squares / long_run
    shocks = np.zeros((len(scaled_squares) + 1, len(_PARAM_GRID)))
    for day, innovation in enumerate(scaled_squares - 1):
        shocks[day + 1] = innovation + _PARAM_GRID * shocks[day]

    shocks_by_beta = np.ascontiguousarray(shocks[:-1].T)
    lower_bounds = [
        _compute_cost_lower_bounds(scaled_squares, shock, len(_PARAM_GRID) - i)
        for i, shock in enumerate(shocks_by_beta)
    ]
    # Beta has no effect when alpha is zero, so the constant-variance model is evaluated only once.
    best_cost = scaled_squares.sum()
    best_beta_index = 0
    best_alpha = 0.0
    for beta_index in np.argsort(
        [bounds.min() for bounds in lower_bounds], kind="stable"
    ):
        alphas = _PARAM_GRID[
            1 + np.flatnonzero(lower_bounds[beta_index][1:] < best_cost)
        ]
        if len(alphas):
            costs = np.add(
                *_compute_cost_terms(scaled_squares, shocks_by_beta[beta_index], alphas)
            )
            if costs.min() < best_cost:
                best_cost = costs.min()
                best_beta_index = beta_index
                best_alpha = alphas[costs.argmin()]

    log_likelihood = -0.5 * (best_cost + len(scaled_squares) * math.log(long_run))
    next_variance = long_run * (1 + best_alpha * shocks[-1, best_beta_index])
    return (
        best_alpha,
        _PARAM_GRID[best_beta_index],
        log_likelihood,
        math.sqrt(TRADING_DAYS_PER_YEAR * next_variance),
    )


def _compute_cost_terms(
    scaled_squares: np.ndarray, shock: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two terms of -2 * log-likelihood: one concave and one convex in alpha."""
    variances = 1 + np.outer(alphas, shock)
    return np.log(variances).sum(axis=1), np.reciprocal(variances) @ scaled_squares


def _compute_cost_lower_bounds(
    scaled_squares: np.ndarray, shock: np.ndarray, num_alphas: int
) -> np.ndarray:
    """Compute cost lower bounds for the first ``num_alphas`` alphas from a few probe points.

    A concave function lies above its chords, and a convex one above their extensions. These bounds
    prune most of the grid without evaluating it, and never prune the optimal pair.
    """
    alphas = _PARAM_GRID[:num_alphas]
    probes = alphas[np.unique(np.minimum(_PROBE_INDICES, num_alphas - 1))]
    concave, convex = _compute_cost_terms(scaled_squares, shock, probes)
    left, right = probes[:-1, None], probes[1:, None]
    chords = convex[:-1, None] + np.diff(convex)[:, None] * (alphas - left) / (
        right - left
    )
    extensions = np.where((alphas <= left) | (alphas >= right), chords, 0)
    return np.interp(alphas, probes, concave) + extensions.max(axis=0, initial=0)
