"""Classify dates into calm and stressed market regimes.

Spark aggregates the return panel to one turbulence value per date. A two-state hidden Markov model
(HMM) is then fitted to that series, whose length is bounded by the calendar regardless of panel
size. Two states can be fitted to any data, so they are accepted only if they are well separated
and explain the series better than a baseline without regimes.

The series stays in Spark, grouped into blocks of dates. In each Baum-Welch iteration, a block emits
its transfer matrix and sufficient statistics for every pair of entry and exit states. Combining
these small summaries is exactly equivalent to a forward-backward pass over the whole series.
"""

import functools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tenorlake.conventions import MIN_VOLATILITY
from tenorlake.runtime import materialize

log = logging.getLogger(__name__)

# Cap each move at this multiple of the median move, so a bad quote is not mistaken for a crisis.
_MAX_MOVE = 8.0

# Fraction of dates to winsorize in each tail. Without this, the second state fits single-day
# outliers instead of sustained stress.
_TAIL_SHARE = 0.1

# Minimum ratio of median turbulence on stressed dates to median turbulence on calm dates.
_MIN_STRESS_RATIO = 1.15

_MIN_TURBULENCE = 0.05
_MIN_SPREAD = 0.05

# Early stopping: without regimes, convergence takes hundreds of iterations. After _TRIAL_STEPS,
# stop if _HOPEFUL_STEPS more iterations at the current rate would still not reach the BIC penalty.
_TRIAL_STEPS = 10
_HOPEFUL_STEPS = 50

_BLOCK_DAYS = 512
_SUMMARY = "block long, transfer array<double>, statistics array<double>, change double, gain double"
_LABELS = (
    "asof_dt date, currencies long, turbulence double, "
    "live_probability double, stress_probability double, gain double"
)


def compute_daily_turbulence(returns: DataFrame) -> DataFrame:
    """Compute each date's mean absolute spot move, scaled by each currency's median move.

    Pegged currencies carry no stress signal and are excluded, so turbulence can be null.
    """
    median_move = F.expr("percentile(abs(spot_return), 0.5)").over(
        Window.partitionBy("currency")
    )
    move = f"if(typical >= {MIN_VOLATILITY}, least(abs(spot_return) / typical, {_MAX_MOVE}), NULL)"
    return (
        returns.withColumn("typical", median_move)
        .groupBy("asof_dt")
        .agg(
            F.expr(f"count({move}) AS currencies"), F.expr(f"avg({move}) AS turbulence")
        )
    )


def label_regimes(returns: DataFrame, max_steps: int = 2_000) -> DataFrame:
    """Label each return date with its ``regime`` and smoothed ``stress_probability``.

    ``live_probability`` is the filtered estimate: it uses the same fitted model but only dates up
    to the current row. Without evidence of two regimes, every date is labelled calm. If the fit has
    not converged after ``max_steps``, ``converged`` is false and a warning is logged.
    """
    turbulence_df = materialize(compute_daily_turbulence(returns))
    labelled, converged = _estimate_stress_probabilities(turbulence_df, max_steps)
    if not converged:
        log.warning("the regime model has not converged in %d steps", max_steps)
    probability_cols = ("live_probability", "stress_probability")
    if labelled is None or not _has_distinct_regimes(labelled):
        labelled = turbulence_df.withColumns(
            dict.fromkeys(probability_cols, F.lit(0.0))
        )
    return labelled.select(
        *turbulence_df.columns,
        *probability_cols,
        F.expr("if(stress_probability > 0.5, 'stressed', 'calm') AS regime"),
        F.lit(converged).alias("converged"),
    )


@dataclass(frozen=True)
class _HmmParams:
    """HMM parameters. A shared variance keeps the stress probability monotonic in turbulence."""

    means: np.ndarray
    variance: float
    moves: np.ndarray


@dataclass(frozen=True)
class _HmmFit:
    """A model with the forward and backward messages at each block's boundaries (``edges``).

    ``totals`` holds one row of expected sufficient statistics per state: date count, non-null level
    count, sum of levels, sum of squared levels, and transition counts to each state.
    """

    model: _HmmParams
    edges: dict[int, tuple[np.ndarray, np.ndarray]]
    totals: np.ndarray


def _with_level(df: DataFrame) -> DataFrame:
    level = F.log(F.greatest("turbulence", F.lit(_MIN_TURBULENCE)))
    return df.withColumn("level", F.when(F.col("turbulence").isNotNull(), level))


def _has_distinct_regimes(labelled: DataFrame) -> bool:
    """Check that the states are well separated and outperform an i.i.d. mixture baseline."""
    n_obs, gain, gap = (
        _with_level(labelled)
        .selectExpr(
            "count(level)",
            "sum(gain)",
            "median(if(stress_probability > 0.5, level, NULL))"
            " - median(if(stress_probability > 0.5, NULL, level))",
        )
        .first()
    )
    return (
        gain > _bic_penalty(n_obs)
        and gap is not None
        and gap >= math.log(_MIN_STRESS_RATIO)
    )


def _bic_penalty(n_obs: float) -> float:
    """Return the BIC penalty for one extra mean and two transition probabilities."""
    return 1.5 * math.log(n_obs)


def _estimate_stress_probabilities(
    df: DataFrame, max_steps: int
) -> tuple[DataFrame | None, bool]:
    """Return the labelled dates (``None`` if turbulence barely varies) and a convergence flag."""
    series = _with_level(df)
    bounds = series.agg(F.percentile("level", [_TAIL_SHARE, 1 - _TAIL_SHARE])).first()[
        0
    ]
    if bounds is None or bounds[1] - bounds[0] < _MIN_SPREAD:
        return None, True
    clipped = F.least(F.greatest("level", F.lit(bounds[0])), F.lit(bounds[1]))
    series = series.withColumns(
        {
            "level": F.when(F.col("level").isNotNull(), clipped),
            "block": F.floor(F.nvl(F.unix_date("asof_dt"), F.lit(2**31)) / _BLOCK_DAYS),
        }
    )
    mean, variance, first_block = series.selectExpr(
        "avg(level)", "var_pop(level)", "min(block)"
    ).first()
    series = series.withColumn("opens", F.col("block") == first_block)
    levels = F.expr("sort_array(collect_list(struct(asof_dt, level))).level AS levels")
    blocks = materialize(series.groupBy("block", "opens").agg(levels))
    variance = max(variance, _MIN_SPREAD**2)
    means = mean + math.sqrt(variance) * np.array([-0.5, 1.0])
    initial_model = _HmmParams(means, variance, np.array([[0.98, 0.02], [0.05, 0.95]]))
    fit, converged = _run_baum_welch(blocks, initial_model, max_steps)
    labelled = series.groupBy("block").applyInArrow(
        lambda table: _label_block(table, fit), _LABELS
    )
    return materialize(labelled), converged


def _run_baum_welch(
    blocks: DataFrame, model: _HmmParams, max_steps: int
) -> tuple[_HmmFit, bool]:
    """Fit the HMM in one pass per iteration; each pass also measures the previous one's change."""

    def collect_summaries(model: _HmmParams, recent: list[_HmmFit]) -> list[Row]:
        summarize = functools.partial(_summarize_blocks, model, recent)
        return sorted(blocks.mapInArrow(summarize, _SUMMARY).collect())

    recent, summaries, gain = [], collect_summaries(model, []), 0.0
    for step in range(max_steps):
        fit = _combine_block_summaries(model, summaries)
        model, recent = _reestimate_params(fit.totals), [*recent[-1:], fit]
        summaries = collect_summaries(model, recent)
        prev_gain = gain
        gain = sum(summary.gain for summary in summaries)
        projected_gain = gain + _HOPEFUL_STEPS * max(gain - prev_gain, 0)
        stop_early = step >= _TRIAL_STEPS and projected_gain < _bic_penalty(
            fit.totals[:, 1].sum()
        )
        if stop_early or max(summary.change for summary in summaries) < 1e-5:
            return fit, True
    return fit, False


def _combine_block_summaries(model: _HmmParams, summaries: list[Row]) -> _HmmFit:
    transfers = np.reshape([summary.transfer for summary in summaries], (-1, 2, 2))
    statistics = np.reshape(
        [summary.statistics for summary in summaries], (-1, 2, 2, 2, 6)
    )
    prefix, suffix = _prefix_suffix_products(transfers)
    alphas = prefix[:-1].sum(axis=1)
    betas = suffix.sum(axis=2)
    evidence = np.einsum("bi,bij,bj->b", alphas, transfers, betas)
    totals = np.einsum("bi,bijsk,bj,b->sk", alphas, statistics, betas, 1 / evidence)
    boundary_messages = dict(
        zip((summary.block for summary in summaries), zip(alphas, betas))
    )
    return _HmmFit(model, boundary_messages, totals)


def _reestimate_params(totals: np.ndarray) -> _HmmParams:
    weights, sums, sum_squares = (totals + 1e-12 * totals.sum(axis=0)).T[1:4]
    means = sums / weights
    variance = max((sum_squares - means * sums).sum() / weights.sum(), _MIN_SPREAD**2)
    # The pseudocounts encode a prior that regimes last for weeks, which prevents rapid state
    # switching when the history is short.
    transition_counts = totals[:, 4:] + np.array([[20.0, 1.0], [1.0, 20.0]])
    return _HmmParams(means, variance, _normalize_weights(transition_counts))


def _summarize_blocks(
    model: _HmmParams, recent: list[_HmmFit], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarize each block under ``model``, with ``change`` and ``gain`` from ``recent`` fits."""
    for batch in batches:
        for row in batch.to_pylist():
            block, is_first, levels = (
                row["block"],
                row["opens"],
                np.array(row["levels"], float),
            )
            transfer, statistics = _compute_block_statistics(levels, is_first, model)
            results = [
                _run_forward_backward(levels, is_first, block, fit) for fit in recent
            ]
            posteriors = [0, 0, *(smoothed[:, 1] for _, smoothed, _ in results)]
            yield pa.record_batch(
                {
                    "block": [block],
                    "transfer": [transfer.ravel()],
                    "statistics": [statistics.ravel()],
                    "change": [float(np.max(np.abs(posteriors[-1] - posteriors[-2])))],
                    "gain": [sum((gains.sum() for *_, gains in results[-1:]), 0.0)],
                }
            )


def _compute_block_statistics(
    levels: np.ndarray, is_first: bool, model: _HmmParams
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a block's transfer matrix and sufficient statistics by entry and exit state."""
    steps = _transfer_matrices(_emission_likelihoods(levels, model), is_first, model)
    prefix, suffix = _prefix_suffix_products(steps)
    paths = _normalize_weights(
        np.einsum("tir,trs,tsj->tijrs", prefix[:-1], steps, suffix)
    )
    filled = np.nan_to_num(levels)
    terms = np.column_stack(
        [np.ones(len(levels)), ~np.isnan(levels), filled, filled**2]
    )
    moments = np.einsum("tijrs,tk->ijsk", paths, terms)
    return prefix[-1], np.concatenate(
        [moments, paths[int(is_first) :].sum(axis=0)], axis=3
    )


def _label_block(table: pa.Table, fit: _HmmFit) -> pa.Table:
    table, stress_idx = table.sort_by("asof_dt"), fit.model.means.argmax()
    is_first = table["opens"][0].as_py()
    block = table["block"][0].as_py()
    filtered, smoothed, gain = _run_forward_backward(
        table["level"].to_numpy(), is_first, block, fit
    )
    passthrough = {
        name: table[name] for name in ("asof_dt", "currencies", "turbulence")
    }
    labels = {
        "live_probability": filtered[:, stress_idx],
        "stress_probability": smoothed[:, stress_idx],
    }
    return pa.table(passthrough | labels | {"gain": gain})


def _run_forward_backward(
    levels: np.ndarray, is_first: bool, block: int, fit: _HmmFit
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return filtered and smoothed probabilities, and log-likelihood gain over i.i.d. states."""
    likelihoods, (alpha, beta) = (
        _emission_likelihoods(levels, fit.model),
        fit.edges[block],
    )
    steps = _transfer_matrices(likelihoods, is_first, fit.model)
    prefix, suffix = _prefix_suffix_products(steps)
    filtered = _normalize_weights(alpha @ prefix)
    evidence = np.einsum("tr,trs->t", filtered[:-1], steps)
    baseline = likelihoods @ fit.totals[:, 0] / fit.totals[:, 0].sum()
    return (
        filtered[1:],
        _normalize_weights(filtered[1:] * (suffix @ beta)),
        np.log(evidence / baseline),
    )


def _emission_likelihoods(levels: np.ndarray, model: _HmmParams) -> np.ndarray:
    """Return emission likelihoods relative to each date's best state. NaN favours neither."""
    neg_log_likelihood = np.nan_to_num(
        (levels[:, None] - model.means) ** 2 / (2 * model.variance)
    )
    return np.exp(neg_log_likelihood.min(axis=1)[:, None] - neg_log_likelihood)


def _transfer_matrices(
    likelihoods: np.ndarray, is_first: bool, model: _HmmParams
) -> np.ndarray:
    """Build each date's transfer matrix. The first date of the series uses a uniform prior."""
    steps = model.moves * likelihoods[:, None, :]
    if is_first:
        steps[0] = 0.5 * likelihoods[0]
    return steps


def _prefix_suffix_products(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix products of 0 to n matrices and exclusive suffix products, up to scale."""
    prefix = np.concatenate([[np.eye(2)], steps])
    suffix = np.concatenate([steps[1:], [np.eye(2)]])
    for stride in 1 << np.arange(len(steps).bit_length()):
        prefix[stride:] = _normalize_weights(prefix[:-stride] @ prefix[stride:])
        suffix[:-stride] = _normalize_weights(suffix[:-stride] @ suffix[stride:])
    return prefix, suffix


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    """Normalize each slice along the first axis to sum to one."""
    return weights / weights.sum(axis=tuple(range(1, weights.ndim)), keepdims=True)
