"""Information coefficients: rank correlations between signals and forward returns."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tenorlake.analytics.performance import growth_factor
from tenorlake.analytics.signals import compute_trailing_features
from tenorlake.functions.numeric import is_finite
from tenorlake.operators.series import leading_aggregate
from tenorlake.plans.returns import STANDARD_HORIZONS

SIGNALS = ("momentum_21", "momentum_65", "carry_to_risk", "carry")

_COEFFICIENT_SCHEMA = pa.schema(
    {
        "asof_dt": pa.date32(),
        "signal": pa.string(),
        "horizon": pa.int32(),
        "currencies": pa.int64(),
        "rank_ic": pa.float64(),
    }
)
# Round values to this many decimals so that floating-point noise does not break true ties.
_DECIMALS = 10


def unpivot_signals(returns: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot signals to ``signal, value`` rows with ``extra_cols``, dropping non-finite values."""
    signals = _stack_columns(SIGNALS, SIGNALS).alias("signal", "value")
    stacked = _with_signals(returns, *extra_cols).select(
        "asof_dt", "currency", *extra_cols, signals
    )
    return stacked.where(is_finite("value"))


def compute_information_coefficients(
    returns: DataFrame,
    horizons: Sequence[int] = STANDARD_HORIZONS,
    min_currencies: int = 3,
) -> DataFrame:
    """Compute each signal's Spearman correlation with forward returns, per date and horizon.

    The forward return is the compounded total return over a currency's next ``horizon`` rows. Ties
    get their average rank, and ``rank_ic`` is null if either side is constant.

    Rows are shuffled by date once, in wide format, and signals are paired with forward returns only
    after the shuffle. A task holds one date in memory at a time: a few values per currency.
    """
    forward_returns = {
        f"after_{days}": leading_aggregate(growth_factor("total_return"), days) - 1
        for days in horizons
    }
    rounded = {
        name: F.round(column, _DECIMALS) for name, column in forward_returns.items()
    }
    features = _with_signals(returns.withColumns(rounded), *forward_returns)

    def compute_daily_ic(group: pa.Table) -> pa.Table:
        date, records = group["asof_dt"][0].as_py(), []
        for signal, horizon in itertools.product(SIGNALS, horizons):
            values = group[signal].to_numpy()
            targets = group[f"after_{horizon}"].to_numpy()
            valid = np.isfinite(values) & np.isfinite(targets)
            if (count := int(valid.sum())) >= max(min_currencies, 1):
                row = (
                    date,
                    signal,
                    horizon,
                    count,
                    _rank_correlation(values[valid], targets[valid]),
                )
                records.append(dict(zip(_COEFFICIENT_SCHEMA.names, row)))
        return pa.Table.from_pylist(records, _COEFFICIENT_SCHEMA)

    by_date = features.select("asof_dt", *SIGNALS, *forward_returns).groupBy("asof_dt")
    return by_date.applyInArrow(
        compute_daily_ic, from_arrow_schema(_COEFFICIENT_SCHEMA)
    )


def _with_signals(returns: DataFrame, *extra_cols: str) -> DataFrame:
    features = compute_trailing_features(returns, "carry", *extra_cols)
    return features.withColumns({name: F.round(name, _DECIMALS) for name in SIGNALS})


def _rank_correlation(left: np.ndarray, right: np.ndarray) -> float | None:
    left = _centred_ranks(left)
    right = _centred_ranks(right)
    denominator = math.sqrt((left @ left) * (right @ right))
    return max(-1.0, min(1.0, left @ right / denominator)) if denominator else None


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    """Return mean-centred ranks, giving ties their average rank."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts + len(values)) / 2)[inverse]


def _stack_columns(labels: Sequence, columns: Sequence[str]) -> Column:
    args = [
        arg
        for label, name in zip(labels, columns)
        for arg in (F.lit(label), F.col(name))
    ]
    return F.stack(F.lit(len(labels)), *args)
