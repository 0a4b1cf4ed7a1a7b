"""Quote conventions, carry and decomposition of currency returns into spot and carry components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.conventions import (
    DAYS_PER_YEAR,
    STANDARD_TENOR,
    TENOR_DAYS,
    TENOR_TRADING_DAYS,
    USD_PER_UNIT_CURRENCIES,
)
from tenorlake.functions.numeric import ColumnLike, as_column, is_valid_price

QUARTER_YEAR_FRACTION = 0.25


def tenor_calendar_days(tenor: ColumnLike) -> Column:
    """Map a tenor label to calendar days, or null for an unknown label."""
    return _map_lookup(TENOR_DAYS, tenor)


def tenor_trading_days(tenor: ColumnLike) -> Column:
    """Map a forward tenor label to trading days, or null for spot and unknown labels."""
    return _map_lookup(TENOR_TRADING_DAYS, tenor)


def tenor_label(tenor_days: ColumnLike) -> Column:
    """Map calendar days to a tenor label, or null if no tenor matches."""
    return _map_lookup({days: label for label, days in TENOR_DAYS.items()}, tenor_days)


def _map_lookup(mapping: dict, key: ColumnLike) -> Column:
    entries = ", ".join(repr(item) for entry in mapping.items() for item in entry)
    return F.try_element_at(F.expr(f"map({entries})"), as_column(key))


def quoted_as_usd_per_unit(currency: ColumnLike) -> Column:
    return as_column(currency).isin(*USD_PER_UNIT_CURRENCIES)


def units_per_usd(currency: ColumnLike, rate: ColumnLike) -> Column:
    """Convert a market-convention rate to currency units per USD. Inverting zero returns null."""
    rate = as_column(rate)
    return F.when(
        quoted_as_usd_per_unit(currency), F.try_divide(F.lit(1.0), rate)
    ).otherwise(rate)


def outright_forward(spot: ColumnLike, points: ColumnLike) -> Column:
    """Add forward points to spot, both in market convention. Points are in rate units, not pips."""
    return as_column(spot) + as_column(points)


def carry(spot: ColumnLike, forward: ColumnLike, tenor_days: ColumnLike) -> Column:
    """Compute the annualized log premium of forward over spot, both in units per USD.

    Returns null unless both rates are positive and finite and the tenor is nonzero.
    """
    spot = as_column(spot)
    forward = as_column(forward)
    annualized = F.try_divide(
        F.log(forward / spot) * DAYS_PER_YEAR, as_column(tenor_days)
    )
    return F.when(is_valid_price(spot) & is_valid_price(forward), annualized)


def market_carry(
    currency: ColumnLike, spot: ColumnLike, forward: ColumnLike, tenor_days: ColumnLike
) -> Column:
    """Compute :func:`carry` from market-convention rates. Inverting both only flips the sign."""
    sign = F.when(quoted_as_usd_per_unit(currency), -1).otherwise(1)
    return sign * carry(spot, forward, tenor_days)


def spot_return(spot_prev: ColumnLike, spot: ColumnLike) -> Column:
    """Compute the relative change in a currency's USD value from two rates in units per USD."""
    return F.try_divide(as_column(spot_prev), as_column(spot)) - 1


def carry_return(
    carry_prev: ColumnLike,
    carry_now: ColumnLike,
    n_days: ColumnLike = 1,
    trading_days: ColumnLike = TENOR_TRADING_DAYS[STANDARD_TENOR],
    year_fraction: ColumnLike = QUARTER_YEAR_FRACTION,
) -> Column:
    """Compute the return of a long-currency forward held for ``n_days``, excluding the spot move.

    The position earns the entry premium for the full tenor of ``trading_days``, less the current
    premium for the remaining days. ``year_fraction`` converts annualized carry to a premium. The
    return tables use 0.25 for every tenor; pass the tenor's own year fraction for exact accrual.
    """
    trading_days = as_column(trading_days)
    year_fraction = as_column(year_fraction)
    remaining_days = trading_days - as_column(n_days)
    entry_premium = as_column(carry_prev) * year_fraction
    exit_premium = as_column(carry_now) * year_fraction * remaining_days / trading_days
    return 1 - F.exp(exit_premium - entry_premium)
