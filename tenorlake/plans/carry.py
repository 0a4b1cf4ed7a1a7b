"""Compute carry from spot and forward rates."""

from pyspark.sql import DataFrame

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.functions.pricing import carry
from tenorlake.operators.reshape import pivot_tenors
from tenorlake.operators.selection import (
    HAS_PANEL_KEY,
    Tenors,
    filter_tenors,
    select_quote_convention,
    spot_rows,
)
from tenorlake.tables import PANEL_KEY, RATE_KEY


def join_forward_spot(
    rates: DataFrame, tenor_days: Tenors | None = STANDARD_DAYS
) -> DataFrame:
    """Left join each ``forward`` with non-null keys to that day's ``spot``, in units per USD."""
    forwards = filter_tenors(rates, tenor_days).filter(
        f"{HAS_PANEL_KEY} AND tenor_days > 0"
    )
    return select_quote_convention(forwards, "forward").join(
        spot_rows(rates), list(PANEL_KEY), "left"
    )


def carry_from_rates(
    rates: DataFrame, tenor_days: Tenors | None = STANDARD_DAYS
) -> DataFrame:
    """Compute carry for forwards with non-null keys at the given tenors, or all if ``None``.

    A forward with a missing or invalid rate or spot is kept, with null carry.
    """
    premium = carry("spot", "forward", "tenor_days").alias("carry")
    return join_forward_spot(rates, tenor_days).select(*RATE_KEY, premium)


def pivot_spot_and_forward(rates: DataFrame) -> DataFrame:
    """Pivot rates into ``spot`` and three-month ``forward`` columns in a single scan."""
    legs = rates.filter(
        f"{HAS_PANEL_KEY} AND tenor_days IN ({SPOT_DAYS}, {STANDARD_DAYS})"
    )
    return pivot_tenors(
        legs, "units_per_usd", {"spot": SPOT_DAYS, "forward": STANDARD_DAYS}
    )


def panel_from_rates(rates: DataFrame) -> DataFrame:
    """Return ``asof_dt, currency, spot, carry`` where both a spot and a three-month row exist."""
    premium = carry("spot", "forward", STANDARD_DAYS).alias("carry")
    paired_rates = pivot_spot_and_forward(rates).filter("has_spot AND has_forward")
    return paired_rates.select(*PANEL_KEY, "spot", premium)
