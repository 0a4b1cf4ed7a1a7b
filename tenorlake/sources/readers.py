"""Read stored spot, forward and carry series in long format or as a date-by-currency matrix.

Date bounds are inclusive and optional, and rows with a null date are always excluded.
``currencies=None`` selects all currencies and an empty list selects none. Values are returned as
stored, without filling or cleaning. A lake is efficient for reading a few dates, and a bucketed
currency store for reading the full history of a few currencies.
"""

from pyspark.sql import DataFrame

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.operators.reshape import pivot_currencies
from tenorlake.operators.selection import (
    Currencies,
    DateLike,
    Tenors,
    as_list,
    filter_currencies,
    filter_tenors,
    select_quote_convention,
    filter_date_range,
)
from tenorlake.sources.by_currency import BucketedCurrencyStore
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, TableSpec


def read_slice(
    lake: Lake | BucketedCurrencyStore,
    spec: TableSpec,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
) -> DataFrame:
    """Read a daily table filtered by date and currency, pruning partitions outside the range."""
    return filter_currencies(filter_date_range(lake.read(spec, start, end)), currencies)


def read_spot(
    lake: Lake | BucketedCurrencyStore,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    *,
    units_per_usd: bool = True,
    pivot: bool = False,
) -> DataFrame:
    """Return ``asof_dt, currency, spot`` in units per USD (default) or in market convention."""
    rates_df = filter_tenors(
        read_slice(lake, EXCHANGE_RATE, start, end, currencies), SPOT_DAYS
    )
    spot_df = select_quote_convention(rates_df, "spot", units_per_usd).drop(
        "tenor_days"
    )
    return pivot_currencies(spot_df, "spot", currencies) if pivot else spot_df


def read_forward(
    lake: Lake | BucketedCurrencyStore,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    tenor_days: Tenors | None = None,
    *,
    units_per_usd: bool = True,
    pivot: bool = False,
) -> DataFrame:
    """Return ``asof_dt, currency, tenor_days, forward``, by default for all tenors including spot.

    The ``tenor_days`` column is dropped when a single tenor is requested. Pivoting fails if there
    is more than one tenor for the same date and currency.
    """
    tenors = as_list(tenor_days)
    rates_df = filter_tenors(
        read_slice(lake, EXCHANGE_RATE, start, end, currencies), tenors
    )
    forward_df = select_quote_convention(rates_df, "forward", units_per_usd)
    if tenors is not None and len(tenors) == 1:
        forward_df = forward_df.drop("tenor_days")
    return pivot_currencies(forward_df, "forward", currencies) if pivot else forward_df


def read_carry(
    lake: Lake | BucketedCurrencyStore,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    tenor_days: int = STANDARD_DAYS,
    *,
    pivot: bool = False,
) -> DataFrame:
    """Return ``asof_dt, currency, carry`` for a single tenor."""
    stored_df = filter_tenors(
        read_slice(lake, FX_CARRY, start, end, currencies), [tenor_days]
    )
    carry_df = stored_df.drop("tenor_days")
    return pivot_currencies(carry_df, "carry", currencies) if pivot else carry_df
