"""Restate carry and returns after rate corrections, recomputing only the affected rows."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.operators.calendar import (
    calendar_from_dates,
    join_calendar,
    with_prev_next_dates,
)
from tenorlake.operators.keyed import anti_join_on_key
from tenorlake.operators.selection import (
    HAS_PANEL_KEY,
    collect_dates,
    filter_tenors,
    spot_rows,
)
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.lookback import find_restatement_dates
from tenorlake.plans.returns import (
    get_panel_dates,
    panel_returns,
    build_spot_carry_panel,
)
from tenorlake.runtime import materialize
from tenorlake.sources.lake import Lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    PANEL_KEY,
    RATE_KEY,
    TableSpec,
)


def restate_carry_and_returns(lake: Lake, changed_rates: DataFrame) -> None:
    """Update three-month carry and daily returns after ``changed_rates`` have been merged.

    A change affects its own currency on its date and on the next calendar entry. If it adds a date
    to the calendar, it also affects every currency on the following entry. Affected returns that
    can no longer be computed are deleted, matching a full rebuild.
    """
    tenor_days = [SPOT_DAYS, STANDARD_DAYS]
    changed_keys = filter_tenors(changed_rates, tenor_days).filter(HAS_PANEL_KEY)
    changed_keys = materialize(changed_keys.select(*PANEL_KEY).distinct())
    corrected_dates = set(collect_dates(changed_keys))
    if not corrected_dates:
        return
    quotes = filter_tenors(
        _read_rows_for_keys(lake, EXCHANGE_RATE, corrected_dates, changed_keys),
        tenor_days,
    )
    # Materialize so that each side of the forward-spot join does not rescan the corrected dates.
    quotes = materialize(quotes.select(*RATE_KEY, "units_per_usd"))
    lake.table(FX_CARRY).merge(carry_from_rates(quotes))
    existing_dates = _find_existing_calendar_dates(lake, corrected_dates, changed_keys)
    _, required_dates = find_restatement_dates(
        lake, corrected_dates, known=existing_dates
    )
    calendar = calendar_from_dates(lake.spark, required_dates)
    adjacent_dates = with_prev_next_dates(calendar)
    same_currency_keys = changed_keys.join(
        F.broadcast(adjacent_dates), "asof_dt"
    ).selectExpr(
        "explode(array_compact(array(asof_dt, next_dt))) AS asof_dt", "currency"
    )
    new_dates = corrected_dates - existing_dates
    sorted_dates = sorted(required_dates)
    dates_after_new = [
        next_date
        for date, next_date in zip(sorted_dates, sorted_dates[1:])
        if date in new_dates
    ]
    all_currency_keys = spot_rows(
        lake.table(EXCHANGE_RATE).read_dates(dates_after_new)
    ).select(*PANEL_KEY)
    affected_keys = materialize(
        same_currency_keys.unionByName(all_currency_keys).distinct()
    )
    lookup_keys = join_calendar(affected_keys, adjacent_dates).selectExpr(
        "explode(array(asof_dt, prev_dt)) AS asof_dt", "currency"
    )
    rates, carry = (
        _read_rows_for_keys(lake, spec, required_dates, lookup_keys)
        for spec in (EXCHANGE_RATE, FX_CARRY)
    )
    returns = panel_returns(build_spot_carry_panel(rates, carry), calendar)
    lake.table(FX_RETURN).merge(
        returns.join(affected_keys, list(PANEL_KEY), "left_semi"), delete=affected_keys
    )


def _read_rows_for_keys(
    lake: Lake, spec: TableSpec, dates: Collection[dt.date], keys: DataFrame
) -> DataFrame:
    return lake.table(spec).read_dates(dates).join(keys, list(PANEL_KEY), "left_semi")


def _find_existing_calendar_dates(
    lake: Lake, dates: Collection[dt.date], keys: DataFrame
) -> set[dt.date]:
    """Return the ``dates`` that are already on the calendar without the rows matching ``keys``."""
    rates, carry = (
        lake.table(spec).read_dates(dates) for spec in (EXCHANGE_RATE, FX_CARRY)
    )
    return set(
        collect_dates(get_panel_dates(anti_join_on_key(rates, keys, PANEL_KEY), carry))
    )
