"""Find the calendar entries around given dates without scanning a lake's full history.

Adjacent entries are almost always a few days apart, so the search starts with a narrow date range
and widens only if it finds too few entries.
"""

import bisect
import datetime as dt
from collections.abc import Collection

from tenorlake.conventions import STANDARD_DAYS
from tenorlake.operators.selection import Currencies, add_days, collect_dates
from tenorlake.plans.returns import get_panel_dates
from tenorlake.sources.lake import Lake
from tenorlake.sources.readers import read_slice
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY

# Longer than any typical gap caused by weekends and holidays.
NEIGHBOUR_SEARCH_DAYS = 7


def collect_calendar_dates(
    lake: Lake,
    start: dt.date | None,
    end: dt.date | None,
    currencies: Currencies | None = None,
    tenor_days: int = STANDARD_DAYS,
) -> list[dt.date]:
    """Collect the dates on the returns calendar from ``start`` to ``end``, inclusive."""
    rates = read_slice(lake, EXCHANGE_RATE, start, end, currencies)
    carry = read_slice(lake, FX_CARRY, start, end, currencies)
    return collect_dates(get_panel_dates(rates, carry, [tenor_days]))


def estimate_warm_up_days(n_days: int = 1) -> int:
    """Estimate the lookback in days to cover ``n_days`` calendar entries, assuming no long gaps."""
    return 2 * n_days + NEIGHBOUR_SEARCH_DAYS


def find_warm_up_start(
    lake: Lake,
    start: dt.date,
    n_days: int = 1,
    currencies: Currencies | None = None,
    tenor_days: int = STANDARD_DAYS,
) -> dt.date:
    """Return the first date to read to include ``n_days`` calendar entries before ``start``."""
    lookback_days = estimate_warm_up_days(n_days)
    while True:
        search_start = add_days(start, -lookback_days)
        prior_dates = collect_calendar_dates(
            lake, search_start, add_days(start, -1), currencies, tenor_days
        )
        if len(prior_dates) >= n_days:
            return prior_dates[-n_days]
        if search_start == dt.date.min:
            return search_start
        lookback_days *= 100


def find_restatement_dates(
    lake: Lake, corrected_dates: Collection[dt.date], known: Collection[dt.date] = ()
) -> tuple[set[dt.date], set[dt.date]]:
    """Return the dates whose returns need restating and the input dates needed to recompute them.

    A corrected date affects itself and the next calendar entry, and each of those depends on the
    preceding entry. Dates in ``known`` are assumed to be on the calendar and need no lookup.
    """
    calendar = _collect_calendar_around(lake, corrected_dates, known)
    indices = [index for index, date in enumerate(calendar) if date in corrected_dates]
    affected_dates = {date for index in indices for date in calendar[index : index + 2]}
    return affected_dates, affected_dates | {
        calendar[index - 1] for index in indices if index
    }


def _collect_calendar_around(
    lake: Lake, dates: Collection[dt.date], known: Collection[dt.date]
) -> list[dt.date]:
    """Collect a sorted calendar subset with both neighbours of each calendar entry in ``dates``."""
    offsets = range(-NEIGHBOUR_SEARCH_DAYS, NEIGHBOUR_SEARCH_DAYS + 1)
    nearby_dates = {
        add_days(date, offset) for date in dates for offset in offsets
    }.difference(known)
    rates, carry = (
        lake.table(spec).read_dates(nearby_dates) for spec in (EXCHANGE_RATE, FX_CARRY)
    )
    calendar = sorted({*known, *collect_dates(get_panel_dates(rates, carry))})

    def has_single_entry(start: dt.date, end: dt.date) -> bool:
        return (
            bisect.bisect_right(calendar, end) - bisect.bisect_left(calendar, start)
            == 1
        )

    target_dates = [date for date in calendar if date in dates]
    missing_prev = [
        date
        for date in target_dates
        if has_single_entry(add_days(date, -NEIGHBOUR_SEARCH_DAYS), date)
    ]
    missing_next = [
        date
        for date in target_dates
        if has_single_entry(date, add_days(date, NEIGHBOUR_SEARCH_DAYS))
    ]
    earlier_dates = (
        collect_calendar_dates(lake, None, missing_prev[-1]) if missing_prev else []
    )
    later_dates = (
        collect_calendar_dates(lake, missing_next[0], None) if missing_next else []
    )
    return sorted({*earlier_dates, *calendar, *later_dates})
