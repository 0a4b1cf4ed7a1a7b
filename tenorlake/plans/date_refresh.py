"""Refresh carry and returns for a DataFrame of dates, which need not be contiguous.

The list of dates is never collected to the driver. Reads join against it, so Spark can apply
dynamic partition pruning to the lake tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.operators.calendar import with_day_number, with_prev_next_dates
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.lookback import NEIGHBOUR_SEARCH_DAYS
from tenorlake.plans.returns import (
    get_panel_dates,
    panel_returns,
    build_spot_carry_panel,
)
from tenorlake.runtime import materialize, materialize_all
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN


def refresh_dates(lake: Lake, dates: DataFrame) -> None:
    """Recompute three-month carry and daily returns for each ``asof_dt`` in ``dates``.

    A date's rates also affect the returns of the next calendar entry, so those are recomputed too.
    Returns on all these dates match a full rebuild: any that can no longer be computed are deleted.
    Null dates, duplicate dates and dates without rates are safe to pass.
    """
    rates_table, carry_table, returns_table = map(
        lake.table, (EXCHANGE_RATE, FX_CARRY, FX_RETURN)
    )
    requested_dates = materialize(_distinct_dates(dates, "CAST(asof_dt AS DATE)"))
    carry_table.merge(carry_from_rates(rates_table.read_on(requested_dates)))
    adjacent_dates = find_adjacent_dates(lake, requested_dates)
    affected_dates, input_dates = materialize_all(
        _distinct_dates(adjacent_dates, "asof_dt, next_dt"),
        _distinct_dates(adjacent_dates, "prev_dt, asof_dt, next_dt"),
    )
    panel = build_spot_carry_panel(
        rates_table.read_on(input_dates), carry_table.read_on(input_dates)
    )
    returns = panel_returns(panel, with_day_number(input_dates)).join(
        F.broadcast(affected_dates), "asof_dt", "semi"
    )
    returns_table.merge(
        returns,
        delete=(
            returns_table.read_on(affected_dates) if returns_table.exists() else None
        ),
    )


def find_adjacent_dates(lake: Lake, dates: DataFrame) -> DataFrame:
    """Return ``asof_dt, prev_dt, next_dt`` for the materialized ``dates`` that are on the calendar.

    The search starts with the days around each date. The remaining history in a given direction is
    scanned only if a date borders a longer gap or an end of the calendar.
    """
    tables = [lake.table(spec) for spec in (EXCHANGE_RATE, FX_CARRY)]
    offsets = range(-NEIGHBOUR_SEARCH_DAYS, NEIGHBOUR_SEARCH_DAYS + 1)
    nearby_dates = _distinct_dates(
        dates, ", ".join(f"asof_dt + {offset}" for offset in offsets)
    )
    calendar = materialize(
        get_panel_dates(*(table.read_on(nearby_dates) for table in tables))
    )

    def get_neighbours(calendar_dates: DataFrame) -> DataFrame:
        adjacent_dates = with_prev_next_dates(
            calendar_dates.select("asof_dt").distinct()
        )
        return adjacent_dates.join(F.broadcast(dates), "asof_dt", "semi")

    def is_outside_search_range(neighbour_col: str) -> str:
        return f"(abs(datediff(asof_dt, {neighbour_col})) <= {NEIGHBOUR_SEARCH_DAYS}) IS NOT TRUE"

    fallback_bounds = get_neighbours(calendar).selectExpr(
        f"max(asof_dt) FILTER (WHERE {is_outside_search_range('prev_dt')}) AS end",
        f"min(asof_dt) FILTER (WHERE {is_outside_search_range('next_dt')}) AS start",
    )
    for bound_name, bound in fallback_bounds.first().asDict().items():
        if bound is not None:
            history_dfs = (table.read(**{bound_name: bound}) for table in tables)
            calendar = calendar.unionByName(get_panel_dates(*history_dfs))
    return materialize(get_neighbours(calendar))


def _distinct_dates(df: DataFrame, date_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"explode(array_compact(array({date_exprs}))) AS asof_dt"
    ).distinct()
