"""Compute returns from spot and carry. A positive return is a gain on a long currency position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import (
    SPOT_DAYS,
    STANDARD_DAYS,
    STANDARD_TENOR,
    TENOR_TRADING_DAYS,
    validate_tenor,
    forward_days,
)
from tenorlake.functions.pricing import (
    carry_return,
    spot_return,
    tenor_label,
    tenor_trading_days,
)
from tenorlake.functions.rules import first_failed_rule, passes_all_rules
from tenorlake.operators.calendar import (
    currency_date_window,
    calendar_lag,
    join_calendar,
    lag_panel,
    with_day_number,
    find_paired_dates,
    with_prev_next_dates,
)
from tenorlake.operators.reshape import pivot_tenors
from tenorlake.operators.selection import HAS_PANEL_KEY, filter_tenors, spot_rows
from tenorlake.tables import PANEL_KEY, RATE_KEY

RETURN_COMPONENTS = ("spot_return", "carry_return", "total_return")
STANDARD_HORIZONS = (1, 5, 21)

# Validation rules that a row must pass to produce a return, keyed by failure reason.
RETURN_CONDITIONS = {
    "bad_spot": "spot > 0 AND spot < double('Infinity')",
    "bad_carry": "abs(carry) < double('Infinity')",
    "bad_prior": "spot_prev > 0 AND spot_prev < double('Infinity')"
    " AND abs(carry_prev) < double('Infinity')",
    "overflow": "abs(total_return) < double('Infinity')",
}
# The same rules extended to every dated spot row, in order of reporting priority.
DROP_REASONS = {
    "no_carry_row": "has_carry",
    "bad_spot": RETURN_CONDITIONS["bad_spot"],
    "bad_carry": RETURN_CONDITIONS["bad_carry"],
    "first_date": "day_no > 1",
    "no_prior_row": "prior IS NOT NULL",
    "bad_prior": RETURN_CONDITIONS["bad_prior"],
    "overflow": RETURN_CONDITIONS["overflow"],
}


def _union_spot_and_carry(
    rates: DataFrame, carry: DataFrame, tenor_days: Sequence[int]
) -> DataFrame:
    """Union spots and the given tenors' carry into a long-format table with a ``value`` column."""
    spots = rates.filter(f"{HAS_PANEL_KEY} AND tenor_days = {SPOT_DAYS}")
    carry = carry.filter(f"tenor_days IN ({', '.join(map(str, tenor_days))})")
    return spots.selectExpr(*RATE_KEY, "units_per_usd AS value").unionByName(
        carry.selectExpr(*RATE_KEY, "carry AS value")
    )


def join_spot_with_carry(
    rates: DataFrame, carry: DataFrame, tenor_days: Sequence[int] = (STANDARD_DAYS,)
) -> DataFrame:
    """Return each dated ``spot`` once per tenor, with ``has_carry`` and that tenor's ``carry``.

    This is equivalent to a left join, performed on data partitioned by currency. The lag and all
    downstream per-currency operations reuse that partitioning, so the rows are shuffled only once.
    """
    pivot_cols = {"spot": SPOT_DAYS} | {f"carry_{days}": days for days in tenor_days}
    pivoted_df = pivot_tenors(
        _union_spot_and_carry(rates, carry, tenor_days).repartition("currency"),
        "value",
        pivot_cols,
    )
    stack_args = ", ".join(
        f"{days}, has_carry_{days}, carry_{days}" for days in tenor_days
    )
    return pivoted_df.filter("has_spot").selectExpr(
        *PANEL_KEY,
        "spot",
        f"stack({len(tenor_days)}, {stack_args}) AS (tenor_days, has_carry, carry)",
    )


def build_spot_carry_panel(
    rates: DataFrame, carry: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Inner join spot and carry into ``asof_dt, currency, spot, carry``, keeping null values.

    With ``bucketed``, the tables of a currency store are sort-merge joined bucket by bucket. This
    avoids a shuffle and preserves the partitioning and sort order required by the lag.
    """
    if bucketed:
        standard_carry = filter_tenors(carry, STANDARD_DAYS).hint("merge")
        joined_df = spot_rows(rates).join(standard_carry, ["currency", "asof_dt"])
    else:
        joined_df = join_spot_with_carry(rates, carry).filter("has_carry")
    return joined_df.selectExpr(*PANEL_KEY, "spot", "carry")


def get_panel_dates(
    rates: DataFrame, carry: DataFrame, tenor_days: Sequence[int] = (STANDARD_DAYS,)
) -> DataFrame:
    """Return each tenor's distinct panel dates as ``tenor_days, asof_dt``, reading only keys."""
    is_spot = f"tenor_days = {SPOT_DAYS}"
    predicate_pairs = {
        f"on_{days}": (is_spot, f"tenor_days = {days}") for days in tenor_days
    }
    stack_args = ", ".join(f"{days}, on_{days}" for days in tenor_days)
    unpivoted_df = find_paired_dates(
        _union_spot_and_carry(rates, carry, tenor_days), predicate_pairs
    ).selectExpr(
        f"stack({len(tenor_days)}, {stack_args}) AS (tenor_days, paired)", "asof_dt"
    )
    return unpivoted_df.filter("paired").drop("paired")


def build_returns_calendar(rates: DataFrame, carry: DataFrame) -> DataFrame:
    """Build the calendar of dates observed in :func:`build_spot_carry_panel`."""
    return with_day_number(get_panel_dates(rates, carry).drop("tenor_days"))


def with_returns(
    lagged_df: DataFrame, n_days: int | Column = 1, tenor: str | Column = STANDARD_TENOR
) -> DataFrame:
    """Add the three return columns to rows with ``spot``, ``carry`` and their ``_prev`` values.

    An unknown tenor label raises ``ValueError`` if passed as a string, or yields nulls in a column.
    """
    if isinstance(tenor, str):
        trading_days = TENOR_TRADING_DAYS[validate_tenor(tenor)]
    else:
        trading_days = tenor_trading_days(tenor)
    components = {
        "spot_return": spot_return("spot_prev", "spot"),
        "carry_return": carry_return("carry_prev", "carry", n_days, trading_days),
    }
    return lagged_df.withColumns(components).selectExpr(
        "*", "spot_return + carry_return AS total_return"
    )


def drop_incomplete_returns(returns: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_returns` to rows with valid inputs and finite results."""
    return returns.filter(passes_all_rules(RETURN_CONDITIONS))


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("asof_dt"))


def panel_returns(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute one-day returns on a three-month forward, as returns table rows plus ``carry``."""
    returns = drop_incomplete_returns(
        with_returns(lag_panel(panel, ["spot", "carry"], calendar=calendar))
    )
    return with_year(returns).selectExpr(
        *PANEL_KEY, *RETURN_COMPONENTS, "year", "carry"
    )


def compute_daily_returns(
    rates: DataFrame, carry: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Compute :func:`panel_returns` on the calendar shared by all currencies in the two tables.

    A currency missing on a calendar date has no return for that date or the next one.
    """
    return panel_returns(
        build_spot_carry_panel(rates, carry, bucketed),
        build_returns_calendar(rates, carry),
    )


def compute_returns_with_drop_reasons(rates: DataFrame, carry: DataFrame) -> DataFrame:
    """Compute returns for every dated spot row, with its first failed rule in ``reason``.

    Rows with a null ``reason`` are those produced by :func:`compute_daily_returns`.
    """
    numbered_df = join_calendar(
        join_spot_with_carry(rates, carry), build_returns_calendar(rates, carry)
    )
    prior = calendar_lag(F.struct("spot", "carry"), per=["has_carry"])
    lagged_df = numbered_df.withColumn("prior", prior).selectExpr(
        "*", "prior.spot AS spot_prev", "prior.carry AS carry_prev"
    )
    reason = first_failed_rule(DROP_REASONS).alias("reason")
    return with_year(with_returns(lagged_df)).select(
        *PANEL_KEY, *RETURN_COMPONENTS, "year", reason
    )


def horizon_returns(
    rates: DataFrame,
    carry: DataFrame,
    tenors: Sequence[str] = tuple(TENOR_TRADING_DAYS),
    horizons: Sequence[int] = STANDARD_HORIZONS,
) -> DataFrame:
    """Compute returns for each forward tenor and horizon, counting days on that tenor's calendar.

    All tenors and horizons share one shuffle and one sort.
    """
    if not tenors or not horizons:
        raise ValueError("at least one tenor and one horizon are needed")
    tenor_days = sorted({forward_days(tenor) for tenor in tenors})
    partition_cols = ["tenor_days"]
    panel = join_spot_with_carry(rates, carry, tenor_days).filter("has_carry")
    calendars = with_day_number(
        get_panel_dates(rates, carry, tenor_days), partition_cols
    )
    numbered_df = join_calendar(panel, calendars, partition_cols)
    lag_structs = [
        F.struct(
            F.lit(n_days).alias("n_days"),
            calendar_lag("spot", n_days, partition_cols, "day_no").alias("spot_prev"),
            calendar_lag("carry", n_days, partition_cols, "day_no").alias("carry_prev"),
        )
        for n_days in sorted(set(horizons))
    ]
    columns = {"openings": F.array(*lag_structs), "tenor": tenor_label("tenor_days")}
    lagged_df = numbered_df.withColumns(columns).select("*", F.inline("openings"))
    returns = drop_incomplete_returns(
        with_returns(lagged_df, F.col("n_days"), F.col("tenor"))
    )
    return returns.select(*PANEL_KEY, "tenor", "n_days", *RETURN_COMPONENTS)


def build_calendar_report(rates: DataFrame, carry: DataFrame) -> DataFrame:
    """Count the currencies on each calendar date and those also present on the previous date.

    Sparse dates are costly: every missing currency also loses its return on the next date.
    """
    last_seen_dt = F.lag("asof_dt").over(currency_date_window())
    panel = build_spot_carry_panel(rates, carry).withColumn("seen_dt", last_seen_dt)
    return (
        join_calendar(panel, with_prev_next_dates(build_returns_calendar(rates, carry)))
        .groupBy("asof_dt", "day_no", "prev_dt")
        .agg(
            F.expr("count(*) AS currencies"),
            F.expr("count_if(seen_dt = prev_dt) AS continuing"),
        )
    )
