"""Detect gaps, stale quotes and outliers in daily spot history, and forward-fill gaps.

A spot is valid if it has a date and is positive and finite. The calendar consists of the dates of
all spot rows, valid or not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.numeric import is_valid_price
from tenorlake.operators.calendar import (
    currency_date_window,
    fill_forward,
    join_calendar,
    observed_calendar,
    with_prev_next_dates,
)
from tenorlake.operators.selection import spot_rows, filter_valid_spots
from tenorlake.operators.series import running_aggregate, with_local_median
from tenorlake.sources.lake import Lake
from tenorlake.tables import EXCHANGE_RATE, FILLED_SPOT

OUTLIER_WINDOW_RADIUS = 5
OUTLIER_THRESHOLD = 0.04


def find_gaps(rates: DataFrame) -> DataFrame:
    """Return each run of missing calendar dates between two valid spots of a currency.

    ``absent_days`` counts the ``missing_days`` that have no row at all.
    """
    spots = spot_rows(rates)
    window = currency_date_window()
    valid = (
        join_calendar(spots, with_prev_next_dates(observed_calendar(spots)))
        .withColumn("row_no", F.row_number().over(window))
        .filter(is_valid_price("spot"))
        .withColumn(
            "last_valid", F.lag(F.struct("day_no", "row_no", "next_dt")).over(window)
        )
    )
    return valid.filter("day_no - last_valid.day_no > 1").selectExpr(
        "currency",
        "last_valid.next_dt AS gap_start",
        "prev_dt AS gap_end",
        "bigint(day_no - last_valid.day_no - 1) AS missing_days",
        "bigint((day_no - last_valid.day_no) - (row_no - last_valid.row_no)) AS absent_days",
    )


def find_stale_runs(rates: DataFrame, min_observations: int = 3) -> DataFrame:
    """Return runs of unchanged valid spots; a run is ``ongoing`` if it includes the latest spot."""
    window = currency_date_window()
    adjacent_spots = {
        "before": F.lag("spot").over(window),
        "after": F.lead("spot").over(window),
    }
    return (
        filter_valid_spots(rates)
        .withColumns(adjacent_spots)
        .withColumn("run_no", running_aggregate(F.expr("count_if(spot != before)")))
        .filter(f"spot IN (before, after) OR {min_observations} <= 1")
        .groupBy("currency", "run_no")
        .agg(
            F.expr("min(asof_dt) AS run_start"),
            F.expr("max(asof_dt) AS run_end"),
            F.expr("count(*) AS observations"),
            F.expr("max(spot) AS spot"),
            F.expr("bool_or(after IS NULL) AS ongoing"),
        )
        .filter(f"observations >= {min_observations}")
        .drop("run_no")
    )


def flag_spot_outliers(
    rates: DataFrame,
    radius: int = OUTLIER_WINDOW_RADIUS,
    max_deviation: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return valid spots with their ``local_median``, log ``deviation`` and ``is_outlier`` flag."""
    deviations = with_local_median(
        filter_valid_spots(rates), "spot", radius
    ).selectExpr("*", "ln(try_divide(spot, local_median)) AS deviation")
    is_outlier = F.expr(f"neighbours >= 3 AND abs(deviation) > {max_deviation}D")
    return deviations.withColumn("is_outlier", is_outlier).drop("neighbours")


def find_outliers(
    rates: DataFrame,
    radius: int = OUTLIER_WINDOW_RADIUS,
    max_deviation: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return valid spots whose log distance from the local median exceeds ``max_deviation``."""
    return (
        flag_spot_outliers(rates, radius, max_deviation)
        .filter("is_outlier")
        .drop("is_outlier")
    )


def fill_gaps(rates: DataFrame, max_age: int = 5) -> DataFrame:
    """Return one row per calendar date between each currency's first and last valid spot.

    Missing spots are forward-filled for at most ``max_age`` calendar entries.
    """
    filled = fill_forward(
        filter_valid_spots(rates), observed_calendar(spot_rows(rates))
    )
    return filled.selectExpr(
        "asof_dt",
        "currency",
        f"if(age <= {max_age}, spot, NULL) AS spot",
        "source_dt",
        "age",
    )


def build_filled_spot(lake: Lake, max_age: int = 5) -> None:
    """Overwrite the lake's forward-filled spot panel. Raw rates are not modified."""
    lake.table(FILLED_SPOT).overwrite(fill_gaps(lake.read(EXCHANGE_RATE), max_age))
