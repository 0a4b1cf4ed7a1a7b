"""Time series operators per currency. They reuse a partitioning by currency and add no shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.operators.calendar import currency_date_window

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def trailing_aggregate(aggregate: Column, num_rows: int) -> Column:
    """Aggregate a currency's last ``num_rows`` rows, including the current row; null if fewer."""
    window = currency_date_window()
    is_full_window = F.row_number().over(window) >= num_rows
    return F.when(is_full_window, aggregate.over(window.rowsBetween(1 - num_rows, 0)))


def leading_aggregate(aggregate: Column, num_rows: int) -> Column:
    """Aggregate a currency's next ``num_rows`` rows, excluding the current row; null if fewer."""
    window = currency_date_window()
    is_full_window = F.lead("asof_dt", num_rows).over(window).isNotNull()
    return F.when(is_full_window, aggregate.over(window.rowsBetween(1, num_rows)))


def running_aggregate(aggregate: Column) -> Column:
    """Aggregate all of a currency's rows up to and including the current row."""
    return aggregate.over(currency_date_window().rowsBetween(*_CUMULATIVE_FRAME))


def with_exponential_mean(
    df: DataFrame, value: Column, decay: float, output_col: str
) -> DataFrame:
    """Add an exponentially weighted moving average, seeded with each currency's first value.

    The recurrence ``m = decay * previous m + (1 - decay) * value`` is computed as a running sum of
    values scaled by ``decay ** -step``. That factor would overflow over a long history, so the sum
    restarts in blocks, and the decayed totals of all earlier blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = max(1, int(30 / -math.log10(decay)))
    block_window = (
        Window.partitionBy("currency", "_block")
        .orderBy("asof_dt")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    preceding_window = currency_date_window().rowsBetween(Window.unboundedPreceding, -1)
    weight = F.expr(f"if(_row = 0, 1, 1 - {decay}D) * pow({decay}D, -_step)")
    block_total = F.expr(f"if(_step = {block_size - 1}, _own, NULL)")
    carryover = (
        f"aggregate(_totals, 0D, (past, total) -> past * {decay**block_size}D + total)"
    )
    return (
        df.withColumn("_row", F.row_number().over(currency_date_window()) - 1)
        .selectExpr(
            "*", f"_row DIV {block_size} AS _block", f"_row % {block_size} AS _step"
        )
        .withColumn(
            "_own", F.sum(value * weight).over(block_window) * F.pow(decay, "_step")
        )
        .withColumn("_totals", F.collect_list(block_total).over(preceding_window))
        .withColumn(
            output_col, F.expr(f"_own + {carryover} * pow({decay}D, _step + 1)")
        )
        .drop("_row", "_block", "_step", "_own", "_totals")
    )


def with_local_median(
    df: DataFrame, value_col: str, radius: int, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``local_median``, a centred rolling median over up to ``radius`` rows on each side.

    Also adds ``neighbours``, the number of non-null values in the window.
    """
    window = (
        Window.partitionBy("currency", *per)
        .orderBy("asof_dt")
        .rowsBetween(-radius, radius)
    )
    return (
        df.withColumn("_near", F.sort_array(F.collect_list(value_col).over(window)))
        .selectExpr(
            "*",
            "size(_near) AS neighbours",
            "_near[(size(_near) - 1) DIV 2] / 2 + _near[size(_near) DIV 2] / 2 AS local_median",
        )
        .drop("_near")
    )


def interpolate_linear(value_col: str) -> Column:
    """Fill nulls between known values of ``value_col`` by linear interpolation on ``day_no``."""
    window = Window.partitionBy("currency").rowsBetween(*_CUMULATIVE_FRAME)
    asc_window = window.orderBy("day_no")
    desc_window = window.orderBy(F.desc("day_no"))
    last_value = F.expr(f"last({value_col}, true)")
    last_day = F.expr(f"last(if({value_col} IS NULL, NULL, day_no), true)")
    prev_value = last_value.over(asc_window)
    prev_day = last_day.over(asc_window)
    slope = F.try_divide(
        last_value.over(desc_window) - prev_value, last_day.over(desc_window) - prev_day
    )
    return F.coalesce(value_col, prev_value + slope * (F.col("day_no") - prev_day))
