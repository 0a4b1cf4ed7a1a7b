"""The observed trading calendar and calendar-based lags.

There is no holiday table: the calendar is the set of distinct dates across all currencies. It has
at most 366 rows per year of history regardless of data volume, so it is safe to number in a single
task and to broadcast. A currency has at most one row per date, so the same bound applies to every
window partitioned by currency.
"""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Encode a set of dates as one 64-bit mask per 64-day bucket, so sets merge with bitwise aggregates.
DATE_BUCKET_EXPR = "unix_date(asof_dt) >> 6"
DATE_BIT_EXPR = "1L << (unix_date(asof_dt) & 63)"


def currency_date_window() -> WindowSpec:
    return Window.partitionBy("currency").orderBy("asof_dt")


def observed_calendar(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the distinct dates of ``df`` with a 1-based ``day_no`` within each ``per`` group."""
    return with_day_number(df.select(*per, "asof_dt").distinct(), per)


def calendar_from_dates(spark: SparkSession, dates: Collection[dt.date]) -> DataFrame:
    """Build a calendar from a collection of distinct dates."""
    return with_day_number(
        spark.createDataFrame(pa.table({"asof_dt": pa.array(dates, pa.date32())}))
    )


def find_paired_dates(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Find dates on which some currency has a row for each predicate of a named pair.

    Returns one row per date with a flag per pair. Joining the two sides would shuffle every row;
    intersecting each currency's date bitmasks shuffles only one row per 64 days.
    """
    intersections = {
        name: " & ".join(
            f"bit_or({DATE_BIT_EXPR}) FILTER (WHERE {pred})" for pred in predicates
        )
        for name, predicates in pairs.items()
    }
    return (
        df.groupBy("currency", F.expr(f"{DATE_BUCKET_EXPR} AS stretch"))
        .agg(
            *[F.expr(f"{bitmask} AS {name}") for name, bitmask in intersections.items()]
        )
        .groupBy("stretch")
        .agg(*[F.expr(f"nvl(bit_or({name}), 0) AS {name}") for name in pairs])
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .selectExpr(
            "date_from_unix_date(stretch * 64 + bit) AS asof_dt",
            *[f"getbit({name}, bit) = 1 AS {name}" for name in pairs],
        )
        .filter(" OR ".join(pairs))
    )


def with_day_number(dates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``day_no`` to a table that already has one row per date."""
    window = Window.partitionBy(*per).orderBy("asof_dt")
    return dates.withColumn("day_no", F.row_number().over(window))


def with_prev_next_dates(calendar: DataFrame, n_days: int = 1) -> DataFrame:
    """Add ``prev_dt`` and ``next_dt``, the dates ``n_days`` trading days earlier and later."""
    _validate_lag(n_days)
    return calendar.selectExpr(
        "*",
        f"lag(asof_dt, {n_days}) OVER (ORDER BY asof_dt) AS prev_dt",
        f"lead(asof_dt, {n_days}) OVER (ORDER BY asof_dt) AS next_dt",
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Broadcast-join the calendar to avoid a shuffle; its columns are null for unmatched dates."""
    return df.join(F.broadcast(calendar), [*per, "asof_dt"], "left")


def calendar_lag(
    value: Column | str,
    n_days: int = 1,
    per: Sequence[str] = (),
    order_by: str = "asof_dt",
) -> Column:
    """Return a currency's value exactly ``n_days`` trading days earlier. Requires ``day_no``.

    Unlike ``lag``, this does not skip gaps: it is null if the currency has no row on that date.
    Longer lags sort by ``day_no``; set ``order_by`` to match so a one-day lag shares their sort.
    """
    _validate_lag(n_days)
    window = Window.partitionBy("currency", *per)
    if n_days > 1:
        return F.first(value).over(
            window.orderBy("day_no").rangeBetween(-n_days, -n_days)
        )
    # The previous trading day can only be the previous row, and later windows can reuse this sort.
    ordered_window = window.orderBy(order_by)
    is_consecutive = F.lag("day_no").over(ordered_window) == F.expr("day_no - 1")
    return F.when(is_consecutive, F.lag(value).over(ordered_window))


def lag_panel(
    panel: DataFrame,
    columns: Sequence[str],
    n_days: int = 1,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_prev``, the :func:`calendar_lag` of each column.

    Uses the panel's observed calendar by default. Pass the full calendar if the panel is a subset.
    """
    numbered = join_calendar(
        panel, observed_calendar(panel) if calendar is None else calendar
    )
    lags = {f"{name}_prev": calendar_lag(name, n_days) for name in columns}
    return numbered.withColumns(lags).drop("day_no")


def join_prior_observation(
    df: DataFrame, panel: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_prev`` by joining each row to the panel on its currency and ``prev_dt``.

    Equivalent to :func:`lag_panel`, but cheaper when only a few rows need a lag.
    """
    prior = panel.selectExpr(
        "asof_dt AS prev_dt",
        "currency",
        *[f"{name} AS {name}_prev" for name in columns],
    )
    return df.join(prior, ["prev_dt", "currency"], "left")


def fill_forward(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each row across trading days until its currency's next observation.

    Adds ``source_dt``, the original observation date, and ``age`` in trading days.
    """
    next_day_no = F.lead("day_no").over(currency_date_window())
    exploded = (
        join_calendar(df, calendar)
        .withColumn("next_day_no", next_day_no)
        .withColumn(
            "age", F.expr("explode(sequence(0, nvl(next_day_no - day_no - 1, 0)))")
        )
        .withColumn("day_no", F.expr("day_no + age"))
        .withColumnRenamed("asof_dt", "source_dt")
    )
    return exploded.join(F.broadcast(calendar), "day_no").drop("next_day_no")


def _validate_lag(n_days: int) -> None:
    if n_days < 1:
        raise ValueError(f"n_days must be at least 1, not {n_days}")
