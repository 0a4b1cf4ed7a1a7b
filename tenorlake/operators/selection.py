"""Filters and projections on long-format tables. All filters push down to the Parquet scan."""

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenorlake.conventions import SPOT_DAYS
from tenorlake.functions.numeric import is_valid_price

DateLike = dt.date | str
Currencies = str | Iterable[str]
Tenors = int | Iterable[int]

# Upserts store rows with a null key column, but all calculations exclude them.
HAS_PANEL_KEY = "asof_dt IS NOT NULL AND currency IS NOT NULL"

_EPOCH = dt.date(1970, 1, 1)


def as_date(value: DateLike | None) -> dt.date | None:
    """Convert a date, datetime or ISO string to a date."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value.date() if isinstance(value, dt.datetime) else value


def add_days(date: dt.date, days: int) -> dt.date:
    """Add ``days`` to ``date``, clamping the result to the supported date range."""
    return dt.date.fromordinal(
        min(max(date.toordinal() + days, 1), dt.date.max.toordinal())
    )


def as_list(values: Currencies | Tenors | None) -> list | None:
    """Convert a scalar or iterable to a list, passing ``None`` through."""
    if values is None:
        return None
    return [values] if isinstance(values, str | int) else list(values)


def filter_date_range(
    df: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    column: str = "asof_dt",
) -> DataFrame:
    """Keep rows from ``start`` to ``end``, both inclusive and optional. Always drop null dates."""
    conditions = [f"`{column}` IS NOT NULL"]
    if start is not None:
        conditions.append(f"CAST(`{column}` AS DATE) >= DATE '{as_date(start)}'")
    if end is not None:
        conditions.append(f"CAST(`{column}` AS DATE) <= DATE '{as_date(end)}'")
    return df.filter(" AND ".join(conditions))


def is_on_dates(dates: Collection[dt.date], column: str = "asof_dt") -> Column:
    """Return a predicate that tests whether ``column`` is in ``dates``; false for null dates."""
    if not dates:
        return F.lit(False)
    # An IN list with thousands of literals slows every later planning step; bitmasks stay compact.
    bitmasks = defaultdict(int)
    for date in dates:
        bucket, bit = divmod((date - _EPOCH).days, 32)
        bitmasks[bucket] |= 1 << bit
    map_entries = ", ".join(
        f"{bucket}, {mask}L" for bucket, mask in sorted(bitmasks.items())
    )
    date = f"CAST(`{column}` AS DATE)"
    bucket_mask = f"map({map_entries})[shiftright(unix_date({date}), 5)]"
    return F.expr(
        f"""`{column}` IS NOT NULL AND {date} BETWEEN DATE '{min(dates)}' AND DATE '{max(dates)}'
            AND getbit({bucket_mask}, unix_date({date}) & 31) <=> 1"""
    )


def filter_currencies(df: DataFrame, currencies: Currencies | None) -> DataFrame:
    """Filter by exact currency code. ``None`` keeps every row and an empty list keeps none."""
    return (
        df
        if currencies is None
        else df.filter(F.col("currency").isin(as_list(currencies)))
    )


def filter_tenors(df: DataFrame, tenor_days: Tenors | None) -> DataFrame:
    """Filter by one or more tenors. ``None`` keeps every row and an empty list keeps none."""
    return (
        df
        if tenor_days is None
        else df.filter(F.col("tenor_days").isin(as_list(tenor_days)))
    )


def select_quote_convention(
    rates: DataFrame, output_col: str, units_per_usd: bool = True
) -> DataFrame:
    """Select the rate key and the rate in one quote convention, aliased as ``output_col``."""
    quote = F.col("units_per_usd" if units_per_usd else "rate")
    return rates.select("asof_dt", "currency", "tenor_days", quote.alias(output_col))


def spot_rows(rates: DataFrame) -> DataFrame:
    """Select ``asof_dt, currency, spot`` for spot rows with non-null keys.

    Rates are in units per USD and are returned as stored, without validation.
    """
    spots = rates.filter(f"{HAS_PANEL_KEY} AND tenor_days = {SPOT_DAYS}")
    return spots.selectExpr("asof_dt", "currency", "units_per_usd AS spot")


def filter_valid_spots(rates: DataFrame) -> DataFrame:
    """Return the :func:`spot_rows` whose rate is positive and finite."""
    return spot_rows(rates).filter(is_valid_price("spot"))


def filter_valid_curve_points(rates: DataFrame) -> DataFrame:
    """Keep rates with non-null keys, a non-negative tenor and a positive, finite value."""
    return rates.filter(f"{HAS_PANEL_KEY} AND tenor_days >= 0").filter(
        is_valid_price("units_per_usd")
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``.

    Raises ``ValueError`` if a column is missing.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    source_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [field.name for field in fields if field.name not in source_types]
    if missing_cols:
        raise ValueError(f"the rows lack the columns {missing_cols}")
    return df.select(
        *[
            (
                df[field.name]
                if source_types[field.name] == field.dataType
                else df[field.name].cast(field.dataType)
            )
            for field in fields
        ]
    )


def get_date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with ``first_dt`` and ``last_dt``, both null if no row has a date."""
    return df.selectExpr("min(asof_dt) AS first_dt", "max(asof_dt) AS last_dt")


def select_distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(*columns).distinct()


def collect_dates(df: DataFrame, column: str = "asof_dt") -> list[dt.date]:
    """Collect the sorted distinct dates: at most 366 per year, regardless of table size."""
    date_rows = df.selectExpr(f"CAST(`{column}` AS DATE)").distinct().collect()
    return sorted(date for (date,) in date_rows if date is not None)
