"""Floating-point column checks. Spark sorts NaN above infinity, so one bound excludes both."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | int | float


def as_column(value: ColumnLike) -> Column:
    """Coerce a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def is_valid_price(value: ColumnLike) -> Column:
    """Check that a value is positive and finite. Returns null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: ColumnLike) -> Column:
    value = as_column(value)
    return F.when(is_finite(value), value)


def clip(value: ColumnLike, limit: float) -> Column:
    """Clip a non-null value to the range ``[-limit, limit]``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))
