"""Futures expiry dates. IMM dates are the third Wednesdays of March, June, September, December."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.functions.numeric import ColumnLike, as_column


def third_wednesday(year: ColumnLike, month: ColumnLike) -> Column:
    """Return the third Wednesday of a month, which is the first one after the 14th."""
    return F.next_day(
        F.make_date(as_column(year), as_column(month), F.lit(14)), "Wednesday"
    )


def imm_date(date: ColumnLike, offset: ColumnLike = 0) -> Column:
    """Return the first IMM date strictly after ``date``, shifted by ``offset`` quarters.

    Offset -1 is the latest IMM date on or before ``date``. No holiday adjustment is applied. The
    result is null if it would fall outside the years 1 to 9999.
    """
    date = as_column(date).cast("date")
    year, quarter = F.year(date), F.quarter(date)
    expired = (date >= third_wednesday(year, quarter * 3)).cast("bigint")
    quarter_index = year * 4 + (quarter - 1) + expired + as_column(offset)
    imm_year = F.floor(quarter_index / 4).cast("int")
    imm_month = (quarter_index % 4 * 3 + 3).cast("int")
    return F.when(imm_year.between(1, 9999), third_wednesday(imm_year, imm_month))
