"""Infer the locale settings of a CSV file from its contents.

The same row is saved as ``1/2/2024,"1,310.5"`` in a US locale and ``02.01.2024;1.310,5`` in a
German one. The separator is detected from the header. A single number or date can be ambiguous, so
their formats are inferred from all values, in one aggregation that emits three counts per task.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenorlake.functions.free_dates import parse_free_date
from tenorlake.functions.parsing import DECIMAL_MARKS, SEPARATORS, parse_grouped_number


def has_date_field(text_col: str, separators: str) -> Column:
    """Check for a ``Date`` header field, optionally quoted, delimited by any of ``separators``."""
    return F.col(text_col).rlike(
        rf'(?:\A|[{separators}])[ "]*+Date[ "]*+(?:[{separators}]|\z)'
    )


def detect_separator(lines_df: DataFrame, text_col: str) -> str:
    """Return the first of ``SEPARATORS`` that delimits the ``Date`` header (default: comma)."""
    candidates = [F.when(has_date_field(text_col, sep), sep) for sep in SEPARATORS]
    (separator,) = lines_df.select(
        F.coalesce(*candidates).alias("mark")
    ).dropna().first() or (",",)
    return separator


def infer_decimal_mark(cells_df: DataFrame, text_col: str) -> str:
    """Infer the decimal mark used by the numbers in one file.

    Raises ``ValueError`` if some values parse only with a point and others only with a comma. Also
    raises if all are ambiguous, like ``1,310``, since a wrong guess would be off by 1000x.
    """
    parsed_cols = (parse_grouped_number(text_col, mark) for mark in DECIMAL_MARKS)
    point_count, comma_count, ambiguous_count = _count_format_matches(
        cells_df, *parsed_cols
    )
    if point_count and comma_count:
        raise ValueError(
            f"{point_count} numbers have a decimal point, but {comma_count} a comma"
        )
    if ambiguous_count and not (point_count or comma_count):
        raise ValueError(
            "no number tells whether the decimal mark is the point or the comma"
        )
    return "," if comma_count else "."


def infer_day_first(
    lines_df: DataFrame, text_col: str, fail_on_ambiguous: bool = False
) -> bool:
    """Infer whether the dates in one file are in day-first format.

    Raises ``ValueError`` if some dates parse only as day-first and others only as month-first. If
    no date determines the order, defaults to month-first, or raises if ``fail_on_ambiguous`` is set
    and the two orders give different results.
    """
    parsed_cols = (parse_free_date(text_col, day_first) for day_first in (False, True))
    month_first_count, day_first_count, ambiguous_count = _count_format_matches(
        lines_df, *parsed_cols
    )
    if month_first_count and day_first_count:
        raise ValueError(
            f"{month_first_count} dates have the month first, but {day_first_count} the day"
        )
    if (
        fail_on_ambiguous
        and ambiguous_count
        and not (month_first_count or day_first_count)
    ):
        raise ValueError("no date tells whether the day or the month is first")
    return day_first_count > 0


def _count_format_matches(df: DataFrame, parsed_a: Column, parsed_b: Column) -> Row:
    """Count rows that parse only in format A, only in format B, and in both with unequal values."""
    return (
        df.select(parsed_a.alias("one"), parsed_b.alias("other"))
        .selectExpr(
            "count_if(one IS NOT NULL AND other IS NULL)",
            "count_if(other IS NOT NULL AND one IS NULL)",
            "count_if(one != other)",
        )
        .first()
    )
