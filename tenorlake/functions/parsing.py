"""Strict parsing of fields, dates and numbers in quote files. Invalid values parse to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.functions.numeric import ColumnLike, finite_or_null

YEAR_FIRST = "yyyy-MM-dd"
MONTH_NAME = "MMM d, yyyy"
MONTH_FIRST, DAY_FIRST = "M/d/yyyy", "d/M/yyyy"

_YEAR_PATTERN = r"((?!0000)\d{4})"
# Date formats in priority order, each mapped to a regex and a year-month-day replacement.
DATE_STYLES = {
    YEAR_FIRST: (rf"{_YEAR_PATTERN}-(\d\d)-(\d\d)", "$1-$2-$3"),
    "yyyy/MM/dd": (rf"{_YEAR_PATTERN}/(\d\d)/(\d\d)", "$1-$2-$3"),
    MONTH_NAME: (rf"(\d\d?) (\d\d?), {_YEAR_PATTERN}", "$3-$1-$2"),
    MONTH_FIRST: (rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}", "$3-$1-$2"),
    DAY_FIRST: (rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}", "$3-$2-$1"),
}
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_TIME_SUFFIX_PATTERN = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_GROUPED_NUMBER_PATTERN = r"[+-]?[1-9]\d{0,2}(?:,\d{3})++(?:\.\d*+)?"

# Supported field separators and decimal marks.
SEPARATORS = ",;\t|"
DECIMAL_MARKS = (".", ",")

# A field is an optional quoted part followed by any text up to a separator. All quantifiers are
# possessive, so a line of any length matches in one pass without backtracking or recursion.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def _build_field_pattern(separator: str) -> str:
    return rf" *+(?:{_QUOTED_FIELD_PATTERN})?+([^{separator}]*+)"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: ColumnLike, separator: str = ",") -> Column:
    """Split a CSV line into fields. Quoted separators are literal, and ``""`` is an escaped quote.

    Leading spaces are stripped, and a quote only opens a quoted value at the start of a field.
    The result is undefined if :func:`has_open_quote` is true.
    """
    prefixed_line = F.concat(F.lit(separator), line)
    field_pattern = F.lit(f"[{separator}]{_build_field_pattern(separator)}")
    quoted, bare = (
        F.regexp_extract_all(prefixed_line, field_pattern, group) for group in (1, 2)
    )
    return F.zip_with(quoted, bare, _unquote_field)


def field_count(line: ColumnLike, separator: str = ",") -> Column:
    """Count the fields :func:`split_fields` would return, in one pass and without unquoting."""
    prefixed_line = F.concat(F.lit(separator), line)
    return F.regexp_count(
        prefixed_line, F.lit(f"[{separator}]{_build_field_pattern(separator)}")
    )


def first_field(line: ColumnLike, separator: str = ",") -> Column:
    """Extract the first field as in :func:`split_fields`, without parsing the rest of the line."""
    return _unquote_field(
        *(
            F.regexp_extract(line, rf"\A{_build_field_pattern(separator)}", group)
            for group in (1, 2)
        )
    )


def has_open_quote(line: ColumnLike, separator: str = ",") -> Column:
    """Check whether a line contains an unterminated quoted field."""
    closed_field_pattern = (
        rf'[{separator}] *+(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^{separator}]*+'
    )
    return ~_matches(F.concat(F.lit(separator), line), f"(?:{closed_field_pattern})*+")


def continues_quoted_field(line: ColumnLike, separator: str = ",") -> Column:
    """Check whether a line is a valid continuation of a multiline quoted field.

    The field must either remain open or end at its closing quote.
    """
    return F.regexp_like(
        line, F.lit(rf'\A(?:[^"]++|"")*+(?:\z|" *+(?:[{separator}]|\z))')
    )


def _unquote_field(quoted: Column, bare: Column) -> Column:
    return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), bare)


def parse_styled_date(
    text: ColumnLike, date_format: str, time_part: bool = False
) -> Column:
    """Parse a date in a ``DATE_STYLES`` format. Month names are English and case-insensitive.

    If ``time_part`` is true, a trailing space and valid ``HH:mm:ss`` time are accepted and ignored.
    """
    text, (pattern, replacement) = F.trim(text), DATE_STYLES[date_format]
    if time_part:
        text = F.regexp_replace(text, _TIME_SUFFIX_PATTERN, "")
    if date_format == MONTH_NAME:
        month = F.array_position(F.lit(_MONTHS), F.lower(F.substring(text, 1, 3)))
        text = F.concat(month.cast("string"), F.substr(text, F.lit(4)))
    return F.when(
        _matches(text, pattern), F.regexp_replace(text, pattern, replacement)
    ).try_cast("date")


def parse_date(
    text: ColumnLike, formats: Sequence[str] | None = None, time_part: bool = False
) -> Column:
    """Parse a date using the first matching format, by default ``yyyy-MM-dd`` or ``M/d/yyyy``.

    Each format is a ``DATE_STYLES`` key or any Spark datetime pattern. ``time_part`` applies only
    to ``DATE_STYLES`` formats.
    """
    candidates = [
        (
            parse_styled_date(text, date_format, time_part)
            if date_format in DATE_STYLES
            else F.try_to_date(F.trim(text), date_format)
        )
        for date_format in formats or (YEAR_FIRST, MONTH_FIRST)
    ]
    return F.coalesce(*candidates)


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and hex."""
    text = F.trim(text)
    return F.when(
        _matches(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_grouped_number(text: ColumnLike, decimal_mark: str = ".") -> Column:
    """Parse a number as in :func:`parse_number`, also allowing thousands separators.

    Accepts ``1,310.5`` but not ``1,31``. If ``decimal_mark`` is a comma, the thousands separator
    is a period, as in ``1.310,5``.
    """
    if decimal_mark not in DECIMAL_MARKS:
        raise ValueError(
            f"the decimal mark must be one of {DECIMAL_MARKS}, not {decimal_mark!r}"
        )
    text = F.trim(text if decimal_mark == "." else F.translate(text, ",.", ".,"))
    normalized = F.replace(text, F.lit(","), F.lit(""))
    is_number = _matches(text, f"(?:{_DECIMAL_PATTERN}|{_GROUPED_NUMBER_PATTERN})")
    return F.when(is_number, finite_or_null(normalized.try_cast("double")))
