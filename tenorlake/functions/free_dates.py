"""Parse free-form dates from manual entry, spreadsheets and terminals without a format list.

After the weekday and time of day are stripped, the text must match one of a few patterns. Each
match is normalized to year, month and day, so a single column expression parses mixed formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.functions.numeric import ColumnLike

# As in POSIX, two-digit years at or above the pivot map to the 1900s, and the rest to the 2000s.
TWO_DIGIT_YEAR_PIVOT = "69"

# English month and weekday names. Three-letter abbreviations are also accepted.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_name_pattern(names: list[str]) -> str:
    return "|".join([*names, *(name[:3] for name in names)])


_WEEKDAY_PATTERN = rf"\A(?:{_build_name_pattern(_WEEKDAYS)})\.?,? +"
_TIME_OF_DAY_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?: ?[ap]m)?"
_TIMEZONE_PATTERN = r"z|utc|gmt|[+-]\d\d(?::?\d\d)?"
_TIME_SUFFIX_PATTERN = (
    rf"(?<=\d)(?:t|,? ++){_TIME_OF_DAY_PATTERN}(?: ?(?:{_TIMEZONE_PATTERN}))?\z"
)

_MONTH_NAME_PATTERN = rf"({_build_name_pattern(_MONTHS)}|sept)\.?"
_DAY_PATTERN = r"(\d\d?)(?:st|nd|rd|th)?"
_YEAR_PATTERN = r"(\d{4}|\d\d)"
_SEPARATOR_PATTERN = "[-/. ]"

# Maps each regex to its (year, month, day) capture group indices.
_DATE_PATTERNS = {
    rf"(\d{{4}})({_SEPARATOR_PATTERN})(\d\d?)\2(\d\d?)": (1, 3, 4),
    r"(\d{4})(\d\d)(\d\d)": (1, 2, 3),
    rf"(\d{{4}}){_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_DAY_PATTERN}": (
        1,
        2,
        3,
    ),
    rf"{_DAY_PATTERN}{_SEPARATOR_PATTERN}?{_MONTH_NAME_PATTERN},?{_SEPARATOR_PATTERN}?{_YEAR_PATTERN}": (
        3,
        2,
        1,
    ),
    rf"{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_DAY_PATTERN}(?:, ?|{_SEPARATOR_PATTERN}){_YEAR_PATTERN}": (
        3,
        1,
        2,
    ),
}
# The only pattern with an ambiguous day/month order.
_YEAR_LAST_PATTERN = rf"(\d\d?)({_SEPARATOR_PATTERN})(\d\d?)\2{_YEAR_PATTERN}"

# Separates the normalized date parts. It is uppercase, so it cannot occur in lowercased input.
_PART_DELIMITER = "X"


def parse_free_date(text: ColumnLike, day_first: bool = False) -> Column:
    """A real date such as ``2024-1-2``, ``20240102``, ``2-Jan-24`` or ``January 2nd, 2024``.

    ``day_first`` says how to read ``1/2/24`` and ``01.02.2024``. A weekday before the date and a
    time after it are dropped, and a time zone moves no date. Anything else gives null, also a date
    that lacks its day or its year.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(text)), f"{_WEEKDAY_PATTERN}|{_TIME_SUFFIX_PATTERN}", ""
    )
    for pattern, groups in (
        _DATE_PATTERNS | {_YEAR_LAST_PATTERN: (4, 3, 1) if day_first else (4, 1, 3)}
    ).items():
        replacement = _PART_DELIMITER.join(f"${group}" for group in groups)
        normalized = F.regexp_replace(normalized, rf"\A{pattern}\z", replacement)
    # Bind the parts to a lambda argument so they are evaluated once, not once per reference.
    return F.transform(F.array(F.split(normalized, _PART_DELIMITER)), _date_from_parts)[
        0
    ]


def _date_from_parts(parts: Column) -> Column:
    year, month, day = (F.get(parts, index) for index in range(3))
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= TWO_DIGIT_YEAR_PIVOT, "19")
        .otherwise("20")
    )
    month_index = F.array_position(
        F.lit([name[:3] for name in _MONTHS]), F.substring(month, 1, 3)
    )
    month_number = F.when(month_index > 0, month_index.cast("string")).otherwise(month)
    date_text = F.concat(century, year, F.lit("-"), month_number, F.lit("-"), day)
    return F.when(year != "0000", date_text).try_cast("date")
