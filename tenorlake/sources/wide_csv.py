"""Read a wide CSV file in parallel splits, regardless of its row or column count.

Supports quoted fields and thousands separators, as exported by spreadsheets. A quoted field may
contain line breaks; :mod:`tenorlake.sources.records` reassembles multiline records across splits.
The separator, decimal mark and day/month order are inferred by :mod:`tenorlake.sources.regional`.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.functions.free_dates import parse_free_date
from tenorlake.functions.parsing import (
    SEPARATORS,
    first_field,
    has_open_quote,
    parse_date,
    parse_grouped_number,
    split_fields,
)
from tenorlake.operators.keyed import deduplicate_keep_last
from tenorlake.sources.deliveries import FILE_COLUMNS
from tenorlake.sources.folders import folder_lines
from tenorlake.sources.records import join_broken_lines
from tenorlake.sources.regional import (
    detect_separator,
    has_date_field,
    infer_day_first,
    infer_decimal_mark,
)
from tenorlake.tables import PANEL_KEY

_NON_CURRENCY_HEADERS = ("Date", "")


@dataclass(frozen=True)
class _WideFile:
    """A parsed wide CSV. ``lines`` holds each record's ``Date`` string, ``fields`` and ``position``.

    ``dates`` holds only the ``Date`` string, read without splitting or validating the other fields.
    """

    header: list[str]
    lines: DataFrame
    dates: DataFrame
    decimal_mark: str


def read_wide_csv(
    spark: SparkSession, path: str, decimal_mark: str | None = None
) -> DataFrame:
    """Read a wide CSV into a string ``Date`` column and one double column per currency.

    Fields are separated by commas, semicolons, tabs or pipes. If not specified, the decimal mark
    defaults to a period for comma-separated files and is inferred from the data for other files.

    The path may be a directory of part files. The job fails on mismatched headers, a line with
    more fields than the header, or an unclosed quote, since values would otherwise be assigned
    to the wrong currencies.
    """
    wide_file = _open(spark, path, decimal_mark)
    currencies = {
        index: name
        for index, name in enumerate(wide_file.header)
        if name not in _NON_CURRENCY_HEADERS
    }
    # Parse the fields as one array to keep the query plan small for any number of currencies.
    quotes = F.transform(
        "fields", lambda field: parse_grouped_number(field, wide_file.decimal_mark)
    )
    return (
        wide_file.lines.withColumn("quotes", quotes)
        .selectExpr("Date", *[f"get(quotes, {index})" for index in currencies])
        .toDF("Date", *currencies.values())
    )


def standardize_dates(
    df: DataFrame,
    column: str = "Date",
    formats: Sequence[str] | None = None,
    strict: bool = True,
    time_part: bool = False,
) -> DataFrame:
    """Add ``asof_dt``, parsed from a date string column. Blank strings become null.

    Any other unparseable value fails the job, or also becomes null if ``strict`` is false.
    """
    parsed_date = parse_date(column, formats, time_part)
    return df.withColumn(
        "asof_dt", _require_parsed_date(parsed_date, column) if strict else parsed_date
    )


def read_csv_cells(
    spark: SparkSession, path: str, value_col: str, decimal_mark: str | None = None
) -> DataFrame:
    """Like :func:`read_wide_csv`, but unpivot to ``Date, currency, <value_col>`` to support any width."""
    wide_file = _open(spark, path, decimal_mark)
    parsed_value = parse_grouped_number("fields", wide_file.decimal_mark).alias(
        value_col
    )
    return _explode_cells(wide_file.lines, wide_file.header, "Date").select(
        "Date", "currency", parsed_value
    )


def read_quotes_csv(
    spark: SparkSession,
    path: str,
    value_col: str,
    date_formats: Sequence[str] | None = None,
    refuse_ties: bool = False,
    decimal_mark: str | None = None,
) -> DataFrame:
    """Read a wide CSV in long format as ``asof_dt, currency, <value_col>``.

    Keeps the last line for a duplicate date and the last column for a duplicate currency. Without
    ``date_formats``, dates may use any format supported by ``parse_free_date``, and the day/month
    order is inferred from the data; see ``infer_day_first``. Any time component is dropped.
    """
    wide_file = _open(spark, path, decimal_mark)
    if date_formats:
        parsed_date = parse_date("Date", date_formats, time_part=True)
    else:
        parsed_date = parse_free_date(
            "Date", infer_day_first(wide_file.dates, "Date", refuse_ties)
        )
    dated_lines = wide_file.lines.filter("Date != ''").withColumn(
        "asof_dt", _require_parsed_date(parsed_date, "Date")
    )
    last_index_by_name = {name: index for index, name in enumerate(wide_file.header)}
    column_names = [
        name if last_index_by_name[name] == index else ""
        for index, name in enumerate(wide_file.header)
    ]
    parsed_value = parse_grouped_number("fields", wide_file.decimal_mark).alias(
        value_col
    )
    # Each line has a cell for every currency, so lines can be deduplicated before exploding them.
    latest_lines = deduplicate_keep_last(
        dated_lines.select("asof_dt", "position", "fields"), ["asof_dt"], ["position"]
    )
    return _explode_cells(latest_lines, column_names, "asof_dt").select(
        *PANEL_KEY, parsed_value
    )


def _require_parsed_date(parsed_date: Column, source_col: str) -> Column:
    parse_error = F.raise_error(F.concat(F.lit("not a date: "), source_col))
    return F.coalesce(parsed_date, F.when(F.trim(source_col) != "", parse_error))


def _explode_cells(lines: DataFrame, header: list[str], *id_cols: str) -> DataFrame:
    """Explode each line into one row per ``currency``, with the raw cell value in ``fields``."""
    cells = F.arrays_zip(_header_names_literal(header).alias("currency"), "fields")
    return lines.select(*id_cols, F.inline(cells)).filter(
        f"currency NOT IN {_NON_CURRENCY_HEADERS}"
    )


def _open(spark: SparkSession, path: str, decimal_mark: str | None) -> _WideFile:
    raw_lines = spark.read.text(path)
    separator = detect_separator(raw_lines, "value")
    records = _read_records(raw_lines, path, separator)
    lines, header = _parse_data_lines(records, path, separator)
    if decimal_mark is None and separator != ",":
        decimal_mark = infer_decimal_mark(_explode_cells(lines, header), "fields")
    dates = records.select(_extract_date_text(header, separator).alias("Date"))
    return _WideFile(header, lines, dates, decimal_mark or ".")


def _read_records(raw_lines: DataFrame, path: str, separator: str) -> DataFrame:
    """Return each record's text as ``value``, with a ``position`` sort key for the file order."""
    if raw_lines.filter(
        F.col("value").contains('"') & has_open_quote("value", separator)
    ).isEmpty():
        # Splits are scheduled by size, so the increasing ID only orders lines within a split.
        split_cols = ("_metadata.file_path", "_metadata.file_block_start")
        return raw_lines.withColumn(
            "position", F.struct(*split_cols, F.monotonically_increasing_id())
        )
    lines = folder_lines(raw_lines.sparkSession, path)
    records = join_broken_lines(lines, FILE_COLUMNS, separator=separator)
    parse_error = F.raise_error(
        f"{path} has an unclosed quote, and lines that end in a bare CR"
    )
    value = F.when(F.col("line").contains("\r"), parse_error).otherwise(F.col("line"))
    position = F.struct("file_name", "file_id", "line_no")
    return records.select(value, position).toDF("value", "position")


def _parse_data_lines(
    records: DataFrame, path: str, separator: str
) -> tuple[DataFrame, list[str]]:
    """Return the validated data records (``Date`` string, ``fields``, ``position``) and the header."""
    lines = records.withColumn("fields", split_fields("value", separator))
    trimmed_fields = F.transform("fields", lambda field: F.trim(field))
    (header,) = lines.filter(F.array_contains(trimmed_fields, "Date")).select(
        trimmed_fields
    ).first() or ([],)
    if not header:
        raise ValueError(f"{path} has no Date column")

    def build_parse_error(reason: str) -> Column:
        return F.raise_error(F.concat_ws(" ", F.lit(f"{path} has {reason} on"), "Date"))

    # The header of a part file with a different separator parses as one field containing "Date".
    has_other_separator = (F.size("fields") == 1) & has_date_field("value", SEPARATORS)
    is_header = F.col("value").contains("Date") & (
        F.col("Date").eqNullSafe("Date") | has_other_separator
    )
    has_extra_fields = F.size("fields") > len(header)
    is_data = (
        F.when(
            has_open_quote("value", separator), build_parse_error("an unclosed quote")
        )
        .when(
            ~is_header,
            F.when(
                has_extra_fields, build_parse_error("more fields than its header")
            ).otherwise(True),
        )
        .when(trimmed_fields == _header_names_literal(header), False)
        .otherwise(F.raise_error(f"the parts of {path} have different headers"))
    )
    return (
        lines.withColumn("Date", _extract_date_text(header, separator)).filter(is_data),
        header,
    )


def _extract_date_text(header: list[str], separator: str) -> Column:
    if date_index := header.index("Date"):
        return F.trim(F.get(split_fields("value", separator), date_index))
    return F.trim(first_field("value", separator))


def _header_names_literal(header: list[str]) -> Column:
    """Build an array of the header names from a single literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(header)), "array<string>")
