"""Parse delivered quote files: wide CSV text with a ``Date`` column and one column per currency.

Deliveries differ in their currencies, column order and date format, so each is parsed using its own
header. They arrive as rows of a table (see ``tables.QUOTE_FILES``) or as files in a directory (see
:mod:`tenorlake.sources.folders`). Both are converted to numbered lines with their header attached
and split with column expressions, so any number of files can be parsed in one job.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions import parsing
from tenorlake.functions.numeric import ColumnLike
from tenorlake.runtime import with_shuffle_partitions_for_load, repartition_by_load

# Sort order for deduplication: the last cell delivered for a date and currency is kept.
CELL_ORDER = ("received_at", "file_id", "line_no", "column_no")

FILE_COLUMNS = ("file_id", "file_name", "kind", "received_at")

# About half a million cells, which one task has to sort for deduplication.
TEXT_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class CsvDialect:
    """Column functions for splitting a CSV line into fields and parsing numeric fields."""

    fields: Callable[[ColumnLike], Column]
    first_field: Callable[[ColumnLike], Column]
    has_open_quote: Callable[[ColumnLike], Column]
    number: Callable[[ColumnLike], Column]
    field_count: Callable[[ColumnLike], Column]


# Every comma is a delimiter, and quote characters have no special meaning.
PLAIN_DIALECT = CsvDialect(
    lambda line: F.split(line, ","),
    lambda line: F.substring_index(line, ",", 1),
    lambda line: F.lit(False),
    parsing.parse_number,
    lambda line: F.size(F.split(line, ",")),
)
# Fields may be quoted, and numbers may use commas as thousands separators.
SPREADSHEET_DIALECT = CsvDialect(
    parsing.split_fields,
    parsing.first_field,
    parsing.has_open_quote,
    parsing.parse_grouped_number,
    parsing.field_count,
)


def parse_file_lines(deliveries: DataFrame, allow_time: bool = False) -> DataFrame:
    """Split file bodies into lines and classify them. ``allow_time`` permits a time after a date."""
    text = F.regexp_replace(F.expr("nvl(body, '')"), r"\A\x{FEFF}", "")
    header = F.when(F.col("body") != "", PLAIN_DIALECT.fields(F.expr("lines[0]")))
    files = deliveries.withColumn("lines", F.split(text, r"\r?\n")).withColumn(
        "header", header
    )
    lines = files.select(
        *FILE_COLUMNS, "header", F.posexplode("lines").alias("line_no", "line")
    )
    return classify_plain_lines(
        lines.withColumn("line_no", F.col("line_no") + 1), allow_time
    )


def classify_plain_lines(lines: DataFrame, allow_time: bool = False) -> DataFrame:
    """Apply :func:`classify_lines` to unquoted CSV with ``yyyy-MM-dd`` or ``M/d/yyyy`` dates."""
    date = parsing.parse_date(PLAIN_DIALECT.first_field("line"), time_part=allow_time)
    return classify_lines(lines.withColumn("asof_dt", date), PLAIN_DIALECT)


def classify_lines(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Add a ``status`` to rows with ``line_no, line, asof_dt`` and their file's ``header`` fields.

    The status is ``accepted``, ``header``, ``blank``, or a rejection reason: ``unclosed_quote``,
    ``too_many_fields`` or ``bad_date``. An unparseable file yields a single row, for line 1, with
    the status ``bad_header``, or ``empty_file`` if it has no header at all.
    """
    is_first_line = F.col("line_no") == 1
    has_valid_header = has_date_header("header")
    status = (
        F.when(F.col("header").isNull(), "empty_file")
        .when(is_first_line, F.when(has_valid_header, "header").otherwise("bad_header"))
        .when(F.col("line") == "", "blank")
        .when(dialect.has_open_quote("line"), "unclosed_quote")
        .when(dialect.field_count("line") > F.size("header"), "too_many_fields")
        .when(F.col("asof_dt").isNull(), "bad_date")
        .otherwise("accepted")
    )
    return lines.filter(is_first_line | has_valid_header).withColumn("status", status)


def has_date_header(header_col: str) -> Column:
    return F.trim(F.get(header_col, 0)).eqNullSafe("Date")


def repartition_by_text_size(df: DataFrame, text_bytes: int, key: str) -> DataFrame:
    """Repartition text by size for parsing, and scale downstream shuffle partitions to match."""
    tuned = with_shuffle_partitions_for_load(df, text_bytes, TEXT_BYTES_PER_TASK)
    return repartition_by_load(tuned, text_bytes, TEXT_BYTES_PER_TASK, key)


def repartition_deliveries(deliveries: DataFrame) -> DataFrame:
    """Repartition files by total text size, since a small scan explodes into very many cells."""
    if deliveries.isStreaming:
        return deliveries
    (text_bytes,) = deliveries.selectExpr("nvl(sum(octet_length(body)), 0)").first()
    return repartition_by_text_size(deliveries, text_bytes, "file_id")


def parse_quote_cells(deliveries: DataFrame) -> DataFrame:
    """Return one row per accepted line and currency column; invalid cells have a null value."""
    return explode_line_cells(parse_file_lines(repartition_deliveries(deliveries)))


def explode_line_cells(
    lines: DataFrame, dialect: CsvDialect = PLAIN_DIALECT, *extra_cols: str
) -> DataFrame:
    """Explode accepted lines from :func:`classify_lines` into cells, keeping ``extra_cols``."""
    cells = (
        lines.filter("status = 'accepted'")
        .withColumn("fields", dialect.fields("line"))
        .selectExpr("*", "posexplode(arrays_zip(header, fields)) AS (index, cell)")
        .filter("index > 0 AND trim(cell.header) != ''")
        .withColumn("quote_value", dialect.number("cell.fields"))
    )
    return cells.selectExpr(
        "file_id",
        "line_no",
        "index + 1 AS column_no",
        "kind",
        "asof_dt",
        "trim(cell.header) AS currency",
        "quote_value",
        "received_at",
        *extra_cols,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the files and lines rejected by :func:`classify_lines`, each with a ``reason``."""
    rejected = lines.filter("status NOT IN ('accepted', 'header', 'blank')")
    return rejected.selectExpr(
        "file_id", "file_name", "received_at", "line_no", "line", "status AS reason"
    )
