"""Test locale-specific CSV formats and free-form date parsing. All quotes are synthetic."""

import csv
import datetime as dt
import gzip
import io
import itertools

import pandas as pd
import pytest

from tenorlake.cli import main
from tenorlake.functions import parsing
from tenorlake.functions.free_dates import parse_free_date
from tenorlake.sources.wide_csv import read_csv_cells, read_quotes_csv, read_wide_csv
from tenorlake.tables import EXCHANGE_RATE
from tests.sample_tables import day, make_df, write_text

UNAMBIGUOUS_DATE_FORMATS = (
    *(
        "%Y-%m-%d",
        "%Y/%-m/%-d",
        "%Y.%m.%d",
        "%Y%m%d",
        "%Y-%b-%d",
        "%Y-%m-%dT23:30:00.250-05:00",
    ),
    *("%-d-%b-%y", "%d%b%Y", "%-d %B %Y", "%a, %d %b %Y 16:00:00 GMT"),
    *("%b %-d, %Y", "%b-%d-%Y", "%A, %B %-d, %Y 4:00 PM"),
)
MONTH_FIRST_FORMATS = ("%-m/%-d/%y", "%m-%d-%Y", "%-m/%-d/%Y 0:00")
DAY_FIRST_FORMATS = ("%d/%m/%y", "%d.%m.%Y", "%-d-%-m-%Y 16:00")


def parse_dates(spark, texts, day_first=False):
    df = make_df(spark, "text string", zip(texts))
    return dict(df.select("text", parse_free_date("text", day_first)).collect())


@pytest.mark.parametrize("day_first", [False, True])
def test_dates_spanning_a_century_round_trip_in_all_formats(spark, day_first):
    dates = [day("1969-01-01") + dt.timedelta(days) for days in range(0, 36_525, 23)]
    formats = UNAMBIGUOUS_DATE_FORMATS + (
        DAY_FIRST_FORMATS if day_first else MONTH_FIRST_FORMATS
    )
    expected = {date.strftime(fmt): date for date in dates for fmt in formats}
    assert parse_dates(spark, expected, day_first) == expected


def test_date_parsing_matches_pandas(spark):
    dates = [
        day(text) for text in ("1999-12-31", "2024-02-29", "2024-05-03", "2024-08-01")
    ]
    texts = [
        date.strftime(fmt)
        for date in dates
        for fmt in UNAMBIGUOUS_DATE_FORMATS + MONTH_FIRST_FORMATS
    ]
    texts += [
        "January 2nd, 2024",
        "1st Aug 2024",
        "Sept. 3, 2024",
        " 03-MAY-2024 ",
        "01.02.2024",
    ]
    assert parse_dates(spark, texts) == {
        text: pd.to_datetime(text).date() for text in texts
    }


def test_incomplete_or_invalid_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "Total",
        "2024",
        "2024-01",
        "Jan 2024",
        "2-Jan",
        "45293",
        "141.5",
    ]
    texts += [
        "29-Feb-23",
        "13/13/2024",
        "1/2-2024",
        "2 Janx 2024",
        "2024X1X2",
        "2024-01-02 24:00",
    ]
    texts += ["2024-01-02 late", "1/2/202", "0000-1-1", "1" + " " * 100_000 + "2"]
    assert parse_dates(spark, texts) == dict.fromkeys(texts)


@pytest.mark.parametrize("separator", ";\t|")
def test_field_splitting_matches_csv_module_for_each_separator(spark, separator):
    char_sequences = (
        itertools.product(f'a," {separator}', repeat=size) for size in range(1, 6)
    )
    df = make_df(
        spark, "line string", zip(map("".join, itertools.chain(*char_sequences)))
    )
    parsers = (parsing.split_fields, parsing.first_field, parsing.has_open_quote)
    result = df.select("line", *[parse("line", separator) for parse in parsers])
    for line, fields, first_field, is_unclosed in result.collect():
        records = list(
            csv.reader([line, "next"], delimiter=separator, skipinitialspace=True)
        )
        assert is_unclosed == (len(records) == 1), line
        assert is_unclosed or (fields, first_field) == (records[0], records[0][0]), line


@pytest.mark.parametrize(
    "separator, marks", [(";", ".,"), (";", ",."), ("\t", ".,"), ("|", ",.")]
)
def test_csv_parses_identically_across_locales(spark, tmp_path, separator, marks):
    rows = [
        ["KRW", "Date", "a;b|c"],
        ["1,310.5", "2-Jan-24", "1.085"],
        ["1,311", "3-Jan-24", "-"],
    ]
    buffer = io.StringIO()
    translation_table = str.maketrans(",.", marks)
    localized_rows = [
        [cell.translate(translation_table) for cell in row] for row in rows
    ]
    csv.writer(buffer, delimiter=separator).writerows(localized_rows)
    wide_df = read_wide_csv(
        spark, write_text(tmp_path / "a.csv", "\ufeff" + buffer.getvalue())
    )
    assert wide_df.columns == ["Date", "KRW", "a;b|c"]
    assert wide_df.collect() == [("2-Jan-24", 1310.5, 1.085), ("3-Jan-24", 1311, None)]


def test_file_format_is_inferred_from_single_line_in_last_split(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    text = "Date;EUR\n" + "03.04.24;1,085\n" * 1_000 + "13.04.24;1,09\n"
    result = read_quotes_csv(
        session, write_text(tmp_path / "a.csv", text), "spot"
    ).drop("currency")
    assert dict(result.collect()) == {day("2024-04-03"): 1.085, day("2024-04-13"): 1.09}


def test_format_inference_ignores_multiline_field_in_semicolon_csv(spark, tmp_path):
    text = 'Date;A;B\n13.04.2024;"was\n4/14/2024;9.5;9.5\nsee notes";1,5\n'
    result = read_quotes_csv(
        spark, write_text(tmp_path / "a.csv", text), "spot"
    ).collect()
    assert sorted(result) == [
        (day("2024-04-13"), "A", None),
        (day("2024-04-13"), "B", 1.5),
    ]


@pytest.mark.parametrize(
    "numbers, complaint, with_comma",
    [
        ("1,310;7", "no number tells", [1.31, 7]),
        ("1,31;7.5", "but 1 a comma", [1.31, None]),
    ],
)
def test_ambiguous_decimal_mark_must_be_specified(
    spark, tmp_path, numbers, complaint, with_comma
):
    path = write_text(tmp_path / "a.csv", f"Date;A;B\n2024-01-02;{numbers}\n")
    with pytest.raises(ValueError, match=complaint):
        read_csv_cells(spark, path, "spot")
    assert [
        row.spot for row in read_csv_cells(spark, path, "spot", ",").collect()
    ] == with_comma


def test_rejects_part_files_with_different_separators(spark, tmp_path):
    write_text(tmp_path / "a.csv", "Date,EUR\n2024-01-02,1.1\n")
    write_text(tmp_path / "b.csv", "Date;EUR\n2024-01-03;1.2\n")
    with pytest.raises(Exception, match="different headers"):
        read_wide_csv(spark, str(tmp_path)).collect()


def test_duplicate_currency_keeps_last_column(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", "Date,JPY,JPY\n2024-01-02,9,1\n2024-01-03,2,\n"
    )
    result = read_quotes_csv(spark, path, "spot").drop("currency").collect()
    assert dict(result) == {day("2024-01-02"): 1, day("2024-01-03"): None}


def test_cli_loads_gzip_file_with_explicit_decimal_mark(lake, tmp_path):
    spot_path = tmp_path / "spot.csv.gz"
    spot_path.write_bytes(gzip.compress(b"Date;JPY\r\n2-Jan-24;141,250\r\n"))
    points_path = write_text(
        tmp_path / "points.csv", 'Date,JPY\n2024-01-02T16:00Z,"-1,5"\n'
    )
    main(
        [
            "stage-csv",
            str(spot_path),
            points_path,
            "--decimal-mark",
            ",",
            "--lake",
            lake.root,
        ]
    )
    rates = lake.read(EXCHANGE_RATE).select("tenor", "rate").collect()
    assert dict(rates) == {"spot": 141.25, "3M": 139.75}
