"""Tests for CSV quoting, thousands separators and per-file date format inference, on synthetic data."""

import csv
import itertools

import pytest
from pyspark.sql import functions as F

from tenorlake.functions import parsing
from tenorlake.sources.wide_csv import read_csv_cells, read_quotes_csv, read_wide_csv
from tests.sample_tables import day, make_df, write_text


def apply_column_functions(spark, texts, *functions):
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    result_df = input_df.select("text", *[function("text") for function in functions])
    return {row[0]: row[1:] for row in result_df.collect()}


def test_field_splitting_matches_csv_module_for_all_short_lines(spark):
    char_sequences = (
        itertools.product('a," ', repeat=length) for length in range(1, 8)
    )
    lines = ["".join(chars) for chars in itertools.chain(*char_sequences)]
    actual = apply_column_functions(
        spark, lines, parsing.split_fields, parsing.first_field, parsing.has_open_quote
    )
    for line, (fields, first_field, has_unclosed_quote) in actual.items():
        # With an unclosed quote, the next line is parsed as part of the same field.
        records = list(csv.reader([line, "next"], skipinitialspace=True))
        assert has_unclosed_quote == (len(records) == 1), line
        assert has_unclosed_quote or (fields, first_field) == (
            records[0],
            records[0][0],
        ), line


def test_large_quoted_field_does_not_overflow_stack(spark):
    field = 'a,"' * 200_000
    line = '"{}",end'.format(field.replace('"', '""'))
    actual = apply_column_functions(
        spark, [line], parsing.split_fields, parsing.has_open_quote
    )
    assert actual[line] == ([field, "end"], False)


def test_numbers_allow_commas_only_as_thousands_separators(spark):
    valid_numbers = {
        "1,310.5": 1310.5,
        " -15,600 ": -15600,
        "1,234,567.": 1234567,
        ".2e3": 200,
    }
    invalid_numbers = [
        "1,31",
        "1,3105",
        "0,125",
        "1234,567",
        ",100",
        "1,000,",
        "1.000,5",
        'none, "n/a"',
    ]
    actual = apply_column_functions(
        spark, [*valid_numbers, *invalid_numbers], parsing.parse_grouped_number
    )
    assert {
        text: value for text, (value,) in actual.items()
    } == valid_numbers | dict.fromkeys(invalid_numbers)


def test_each_date_format_parses_only_matching_valid_dates(spark):
    expected = {
        "2024-02-29": {"yyyy-MM-dd": "2024-02-29"},
        "2024/02/03 23:59:59": {"yyyy/MM/dd": "2024-02-03"},
        " SEP 3, 2024": {"MMM d, yyyy": "2024-09-03"},
        "3/4/2024": {"M/d/yyyy": "2024-03-04", "d/M/yyyy": "2024-04-03"},
        "13/04/2024": {"d/M/yyyy": "2024-04-13"},
    }
    expected |= dict.fromkeys(
        ["Feb 29, 2023", "Foo 1, 2024", "12 1, 2024", "2024/2/3", ""], {}
    )
    parsers = [
        lambda text, style=style: parsing.parse_styled_date(text, style, time_part=True)
        for style in parsing.DATE_STYLES
    ]
    for text, dates in apply_column_functions(spark, expected, *parsers).items():
        actual = {
            style: str(date) for style, date in zip(parsing.DATE_STYLES, dates) if date
        }
        assert actual == expected[text]


def test_quoted_commas_do_not_shift_currency_columns(spark, tmp_path):
    text = 'Date,KRW,"won, ""old""",JPY\n2024-01-02,"1,310.5"\n"2024-01-03","n/a, late",7,141.5\n'
    path = write_text(tmp_path / "a.csv", text)
    wide_df = read_wide_csv(spark, path)
    assert wide_df.columns == ["Date", "KRW", 'won, "old"', "JPY"]
    assert wide_df.collect() == [
        ("2024-01-02", 1310.5, None, None),
        ("2024-01-03", None, 7, 141.5),
    ]
    cells = read_csv_cells(spark, path, "spot").dropna().drop("Date").collect()
    assert dict(cells) == {"KRW": 1310.5, 'won, "old"': 7, "JPY": 141.5}


@pytest.mark.parametrize(
    "text", ['Date,A,B\n2024-01-02,"1,310.5\n', 'Date,"A,B\n2024-01-02,1,2\n']
)
def test_strict_load_rejects_unclosed_quote(spark, tmp_path, text):
    with pytest.raises(Exception, match="unclosed quote"):
        read_csv_cells(spark, write_text(tmp_path / "a.csv", text), "spot").collect()


@pytest.mark.parametrize(
    "dates",
    [
        ("3/4/2024", "13/4/2024"),
        ("4/3/2024", "4/13/2024"),
        ('"Apr 3, 2024"', '"Apr 13, 2024 16:00:00"'),
        ("2024/04/03", "2024-04-13"),
    ],
)
def test_infers_date_format_from_file(spark, tmp_path, dates):
    path = write_text(tmp_path / "a.csv", "JPY,Date\n1,{}\n2,{}\n".format(*dates))
    actual = (
        read_quotes_csv(spark, path, "spot", refuse_ties=True)
        .drop("currency")
        .collect()
    )
    assert dict(actual) == {day("2024-04-03"): 1, day("2024-04-13"): 2}


def test_rejects_conflicting_or_ambiguous_day_month_order(spark, tmp_path):
    conflicting_path = write_text(
        tmp_path / "mixed.csv", "Date,JPY\n13/4/2024,1\n4/14/2024,2\n3/4/2024,3"
    )
    with pytest.raises(ValueError, match="1 dates have the month first, but 1 the day"):
        read_quotes_csv(spark, conflicting_path, "spot")
    ambiguous_path = write_text(tmp_path / "tied.csv", "Date,JPY\n3/4/2024,3")
    with pytest.raises(ValueError, match="whether the day or the month is first"):
        read_quotes_csv(spark, ambiguous_path, "spot", refuse_ties=True)
    for formats, month in [(None, 3), (["d/M/yyyy"], 4)]:
        quotes_df = read_quotes_csv(spark, ambiguous_path, "spot", formats)
        assert quotes_df.select(F.month("asof_dt")).collect() == [(month,)]
