"""Test multiline CSV records. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tenorlake.functions.parsing import split_fields
from tenorlake.operators.numbering import with_running_aggregate
from tenorlake.runtime import materialize
from tenorlake.sources.wide_csv import read_quotes_csv, read_wide_csv
from tests.sample_tables import day, make_df, write_text

LINES_SCHEMA = (
    "file_id long, kind string, header array<string>, line_no int, line string"
)


def has_unclosed_quote(text: str) -> bool:
    return (
        len(list(csv.reader([*text.split("\n"), "next"], skipinitialspace=True))) == 1
    )


def parse_records_sequentially(lines: list[str]) -> list[tuple[int, str]]:
    """Parse a file's lines in order into (starting line number, record text) pairs."""
    records, pending = [], []
    for line_no, line in enumerate(lines, 1):
        after_field = re.sub(r'^([^"]|"")*"? *', "", line)
        if after_field and not after_field.startswith(","):
            records, pending = records + pending, []
        pending.append((line_no, line))
        if not has_unclosed_quote(text := "\n".join(line for _, line in pending)):
            records, pending = [*records, (pending[0][0], text)], []
    return records + pending


def test_running_aggregate_accumulates_across_blocks_and_gaps(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 3, 1),
        ("a", 90, 7),
        ("a", 91, 0),
        (None, 4, 2),
    ]
    df = make_df(spark, "key string, place int, value int", rows)
    summed = with_running_aggregate(
        df, "key", "place", F.sum, F.col("value"), "before", block_rows=2
    )
    result = dict(summed.select("place", "before").collect())
    assert result == {1: None, 2: 5, 3: 5, 90: 6, 91: 13, 4: None}


def test_multiline_field_across_splits_does_not_affect_rates_or_format_inference(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    note = '"was\r\n' + "4/14/2024,9,9\r\n" * 1_000 + '"'
    text = f'Date,"won\n(KRW)",JPY\r\n3/4/2024,1,1\r\n13/4/2024,{note},150\r\n3/4/2024,"1,310.5",2'
    path = write_text(tmp_path / "a.csv", text)
    result = read_quotes_csv(session, path, "spot").select(
        "asof_dt", "currency", "spot"
    )
    assert sorted(result.collect()) == [
        (day("2024-04-03"), "JPY", 2),
        (day("2024-04-03"), "won\n(KRW)", 1310.5),
        (day("2024-04-13"), "JPY", 150),
        (day("2024-04-13"), "won\n(KRW)", None),
    ]


def test_strict_load_rejects_embedded_newline_with_bare_cr_line_endings(
    spark, tmp_path
):
    path = write_text(tmp_path / "a.csv", 'Date,A,B\r2024-01-02,"see\nnote",1\r')
    with pytest.raises(Exception, match="bare CR"):
        read_wide_csv(spark, path).collect()
