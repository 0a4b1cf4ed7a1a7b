"""Tests for reading CSV folders in splits. Files are synthetic, some deliberately malformed."""

import datetime as dt
import gzip
import os

import pytest

from tenorlake import Lake
from tenorlake.plans import jobs
from tenorlake.tables import (
    EXCHANGE_RATE,
    QUOTE_FILES,
    REJECTED_LINES,
)
from tests.comparison import assert_same_rows
from tests.sample_tables import (
    generate_edge_case_tables,
    day,
    make_df,
    parse_timestamp,
    write_text,
)

CSV_EXPORTS = {
    ("spot", 1): '\ufeff"Date","KRW","EUR"\r\n"3/4/2024","1,310.5","1.25"\r\n'
    '"13/4/2024","1,320"\r\n"2024-04-14","1","1"\r\n"15/4/2024","1,3\r\n"16/4/2024",1,330,1.2\r\n',
    ("points", 2): 'Date,EUR,KRW\n"Apr 3, 2024","none, ""n/a""",-6.5\n\n',
    ("spot", 3): "Date,JPY\n5/6/2024,150\n",
    ("spot", 4): "Date,JPY\n7/7/2024,160\n",
    ("spot", 5): "",
    ("spot", 6): 'Date,"JPY\n2024-04-03,1\n',
}


@pytest.fixture
def small_splits(spark, tmp_path):
    """Return a lake whose session reads files in splits of about a dozen lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return Lake(session, str(tmp_path / "split-lake"), daily_period="year")


@pytest.fixture
def exports(tmp_path):
    for (kind, file_id), text in CSV_EXPORTS.items():
        write_text(tmp_path / f"in/kind={kind}/file_id={file_id}/export.csv", text)
    return str(tmp_path / "in")


def read_rejected_lines(lake):
    return sorted(
        lake.read(REJECTED_LINES).select("file_id", "line_no", "reason").collect()
    )


def test_split_and_whole_file_reads_produce_same_rates_and_rejects(
    spark, lake, small_splits, tmp_path
):
    def make_line(n: int) -> str:
        date = "never" if n % 37 == 0 else day("2024-01-01") + dt.timedelta(n % 9)
        return (
            f"{date},{n},{' ' * (n * 7 % 300)}é"
            + ",1" * (n % 41 == 0)
            + "\r" * (n % 2)
            + "\n"
        )

    large_csv = (
        "\ufeffDate,ZAR,junk\r\n"
        + "".join(map(make_line, range(400)))
        + "x" * 9_000
        + "\nend\r"
    )
    rows = [
        row for row in generate_edge_case_tables()[QUOTE_FILES] if row[-1] is not None
    ]
    rows.append((99, "made_up.csv", "spot", parse_timestamp("2024-01-09"), large_csv))
    for file_id, name, kind, received_at, body in rows:
        folder = (
            f"in/kind={kind}/received_at={received_at:%Y%m%dT%H%M%S}/file_id={file_id}"
        )
        path = write_text(tmp_path / folder / name, body)
    assert small_splits.spark.read.text(path).rdd.getNumPartitions() > 30

    jobs.stage_folder(small_splits, str(tmp_path / "in"), time_part=False)
    jobs.stage_files(lake, make_df(spark, QUOTE_FILES, rows))
    for spec in (EXCHANGE_RATE, REJECTED_LINES):
        assert_same_rows(small_splits.read(spec), lake.read(spec))


def test_folder_with_single_empty_file_records_one_reject(lake, tmp_path):
    os.utime(write_text(tmp_path / "in/50% a+b.csv", ""), (0, 86_400))
    for _ in range(2):
        assert jobs.stage_folder(lake, str(tmp_path / "in"), "spot").isEmpty()
    rejects = lake.read(REJECTED_LINES).drop("file_id").collect()
    assert rejects == [
        ("50% a+b.csv", parse_timestamp("1970-01-02"), 1, "", "empty_file")
    ]
