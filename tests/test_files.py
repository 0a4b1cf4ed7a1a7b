"""Tests for wide CSV ingestion, with a worked example through to returns. Quotes are synthetic."""

import datetime as dt
import os

import pytest

from tenorlake import read_carry, read_forward, read_spot
from tenorlake.plans import jobs
from tenorlake.sources.wide_csv import read_quotes_csv, read_wide_csv
from tenorlake.tables import EXCHANGE_RATE, FX_RETURN, QUOTE_FILES, REJECTED_LINES
from tests.sample_tables import day, make_df, parse_timestamp, write_text

# EUR is inverted, MXN has a blank cell, CHF has no points, and the dates cross a year end.
SPOT = """Date,EUR,JPY,MXN,CHF
2023-12-28,1.25,100,20,0.90
2023-12-29,1.28,102,,0.91
2024-01-02,1.24,101,20.5,0.92
2024-01-03,1.26,100,20.25,0.93
"""
FORWARD_POINTS_CSV = """Date,MXN,JPY,EUR
1/3/2024,0.31,-1.0,0.004
1/2/2024,0.32,-1.2,0.004
12/29/2023,0.30,-1.1,0.005
12/28/2023,0.30,-1.0,0.005
"""
EXPECTED_CARRY = {
    day("2023-12-28"): [-0.015968085, -0.040201343, 0.059554450],
    day("2023-12-29"): [-0.015594562, -0.043371544, None],
    day("2024-01-02"): [-0.012882459, -0.047809334, 0.061956708],
    day("2024-01-03"): [-0.012678299, -0.040201343, 0.060770588],
}
EXPECTED_RETURNS = {
    (day("2023-12-29"), "EUR"): [0.024000000, -0.000153372, 0.023846628, 2023],
    (day("2024-01-02"), "EUR"): [-0.031250000, -0.000727838, -0.031977838, 2024],
    (day("2024-01-03"), "EUR"): [0.016129032, -0.000099808, 0.016029225, 2024],
    (day("2023-12-29"), "JPY"): [-0.019607843, 0.000625541, -0.018982302, 2023],
    (day("2024-01-02"), "JPY"): [0.009900990, 0.000925137, 0.010826127, 2024],
    (day("2024-01-03"), "JPY"): [0.010000000, -0.002058735, 0.007941265, 2024],
    (day("2024-01-03"), "MXN"): [0.012345679, 0.000530122, 0.012875801, 2024],
}


def approx_dict(expected):
    return {key: pytest.approx(values, abs=1e-9) for key, values in expected.items()}


@pytest.fixture(params=["two_files", "folder"])
def staged(request, lake, tmp_path):
    spot_path = write_text(tmp_path / "in/kind=spot/spot.csv", SPOT)
    points_path = write_text(tmp_path / "in/kind=points/points.csv", FORWARD_POINTS_CSV)
    if request.param == "two_files":
        jobs.stage_csv(lake, spot_path, points_path)
    else:
        jobs.stage_folder(lake, str(tmp_path / "in"))
    return lake


def test_carry_and_returns_match_worked_example(staged):
    jobs.build_carry(staged)
    jobs.build_returns(staged)
    assert staged.read(EXCHANGE_RATE).count() == 16 + 12
    carry_rows = read_carry(staged, pivot=True).collect()
    assert {row[0]: list(row[1:]) for row in carry_rows} == approx_dict(EXPECTED_CARRY)
    assert {
        row[:2]: list(row[2:]) for row in staged.read(FX_RETURN).collect()
    } == approx_dict(EXPECTED_RETURNS)


def test_readers_support_both_quote_conventions(staged):
    filters = {"end": "2023-12-28", "currencies": ["EUR"]}
    assert read_spot(staged, **filters).first().spot == 0.8
    assert read_spot(staged, **filters, units_per_usd=False).first().spot == 1.25
    assert read_forward(staged, **filters, tenor_days=90).first().forward == 1 / 1.255
    assert {row.tenor_days for row in read_forward(staged).collect()} == {0, 90}
    with pytest.raises(Exception, match="two rows for the cell"):
        read_forward(staged, tenor_days=[0, 90], pivot=True).collect()


def test_deduplication_keeps_last_line_per_date_across_file_splits(spark, tmp_path):
    dates = [day("2024-01-01") + dt.timedelta(n % 7) for n in range(3_000)]
    lines = "".join(f"{date},{n}\n" for n, date in enumerate(dates))
    path = write_text(tmp_path / "a.csv", "Date,JPY\n" + lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    actual = read_quotes_csv(session, path, "spot").select("asof_dt", "spot").collect()
    assert dict(actual) == {date: n for n, date in enumerate(dates)}


def test_strict_load_skips_blank_dates_and_fails_on_invalid_dates(spark, tmp_path):
    blank_date_path = write_text(tmp_path / "a.csv", SPOT + ",1,2,3,4\n")
    invalid_date_path = write_text(tmp_path / "b.csv", SPOT + "Total,1,2,3,4\n")
    assert read_quotes_csv(spark, blank_date_path, "spot").count() == 16
    with pytest.raises(Exception, match="not a date: Total"):
        read_quotes_csv(spark, invalid_date_path, "spot").collect()
    with pytest.raises(ValueError, match="no Date column"):
        read_wide_csv(spark, write_text(tmp_path / "c.csv", "Day,EUR\n"))


def test_strict_load_fails_on_extra_fields(spark, lake, tmp_path):
    path = write_text(tmp_path / "a.csv", "Date,EUR,JPY\n2024-01-02,1,10,141.5\n")
    with pytest.raises(Exception, match="more fields than its header on 2024-01-02"):
        jobs.stage_csv(
            lake, path, write_text(tmp_path / "points.csv", FORWARD_POINTS_CSV)
        )
    with pytest.raises(Exception, match="more fields than its header"):
        read_wide_csv(spark, path).collect()


@pytest.mark.parametrize("line", ["2024-01-02,1,10,141.5", '2024-01-02,"1,10",141.5'])
def test_stage_folder_rejects_lines_with_extra_commas(lake, tmp_path, line):
    path = write_text(tmp_path / "kind=spot" / "a.csv", f"Date,EUR,JPY\n{line}\n")
    assert (
        jobs.stage_folder(lake, path).isEmpty() and lake.read(EXCHANGE_RATE).isEmpty()
    )
    assert lake.read(REJECTED_LINES).first().reason == "too_many_fields"


def test_reads_csv_with_thousands_of_currency_columns(spark, tmp_path):
    indices = range(21_000)
    lines = ['\ufeff"Date",' + ",".join(f'"C{n}"' for n in indices)]
    lines.append("1/2/2024 16:30:00, " + " ,".join(map(str, indices)))
    path = write_text(tmp_path / "a.csv", "\r\n".join(lines))
    actual = read_quotes_csv(spark, path, "spot").collect()
    assert set(actual) == {(day("2024-01-02"), f"C{n}", n) for n in indices}


def test_stage_folder_parses_timestamps_and_received_at_partitions(lake, tmp_path):
    files = {
        "kind=spot/received_at=20240105T093000/a.csv": "Date,JPY\n2024-01-02 23:59:59,2",
        "kind=spot/received_at=20240105T092959.999999/b.csv": "Date,JPY\n2024-01-02,1",
        "kind=points/file_id=7/c.csv": "Date,JPY\n1/2/2024 00:00:00,.5\n1/2/2024 24:00:00,9",
    }
    for name, text in files.items():
        write_text(tmp_path / "in" / name, text)
    jobs.stage_folder(lake, str(tmp_path / "in"))
    rates = lake.read(EXCHANGE_RATE).select("tenor", "rate").collect()
    assert dict(rates) == {"spot": 2, "3M": 2.5}
    assert lake.read(REJECTED_LINES).select("file_id", "line_no").collect() == [(7, 3)]


def test_read_wide_csv_fails_on_mismatched_headers(spark, tmp_path):
    write_text(tmp_path / "a.csv", "Date,EUR,JPY\n2024-01-02,1.1,140\n")
    write_text(tmp_path / "b.csv", "Date,JPY,EUR\n2024-01-03,141,1.2\n")
    with pytest.raises(Exception, match="different headers"):
        read_wide_csv(spark, str(tmp_path)).collect()


def test_most_recently_modified_file_takes_precedence(lake, tmp_path):
    for name, quote, mtime in [("a", 2, 2_000), ("b", 1, 1_000)]:
        path = write_text(
            tmp_path / f"in/{name}.csv", f"\ufeffDate,JPY\r\n2024-01-02,{quote}\r\n"
        )
        os.utime(path, (mtime, mtime))
    jobs.stage_folder(lake, str(tmp_path / "in"), "spot")
    assert [row.spot for row in read_spot(lake).collect()] == [2.0]


def test_malformed_files_and_lines_are_quarantined_once(spark, lake):
    partially_valid_csv = "Date,EUR\n2024-01-02,1\n\n2024-02-30,1\n1/2/2024,1,2"
    bodies = [None, "export failed\ntry again", partially_valid_csv]
    rows = [
        (n, "made_up.csv", "spot", parse_timestamp("2024-01-05"), body)
        for n, body in enumerate(bodies)
    ]
    for _ in range(2):
        jobs.stage_files(lake, make_df(spark, QUOTE_FILES, rows))
    rejects = (
        lake.read(REJECTED_LINES)
        .select("file_id", "line_no", "line", "reason")
        .collect()
    )
    assert sorted(map(tuple, rejects)) == [
        (0, 1, "", "empty_file"),
        (1, 1, "export failed", "bad_header"),
        (2, 4, "2024-02-30,1", "bad_date"),
        (2, 5, "1/2/2024,1,2", "too_many_fields"),
    ]
