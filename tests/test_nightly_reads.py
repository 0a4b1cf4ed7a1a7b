"""Test how many rows a nightly run scans from external Parquet history. All data is synthetic."""

import pytest

from tenorlake import Lake
from tenorlake.plans import jobs
from tenorlake.plans.recent import RecentLake
from tenorlake.sources.inputs import input_path
from tenorlake.sources.queries import export_plain_lake
from tenorlake.sources.sql import EXPORT_PLAIN_LAKE_SQL
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN, QUOTE_FEED
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sample_tables import day, make_df, message, rate, weekday_range, write_tables
from tests.stages import count_input_rows

NIGHTLY_MESSAGES = [
    message(1, "2024-01-15 16:00", 1.1),
    message(2, "2024-01-15 16:00", 0.01, tenor="3M"),
]


def make_history_tables(dates, currencies):
    keys = [(date, currency) for date in dates for currency in currencies]
    return {
        EXCHANGE_RATE: [
            rate(*key, tenor_days, 2.0) for key in keys for tenor_days in (0, 90)
        ],
        FX_CARRY: [(*key, 90, 0.01) for key in keys],
    }


def seed_lake_tables(lake, base_dir, tables):
    data_dir = write_tables(base_dir, tables)
    for spec in tables:
        lake.table(spec).start_from(input_path(data_dir, spec))


def test_carry_and_returns_share_one_history_scan(spark, lake, tmp_path):
    tables = make_history_tables(
        weekday_range("2014-01-01", "2024-01-12"), ["EUR", "JPY"]
    )
    seed_lake_tables(lake, tmp_path, tables)
    rows_read = count_input_rows(
        spark,
        lambda: jobs.run_nightly(lake, make_df(spark, QUOTE_FEED, NIGHTLY_MESSAGES)),
    )
    assert 0 < rows_read < 3.5 * sum(map(len, tables.values()))
    assert [row[:2] for row in lake.read(FX_RETURN).collect()] == [
        (day("2024-01-15"), "EUR")
    ]


def test_merges_share_one_history_scan_per_nightly_run(spark, lake, tmp_path):
    tables = make_history_tables(
        weekday_range("2004-01-01", "2024-01-12"), ["EUR", "JPY"]
    )
    seed_lake_tables(lake, tmp_path, tables)
    for _ in range(2):
        rows_read = count_input_rows(
            spark,
            lambda: jobs.run_nightly(
                lake, make_df(spark, QUOTE_FEED, NIGHTLY_MESSAGES)
            ),
        )
        assert 0 < rows_read < 1.5 * sum(map(len, tables.values()))
        assert lake.read(EXCHANGE_RATE).count() == len(tables[EXCHANGE_RATE]) + 2


@pytest.mark.parametrize("period", ["day", "month", "year"])
def test_prefetch_does_not_change_read_or_merge_results(spark, tmp_path, period):
    early_date = day("2023-12-29")
    duplicate_date = day("2024-01-12")
    dates = [
        early_date,
        day("2024-01-02"),
        duplicate_date,
        duplicate_date,
        day("2025-03-03"),
        None,
    ]
    baseline_lake, backing_lake = (
        Lake(spark, str(tmp_path / name), period) for name in ("plain", "other")
    )
    for lake in (baseline_lake, backing_lake):
        seed_lake_tables(
            lake, tmp_path, make_history_tables(dates, ["EUR", "JPY", None])
        )
    recent_lake = RecentLake.of(backing_lake, day("2024-01-10")).fetch(EXCHANGE_RATE)
    for batch_dates in ([duplicate_date], [early_date, duplicate_date, None]):
        batch = make_df(
            spark, EXCHANGE_RATE, [rate(date, "JPY", 0, 3.0) for date in batch_dates]
        )
        for lake in (baseline_lake, recent_lake):
            lake.table(EXCHANGE_RATE).merge(batch)
        for start in (None, "2023-12-01", "2024-01-10"):
            assert_same_rows(
                recent_lake.read(EXCHANGE_RATE, start),
                baseline_lake.read(EXCHANGE_RATE, start),
            )
    assert_same_rows(
        backing_lake.read(EXCHANGE_RATE), baseline_lake.read(EXCHANGE_RATE)
    )


def test_nightly_run_with_empty_history_writes_closing_rates(spark, lake, tmp_path):
    (tmp_path / "no_files").mkdir()
    lake.table(FX_CARRY).start_from(str(tmp_path / "no_files"))
    seed_lake_tables(lake, tmp_path, {EXCHANGE_RATE: []})
    jobs.run_nightly(lake, make_df(spark, QUOTE_FEED, NIGHTLY_MESSAGES))
    assert [
        lake.read(spec).count() for spec in (EXCHANGE_RATE, FX_CARRY, FX_RETURN)
    ] == [2, 1, 0]


def test_prefetch_does_not_copy_partitioned_table(spark, lake):
    rates = make_df(spark, EXCHANGE_RATE, [rate(day("2024-01-12"), "EUR", 0, 2.0)])
    lake.table(EXCHANGE_RATE).overwrite(rates)
    recent_lake = RecentLake.of(lake, day("2024-01-10")).fetch(EXCHANGE_RATE)
    files = recent_lake.read(EXCHANGE_RATE, "2024-01-10").inputFiles()
    assert files == lake.read(EXCHANGE_RATE).inputFiles()


@pytest.mark.parametrize(
    "last_date", ["2024-01-15", "2023-11-30"], ids=["overlap", "hole"]
)
def test_export_handles_null_keys_duplicate_messages_and_date_gaps(
    spark, tmp_path, last_date
):
    tables = make_history_tables(
        [*weekday_range("2023-11-27", last_date), None], ["EUR", "eur"]
    )
    feed = [
        *NIGHTLY_MESSAGES,
        *NIGHTLY_MESSAGES,
        message(3, None),
        message(4, "2024-01-10 09:00", currency=None),
    ]
    data_dir = write_tables(tmp_path, tables | {QUOTE_FEED: feed})
    assert_matches_sql(
        export_plain_lake(spark, data_dir), EXPORT_PLAIN_LAKE_SQL, data_dir
    )
