"""Test how much lake data is scanned to apply a batch of corrections. All rates are synthetic."""

from tenorlake import Lake
from tenorlake.plans import jobs
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.restatement import restate_carry_and_returns
from tenorlake.plans.returns import compute_daily_returns
from tenorlake.streaming.queries import stream_corrections_to_returns
from tenorlake.streaming.sql import STREAM_CORRECTIONS_TO_RETURNS_SQL
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN, RATE_CORRECTIONS
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sample_tables import (
    day,
    make_df,
    parse_timestamp,
    rate,
    weekday_range,
    write_tables,
)
from tests.stages import count_input_rows

DATES = weekday_range("2024-01-01", "2024-01-19")


def make_rate_rows(dates, codes):
    return [
        rate(date, code, days, 2.0)
        for date in dates
        for code in codes
        for days in (0, 90)
    ]


def corrected(lake, base_rates, corrections):
    """Build a lake from the base rates, upsert the corrections and return them as merged."""
    lake.table(EXCHANGE_RATE).overwrite(make_df(lake.spark, EXCHANGE_RATE, base_rates))
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    return lake.table(EXCHANGE_RATE).merge(
        make_df(lake.spark, EXCHANGE_RATE, corrections)
    )


def assert_matches_full_rebuild(lake):
    rates = lake.read(EXCHANGE_RATE)
    carry = carry_from_rates(rates)
    assert_same_rows(lake.read(FX_CARRY), carry)
    assert_same_rows(
        lake.read(FX_RETURN), compute_daily_returns(rates, carry).drop("carry")
    )


def test_corrected_dates_are_scanned_once_for_carry_and_once_for_calendar(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), daily_period="day")
    base_rates = make_rate_rows(DATES, [f"C{n}" for n in range(100)])
    corrections = corrected(
        lake, base_rates, [rate(date, "C0", 0, 3.0) for date in DATES]
    )
    # Three scans of the rates, and six of carry or returns, which have half as many rows.
    assert (
        0
        < count_input_rows(spark, lambda: restate_carry_and_returns(lake, corrections))
        < 7 * len(base_rates)
    )
    assert_matches_full_rebuild(lake)


def test_restatement_matches_rebuild_with_null_keys_duplicates_and_new_dates(
    spark, lake
):
    base_rates = make_rate_rows(
        [*DATES, day("2024-03-01"), None], ["A", "B", None]
    ) + make_rate_rows([DATES[2]], "A")
    corrections = [
        rate(DATES[2], "A", 90, 2.5),
        rate(DATES[8], "B", 0, None),
        rate(DATES[-1], "B", 0, 3.0),
        rate(day("2024-01-13"), "A", 0, 3.0),
        *make_rate_rows([day("2024-01-06"), day("2024-02-10"), None], ["A", None]),
    ]
    restate_carry_and_returns(lake, corrected(lake, base_rates, corrections))
    restate_carry_and_returns(lake, make_df(spark, EXCHANGE_RATE, []))
    assert_matches_full_rebuild(lake)


def test_small_daily_partitions_are_read_in_one_task(spark, tmp_path):
    corrections = [
        (1, parse_timestamp("2024-02-01"), *rate(DATES[3], "A", 0, 3.0), "made up")
    ]
    data_dir = write_tables(
        tmp_path,
        {EXCHANGE_RATE: make_rate_rows(DATES, "AB"), RATE_CORRECTIONS: corrections},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    returns = stream_corrections_to_returns(session, data_dir)
    assert (
        len(returns.inputFiles()) == len(DATES) - 1
        and returns.rdd.getNumPartitions() == 1
    )
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert_matches_sql(returns, STREAM_CORRECTIONS_TO_RETURNS_SQL, data_dir)
