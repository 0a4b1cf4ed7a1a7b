import bisect
import calendar
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tenorlake.functions import clock, imm, parsing, pricing
from tests.sample_tables import INVALID_VALUES, day, make_df, parse_timestamp


def evaluate_expression(spark, schema, rows, expression):
    return [
        value for (value,) in make_df(spark, schema, rows).select(expression).collect()
    ]


def test_imm_dates_match_reference_calendar(spark):
    imm_dates = [
        dt.date(
            year, month, [w[2] for w in calendar.monthcalendar(year, month) if w[2]][2]
        )
        for year in range(2015, 2032)
        for month in (3, 6, 9, 12)
    ]
    start_dates = [day("2019-01-01") + dt.timedelta(days) for days in range(8 * 365)]
    cases = [(start, offset) for start in start_dates for offset in range(-9, 10)]
    expected = [
        imm_dates[bisect.bisect_right(imm_dates, start) + step] for start, step in cases
    ]
    assert (
        evaluate_expression(
            spark, "start date, step int", cases, imm.imm_date("start", "step")
        )
        == expected
    )


def test_imm_dates_outside_years_1_to_9999_are_null(spark):
    cases = {
        (day("9999-12-01"), 0): day("9999-12-15"),
        (day("9999-12-15"), 0): None,
        (day("9999-12-31"), -1): day("9999-12-15"),
        (day("0001-01-05"), 0): day("0001-03-21"),
        (day("0001-01-05"), -1): None,
        (day("2024-01-15"), 2**31 - 1): None,
        (None, 0): None,
    }
    actual = evaluate_expression(
        spark, "start date, step int", cases, imm.imm_date("start", "step")
    )
    assert actual == list(cases.values())


def test_imm_date_accepts_timestamps(spark):
    rows = [
        (parse_timestamp("2024-03-19 23:59"),),
        (parse_timestamp("2024-03-20 00:00"),),
    ]
    actual = evaluate_expression(spark, "at timestamp_ntz", rows, imm.imm_date("at"))
    assert actual == [day("2024-03-20"), day("2024-06-19")]


@pytest.mark.parametrize(
    "tenor, n_days, expected",
    [
        ("1M", 1, -0.001787310),
        ("3M", 1, -0.002271807),
        ("6M", 1, -0.002387461),
        ("1Y", 1, -0.002445293),
        ("3M", 5, -0.001347060),
        ("2W", 1, None),
    ],
)
def test_carry_return_by_tenor_and_horizon(spark, tenor, n_days, expected):
    return_expr = pricing.carry_return(
        0.05, 0.06, n_days, pricing.tenor_trading_days("tenor")
    )
    (actual,) = evaluate_expression(spark, "tenor string", [(tenor,)], return_expr)
    assert actual == pytest.approx(expected, abs=1e-9)


def test_carry_is_zero_at_par_and_changes_sign_with_quote_convention(spark):
    rng = random.Random(3)
    rows = [(rng.expovariate(), rng.expovariate()) for _ in range(200)]
    rates_df = make_df(spark, "s double, f double", rows)
    for par_carry, carry, inverted_carry, market_carry in rates_df.select(
        pricing.carry("s", "s", 90),
        pricing.carry("s", "f", 90),
        pricing.carry(1 / F.col("s"), 1 / F.col("f"), 90),
        pricing.market_carry(F.lit("GBP"), "s", "f", 90),
    ).collect():
        assert par_carry == 0
        assert inverted_carry == pytest.approx(-carry) and market_carry == -carry


def test_carry_is_null_for_invalid_rates_or_zero_tenor(spark):
    rows = [(value, 1.0, 90) for value in INVALID_VALUES] + [
        (1.0, value, 90) for value in INVALID_VALUES
    ]
    rows += [(-1.0, -2.0, 90), (1.0, 2.0, 0)]
    actual = evaluate_expression(
        spark, "s double, f double, d int", rows, pricing.carry("s", "f", "d")
    )
    assert set(actual) == {None}


def test_only_usd_per_unit_currencies_are_inverted(spark):
    rows = [("EUR", 1.25), ("NZD", 0.0), ("eur", 1.25), ("JPY", 100.0), ("JPY", 0.0)]
    actual = evaluate_expression(
        spark, "code string, rate double", rows, pricing.units_per_usd("code", "rate")
    )
    assert actual == [0.8, None, 1.25, 100.0, 0.0]


def test_numbers_are_parsed_strictly(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "-2.": -2.0, "1E3": 1000.0, "007": 7.0}
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "1e",
        "--1",
        "１",
    ]
    actual = evaluate_expression(
        spark, "text string", zip([*valid, *invalid]), parsing.parse_number("text")
    )
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_dates_are_parsed_strictly_and_month_first(spark):
    valid = {
        "2024-02-29": "2024-02-29",
        " 1/2/2024": "2024-01-02",
        "12/31/1999": "1999-12-31",
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-1-2",
        "2024",
        "31/12/1999",
        "1/2/24",
        "2024-01-02\n",
    ]
    actual = evaluate_expression(
        spark, "text string", zip([*valid, *invalid]), parsing.parse_date("text")
    )
    assert actual == [*map(day, valid.values())] + [None] * len(invalid)


def test_parse_date_accepts_custom_formats(spark):
    date_expr = parsing.parse_date("text", ["d.M.yyyy", "yyyyMMdd"])
    actual = evaluate_expression(
        spark, "text string", zip(["2.1.2024", "20240103", "2024-01-04"]), date_expr
    )
    assert actual == [day("2024-01-02"), day("2024-01-03"), None]


def test_clock_ignores_daylight_saving(spark):
    rows = [
        (parse_timestamp("2023-03-12 01:59:59.5"), parse_timestamp("2023-03-12 02:30"))
    ]
    elapsed_micros = clock.timestamp_to_micros("b") - clock.timestamp_to_micros("a")
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(spark, schema, rows, elapsed_micros) == [1_800_500_000]
    assert evaluate_expression(spark, schema, rows, clock.hour_start("b")) == [
        parse_timestamp("2023-03-12 02:00")
    ]
