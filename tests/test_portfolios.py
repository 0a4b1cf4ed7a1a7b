"""Test settlement and signal weights against hand-computed results on synthetic data."""

import pytest
from pyspark.sql import functions as F

from tenorlake.portfolio.queries import rebalance_signal_portfolios
from tenorlake.portfolio.rebalance import rebalance
from tenorlake.portfolio.settlement import settle
from tenorlake.tables import EXCHANGE_RATE, FORWARD_POSITIONS
from tests.sample_tables import day, make_df, rate

MARCH = day("2023-03-15")
JUNE = day("2023-06-21")
SEPTEMBER = day("2023-09-20")


def test_settle_returns_expected_settlements(spark):
    spots = {
        "2023-03-14": 90.0,
        "2023-03-15": 100.0,
        "2023-03-16": 125.0,
        "2023-06-21": -999.0,
    }
    rates = [rate(day(date), "JPY", 0, spot) for date, spot in spots.items()]
    rates += [rate(day("2023-03-16"), "MXN", 0, 20.0), rate(JUNE, "JPY", 90, 1.0)]
    deals = [
        (1, "JPY", 0, 1_000, 110.0),
        (1, "JPY", None, -500, 102.0),
        (1, "JPY", 1, 1_000, 100.0),
        (1, "JPY", 2, 1_000, 0.0),
        (2, "MXN", 0, 1_000, 20.0),
        # Excluded: not yet matured, maturity before the start date, and null notional.
        (1, "JPY", 3, 1_000, 100.0),
        (1, "JPY", -1, 1_000, 100.0),
        (1, "JPY", 0, None, 100.0),
    ]
    start = day("2023-01-10")
    rows = [
        (n, book, code, start, *deal, None)
        for n, (book, code, *deal) in enumerate(deals)
    ]
    positions = make_df(spark, FORWARD_POSITIONS, rows)
    result = settle(positions, make_df(spark, EXCHANGE_RATE, rates), SEPTEMBER)
    rounded = result.withColumns(
        {name: F.round(name, 6) for name in result.columns[-2:]}
    )
    assert sorted(rounded.collect()) == [
        (0, 1, "JPY", MARCH, MARCH, 100, 100, 90),
        (1, 1, "JPY", MARCH, MARCH, 100, -10, 90),
        (2, 1, "JPY", JUNE, day("2023-03-16"), 125, -200, -110),
        (3, 1, "JPY", SEPTEMBER, day("2023-03-16"), 125, None, -110),
        (4, 2, "MXN", MARCH, None, None, None, 0),
    ]


def test_rebalance_returns_expected_weights_trades_and_exits(spark):
    carry = {
        "2023-01-05": {"A": 9.0},
        "2023-01-30": {"A": 0.01, "B": 0.02, "C": 0.02 + 1e-13, "D": 0.04},
        "2023-02-27": {"A": 0.05, "B": 0.05},
    }
    rows = [
        (day(date), *quote, 0.1, 0.1) for date in carry for quote in carry[date].items()
    ]
    schema = "asof_dt date, currency string, carry double, spot_return double, total_return double"
    result = rebalance(make_df(spark, schema, rows))
    february = day("2023-02-01")
    march = day("2023-03-01")
    assert sorted(result.collect()) == [
        ("carry", february, "A", -1, -1, pytest.approx(-0.1)),
        ("carry", february, "B", 0, 0, 0),
        ("carry", february, "C", 0, 0, 0),
        ("carry", february, "D", 1, 1, 0),
        ("carry", march, "A", 0, 1, 0),
        ("carry", march, "B", 0, 0, 0),
        ("carry", march, "C", 0, 0, 0),
        ("carry", march, "D", 0, -1, 0),
    ]


def test_portfolios_are_neutral_and_cumulative_trades_equal_weights(spark, small_dir):
    result = (
        rebalance_signal_portfolios(spark, small_dir).orderBy("month_start").toPandas()
    )
    assert result["signal"].nunique() == 4
    assert result.groupby(["signal", "month_start"])["weight"].sum().abs().max() < 1e-12
    cumulative_trades = result.groupby(["signal", "currency"])["trade"].cumsum()
    assert (cumulative_trades - result["weight"]).abs().max() < 1e-12
