"""Test the row count metrics that the returns job collects on write. All quotes are synthetic."""

import pytest

from tenorlake.plans import jobs
from tenorlake.plans.tally import WriteMetrics, DropThresholdExceededError
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN
from tests.sample_tables import day, make_df, rate

ABSENT = object()
# (spot, carry) for each currency on four consecutive days.
SERIES = {
    "CLEAN": [(2.0, 0.01)] * 4,
    "BLANK": [(2.0, 0.01), (None, 0.01), (2.0, 0.01), (2.0, None)],
    "LATE": [(2.0, ABSENT), (2.0, ABSENT), (2.0, 0.01), (2.0, 1e9)],
}
EXPECTED_COUNTS = {
    "written": 3,
    "no_carry_row": 2,
    "bad_spot": 1,
    "bad_carry": 1,
    "first_date": 2,
    "no_prior_row": 1,
    "bad_prior": 1,
    "overflow": 1,
}


@pytest.fixture
def quoted(spark, lake):
    rows = [
        (day(f"2024-01-0{day_of_month}"), code, *quote)
        for code, quotes in SERIES.items()
        for day_of_month, quote in enumerate(quotes, 2)
    ]
    rates = [rate(date, code, 0, spot) for date, code, spot, _ in rows]
    carry = [
        (date, code, 90, value) for date, code, _, value in rows if value is not ABSENT
    ]
    lake.table(EXCHANGE_RATE).overwrite(make_df(spark, EXCHANGE_RATE, rates))
    lake.table(FX_CARRY).overwrite(make_df(spark, FX_CARRY, carry))
    return lake


def test_metrics_match_expected_counts_and_respect_filters(quoted):
    assert jobs.build_returns(quoted) == EXPECTED_COUNTS
    assert quoted.read(FX_RETURN).count() == EXPECTED_COUNTS["written"]
    zero_counts = dict.fromkeys(EXPECTED_COUNTS, 0)
    last_day_counts = jobs.build_returns(quoted, "2024-01-05", warm_up=True)
    assert last_day_counts == zero_counts | {
        "written": 1,
        "bad_carry": 1,
        "overflow": 1,
    }
    assert jobs.build_returns(quoted, currencies=[]) == zero_counts
    assert jobs.build_returns(quoted, currencies="LATE") == zero_counts | {
        "no_carry_row": 2,
        "first_date": 1,
        "overflow": 1,
    }


def test_exceeding_drop_threshold_aborts_write(quoted):
    with pytest.raises(DropThresholdExceededError, match="'no_carry_row': 2"):
        jobs.build_returns(quoted, max_dropped_share=0.74)
    assert not quoted.table(FX_RETURN).exists()
    assert jobs.build_returns(quoted, max_dropped_share=0.75) == EXPECTED_COUNTS


def test_collecting_metrics_does_not_recompute_rows(spark, lake):
    rows_computed = spark.sparkContext.accumulator(0)
    metrics = WriteMetrics(["odd"])
    df = spark.range(10).selectExpr(
        *("DATE '2024-01-02' AS asof_dt", "string(id) AS currency", "90 AS tenor_days"),
        *("0D AS carry", "if(id % 2 = 1, 'odd', NULL) AS reason"),
    )

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    lake.table(FX_CARRY).merge(df.mapInArrow(count_rows, df.schema), sift=metrics.sift)
    assert metrics.counts() == {"written": 5, "odd": 5} and rows_computed.value == 10
