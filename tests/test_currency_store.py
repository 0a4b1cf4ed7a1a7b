"""Tests for tables bucketed and sorted by currency, and for date bounds from Parquet footers."""

import re

import pyarrow.parquet as pq
import pytest

from tenorlake import Lake, read_spot
from tenorlake.operators.calendar import lag_panel
from tenorlake.operators.queries import rate_date_bounds
from tenorlake.operators.selection import get_date_bounds
from tenorlake.plans.returns import (
    compute_daily_returns,
    build_returns_calendar,
    build_spot_carry_panel,
)
from tenorlake.runtime import clone_session
from tenorlake.sources.by_currency import BucketedCurrencyStore, store_by_currency
from tenorlake.sources.footers import read_footer_stats
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.sql_parts import PANEL, RETURNS_WITH_CARRY, lagged_panel_sql
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import get_executed_plan, sum_scan_metric
from tests.sample_tables import make_arrow_table, day, rate

CURRENCIES, DAYS = 200, 500


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory) -> BucketedCurrencyStore:
    lake = create_scratch_lake(spark, awkward_dir, EXCHANGE_RATE, FX_CARRY)
    return store_by_currency(
        lake, str(tmp_path_factory.mktemp("store") / "it's here"), buckets=3
    )


@pytest.fixture(scope="module")
def both_layouts(spark, tmp_path_factory) -> tuple[Lake, BucketedCurrencyStore]:
    """Store the same synthetic spot rates (even codes C0000 to C0398) by date and by currency."""
    rates_df = spark.range(CURRENCIES * DAYS).selectExpr(
        f"DATE '2022-01-01' + int(id DIV {CURRENCIES}) AS asof_dt",
        f"printf('C%04d', id % {CURRENCIES} * 2) AS currency",
        *(
            "0 AS tenor_days",
            "'spot' AS tenor",
            "sqrt(id) AS rate",
            "sqrt(id) AS units_per_usd",
        ),
    )
    root = tmp_path_factory.mktemp("layouts")
    lake = Lake(spark, str(root / "lake"), "year")
    store = BucketedCurrencyStore(spark, str(root / "store"))
    lake.table(EXCHANGE_RATE).overwrite(rates_df)
    store.write(EXCHANGE_RATE, rates_df, buckets=2, row_group_bytes=64 << 10)
    return lake, store


def test_bucketed_join_and_lag_avoid_shuffle(store, awkward_dir):
    rates_df = store.read(EXCHANGE_RATE)
    carry_df = store.read(FX_CARRY)
    panel_df = build_spot_carry_panel(rates_df, carry_df, bucketed=True)
    lagged_df = lag_panel(
        panel_df, ["spot", "carry"], 5, build_returns_calendar(rates_df, carry_df)
    )
    for result_df, expected_sql in [
        (panel_df, PANEL),
        (
            lagged_df,
            f"SELECT * EXCLUDE (prev_dt, has_prev) FROM ({lagged_panel_sql(PANEL, 5)})",
        ),
        (compute_daily_returns(rates_df, carry_df, bucketed=True), RETURNS_WITH_CARRY),
    ]:
        main_plan, _, _calendar_plan = get_executed_plan(result_df).partition(
            "BroadcastExchange"
        )
        assert "Exchange" not in main_plan and main_plan.count("Bucketed: true") == 2
        assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_store_is_readable_after_catalog_drop_and_rejects_overwrite(
    spark, store, awkward_dir
):
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    panel_df = build_spot_carry_panel(
        store.read(EXCHANGE_RATE), store.read(FX_CARRY), bucketed=True
    )
    assert "Exchange" not in get_executed_plan(panel_df)
    with pytest.raises(FileExistsError):
        store.write(FX_CARRY, store.read(FX_CARRY).limit(0), buckets=3)
    with pytest.raises(FileNotFoundError):
        store.read(FX_RETURN)
    assert_matches_sql(panel_df, PANEL, awkward_dir)


def test_join_is_correct_with_mismatched_bucket_counts(
    spark, store, awkward_dir, tmp_path
):
    other_store = BucketedCurrencyStore(spark, str(tmp_path))
    other_store.write(FX_CARRY, store.read(FX_CARRY), buckets=2)
    panel_df = build_spot_carry_panel(
        store.read(EXCHANGE_RATE), other_store.read(FX_CARRY), bucketed=True
    )
    assert_matches_sql(panel_df, PANEL, awkward_dir)


def test_currency_filter_prunes_row_groups(both_layouts):
    by_date_df, by_currency_df = (
        read_spot(source, currencies="C0200") for source in both_layouts
    )
    assert sum_scan_metric(by_date_df, "numOutputRows") > 0.9 * CURRENCIES * DAYS
    assert (
        DAYS
        <= sum_scan_metric(by_currency_df, "numOutputRows")
        < 0.05 * CURRENCIES * DAYS
    )
    assert_same_rows(by_currency_df, by_date_df)


def test_bloom_filters_prune_row_groups_that_min_max_stats_cannot(spark, both_layouts):
    def count_scanned_rows(bloom_enabled: str) -> int:
        session = clone_session(spark, {"parquet.filter.bloom.enabled": bloom_enabled})
        rates_df = session.read.parquet(both_layouts[1].path(EXCHANGE_RATE))
        return sum_scan_metric(rates_df.filter("currency = 'C0201'"), "numOutputRows")

    assert count_scanned_rows("true") == 0 < count_scanned_rows("false")


def test_date_bounds_use_aggregate_pushdown(spark, small_dir):
    bounds_df = rate_date_bounds(spark, small_dir)
    assert re.search(
        r"PushedAggregation: \[MIN\(asof_dt\), MAX\(asof_dt\)",
        get_executed_plan(bounds_df),
    )
    assert_same_rows(
        bounds_df, get_date_bounds(read_input(spark, small_dir, EXCHANGE_RATE))
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize(
    "dates, options, from_footers",
    [
        (["1969-12-31", None], {}, True),
        (["1969-12-31", None], {"row_group_size": 1}, False),
        (["1969-12-31", None], {"write_statistics": False}, False),
        ([], {}, False),
    ],
    ids=["ordinary", "undated row group", "no statistics", "no rows"],
)
def test_falls_back_to_scan_when_footer_stats_are_missing(
    spark, tmp_path, dates, options, from_footers
):
    dates_by_file = {
        "a": [day("2024-01-05"), day("2024-01-02")],
        "b": [text and day(text) for text in dates],
    }
    for name, file_dates in dates_by_file.items():
        table = make_arrow_table(
            EXCHANGE_RATE, [rate(date, "JPY", 0, 1.0) for date in file_dates]
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", **options)
    stats_df = read_footer_stats(spark, str(tmp_path), EXCHANGE_RATE)
    all_dates = dates_by_file["a"] + dates_by_file["b"]
    non_null_dates = list(filter(None, all_dates))
    assert stats_df.collect() == [
        (
            min(non_null_dates),
            max(non_null_dates),
            len(all_dates),
            all_dates.count(None),
        )
    ]
    assert ("PushedAggregation: [MIN" in get_executed_plan(stats_df)) == from_footers
