"""Run lake jobs in a scratch lake against a directory of read-only input tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tenorlake.operators.keyed import deduplicate_keep_last
from tenorlake.plans import jobs
from tenorlake.plans.carry import carry_from_rates, join_forward_spot
from tenorlake.plans.corrections import compute_return_changes, build_version_history
from tenorlake.plans.date_refresh import refresh_dates
from tenorlake.plans.rates import (
    join_spot_points,
    compute_outright_forwards,
    union_spot_and_forward,
    tag_tenor,
)
from tenorlake.plans.returns import (
    build_calendar_report,
    compute_daily_returns,
    build_spot_carry_panel,
)
from tenorlake.runtime import run_concurrently, new_scratch_path
from tenorlake.sources.by_currency import store_by_currency
from tenorlake.sources.deliveries import CELL_ORDER, parse_quote_cells
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.sources.lake import Lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    FX_RETURN_BY_HORIZON,
    PANEL_KEY,
    QUOTE_FEED,
    QUOTE_FILES,
    RATE_CORRECTIONS,
)

REFRESH_START = "2023-12-15"
REFRESH_END = "2024-01-12"
REFRESH_CURRENCIES = ("EUR", "GBP", "JPY", "MXN")


def read_rates_and_carry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, EXCHANGE_RATE), read_input(
        spark, data_dir, FX_CARRY
    )


def returns_with_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complete daily returns per currency, with each day's carry, without writing them."""
    return compute_daily_returns(*read_rates_and_carry(spark, data_dir))


def stage_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered spot and points files into a new rate table."""
    lake = create_scratch_lake(spark)
    jobs.stage_files(lake, read_input(spark, data_dir, QUOTE_FILES))
    return lake.read(EXCHANGE_RATE)


def backfill_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rates from the delivered files and return the updated rate table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    jobs.stage_files(lake, read_input(spark, data_dir, QUOTE_FILES))
    return lake.read(EXCHANGE_RATE)


def load_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's daily closing rates and return the updated rate table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, period="month")
    jobs.load_feed(lake, read_input(spark, data_dir, QUOTE_FEED))
    return lake.read(EXCHANGE_RATE)


def upsert_rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each key and return the updated rate table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    jobs.upsert_corrections(lake, read_input(spark, data_dir, RATE_CORRECTIONS))
    return lake.read(EXCHANGE_RATE)


def build_fx_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new three-month carry table from the stored rates."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    jobs.build_carry(lake)
    return lake.read(FX_CARRY)


def rebuild_carry_all_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert carry for every forward tenor, and return the updated carry table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    jobs.build_carry(lake, tenor_days=None)
    return lake.read(FX_CARRY)


def refresh_carry_window(
    spark: SparkSession,
    data_dir: str,
    start: str = REFRESH_START,
    end: str = REFRESH_END,
) -> DataFrame:
    """Recompute carry for ``REFRESH_CURRENCIES`` in a date range and return the full table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY, period="month")
    jobs.build_carry(lake, start, end, REFRESH_CURRENCIES)
    return lake.read(FX_CARRY)


def build_fx_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table of daily spot, carry and total returns per currency."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    jobs.build_returns(lake)
    return lake.read(FX_RETURN)


def return_build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the returns job and report the number of spot rows written and dropped, by reason."""
    counts = jobs.build_returns(
        create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    )
    return spark.createDataFrame(
        pa.table({"outcome": [*counts], "spot_rows": [*counts.values()]})
    )


def bucketed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns from currency-bucketed tables, so the join and lag need no shuffle."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    store = store_by_currency(lake, new_scratch_path(spark, "by-currency"))
    return compute_daily_returns(
        store.read(EXCHANGE_RATE), store.read(FX_CARRY), bucketed=True
    )


def build_returns_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table of one-day, one-week and one-month returns for every forward tenor."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    jobs.build_horizon_returns(lake)
    return lake.read(FX_RETURN_BY_HORIZON)


def refresh_returns_window(
    spark: SparkSession,
    data_dir: str,
    start: str = REFRESH_START,
    end: str = REFRESH_END,
) -> DataFrame:
    """Build the returns table, then refresh a date range using carry restated from the rates."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    jobs.build_returns(lake)
    restated_carry = carry_from_rates(lake.read(EXCHANGE_RATE, start, end))
    jobs.build_returns(lake, start, end, carry=restated_carry)
    return lake.read(FX_RETURN)


def refresh_slice_with_warm_up(
    spark: SparkSession,
    data_dir: str,
    start: str = REFRESH_START,
    end: str = REFRESH_END,
) -> DataFrame:
    """Refresh a slice of carry and returns, including its first date, and read all returns."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY, period="month")
    jobs.build_returns(lake)
    jobs.build_carry(lake, start, end, REFRESH_CURRENCIES)
    jobs.build_returns(lake, start, end, REFRESH_CURRENCIES, warm_up=True)
    return lake.read(FX_RETURN)


def refresh_corrected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, refresh carry and returns on those dates, and read the returns table."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY, period="month")
    jobs.build_returns(lake)
    corrected_rates = jobs.upsert_corrections(
        lake, read_input(spark, data_dir, RATE_CORRECTIONS)
    )
    refresh_dates(lake, corrected_rates)
    return lake.read(FX_RETURN)


def append_daily_returns(
    spark: SparkSession, data_dir: str, built_until: str = "2023-12-20"
) -> DataFrame:
    """Build returns through ``built_until``, then return the rows appended by a catch-up run."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    jobs.build_returns(lake, end=built_until)
    return jobs.catch_up_returns(lake)


def files_to_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from only the delivered files and read its returns table."""
    lake = create_scratch_lake(spark)
    jobs.run_files(lake, read_input(spark, data_dir, QUOTE_FILES))
    return lake.read(FX_RETURN)


def nightly_lake_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rates, carry and returns from the feed, and read the returns table."""
    return build_lake_with_nightly_update(spark, data_dir).read(FX_RETURN)


def build_lake_with_nightly_update(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake of stored rates, carry and derived returns, then apply the feed."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY, period="month")
    jobs.build_returns(lake)
    jobs.run_nightly(lake, read_input(spark, data_dir, QUOTE_FEED))
    return lake


def build_lake_from_rates(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> Lake:
    """Copy the stored rates into a scratch lake and derive carry and returns from them."""
    lake = create_scratch_lake(spark, period=period)
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    run_concurrently(
        spark,
        lambda: lake.table(EXCHANGE_RATE).overwrite(rates),
        lambda: lake.table(FX_CARRY).overwrite(carry_from_rates(rates)),
    )
    jobs.build_returns(lake)
    return lake


def restate_corrected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction batch to rates, carry and returns, and read the returns table."""
    lake = build_lake_from_rates(spark, data_dir)
    jobs.run_corrections(lake, read_input(spark, data_dir, RATE_CORRECTIONS))
    return lake.read(FX_RETURN)


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily returns that the correction batch would add, remove or change."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return compute_return_changes(rates, read_input(spark, data_dir, RATE_CORRECTIONS))


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of each corrected rate, including versions an upsert would overwrite."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return build_version_history(rates, read_input(spark, data_dir, RATE_CORRECTIONS))


def spots_with_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of spot rates and three-month carry used to compute returns."""
    return build_spot_carry_panel(*read_rates_and_carry(spark, data_dir))


def observed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns calendar with total and continuing currency counts per date."""
    return build_calendar_report(*read_rates_and_carry(spark, data_dir))


def forwards_with_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each stored forward to its same-day spot rate."""
    return join_forward_spot(read_input(spark, data_dir, EXCHANGE_RATE), None)


def _read_latest_delivered(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    cells = parse_quote_cells(
        read_input(spark, data_dir, QUOTE_FILES).filter(f"kind = '{kind}'")
    )
    return deduplicate_keep_last(cells, PANEL_KEY, CELL_ORDER).selectExpr(
        *PANEL_KEY, f"quote_value AS {kind}"
    )


def tagged_delivered_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivered spot per date and currency, with tenor columns added."""
    return tag_tenor(_read_latest_delivered(spark, data_dir, "spot"), "spot")


def delivered_spots_with_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the latest delivered spot and points on date and currency."""
    spot, points = (
        _read_latest_delivered(spark, data_dir, kind) for kind in ("spot", "points")
    )
    return join_spot_points(spot, points)


def delivered_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outright forwards in market convention from the latest delivered spot and points."""
    spot, points = (
        _read_latest_delivered(spark, data_dir, kind) for kind in ("spot", "points")
    )
    return compute_outright_forwards(spot, points)


def stacked_delivered_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union delivered spots and their forwards into rate table rows without writing them."""
    return union_spot_and_forward(
        _read_latest_delivered(spark, data_dir, "spot"),
        delivered_forwards(spark, data_dir),
    )
