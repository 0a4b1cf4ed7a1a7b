"""Standalone queries that apply each table operator to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.conventions import MAJOR_CURRENCIES, SPOT_DAYS, STANDARD_DAYS
from tenorlake.operators import calendar, keyed, reshape, selection
from tenorlake.plans.corrections import get_latest_corrections
from tenorlake.plans.queries import spots_with_carry
from tenorlake.sources.footers import read_footer_stats
from tenorlake.sources.inputs import input_path, read_input
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, RATE_CORRECTIONS, RATE_KEY


def rates_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-01-03",
    end: str = "2023-12-29",
) -> DataFrame:
    """Return the stored rates between two dates, inclusive."""
    return selection.filter_date_range(
        read_input(spark, data_dir, EXCHANGE_RATE), start, end
    )


def major_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates for the major currencies."""
    return selection.filter_currencies(
        read_input(spark, data_dir, EXCHANGE_RATE), MAJOR_CURRENCIES
    )


def spot_and_three_month_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates for the two tenors used to compute daily returns."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return selection.filter_tenors(rates, [SPOT_DAYS, STANDARD_DAYS])


def market_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rates in market quote convention only."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return selection.select_quote_convention(rates, "quote", units_per_usd=False)


def corrections_as_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the correction batch to the rate table's schema."""
    return selection.conform_to_schema(
        read_input(spark, data_dir, RATE_CORRECTIONS), EXCHANGE_RATE.columns
    )


def rate_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first and last dates of the stored rates from their Parquet footers."""
    footer_stats = read_footer_stats(
        spark, input_path(data_dir, EXCHANGE_RATE), EXCHANGE_RATE
    )
    return footer_stats.select("first_dt", "last_dt")


def rate_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currency and tenor combinations in the stored rates."""
    return selection.select_distinct(
        read_input(spark, data_dir, EXCHANGE_RATE), "currency", "tenor_days"
    )


def wide_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored three-month carry to one column per currency."""
    carry = selection.filter_tenors(
        read_input(spark, data_dir, FX_CARRY), STANDARD_DAYS
    )
    return reshape.pivot_currencies(carry, "carry")


def last_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each key."""
    return get_latest_corrections(read_input(spark, data_dir, RATE_CORRECTIONS))


def uncorrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates that have no matching correction."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return keyed.anti_join_on_key(rates, last_corrections(spark, data_dir), RATE_KEY)


def corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates with the corrections upserted, without writing the result."""
    rates = read_input(spark, data_dir, EXCHANGE_RATE)
    return keyed.upsert_rows(rates, last_corrections(spark, data_dir), RATE_KEY)


def weekly_calendar_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns calendar with the dates five trading days earlier and later."""
    return calendar.with_prev_next_dates(
        calendar.observed_calendar(spots_with_carry(spark, data_dir)), 5
    )


def panel_with_previous_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot and carry with each row's previous trading date."""
    panel = spots_with_carry(spark, data_dir)
    calendar_df = calendar.with_prev_next_dates(calendar.observed_calendar(panel))
    return calendar.join_calendar(panel, calendar_df.select("asof_dt", "prev_dt"))


def panel_with_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot and carry with their values from exactly one trading day earlier."""
    df = panel_with_previous_date(spark, data_dir)
    panel = spots_with_carry(spark, data_dir)
    return calendar.join_prior_observation(df, panel, ["spot", "carry"])


def lagged_panel(spark: SparkSession, data_dir: str, n_days: int = 5) -> DataFrame:
    """Return spot and carry with their values lagged by ``n_days`` trading days."""
    return calendar.lag_panel(
        spots_with_carry(spark, data_dir), ["spot", "carry"], n_days
    )
