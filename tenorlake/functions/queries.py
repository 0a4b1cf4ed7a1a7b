"""Queries that apply individual column functions to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.functions import imm, pricing
from tenorlake.operators.queries import lagged_panel
from tenorlake.operators.selection import filter_date_range
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.rates import with_units_per_usd
from tenorlake.plans.returns import (
    RETURN_COMPONENTS,
    drop_incomplete_returns,
    with_returns,
    with_year,
)
from tenorlake.sources.deliveries import parse_file_lines
from tenorlake.sources.inputs import read_input
from tenorlake.sources.wide_csv import standardize_dates
from tenorlake.tables import (
    EXCHANGE_RATE,
    FORWARD_POSITIONS,
    FX_CARRY,
    PANEL_KEY,
    QUOTE_FILES,
)


def delivered_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date string and parsed date of each data line in the quote files."""
    lines_df = parse_file_lines(read_input(spark, data_dir, QUOTE_FILES)).filter(
        "line_no > 1 AND line != ''"
    )
    raw_dates_df = lines_df.selectExpr(
        "file_id", "line_no", "substring_index(line, ',', 1) AS date_text"
    )
    return standardize_dates(raw_dates_df, "date_text", strict=False)


def carry_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a calendar year column to the stored carry."""
    return with_year(read_input(spark, data_dir, FX_CARRY))


def renormalized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rates with units per USD recomputed from the market rate."""
    return with_units_per_usd(read_input(spark, data_dir, EXCHANGE_RATE))


def rates_with_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the tenor length in trading days to the stored rates."""
    rates_df = read_input(spark, data_dir, EXCHANGE_RATE)
    return rates_df.withColumn("trading_days", pricing.tenor_trading_days("tenor"))


def implied_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carry for every stored forward without writing the result."""
    return carry_from_rates(read_input(spark, data_dir, EXCHANGE_RATE), None)


def spot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day spot return for every panel row, including incomplete rows."""
    return_col = pricing.spot_return("spot_prev", "spot").alias("spot_return")
    return lagged_panel(spark, data_dir, 1).select(*PANEL_KEY, return_col)


def carry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-day carry return for every panel row, including incomplete rows."""
    return_col = pricing.carry_return("carry_prev", "carry").alias("carry_return")
    return lagged_panel(spark, data_dir, 1).select(*PANEL_KEY, return_col)


def holding_period_returns(
    spark: SparkSession, data_dir: str, n_days: int = 5
) -> DataFrame:
    """Compute spot, carry and total returns of a three-month forward over a holding period."""
    returns_df = with_returns(lagged_panel(spark, data_dir, n_days), n_days)
    return drop_incomplete_returns(returns_df).select(*PANEL_KEY, *RETURN_COMPONENTS)


def monthly_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third Wednesday of every month that has a stored rate."""
    rates_df = filter_date_range(read_input(spark, data_dir, EXCHANGE_RATE))
    months_df = rates_df.selectExpr(
        "year(asof_dt) AS year", "month(asof_dt) AS month"
    ).distinct()
    return months_df.withColumn("expiry_dt", imm.third_wednesday("year", "month"))


def first_imm_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first IMM date after each position's start date."""
    positions_df = read_input(spark, data_dir, FORWARD_POSITIONS)
    return positions_df.select(
        "position_id", "start_dt", imm.imm_date("start_dt").alias("imm_dt")
    )


def imm_strips(spark: SparkSession, data_dir: str, quarters: int = 4) -> DataFrame:
    """Return the IMM dates within a given number of quarters of each position's first IMM date."""
    offsets = F.expr(f"explode(sequence({-quarters}, {quarters})) AS imm_offset")
    positions_df = read_input(spark, data_dir, FORWARD_POSITIONS)
    strips_df = positions_df.select("position_id", "start_dt", offsets)
    return strips_df.withColumn("imm_dt", imm.imm_date("start_dt", "imm_offset"))
