"""Entry points that run the analytics on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.analytics import (
    comovement,
    curves,
    expiries,
    intraday,
    performance,
    signals,
)
from tenorlake.analytics.information import compute_information_coefficients
from tenorlake.analytics.proxies import find_proxies
from tenorlake.plans.queries import returns_with_carry
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    QUOTE_FEED,
    RATE_KEY,
    RETURN_FEATURES,
)


def feed_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close as known at midnight, along with its final value."""
    return intraday.compute_point_in_time_closes(
        read_input(spark, data_dir, QUOTE_FEED)
    )


def feed_consensus_fixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 16:00 fixing per currency and tenor as the median across sources."""
    return intraday.compute_consensus_fixing(read_input(spark, data_dir, QUOTE_FEED))


def feed_outright_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each forward-points message against the latest spot as of its quote time."""
    return intraday.price_forward_points(read_input(spark, data_dir, QUOTE_FEED))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's spot, three-month forward and carry against EUR, GBP and JPY."""
    return curves.compute_cross_rates(read_input(spark, data_dir, EXCHANGE_RATE))


def carry_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carry between adjacent tenors of each daily forward curve."""
    return curves.compute_term_structure(read_input(spark, data_dir, EXCHANGE_RATE))


def imm_forward_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the forward rate to the next IMM date for each currency and day."""
    return curves.interpolate_imm_forwards(read_input(spark, data_dir, EXCHANGE_RATE))


def monthly_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's third-Wednesday expiry and each currency's spot fixing for it."""
    return expiries.compute_monthly_fixings(read_input(spark, data_dir, EXCHANGE_RATE))


def tag_next_imm_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of each stored rate with its previous and next IMM dates."""
    return expiries.with_imm_dates(
        read_input(spark, data_dir, EXCHANGE_RATE).select(*RATE_KEY)
    )


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and yearly compounded returns per currency."""
    return performance.compound_by_period(returns_with_carry(spark, data_dir))


def imm_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each currency's returns over the quarters between IMM dates."""
    return performance.compound_by_imm_period(returns_with_carry(spark, data_dir))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's total return index, with its running peak and drawdown."""
    return performance.compute_return_index(returns_with_carry(spark, data_dir))


def currency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each currency's annualized return components, risk and best/worst days."""
    return performance.summarize_performance(returns_with_carry(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns, per year and overall."""
    return performance.compute_return_quantiles(returns_with_carry(spark, data_dir))


def rolling_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a table of trailing momentum, volatility and carry-to-risk features."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    signals.build_return_features(lake)
    return lake.read(RETURN_FEATURES)


def signal_information_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation of carry and momentum signals with forward returns."""
    return compute_information_coefficients(returns_with_carry(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's EWMA volatility and volatility-scaled returns."""
    return signals.compute_ewma_volatility(returns_with_carry(spark, data_dir))


def dollar_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rolling beta to the common dollar factor."""
    return signals.compute_dollar_betas(returns_with_carry(spark, data_dir))


def carry_rank_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardize each day's carry across all currencies."""
    return signals.compute_carry_signal(read_input(spark, data_dir, FX_CARRY))


def carry_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns of five carry-sorted baskets, formed monthly."""
    carry = read_input(spark, data_dir, FX_CARRY)
    return signals.compute_basket_returns(returns_with_carry(spark, data_dir), carry)


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of daily total returns for each currency pair."""
    return comovement.correlations(returns_with_carry(spark, data_dir))


def currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into blocs linked by high correlation, directly or transitively."""
    return comovement.find_blocs(returns_with_carry(spark, data_dir))


def approx_proxy_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's three approximate nearest neighbours for use as proxy hedges."""
    return find_proxies(returns_with_carry(spark, data_dir))
