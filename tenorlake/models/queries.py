"""Query entry points that fit each model to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.models.bad_quotes import train_and_score
from tenorlake.models.clusters import cluster_currencies
from tenorlake.models.components import compute_principal_components
from tenorlake.models.garch import fit_garch
from tenorlake.models.imputation import impute_quotes
from tenorlake.models.regimes import label_regimes
from tenorlake.models.regression import forecast_returns, fit_premium_regression
from tenorlake.plans.queries import returns_with_carry
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.tables import EXCHANGE_RATE, QUOTE_FEED, QUOTE_REVIEWS


def forward_premium_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each currency's three-month forward premium predicts the subsequent spot move."""
    return fit_premium_regression(read_input(spark, data_dir, EXCHANGE_RATE))


def return_forecast(
    spark: SparkSession, data_dir: str, test_from: str = "2023-12-01"
) -> DataFrame:
    """Forecast daily returns out of sample from lagged carry and momentum."""
    return forecast_returns(
        create_scratch_lake(spark), returns_with_carry(spark, data_dir), test_from
    )


def bad_quote_classifier(
    spark: SparkSession, data_dir: str, test_from: str = "2024-01-10"
) -> DataFrame:
    """Score each spot message with its probability of being a bad print."""
    feed, reviews = (
        read_input(spark, data_dir, spec) for spec in (QUOTE_FEED, QUOTE_REVIEWS)
    )
    return train_and_score(create_scratch_lake(spark), feed, reviews, test_from)


def currency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into four clusters by carry and typical daily move."""
    return cluster_currencies(returns_with_carry(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each currency and forecast next-day volatility."""
    return fit_garch(returns_with_carry(spark, data_dir))


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of currency returns."""
    return compute_principal_components(returns_with_carry(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each date as calm or stressed, with the probability of the stressed regime."""
    return label_regimes(returns_with_carry(spark, data_dir))


def impute_missing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spot and forward quotes and return them as rate table rows."""
    return impute_quotes(read_input(spark, data_dir, EXCHANGE_RATE))
