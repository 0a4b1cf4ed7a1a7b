"""Data quality audits and repairs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.plans.queries import read_rates_and_carry
from tenorlake.quality import feed, files, repair, spot, stored
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FILLED_SPOT,
    FX_CARRY,
    PROCESSED_RATES,
    QUOTE_FEED,
    QUOTE_FILES,
    QUOTE_SOURCES,
)


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's header validity, accepted data and any file it duplicates."""
    return files.audit_files(read_input(spark, data_dir, QUOTE_FILES))


def reconcile_files_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between delivered files and stored rates. Useful before a backfill."""
    deliveries = read_input(spark, data_dir, QUOTE_FILES)
    return files.reconcile_files(deliveries, read_input(spark, data_dir, EXCHANGE_RATE))


def lake_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the currencies, tenors and date bounds of the rate and carry tables, with totals."""
    rates, carry = read_rates_and_carry(spark, data_dir)
    return stored.build_coverage_report(
        {EXCHANGE_RATE.name: (rates, "units_per_usd"), FX_CARRY.name: (carry, "carry")}
    )


def rate_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every integrity rule violation in the rate table."""
    return stored.find_rate_violations(read_input(spark, data_dir, EXCHANGE_RATE))


def carry_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series and years in which stored carry is inconsistent with the stored rates."""
    return stored.compute_carry_drift(*read_rates_and_carry(spark, data_dir))


def missing_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each spot observation without a daily return was dropped."""
    return stored.explain_missing_returns(*read_rates_and_carry(spark, data_dir))


def spot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each currency's spot history, measured against the shared calendar."""
    return spot.find_gaps(read_input(spark, data_dir, EXCHANGE_RATE))


def stale_spot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged spot rates, which indicate stale quotes or currency pegs."""
    return spot.find_stale_runs(read_input(spark, data_dir, EXCHANGE_RATE))


def spot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spots that deviate sharply from their neighbours, such as spikes and decimal errors."""
    return spot.find_outliers(read_input(spark, data_dir, EXCHANGE_RATE))


def build_processed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the raw rates, repair spikes and quarantine invalid rows."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    repair.build_processed_rates(lake)
    return lake.read(PROCESSED_RATES)


def fill_spot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular spot panel, forward-filling short gaps with the last known rate."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    spot.build_filled_spot(lake)
    return lake.read(FILLED_SPOT)


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed source's volume, duplicates, rejects, coverage and delay."""
    sources = read_input(spark, data_dir, QUOTE_SOURCES)
    return feed.score_sources(read_input(spark, data_dir, QUOTE_FEED), sources)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct (currency, tenor, minute) slots per source and month."""
    return feed.estimate_coverage(read_input(spark, data_dir, QUOTE_FEED))


def feed_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (source, currency) pairs that dominate feed traffic."""
    return feed.find_heavy_hitters(read_input(spark, data_dir, QUOTE_FEED))
