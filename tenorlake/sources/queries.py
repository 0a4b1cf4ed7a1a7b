"""Predefined read and write queries over a folder of input tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.conventions import MAJOR_CURRENCIES, STANDARD_DAYS
from tenorlake.operators.reshape import pivot_dense
from tenorlake.plans import jobs
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.corrections import CORRECTION_ORDER, corrections_to_rate_rows
from tenorlake.plans.queries import build_lake_with_nightly_update
from tenorlake.runtime import new_scratch_path
from tenorlake.sources import export, readers
from tenorlake.sources.by_currency import store_by_currency
from tenorlake.sources.deliveries import explode_line_cells
from tenorlake.sources.footers import read_footer_stats
from tenorlake.sources.inputs import input_path, read_input, create_scratch_lake
from tenorlake.sources.lake import upsert
from tenorlake.tables import (
    CLEAN_QUOTES,
    EXCHANGE_RATE,
    FX_CARRY,
    QUOTE_FEED,
    QUOTE_FILES,
    RATE_CORRECTIONS,
    RATE_KEY,
)


def parse_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quote files into one typed row per cell, with its file, line and column."""
    lines_df = jobs.classify_lines(read_input(spark, data_dir, QUOTE_FILES))
    jobs.quarantine_rejected_lines(create_scratch_lake(spark), lines_df)
    return explode_line_cells(lines_df).drop("received_at")


def clean_feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and deduplicate valid feed messages, and quarantine the invalid ones."""
    lake = create_scratch_lake(spark)
    jobs.clean_feed(lake, read_input(spark, data_dir, QUOTE_FEED))
    return lake.read(CLEAN_QUOTES)


def stored_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full exchange rate table through a lake."""
    return create_scratch_lake(spark, data_dir, EXCHANGE_RATE).read(EXCHANGE_RATE)


def read_spot(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-01-02",
    end: str = "2023-12-29",
) -> DataFrame:
    """Read daily spot rates in units per USD for a date range."""
    return readers.read_spot(
        create_scratch_lake(spark, data_dir, EXCHANGE_RATE), start, end
    )


def major_market_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full spot history of the major currencies, in market convention."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    return readers.read_spot(lake, currencies=MAJOR_CURRENCIES, units_per_usd=False)


def clustered_major_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all tenors of the major currencies from a copy of the rates clustered by currency."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    path = new_scratch_path(spark, "by-currency")
    store = store_by_currency(lake, path, tables=[EXCHANGE_RATE])
    return readers.read_forward(store, currencies=MAJOR_CURRENCIES)


def table_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the date ranges and row counts of the rate and carry tables from Parquet footers."""
    rate_stats_df, carry_stats_df = (
        read_footer_stats(spark, input_path(data_dir, spec), spec).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in (EXCHANGE_RATE, FX_CARRY)
    )
    return spark.createDataFrame(
        rate_stats_df.collect() + carry_stats_df.collect(), rate_stats_df.schema
    )


def read_forward(
    spark: SparkSession, data_dir: str, start: str = "2023-10-02"
) -> DataFrame:
    """Read 1M, 3M and 6M outright forwards in market convention, from ``start`` onwards."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    return readers.read_forward(
        lake, start, tenor_days=[30, 90, 180], units_per_usd=False
    )


def whole_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of every tenor, including spot, in units per USD."""
    return readers.read_forward(create_scratch_lake(spark, data_dir, EXCHANGE_RATE))


def read_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full stored history of three-month carry."""
    return readers.read_carry(create_scratch_lake(spark, data_dir, FX_CARRY))


def one_month_carry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored one-month carry to one column per currency that has data."""
    return readers.read_carry(
        create_scratch_lake(spark, data_dir, FX_CARRY), tenor_days=30, pivot=True
    )


def spot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spot rates in market convention to one column per major currency."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    return readers.read_spot(
        lake, currencies=MAJOR_CURRENCIES, units_per_usd=False, pivot=True
    )


def forward_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot three-month forwards in units per USD to one column per major currency."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    return readers.read_forward(
        lake, currencies=MAJOR_CURRENCIES, tenor_days=STANDARD_DAYS, pivot=True
    )


def carry_matrix(
    spark: SparkSession, data_dir: str, currency_list_path: str | None = None
) -> DataFrame:
    """Return three-month carry as one array per date.

    A lookup table from array position to currency is written to the new folder
    ``currency_list_path``, which is recorded in the array column's metadata. Pass a path if you
    persist the matrix, as the default folder lasts only as long as the application.
    """
    matrix_df, currencies_df = pivot_dense(
        read_carry(spark, data_dir), "carry", "carries"
    )
    path = currency_list_path or new_scratch_path(spark, "currency-list")
    currencies_df.write.parquet(path)
    return matrix_df.withMetadata("carries", {"currency_list": path})


def export_currency_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the spot, forward and carry matrices, then read them back as one row per cell."""
    path = new_scratch_path(spark, "matrices")
    export.export_matrices(
        create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY), path
    )
    return export.read_matrix_cells(spark, path)


def export_plain_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rates, carry and returns to plain Parquet after a nightly run, then read them back."""
    folders = export.export_lake(
        build_lake_with_nightly_update(spark, data_dir),
        new_scratch_path(spark, "export"),
    )
    table_dfs = [
        spark.read.parquet(folder).select(F.lit(name).alias("table_name"), "*")
        for name, folder in folders.items()
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_dfs
    )


def table_of_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the correction batch into a new table, keeping the latest row per key."""
    batch_df = corrections_to_rate_rows(read_input(spark, data_dir, RATE_CORRECTIONS))
    return upsert(
        batch_df, new_scratch_path(spark, "table"), RATE_KEY, CORRECTION_ORDER, "year"
    ).read()


def fresh_over_stored_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the stored carry, then upsert carry recomputed from the rates."""
    path = new_scratch_path(spark, "table")
    upsert(read_input(spark, data_dir, FX_CARRY), path, RATE_KEY, period="year")
    recomputed_df = carry_from_rates(read_input(spark, data_dir, EXCHANGE_RATE))
    return upsert(recomputed_df, path, RATE_KEY).read()
