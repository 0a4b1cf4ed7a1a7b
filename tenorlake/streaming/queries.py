"""Queries that run a stream to completion over an input directory and return its output table."""

import functools

from pyspark.sql import DataFrame, SparkSession

from tenorlake.plans.queries import build_lake_from_rates
from tenorlake.runtime import SMALL_FILE_CONF, SMALL_PARTITION_CONF, clone_session
from tenorlake.sources.inputs import read_input, create_scratch_lake, stream_input
from tenorlake.streaming.alerts import JUMP_ALERTS, apply_alerts
from tenorlake.streaming.daily import apply_corrections, apply_feed, apply_files
from tenorlake.streaming.hourly import (
    LIVE_CARRY,
    apply_bars,
    apply_live_carry,
    read_bars,
)
from tenorlake.streaming.runner import run_available_now
from tenorlake.streaming.sessions import QUOTING_SESSIONS, apply_sessions
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    QUOTE_FEED,
    QUOTE_FILES,
    QUOTE_SOURCES,
    RATE_CORRECTIONS,
)


def stream_feed_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily rate table from the live feed."""
    lake = create_scratch_lake(spark, period="day")
    run_available_now(
        lake, "feed", stream_input(spark, data_dir, QUOTE_FEED), apply_feed
    )
    return lake.read(EXCHANGE_RATE)


def stream_files_to_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the carry table as spot and forward points files arrive."""
    spark = clone_session(spark, SMALL_PARTITION_CONF)
    lake = create_scratch_lake(spark, period="day")
    run_available_now(
        lake, "files", stream_input(spark, data_dir, QUOTE_FILES), apply_files
    )
    return lake.read(FX_CARRY)


def stream_corrections_to_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the return table as rate corrections arrive, so that it matches a full rebuild."""
    spark = clone_session(spark, SMALL_PARTITION_CONF | SMALL_FILE_CONF)
    lake = build_lake_from_rates(spark, data_dir, period="day")
    run_available_now(
        lake,
        "corrections",
        stream_input(spark, data_dir, RATE_CORRECTIONS),
        apply_corrections,
    )
    return lake.read(FX_RETURN)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC spot bars from the live feed."""
    lake = create_scratch_lake(spark, period="day")
    run_available_now(
        lake, "bars", stream_input(spark, data_dir, QUOTE_FEED), apply_bars
    )
    return read_bars(lake)


def stream_live_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's hourly three-month forward rate and carry from the live feed."""
    lake = create_scratch_lake(spark, period="day")
    run_available_now(
        lake, "carry", stream_input(spark, data_dir, QUOTE_FEED), apply_live_carry
    )
    return lake.read(LIVE_CARRY)


def stream_quoting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quotes by source and currency to reveal outages."""
    lake = create_scratch_lake(spark, period="day")
    handler = functools.partial(
        apply_sessions, sources=read_input(spark, data_dir, QUOTE_SOURCES)
    )
    run_available_now(
        lake, "sessions", stream_input(spark, data_dir, QUOTE_FEED), handler
    )
    return lake.read(QUOTING_SESSIONS)


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for spot quotes that jump from the same source's previous quote."""
    lake = create_scratch_lake(spark, period="day")
    run_available_now(
        lake, "alerts", stream_input(spark, data_dir, QUOTE_FEED), apply_alerts
    )
    return lake.read(JUMP_ALERTS)
