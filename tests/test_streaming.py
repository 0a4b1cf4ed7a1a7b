"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import datetime as dt
import functools
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorlake import Lake
from tenorlake.plans import jobs
from tenorlake.plans.sql import STAGE_EXCHANGE_RATES_SQL, UPSERT_RATE_CORRECTIONS_SQL
from tenorlake.runtime import run_concurrently
from tenorlake.sources.inputs import input_path, read_input, stream_parquet
from tenorlake.sources.layout import TableFiles
from tenorlake.sql_parts import carry_sql
from tenorlake.streaming import alerts, daily, hourly, sessions, sql
from tenorlake.streaming.runner import run_available_now, start_stream
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    QUOTE_FEED,
    QUOTE_FILES,
    QUOTE_SOURCES,
    RATE_CORRECTIONS,
    REJECTED_CORRECTIONS,
    REJECTED_MESSAGES,
)
from tests.comparison import assert_matches_sql
from tests.faults import stopped_before_commit
from tests.sample_tables import (
    make_arrow_table,
    generate_edge_case_tables,
    make_df,
    message,
    parse_timestamp,
    rate,
    weekday_range,
)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Stream shuffled rows in batches, failing each once before a given commit, then retrying."""

    def run(spec, handler, fail_points):
        rows = generate_edge_case_tables()[spec]
        source_dir = tmp_path / "inbox"
        random.Random(11).shuffle(rows)
        source_dir.mkdir()
        for batch, fail_point in enumerate(fail_points):
            pq.write_table(
                make_arrow_table(spec, rows[batch :: len(fail_points)]),
                source_dir / f"{batch}.parquet",
            )
            # Backdate each file's mtime a year before the previous one to mimic a restored backup.
            os.utime(source_dir / f"{batch}.parquet", (0, (50 - batch) * 365 * 86_400))
            stream_df = stream_parquet(spark, str(source_dir), spec)
            with stopped_before_commit(fail_point):
                run_available_now(lake, "test", stream_df, handler)
            run_available_now(lake, "test", stream_df, handler)

    return run


def test_daily_rates_stream_matches_batch(lake, deliver, awkward_dir):
    deliver(
        QUOTE_FEED, daily.apply_feed, [EXCHANGE_RATE, daily.FEED_CLOSES, EXCHANGE_RATE]
    )
    assert_matches_sql(
        lake.read(EXCHANGE_RATE), sql.STREAM_FEED_TO_LAKE_SQL, awkward_dir
    )
    assert lake.read(REJECTED_MESSAGES).count() == 24


def test_files_stream_matches_batch(lake, deliver, awkward_dir):
    deliver(QUOTE_FILES, daily.apply_files, [daily.FILE_CELLS, EXCHANGE_RATE, FX_CARRY])
    assert_matches_sql(lake.read(EXCHANGE_RATE), STAGE_EXCHANGE_RATES_SQL, awkward_dir)
    assert_matches_sql(lake.read(FX_CARRY), sql.STREAM_FILES_TO_CARRY_SQL, awkward_dir)


def test_corrections_stream_matches_batch(lake, deliver, awkward_dir):
    lake.table(EXCHANGE_RATE).start_from(input_path(awkward_dir, EXCHANGE_RATE))
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    deliver(
        RATE_CORRECTIONS, daily.apply_corrections, [EXCHANGE_RATE, FX_CARRY, FX_RETURN]
    )
    # Unlike a plain upsert, the stream quarantines corrections with a null currency.
    valid_rates_sql = f"FROM ({UPSERT_RATE_CORRECTIONS_SQL}) WHERE currency IS NOT NULL"
    assert_matches_sql(lake.read(FX_CARRY), carry_sql(valid_rates_sql), awkward_dir)
    assert_matches_sql(
        lake.read(FX_RETURN), sql.STREAM_CORRECTIONS_TO_RETURNS_SQL, awkward_dir
    )
    reasons = {row.reason for row in lake.read(REJECTED_CORRECTIONS).collect()}
    assert reasons == {"missing_asof_dt", "missing_currency", "missing_tenor_days"}


def test_hourly_bars_stream_matches_batch(lake, deliver, awkward_dir):
    fail_points = [hourly.BAR_MESSAGES, hourly.HOURLY_BARS, hourly.BAR_MESSAGES]
    deliver(QUOTE_FEED, hourly.apply_bars, fail_points)
    assert_matches_sql(hourly.read_bars(lake), sql.STREAM_HOURLY_BARS_SQL, awkward_dir)


def test_live_carry_stream_matches_batch(lake, deliver, awkward_dir):
    deliver(
        QUOTE_FEED, hourly.apply_live_carry, [hourly.HOURLY_LEGS, hourly.LIVE_CARRY]
    )
    assert_matches_sql(
        lake.read(hourly.LIVE_CARRY), sql.STREAM_LIVE_CARRY_SQL, awkward_dir
    )


def test_sessions_stream_matches_batch(spark, lake, deliver, awkward_dir):
    sources = read_input(spark, awkward_dir, QUOTE_SOURCES)
    fail_points = [
        sessions.SESSION_MESSAGES,
        sessions.QUOTING_SESSIONS,
        sessions.SESSION_MESSAGES,
    ]
    deliver(
        QUOTE_FEED,
        functools.partial(sessions.apply_sessions, sources=sources),
        fail_points,
    )
    result = lake.read(sessions.QUOTING_SESSIONS)
    assert_matches_sql(result, sql.STREAM_QUOTING_SESSIONS_SQL, awkward_dir)


def test_alerts_stream_matches_batch(lake, deliver, awkward_dir):
    fail_points = [
        alerts.ALERT_MESSAGES,
        alerts.JUMP_ALERTS,
        alerts.ACTIVE_HOURS,
        alerts.ALERT_MESSAGES,
    ]
    deliver(QUOTE_FEED, alerts.apply_alerts, fail_points)
    assert_matches_sql(
        lake.read(alerts.JUMP_ALERTS), sql.STREAM_JUMP_ALERTS_SQL, awkward_dir
    )


def test_late_message_retracts_alert_dated_months_later(spark, lake):
    def process_batch(*messages):
        alerts.apply_alerts(lake, make_df(spark, QUOTE_FEED, messages))
        return (
            lake.read(alerts.JUMP_ALERTS).select("prev_quote_id", "quote_id").collect()
        )

    assert process_batch(
        message(1, "2023-01-02", 1.00), message(2, "2023-12-01", 1.04)
    ) == [(1, 2)]
    assert process_batch(message(3, "2023-03-01", 1.001)) == [(3, 2)]
    assert process_batch(message(4, "2023-06-01", 1.02)) == []


def test_late_message_merges_sessions_across_midnight(spark, lake):
    def process_batch(*messages):
        feed = make_df(spark, QUOTE_FEED, messages)
        sources = make_df(spark, QUOTE_SOURCES, [])
        sessions.apply_sessions(lake, feed, sources)
        return sorted(row[2:] for row in lake.read(sessions.QUOTING_SESSIONS).collect())

    first = parse_timestamp("2023-12-31 23:00")
    last = parse_timestamp("2024-01-01 01:00")
    assert process_batch(message(1, first), message(2, last)) == [
        (first, first, 1),
        (last, last, 1),
    ]
    assert process_batch(message(3, "2024-01-01 00:00"), message(1, first)) == [
        (first, last, 3)
    ]
    assert process_batch(message(2, last)) == [(first, last, 3)]


def test_backlog_is_batched_and_replay_after_checkpoint_loss_is_idempotent(
    spark, lake, tmp_path
):
    for n in range(3):
        rows = [message(n, f"2024-01-02 10:0{n}", 1.0 + n)]
        pq.write_table(make_arrow_table(QUOTE_FEED, rows), tmp_path / f"{n}.parquet")
    stream_df = stream_parquet(
        spark, f"{tmp_path}/*.parquet", QUOTE_FEED, max_bytes_per_batch=1
    )
    for checkpoint in ("first", "second"):
        query = start_stream(lake, checkpoint, stream_df, hourly.apply_bars)
        query.awaitTermination()
        assert query.lastProgress.batchId == 2
        assert [row[2:] for row in hourly.read_bars(lake).collect()] == [
            (1.0, 3.0, 1.0, 3.0, 3)
        ]


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path), daily_period="day")
    files_read = []
    original_load = TableFiles._load

    def load_spy(files, version, paths):
        files_read[-1].update(
            file for path in paths for file in Path(path).glob("*.parquet")
        )
        return original_load(files, version, paths)

    monkeypatch.setattr(TableFiles, "_load", load_spy)
    handlers = [daily.apply_feed, hourly.apply_bars, alerts.apply_alerts]
    for batch in range(20):
        start = parse_timestamp("2024-01-01") + dt.timedelta(hours=12 * batch)
        rows = [
            message(10 * batch + n, start + dt.timedelta(minutes=n), 1.0 + n)
            for n in range(5)
        ]
        feed = make_df(spark, QUOTE_FEED, rows)
        files_read.append(set())
        run_concurrently(
            spark, *[functools.partial(handler, lake, feed) for handler in handlers]
        )
    rows = [
        sum(pq.read_metadata(file).num_rows for file in files) for files in files_read
    ]
    assert 0 < max(rows[6:]) <= max(rows[:6])


def test_files_and_corrections_write_constant_row_count_per_batch(spark, tmp_path):
    dates = weekday_range("2024-01-01", "2024-01-30")
    files_lake, corrections_lake = (
        Lake(spark, str(tmp_path / name), "day") for name in ("filed", "corrected")
    )
    rates = [
        rate(date, code, days, 2.0)
        for date in dates
        for code in "AB"
        for days in (0, 90)
    ]
    corrections_lake.table(EXCHANGE_RATE).overwrite(
        make_df(spark, EXCHANGE_RATE, rates)
    )
    jobs.build_carry(corrections_lake)
    jobs.build_returns(corrections_lake)

    def count_rows_written(lake, handler, spec, rows):
        existing_files = set(Path(lake.root).rglob("*.parquet"))
        handler(lake, make_df(spark, spec, rows))
        new_files = set(Path(lake.root).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    row_counts = []
    now = parse_timestamp("2024-02-01")
    for n, date in enumerate(dates[1:21]):
        kinds = enumerate(["spot", "points"], 2 * n)
        files = [
            (key, "made_up.csv", kind, now, f"Date,A,B\n{date},1,2")
            for key, kind in kinds
        ]
        corrections = [(n, now, *rate(date, "A", 0, 3.0), "made up")]
        steps = [
            (files_lake, daily.apply_files, QUOTE_FILES, files),
            (corrections_lake, daily.apply_corrections, RATE_CORRECTIONS, corrections),
        ]
        row_counts.append(
            run_concurrently(
                spark, *[functools.partial(count_rows_written, *s) for s in steps]
            )
        )
    assert min(row_counts[0]) > 0 and row_counts == [row_counts[0]] * 20
