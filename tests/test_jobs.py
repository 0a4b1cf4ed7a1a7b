"""Tests for batch job idempotency, failure recovery, partial refreshes and incremental runs."""

from collections import Counter
from functools import partial

import pytest

from tenorlake.plans import jobs, restatement, sql
from tenorlake.plans.corrections import build_version_history
from tenorlake.plans.lookback import find_restatement_dates, find_warm_up_start
from tenorlake.sources.inputs import input_path, read_input
from tenorlake.sql_parts import carry_sql
from tenorlake.tables import (
    CLEAN_QUOTES,
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    FX_RETURN_BY_HORIZON,
    QUOTE_FEED,
    QUOTE_FILES,
    RATE_CORRECTIONS,
    REJECTED_MESSAGES,
)
from tests.comparison import assert_matches_sql
from tests.faults import stopped_before_commit
from tests.sample_tables import day, make_df, message, rate

PIPELINE_TABLES = [EXCHANGE_RATE, FX_CARRY, FX_RETURN]


@pytest.fixture
def stored(lake, awkward_dir):
    for spec in (EXCHANGE_RATE, FX_CARRY):
        lake.table(spec).start_from(input_path(awkward_dir, spec))
    return lake


@pytest.mark.parametrize("run_id", [None, "load-1"])
def test_file_pipeline_recovers_from_failure_at_each_stage(
    spark, lake, awkward_dir, run_id
):
    files_df = read_input(spark, awkward_dir, QUOTE_FILES)
    lake = lake.for_run(run_id, "files")
    for spec in PIPELINE_TABLES:
        with stopped_before_commit(spec):
            jobs.run_files(lake, files_df)
    rate_files = set(lake.read(EXCHANGE_RATE).inputFiles())
    jobs.run_files(lake, files_df)

    expected_sql = [
        sql.STAGE_EXCHANGE_RATES_SQL,
        carry_sql(sql.STAGE_EXCHANGE_RATES_SQL),
    ]
    for spec, statement in zip(
        PIPELINE_TABLES, [*expected_sql, sql.FILES_TO_RETURNS_SQL]
    ):
        assert_matches_sql(lake.read(spec), statement, awkward_dir)
    assert run_id is None or set(lake.read(EXCHANGE_RATE).inputFiles()) == rate_files


@pytest.mark.parametrize("run_id", [None, "night-1"])
def test_nightly_run_recovers_from_failures_and_is_idempotent(
    spark, stored, awkward_dir, run_id
):
    feed_df = read_input(spark, awkward_dir, QUOTE_FEED)
    jobs.build_returns(stored)
    for spec in (FX_CARRY, FX_RETURN):
        with stopped_before_commit(spec):
            jobs.run_nightly(stored.for_run(run_id, "feed"), feed_df)
    for _ in range(2):
        jobs.run_nightly(stored.for_run(run_id, "feed"), feed_df)
        assert_matches_sql(
            stored.read(EXCHANGE_RATE), sql.LOAD_DAILY_FEED_SQL, awkward_dir
        )
        assert_matches_sql(
            stored.read(FX_RETURN), sql.NIGHTLY_LAKE_UPDATE_SQL, awkward_dir
        )


@pytest.mark.parametrize(
    "job, spec, statement",
    [
        (jobs.build_returns, FX_RETURN, sql.BUILD_FX_RETURNS_SQL),
        (
            partial(jobs.build_carry, tenor_days=None),
            FX_CARRY,
            sql.REBUILD_CARRY_ALL_TENORS_SQL,
        ),
    ],
    ids=["returns", "carry"],
)
def test_rerun_and_empty_currency_filter_are_noops(
    stored, awkward_dir, job, spec, statement
):
    job(stored)
    job(stored)
    job(stored, currencies=[])
    assert_matches_sql(stored.read(spec), statement, awkward_dir)


def test_run_writes_each_batch_exactly_once(spark, lake, awkward_dir):
    run_lake = lake.for_run("night", "feed")
    run_lake.table(EXCHANGE_RATE).start_from(input_path(awkward_dir, EXCHANGE_RATE))
    jobs.load_feed(run_lake, read_input(spark, awkward_dir, QUOTE_FEED))
    assert_matches_sql(lake.read(EXCHANGE_RATE), sql.LOAD_DAILY_FEED_SQL, awkward_dir)
    for tenor_days in (90, 30, 90):
        jobs.build_carry(
            lake.for_run("night", f"carry {tenor_days}"), tenor_days=tenor_days
        )
    expected_sql = carry_sql(sql.LOAD_DAILY_FEED_SQL, tenors="IN (30, 90)")
    assert_matches_sql(lake.read(FX_CARRY), expected_sql, awkward_dir)


def test_partial_refresh_rewrites_only_affected_month_partitions(stored):
    for _ in range(2):
        jobs.build_carry(stored, "2023-12-15", "2024-01-12", ["EUR", "JPY"])
        files = [
            path for path in stored.read(FX_CARRY).inputFiles() if "period=" in path
        ]
        assert {path.partition("period=")[2][:6] for path in files} == {
            "202312",
            "202401",
        }


def test_correction_affects_one_currency_unless_it_adds_a_date(
    spark, lake, monkeypatch
):
    dates = [day(f"2024-01-0{n}") for n in (2, 3, 4, 8)]
    rows = [
        rate(date, code, days, 2.0)
        for date in dates
        for code in "AB"
        for days in (0, 90)
    ]
    lake.table(EXCHANGE_RATE).upsert(make_df(spark, EXCHANGE_RATE, rows))
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    results = []
    original_fn = restatement.panel_returns
    monkeypatch.setattr(
        restatement,
        "panel_returns",
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )

    def restate_and_collect_keys(*corrections):
        merged = lake.table(EXCHANGE_RATE).merge(
            make_df(spark, EXCHANGE_RATE, corrections)
        )
        restatement.restate_carry_and_returns(lake, merged)
        return {(row.asof_dt.day, row.currency) for row in results.pop().collect()}

    assert restate_and_collect_keys(rate(dates[1], "A", 0, 4.0)) == {(3, "A"), (4, "A")}
    new_date_rates = [rate(day("2024-01-05"), "A", days, 2.0) for days in (0, 90)]
    assert restate_and_collect_keys(*new_date_rates) == {(5, "A"), (8, "A")}
    assert lake.read(FX_RETURN, start=dates[3]).select("currency").collect() == [("A",)]


def test_null_currency_rows_are_excluded_from_carry_and_calendar(spark, lake):
    keys = [("2024-01-02", "JPY"), ("2024-01-03", None), ("2024-01-04", "JPY")]
    rows = [
        rate(day(date), code, days, 100.0) for date, code in keys for days in (0, 90)
    ]
    lake.table(EXCHANGE_RATE).upsert(make_df(spark, EXCHANGE_RATE, rows))
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    assert lake.read(FX_CARRY).count() == 2
    assert lake.read(FX_RETURN).collect() == [
        (day("2024-01-04"), "JPY", 0.0, 0.0, 0.0, 2024)
    ]


def test_nightly_run_without_valid_messages_leaves_pipeline_tables_unchanged(
    spark, stored
):
    jobs.build_returns(stored)
    initial_files = [stored.read(spec).inputFiles() for spec in PIPELINE_TABLES]
    jobs.run_nightly(stored, make_df(spark, QUOTE_FEED, [message(1, None)]))
    assert [stored.read(spec).inputFiles() for spec in PIPELINE_TABLES] == initial_files
    assert stored.read(REJECTED_MESSAGES).first().reason == "missing_time"


def test_clean_feed_accepts_or_quarantines_every_message(spark, lake, awkward_dir):
    feed_df = read_input(spark, awkward_dir, QUOTE_FEED)
    for _ in range(2):
        jobs.clean_feed(lake, feed_df)
    clean = lake.read(CLEAN_QUOTES).collect()
    rejected = lake.read(REJECTED_MESSAGES).collect()
    input_ids = {row.quote_id for row in feed_df.collect()}
    assert sorted(row.quote_id for row in clean + rejected) == sorted(input_ids)
    assert Counter(row.reason for row in rejected) == {
        "bad_currency": 7,
        "unknown_tenor": 5,
        "missing_time": 2,
        "missing_value": 8,
        "spot_not_positive": 2,
    }


def test_incremental_catch_up_matches_full_build(spark, lake, awkward_dir):
    lake.table(EXCHANGE_RATE).start_from(input_path(awkward_dir, EXCHANGE_RATE))
    carry_df = read_input(spark, awkward_dir, FX_CARRY)
    # The first cutoff falls just before the long calendar gap; the next two are one day apart.
    for cutoff_date in ("2023-07-14", "2024-01-08", "2024-01-09", "2030-01-01"):
        lake.table(FX_CARRY).overwrite(carry_df.filter(f"asof_dt <= '{cutoff_date}'"))
        assert jobs.catch_up_returns(lake).count() > 0
    assert jobs.catch_up_returns(lake).count() == 0
    assert_matches_sql(lake.read(FX_RETURN), sql.BUILD_FX_RETURNS_SQL, awkward_dir)
    assert not any(FX_RETURN.name in folder for folder in lake.retired_folders())


def test_first_date_in_range_has_returns_only_with_warm_up(stored, awkward_dir):
    for warm_up, comparison in [(False, ">"), (True, ">=")]:
        jobs.build_returns(stored, "2023-08-28", "2023-09-15", warm_up=warm_up)
        predicate = f"asof_dt {comparison} '2023-08-28' AND asof_dt <= '2023-09-15'"
        expected_sql = f"FROM ({sql.BUILD_FX_RETURNS_SQL}) WHERE {predicate}"
        assert_matches_sql(stored.read(FX_RETURN), expected_sql, awkward_dir)


def test_horizon_returns_with_warm_up_match_full_build(stored, awkward_dir):
    jobs.build_horizon_returns(stored, "2023-09-01", tenors=["1M", "3M"], warm_up=True)
    predicate = "asof_dt >= '2023-09-01' AND tenor IN ('1M', '3M')"
    expected_sql = f"FROM ({sql.BUILD_RETURNS_BY_HORIZON_SQL}) WHERE {predicate}"
    assert_matches_sql(stored.read(FX_RETURN_BY_HORIZON), expected_sql, awkward_dir)
    assert not stored.table(FX_RETURN).exists()


@pytest.mark.parametrize("tenor", ["2W", "3m", "spot"])
def test_unknown_tenor_raises_value_error(lake, tenor):
    with pytest.raises(ValueError, match="unknown forward tenor"):
        jobs.build_horizon_returns(lake, tenors=[tenor])


def test_warm_up_and_restatement_lookups_span_calendar_gaps(stored):
    before_gap = day("2023-07-14")
    after_gap = day("2023-08-28")
    assert find_warm_up_start(stored, after_gap) == before_gap
    assert find_warm_up_start(stored, day("2023-03-01")).year == 1
    assert find_restatement_dates(stored, {before_gap}) == (
        {before_gap, after_gap},
        {day("2023-07-13"), before_gap, after_gap},
    )
    _, required_dates = find_restatement_dates(stored, {after_gap})
    assert required_dates == {before_gap, after_gap, day("2023-08-29")}
    assert find_restatement_dates(stored, {day("2023-08-01")}) == (set(), set())


@pytest.mark.parametrize("slice_size", [1, 10, 25])
def test_version_history_is_independent_of_slice_size(spark, awkward_dir, slice_size):
    rates_df = read_input(spark, awkward_dir, EXCHANGE_RATE)
    corrections_df = read_input(spark, awkward_dir, RATE_CORRECTIONS)
    history_df = build_version_history(rates_df, corrections_df, slice_size)
    assert_matches_sql(history_df, sql.RATE_VERSION_HISTORY_SQL, awkward_dir)
