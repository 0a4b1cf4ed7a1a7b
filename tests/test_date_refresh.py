"""Tests for reads and incremental refreshes driven by a DataFrame of dates."""

from tenorlake.plans import jobs
from tenorlake.plans.date_refresh import find_adjacent_dates, refresh_dates
from tenorlake.runtime import materialize
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.sql_parts import carry_sql, implied_returns_sql
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_before_commit
from tests.plans import get_executed_plan, sum_scan_metric
from tests.sample_tables import day, make_df, rate, weekday_range, write_tables


def make_dates_df(spark, dates):
    return materialize(make_df(spark, "asof_dt date", [(date,) for date in dates]))


def test_read_on_uses_dynamic_partition_pruning(spark, lake, awkward_dir):
    table = lake.table(EXCHANGE_RATE)
    dates = [day("2023-04-03"), day("2023-12-28")]
    table.overwrite(read_input(spark, awkward_dir, EXCHANGE_RATE))
    # A second write moves one of the two monthly partitions to a different directory.
    table.merge(make_df(spark, EXCHANGE_RATE, [rate(dates[1], "NEW", 0, 1.0)]))
    actual_df = table.read_on(make_dates_df(spark, [*dates, None, day("1999-01-01")]))
    assert "dynamicpruningexpression(lake_period" in get_executed_plan(actual_df)
    assert (
        sum_scan_metric(actual_df, "numFiles") <= 3 + 4 < len(table.read().inputFiles())
    )
    assert_same_rows(actual_df, table.read_dates(dates))


def test_adjacent_dates_span_long_gaps_and_are_null_at_calendar_start(
    spark, awkward_dir
):
    lake = create_scratch_lake(spark, awkward_dir, EXCHANGE_RATE, FX_CARRY)
    expected = [
        (day("2023-03-01"), None, day("2023-03-02")),
        (day("2023-07-14"), day("2023-07-13"), day("2023-08-28")),
    ]
    dates_df = make_dates_df(spark, [expected[0][0], expected[1][0], day("2023-08-01")])
    assert sorted(find_adjacent_dates(lake, dates_df).collect()) == expected
    after_gap_df = find_adjacent_dates(lake, make_dates_df(spark, [day("2023-08-28")]))
    assert after_gap_df.first().prev_dt == day("2023-07-14")


def test_refresh_matches_full_rebuild_without_collecting_dates(
    spark, lake, tmp_path, monkeypatch
):
    dates = weekday_range("2023-09-01", "2024-01-12")
    saturday = day("2023-12-09")
    keys = [
        (date, currency, days)
        for date in dates
        for currency in "AB"
        for days in (0, 90)
    ]
    initial_rates = {key: rate(*key, 2 + n % 7 / 100) for n, key in enumerate(keys)}
    lake.table(EXCHANGE_RATE).overwrite(
        make_df(spark, EXCHANGE_RATE, initial_rates.values())
    )
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    september_files = lake.read(FX_RETURN, end="2023-09-30").inputFiles()
    # Update some quotes, withdraw one, and add a Saturday for A, which removes B's Monday return.
    corrections = [rate(date, "A", 90, 3.0) for date in dates[-1:-60:-3]]
    corrections += [
        rate(dates[30], "B", 0, None),
        *(rate(saturday, "A", days, 2.5) for days in (0, 90)),
    ]
    merged_df = lake.table(EXCHANGE_RATE).merge(
        make_df(spark, EXCHANGE_RATE, corrections)
    )

    with stopped_before_commit(FX_RETURN):
        refresh_dates(lake, merged_df)
    collected_rows = []
    original_collect = type(merged_df).collect

    def recording_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(type(merged_df), "collect", recording_collect)
        refresh_dates(lake, merged_df)
    # Expect one row for unresolved date bounds, plus four rewritten months in each of two tables.
    assert len(collected_rows) == 1 + 2 * 4

    final_rates = initial_rates | {
        correction[:3]: correction for correction in corrections
    }
    data_dir = write_tables(tmp_path, {EXCHANGE_RATE: list(final_rates.values())})
    assert_matches_sql(lake.read(FX_CARRY), carry_sql(), data_dir)
    assert_matches_sql(
        lake.read(FX_RETURN), implied_returns_sql("FROM exchange_rate"), data_dir
    )
    assert lake.read(FX_RETURN, end="2023-09-30").inputFiles() == september_files
