"""Test the operators against plain Python reference implementations."""

import datetime as dt
import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenorlake.operators import (
    calendar,
    graph,
    ranking,
    reshape,
    selection,
    sequence,
    series,
)
from tests.comparison import assert_same_rows
from tests.sample_tables import day, make_df, parse_timestamp

PANEL_SCHEMA = "asof_dt date, currency string, spot double"
TUESDAY = day("2024-01-02")
WEDNESDAY = day("2024-01-03")
THURSDAY = day("2024-01-04")
SPOT_ROWS = [
    (TUESDAY, "JPY", 100.0),
    (THURSDAY, "JPY", 102.0),
    (TUESDAY, "MXN", 20.0),
    (WEDNESDAY, "MXN", 20.5),
    (THURSDAY, "MXN", 21.0),
]


def test_date_bounds_are_inclusive_and_exclude_null_dates(spark):
    df = make_df(spark, PANEL_SCHEMA, [*SPOT_ROWS, (None, "JPY", 1.0)])
    assert selection.filter_date_range(df).count() == 5
    assert selection.filter_date_range(df, "2024-01-03").count() == 3
    assert (
        selection.filter_date_range(df, WEDNESDAY, pd.Timestamp("2024-01-03")).count()
        == 1
    )


def test_is_on_dates_matches_set_membership(spark):
    dates = [day("1970-01-01") + dt.timedelta(days) for days in range(-300, 300)]
    selected_dates = set(random.Random(0).sample(dates[50:350] + dates[450:550], 150))
    df = make_df(spark, "asof_dt date", zip([*dates, None]))
    result = dict(df.select("asof_dt", selection.is_on_dates(selected_dates)).collect())
    assert result == {date: date in selected_dates for date in [*dates, None]}


@pytest.mark.parametrize(
    "codes, count", [(None, 5), ([], 0), (["jpy"], 0), ("JPY", 2), ({"MXN"}, 3)]
)
def test_filter_currencies(spark, codes, count):
    assert (
        selection.filter_currencies(
            make_df(spark, PANEL_SCHEMA, SPOT_ROWS), codes
        ).count()
        == count
    )


@pytest.mark.parametrize(
    "n_days, expected",
    [(1, [None, None, None, 20.0, 20.5]), (2, [None, 100.0, None, None, 20.0])],
)
def test_lag_uses_shared_calendar_and_returns_null_for_gaps(spark, n_days, expected):
    panel = make_df(spark, PANEL_SCHEMA, SPOT_ROWS[::-1])
    lagged = calendar.lag_panel(panel, ["spot"], n_days)
    assert [
        row.spot_prev for row in lagged.orderBy("currency", "asof_dt").collect()
    ] == expected

    calendar_df = calendar.with_prev_next_dates(
        calendar.observed_calendar(panel), n_days
    )
    joined = calendar.join_prior_observation(
        calendar.join_calendar(panel, calendar_df), panel, ["spot"]
    )
    assert_same_rows(joined.select(lagged.columns), lagged)


def test_lag_rejects_zero_offset(spark):
    with pytest.raises(ValueError, match="at least 1"):
        calendar.lag_panel(make_df(spark, PANEL_SCHEMA, SPOT_ROWS), ["spot"], 0)


def test_paired_dates_require_both_legs_in_same_currency(spark):
    rng = random.Random(1)
    dates = [day("1970-01-01") + dt.timedelta(days) for days in range(-200, 200)]
    rows = {
        (rng.choice(dates), rng.choice("ABC"), rng.choice((0, 90))) for _ in range(900)
    }
    expected = {
        date for date, code, days in rows if days == 0 and (date, code, 90) in rows
    }
    legs = make_df(spark, "asof_dt date, currency string, days int", rows)
    result = calendar.find_paired_dates(legs, {"both": ("days = 0", "days = 90")})
    assert sorted(row.asof_dt for row in result.collect()) == sorted(expected)


def test_pivot_unpivot_round_trip_preserves_null_cells(spark):
    rows = [*SPOT_ROWS, (TUESDAY, "jpy", 1.0), (TUESDAY, "A.`B", 2.0)]
    wide_df = reshape.pivot_currencies(make_df(spark, PANEL_SCHEMA, rows), "spot")
    assert wide_df.columns == ["asof_dt", "A.`B", "JPY", "MXN", "jpy"]
    assert [row[0] for row in wide_df.collect()] == [TUESDAY, WEDNESDAY, THURSDAY]
    long_df = reshape.unpivot_currencies(wide_df, "spot")
    assert long_df.count() == 3 * 4
    assert_same_rows(long_df.dropna(), make_df(spark, PANEL_SCHEMA, rows))


def test_currency_list_determines_pivot_columns(spark):
    wide_df = reshape.pivot_currencies(
        make_df(spark, PANEL_SCHEMA, SPOT_ROWS), "spot", ["JPY", "CHF"]
    )
    assert list(map(tuple, wide_df.collect())) == [
        (TUESDAY, None, 100.0),
        (THURSDAY, None, 102.0),
    ]


def test_pivot_dense_returns_matrix_and_currency_index(spark):
    df = make_df(spark, PANEL_SCHEMA, [*SPOT_ROWS, (TUESDAY, "ZAR", None)])
    matrix, currencies = reshape.pivot_dense(df, "spot", "spots")
    assert dict(currencies.collect()) == {"JPY": 0, "MXN": 1, "ZAR": 2}
    assert dict(matrix.collect())[WEDNESDAY] == [None, 20.5, None]


def test_pivots_reject_duplicate_keys(spark):
    duplicated_df = make_df(spark, PANEL_SCHEMA, SPOT_ROWS + SPOT_ROWS[:1])
    with pytest.raises(Exception, match="two rows for the cell 2024-01-02 JPY"):
        reshape.pivot_currencies(duplicated_df, "spot").collect()
    with pytest.raises(Exception, match="two rows for the cell"):
        reshape.pivot_dense(duplicated_df, "spot", "spots")[0].collect()


def test_dense_pivot_round_trips_very_wide_matrix(spark):
    rows = [(TUESDAY, f"{n:x}", float(n)) for n in range(21_000)]
    matrix, currencies = reshape.pivot_dense(
        make_df(spark, PANEL_SCHEMA, rows), "spot", "spots"
    )
    assert matrix.first().spots == [spot for *_, spot in sorted(rows)]
    long_df = reshape.unpivot_dense(matrix, "spots", currencies, "spot")
    assert sorted(long_df.collect()) == sorted(rows)


@pytest.fixture
def groups():
    rng = random.Random(5)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e300,
        -1e300,
        1.0,
        1.0 + 2**-52,
        1.0 - 2**-53,
    ]
    population = edge_cases + [round(rng.gauss(0, 1), 2) for _ in range(200)]
    return {size: rng.choices(population, k=size) for size in (1, 2, 3, 4, 50, 501)} | {
        0: edge_cases
    }


def test_bucketed_rank_is_exact(spark, groups):
    df = make_df(
        spark,
        "g int, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    ranked = ranking.with_rank(df, ["g"], "x").collect()
    assert len(ranked) == sum(map(len, groups.values()))
    for row in ranked:
        assert row.rank == 1 + sum(x < row.x for x in groups[row.g])
        assert row.group_size == len(groups[row.g])


def test_ties_share_their_mean_rank(spark, groups):
    df = make_df(
        spark,
        "g int, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    ranked = ranking.with_mean_rank(df, ["g"], "x").toPandas()
    assert len(ranked) == sum(map(len, groups.values()))
    assert list(ranked["x_rank"]) == list(ranked.groupby("g")["x"].rank())


def test_bucketed_median_is_exact(spark, groups):
    value_counts = [
        (g, x, n) for g, values in groups.items() for x, n in Counter(values).items()
    ]
    df = make_df(spark, "g int, x double, n bigint", value_counts)
    medians = ranking.exact_median(df, ["g"], "x", "n")
    assert dict(medians.collect()) == {
        g: statistics.median(values) for g, values in groups.items()
    }


@pytest.mark.parametrize("slice_minutes", [1, 10, 100_000])
def test_previous_value_is_independent_of_time_slice_size(spark, slice_minutes):
    rng = random.Random(2)
    start = parse_timestamp("1969-12-31 23:00")
    timestamps = [
        start + dt.timedelta(seconds=30 * rng.randrange(300)) for _ in range(300)
    ]
    events = [
        (rng.choice("ab"), ts, n, rng.random() < 0.2) for n, ts in enumerate(timestamps)
    ]
    expected, latest_by_key = {}, {}
    for key, _, event_id, has_value in sorted(events):
        expected[event_id] = latest_by_key.get(key)
        if has_value:
            latest_by_key[key] = event_id
    df = make_df(spark, "key string, at timestamp_ntz, n int, counts boolean", events)
    value = F.expr("if(counts, struct(at, n), NULL)")
    result = sequence.with_previous_value(
        df, ["key"], ["at", "n"], value, "before", slice_minutes
    )
    assert dict(result.select("n", "before.n").collect()) == expected


@pytest.mark.parametrize("decay", [0.94, 0.1])
def test_exponential_mean_does_not_overflow_on_long_history(spark, decay):
    rng = random.Random(4)
    values = [1e60] + [rng.random() for _ in range(15_000)]
    rows = [
        (day("1950-01-01") + dt.timedelta(n), "A", value)
        for n, value in enumerate(values)
    ]
    result = series.with_exponential_mean(
        make_df(spark, PANEL_SCHEMA, rows), F.col("spot"), decay, "mean"
    )
    expected = pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean()
    means = [row.mean for row in result.orderBy("asof_dt").collect()]
    assert means == pytest.approx(list(expected), rel=1e-9)


def test_find_roots_handles_long_chains_skewed_parents_and_cycles(spark):
    parents = (
        {0: None}
        | {n: n - 1 for n in range(1, 1_500)}
        | {n: 7 for n in range(2_000, 3_000)}
    )
    parents |= {5_000 + n: 5_000 + (n + 1) % 64 for n in range(64)} | {
        6_000: 5_000,
        6_001: -1,
    }
    edges = make_df(
        spark,
        "node int, parent int, payload int",
        [(n, parents[n], n) for n in parents],
    )
    rows_by_node = {row.node: row for row in graph.find_roots(edges).collect()}
    assert rows_by_node.keys() == parents.keys()
    assert all(
        (rows_by_node[n].root, rows_by_node[n].hops) == (0, n) for n in range(1_500)
    )
    assert (rows_by_node[2_500].root, rows_by_node[2_500].hops) == (0, 8)
    assert (
        rows_by_node[6_001].root,
        rows_by_node[6_001].parent,
        rows_by_node[6_001].hops,
    ) == (6_001, -1, 0)
    assert {n for n, row in rows_by_node.items() if not row.ended} == {
        *range(5_000, 5_064),
        6_000,
    }


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(6).sample(range(400), 400)
    path, star = nodes[:300], nodes[300:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], node) for node in star],
        (path[1], path[0]),
    ]
    result = graph.connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
