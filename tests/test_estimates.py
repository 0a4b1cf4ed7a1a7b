"""Compare approximate results with exact values, and blocked results with unblocked ones."""

import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from tenorlake.analytics import comovement, proxies, sql
from tenorlake.analytics.queries import approx_return_quantiles
from tenorlake.plans.queries import returns_with_carry
from tenorlake.portfolio.pnl import value_at_risk
from tenorlake.portfolio.sql import BOOK_VALUE_AT_RISK_SQL
from tenorlake.quality.queries import approx_feed_coverage
from tenorlake.quality.sql import EXACT_FEED_COVERAGE_SQL
from tenorlake.sources.inputs import read_input
from tenorlake.sql_parts import RETURNS
from tenorlake.tables import FORWARD_POSITIONS
from tests.comparison import assert_matches_sql, run_sql
from tests.sample_tables import make_returns_df

# Auditing every series with zero tolerance makes the proxy search exact.
find_proxies_strict = partial(
    proxies.find_proxies, good_share=1, tolerance=0, audit_series=1_000
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns = run_sql(RETURNS, data_dir).to_pandas()
    groups = dict(list(returns.groupby("year")["total_return"])) | {
        None: returns["total_return"]
    }
    actual = approx_return_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for year, count, *estimates in actual:
        values = np.sort(groups[year])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            low = values[max(math.floor((quantile - 0.001) * count), 1) - 1]
            high = values[min(math.ceil((quantile + 0.001) * count), count - 1)]
            assert low - 1e-12 <= estimate <= high + 1e-12


def test_approx_feed_coverage_is_within_five_percent(spark, data_dir):
    exact_rows = run_sql(EXACT_FEED_COVERAGE_SQL, data_dir).to_pylist()
    actual_by_key = {
        row[:2]: row for row in approx_feed_coverage(spark, data_dir).collect()
    }
    assert len(actual_by_key) == len(exact_rows)
    for expected in exact_rows:
        row = actual_by_key[expected["source_id"], expected["month_start"]]
        assert row.messages == expected["messages"]
        assert row.slots == pytest.approx(expected["slots"], rel=0.05, abs=2)


@pytest.mark.parametrize(
    "job, statement",
    [
        (comovement.correlations, sql.RETURN_CORRELATION_MATRIX_SQL),
        (comovement.find_blocs, sql.CURRENCY_BLOCS_SQL),
        (find_proxies_strict, sql.APPROX_PROXY_CURRENCIES_SQL),
    ],
    ids=["correlations", "blocs", "proxies"],
)
def test_small_block_size_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(
        job(returns_with_carry(spark, data_dir), block_size=3), statement, data_dir
    )


def test_batched_value_at_risk_matches_reference_sql(spark, data_dir):
    positions_df = read_input(spark, data_dir, FORWARD_POSITIONS)
    returns_df = returns_with_carry(spark, data_dir)
    actual_df = value_at_risk(positions_df, returns_df, "2024-01-12", batch_size=2)
    assert_matches_sql(actual_df, BOOK_VALUE_AT_RISK_SQL, data_dir, tolerance=1e-4)


def test_correlation_is_numerically_stable_when_overlap_is_far_from_series_mean(spark):
    rng = np.random.default_rng(0)
    a = np.concatenate([50 + 1e-6 * rng.standard_normal(30), np.zeros(100)])
    b = rng.standard_normal(30)
    (pair,) = comovement.correlations(
        make_returns_df(spark, {"A": a, "B": b})
    ).collect()
    assert pair.correlation == pytest.approx(np.corrcoef(a[:30], b)[0, 1], abs=1e-10)


def test_bloc_includes_transitively_connected_currencies(spark):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((40, 2_000))
    codes = [f"C{n:02d}" for n in rng.permutation(30)]
    # Adjacent series share six of their seven shocks; series two apart share only five.
    chain = {code: noise[n : n + 7].sum(axis=0) for n, code in enumerate(codes)}
    returns_df = make_returns_df(spark, chain | {"MIRROR": -chain["C00"]})
    expected = [
        (code, "C00", 30, 1 if code in (codes[0], codes[-1]) else 2) for code in codes
    ]
    for block_size in (4, 100):
        actual = comovement.find_blocs(returns_df, block_size=block_size).collect()
        assert sorted(actual) == [*sorted(expected), ("MIRROR", "MIRROR", 1, 0)]


@pytest.mark.parametrize("own_noise", [0.3, 30.0])
def test_strict_proxy_search_finds_exact_nearest_neighbours(spark, own_noise):
    rng = np.random.default_rng(2)
    # A third of the currencies are pegged to one another, and the rest form small blocs.
    series = rng.standard_normal((40, 80)).repeat(10, axis=0)
    series = np.vstack(
        [series + own_noise * rng.standard_normal(series.shape), series[[0] * 200]]
    )
    centred = series - series.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    sorted_similarities = -np.sort(-similarities, axis=1)

    returns_df = make_returns_df(
        spark, {str(n): values for n, values in enumerate(series)}
    )
    actual = find_proxies_strict(returns_df, block_size=150).toPandas()
    currency = actual["currency"].astype(int)
    proxy = actual["proxy"].astype(int)

    assert (
        len(actual.drop_duplicates(["currency", "proxy"]))
        == len(actual)
        == 3 * len(series)
    )
    np.testing.assert_allclose(
        actual["similarity"], similarities[currency, proxy], atol=1e-9
    )
    similarity_gap = (
        sorted_similarities[currency, actual["proxy_rank"] - 1] - actual["similarity"]
    )
    assert similarity_gap.max() < 1e-9


def test_proxy_search_is_accurate_at_scale_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    # Each series is the sum of a dollar factor, one of 500 bloc factors and idiosyncratic noise.
    series = rng.standard_normal(60) + rng.standard_normal((500, 60)).repeat(20, axis=0)
    series += 0.6 * rng.standard_normal(series.shape)
    centred = series - series.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    top_k = [
        np.sort(-batch @ unit_vectors.T)[:, 1:4].copy()
        for batch in np.split(unit_vectors, 20)
    ]

    monkeypatch.setattr(proxies, "_blocks", spy := Mock(wraps=proxies._blocks))
    returns_df = make_returns_df(
        spark, {str(n): values for n, values in enumerate(series)}
    )
    actual = proxies.find_proxies(returns_df).toPandas()
    currency = actual["currency"].astype(int)
    proxy = actual["proxy"].astype(int)

    assert (
        len(actual.drop_duplicates(["currency", "proxy"]))
        == len(actual)
        == 3 * len(series)
    )
    exact_similarity = (unit_vectors[currency] * unit_vectors[proxy]).sum(axis=1)
    np.testing.assert_allclose(actual["similarity"], exact_similarity, atol=1e-9)
    similarity_gap = (
        -np.vstack(top_k)[currency, actual["proxy_rank"] - 1] - actual["similarity"]
    )
    assert (similarity_gap <= 0.01).mean() >= 0.9
    _, _, orderings, _, block_size = spy.call_args.args
    assert orderings.stop * block_size < len(series) / 2
