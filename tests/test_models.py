"""Validate fitted models against brute-force results, mathematical invariants or held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenorlake.models import bad_quotes, components, queries, regimes
from tenorlake.models.clusters import cluster_currencies
from tenorlake.models.imputation import impute_quotes
from tenorlake.models.linear import LinearModel
from tenorlake.models.regimes import label_regimes
from tenorlake.models.regression import (
    FORECAST_FEATURES,
    FORECAST_MODEL,
    forecast_returns,
)
from tenorlake.plans.queries import returns_with_carry
from tenorlake.portfolio.parity import compute_risk_parity_weights
from tenorlake.sources.inputs import read_input
from tenorlake.sources.sql import CLEAN_FEED_QUOTES_SQL
from tenorlake.sql_parts import RETURNS_WITH_CARRY, VALID_RATES
from tenorlake.tables import (
    EXCHANGE_RATE,
    FORWARD_POSITIONS,
    QUOTE_FEED,
    QUOTE_REVIEWS,
    RATE_KEY,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.sample_tables import day, make_df, make_returns_df, rate


@pytest.fixture
def history(data_dir) -> pd.DataFrame:
    return run_sql(RETURNS_WITH_CARRY, data_dir).to_pandas().sort_values("asof_dt")


def test_garch_matches_exhaustive_grid_search(spark, data_dir, history):
    alphas, betas = (
        np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    )
    fits = {
        row.currency: row for row in queries.garch_volatility(spark, data_dir).collect()
    }
    for currency, returns in history.groupby("currency")["total_return"]:
        squared_returns = returns.clip(-0.05, 0.05) ** 2
        long_run_variance = squared_returns.mean()
        if len(squared_returns) < 65 or long_run_variance <= 1e-14:
            continue
        variance, log_likelihood = long_run_variance, 0
        for squared_return in squared_returns:
            log_likelihood = log_likelihood - 0.5 * (
                np.log(variance) + squared_return / variance
            )
            variance = (
                (1 - alphas - betas) * long_run_variance
                + alphas * squared_return
                + betas * variance
            )
        fit = fits.pop(currency)
        (grid_index,) = np.flatnonzero((alphas == fit.alpha) & (betas == fit.beta))
        assert fit.alpha + fit.beta <= 0.99
        assert (fit.days, fit.long_run_variance) == (
            len(squared_returns),
            pytest.approx(long_run_variance),
        )
        assert [fit.log_likelihood, log_likelihood[grid_index]] == pytest.approx(
            [log_likelihood.max()] * 2
        )
        assert fit.next_volatility == pytest.approx(
            math.sqrt(260 * variance[grid_index])
        )
    assert not fits


def assert_principal_components(result: pd.DataFrame, history: pd.DataFrame):
    wide = history.pivot(index="asof_dt", columns="currency", values="total_return")
    wide = wide.loc[:, (wide.count() >= 21) & (wide.var() > 1e-14)]
    z = (wide - wide.mean()).fillna(0).to_numpy()
    z = z / np.linalg.norm(z, axis=0)
    eigenvalues = np.linalg.eigvalsh(z.T @ z)[::-1][:3]
    loadings = result.pivot(index="currency", columns="component", values="loading")
    v = loadings.to_numpy()
    summary = result.groupby("component").first()

    assert list(loadings.index) == list(wide.columns)
    np.testing.assert_allclose(summary["eigenvalue"], eigenvalues, atol=1e-9)
    np.testing.assert_allclose(
        summary["variance_share"], eigenvalues / len(v), atol=1e-9
    )
    np.testing.assert_allclose(v.T @ v, np.eye(len(eigenvalues)), atol=1e-8)
    np.testing.assert_allclose(z.T @ z @ v, v * eigenvalues, atol=1e-5)
    assert (v.max(axis=0) >= -v.min(axis=0)).all()


def test_principal_components(spark, data_dir, history):
    result = queries.return_principal_components(spark, data_dir)
    assert_principal_components(result.toPandas(), history)


@pytest.mark.parametrize(
    "currencies, factors, days", [(130, 130, 300), (60, 60, 25), (5, 1, 30), (2, 2, 30)]
)
def test_principal_components_of_wide_and_degenerate_panels(
    spark, currencies, factors, days
):
    noise = np.random.default_rng(1).standard_normal((factors, days)) / 100
    returns = make_returns_df(
        spark, {f"C{n:03d}": noise[n % factors] for n in range(currencies)}
    )
    result = components.compute_principal_components(returns)
    assert_principal_components(result.toPandas(), returns.toPandas())


def assert_equal_risk(
    result: pd.DataFrame, positions: pd.DataFrame, history: pd.DataFrame
):
    wide = history.pivot(
        index="asof_dt", columns="currency", values="total_return"
    ).fillna(0)
    eligible_currencies = wide.columns[(wide**2).mean() > 1e-14]
    holdings = positions[positions["currency"].isin(eligible_currencies)]
    assert sorted(zip(result.book_id, result.currency)) == sorted(
        {*zip(holdings.book_id, holdings.currency)}
    )
    for _, book in result.groupby("book_id"):
        returns = wide[book["currency"]].to_numpy()
        weights = book["weight"].to_numpy()
        covariance = (
            returns.T @ returns / len(returns) * (0.9 + 0.1 * np.eye(len(book)))
        )
        risk_contributions = weights * (covariance @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )
        np.testing.assert_allclose(
            book["book_volatility"] ** 2, 260 * risk_contributions.sum(), rtol=1e-8
        )


def test_risk_parity(spark, data_dir, history):
    positions = read_input(spark, data_dir, FORWARD_POSITIONS)
    result = compute_risk_parity_weights(
        positions, returns_with_carry(spark, data_dir), batch_size=12
    )
    assert_equal_risk(result.toPandas(), positions.toPandas(), history)


def test_risk_parity_handles_books_exceeding_batch_size(spark):
    rng = np.random.default_rng(2)
    market_factor = rng.standard_normal(60)
    daily_returns = [
        (rng.uniform(-1, 2) * market_factor + rng.standard_normal(60)) / 100
        for _ in range(25)
    ]
    series = {f"C{n}": values for n, values in enumerate(daily_returns)}
    books = {1: series, 2: ["C1", "C2"], 3: [f"UNQUOTED{n}" for n in range(9)]}
    books[4] = list(series)[5:]
    position_rows = [
        (book_id, code) for book_id, codes in books.items() for code in codes
    ]
    positions = make_df(spark, "book_id bigint, currency string", position_rows)
    returns = make_returns_df(spark, series)
    result = compute_risk_parity_weights(positions, returns, batch_size=8)
    assert_equal_risk(result.toPandas(), positions.toPandas(), returns.toPandas())


def test_forecast_matches_least_squares_fit_on_training_dates(
    spark, lake, data_dir, history
):
    history["actual"] = history["total_return"].clip(-0.05, 0.05)
    by_currency = history.groupby("currency")
    samples = history.assign(
        one=1.0,
        a=by_currency["carry"].shift() / 260,
        b=by_currency["actual"].shift(),
        c=by_currency["actual"].transform(
            lambda values: values.shift().rolling(21).mean()
        ),
    ).dropna()
    feature_cols = ["one", "a", "b", "c"]
    split_date = day("2023-12-01")
    train = samples[samples["asof_dt"] < split_date]
    test = samples[samples["asof_dt"] >= split_date].sort_values(
        ["asof_dt", "currency"]
    )
    design_matrix = np.vstack(
        [train[feature_cols], math.sqrt(1e-9 * len(train)) * np.eye(4)[1:]]
    )
    weights = np.linalg.lstsq(design_matrix, np.pad(train["actual"], (0, 3)))[0]

    result = forecast_returns(lake, returns_with_carry(spark, data_dir), split_date)
    result = result.orderBy("asof_dt", "currency").toPandas()
    np.testing.assert_allclose(
        result["forecast"], test[feature_cols] @ weights, atol=1e-10
    )
    np.testing.assert_allclose(result["actual"], test["actual"], atol=1e-12)
    saved_model = LinearModel.load(lake, FORECAST_MODEL)
    assert [
        saved_model.intercept,
        *map(saved_model.weights.get, FORECAST_FEATURES),
    ] == pytest.approx(weights)


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir, history):
    result = queries.currency_clusters(spark, data_dir)
    assignments = result.toPandas().set_index("currency").sort_index()
    by_currency = history.assign(move=history["spot_return"].abs()).groupby("currency")
    features = by_currency.agg({"carry": "mean", "move": "median"})[
        by_currency.size() >= 21
    ]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(assignments["cluster"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    np.testing.assert_allclose(
        assignments[["mean_carry", "typical_move"]], features, atol=1e-12
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["carry"].is_monotonic_increasing
    )
    assigned_distances = distances[
        np.arange(len(assignments)), assignments["cluster"] - 1
    ]
    np.testing.assert_allclose(assignments["distance"], assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert_same_rows(
        cluster_currencies(returns_with_carry(spark, data_dir).repartition(7)), result
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    constant_returns = {"A": 0.5, "B": 0.25, "C": 0.5}
    returns = make_returns_df(
        spark, {code: np.full(21, value) for code, value in constant_returns.items()}
    )
    result = (
        cluster_currencies(returns).select("currency", "cluster", "distance").collect()
    )
    assert sorted(map(tuple, result)) == [("A", 2, 0), ("B", 1, 0), ("C", 2, 0)]


def test_classifier_has_high_auc_on_held_out_quotes(spark, data_dir):
    result = queries.bad_quote_classifier(spark, data_dir)
    labels_sql = f"""
    SELECT quote_id, if(asof_dt < '2024-01-10', 'train', 'test') AS split,
           last(is_bad ORDER BY reviewed_at, review_id) FILTER (is_bad IS NOT NULL) AS label
    FROM ({CLEAN_FEED_QUOTES_SQL}) LEFT JOIN quote_reviews USING (quote_id)
    WHERE tenor_days = 0 GROUP BY ALL"""
    assert_matches_sql(result.drop("score"), labels_sql, data_dir)
    assert result.where("(score BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    test = result.where("split = 'test' AND label IS NOT NULL").toPandas()
    bad_scores, good_scores = (
        test["score"][test["label"] == label].to_numpy() for label in (True, False)
    )
    margins = np.subtract.outer(bad_scores, good_scores)
    assert (np.sign(margins).mean() + 1) / 2 >= 0.9


def test_classifier_ignores_test_labels_and_can_be_reloaded(spark, lake, small_dir):
    feed, reviews = (
        read_input(spark, small_dir, spec) for spec in (QUOTE_FEED, QUOTE_REVIEWS)
    )
    scores = bad_quotes.train_and_score(lake, feed, reviews, "2024-01-10")
    flipped_reviews = reviews.join(
        scores.select("quote_id", "split"), "quote_id"
    ).withColumn("is_bad", F.expr("if(split = 'test', NOT is_bad, is_bad)"))
    retrained_scores = bad_quotes.train_and_score(
        lake, feed.repartition(5), flipped_reviews, "2024-01-10"
    )
    assert_same_rows(retrained_scores.drop("label"), scores.drop("label"))
    assert_same_rows(
        bad_quotes.score_messages(lake, feed), scores.select("quote_id", "score")
    )


def test_classifier_with_single_class_labels_is_saved_as_untrained(
    spark, lake, small_dir, caplog
):
    feed, reviews = (
        read_input(spark, small_dir, spec) for spec in (QUOTE_FEED, QUOTE_REVIEWS)
    )
    bad_quotes.train_and_score(lake, feed, reviews.where("is_bad"), "2024-01-10")
    assert not LinearModel.load(lake, bad_quotes.BAD_QUOTE_MODEL).trained
    assert "untrained" in caplog.text


def test_regimes_detect_simulated_crisis_and_ignore_outlier_quote(spark):
    rng = np.random.default_rng(3)
    is_stressed = np.isin(np.arange(400) // 40, (3, 7))
    series = {
        f"C{n}": rng.normal(0, 0.002 * (n + 1), 400) * (1 + 1.5 * is_stressed)
        for n in range(8)
    }
    series["C0"][20], series["PEG"] = 99.0, np.zeros(400)
    result = label_regimes(make_returns_df(spark, series)).orderBy("asof_dt").toPandas()
    assert ((result["regime"] == "stressed") == is_stressed).mean() >= 0.97
    assert result["regime"][20] == "calm" and set(result["currencies"]) == {8}


def test_regimes_ignore_single_day_spikes_but_detect_rare_crisis(spark):
    rng = np.random.default_rng(4)
    is_crisis = np.arange(800) // 50 == 9
    scale = np.where(np.arange(800) % 40 == 15, 6, 1 + 1.5 * is_crisis)
    series = {f"C{n}": rng.normal(0, 0.005, 800) * scale for n in range(8)}
    result = label_regimes(make_returns_df(spark, series)).orderBy("asof_dt").toPandas()
    is_stressed = result["regime"] == "stressed"
    assert (
        is_stressed[is_crisis].mean() >= 0.9 and is_stressed[~is_crisis].mean() <= 0.02
    )


@pytest.mark.parametrize("seed", range(10))
def test_constant_volatility_is_labeled_calm(spark, seed):
    daily_returns = np.random.default_rng(seed).normal(0, 0.005, (20, 1_000))
    returns = make_returns_df(
        spark, {f"C{n}": series for n, series in enumerate(daily_returns)}
    )
    assert (label_regimes(returns).toPandas()["regime"] == "stressed").mean() < 0.05


def test_regime_fit_reports_non_convergence(spark, caplog):
    daily_returns = np.random.default_rng(5).normal(0, 0.005, (8, 200)) * np.repeat(
        [1, 3], 100
    )
    returns = make_returns_df(
        spark, {f"C{n}": series for n, series in enumerate(daily_returns)}
    )
    assert (
        label_regimes(returns).first().converged and "not converged" not in caplog.text
    )
    assert not label_regimes(returns, max_steps=1).first().converged
    assert "not converged" in caplog.text


def test_regime_fit_is_independent_of_block_size_and_does_not_collect_dates(
    spark, monkeypatch
):
    daily_returns = np.random.default_rng(6).normal(0, 0.005, (8, 200)) * np.repeat(
        [1, 2.5, 1, 2.5], 50
    )
    returns = make_returns_df(
        spark, {f"C{n}": series for n, series in enumerate(daily_returns)}
    )
    collected_row_counts, results = [], []

    def track_row_counts(action):
        def wrapper(df):
            collected_row_counts.append(len(result := action(df)))
            return result

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(
                type(returns), name, track_row_counts(getattr(type(returns), name))
            )
        for block_days in (7, 100_000):
            patch.setattr(regimes, "_BLOCK_DAYS", block_days, raising=False)
            results.append(label_regimes(returns).orderBy("asof_dt"))
    assert max(collected_row_counts) < 50
    weekly_blocks_pdf, single_block_pdf = (result.toPandas() for result in results)
    assert set(single_block_pdf["regime"]) == {"calm", "stressed"}
    pd.testing.assert_frame_equal(
        weekly_blocks_pdf, single_block_pdf, rtol=0, atol=1e-9
    )


def test_every_return_date_gets_a_regime(spark, data_dir, history):
    result = queries.market_regimes(spark, data_dir).toPandas()
    assert sorted(result["asof_dt"]) == sorted(set(history["asof_dt"]))
    assert result["stress_probability"].between(0, 1).all()
    assert result["live_probability"].between(0, 1).all()


def test_imputation_outperforms_forward_fill_on_held_out_quotes(spark, medium_dir):
    rates = read_input(spark, medium_dir, EXCHANGE_RATE)
    key_cols = list(RATE_KEY)
    # Hold out individual quotes as well as entire (date, currency) groups.
    is_held_out = (F.hash("asof_dt", "currency") % 25 == 0) | (
        F.hash(*key_cols) % 25 == 0
    )
    actuals = (
        rates.where("units_per_usd > 0")
        .withColumn("hidden", is_held_out)
        .orderBy(key_cols)
        .toPandas()
    )
    observed = actuals["units_per_usd"].mask(actuals["hidden"])
    actuals["last_known"] = observed.groupby(
        [actuals["currency"], actuals["tenor_days"]]
    ).ffill()
    imputed = impute_quotes(rates.where(~is_held_out)).toPandas()
    eval_pdf = imputed.merge(actuals, on=key_cols, suffixes=("_guess", ""))

    assert eval_pdf["hidden"].all() and len(eval_pdf) >= 0.98 * actuals["hidden"].sum()
    predictions = eval_pdf[["units_per_usd_guess", "last_known"]]
    log_errors = np.log(predictions.div(eval_pdf["units_per_usd"], axis=0))
    median_abs_error = log_errors.abs().groupby(eval_pdf["method"]).median()
    error_ratio = (
        median_abs_error["units_per_usd_guess"] / median_abs_error["last_known"]
    )
    assert (
        error_ratio["factor"] < 0.65
        and error_ratio["forward"] < 0.1
        and error_ratio["premium"] < 0.5
    )


def test_imputation_fills_only_missing_quotes_with_valid_rates(spark, data_dir):
    result = queries.impute_missing_quotes(spark, data_dir).toPandas()
    assert len(result) and not result.duplicated(list(RATE_KEY)).any()
    assert result.merge(
        run_sql(VALID_RATES, data_dir).to_pandas(), on=list(RATE_KEY)
    ).empty
    assert np.isfinite(np.log(result[["rate", "units_per_usd"]])).all(axis=None)


def test_imputation_ignores_decimal_shift_outlier(spark):
    spots = [0.8, 0.8, 0.8, 8.0, None, 0.8, 0.8]
    rows = [
        rate(day(f"2024-01-0{n}"), "EUR", 0, spot)
        for n, spot in enumerate(spots, start=1)
    ]
    (imputed_row,) = impute_quotes(make_df(spark, EXCHANGE_RATE, rows)).collect()
    assert (imputed_row.asof_dt, imputed_row.method) == (day("2024-01-05"), "factor")
    assert imputed_row.rate == pytest.approx(1.25)
