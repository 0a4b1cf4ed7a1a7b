"""Test that each query matches the reference statement in its package's ``sql`` module, if any."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tenorlake import catalog
from tenorlake.operators.reshape import unpivot_currencies
from tenorlake.sql_parts import dense_grid_sql
from tests.comparison import assert_matches_sql

# Sums of dollar amounts in the millions are accurate to a fraction of a cent, not to 1e-12.
TOLERANCES = dict.fromkeys(
    ["book_pnl_attribution", "book_value_at_risk", "settle_matured_positions"], 1e-4
)

# Approximations and fitted models, tested elsewhere against brute-force results or invariants.
WITHOUT_SQL = {
    "approx_feed_coverage",
    "approx_return_quantiles",
    "bad_quote_classifier",
    "currency_clusters",
    "garch_volatility",
    "impute_missing_quotes",
    "market_regimes",
    "return_forecast",
    "return_principal_components",
    "risk_parity_weights",
}

# Tenor of each carry matrix. SQL cannot name the pivot columns for an empty table or for codes
# differing only in case, so matrices are compared unpivoted, and also pivoted where possible.
CARRY_MATRIX_TENORS = {"one_month_carry_matrix": 30, "wide_carry": 90}

QUERIES = catalog.discover_all_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"tenorlake.{package}.sql"), f"{name.upper()}_SQL"
    )
    for package in catalog.PACKAGES
    for name in catalog.discover_queries(package)
    if name not in WITHOUT_SQL
}

CASES = [
    (name, inputs) for inputs in ("small_dir", "awkward_dir") for name in SQL_STATEMENTS
]
CASES += [(name, "empty_dir") for name in QUERIES]


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    if name in CARRY_MATRIX_TENORS:
        tenor_days = CARRY_MATRIX_TENORS[name]
        cells_sql = f"SELECT asof_dt, currency, carry FROM fx_carry WHERE tenor_days = {tenor_days}"
        assert_matches_sql(
            unpivot_currencies(result, "carry"), dense_grid_sql(cells_sql), data_dir
        )
        if (
            not 1
            < len({column.lower() for column in result.columns})
            == len(result.columns)
        ):
            return
    if name in SQL_STATEMENTS:
        assert_matches_sql(
            result, SQL_STATEMENTS[name], data_dir, TOLERANCES.get(name, 1e-12)
        )
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, inputs", CASES)
def test_query_matches_reference_sql(checks, name, inputs):
    checks[name, inputs].result()
