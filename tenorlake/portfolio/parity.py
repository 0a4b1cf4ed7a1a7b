"""Risk parity: weights under which every currency in a book contributes the same risk.

With each currency's returns scaled to a unit-norm row of ``Z``, the risk matrix is
``C = (1 - shrinkage) Z Z' + shrinkage I``. The risks ``x`` with ``x_i (C x)_i = 1`` minimize the
convex ``x'Cx / 2 - sum(ln x)``. Weights are those risks divided by volatility and normalized.

A narrow book (few currencies) needs only the entries of ``Z Z'`` for its own currency pairs. Each
entry is computed once for all books, which avoids shuffling return histories to every book, and
Newton's method solves the book in one pass.

A wide book has too many pairs, so the solver works on its daily returns ``p = Z'x``, whose size is
bounded by the number of dates. Given ``p``, each currency's risk is the root of an independent
quadratic. The solution is the fixed point where those risks reproduce ``p``, and the residual is
the gradient of a convex function. Every pass takes one L-BFGS step for all unconverged books. The
initial guess comes from solving each batch's slice of a book independently, which is already the
solution for a book contained in one batch.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import MIN_VARIANCE, TRADING_DAYS_PER_YEAR
from tenorlake.operators.matrix import (
    collect_days,
    pack_series,
    compute_pair_dot_products,
    to_matrix,
)
from tenorlake.portfolio.batches import (
    HOLDINGS_PER_BATCH,
    iter_batch_books,
    batch_holdings,
    sum_by_book,
    with_width,
)
from tenorlake.runtime import materialize, materialize_all, repartition_across_cores

_RISK_SCHEMA = "book_id bigint, currency string, risk double, volatility double"
_RETURN_SCHEMA = "book_id bigint, returns array<double>"
# ``visited`` is the flattened L-BFGS history: recent iterates, each followed by its gradient.
_SOLVER_STATE_SCHEMA = (
    "book_id bigint, guess array<double>, visited array<double>, settled boolean"
)
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1_000
_HISTORY_SIZE = 30
# Up to this many currencies, a holding's pairs take fewer bytes than a year or two of its returns.
_MAX_NARROW_BOOK_CURRENCIES = 128

# A book's id, its rows in a batch, their unit-norm returns, and their risks at the current guess.
_BookSlice = tuple[int, pd.DataFrame, np.ndarray, np.ndarray]


def compute_risk_parity_weights(
    positions: DataFrame,
    returns: DataFrame,
    shrinkage: float = 0.1,
    batch_size: int = HOLDINGS_PER_BATCH,
) -> DataFrame:
    """Compute risk parity weights and book volatility over all currencies each book has traded.

    Risk is the mean product of daily total returns over all return dates, treating missing returns
    as zero. Off-diagonal entries are scaled by ``1 - shrinkage``. Currencies with negligible
    volatility are excluded.
    """
    if not 0 < shrinkage < 1:
        raise ValueError(
            f"shrinkage must lie strictly between 0 and 1, not {shrinkage}"
        )
    l2_norm = F.expr("sqrt(sum(total_return * total_return)) AS length")
    traded = positions.selectExpr("book_id", "currency", "1 AS amount").distinct()
    packed = pack_series(returns, "total_return", l2_norm)
    holdings, packed = materialize_all(traded, packed)
    days = collect_days(packed)
    series = packed.selectExpr(
        "currency",
        "days",
        "transform(series, r -> try_divide(r, length)) AS series",
        f"length / sqrt({max(len(days), 1)}) AS volatility",
    ).where(f"volatility * volatility > {MIN_VARIANCE}")
    holdings_with_width = with_width(holdings)
    is_narrow = F.col("width") <= min(batch_size, _MAX_NARROW_BOOK_CURRENCIES)
    risks = _solve_narrow_books(
        holdings_with_width.where(is_narrow), series, shrinkage, batch_size
    )
    wide_holdings = holdings_with_width.where(~is_narrow).drop("width")
    if not wide_holdings.isEmpty():
        risks = risks.unionByName(
            _solve_wide_books(wide_holdings, series, days, shrinkage, batch_size)
        )
    return _normalize_weights(materialize(risks))


def _solve_narrow_books(
    holdings: DataFrame, series: DataFrame, shrinkage: float, block_size: int
) -> DataFrame:
    """Solve each book from the upper triangle of its submatrix of ``Z Z'``."""
    with_volatility = holdings.join(series.select("currency", "volatility"), "currency")
    sorted_holdings = F.expr(
        "sort_array(collect_list(struct(currency, volatility))) AS held"
    )
    books = materialize(with_volatility.groupBy("book_id").agg(sorted_holdings))
    entries = books.selectExpr("*", "posexplode(held) AS (place, own)").selectExpr(
        "book_id",
        "own.*",
        "explode(slice(held.currency, place + 1, size(held))) AS other",
    )
    pairs = materialize(entries.select("currency", "other").distinct())
    dot_products = materialize(compute_pair_dot_products(pairs, series, block_size))

    def solve_book(book: pd.DataFrame) -> pd.DataFrame:
        diagonal = book[book["currency"] == book["other"]].sort_values("currency")
        currencies = pd.Index(diagonal["currency"])
        gram = np.zeros((len(diagonal), len(diagonal)))
        row_idx = currencies.get_indexer(book["currency"])
        col_idx = currencies.get_indexer(book["other"])
        gram[row_idx, col_idx] = gram[col_idx, row_idx] = book["product"].to_numpy()
        return diagonal[["book_id", "currency", "volatility"]].assign(
            risk=_solve_newton(gram, shrinkage)
        )

    gram_entries = repartition_across_cores(
        entries.join(dot_products, ["currency", "other"]), "book_id"
    )
    return gram_entries.groupBy("book_id").applyInPandas(solve_book, _RISK_SCHEMA)


def _solve_wide_books(
    holdings: DataFrame,
    series: DataFrame,
    days: np.ndarray,
    shrinkage: float,
    batch_size: int,
) -> DataFrame:
    batches = batch_holdings(materialize(holdings), series, batch_size)
    batches = materialize(batches.dropna(subset="volatility"))
    book_returns = _solve_book_returns(batches, days, shrinkage)
    return _map_book_slices(
        batches, book_returns, days, shrinkage, _build_risk_rows, _RISK_SCHEMA
    )


def _normalize_weights(risks: DataFrame) -> DataFrame:
    """Convert risks to weights that sum to 1 per book, and add annualized book volatility.

    Since every ``x_i (C x)_i`` is 1, the variance ``x'Cx`` equals the number of currencies.
    """
    book_totals = risks.groupBy("book_id").agg(
        F.expr("sum(risk / volatility) AS scale"), F.expr("count(*) AS variance")
    )
    return risks.join(materialize(book_totals), "book_id").selectExpr(
        "book_id",
        "currency",
        "risk / volatility / scale AS weight",
        f"sqrt({TRADING_DAYS_PER_YEAR} * variance) / scale AS book_volatility",
    )


def _solve_book_returns(
    batches: DataFrame, days: np.ndarray, shrinkage: float
) -> DataFrame:
    """Solve for each book's fixed-point daily returns, returned in the ``guess`` column."""

    def compute_initial_returns(batch: pd.DataFrame) -> pd.DataFrame:
        matrix = to_matrix(batch, days)
        parts = (
            (book_id, matrix[row_idx])
            for book_id, row_idx, _ in iter_batch_books(batch)
        )
        solutions = [
            (book_id, _solve_newton(z @ z.T, shrinkage) @ z) for book_id, z in parts
        ]
        return pd.DataFrame(solutions, columns=["book_id", "returns"])

    initial_returns = batches.groupBy("batch").applyInPandas(
        compute_initial_returns, _RETURN_SCHEMA
    )
    state = sum_by_book(initial_returns, "returns").selectExpr(
        "book_id", "returns AS guess", "CAST(array() AS array<double>) AS visited"
    )
    state, converged = materialize(state), []
    for _ in range(_MAX_ITERATIONS):
        partial_returns = _map_book_slices(
            batches, state, days, shrinkage, _compute_implied_returns, _RETURN_SCHEMA
        )
        evaluated = state.join(sum_by_book(partial_returns, "returns"), "book_id")
        next_state = materialize(
            evaluated.mapInPandas(_run_solver_iteration, _SOLVER_STATE_SCHEMA)
        )
        converged.append(next_state.where("settled").select("book_id", "guess"))
        state = next_state.where("NOT settled")
        if state.isEmpty():
            return functools.reduce(DataFrame.unionByName, converged)
    raise ArithmeticError("risk parity did not converge")


def _map_book_slices(
    batches: DataFrame,
    books: DataFrame,
    days: np.ndarray,
    shrinkage: float,
    map_fn: Callable[[Iterator[_BookSlice]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Cogroup each batch with its books' ``guess`` values and apply ``map_fn`` to its slices."""

    def iter_slices(
        batch: pd.DataFrame, guesses: dict[int, np.ndarray]
    ) -> Iterator[_BookSlice]:
        matrix = to_matrix(batch, days)
        for book_id, row_idx, _ in iter_batch_books(batch):
            if book_id in guesses:
                linear_coeff = (1 - shrinkage) * (matrix[row_idx] @ guesses[book_id])
                risks = 2 / (linear_coeff + np.sqrt(linear_coeff**2 + 4 * shrinkage))
                yield book_id, batch.iloc[row_idx], matrix[row_idx], risks

    def process_batch(batch: pd.DataFrame, batch_guesses: pd.DataFrame) -> pd.DataFrame:
        return map_fn(
            iter_slices(
                batch, dict(zip(batch_guesses["book_id"], batch_guesses["guess"]))
            )
        )

    book_to_batch = batches.selectExpr(
        "batch AS home", "explode(book_ids) AS book_id"
    ).distinct()
    batch_guesses = book_to_batch.join(books.select("book_id", "guess"), "book_id")
    active_batches = batches.join(
        batch_guesses.select("home"), F.expr("batch = home"), "left_semi"
    )
    return (
        active_batches.groupBy("batch")
        .cogroup(batch_guesses.groupBy("home"))
        .applyInPandas(process_batch, schema)
    )


def _compute_implied_returns(parts: Iterator[_BookSlice]) -> pd.DataFrame:
    implied_returns = [(book_id, risks @ z) for book_id, _, z, risks in parts]
    return pd.DataFrame(implied_returns, columns=["book_id", "returns"])


def _build_risk_rows(parts: Iterator[_BookSlice]) -> pd.DataFrame:
    return pd.concat(
        rows[["currency", "volatility"]].assign(book_id=book_id, risk=risks)
        for book_id, rows, _, risks in parts
    )


def _solve_newton(gram: np.ndarray, shrinkage: float) -> np.ndarray:
    """Solve for the risks from the Gram matrix ``Z Z'`` using the damped Newton method.

    The objective is self-concordant, so damped steps keep all risks positive.
    """
    num_currencies = len(gram)
    risk_matrix = (1 - shrinkage) * gram + shrinkage * np.eye(num_currencies)
    risks = np.full(num_currencies, math.sqrt(num_currencies / risk_matrix.sum()))
    for _ in range(_MAX_ITERATIONS):
        gradient = risk_matrix @ risks - 1 / risks
        step = np.linalg.solve(risk_matrix + np.diag(risks**-2), gradient)
        decrement = math.sqrt(max(gradient @ step, 0))
        risks -= step / (1 + decrement)
        if decrement < _TOLERANCE * num_currencies:
            return risks
    raise ArithmeticError("risk parity did not converge")


def _run_solver_iteration(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for books in tables:
        next_states = [
            (book.book_id, *_step(book.guess, book.guess - book.returns, book.visited))
            for book in books.itertuples()
        ]
        yield pd.DataFrame(
            next_states, columns=["book_id", "guess", "visited", "settled"]
        )


def _step(
    guess: np.ndarray, gradient: np.ndarray, flat_history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Take one L-BFGS step using only gradients, and return (next guess, history, converged)."""
    if np.linalg.norm(gradient) <= _TOLERANCE * (1 + np.linalg.norm(guess)):
        return guess, flat_history[:0], True
    history = flat_history.reshape(-1, 2, len(guess))
    if len(history):
        prev_guess, prev_gradient = history[-1]
        # Backtrack on overshoot: halve the step if the directional derivative at its end exceeds
        # half the initial rate of descent.
        if gradient @ (guess - prev_guess) > -0.5 * (
            prev_gradient @ (guess - prev_guess)
        ):
            return (prev_guess + guess) / 2, flat_history, False
    history = np.concatenate([history[-_HISTORY_SIZE:], [[guess, gradient]]])
    step = _apply_inverse_hessian(gradient, list(np.diff(history, axis=0)))
    return guess - step, history.ravel(), False


def _apply_inverse_hessian(
    vector: np.ndarray, curvature_pairs: list[np.ndarray]
) -> np.ndarray:
    if not curvature_pairs:
        return vector / max(1.0, np.linalg.norm(vector))
    alphas = []
    for step, grad_diff in reversed(curvature_pairs):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = curvature_pairs[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in curvature_pairs:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
