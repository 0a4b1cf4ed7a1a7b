"""Principal components of currency returns.

The currency-by-currency matrix grows quadratically and is never materialized. The date-by-date Gram
matrix has the same non-zero eigenvalues, its dimension is bounded by the calendar length, and
multiplying by it takes one distributed pass. Block Lanczos needs only a few such passes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.comovement import normalize_return_series
from tenorlake.operators.matrix import (
    collect_days,
    iter_blocks,
    sum_over_blocks,
    to_matrix,
)
from tenorlake.runtime import materialize

_BLOCK_WIDTH = 48
_TOLERANCE = 1e-6
_ZERO_THRESHOLD = 1e-9


def compute_principal_components(
    returns: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute each currency's loadings on the top components of the standardized returns.

    The loadings of a component form a unit vector whose largest-magnitude entry is positive.
    """
    series = materialize(normalize_return_series(returns))
    num_currencies = series.count()
    loadings = materialize(
        _compute_loadings(series, min(num_components, num_currencies))
    )
    signs = loadings.groupBy("component").agg(
        F.expr("if(max(loading) >= -min(loading), 1, -1) AS sign")
    )
    return loadings.join(F.broadcast(signs), "component").selectExpr(
        "component",
        "currency",
        "sign * loading AS loading",
        "eigenvalue",
        f"try_divide(eigenvalue, {num_currencies}) AS variance_share",
    )


def _compute_loadings(series: DataFrame, num_components: int) -> DataFrame:
    days = collect_days(series)
    eigenvalues, eigenvectors = _compute_top_eigenpairs(series, days, num_components)
    rank = len(eigenvalues)
    projection = eigenvectors / np.sqrt(eigenvalues)
    null_space_loadings = (
        _compute_null_space_loadings(series, days, projection, num_components)
        if rank < num_components
        else {}
    )
    eigenvalues = np.pad(eigenvalues, (0, num_components - rank))

    def project_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in iter_blocks(batches):
            padding = [
                null_space_loadings.get(currency, np.zeros(num_components - rank))
                for currency in block["currency"]
            ]
            loadings = np.hstack([to_matrix(block, days) @ projection, padding])
            yield pd.DataFrame(
                {
                    "component": np.tile(np.arange(1, num_components + 1), len(block)),
                    "currency": np.repeat(block["currency"].to_numpy(), num_components),
                    "loading": loadings.ravel(),
                    "eigenvalue": np.tile(eigenvalues, len(block)),
                }
            )

    schema = "component int, currency string, loading double, eigenvalue double"
    return series.mapInPandas(project_batches, schema)


def _compute_top_eigenpairs(
    series: DataFrame, days: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` non-zero eigenvalues, largest first, and their day-indexed eigenvectors."""
    basis = products = np.empty((len(days), 0))
    if not k:
        return np.empty(0), basis
    block_width = max(_BLOCK_WIDTH, 2 * k)
    block = _orthonormalize_against(
        np.random.default_rng(0).standard_normal((len(days), block_width)), basis
    )
    while True:
        product = sum_over_blocks(
            series, days, lambda z, q=block: z.T @ (z @ q), block.shape[1]
        )
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:k]
        rotation = rotation[:, ::-1][:, :k]
        eigenvectors = basis @ rotation
        residuals = np.linalg.norm(
            products @ rotation - eigenvectors * eigenvalues, axis=0
        )
        is_nonzero = eigenvalues > _ZERO_THRESHOLD * eigenvalues[0]
        block = _orthonormalize_against(product, basis)
        if not block.shape[1] or np.all(
            residuals[is_nonzero] <= _TOLERANCE * eigenvalues[is_nonzero]
        ):
            return eigenvalues[is_nonzero], eigenvectors[:, is_nonzero]


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project the orthonormal ``basis`` out of ``vectors`` and orthonormalize the residual."""
    residual = vectors - basis @ (basis.T @ vectors)
    directions, singular_values, _ = np.linalg.svd(residual, full_matrices=False)
    directions = directions[
        :, singular_values > _ZERO_THRESHOLD * np.linalg.norm(vectors)
    ]
    return np.linalg.qr(directions - basis @ (basis.T @ directions))[0]


def _compute_null_space_loadings(
    series: DataFrame, days: np.ndarray, projection: np.ndarray, num_components: int
) -> dict[str, np.ndarray]:
    """Compute loadings for the zero-eigenvalue components of rank-deficient returns.

    Any unit vectors orthogonal to the non-zero components are valid, and the first
    ``num_components`` currencies provide enough dimensions to construct them.
    """
    first_series = (
        series.orderBy("currency").limit(num_components).toArrow().to_pandas()
    )
    full_basis = np.linalg.svd(to_matrix(first_series, days) @ projection)[0]
    return dict(zip(first_series["currency"], full_basis[:, projection.shape[1] :]))
