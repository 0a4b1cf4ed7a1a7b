"""Currency co-movement: pairwise correlations and blocs of correlated currencies."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import MIN_VARIANCE
from tenorlake.operators.graph import connected_components
from tenorlake.operators.matrix import BLOCK_SIZE, map_tiles, pack_series, to_matrix
from tenorlake.runtime import materialize

MIN_DAYS = 21

_PAIR_COLUMNS = "currency_a string, currency_b string, days bigint, covariance double, correlation double"

# If centring shrinks a sum of squares by more than this factor, too much precision has been lost
# to cancellation and the pair is recomputed.
_MAX_CANCELLATION = 1e3


def correlations(
    returns: DataFrame, min_days: int = MIN_DAYS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the covariance and correlation of each currency pair over their common dates.

    The correlation is null if either series is constant on those dates.
    """

    def correlate_tile(
        tile: pd.DataFrame, left: np.ndarray, right: np.ndarray
    ) -> pd.DataFrame:
        a, b, days, covariance, correlation = _pair_statistics(
            tile, left, right, min_days
        )
        currencies = tile["currency"].to_numpy()
        return pd.DataFrame(
            {
                "currency_a": currencies[np.minimum(a, b)],
                "currency_b": currencies[np.maximum(a, b)],
                "days": days.astype(np.int64),
                "covariance": covariance,
                "correlation": correlation,
            }
        )

    packed = materialize(pack_series(returns, "total_return"))
    return map_tiles(packed, correlate_tile, _PAIR_COLUMNS, block_size)


def find_blocs(
    returns: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 65,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group currencies into blocs, the connected components of the high-correlation graph.

    Each bloc is labelled with its smallest currency code; an isolated currency forms its own bloc.
    The full edge list is never materialized because it is nearly quadratic in bloc size. Instead,
    each tile emits a currency's degree and its component label within that tile.
    """

    def summarize_edges(
        tile: pd.DataFrame, left: np.ndarray, right: np.ndarray
    ) -> pd.DataFrame:
        a, b, _, _, correlation = _pair_statistics(tile, left, right, min_days)
        edges = np.array([a, b])[:, correlation >= min_correlation]
        nodes = tile[["currency"]].assign(
            leader=tile["currency"].to_numpy()[
                _connected_component_labels(edges, len(tile))
            ],
            links=np.bincount(edges.ravel(), minlength=len(tile)),
        )
        return nodes[nodes["links"] > 0]

    packed = materialize(pack_series(returns, "total_return"))
    schema = "currency string, leader string, links bigint"
    tile_components = materialize(
        map_tiles(packed, summarize_edges, schema, block_size)
    )
    components = connected_components(tile_components, "currency", "leader")
    degrees = tile_components.groupBy("currency").agg(F.expr("sum(links) AS links"))
    members = (
        packed.join(
            components.withColumnRenamed("node", "currency"), "currency", "left"
        )
        .join(degrees, "currency", "left")
        .selectExpr(
            "currency", "nvl(component, currency) AS bloc", "nvl(links, 0) AS links"
        )
    )
    sizes = components.groupBy(F.col("component").alias("bloc")).agg(
        F.expr("count(*) AS others")
    )
    return members.join(materialize(sizes), "bloc", "left").selectExpr(
        "currency", "bloc", "1 + nvl(others, 0) AS bloc_size", "links"
    )


def normalize_return_series(returns: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Pack, mean-centre and L2-normalize total returns, dropping short or constant series."""
    packed = pack_series(
        returns,
        "total_return",
        F.expr("avg(total_return) AS mean"),
        F.expr("sqrt(var_pop(total_return) * count(*)) AS length"),
        F.expr(
            f"count(*) >= {min_days} AND var_samp(total_return) > {MIN_VARIANCE} AS moves"
        ),
    )
    return packed.where("moves").selectExpr(
        "currency", "days", "transform(series, r -> (r - mean) / length) AS series"
    )


def _connected_component_labels(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[edges[0]] != labels[edges[1]]).any():
        min_labels = labels[edges].min(axis=0)
        for endpoints in edges:
            np.minimum.at(labels, endpoints, min_labels)
        labels = labels[labels]
    return labels


def _pair_statistics(
    tile: pd.DataFrame, left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, ...]:
    """Return row indices, common-day counts, covariances and correlations for a tile's pairs.

    Multiplying by the other side's 0/1 presence mask restricts each sum to the common days.
    """
    series = to_matrix(tile, fill=np.nan)
    mask = (~np.isnan(series)).astype(float)
    centred = np.nan_to_num(series - np.nanmedian(series, axis=1, keepdims=True))
    x = centred[left]
    y = centred[right]
    mask_x = mask[left]
    mask_y = mask[right]
    common_days = mask_x @ mask_y.T
    has_min_days = common_days >= max(min_days, 2)
    i, j = np.nonzero(np.triu(has_min_days, 1) if left[0] == right[0] else has_min_days)

    days = common_days[i, j]
    sum_x = (x @ mask_y.T)[i, j]
    sum_y = (mask_x @ y.T)[i, j]
    raw_xx = ((x * x) @ mask_y.T)[i, j]
    raw_yy = (mask_x @ (y * y).T)[i, j]
    xx = raw_xx - sum_x**2 / days
    yy = raw_yy - sum_y**2 / days
    xy = (x @ y.T)[i, j] - sum_x * sum_y / days

    is_stable = (raw_xx <= _MAX_CANCELLATION * xx) & (raw_yy <= _MAX_CANCELLATION * yy)
    for pair in np.flatnonzero(~is_stable):
        pair_series = series[[left[i[pair]], right[j[pair]]]]
        pair_series = pair_series[:, ~np.isnan(pair_series).any(axis=0)]
        pair_series -= pair_series.mean(axis=1, keepdims=True)
        (xx[pair], xy[pair]), (_, yy[pair]) = pair_series @ pair_series.T

    has_variance = np.minimum(xx, yy) / (days - 1) >= MIN_VARIANCE
    scale = np.where(has_variance, np.sqrt(xx) * np.sqrt(yy), np.nan)
    return left[i], right[j], days, xy / (days - 1), np.clip(xy / scale, -1, 1)
