"""K-means clustering of currencies by carry and typical daily move.

Centroids use farthest-first rather than random initialization, so the result does not depend on how
the data is partitioned. Empty clusters are reseeded.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.runtime import materialize

Point = tuple[float, float]

_FEATURE_COLUMNS = {"x": "mean_carry", "y": "typical_move"}

# Maximum centroid shift at convergence. No point is then closer to another centroid than to its own
# by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.002


def cluster_currencies(
    returns: DataFrame, num_clusters: int = 4, min_days: int = 21
) -> DataFrame:
    """Return each currency's cluster, numbered by ascending carry, and distance to its centroid.

    ``returns`` must include the daily ``carry`` column, as produced by ``compute_daily_returns``.
    """
    features = returns.groupBy("currency").agg(
        F.expr("avg(carry) AS mean_carry"),
        F.expr("median(abs(spot_return)) AS typical_move"),
        F.expr("count(*) AS days"),
    )
    points = _standardize(materialize(features.filter(f"days >= {min_days}")))
    centres, means = _fit_k_means(points, num_clusters)
    cluster_ids = {
        mean: cluster_id for cluster_id, mean in enumerate(sorted(means), start=1)
    }
    cluster_exprs = [
        f"struct({cluster_ids[mean]} AS cluster, {_distance_expr(mean)} AS distance)"
        for mean in means
    ]
    assignments = points.withColumn(
        "own",
        F.expr(f"array({', '.join(cluster_exprs)})[{_nearest_centre_expr(centres)}]"),
    )
    return assignments.select("currency", *_FEATURE_COLUMNS.values(), "own.*")


def _standardize(features: DataFrame) -> DataFrame:
    stats = features.selectExpr(
        *[
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in _FEATURE_COLUMNS.values()
        ]
    ).first()
    return features.withColumns(
        {
            axis: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for (axis, name), (mean, stddev) in zip(_FEATURE_COLUMNS.items(), stats)
        }
    )


def _fit_k_means(
    points: DataFrame, num_clusters: int
) -> tuple[list[Point], list[Point]]:
    """Return the centres used for the final assignment and the resulting cluster means."""
    centres: list[Point] = []
    while True:
        while (
            len(centres) < num_clusters
            and (seed := _find_farthest_point(points, centres)) is not None
        ):
            centres.append(seed)
        if not centres:
            return [(0.0, 0.0)], [(0.0, 0.0)]
        cluster_rows = (
            points.groupBy(F.expr(_nearest_centre_expr(centres)))
            .agg(F.avg("x"), F.avg("y"))
            .collect()
        )
        means = [(x, y) for _, x, y in sorted(cluster_rows)]
        if (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= _CONVERGENCE_TOLERANCE
        ):
            return centres, means
        centres = means


def _find_farthest_point(points: DataFrame, centres: list[Point]) -> Point | None:
    """Return the point farthest from its nearest centre, or ``None`` if every point is a centre."""
    min_distance = f"array_min({_distance_array_expr(centres)})" if centres else "1"
    (farthest,) = points.selectExpr(f"max(struct({min_distance} AS gap, x, y))").first()
    return (farthest.x, farthest.y) if farthest and farthest.gap > 0 else None


def _distance_expr(centre: Point) -> str:
    return f"hypot(x - {centre[0]!r}D, y - {centre[1]!r}D)"


def _distance_array_expr(centres: list[Point]) -> str:
    return f"array({', '.join(map(_distance_expr, centres))})"


def _nearest_centre_expr(centres: list[Point]) -> str:
    return f"int(array_position({_distance_array_expr(centres)}, array_min({_distance_array_expr(centres)})) - 1)"
