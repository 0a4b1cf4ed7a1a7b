"""Exact ranks and medians for groups of any size.

``rank()`` and ``median()`` process a whole group in one task. Here each group is bucketed into
narrow value bands. Band counts are a plain aggregation, so sorting is only needed within a band.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.runtime import materialize, materialize_all

# A band spans about 2% in value. Doubles cover fewer than 2,200 octaves (powers of two) on each
# side of zero, so no group has more than about 140,000 bands.
BANDS_PER_OCTAVE = 32
_OCTAVES_BELOW_ONE = 1_100


def with_rank(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``rank`` (one plus the number of lower values in the group) and ``group_size``.

    Values must be finite. Only distinct values are sorted, and their ranks are materialized so the
    join can split skewed keys.
    """
    ranks = _compute_value_offsets(df, group, value).withColumn(
        "rank", F.col("_lower") + 1
    )
    rank_lookup = materialize(ranks.select(*group, value, "group_size", "rank"))
    return df.join(rank_lookup, [*group, value])


def with_mean_rank(df: DataFrame, group: Sequence[str], *values: str) -> DataFrame:
    """Add ``<value>_rank`` for each finite value column; ties in a group share their mean rank.

    Only distinct values are sorted. ``df`` is reread for each column, so it should be materialized.
    """

    def compute_ranks(value: str) -> DataFrame:
        rank = F.col("_lower") + (F.col("count") + 1) / 2
        return _compute_value_offsets(df, group, value).select(
            *group, value, rank.alias(f"{value}_rank")
        )

    ranked = df
    for value, ranks in zip(values, materialize_all(*map(compute_ranks, values))):
        ranked = ranked.join(ranks, [*group, value])
    return ranked


def exact_median(
    counts: DataFrame, group: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute each group's ``median`` from its distinct finite values and their frequencies."""
    banded = counts.withColumn("_band", _band(value))
    median_bands = (
        _compute_band_offsets(banded, group, F.sum(count))
        .selectExpr(
            "*", "(group_size + 1) DIV 2 AS _lower", "group_size DIV 2 + 1 AS _upper"
        )
        .filter("_below < _upper AND _below + _band_size >= _lower")
    )
    band_window = Window.partitionBy(*group, "_band").orderBy(value)
    candidates = banded.join(median_bands, [*group, "_band"]).withColumn(
        "_reached", F.col("_below") + F.sum(count).over(band_window)
    )
    lower, upper = (
        f"min({value}) FILTER (WHERE _reached >= {n})" for n in ("_lower", "_upper")
    )
    return candidates.groupBy(*group).agg(F.expr(f"({lower} + {upper}) / 2 AS median"))


def _compute_value_offsets(
    df: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Return each distinct value's ``count``, rows below it (``_lower``), and ``group_size``."""
    counts = df.groupBy(*group, value).count().withColumn("_band", _band(value))
    band_window = Window.partitionBy(*group, "_band").orderBy(value)
    lower_count = F.col("_below") + F.sum("count").over(band_window) - F.col("count")
    banded = counts.join(
        _compute_band_offsets(counts, group, F.sum("count")), [*group, "_band"]
    )
    return banded.withColumn("_lower", lower_count)


def _band(value: str) -> Column:
    """Map a value to a monotonically non-decreasing integer band ID."""
    magnitude = (
        f"floor((log2(abs({value})) + {_OCTAVES_BELOW_ONE}) * {BANDS_PER_OCTAVE})"
    )
    return F.expr(f"nvl(bigint(sign({value})) * {magnitude}, 0)")


def _compute_band_offsets(
    banded: DataFrame, group: Sequence[str], size: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    bands = banded.groupBy(*group, "_band").agg(size.alias("_band_size"))
    total = F.sum("_band_size")
    return bands.withColumns(
        {
            "_below": total.over(group_window.orderBy("_band")) - F.col("_band_size"),
            "group_size": total.over(group_window),
        }
    )
