"""Distributed linear algebra on the currency-by-date matrix of a daily value.

A currency's history is bounded by the calendar, so it is packed into one row. The number of
currencies is unbounded, so each task holds at most one or two blocks of these rows at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.runtime import repartition_across_cores

# A block with twenty years of history is about 20 MB as a dense matrix.
BLOCK_SIZE = 512
_MIN_BLOCK_SIZE = 32


def pack_series(df: DataFrame, value: str, *aggregates: Column) -> DataFrame:
    """Pack each currency into one row of date-ordered epoch ``days`` and ``series`` values."""
    point = f"struct(unix_date(asof_dt) AS day, {value} AS value)"
    points = F.expr(f"sort_array(collect_list({point}))")
    packed = df.groupBy("currency").agg(points.alias("_points"), *aggregates)
    return packed.selectExpr(
        "*", "_points.day AS days", "_points.value AS series"
    ).drop("_points")


def collect_days(packed: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days across all series."""
    days = packed.select(F.explode("days")).distinct().toArrow()
    return np.sort(days.column(0).to_numpy())


def to_matrix(
    block: pd.DataFrame, days: np.ndarray | None = None, fill: float = 0.0
) -> np.ndarray:
    """Convert packed rows to a dense matrix over ``days``, which defaults to the block's days."""
    if days is None:
        days = np.unique(np.concatenate(block["days"].to_list()))
    matrix = np.full((len(block), len(days)), fill)
    for row, series_days, series in zip(matrix, block["days"], block["series"]):
        row[np.searchsorted(days, series_days)] = series
    return matrix


def iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_SIZE):
            yield batch.iloc[start : start + BLOCK_SIZE]


def sum_over_blocks(
    packed: DataFrame,
    days: np.ndarray,
    block_fn: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Sum ``block_fn(block matrix)``, a matrix with ``width`` columns, over all blocks.

    The result's size may depend on the number of days but not on the number of currencies.
    """
    columns = [f"c{index}" for index in range(width)]

    def partial_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(block_fn(to_matrix(block, days)) for block in iter_blocks(batches))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame(total, columns=columns).reset_index(names="line")

    schema = ", ".join(["line bigint", *[f"{name} double" for name in columns]])
    totals = F.expr(f"array({', '.join(f'sum({name})' for name in columns)}) AS totals")
    partials = packed.select("days", "series").mapInPandas(partial_sum, schema)
    matrix_rows = partials.groupBy("line").agg(totals).toArrow().sort_by("line")
    return np.stack(matrix_rows["totals"].to_numpy())


def compute_pair_dot_products(
    pairs: DataFrame, packed: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the dot ``product`` of the two series for each distinct ``currency, other`` pair.

    Currencies are hashed into blocks, and each pair maps to the tile of its two blocks. A series is
    shuffled once per tile that needs it, however many pairs it is in. Both inputs are read more
    than once and should be materialized. ``packed`` must contain every currency in ``pairs``.
    """
    n_blocks = max(1, math.ceil(packed.count() / block_size))
    block_ids = (
        f"pmod(xxhash64(currency), {n_blocks}), pmod(xxhash64(other), {n_blocks})"
    )
    tile = f"least({block_ids}) * {n_blocks} + greatest({block_ids})"
    members = pairs.selectExpr(
        f"{tile} AS tile", "explode(array(currency, other)) AS currency"
    )
    tile_series = members.distinct().join(
        packed.select("currency", "days", "series"), "currency"
    )
    tile_pairs = pairs.selectExpr(f"{tile} AS home", "currency AS one", "other AS two")

    def multiply_tile(
        series_pdf: pd.DataFrame, pairs_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        matrix = to_matrix(series_pdf)
        codes = pd.Index(series_pdf["currency"])
        left, right = pairs_pdf["one"], pairs_pdf["two"]
        products = (matrix @ matrix.T)[
            codes.get_indexer(left), codes.get_indexer(right)
        ]
        return pd.DataFrame({"currency": left, "other": right, "product": products})

    tiles = (
        repartition_across_cores(tile_series, "tile")
        .groupBy("tile")
        .cogroup(repartition_across_cores(tile_pairs, "home").groupBy("home"))
    )
    return tiles.applyInPandas(
        multiply_tile, "currency string, other string, product double"
    )


def map_tiles(
    packed: DataFrame,
    compare: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compare all pairs of series as a blocked matrix product.

    Currencies are hashed into blocks, and ``compare(pdf, left, right)`` is called once per tile of
    the upper triangle. ``left`` and ``right`` index the tile's two blocks in ``pdf`` and are equal
    on the diagonal. A self-join of the panel on date would instead shuffle a row per pair and day.
    ``packed`` is read twice, so it should be materialized.
    """
    n_currencies = packed.count()
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.isqrt(2 * n_cores), n_currencies // _MIN_BLOCK_SIZE
    )
    n_blocks = max(1, math.ceil(n_currencies / block_size), blocks_for_parallelism)
    tiles = packed.selectExpr(
        "*",
        f"pmod(xxhash64(currency), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks - 1})) AS other",
    ).selectExpr(
        "*", f"least(block, other) * {n_blocks} + greatest(block, other) AS tile"
    )

    def compare_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("currency", ignore_index=True)
        left, right = (
            np.flatnonzero(pdf["block"] == block) for block in divmod(key[0], n_blocks)
        )
        return compare(pdf, left, right) if len(left) and len(right) else pd.DataFrame()

    return (
        repartition_across_cores(tiles, "tile")
        .groupBy("tile")
        .applyInPandas(compare_tile, schema)
    )
