"""Join books to their currencies' return series in batches of bounded size.

Joining each holding to its currency's returns would shuffle a full history per holding. Instead,
books are hash-partitioned into batches, and each batch gets one copy of every series it needs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.runtime import materialize, repartition_across_cores

# Twenty years of history for this many series takes about 40 MB as a dense matrix.
HOLDINGS_PER_BATCH = 1_024
_MIN_HOLDINGS_PER_BATCH = 128


def with_width(holdings: DataFrame) -> DataFrame:
    """Add ``width``, the number of currencies in each holding's book."""
    currency_counts = materialize(
        holdings.groupBy("book_id").agg(F.expr("count(*) AS width"))
    )
    return holdings.join(currency_counts, "book_id")


def batch_holdings(
    holdings: DataFrame, series: DataFrame, batch_size: int = HOLDINGS_PER_BATCH
) -> DataFrame:
    """Partition ``book_id, currency, amount`` rows into batches of up to about ``batch_size``.

    Each ``batch`` has one row per currency with its packed series, or empty arrays if it has none.
    Books with more than ``batch_size`` currencies are split across batches. ``holdings`` is read
    three times, so materialize it first.
    """
    n_holdings = holdings.count()
    n_cores = holdings.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        1,
        math.ceil(n_holdings / batch_size),
        min(n_cores, n_holdings // _MIN_HOLDINGS_PER_BATCH),
    )
    salt_expr = f"pmod(xxhash64(currency), ceil(width / {batch_size}))"
    batch_expr = f"pmod(xxhash64(book_id, {salt_expr}), {n_batches})"
    grouped_holdings = (
        with_width(holdings)
        .groupBy("currency", F.expr(batch_expr).alias("batch"))
        .agg(F.expr("collect_list(struct(book_id, amount)) AS held"))
    )
    array_exprs = {
        "book_ids": "held.book_id",
        "amounts": "held.amount",
        "days": "nvl(days, array())",
        "series": "nvl(series, array())",
    }
    holdings_with_series = (
        grouped_holdings.join(series, "currency", "left")
        .withColumns({name: F.expr(expr) for name, expr in array_exprs.items()})
        .drop("held")
    )
    return repartition_across_cores(holdings_with_series, "batch")


def iter_batch_books(
    batch: pd.DataFrame,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the book ID, currency row indices and amounts for each book in a batch."""
    row_indices = np.repeat(np.arange(len(batch)), batch["book_ids"].map(len))
    book_ids, amounts = (
        np.concatenate(batch[name].to_list()) for name in ("book_ids", "amounts")
    )
    for book_id, holding_indices in (
        pd.Series(row_indices).groupby(book_ids).indices.items()
    ):
        yield book_id, row_indices[holding_indices], amounts[holding_indices]


def sum_by_book(partial_sums: DataFrame, array_col: str) -> DataFrame:
    """Sum the daily arrays in ``array_col`` element-wise across batches for each ``book_id``."""
    exploded_df = partial_sums.select(
        "book_id", F.posexplode_outer(array_col).alias("day", "value")
    )
    daily_totals = exploded_df.groupBy("book_id", "day").agg(
        F.sum("value").alias("value")
    )
    ordered_values_expr = (
        "array_compact(sort_array(collect_list(struct(day, value))).value)"
    )
    return daily_totals.groupBy("book_id").agg(
        F.expr(ordered_values_expr).alias(array_col)
    )
