"""Row numbers and running aggregates that avoid a plain window's single-task bottleneck."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.runtime import materialize

BLOCK_ROWS = 65_536

Aggregate = Callable[[str], Column]


def with_row_number(
    df: DataFrame, output_col: str, *order_by: str | Column
) -> DataFrame:
    """Add ``output_col``, a zero-based global row number ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized with a per-partition counter. The prefix sum
    and the broadcast involve only one row per partition, and therefore per task.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    aggregates = (F.count("*").alias("rows"), F.min("_counter").alias("low"))
    partition_stats = sorted_df.groupBy("_range").agg(*aggregates)
    preceding_count = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        "_range", (preceding_count - F.col("low")).alias("_shift")
    )
    joined = sorted_df.join(F.broadcast(offsets), "_range")
    return joined.withColumn(output_col, F.expr("_counter + _shift")).drop(
        *id_cols, "_shift"
    )


def with_running_aggregate(
    df: DataFrame,
    key: str,
    position: str,
    aggregate: Aggregate,
    value: Column,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``output_col``: the sum, min or max of ``value`` over the key's preceding rows, or null.

    ``position`` must be a non-null integer that is unique within a key. Rows are sorted only within
    blocks of positions. The aggregate of all preceding blocks is prepended to each as an extra row.
    """

    def aggregate_preceding(order_by: str, *partition_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    blocked = df.withColumns(
        {"_block": F.expr(f"{position} DIV {block_rows}"), "_value": value}
    )
    block_totals = blocked.groupBy(key, "_block").agg(
        aggregate("_value").alias("_value")
    )
    block_prefixes = block_totals.withColumn(
        "_value", aggregate_preceding("_block", key)
    )
    return (
        blocked.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(output_col, aggregate_preceding(position, key, "_block"))
        .filter(F.col(position).isNotNull())
        .drop("_block", "_value")
    )
