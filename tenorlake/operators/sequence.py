"""Skew-resistant operators on intraday sequences, which may have any number of rows per key.

A window partitioned only by key would sort a high-volume currency in a single task. These operators
bucket rows by time, do the row-level work within each bucket, and pass only one summary row per
bucket to the per-key window. Its size is then bounded by the time range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.functions.clock import time_bucket

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_previous_value(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    bucket_minutes: int = 10,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from all earlier rows of the same key.

    This serves as both ``lag`` and an as-of join. ``order_by`` must start with a timestamp and be
    unique within a key, except for exact duplicate rows, which are deduplicated within their time
    bucket without an extra shuffle. ``value`` must be a struct that sorts in the same order as the
    rows.
    """
    bucketed_df = df.withColumn("_slice", time_bucket(order_by[0], bucket_minutes))
    last_value = F.last("_value", ignorenulls=True)
    key_window = (
        Window.partitionBy(*key).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    bucket_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    carryover_df = (
        bucketed_df.groupBy(*key, "_slice")
        .agg(F.max(value).alias("_value"))
        .select(*key, "_slice", last_value.over(key_window).alias("_inherited"))
    )
    return (
        bucketed_df.repartition(*key, "_slice")
        .distinct()
        .withColumn("_value", value)
        .join(carryover_df, [*key, "_slice"])
        .withColumn(name, F.coalesce(last_value.over(bucket_window), "_inherited"))
        .drop("_slice", "_value", "_inherited")
    )


def build_partial_sessions(
    events: DataFrame, key: Sequence[str], time_col: str, gap_minutes_col: str
) -> DataFrame:
    """Pre-aggregate events into partial sessions for :func:`merge_sessions`.

    Each time bucket is as long as the session gap, so its events always belong to one session.
    """
    bucket = time_bucket(time_col, gap_minutes_col).alias("_slice")
    partial_sessions = events.groupBy(*key, gap_minutes_col, bucket).agg(
        F.expr(f"min({time_col}) AS session_start"),
        F.expr(f"max({time_col}) AS session_end"),
        F.expr("count(*) AS messages"),
    )
    return partial_sessions.drop("_slice")


def merge_sessions(
    partial_sessions: DataFrame, key: Sequence[str], gap_minutes_col: str
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_minutes_col`` minutes apart."""
    key_window = Window.partitionBy(*key).orderBy("session_start", "session_end")
    is_new_session = F.expr(
        f"session_start - _reached > {gap_minutes_col} * INTERVAL '1' MINUTE"
    )
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        partial_sessions.withColumn("_reached", max_previous_end)
        .withColumn("_session", F.count_if(is_new_session).over(key_window))
        .groupBy(*key, "_session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(messages) AS messages"),
        )
        .drop("_session")
    )
