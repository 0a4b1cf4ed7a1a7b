"""Deduplication and upserts by key.

Both deduplication methods are aggregations, so partial aggregation reduces a hot key to one row
per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` for an empty key and ``KeyError`` for columns missing from ``df``."""
    if not key:
        raise ValueError("a key needs at least one column")
    missing_cols = sorted(set(key) - set(df.columns))
    if missing_cols:
        raise KeyError(f"the batch lacks the key columns {missing_cols}")


def deduplicate_keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by``. Null keys are treated as equal."""
    validate_key(df, key)
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    order_cols = [name for name in order_by if name not in key]
    latest = df.groupBy(*key).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    )
    return latest.select(*key, "_last.*").select(*df.columns)


def drop_exact_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. Conflicting rows fail the job, since there is no tiebreaker."""
    validate_key(df, key)
    value_cols = [name for name in df.columns if name not in key]
    if not value_cols:
        return df.distinct()
    values = F.struct(*value_cols)
    error_message = F.concat(
        F.lit("conflicting rows for the key "), F.struct(*key).cast("string")
    )
    validated = F.when(F.min(values) == F.max(values), F.max(values)).otherwise(
        F.raise_error(error_message)
    )
    deduplicated = df.groupBy(*key).agg(validated.alias("_agreed"))
    return deduplicated.select(*key, "_agreed.*").select(*df.columns)


def anti_join_on_key(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is not in the batch. Keys containing a null never match."""
    return target.join(batch.select(*key), list(key), "left_anti").select(
        *target.columns
    )


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted into it. Batch keys must be unique."""
    return anti_join_on_key(target, batch, key).unionByName(
        batch.select(*target.columns)
    )
