"""Deduplicate feed messages against all previously processed messages, regardless of age."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.clock import time_bucket
from tenorlake.operators.keyed import anti_join_on_key
from tenorlake.operators.selection import conform_to_schema
from tenorlake.sources.feed import get_valid_deliveries
from tenorlake.sources.lake import Table
from tenorlake.tables import TableSpec

SERIES_KEY = ("source_id", "currency")


def message_log_spec(stream_name: str) -> TableSpec:
    """Return the table spec for a stream's log of processed messages."""
    return TableSpec(
        name=f"{stream_name}_messages",
        zone="state",
        columns="quote_id bigint, source_id bigint, currency string, quote_value double, "
        "quoted_at timestamp_ntz, hour_no bigint",
        key=("quote_id",),
        dated_by="quoted_at",
        intraday=True,
    )


@contextmanager
def unseen_messages(log: Table, feed: DataFrame) -> Iterator[DataFrame]:
    """Yield the valid messages that are not yet in the log, and append them if the block succeeds.

    Duplicates have the same event time, so only the hours present in the batch are read from the
    log. Hours are stored as integers so Parquet predicate pushdown can skip the rest of the day.
    """
    valid_messages = get_valid_deliveries(feed).withColumn(
        "hour_no", time_bucket("quoted_at", 60)
    )
    new_messages = conform_to_schema(valid_messages, log.spec.columns).distinct()
    if log.exists():
        batch_hours = valid_messages.select("asof_dt", "hour_no").distinct().collect()
        logged_messages = log.read_dates({row.asof_dt for row in batch_hours})
        logged_in_batch_hours = logged_messages.filter(
            F.col("hour_no").isin([row.hour_no for row in batch_hours])
        )
        new_messages = anti_join_on_key(
            new_messages, logged_in_batch_hours, log.spec.key
        )
    with log.appending(new_messages) as written_messages:
        yield written_messages
