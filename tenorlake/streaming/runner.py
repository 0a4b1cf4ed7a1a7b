"""Run a micro-batch handler as a restartable streaming query."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorlake.runtime import scratch_scope
from tenorlake.sources.lake import Lake

BatchHandler = Callable[[Lake, DataFrame], None]


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, checkpointed in the lake under ``name``.

    The query processes the available data and stops, or keeps running if given a
    ``trigger_interval`` such as ``"1 minute"``. Each micro-batch has its own run ID, making writes
    idempotent: when Spark replays a failed batch, tables it already wrote are not written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(lake.spark):
            handler(lake.for_run(f"{query_id}/{batch_id}", step=name), batch_df)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    lake: Lake, name: str, stream: DataFrame, handler: BatchHandler
) -> None:
    """Process all data that has arrived since the last run, and block until the query terminates."""
    start_stream(lake, name, stream, handler).awaitTermination()
