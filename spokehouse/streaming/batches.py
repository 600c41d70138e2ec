"""Helpers for running micro-batch queries on a trigger interval or until all available data is processed."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.sources.scratch import scratch_space
from spokehouse.sources.table import Table

TRIGGER_INTERVAL = "5 minutes"

# Takes a micro-batch and its label. The label is stable when Spark replays the batch after a failure, so writes
# that use it are idempotent.
BatchHandler = Callable[[DataFrame, str], None]


def start_foreach_batch_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    compacting: Iterable[Table] = (),
) -> StreamingQuery:
    """Start a streaming query that calls `handler` on each micro-batch.

    The query runs every `trigger_interval` (e.g. "5 minutes") or, if unset, until all available data is processed.
    The tables in `compacting` are compacted between batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so include the query id to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_space(batch_df.sparkSession):
            handler(batch_df, f"{query_id}.{batch_id}")
        for table in compacting:
            table.compact()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all started queries on exit, even if the block raises or a later query fails to start."""
    started = []
    try:
        for query in queries:
            started.append(query)
        yield started
    finally:
        for query in started:
            query.stop()


def await_all(
    queries: Iterable[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries) as active:
        while active := [query for query in active if not query.awaitTermination(1)]:
            on_poll()
