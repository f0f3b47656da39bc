"""Helpers for running a streaming query as micro-batches with stable load IDs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbwatch.session import cached
from kerbwatch.warehouse.loads import Load

BATCH_INTERVAL_SECONDS = 5.0


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without an interval, the query processes all available data and then stops (``availableNow``).
    """

    checkpoint: str
    interval_seconds: float | None = BATCH_INTERVAL_SECONDS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.outputMode("append").option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )


def start_batches(
    stream: DataFrame, handler: Callable[[DataFrame, Load], None], schedule: Schedule
) -> StreamingQuery:
    """Start a query that caches each micro-batch and passes it to ``handler``.

    A batch replayed after a failure gets the same ``Load``, because the query ID
    and batch ID both come from the checkpoint.
    """
    query_id: Future[str] = Future()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch, Load(query_id.result(), batch_id))

    query = schedule.writer(stream).foreachBatch(handle_batch).start()
    query_id.set_result(query.id)
    return query


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first wait can be ended by a source poll that started before this call; the second cannot.
    query.processAllAvailable()
    query.processAllAvailable()
