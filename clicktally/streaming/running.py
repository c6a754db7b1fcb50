"""Helpers for starting, draining and stopping streaming queries."""

import signal
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktally.actions import cached, run_concurrently
from clicktally.session import QUERY_SETTINGS, set_defaults

Trigger = Mapping[str, object]

EVERY_SECOND: Trigger = {"processingTime": "1 second"}
AS_FAST_AS_POSSIBLE: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_POLL_INTERVAL_S = 0.1

Sink = Callable[[DataFrame, str], None]
"""Receives a micro-batch's rows and label. After a crash, it is called again with the same arguments."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's cached ``rows``, its batch ID (``number``), and a ``label`` unique across all streams."""

    rows: DataFrame
    number: int
    label: str
    size: int | None
    """The row count for aggregation output, or ``None`` in append mode."""


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[MicroBatch], None],
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. The batch is committed to ``checkpoint`` after the handler returns."""
    # Spark cannot cache a micro-batch that is sorted by a source column unless that column was renamed.
    renamed = stream.toDF(*[f"_{name}" for name in stream.columns])

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_session = batch_df.sparkSession
        set_defaults(batch_session, QUERY_SETTINGS)
        query_id = batch_session.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df.toDF(*stream.columns)) as df:
            # Spark commits aggregation state as rows are read, so materialize them all even if no sink will.
            row_count = None if mode == "append" else df.count()
            handler(MicroBatch(df, batch_id, f"{query_id}-{batch_id:010d}", row_count))

    writer = renamed.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()


def write_to_sinks(df: DataFrame, label: str, sinks: Sequence[Sink]) -> None:
    """Write ``df`` to all sinks concurrently."""
    run_concurrently(df.sparkSession, *[partial(sink, df, label) for sink in sinks])


def drain_and_stop(*queries: StreamingQuery) -> None:
    """Wait for each query in order to process all available input, then stop all queries."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def run_until_stopped(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, one fails, or SIGINT or SIGTERM is received; then stop all queries."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in _STOP_SIGNALS
    }
    try:
        running = list(queries)
        while running and not stop_requested.is_set():
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
    finally:
        stop_gracefully(queries)
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def stop_gracefully(queries: Sequence[StreamingQuery], timeout_s: float = 10) -> None:
    """Wait up to ``timeout_s`` for in-flight micro-batches, then stop. Interrupted batches are replayed on restart."""
    deadline = time.monotonic() + timeout_s
    for query in queries:
        initial_progress_time = _last_progress_time(query)
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            if _last_progress_time(query) != initial_progress_time:
                break
            time.sleep(_POLL_INTERVAL_S)
        query.stop()


def _last_progress_time(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
