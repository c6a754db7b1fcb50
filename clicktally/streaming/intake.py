"""Streaming queries that publish, land, ingest and decode click log records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.clicks import clicks_from_events
from clicktally.operators.decode import fail_on_rejected, rejected
from clicktally.plans.ingest import ingest
from clicktally.plans.publishing import send_clicks
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.logs import Log
from clicktally.streaming.clocked import ClickSource
from clicktally.streaming.running import EVERY_SECOND, Trigger, start_foreach_batch
from clicktally.streaming.state import StateFolder


def start_publisher(
    clicks: DataFrame, target: Log, checkpoint: str, trigger: Trigger = EVERY_SECOND
) -> StreamingQuery:
    """Publish a stream of typed clicks as JSON records, timestamped at send time."""
    return start_foreach_batch(
        clicks,
        checkpoint,
        lambda batch: send_clicks(batch.rows, target, batch.label),
        trigger,
    )


def start_landing(
    source: Log, output_path: str, checkpoint: str, trigger: Trigger = EVERY_SECOND
) -> StreamingQuery:
    """Write every raw record exactly once to Parquet at ``output_path``."""
    writer = (
        source.read_stream()
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**trigger).start(output_path)


def start_ingest(
    source: Log,
    click_table: BatchTable,
    checkpoint: str,
    quarantine: Quarantine | None = None,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Continuously ingest ``source`` into the typed ``click_table``.

    Without a ``quarantine``, an invalid record fails the query with an error that identifies the record. The failed
    micro-batch is neither written nor committed, so a restart fails at the same point.
    """
    return start_foreach_batch(
        source.read_stream(),
        checkpoint,
        lambda batch: ingest(batch.rows, click_table, batch.label, quarantine),
        trigger,
    )


def read_click_stream(
    source: ClickSource, state: StateFolder, fields: Sequence[str] = ("seller_id",)
) -> DataFrame:
    """Read clicks from a log as input to a streaming aggregation.

    If the source has a quarantine, invalid records are skipped here and stored by ``start_quarantine``.
    Otherwise the first invalid record fails the query.
    """
    events = source.events(state, fields)
    return clicks_from_events(
        fail_on_rejected(events) if source.quarantine is None else events
    )


def start_quarantine(
    source: ClickSource, state: StateFolder, trigger: Trigger = EVERY_SECOND
) -> StreamingQuery:
    """Quarantine a log's invalid records. This needs a separate query because aggregations have no side output."""
    rejected_df = rejected(source.events(state, fields=()))
    checkpoint = state.path_of("quarantine_checkpoint")
    return start_foreach_batch(
        rejected_df,
        checkpoint,
        lambda batch: source.quarantine.add(batch.rows, batch.label),
        trigger,
    )
