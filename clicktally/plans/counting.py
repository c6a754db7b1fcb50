"""Batch jobs that count clicks across an entire log or archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.actions import cached, run_concurrently
from clicktally.operators.clicks import (
    TimeSource,
    deduplicate_by_offset,
    decode_events,
    clicks_from_events,
)
from clicktally.operators.decode import rejected, require_valid
from clicktally.operators.lateness import (
    LatenessPolicy,
    mark_late_by_stream_time,
    mark_late,
    filter_on_time,
    compute_clock_progress,
    with_stream_time,
)
from clicktally.operators.windows import (
    FIVE_SECOND_WINDOWS,
    WindowConfig,
    count_windowed_rows,
    count_by_window,
)
from clicktally.plans.count_table import CountTable
from clicktally.schemas import POSITION_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.logs import Log
from clicktally.sources.tables import write_table
from clicktally.sources.workspace import materialize

_COPIES_PER_ROW = 100_000


def count_click_log(
    source: Log,
    output: str,
    *,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    lateness: LatenessPolicy = LatenessPolicy.STRICT,
    time: TimeSource = TimeSource.RECORD,
    key: Column | None = None,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Count the clicks in a raw log per seller and window, write the counts to ``output`` and return them.

    ``key`` is an optional expression over ``record_key`` and the click fields that replaces the seller as the
    grouping key. Without a ``quarantine``, any invalid record raises ``BadRecordError`` and nothing is written.
    """
    if LatenessPolicy(lateness) is LatenessPolicy.WATERMARK:
        raise ValueError(
            "a watermark needs a stream; count a whole log with strict or keep"
        )
    with cached(
        decode_events(source.read_for_decoding(), time=time, key=key)
    ) as events:
        if LatenessPolicy(lateness) is LatenessPolicy.KEEP:
            _handle_invalid_records(events, quarantine)
            return write_table(
                count_by_window(clicks_from_events(events), windows), output
            )
        return write_table(
            count_windowed_rows(
                filter_on_time(
                    _validate_and_flag_late_clicks(events, windows, quarantine)
                )
            ),
            output,
        )


def load_counts_and_write_late_clicks(
    source: Log,
    table: CountTable,
    late_output: str,
    *,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Load a raw log's on-time counts into ``table``; write its late clicks to ``late_output`` and return them."""
    with cached(decode_events(source.read_for_decoding())) as events:
        flagged_clicks = _validate_and_flag_late_clicks(events, windows, quarantine)
        late_clicks, _ = run_concurrently(
            source.spark,
            lambda: write_table(
                flagged_clicks.filter("is_late").drop("is_late", "past_end"),
                late_output,
            ),
            lambda: table.load(count_windowed_rows(filter_on_time(flagged_clicks))),
        )
        return late_clicks


def apply_late_corrections(
    source: Log,
    table: CountTable,
    *,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    quarantine: Quarantine | None = None,
) -> None:
    """Add the late clicks from a raw log to a ``table`` that already contains its on-time counts."""
    with cached(decode_events(source.read_for_decoding())) as events:
        table.correct(
            materialize(
                count_windowed_rows(
                    _validate_and_flag_late_clicks(events, windows, quarantine).filter(
                        "is_late"
                    )
                )
            )
        )


def _handle_invalid_records(events: DataFrame, quarantine: Quarantine | None) -> None:
    if quarantine is None:
        require_valid(events)
    else:
        quarantine.add(rejected(events))


def _validate_and_flag_late_clicks(
    events: DataFrame, windows: WindowConfig, quarantine: Quarantine | None
) -> DataFrame:
    """Quarantine or raise on invalid records in the cached ``events``, and return their clicks flagged for lateness."""
    clicks = clicks_from_events(events)
    clock_progress, _ = run_concurrently(
        events.sparkSession,
        lambda: materialize(compute_clock_progress(clicks, windows)),
        lambda: _handle_invalid_records(events, quarantine),
    )
    return mark_late(clicks, windows, pace=clock_progress)


def split_by_lateness(
    clicks: DataFrame, output: str, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Write on-time clicks to ``output/is_late=false`` and late clicks to ``output/is_late=true``.

    Returns both partitions. Clicks are deduplicated by log position to compute stream time, then the
    duplicates are restored before writing.
    """
    deduplicated = materialize(deduplicate_by_offset(clicks))
    copies = F.col("copies")
    flagged_clicks = mark_late_by_stream_time(with_stream_time(deduplicated), windows)
    if not deduplicated.filter(copies > _COPIES_PER_ROW).isEmpty():
        # Split heavily duplicated records into chunks and spread them across tasks to avoid skew.
        chunk_start = F.explode(
            F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_ROW))
        )
        chunk_size = F.least(copies - F.col("done"), F.lit(_COPIES_PER_ROW))
        num_partitions = clicks.sparkSession.sparkContext.defaultParallelism
        flagged_clicks = (
            flagged_clicks.withColumn("done", chunk_start)
            .withColumn("copies", chunk_size)
            .repartition(num_partitions)
        )
    flagged_clicks = flagged_clicks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies))
    ).select(
        *POSITION_SCHEMA.names,
        "seller_id",
        F.col("event_ms").alias("record_ms"),
        "window_end",
        "stream_time_ms",
        "is_late",
    )
    return write_table(flagged_clicks, output, split_by="is_late")
