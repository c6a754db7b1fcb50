"""Aggregations backed by Spark's state store. Clicks are partially aggregated before the shuffle."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions.times import midnight_ms
from clicktally.operators.clicks import decode_events, clicks_from_events
from clicktally.operators.windows import (
    FIVE_SECOND_WINDOWS,
    WindowConfig,
    count_by_window,
)
from clicktally.schemas import LONG, STRING, build_schema
from clicktally.sources.logs import Log
from clicktally.sources.tables import SnapshotTable
from clicktally.streaming.running import (
    EVERY_SECOND,
    MicroBatch,
    Sink,
    Trigger,
    write_to_sinks,
    start_foreach_batch,
)


def start_watermark_counter(
    clicks: DataFrame,
    checkpoint: str,
    sinks: Sequence[Sink],
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Count a click stream using one watermark for all partitions, and write updated counts to ``sinks``.

    Requires a single shuffle. The watermark advances between micro-batches, with ``windows.grace_ms``
    as its delay threshold. Clicks within that delay are always counted; whether later ones are depends
    on micro-batch boundaries. Closed windows are evicted from state.
    """
    size, step, delay = (
        f"{ms} milliseconds"
        for ms in (windows.size_ms, windows.step_ms, windows.grace_ms)
    )
    # Spark's watermark starts at zero, so shift timestamps by whole window steps until even year 1 is after the epoch.
    shift_ms = (-midnight_ms(date.min) // windows.step_ms + 1) * windows.step_ms
    bounds = [
        (F.unix_millis(f"window.{bound}") - shift_ms).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    counts_df = (
        clicks.select(
            "seller_id",
            F.timestamp_millis(F.col("event_ms") + shift_ms).alias("event_time"),
        )
        .withWatermark("event_time", delay)
        .groupBy("seller_id", F.window("event_time", size, step))
        .count()
        .select("seller_id", "count", *bounds)
    )
    return _publish_changes(counts_df, checkpoint, sinks, trigger)


def start_keeping_counter(
    clicks: DataFrame,
    checkpoint: str,
    sinks: Sequence[Sink],
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Count a click stream without dropping late clicks. State is never evicted, so this is best suited to replays."""
    return _publish_changes(
        count_by_window(clicks, windows), checkpoint, sinks, trigger
    )


def _publish_changes(
    counts_df: DataFrame, checkpoint: str, sinks: Sequence[Sink], trigger: Trigger
) -> StreamingQuery:
    def publish_batch(batch: MicroBatch) -> None:
        if batch.size:
            write_to_sinks(batch.rows, batch.label, sinks)

    return start_foreach_batch(counts_df, checkpoint, publish_batch, trigger, "update")


class HeavyHitterAds:
    """Tracks a stream's most clicked ads using a frequent-items sketch whose size depends only on ``share``.

    Includes every ad with at least ``share`` of all clicks and no ad with less than half that share.
    The count error is at most ``share / 4`` of the total click count.
    """

    _SCHEMA = build_schema(seller_id=STRING, ad_id=STRING, approx_count=LONG)
    # A sketch with m counters has an error bound of 3.5 / m of the total click count.
    _COUNTERS_PER_SHARE = 16

    def __init__(self, spark: SparkSession, state: str, share: float = 0.002):
        self._checkpoint = f"{state}/checkpoint"
        self._ads = SnapshotTable(spark, f"{state}/ads", self._SCHEMA)
        self._share = share

    def read(self) -> DataFrame:
        """Return the heavy hitters as of the latest micro-batch."""
        return self._ads.read()

    def start(self, source: Log, trigger: Trigger = EVERY_SECOND) -> StreamingQuery:
        """Start consuming a raw click log. Invalid records are skipped; quarantining them is left to ingestion."""
        top_k = ceil(2 / self._share)
        max_items_tracked = ceil(self._COUNTERS_PER_SHARE / self._share)
        ad_key = F.to_json(F.struct("seller_id", "ad_id"))
        sketch = F.call_function(
            "approx_top_k", ad_key, F.lit(top_k), F.lit(max_items_tracked)
        )
        heavy_hitters_df = (
            clicks_from_events(
                decode_events(source.read_stream(), ("seller_id", "ad_id"))
            )
            .filter(F.col("ad_id").isNotNull())
            .agg(sketch.alias("top"), F.count("*").alias("clicks"))
            .select("clicks", F.inline("top"))
            .filter(F.col("count") >= 0.75 * self._share * F.col("clicks"))
            .select(
                F.from_json("item", "seller_id string, ad_id string").alias("ad"),
                "count",
            )
            .select("ad.*", F.col("count").alias("approx_count"))
        )
        return start_foreach_batch(
            heavy_hitters_df,
            self._checkpoint,
            lambda batch: self._ads.save(batch.rows, batch.number),
            trigger,
            "complete",
        )
