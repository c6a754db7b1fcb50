"""Alerts for windowed click count thresholds and seller inactivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.actions import run_concurrently
from clicktally.functions.times import HOUR_MS, floor_to
from clicktally.schemas import BOOLEAN, LONG, POSITION_SCHEMA, STRING, build_schema
from clicktally.sources.batches import BatchTable
from clicktally.sources.tables import ChangelogTable, SnapshotTable
from clicktally.streaming.running import (
    EVERY_SECOND,
    MicroBatch,
    Sink,
    Trigger,
    write_to_sinks,
    start_foreach_batch,
)

THRESHOLD_ALERT_SCHEMA = build_schema(
    partition_id=LONG,
    seller_id=STRING,
    window_start=LONG,
    record_offset=LONG,
    count=LONG,
)


def start_threshold_alerts(
    updates_df: DataFrame,
    checkpoint: str,
    sinks: Sequence[Sink],
    threshold: int = 10,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Alert once per partition, seller and window, on the first update whose count reaches ``threshold``.

    State holds one small row per alert and is never evicted, so replaying the log cannot duplicate alerts.
    Each partition is read in offset order, so an alert is new if its offset exceeds the last alerted offset.
    """
    last_alerts_table = SnapshotTable(
        updates_df.sparkSession, f"{checkpoint}/last_alerts", POSITION_SCHEMA
    )
    alerts_df = (
        updates_df.filter(F.col("count") >= threshold)
        .groupBy("partition_id", "seller_id", "window_start")
        .agg(
            F.min("record_offset").alias("record_offset"),
            F.min_by("count", "record_offset").alias("count"),
        )
    )

    def emit_new_alerts(batch: MicroBatch) -> None:
        previous_df = last_alerts_table.read(batch.number - 1)
        offsets_df = previous_df.withColumnRenamed("record_offset", "last")
        new_df = batch.rows.join(
            F.broadcast(offsets_df), "partition_id", "left"
        ).filter("last IS NULL OR record_offset > last")
        if batch.size:
            write_to_sinks(
                new_df.select(*THRESHOLD_ALERT_SCHEMA.names), batch.label, sinks
            )
        grouped_offsets = previous_df.union(
            batch.rows.select(*POSITION_SCHEMA.names)
        ).groupBy("partition_id")
        last_alerts_table.save(
            grouped_offsets.agg(F.max("record_offset").alias("record_offset")),
            batch.number,
        )

    return start_foreach_batch(
        alerts_df, checkpoint, emit_new_alerts, trigger, "update"
    )


class InactivityMonitor:
    """Alerts when a seller's clicks stop arriving for more than ``limit_ms``, and again when they resume.

    Clicks must be in arrival order. Inactivity is measured against the latest arrival time across all
    sellers, never wall-clock time, so an alert does not wait for the inactive seller's next click.
    """

    _SILENCE = build_schema(seller_id=STRING, silent_since_ms=LONG, resumed_ms=LONG)
    _LAST_SEEN = build_schema(seller_id=STRING, last_ms=LONG, alerted=BOOLEAN)

    def __init__(self, spark: SparkSession, state: str, limit_ms: int = 6 * HOUR_MS):
        self._checkpoint = f"{state}/checkpoint"
        self._last_seen = ChangelogTable(
            spark, f"{state}/last_seen", self._LAST_SEEN, self._latest
        )
        self._notices = BatchTable(spark, f"{state}/notices", self._SILENCE)
        self._limit_ms = limit_ms

    def notices(self) -> DataFrame:
        """Return all notifications so far. A null ``resumed_ms`` opens an alert and a non-null value resolves it."""
        return self._notices.read()

    def silences(self) -> DataFrame:
        """Return one row per inactivity period, with a null ``resumed_ms`` if it is ongoing."""
        return (
            self.notices()
            .groupBy("seller_id", "silent_since_ms")
            .agg(F.max("resumed_ms").alias("resumed_ms"))
        )

    def start(
        self, clicks: DataFrame, trigger: Trigger = EVERY_SECOND
    ) -> StreamingQuery:
        """Start monitoring a click stream with an ``arrival_ms`` column, resuming from the checkpoint."""
        return start_foreach_batch(
            clicks.select("seller_id", "arrival_ms"),
            self._checkpoint,
            self._watch,
            trigger,
        )

    @staticmethod
    def _latest(last_seen_df: DataFrame) -> DataFrame:
        latest_df = last_seen_df.groupBy("seller_id").agg(
            F.max(F.struct("last_ms", "alerted")).alias("latest")
        )
        return latest_df.select("seller_id", "latest.*")

    def _watch(self, batch: MicroBatch) -> None:
        max_arrival_ms = batch.rows.agg(F.max("arrival_ms")).first()[0]
        # No gap within a bucket of width limit_ms can exceed the limit, so only its first and last clicks are needed.
        buckets_df = batch.rows.groupBy(
            "seller_id", floor_to("arrival_ms", self._limit_ms).alias("slot")
        ).agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            F.lit(False).alias("alerted"),
        )
        seller_window = Window.partitionBy("seller_id").orderBy(
            F.asc_nulls_first("slot")
        )
        resumed_ms = F.col("resumed_ms")
        is_alerted = F.col("alerted")
        gap_ms = F.coalesce(resumed_ms, F.lit(max_arrival_ms), "last_ms") - F.col(
            "last_ms"
        )
        gaps_df = (
            buckets_df.unionByName(
                self._last_seen.read(batch.number - 1), allowMissingColumns=True
            )
            .withColumn("resumed_ms", F.lead("first_ms").over(seller_window))
            .withColumn("silent", gap_ms > self._limit_ms)
        )
        notices_df = gaps_df.filter(
            F.col("silent") & (resumed_ms.isNotNull() | ~is_alerted)
        )
        is_changed = F.col("slot").isNotNull() | (F.col("silent") & ~is_alerted)
        latest_df = gaps_df.filter(resumed_ms.isNull() & is_changed).withColumn(
            "alerted", is_alerted | F.col("silent")
        )
        run_concurrently(
            batch.rows.sparkSession,
            lambda: self._notices.append(
                notices_df.withColumnRenamed("last_ms", "silent_since_ms"), batch.label
            ),
            lambda: self._last_seen.save(latest_df, batch.number),
        )
