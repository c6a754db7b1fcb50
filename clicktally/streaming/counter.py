"""Streaming click counters with exact, per-partition late data handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.actions import cached, run_concurrently
from clicktally.operators.lateness import filter_on_time
from clicktally.operators.windows import (
    FIVE_SECOND_WINDOWS,
    WindowConfig,
    count_windowed_rows,
)
from clicktally.schemas import (
    CLICK_SCHEMA,
    LONG,
    STRING,
    WINDOW_COUNT_SCHEMA,
    build_schema,
)
from clicktally.sources.tables import RETENTION_S, SnapshotTable
from clicktally.streaming.clocked import ClickSource, StreamTimeBatch, StreamTimeJob
from clicktally.streaming.progress import Progress, ProgressLog
from clicktally.streaming.running import Sink, write_to_sinks
from clicktally.streaming.state import StateFolder, WindowTable

COUNT_UPDATE_SCHEMA = build_schema(WINDOW_COUNT_SCHEMA, rescued=LONG)
PARTITION_COUNT_SCHEMA = build_schema(
    build_schema(partition_id=LONG), WINDOW_COUNT_SCHEMA
)

_WINDOW_KEY_COLUMNS = ["seller_id", "window_start", "window_end"]
# ``counted`` covers only the batch that wrote the row. One row per changed window also holds the update to emit.
_BATCH_UPDATE_SCHEMA = build_schema(
    counted=LONG, updates=LONG, total=LONG, total_rescued=LONG
)
_COUNT_STATE_SCHEMA = build_schema(
    PARTITION_COUNT_SCHEMA, _BATCH_UPDATE_SCHEMA, rescued=LONG, closes_ms=LONG
)
_SEEN_CLICK_SCHEMA = build_schema(
    CLICK_SCHEMA,
    payload_seller_id=STRING,
    event_ms=LONG,
    window_start=LONG,
    window_end=LONG,
)


def _assign_on_time_windows(batch: StreamTimeBatch, windows: WindowConfig) -> DataFrame:
    """Return one row per on-time (click, window) pair, excluding windows that start before the Unix epoch."""
    return filter_on_time(batch.marked_clicks(windows)).filter(
        F.col("window_start") >= 0
    )


def _open_count_state(
    spark: SparkSession, state: StateFolder, retain_s: float = RETENTION_S
) -> WindowTable:
    return WindowTable(
        spark,
        state.path_of("counts"),
        _COUNT_STATE_SCHEMA,
        F.col("closes_ms"),
        retain_s,
    )


class ClickCounter(StreamTimeJob):
    """Counts on-time clicks per seller and window, and emits every changed count to ``sinks``.

    Updates follow ``COUNT_UPDATE_SCHEMA``: the window's running total across all partitions, and how many of those
    clicks arrived during the grace period (``rescued``). Changes within a micro-batch are merged.
    Each micro-batch logs a ``Progress`` record, in which a click is counted if any of its windows accepted it.
    """

    _NAME = "counts"

    def __init__(
        self,
        source: ClickSource,
        state: str,
        sinks: Sequence[Sink],
        windows: WindowConfig = FIVE_SECOND_WINDOWS,
    ):
        super().__init__(source, state, windows, sinks)
        self._counts = _open_count_state(self._spark, self._state, source.retain_s)
        self._progress = ProgressLog(self._spark, self._state.path_of("progress"))

    def _process(self, batch: StreamTimeBatch) -> None:
        self._count(batch, _assign_on_time_windows(batch, self._windows))

    def _count(self, batch: StreamTimeBatch, clicks: DataFrame) -> None:
        # A click's latest window closes last, so it determines whether the click is counted at all.
        in_latest_window = (
            F.col("event_ms") < F.col("window_start") + self._windows.step_ms
        )
        metrics = {
            "count": F.col("copies"),
            "rescued": F.col("past_end"),
            "counted": in_latest_window,
        }
        increments = clicks.select(
            "partition_id",
            *_WINDOW_KEY_COLUMNS,
            *[col.cast("long").alias(name) for name, col in metrics.items()]
        )
        combined = batch.together(
            self._counts.carried_into(batch.number, batch.newcomer_ms).drop(
                *_BATCH_UPDATE_SCHEMA.names
            ),
            increments,
        )
        merged = combined.groupBy("partition_id", *_WINDOW_KEY_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )

        window_spec = Window.partitionBy(*_WINDOW_KEY_COLUMNS)
        partition_id = F.col("partition_id")
        first_changed_partition = F.min(
            F.when(F.col("counted").isNotNull(), partition_id)
        ).over(window_spec)
        state_df = merged.withColumns(
            {
                "updates": (partition_id == first_changed_partition).cast("long"),
                "total": F.sum("count").over(window_spec),
                "total_rescued": F.sum("rescued").over(window_spec),
                "closes_ms": self._windows.closes_at(),
            }
        )
        batch_totals = self._counts.advance(
            batch.number,
            state_df,
            batch.slowest_active_ms,
            batch.newcomer_ms,
            sums=("counted", "updates"),
        )
        changed = self._counts.handled_in(batch.number).filter(F.col("updates") == 1)
        updates = changed.select(
            "seller_id", "total", "window_start", "window_end", "total_rescued"
        )
        write_to_sinks(
            updates.toDF(*COUNT_UPDATE_SCHEMA.names), batch.label, self._sinks
        )
        self._report(batch, **batch_totals)

    def _report(self, batch: StreamTimeBatch, counted: int, updates: int) -> None:
        records, rejected, clicks = map(batch.total, ("records", "rejected", "clicks"))
        if records:
            no_seller = records - rejected - clicks
            late = clicks - counted
            self._progress.add(
                Progress(
                    batch.number, records, rejected, no_seller, late, counted, updates
                )
            )


class DistinctClickCounter(ClickCounter):
    """A click counter that deduplicates resent clicks across all partitions.

    On-time clicks are duplicates if their event time and all payload fields match. A click is evicted from the
    deduplication state once its window has closed in every partition. A partition with no data yet may still deliver
    a duplicate, so the source must specify its number of ``partitions``. Clicks that only an idle partition could
    duplicate are persisted once and not reloaded until it resumes. Progress records include duplicates in ``late``.
    """

    _NAME = "distinct_click_counts"
    _FIELDS = tuple(CLICK_SCHEMA.names)

    def __init__(
        self,
        source: ClickSource,
        state: str,
        sinks: Sequence[Sink],
        windows: WindowConfig = FIVE_SECOND_WINDOWS,
    ):
        if source.partitions is None:
            raise ValueError(
                "counting resent clicks once needs the number of partitions of the source"
            )
        super().__init__(source, state, sinks, windows)
        closes_at = windows.closes_at()
        self._seen = WindowTable(
            self._spark,
            self._state.path_of("seen"),
            _SEEN_CLICK_SCHEMA,
            closes_at,
            source.retain_s,
        )

    def _process(self, batch: StreamTimeBatch) -> None:
        seen_clicks = self._seen.carried_into(
            batch.number, batch.newcomer_ms
        ).withColumn("known", F.lit(True))
        deduplicated = (
            _assign_on_time_windows(batch, self._windows)
            .unionByName(seen_clicks, allowMissingColumns=True)
            .groupBy(*_SEEN_CLICK_SCHEMA.names)
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("partition_id", "past_end", "copies", "known")
                ]
            )
        )
        unexpired = deduplicated.filter(
            F.coalesce(self._windows.closes_at() > F.lit(batch.slowest_ms), F.lit(True))
        )
        with cached(deduplicated):
            run_concurrently(
                deduplicated.sparkSession,
                lambda: self._count(
                    batch, deduplicated.filter(F.col("known").isNull())
                ),
                lambda: self._seen.advance(
                    batch.number, unexpired, batch.slowest_active_ms, batch.newcomer_ms
                ),
            )


class FinalCounter(StreamTimeJob):
    """Emits each partition's count per seller and window to ``sinks`` once, when the window closes in that partition.

    Output rows follow ``PARTITION_COUNT_SCHEMA``. Reaching the end of the input does not close any windows.
    """

    _NAME = "final_counts"

    def __init__(
        self,
        source: ClickSource,
        state: str,
        sinks: Sequence[Sink],
        windows: WindowConfig = FIVE_SECOND_WINDOWS,
    ):
        super().__init__(source, state, windows, sinks)
        self._open = SnapshotTable(
            self._spark,
            self._state.path_of("open"),
            PARTITION_COUNT_SCHEMA,
            source.retain_s,
        )

    def _process(self, batch: StreamTimeBatch) -> None:
        previous_counts = self._open.read(batch.number - 1).withColumnRenamed(
            "count", "copies"
        )
        combined = _assign_on_time_windows(batch, self._windows).unionByName(
            previous_counts, allowMissingColumns=True
        )
        counts = count_windowed_rows(combined, ["partition_id", "seller_id"]).join(
            batch.after, "partition_id", "left"
        )
        is_closed = (self._windows.closes_at() <= F.col("stream_time_ms")).alias(
            "closed"
        )
        with cached(counts.select(*PARTITION_COUNT_SCHEMA.names, is_closed)) as counts:
            run_concurrently(
                counts.sparkSession,
                lambda: write_to_sinks(
                    counts.filter("closed").drop("closed"), batch.label, self._sinks
                ),
                lambda: self._open.save(counts.filter(~F.col("closed")), batch.number),
            )


def open_windows(spark: SparkSession, state: str) -> DataFrame:
    """Return a ``ClickCounter``'s open windows per partition, with their counts and the partition's stream time.

    Reads only persisted state, so the counter may be running or stopped.
    """
    state_folder = StateFolder(spark, state)
    counts = _open_count_state(spark, state_folder)
    stream_times = state_folder.clocks()
    batch_id = min(counts.last_batch(), stream_times.last_batch())
    # An idle partition's open windows may have been evicted from the active state since its last click.
    max_idle_batches = (
        stream_times.read(batch_id).agg(F.max("quiet_batches")).first()[0]
    )
    recent_counts = (
        counts.read(batch_id, closed_after=batch_id - max_idle_batches)
        if max_idle_batches
        else counts.handled_in(batch_id)
    )
    return (
        recent_counts.join(stream_times.read(batch_id), "partition_id")
        .filter(F.col("closes_ms") > F.col("stream_time_ms"))
        .select(*PARTITION_COUNT_SCHEMA.names, "stream_time_ms")
    )


def read_current_counts(spark: SparkSession, state: str) -> DataFrame:
    """Read the latest count for every seller and window from a ``ClickCounter``'s persisted state."""
    grouped = (
        _open_count_state(spark, StateFolder(spark, state))
        .read()
        .groupBy(*_WINDOW_KEY_COLUMNS)
    )
    return grouped.agg(
        F.sum("count").alias("count"), F.sum("rescued").alias("rescued")
    ).select(*COUNT_UPDATE_SCHEMA.names)


def read_progress(spark: SparkSession, state: str) -> DataFrame:
    """Read a ``ClickCounter``'s per-batch ``Progress`` records since its last reset. Safe to call while it runs."""
    return ProgressLog(spark, StateFolder(spark, state).path_of("progress")).read()
