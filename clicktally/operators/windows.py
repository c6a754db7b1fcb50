"""Tumbling, hopping, sliding and session windows over rows with ``event_ms`` and ``copies``."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.times import SECOND_MS, epoch_ms, floor_to
from clicktally.operators.blocked import with_trailing_sum

BY_SELLER = ("seller_id",)
DEFAULT_WINDOW_MS = 5 * SECOND_MS
SESSION_GAP_MS = 30 * SECOND_MS


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned windows of ``size_ms``, start inclusive and end exclusive.

    Windows are tumbling by default, or hopping if ``advance_ms`` is less than the size. Where lateness
    applies, a window accepts clicks until stream time reaches its end plus ``grace_ms``.
    """

    size_ms: int = DEFAULT_WINDOW_MS
    advance_ms: int | None = None
    grace_ms: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.step_ms <= self.size_ms:
            raise ValueError(
                "a window needs a positive size and an advance between 1 ms and that size"
            )
        if self.grace_ms < 0:
            raise ValueError("the grace period cannot be negative")

    @property
    def step_ms(self) -> int:
        return self.size_ms if self.advance_ms is None else self.advance_ms

    @property
    def overlap(self) -> bool:
        return self.step_ms < self.size_ms

    def starts_holding(self, time_ms: Column) -> Column:
        """Return an array of the start times of all windows that contain ``time_ms``."""
        step = self.step_ms
        return F.sequence(
            floor_to(time_ms - self.size_ms, step) + step,
            floor_to(time_ms, step),
            F.lit(step),
        )

    def closes_at(self) -> Column:
        """Return the stream time at which a row's window stops accepting clicks."""
        return F.col("window_end") + self.grace_ms


FIVE_SECOND_WINDOWS = WindowConfig()


def assign_windows(
    events: DataFrame, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Add ``window_start`` and ``window_end``, with one row for each window that contains the event."""
    event_ms = F.col("event_ms")
    start = (
        F.explode(windows.starts_holding(event_ms))
        if windows.overlap
        else floor_to(event_ms, windows.size_ms)
    )
    return events.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + windows.size_ms
    )


def count_windowed_rows(
    windowed_events: DataFrame, keys: Sequence[str] = BY_SELLER
) -> DataFrame:
    """Count events already assigned to windows, per key and window. Empty windows produce no row."""
    counts = windowed_events.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("copies").alias("count")
    )
    return counts.select(*keys, "count", "window_start", "window_end")


def count_by_window(
    events: DataFrame,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    keys: Sequence[str] = BY_SELLER,
) -> DataFrame:
    """Count all events per key and window, including late events."""
    if windows.overlap and not events.isStreaming:
        # Pre-aggregate into panes shared by overlapping windows, so panes are exploded instead of individual events.
        pane = floor_to("event_ms", gcd(windows.size_ms, windows.step_ms)).alias(
            "event_ms"
        )
        events = events.groupBy(*keys, pane).agg(F.sum("copies").alias("copies"))
    return count_windowed_rows(assign_windows(events, windows), keys)


def count_table_by_window(
    df: DataFrame, key: str, time: str, windows: WindowConfig
) -> DataFrame:
    """Count the rows of any DataFrame per ``key`` and window of ``time``, a timestamp or epoch milliseconds column.

    Rows with a null key, a null time or a time before 1970 are excluded.
    """
    event_ms = epoch_ms(time, df.schema[time].dataType)
    events = df.select(key, event_ms.alias("event_ms"), F.lit(1).alias("copies"))
    return count_by_window(
        events.filter(F.col(key).isNotNull() & (F.col("event_ms") >= 0)), windows, [key]
    )


def count_by_sliding_window(
    events: DataFrame, size_ms: int = DEFAULT_WINDOW_MS, keys: Sequence[str] = BY_SELLER
) -> DataFrame:
    """For each key and distinct event time, count the events in the trailing ``size_ms``, both ends inclusive."""
    timestamp_counts = events.groupBy(*keys, F.col("event_ms").alias("window_end")).agg(
        F.sum("copies").alias("copies")
    )
    counts = with_trailing_sum(
        timestamp_counts, keys, "window_end", "copies", size_ms, "count"
    )
    return counts.select(
        *keys,
        "count",
        (F.col("window_end") - size_ms).alias("window_start"),
        "window_end"
    )


def sessionize_clicks(
    clicks: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    existing_sessions: DataFrame | None = None,
) -> DataFrame:
    """Group each seller's clicks into sessions in which consecutive clicks are at most ``gap_ms`` apart.

    The clicks extend and merge any ``existing_sessions``. All clicks within one ``gap_ms`` slot belong
    to the same session, so they are pre-aggregated to one row. Even the busiest seller then has
    at most one row per slot to sort, which is 2,880 a day at the default gap.
    """
    intervals = clicks.groupBy(
        "seller_id", floor_to("event_ms", gap_ms).alias("slot")
    ).agg(
        F.min("event_ms").alias("session_start"),
        F.max("event_ms").alias("session_end"),
        F.sum("copies").alias("count"),
    )
    intervals = (
        intervals.drop("slot")
        if existing_sessions is None
        else intervals.drop("slot").unionByName(existing_sessions)
    )
    seller_window = Window.partitionBy("seller_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        seller_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") - max_previous_end > gap_ms, F.lit(True)
    )
    return (
        intervals.withColumn("opening", F.when(is_new_session, F.col("session_start")))
        .withColumn("session_start", F.max("opening").over(seller_window))
        .groupBy("seller_id", "session_start")
        .agg(F.max("session_end").alias("session_end"), F.sum("count").alias("count"))
    )
