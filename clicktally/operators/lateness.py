"""Late-event detection for windowed click counts.

A clock tracks *stream time*: the maximum event time read so far, including the current click.
A click is late if its window has closed by that stream time. Wall-clock time never closes a window,
and an out-of-order click in an open window is on time.

Counting never sorts the clicks. It only needs the position at which each window closed, which is
derived from the *clock progress*: the first position seen in each time slot. Clock progress is a
plain aggregate whose size depends on the time range of the clicks, not on the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.times import SECOND_MS, floor_to
from clicktally.operators.blocked import (
    OFFSETS_PER_BLOCK,
    max_fold,
    with_running_aggregates,
)
from clicktally.operators.windows import (
    BY_SELLER,
    FIVE_SECOND_WINDOWS,
    WindowConfig,
    assign_windows,
    count_windowed_rows,
)


class LatenessPolicy(StrEnum):
    """How to handle a click whose window has closed."""

    STRICT = "strict"
    """Stream time is tracked per partition and updated on every click; late clicks are dropped."""
    WATERMARK = "watermark"
    """Streaming only: one global watermark that advances between micro-batches."""
    KEEP = "keep"
    """Windows never close."""


@dataclass(frozen=True)
class StreamClock:
    """Tracks stream time per ``by`` key, with clicks ordered by ``order``. These columns must be non-null."""

    by: tuple[str, ...]
    order: tuple[str, ...] = ("record_offset",)

    def position(self) -> Column:
        """Return the ordering columns as a single sort key."""
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)


PARTITION_CLOCK = StreamClock(by=("partition_id",))
SELLER_CLOCK = StreamClock(
    by=("seller_id",), order=("arrival_ms", "partition_id", "record_offset")
)


def time_slot(windows: WindowConfig) -> Column:
    """Return the latest window boundary (start, end or close) at or before the event time."""
    shifts = sorted(
        {
            shift % windows.step_ms
            for shift in (0, windows.size_ms, windows.size_ms + windows.grace_ms)
        }
    )
    boundaries = [
        floor_to(F.col("event_ms") - shift, windows.step_ms) + shift for shift in shifts
    ]
    return (F.greatest(*boundaries) if len(boundaries) > 1 else boundaries[0]).alias(
        "slot"
    )


def compute_clock_progress(
    clicks: DataFrame,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    clock: StreamClock = PARTITION_CLOCK,
) -> DataFrame:
    """Return the ``first`` click position for each clock key and time ``slot``."""
    return clicks.groupBy(*clock.by, time_slot(windows)).agg(
        F.min(clock.position()).alias("first")
    )


def _find_window_close_positions(
    pace: DataFrame, windows: WindowConfig, clock: StreamClock
) -> DataFrame:
    """Return the positions at which each non-empty window ended and closed, per clock key."""
    slot, start = F.col("slot"), F.col("start")
    delays = {
        "_ended_at": windows.size_ms,
        "_closed_at": windows.size_ms + windows.grace_ms,
    }
    # Each slot marks the latest window it has passed; the running minimum backfills all earlier windows.
    elapsed_window_starts = F.array(
        *[floor_to(slot - delay, windows.step_ms) for delay in set(delays.values())]
    )
    window_positions = (
        pace.repartition(*clock.by)
        .withColumn(
            "start",
            F.explode(F.concat(elapsed_window_starts, windows.starts_holding(slot))),
        )
        .groupBy(*clock.by, "start")
        .agg(
            F.max(slot < start + windows.size_ms).alias("has_clicks"),
            *[
                F.min(F.when(slot >= start + delay, F.col("first"))).alias(name)
                for name, delay in delays.items()
            ],
        )
    )
    newest_first = Window.partitionBy(*clock.by).orderBy(start.desc())
    return (
        window_positions.withColumns(
            {name: F.min(name).over(newest_first) for name in delays}
        )
        .filter("has_clicks")
        .select(
            *clock.by,
            F.call_function("div", start, F.lit(windows.step_ms)).alias("_window"),
            *delays,
        )
    )


def mark_late(
    clicks: DataFrame,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    clock: StreamClock = PARTITION_CLOCK,
    pace: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``is_late`` and ``past_end`` (late if the grace period is ignored).

    Pass materialized or cached clock progress as ``pace`` to avoid an extra scan of the clicks. Spark
    then knows its size and, if it is small, broadcasts it instead of shuffling the clicks.
    """
    close_positions = _find_window_close_positions(
        compute_clock_progress(clicks, windows, clock) if pace is None else pace,
        windows,
        clock,
    )
    lateness_flags = {
        flag: F.coalesce(clock.position() >= F.col(position_col), F.lit(False))
        for flag, position_col in (("is_late", "_closed_at"), ("past_end", "_ended_at"))
    }
    # Nothing downstream groups by the window index, so Spark can split skewed partitions in this join.
    window_index = F.call_function("div", F.col("window_start"), F.lit(windows.step_ms))
    return (
        assign_windows(clicks, windows)
        .withColumn("_window", window_index)
        .join(close_positions, [*clock.by, "_window"], "left")
        .withColumns(lateness_flags)
        .drop("_window", "_ended_at", "_closed_at")
    )


def filter_on_time(marked_clicks: DataFrame) -> DataFrame:
    """Return the clicks that are not marked as late."""
    return marked_clicks.filter(~F.col("is_late"))


def count_on_time(
    clicks: DataFrame,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    keys: Sequence[str] = BY_SELLER,
    clock: StreamClock = PARTITION_CLOCK,
) -> DataFrame:
    """Count on-time clicks per key and window."""
    return count_windowed_rows(filter_on_time(mark_late(clicks, windows, clock)), keys)


def with_stream_time(clicks: DataFrame) -> DataFrame:
    """Add the exact per-partition ``stream_time_ms`` to each click. This requires a sort within each offset block."""
    clock = PARTITION_CLOCK
    return with_running_aggregates(
        clicks,
        clock.by,
        clock.order,
        OFFSETS_PER_BLOCK,
        stream_time_ms=max_fold("event_ms"),
    )


def mark_late_by_stream_time(
    clicks: DataFrame, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Add window bounds and ``is_late`` to clicks that already have ``stream_time_ms``."""
    return assign_windows(clicks, windows).withColumn(
        "is_late", windows.closes_at() <= F.col("stream_time_ms")
    )


def running_updates(
    clicks: DataFrame,
    windows: WindowConfig = FIVE_SECOND_WINDOWS,
    interval_ms: int = SECOND_MS,
) -> DataFrame:
    """Return a changelog of counts, with one update per changed window at the end of every ``interval_ms``.

    ``commit_ms`` is the end of the interval in which the clicks arrived and ``count`` is the running total.
    Clicks are pre-aggregated per interval, so even a hot window has only one row per interval to sort.
    """
    window_keys = ["seller_id", "window_start", "window_end"]
    commit_ms = (floor_to("arrival_ms", interval_ms) + interval_ms).alias("commit_ms")
    increments = (
        filter_on_time(mark_late(clicks, windows))
        .groupBy(*window_keys, commit_ms)
        .agg(F.sum("copies").alias("added"))
    )
    running_total = F.sum("added").over(
        Window.partitionBy(*window_keys).orderBy("commit_ms")
    )
    return increments.select(
        "seller_id",
        running_total.alias("count"),
        "window_start",
        "window_end",
        "commit_ms",
    )
