"""Time series analysis of window counts, which have one row per seller and non-empty window."""

from collections.abc import Mapping
from math import floor, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from clicktally.operators.blocked import with_trailing_sum
from clicktally.operators.windows import BY_SELLER, DEFAULT_WINDOW_MS

CALENDAR_GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# Decay factor of a smoothed value over one block. Its inverse fits in a double, and its square underflows to 0.
_BLOCK_DECAY = 1e-200


def roll_up(
    counts: DataFrame, grains: Mapping[str, int] = CALENDAR_GRAINS
) -> DataFrame:
    """Aggregate each seller's ``total``, ``windows`` and ``peak_count`` per period at every grain.

    All grains must be multiples of the finest grain, because they are derived from its aggregates.
    """
    finest_grain_ms = min(grains.values())
    if any(grain_ms % finest_grain_ms for grain_ms in grains.values()):
        raise ValueError("every grain must be a multiple of the shortest one")
    base_rollup = counts.groupBy(
        "seller_id", floor_to("window_start", finest_grain_ms).alias("start")
    ).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("windows"),
        F.max("count").alias("peak_count"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to("start", grain_ms).alias("period_start"),
        )
        for grain, grain_ms in grains.items()
    ]
    return (
        base_rollup.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "seller_id", "period_start")
        .agg(
            F.sum("total").alias("total"),
            F.sum("windows").alias("windows"),
            F.max("peak_count").alias("peak_count"),
        )
    )


def fill_empty_windows(
    counts: DataFrame, size_ms: int = DEFAULT_WINDOW_MS, period_ms: int = MINUTE_MS
) -> DataFrame:
    """Return every window of each period in which a seller was active, zero-filling gaps and flagging them ``filled``."""
    slot = floor_to(F.pmod("window_start", F.lit(period_ms)), size_ms)
    slot_sums = [
        F.sum(F.when(slot == start, F.col("count")))
        for start in range(0, period_ms, size_ms)
    ]
    return (
        counts.groupBy("seller_id", floor_to("window_start", period_ms).alias("period"))
        .agg(F.array(*slot_sums).alias("sums"))
        .select("seller_id", "period", F.posexplode("sums").alias("index", "sum"))
        .select(
            "seller_id",
            (F.col("period") + F.col("index").cast("long") * size_ms).alias(
                "window_start"
            ),
            coalesce_zero("sum").alias("count"),
            F.col("sum").isNull().alias("filled"),
        )
    )


def with_daily_running_totals(counts: DataFrame) -> DataFrame:
    """Add the seller's running ``day_total`` and its ``yesterday_total`` up to the same time of day.

    Each row is duplicated and shifted by one day, so a single pass over a seller's day computes both
    sums. Partition size is bounded by the number of windows per day, regardless of click volume.
    """
    days_later = F.col("days_later")
    timeline = counts.withColumn("days_later", F.explode(F.lit([0, 1]))).withColumn(
        "time", F.col("window_start") + days_later * DAY_MS
    )
    running_window = Window.partitionBy("seller_id", "day").orderBy("time")
    totals = {
        name: coalesce_zero(
            F.sum(F.when(days_later == days, F.col("count"))).over(running_window)
        )
        for days, name in enumerate(("day_total", "yesterday_total"))
    }
    return (
        timeline.withColumn("day", floor_to("time", DAY_MS))
        .withColumns(totals)
        .filter(days_later == 0)
        .select("seller_id", "window_start", "count", *totals)
    )


def find_spikes(
    counts: DataFrame,
    lookback_windows: int = 60,
    factor: int = 10,
    min_clicks: int = 10,
    size_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Return windows with at least ``min_clicks`` clicks and more than ``factor`` times the seller's trailing mean.

    ``prior_clicks`` is the sum over the preceding ``lookback_windows``; empty windows count as zero.
    """
    count = F.col("count")
    return (
        with_trailing_sum(
            counts,
            BY_SELLER,
            "window_start",
            "count",
            lookback_windows * size_ms,
            "recent",
        )
        .select(
            "seller_id",
            "window_start",
            "count",
            (F.col("recent") - count).alias("prior_clicks"),
        )
        .filter(
            (count >= min_clicks)
            & (
                _to_decimal(count) * lookback_windows
                > _to_decimal(F.col("prior_clicks")) * factor
            )
        )
    )


def _to_decimal(column: Column) -> Column:
    return column.cast("decimal(20, 0)")


def compute_count_percentiles(counts: DataFrame) -> DataFrame:
    """Compute each seller's exact median, 95th percentile and peak of clicks per non-empty window.

    The percentiles are derived from a histogram, so only a seller's distinct counts are sorted.
    """
    histogram = counts.groupBy("seller_id", "count").agg(
        F.count("*").alias("frequency"), F.min("window_start").alias("first_start")
    )
    seller_window = Window.partitionBy("seller_id")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("frequency").over(seller_window.orderBy("count")),
            "windows": F.sum("frequency").over(seller_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("windows") * percent, F.col("count"))
        )

    return cumulative_histogram.groupBy("seller_id", "windows").agg(
        percentile(50).alias("median_count"),
        percentile(95).alias("p95_count"),
        F.max("count").alias("peak_count"),
        F.max_by("first_start", "count").alias("peak_window_start"),
    )


def smooth_exponentially(
    counts: DataFrame, weight: float = 0.1, size_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Add ``smoothed``, each seller's exponentially weighted moving average count with smoothing factor ``weight``.

    Empty windows count as zero. The recurrence is computed as a running sum of counts scaled to a common
    reference time. Time is split into blocks short enough for the scale factor to fit in a double. Each
    block's final value is carried over to the next two; by the third, its contribution underflows to zero.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    block_ms = floor(log(_BLOCK_DECAY) / log(1 - weight)) * size_ms

    def decay(elapsed_ms: Column) -> Column:
        return F.pow(F.lit(1 - weight), elapsed_ms / size_ms)

    start = F.col("window_start")
    block = F.col("block")
    skipped_ms = F.col("skipped_ms")
    scaled_counts = counts.withColumn("block", floor_to(start, block_ms)).withColumn(
        "scaled", weight * F.col("count") * decay(block - start)
    )
    carryover = (
        scaled_counts.groupBy("seller_id", "block")
        .agg((F.sum("scaled") * decay(F.lit(block_ms))).alias("end_value"))
        .withColumn("skipped_ms", F.explode(F.lit([0, block_ms])))
        .withColumn("block", block + block_ms + skipped_ms)
        .withColumns(
            {"window_start": block, "scaled": F.col("end_value") * decay(skipped_ms)}
        )
    )
    running_total = F.sum("scaled").over(
        Window.partitionBy("seller_id", "block").orderBy("window_start")
    )
    return (
        scaled_counts.unionByName(carryover, allowMissingColumns=True)
        .select(
            "seller_id",
            "window_start",
            "count",
            (running_total * decay(start - block)).alias("smoothed"),
        )
        .filter(F.col("count").isNotNull())
    )
