"""Data loss analysis: which records are excluded from the counts, which sellers are affected, and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero, sum_where
from clicktally.operators.blocked import (
    OFFSETS_PER_BLOCK,
    max_fold,
    with_running_aggregates,
)
from clicktally.operators.clicks import clicks_from_events
from clicktally.operators.lateness import (
    PARTITION_CLOCK,
    StreamClock,
    mark_late_by_stream_time,
    mark_late,
    time_slot,
    with_stream_time,
)
from clicktally.operators.windows import (
    FIVE_SECOND_WINDOWS,
    DEFAULT_WINDOW_MS,
    WindowConfig,
    assign_windows,
)
from clicktally.sources.workspace import materialize


def count_record_outcomes(
    events: DataFrame, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Count each partition's decoded ``records`` by outcome: ``rejected``, ``no_seller``, ``late`` or ``counted``."""
    invalid_outcome = F.when(F.col("reason").isNotNull(), "rejected").when(
        F.col("seller_id").isNull(), "no_seller"
    )
    lateness_outcome = F.when(F.col("is_late"), "late").otherwise("counted")
    outcomes = (
        events.select("partition_id", invalid_outcome.alias("fate"))
        .dropna()
        .unionByName(
            mark_late(clicks_from_events(events), windows).select(
                "partition_id", lateness_outcome.alias("fate")
            )
        )
    )
    return outcomes.groupBy("partition_id").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(F.col("fate") == outcome).alias(outcome)
            for outcome in ("rejected", "no_seller", "late", "counted")
        ],
    )


def sweep_grace(
    clicks: DataFrame, grace_periods_ms: Sequence[int], size_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """For each grace period, count the clicks that would still be late and the undercounted seller windows."""
    lateness_ms = F.col("stream_time_ms") - F.col("window_end")
    # On-time clicks only add to the total, so they share one group, which is partially aggregated to one row per task.
    late_window_keys = [
        F.when(F.col("is_late"), F.col(name)) for name in ("seller_id", "window_start")
    ]
    per_window = (
        mark_late_by_stream_time(with_stream_time(clicks), WindowConfig(size_ms))
        .groupBy(*late_window_keys)
        .agg(
            F.sum("copies").alias("clicks"),
            *[
                sum_where(lateness_ms >= grace_ms, "copies").alias(f"late_{index}")
                for index, grace_ms in enumerate(grace_periods_ms)
            ],
        )
    )
    grace_metrics = [
        F.struct(
            F.lit(grace_ms).cast("long").alias("grace_ms"),
            coalesce_zero(F.sum(f"late_{index}")).alias("late_clicks"),
            F.count_if(F.col(f"late_{index}") > 0).alias("short_windows"),
            coalesce_zero(F.sum(f"late_{index}") / F.sum("clicks")).alias("late_share"),
        )
        for index, grace_ms in enumerate(grace_periods_ms)
    ]
    return per_window.agg(F.array(*grace_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def loss_by_seller(
    clicks: DataFrame, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Count each seller's late clicks, those late only because of other sellers, and its fully dropped windows.

    Only the late clicks are re-evaluated against a second clock, which tracks stream time per partition and seller.
    """
    seller_clock = StreamClock(by=(*PARTITION_CLOCK.by, "seller_id"))
    slot_stats = clicks.groupBy(*seller_clock.by, time_slot(windows)).agg(
        F.min("record_offset").alias("first"), F.sum("copies").alias("clicks")
    )
    seller_progress = materialize(slot_stats)
    partition_progress = seller_progress.groupBy(*PARTITION_CLOCK.by, "slot").agg(
        F.min("first").alias("first")
    )
    late_clicks = mark_late(clicks, windows, pace=partition_progress).filter("is_late")
    per_window = (
        mark_late(late_clicks, windows, seller_clock, seller_progress)
        .unionByName(
            assign_windows(
                seller_progress.withColumnRenamed("slot", "event_ms"), windows
            ),
            allowMissingColumns=True,
        )
        .groupBy("seller_id", "window_start")
        .agg(
            F.sum("clicks").alias("clicks"),
            coalesce_zero(F.sum("copies")).alias("late"),
            sum_where(~F.col("is_late"), "copies").alias("by_others"),
        )
    )
    return per_window.groupBy("seller_id").agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum("late").alias("late_clicks"),
        (F.sum("late") / F.sum("clicks")).alias("late_share"),
        F.sum("by_others").alias("closed_by_others"),
        F.count_if(F.col("late") == F.col("clicks")).alias("lost_windows"),
    )


def attribute_late_clicks(
    clicks: DataFrame, windows: WindowConfig = FIVE_SECOND_WINDOWS
) -> DataFrame:
    """Find future-dated clicks that advanced a partition's stream time, and count the clicks each made late.

    A click is future-dated if its event time is after its arrival time. Each late click is attributed
    to the preceding click with the maximum event time, with ties broken by lowest offset.
    """
    clock = PARTITION_CLOCK
    candidate = F.struct(
        "event_ms",
        F.bitwise_not("record_offset").alias("inverse_offset"),
        "arrival_ms",
        "seller_id",
    )
    attributed_clicks = with_running_aggregates(
        clicks, clock.by, clock.order, OFFSETS_PER_BLOCK, culprit=max_fold(candidate)
    )
    ahead_ms = F.col("culprit.event_ms") - F.col("culprit.arrival_ms")
    return (
        mark_late_by_stream_time(
            attributed_clicks.withColumn("stream_time_ms", F.col("culprit.event_ms")),
            windows,
        )
        .filter(F.col("is_late") & (ahead_ms > 0))
        .withColumnRenamed("seller_id", "victim")
        .groupBy(
            "partition_id",
            F.bitwise_not("culprit.inverse_offset").alias("record_offset"),
            F.col("culprit.seller_id").alias("seller_id"),
            ahead_ms.alias("ahead_ms"),
        )
        .agg(
            F.sum("copies").alias("late_clicks"),
            F.count_distinct("victim").alias("sellers_hit"),
        )
    )
