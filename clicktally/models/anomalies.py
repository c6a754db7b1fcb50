"""Anomaly scoring to detect windows with automated or fraudulent clicks."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.formats import page_path
from clicktally.functions.times import DAY_MS, MINUTE_MS, floor_to
from clicktally.operators.blocked import with_group_aggregates, sum_fold
from clicktally.operators.windows import WindowConfig, assign_windows
from clicktally.sources.workspace import materialize

SIGNALS = ("rate", "ads", "pages", "delay")

# Weight of the global prior, expressed as a number of the seller's own windows.
_PRIOR_WINDOWS = 20
# Signals are log-scaled. This standard deviation floor avoids flagging a zero-variance seller for a few percent change.
_MIN_DEVIATION = 0.1
# Any single click can arrive late, so the delay signal gets half weight at this many additional clicks in the window.
_CLICKS_FOR_HALF_WEIGHT = 5


def score_windows(
    clicks: DataFrame, size_ms: int = MINUTE_MS, threshold: float = 6.0
) -> DataFrame:
    """Compute an anomaly score for each non-empty window relative to the seller's other windows.

    The signals are the click count (``rate``), clicks per distinct ad (``ads``), clicks per distinct
    page (``pages``), and the typical ingestion ``delay``. Each ``<signal>_z`` is the window's z-score
    for that signal. ``score`` is the L2 norm of the z-scores, with negative ``rate``, ``ads`` and ``pages``
    values clipped to zero and the delay weighted more heavily as the click count grows.
    ``main_signal`` is the largest contributor, and a window is ``suspicious`` if it scores at least ``threshold``.
    """
    windows = materialize(_compute_signals(clicks, size_ms))
    global_moments = windows.agg(
        *[F.avg(name).alias(name) for name in SIGNALS],
        *[F.avg(_square(name)).alias(f"{name}2") for name in SIGNALS],
    ).first()
    seller_folds = {
        "windows": sum_fold(F.lit(1)),
        **{f"sum_{name}": sum_fold(name) for name in SIGNALS},
        **{f"sum_{name}2": sum_fold(_square(name)) for name in SIGNALS},
    }

    def leave_one_out_mean(moment: str, current_value: Column) -> Column:
        """Return the smoothed mean excluding the current window, so a spike cannot inflate its own baseline."""
        total = (
            F.col(f"sum_{moment}")
            - current_value
            + F.lit(global_moments[moment]) * _PRIOR_WINDOWS
        )
        return total / (F.col("windows") - 1 + _PRIOR_WINDOWS)

    def z_score(name: str) -> Column:
        mean = leave_one_out_mean(name, F.col(name))
        variance = leave_one_out_mean(f"{name}2", _square(name)) - mean * mean
        return (F.col(name) - mean) / F.sqrt(
            F.greatest(variance, F.lit(_MIN_DEVIATION**2))
        )

    extra_clicks = F.col("count") - 1
    components = {name: F.greatest(f"{name}_z", F.lit(0.0)) for name in SIGNALS}
    components["delay"] = (
        F.abs("delay_z") * extra_clicks / (extra_clicks + _CLICKS_FOR_HALF_WEIGHT)
    )
    top_signal = F.greatest(
        *[
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in components.items()
        ]
    )
    return (
        with_group_aggregates(
            windows.withColumn("day", floor_to("window_start", DAY_MS)),
            ["seller_id"],
            "day",
            **seller_folds,
        )
        .select(
            "seller_id",
            "window_start",
            "window_end",
            "count",
            *[z_score(n).alias(f"{n}_z") for n in SIGNALS],
        )
        .withColumn("score", F.sqrt(reduce(add, [z * z for z in components.values()])))
        .withColumns(
            {
                "main_signal": top_signal["name"],
                "suspicious": F.col("score") >= threshold,
            }
        )
    )


def _square(name: str) -> Column:
    return F.col(name) * F.col(name)


def _compute_signals(clicks: DataFrame, size_ms: int) -> DataFrame:
    """Compute signals per seller and window. Ads and pages are shuffled as hashes; null counts as a distinct value."""
    delay = F.col("arrival_ms") - F.col("event_ms")
    return (
        assign_windows(clicks, WindowConfig(size_ms))
        .groupBy("seller_id", "window_start", "window_end")
        .agg(
            F.count("*").alias("count"),
            F.log(F.count("*")).alias("rate"),
            F.log(F.count("*") / F.count_distinct(F.xxhash64("ad_id"))).alias("ads"),
            F.log(
                F.count("*") / F.count_distinct(F.xxhash64(page_path("page_url")))
            ).alias("pages"),
            F.avg(F.asinh(delay / 1000)).alias("delay"),
        )
    )
