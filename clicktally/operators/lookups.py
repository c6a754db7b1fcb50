"""Batch range and point-in-time count lookups that avoid joining each request to every row it covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import HOUR_MS, floor_to
from clicktally.operators.blocked import as_of_join, max_fold, sum_fold
from clicktally.operators.changelog import WINDOW_KEY
from clicktally.operators.windows import BY_SELLER, DEFAULT_WINDOW_MS
from clicktally.schemas import POSITION_SCHEMA

_MAX_TIMESTAMP_MS = 2**63 - 1


def lookup_ranges(lookups: DataFrame, counts: DataFrame) -> DataFrame:
    """For each request, aggregate the seller's windows that start between ``from_ms`` and ``to_ms``, inclusive.

    Returns the number of windows, their total count and the last window. A null bound is unbounded;
    a null seller or a reversed range matches nothing. Each range is computed as the prefix sum at its
    end minus the prefix sum just before its start, so the cost is independent of its length.
    """
    from_ms, sign = F.col("from_ms"), F.col("sign")
    to_ms = F.coalesce("to_ms", F.lit(_MAX_TIMESTAMP_MS))
    is_valid_range = from_ms.isNull() | (from_ms <= to_ms)
    bounds = [
        F.struct(
            F.lit(bound_sign).alias("sign"),
            F.when(is_valid_range, bound).alias("window_start"),
        )
        for bound_sign, bound in ((1, to_ms), (-1, F.try_subtract(from_ms, F.lit(1))))
    ]
    has_count = F.col("count").isNotNull()
    prefix_sums = as_of_join(
        lookups.select("lookup_id", "seller_id", "from_ms", F.inline(F.array(*bounds))),
        counts.join(lookups, "seller_id", "left_semi"),
        BY_SELLER,
        "window_start",
        HOUR_MS,
        windows=sum_fold(has_count.cast("long")),
        total=sum_fold("count"),
        last=max_fold(F.when(has_count, F.struct("window_start", "count"))),
    )
    in_range = from_ms.isNull() | (F.col("last.window_start") >= from_ms)
    return prefix_sums.groupBy("lookup_id").agg(
        coalesce_zero(F.sum(sign * F.col("windows"))).alias("windows"),
        coalesce_zero(F.sum(sign * F.col("total"))).alias("total"),
        F.max(F.when(in_range, F.col("last.window_start"))).alias("last_window_start"),
        F.max(F.when(in_range, F.col("last.count"))).alias("last_count"),
    )


def lookup_as_of(
    lookups: DataFrame, updates: DataFrame, size_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """For each request, return the count as of ``asked_ts`` and the final count of the window containing ``to_ms``.

    Each count is 0 if there is no matching update. ``updates`` must include ``record_ts``.
    """
    requests = lookups.select(
        "lookup_id",
        "seller_id",
        floor_to("to_ms", size_ms).alias("window_start"),
        "asked_ts",
    )
    as_of_times = F.array(F.unix_millis("asked_ts"), F.lit(_MAX_TIMESTAMP_MS))
    matching_updates = (
        updates.join(requests, WINDOW_KEY, "left_semi")
        .groupBy(*WINDOW_KEY, F.unix_millis("record_ts").alias("moment"))
        .agg(F.max(F.struct(*POSITION_SCHEMA.names, "count")).alias("update"))
    )
    joined = as_of_join(
        requests.withColumn("moment", F.explode(as_of_times)),
        matching_updates,
        WINDOW_KEY,
        "moment",
        HOUR_MS,
        latest=max_fold("update"),
    )
    is_final = F.col("moment") == _MAX_TIMESTAMP_MS
    count = F.col("latest.count")
    return joined.groupBy("lookup_id", "window_start").agg(
        coalesce_zero(F.max(F.when(~is_final, count))).alias("seen_count"),
        coalesce_zero(F.max(F.when(is_final, count))).alias("final_count"),
    )
