"""Exact and approximate aggregates of the click archive by seller, ad, page and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.formats import page_path
from clicktally.functions.times import DAY_MS, HOUR_MS, floor_to, utc_date, week_start
from clicktally.operators.blocked import top_n_with_share
from clicktally.operators.windows import DEFAULT_WINDOW_MS

# Each HyperLogLog (HLL) sketch has 2^14 registers: at most 16 KB, with a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def seller_totals(clicks: DataFrame, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Return each seller's click count, partition count, event time range and number of non-empty windows."""
    window_stats = clicks.groupBy(
        "seller_id", "partition_id", floor_to("event_ms", size_ms).alias("window_start")
    ).agg(
        F.sum("copies").alias("count"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )
    return window_stats.groupBy("seller_id").agg(
        F.sum("count").alias("count"),
        F.count_distinct("partition_id").alias("partitions"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.count_distinct("window_start").alias("active_windows"),
    )


def page_totals(history: DataFrame) -> DataFrame:
    """Count clicks, distinct sellers and distinct ads per page and UTC day."""
    click_date = utc_date(F.unix_millis("record_ts")).alias("click_date")
    return (
        history.filter(F.col("page_url").isNotNull())
        .groupBy(page_path("page_url").alias("page_path"), click_date)
        .agg(
            F.count("*").alias("count"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("ad_id").alias("ads"),
        )
    )


def top_ads(clicks: DataFrame, limit: int = 3) -> DataFrame:
    """Return each seller's most clicked ads per UTC day, with their share of its clicks that have an ``ad_id``."""
    counts = (
        clicks.filter(F.col("ad_id").isNotNull())
        .groupBy("seller_id", utc_date("event_ms").alias("click_date"), "ad_id")
        .agg(F.sum("copies").alias("count"))
    )
    return top_n_with_share(counts, ["seller_id", "click_date"], "ad_id", limit)


def time_source_differences(
    clicks: DataFrame, size_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the windows whose count by record timestamp differs from their count by payload timestamp.

    Negative payload timestamps are not assigned to any window.
    """
    is_record_time = F.col("source") == 0
    timestamps = F.posexplode(F.array("event_ms", "payload_ts_ms")).alias(
        "source", "time"
    )
    return (
        clicks.select("seller_id", timestamps)
        .filter(is_record_time | (F.col("time") >= 0))
        .groupBy("seller_id", floor_to("time", size_ms).alias("window_start"))
        .agg(
            F.count_if(is_record_time).alias("record_count"),
            F.count_if(~is_record_time).alias("payload_count"),
        )
        .filter(F.col("record_count") != F.col("payload_count"))
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a string column, hashing values first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
    )


def estimate_distinct_pages(clicks: DataFrame) -> DataFrame:
    """Return the click count and approximate number of distinct page URLs per seller and UTC day."""
    return clicks.groupBy("seller_id", utc_date("event_ms").alias("click_date")).agg(
        F.sum("copies").alias("count"),
        F.hll_sketch_estimate(_distinct_sketch("page_url")).alias("approx_pages"),
    )


def hourly_seller_sketches(clicks: DataFrame) -> DataFrame:
    """Return one bounded-size row per UTC hour, with the click count and a mergeable HLL sketch of sellers."""
    return clicks.groupBy(floor_to("event_ms", HOUR_MS).alias("hour_start")).agg(
        F.sum("copies").alias("count"), _distinct_sketch("seller_id").alias("sellers")
    )


def estimate_active_sellers(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into click counts and approximate distinct sellers per hour, day and week."""
    hour = F.col("hour_start")
    period_starts = {
        "hour": hour,
        "day": floor_to(hour, DAY_MS),
        "week": week_start(hour),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("count", "sellers", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("count").alias("count"),
            F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("approx_sellers"),
        )
    )


def estimate_delays(history: DataFrame) -> DataFrame:
    """Estimate percentiles of ingestion delay (arrival time minus record time) per UTC arrival date."""
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    delay_ms = F.unix_millis("arrival_ts") - F.unix_millis("record_ts")
    quantiles = F.percentile_approx(
        delay_ms, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return history.groupBy(
        utc_date(F.unix_millis("arrival_ts")).alias("arrival_date")
    ).agg(
        F.count("*").alias("records"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        F.max(delay_ms).alias("max_delay_ms"),
    )
