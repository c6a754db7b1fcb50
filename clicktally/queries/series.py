"""Time series queries over the stored counts table."""

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.lookups import lookup_ranges
from clicktally.operators.series import (
    with_daily_running_totals,
    fill_empty_windows,
    find_spikes,
    smooth_exponentially,
    compute_count_percentiles,
)
from clicktally.queries.sql_views import floor_to_multiple_sql
from clicktally.sources.dataset import Dataset


def lookup_window_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a seller's counts for each requested window or range of windows."""
    dataset = Dataset(spark, data_dir)
    return lookup_ranges(dataset.count_lookups(), dataset.stored_counts())


LOOKUP_WINDOW_RANGES_SQL = """
SELECT lookup_id, count(window_start) AS windows, CAST(coalesce(sum(click_count), 0) AS BIGINT) AS total,
       max(window_start) AS last_window_start, arg_max(click_count, window_start) AS last_count
FROM count_lookups l
LEFT JOIN stored_counts s ON s.seller_id = l.seller_id
 AND window_start >= coalesce(from_ms, -9223372036854775807) AND window_start <= coalesce(to_ms, 9223372036854775807)
GROUP BY ALL"""


def zero_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled 5-second series for each minute in which a seller was active, for charting."""
    return fill_empty_windows(Dataset(spark, data_dir).stored_counts())


ZERO_FILLED_SERIES_SQL = f"""
WITH minutes AS (SELECT DISTINCT seller_id, {floor_to_multiple_sql("window_start", 60_000)} AS minute_start FROM stored_counts),
slots AS (SELECT seller_id, minute_start + 5000 * unnest(range(12)) AS slot FROM minutes)
SELECT seller_id, slot AS window_start, CAST(coalesce(sum(click_count), 0) AS BIGINT) AS count,
       count(click_count) = 0 AS filled
FROM slots LEFT JOIN (SELECT *, {floor_to_multiple_sql("window_start", 5000)} AS slot FROM stored_counts) USING (seller_id, slot)
GROUP BY ALL"""


def running_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily running total per window, with the total at the same time on the previous day."""
    return with_daily_running_totals(Dataset(spark, data_dir).stored_counts())


RUNNING_DAILY_TOTALS_SQL = f"""
WITH totals AS (
    SELECT *, CAST(sum(click_count) OVER (PARTITION BY seller_id, midnight ORDER BY window_start) AS BIGINT) AS total
    FROM (SELECT *, {floor_to_multiple_sql("window_start", 86_400_000)} AS midnight FROM stored_counts)
)
SELECT t.seller_id, t.window_start, t.click_count AS count, t.total AS day_total,
       coalesce(y.total, 0) AS yesterday_total
FROM totals t ASOF LEFT JOIN totals y
  ON t.seller_id = y.seller_id AND t.midnight - 86400000 = y.midnight AND t.window_start - 86400000 >= y.window_start"""


def seller_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's median, p95 and peak clicks per window, for setting rate limits and alert thresholds."""
    return compute_count_percentiles(Dataset(spark, data_dir).stored_counts())


SELLER_PEAK_WINDOWS_SQL = """
SELECT seller_id, count(*) AS windows,
       list(click_count ORDER BY click_count)[(count(*) + 1) // 2] AS median_count,
       list(click_count ORDER BY click_count)[(95 * count(*) + 99) // 100] AS p95_count,
       max(click_count) AS peak_count, first(window_start ORDER BY click_count DESC, window_start) AS peak_window_start
FROM stored_counts GROUP BY seller_id"""


def click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows with at least 10 clicks and over ten times the seller's mean for the preceding 5 minutes."""
    return find_spikes(Dataset(spark, data_dir).stored_counts())


CLICK_SPIKES_SQL = """
SELECT seller_id, window_start, click_count AS count,
       CAST(coalesce(sum(click_count) OVER (
           PARTITION BY seller_id ORDER BY window_start RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING
       ), 0) AS BIGINT) AS prior_clicks
FROM stored_counts QUALIFY click_count >= 10 AND 6 * click_count > prior_clicks"""


def smoothed_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average of each seller's clicks per window, for use as a trend line."""
    return smooth_exponentially(Dataset(spark, data_dir).stored_counts())


SMOOTHED_CLICK_RATES_SQL = """
SELECT a.seller_id, a.window_start, a.click_count AS count,
       sum(0.1 * b.click_count * pow(0.9, (a.window_start - b.window_start) / 5000)) AS smoothed
FROM stored_counts a JOIN stored_counts b ON a.seller_id = b.seller_id AND b.window_start <= a.window_start
GROUP BY ALL"""
