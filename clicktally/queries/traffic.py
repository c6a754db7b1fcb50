"""Aggregations, estimates and models of seller, ad and page traffic in the click archive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.times import DAY_MS, midnight_ms
from clicktally.models.anomalies import score_windows
from clicktally.models.forecast import forecast_day, forecast_errors
from clicktally.models.rhythms import cluster_hourly_profiles
from clicktally.operators import traffic
from clicktally.operators.clicks import clicks_from_archive
from clicktally.operators.competitors import group_linked_sellers
from clicktally.queries.sql_views import ARCHIVED_CLICKS_CTE, utc_date_sql
from clicktally.sources.dataset import Dataset
from clicktally.sources.tables import write_table
from clicktally.sources.workspace import create_workspace

logger = logging.getLogger(__name__)


def _load_archived_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_from_archive(Dataset(spark, data_dir).click_history())


def group_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate click totals per seller across all partitions."""
    return traffic.seller_totals(_load_archived_clicks(spark, data_dir))


GROUP_BY_SELLER_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, count(DISTINCT partition_id) AS partitions, min(record_ms) AS first_ms,
       max(record_ms) AS last_ms, count(DISTINCT window_start) AS active_windows
FROM clicks GROUP BY ALL"""


def top_ads_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per seller and day."""
    return traffic.top_ads(_load_archived_clicks(spark, data_dir))


TOP_ADS_PER_SELLER_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, click_date,
       CAST(row_number() OVER (PARTITION BY seller_id, click_date ORDER BY count DESC, ad_id) AS INT) AS rank,
       ad_id, count, count / sum(count) OVER (PARTITION BY seller_id, click_date) AS share
FROM (
    SELECT seller_id, {utc_date_sql("record_ms")} AS click_date, ad_id, count(*) AS count
    FROM clicks WHERE ad_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3"""


def page_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, distinct sellers and distinct ads per page and day."""
    return traffic.page_totals(Dataset(spark, data_dir).click_history())


PAGE_CLICK_COUNTS_SQL = f"""
SELECT regexp_extract(page_url, '^[^?#]*') AS page_path, {utc_date_sql("epoch_ms(record_ts)")} AS click_date,
       count(*) AS count, count(DISTINCT seller_id) AS sellers, count(DISTINCT ad_id) AS ads
FROM click_history WHERE page_url IS NOT NULL GROUP BY ALL"""


def seller_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group competing sellers into connected components, linked by clicks on the same product pages."""
    return group_linked_sellers(_load_archived_clicks(spark, data_dir))


SELLER_PAGE_GROUPS_SQL = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT seller_id, regexp_extract(page_url, '^[^?#]*') AS page
    FROM click_history WHERE seller_id IS NOT NULL AND starts_with(page_url, '/goods/')
),
links AS (SELECT DISTINCT a.seller_id AS near, b.seller_id AS far FROM visits a JOIN visits b USING (page)),
reached AS (
    SELECT seller_id, seller_id AS other FROM click_history WHERE seller_id IS NOT NULL
    UNION SELECT seller_id, far FROM reached JOIN links ON near = other
)
SELECT seller_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages with clicks per seller and day."""
    return traffic.estimate_distinct_pages(_load_archived_clicks(spark, data_dir))


def approx_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact hourly seller sketches and use them to estimate active sellers per hour, day and week."""
    sketches = traffic.hourly_seller_sketches(_load_archived_clicks(spark, data_dir))
    return traffic.estimate_active_sellers(
        write_table(sketches, f"{create_workspace(spark)}/sketches")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of click ingestion delay, for tuning grace periods."""
    return traffic.estimate_delays(Dataset(spark, data_dir).click_history())


def forecast_seller_clicks(
    spark: SparkSession, data_dir: str, day: date = date(2025, 2, 14)
) -> DataFrame:
    """Forecast hourly clicks per seller on ``day`` from prior days; log the model and flat-rate baseline errors."""
    work_dir = create_workspace(spark)
    clicks = _load_archived_clicks(spark, data_dir).filter(
        F.col("record_ts") < F.timestamp_millis(F.lit(midnight_ms(day) + DAY_MS))
    )
    forecast = write_table(forecast_day(clicks, day), f"{work_dir}/forecast")
    errors = write_table(forecast_errors(forecast), f"{work_dir}/errors").first()
    logger.info(
        "Squared error on %s: model %s, baseline %s",
        day,
        errors.model_error,
        errors.baseline_error,
    )
    return forecast


def cluster_seller_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers with at least 20 clicks into four groups by their hourly click profile."""
    return cluster_hourly_profiles(_load_archived_clicks(spark, data_dir))


def score_click_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each seller's active minutes for anomalies against its baseline click rate, ads, pages and delays."""
    return score_windows(_load_archived_clicks(spark, data_dir))
