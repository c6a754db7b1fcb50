"""Backfill, late-data correction and retention queries for the persisted count table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.windows import count_windowed_rows
from clicktally.plans.count_table import CountTable
from clicktally.plans.counting import load_counts_and_write_late_clicks
from clicktally.queries.sql_views import (
    ARCHIVED_CLICKS_CTE,
    LOGGED_CLICKS_CTE,
    utc_date_sql,
    floor_to_multiple_sql,
)
from clicktally.schemas import WINDOW_COUNT_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.workspace import create_workspace


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned count table from the full archive, including late clicks."""
    table = CountTable(spark, f"{create_workspace(spark)}/counts")
    table.backfill(Dataset(spark, data_dir).click_history())
    return table.read().select(*WINDOW_COUNT_SCHEMA.names, "window_date")


BACKFILL_COUNTS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, window_start, window_end, {utc_date_sql("window_start")} AS window_date
FROM clicks GROUP BY ALL"""


def correct_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time counts from the raw log, merge in the late clicks and return the corrected windows."""
    work_dir = create_workspace(spark)
    table = CountTable(spark, f"{work_dir}/counts")
    source = Dataset(spark, data_dir).click_log()
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    late_clicks = load_counts_and_write_late_clicks(
        source, table, f"{work_dir}/late", quarantine=quarantine
    )
    table.correct(count_windowed_rows(late_clicks))
    count = F.col("count")
    late_count = F.col("late_count")
    return (
        table.read()
        .filter(late_count > 0)
        .withColumns({"published_count": count - late_count, "corrected_count": count})
        .select(
            "seller_id",
            "window_start",
            "window_end",
            "published_count",
            "late_count",
            "corrected_count",
        )
    )


CORRECT_LATE_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id, window_start, window_end, count(*) FILTER (NOT is_late) AS published_count,
       count(*) FILTER (is_late) AS late_count, count(*) AS corrected_count
FROM clicks GROUP BY ALL HAVING late_count > 0"""


def age_out_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the stored counts: keep the last day's windows and roll the rest up to hours."""
    table = CountTable(spark, f"{create_workspace(spark)}/counts", retain_s=0)
    table.load(Dataset(spark, data_dir).stored_counts())
    table.age_out()
    return table.read().select(*WINDOW_COUNT_SCHEMA.names, "grain")


AGE_OUT_COUNTS_SQL = f"""
WITH aged AS (
    SELECT *, {floor_to_multiple_sql("window_start", 3_600_000)} AS hour_start,
           hour_start < (SELECT {floor_to_multiple_sql("max(window_start)", 3_600_000)} - 86400000 FROM stored_counts) AS is_old
    FROM stored_counts
)
SELECT seller_id, click_count AS count, window_start, window_end, 'window' AS grain FROM aged WHERE NOT is_old
UNION ALL
SELECT seller_id, CAST(sum(click_count) AS BIGINT), hour_start, hour_start + 3600000, 'hour'
FROM aged WHERE is_old GROUP BY seller_id, hour_start"""
