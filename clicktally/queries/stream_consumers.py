"""Streaming queries that consume the count log and incoming clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.changelog import WINDOW_KEY, read_updates
from clicktally.operators.clicks import clicks_from_archive
from clicktally.plans.count_table import CountTable
from clicktally.queries.sql_views import UPDATES_CTE
from clicktally.schemas import COUNT_RECORD_SCHEMA, WINDOW_COUNT_SCHEMA
from clicktally.sources.batches import BatchTable
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import FolderLog
from clicktally.sources.replay import Replay
from clicktally.sources.workspace import create_workspace
from clicktally.streaming.alerts import (
    THRESHOLD_ALERT_SCHEMA,
    InactivityMonitor,
    start_threshold_alerts,
)
from clicktally.streaming.consumers import CountMonitor, Leaderboard, start_upserts
from clicktally.streaming.running import AVAILABLE_NOW, AS_FAST_AS_POSSIBLE


def monitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the count log through the monitor, which reports every update, and return its totals per partition."""
    work_dir = create_workspace(spark)
    source = Dataset(spark, data_dir).count_log(in_any_order=True)
    monitor = CountMonitor(spark, f"{work_dir}/state")
    target = FolderLog(spark, f"{work_dir}/forwarded", COUNT_RECORD_SCHEMA)
    monitor.start(
        source, target, f"{work_dir}/report", AVAILABLE_NOW, escaped=False
    ).awaitTermination()
    return monitor.totals()


MONITOR_COUNTS_SQL = f"""WITH {UPDATES_CTE}
SELECT partition_id, count(*) AS forwarded, count(count) AS reported, max(count) AS max_count,
       max(window_start) AS newest_window_start
FROM count_records LEFT JOIN updates USING (partition_id, record_offset) GROUP BY ALL"""


def upsert_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the count log into a copy of the stored counts, and label each window inserted, updated or unchanged."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_workspace(spark)
    table = CountTable(spark, f"{work_dir}/counts")
    replay = Replay.by_offset(dataset.count_log())
    table.load(dataset.stored_counts())
    replay.play(
        start_upserts(
            replay.log,
            table,
            f"{work_dir}/checkpoint",
            AS_FAST_AS_POSSIBLE,
            escaped=False,
        )
    )
    previous_count = F.col("before")
    change_type = (
        F.when(previous_count.isNull(), "inserted")
        .when(previous_count != F.col("count"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(
            dataset.stored_counts().select(*WINDOW_KEY, F.col("count").alias("before")),
            WINDOW_KEY,
            "left",
        )
        .select(*WINDOW_COUNT_SCHEMA.names, change_type.alias("change"))
    )


UPSERT_STORED_COUNTS_SQL = f"""WITH {UPDATES_CTE}
SELECT seller_id, coalesce(l.count, click_count) AS count, window_start,
       coalesce(l.window_end, s.window_end) AS window_end,
       CASE WHEN click_count IS NULL THEN 'inserted' WHEN l.count <> click_count THEN 'updated' ELSE 'unchanged'
       END AS change
FROM stored_counts s FULL JOIN latest l USING (seller_id, window_start)"""


def stream_seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 sellers by total clicks from the count log, and return the final leaderboard."""
    leaderboard = Leaderboard(spark, create_workspace(spark))
    replay = Replay.by_offset(Dataset(spark, data_dir).count_log())
    replay.play(leaderboard.start(replay.log, AS_FAST_AS_POSSIBLE, escaped=False))
    return leaderboard.read()


STREAM_SELLER_LEADERBOARD_SQL = f"""WITH {UPDATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(count) DESC, seller_id) AS INT) AS rank, seller_id,
       CAST(sum(count) AS BIGINT) AS total, count(*) AS windows
FROM latest GROUP BY seller_id QUALIFY rank <= 20"""


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a seller's published count for a window first reaches 10, and return all alerts."""
    replay = Replay.by_offset(Dataset(spark, data_dir).count_log())
    work_dir = create_workspace(spark)
    alerts = BatchTable(spark, f"{work_dir}/alerts", THRESHOLD_ALERT_SCHEMA)
    updates = read_updates(replay.log.read_stream(), escaped=False)
    replay.play(
        start_threshold_alerts(
            updates,
            f"{work_dir}/checkpoint",
            [alerts.append],
            trigger=AS_FAST_AS_POSSIBLE,
        )
    )
    return alerts.read()


STREAM_THRESHOLD_ALERTS_SQL = f"""WITH {UPDATES_CTE}
SELECT partition_id, seller_id, window_start, min(record_offset) AS record_offset,
       arg_min(count, record_offset) AS count
FROM updates WHERE count >= 10 GROUP BY ALL"""


def stream_silent_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in arrival order, and return each seller's inactivity periods longer than six hours."""
    replay = Replay.by_time(
        Dataset(spark, data_dir).click_history(), F.unix_millis("arrival_ts")
    )
    monitor = InactivityMonitor(spark, create_workspace(spark))
    replay.play(
        monitor.start(
            clicks_from_archive(replay.log.read_stream()), AS_FAST_AS_POSSIBLE
        )
    )
    return monitor.silences()


STREAM_SILENT_SELLERS_SQL = """
SELECT seller_id, arrival_ms AS silent_since_ms,
       lead(arrival_ms) OVER (PARTITION BY seller_id ORDER BY arrival_ms) AS resumed_ms
FROM (SELECT DISTINCT seller_id, epoch_ms(arrival_ts) AS arrival_ms FROM click_history WHERE seller_id IS NOT NULL)
QUALIFY coalesce(resumed_ms, max(arrival_ms) OVER ()) - arrival_ms > 21600000"""
