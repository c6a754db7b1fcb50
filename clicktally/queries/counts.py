"""Batch queries for windowed click counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktally.functions.times import HOUR_MS, SECOND_MS
from clicktally.operators.blocked import top_n_with_share
from clicktally.operators.clicks import (
    clicks_from_archive,
    decode_events,
    clicks_from_events,
)
from clicktally.operators.lateness import SELLER_CLOCK, count_on_time, running_updates
from clicktally.operators.windows import (
    BY_SELLER,
    WindowConfig,
    assign_windows,
    sessionize_clicks,
    count_by_sliding_window,
    count_table_by_window,
    count_by_window,
)
from clicktally.plans.counting import count_click_log
from clicktally.queries.sql_views import (
    ARCHIVED_CLICKS_CTE,
    LOGGED_CLICKS_CTE,
    ON_TIME_COUNTS_SELECT,
    floor_to_multiple_sql,
    sessionize_sql,
)
from clicktally.schemas import POSITION_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.workspace import materialize, create_workspace

LAST_30_SECONDS = WindowConfig(size_ms=30 * SECOND_MS, advance_ms=5 * SECOND_MS)


def _compute_on_time_counts(
    spark: SparkSession, data_dir: str, group_keys: Sequence[str]
) -> DataFrame:
    # Computing stream time takes two passes over the clicks, and materializing is cheaper than decoding twice.
    clicks = materialize(
        clicks_from_events(
            decode_events(
                Dataset(spark, data_dir).click_log().read_for_decoding(), group_keys
            )
        )
    )
    return count_on_time(clicks, keys=group_keys)


def seller_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch aggregation: count on-time clicks in the raw log per seller and 5-second window."""
    work_dir = create_workspace(spark)
    source = Dataset(spark, data_dir).click_log()
    return count_click_log(
        source,
        f"{work_dir}/counts",
        quarantine=Quarantine(spark, f"{work_dir}/quarantine"),
    )


SELLER_WINDOW_COUNTS_SQL = f"WITH {LOGGED_CLICKS_CTE} {ON_TIME_COUNTS_SELECT}"


def ad_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time clicks per seller, ad and window. Clicks with a null ``ad_id`` are grouped together."""
    return _compute_on_time_counts(spark, data_dir, ("seller_id", "ad_id"))


AD_WINDOW_COUNTS_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT seller_id, ad_id, count(*) AS count, window_start, window_end FROM clicks WHERE NOT is_late GROUP BY ALL"""


def top_sellers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers by on-time clicks in each window, with their share of the window total."""
    counts = materialize(_compute_on_time_counts(spark, data_dir, BY_SELLER))
    return top_n_with_share(counts, ["window_start"], "seller_id", limit=3)


TOP_SELLERS_PER_WINDOW_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, seller_id) AS INT) AS rank,
       seller_id, count, count / sum(count) OVER (PARTITION BY window_start) AS share
FROM ({ON_TIME_COUNTS_SELECT}) QUALIFY rank <= 3"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived click to a 5-second tumbling window so that counts can be traced back to their clicks."""
    clicks = clicks_from_archive(Dataset(spark, data_dir).click_history())
    return assign_windows(clicks).select(
        *POSITION_SCHEMA.names, "seller_id", "event_ms", "window_start", "window_end"
    )


TUMBLING_WINDOW_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT partition_id, record_offset, seller_id, record_ms AS event_ms, window_start, window_end FROM clicks"""


def configured_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site events per type and hour using the same windowed aggregation as for clicks."""
    return count_table_by_window(
        Dataset(spark, data_dir).events(),
        key="event_type",
        time="ts",
        windows=WindowConfig(HOUR_MS),
    )


CONFIGURED_WINDOW_COUNTS_SQL = f"""
SELECT event_type, count(*) AS count, window_start, window_start + 3600000 AS window_end
FROM (SELECT *, {floor_to_multiple_sql("epoch_us(ts)", 3_600_000_000)} // 1000 AS window_start FROM events)
WHERE event_type IS NOT NULL AND window_start >= 0 GROUP BY ALL"""


def hopping_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived clicks per seller in 30-second hopping windows that advance every 5 seconds."""
    return count_by_window(
        clicks_from_archive(Dataset(spark, data_dir).click_history()), LAST_30_SECONDS
    )


HOPPING_WINDOW_COUNTS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, hop AS window_start, hop + 30000 AS window_end
FROM (SELECT seller_id, window_start - 5000 * unnest(range(6)) AS hop FROM clicks) GROUP BY ALL"""


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller's trailing 5-second count at each archived click to show bursts across window boundaries."""
    return count_by_sliding_window(
        clicks_from_archive(Dataset(spark, data_dir).click_history())
    )


SLIDING_WINDOW_COUNTS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT DISTINCT seller_id,
       count(*) OVER (PARTITION BY seller_id ORDER BY record_ms RANGE 5000 PRECEDING) AS count,
       record_ms - 5000 AS window_start, record_ms AS window_end
FROM clicks"""


def session_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived clicks per seller in session windows with a 30-second inactivity gap."""
    return sessionize_clicks(
        clicks_from_archive(Dataset(spark, data_dir).click_history())
    )


SESSION_WINDOW_COUNTS_SQL = f"WITH {ARCHIVED_CLICKS_CTE} {sessionize_sql('clicks')}"


def seller_clock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time archived clicks using per-seller stream time, so one seller cannot close another's windows."""
    return count_on_time(
        clicks_from_archive(Dataset(spark, data_dir).click_history()),
        clock=SELLER_CLOCK,
    )


SELLER_CLOCK_COUNTS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, count(*) AS count, window_start, window_end
FROM (
    SELECT * FROM clicks
    QUALIFY window_end > max(record_ms) OVER (PARTITION BY seller_id ORDER BY arrival_ms, partition_id, record_offset)
)
GROUP BY ALL"""


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the changelog of running counts for the archive with a 1-second flush interval."""
    return running_updates(
        clicks_from_archive(Dataset(spark, data_dir).click_history())
    )


COUNT_CHANGELOG_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT DISTINCT seller_id, count(*) OVER (PARTITION BY seller_id, window_start ORDER BY commit_ms) AS count,
       window_start, window_end, commit_ms
FROM (SELECT *, {floor_to_multiple_sql("arrival_ms", 1000)} + 1000 AS commit_ms FROM clicks WHERE NOT is_late)"""
