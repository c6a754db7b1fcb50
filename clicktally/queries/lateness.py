"""Late click detection, impact and root cause queries."""

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.clicks import (
    clicks_from_archive,
    deduplicate_by_offset,
    decode_events,
)
from clicktally.operators.losses import (
    count_record_outcomes,
    attribute_late_clicks,
    loss_by_seller,
    sweep_grace,
)
from clicktally.operators.traffic import time_source_differences
from clicktally.plans.counting import split_by_lateness
from clicktally.queries.sql_views import (
    ARCHIVED_CLICKS_CTE,
    LOGGED_CLICKS_CTE,
    floor_to_multiple_sql,
)
from clicktally.schemas import POSITION_SCHEMA
from clicktally.sources.dataset import Dataset
from clicktally.sources.workspace import materialize, create_workspace

CANDIDATE_GRACE_PERIODS_MS = [
    0,
    1_000,
    5_000,
    10_000,
    30_000,
    60_000,
    300_000,
    3_600_000,
]


def _load_archived_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks_from_archive(Dataset(spark, data_dir).click_history())


def drop_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write on-time and late archived clicks separately, and return both with their partition's stream time."""
    return split_by_lateness(
        _load_archived_clicks(spark, data_dir), f"{create_workspace(spark)}/clicks"
    )


DROP_LATE_CLICKS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT partition_id, record_offset, seller_id, record_ms, window_end, stream_time_ms, is_late FROM clicks"""


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late click loss for each of eight grace periods, from zero to one hour."""
    return sweep_grace(
        materialize(deduplicate_by_offset(_load_archived_clicks(spark, data_dir))),
        CANDIDATE_GRACE_PERIODS_MS,
    )


GRACE_PERIOD_SWEEP_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT grace_ms, count(seller_id) AS late_clicks,
       count(DISTINCT (seller_id, window_start)) FILTER (seller_id IS NOT NULL) AS short_windows,
       count(seller_id) / (SELECT greatest(count(*), 1) FROM clicks) AS late_share
FROM (SELECT CAST(unnest({CANDIDATE_GRACE_PERIODS_MS}) AS BIGINT) AS grace_ms)
LEFT JOIN clicks ON stream_time_ms - window_end >= grace_ms
GROUP BY grace_ms"""


def late_loss_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each seller's click loss with no grace period, and how much other sellers in the partition caused."""
    return loss_by_seller(_load_archived_clicks(spark, data_dir))


LATE_LOSS_BY_SELLER_SQL = f"""WITH {ARCHIVED_CLICKS_CTE}
SELECT seller_id, count(*) AS total_clicks, count(*) FILTER (is_late) AS late_clicks,
       late_clicks / total_clicks AS late_share,
       count(*) FILTER (is_late AND own_time_ms < window_end) AS closed_by_others,
       count(DISTINCT window_start) - count(DISTINCT window_start) FILTER (NOT is_late) AS lost_windows
FROM (
    SELECT *, max(record_ms) OVER (PARTITION BY partition_id, seller_id ORDER BY record_offset) AS own_time_ms
    FROM clicks
)
GROUP BY seller_id"""


def clock_jump_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated clicks that advanced a partition's stream time, and count the late clicks each caused."""
    return attribute_late_clicks(
        materialize(
            deduplicate_by_offset(_load_archived_clicks(spark, data_dir), "arrival_ms")
        )
    )


CLOCK_JUMP_CULPRITS_SQL = f"""WITH {ARCHIVED_CLICKS_CTE},
setters AS (
    SELECT * FROM clicks QUALIFY row_number() OVER (PARTITION BY partition_id, record_ms ORDER BY record_offset) = 1
)
SELECT s.partition_id, s.record_offset, s.seller_id, s.record_ms - s.arrival_ms AS ahead_ms,
       count(*) AS late_clicks, count(DISTINCT c.seller_id) AS sellers_hit
FROM setters s JOIN clicks c ON c.partition_id = s.partition_id AND c.stream_time_ms = s.record_ms
WHERE c.is_late AND s.record_ms > s.arrival_ms GROUP BY ALL"""


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per partition by outcome: rejected, missing seller, late or counted."""
    events = decode_events(Dataset(spark, data_dir).click_log().read_for_decoding())
    return count_record_outcomes(
        materialize(
            events.select(*POSITION_SCHEMA.names, "seller_id", "event_ms", "reason")
        )
    )


RECORD_ACCOUNTING_SQL = f"""WITH {LOGGED_CLICKS_CTE}
SELECT partition_id, count(*) AS records, count(d.reason) AS rejected,
       count(*) FILTER (d.reason IS NULL AND d.seller_id IS NULL) AS no_seller,
       count(*) FILTER (is_late) AS late, count(*) FILTER (NOT is_late) AS counted
FROM decoded d LEFT JOIN clicks USING (partition_id, record_offset) GROUP BY ALL"""


def compare_time_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window counts that differ when event time is the payload timestamp, not the record timestamp."""
    return time_source_differences(_load_archived_clicks(spark, data_dir))


COMPARE_TIME_SOURCES_SQL = f"""WITH {ARCHIVED_CLICKS_CTE},
by_record AS (SELECT seller_id, window_start, count(*) AS n FROM clicks GROUP BY ALL),
by_payload AS (
    SELECT seller_id, {floor_to_multiple_sql("payload_ts_ms", 5000)} AS window_start, count(*) AS n
    FROM clicks WHERE payload_ts_ms >= 0 GROUP BY ALL
)
SELECT seller_id, window_start, coalesce(r.n, 0) AS record_count, coalesce(p.n, 0) AS payload_count
FROM by_record r FULL JOIN by_payload p USING (seller_id, window_start) WHERE r.n IS DISTINCT FROM p.n"""
