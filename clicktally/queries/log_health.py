"""Health checks and maintenance for the click log, its archive and its consumer groups."""

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators.log_health import (
    drop_copies,
    measure_partition_skew,
    profile_fields,
)
from clicktally.operators.offsets import find_gaps, compute_consumer_lag
from clicktally.plans.archiving import archive_consumed_records
from clicktally.plans.ingest import open_click_table
from clicktally.queries.sql_views import COMMITS_CTE, DECODED_CTE
from clicktally.schemas import POSITION_SCHEMA
from clicktally.sources.batches import Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import FolderLog
from clicktally.sources.tables import write_table
from clicktally.sources.workspace import create_workspace


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew in the click log and the most frequent key in each partition."""
    return measure_partition_skew(Dataset(spark, data_dir).click_log().read())


PARTITION_SKEW_REPORT_SQL = """
SELECT partition_id, CAST(sum(n) AS BIGINT) AS records, sum(n) / avg(sum(n)) OVER () AS load_ratio,
       coalesce(max(n) FILTER (record_key IS NULL), 0) AS null_keys, count(record_key) AS distinct_keys,
       first(record_key ORDER BY n DESC, record_key) FILTER (record_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM (SELECT partition_id, record_key, count(*) AS n FROM click_records GROUP BY ALL) GROUP BY partition_id"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types that producers send, to detect schema drift."""
    return profile_fields(Dataset(spark, data_dir).click_log().read())


PAYLOAD_FIELD_PROFILE_SQL = f"""WITH {DECODED_CTE}
SELECT field_name,
       CASE source[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
                      WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS kind,
       count(*) AS records, min(record_ms) AS first_ms, max(record_ms) AS last_ms,
       field_name IN ('seller_id', 'ad_id', 'timestamp', 'page_url') AS known
FROM members GROUP BY ALL"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on the click log, which is the backlog to process after a restart."""
    dataset = Dataset(spark, data_dir)
    return compute_consumer_lag(dataset.click_log().read(), dataset.offset_commits())


CONSUMER_LAG_SQL = f"""WITH {COMMITS_CTE},
pairs AS (
    SELECT unnest((SELECT list(DISTINCT group_name) FROM commits)) AS group_name, partition_id
    FROM (SELECT DISTINCT partition_id FROM click_records)
    UNION SELECT group_name, partition_id FROM commits
)
SELECT p.group_name, p.partition_id, next_offset, count(record_offset) AS unread_records,
       max(record_ms) FILTER (record_ms >= 0) - min(record_ms) FILTER (record_ms >= 0) AS lag_ms
FROM (SELECT * FROM pairs LEFT JOIN commits USING (group_name, partition_id)) p
LEFT JOIN (SELECT *, epoch_ms(record_ts) AS record_ms FROM click_records) r
  ON r.partition_id = p.partition_id AND record_offset >= coalesce(next_offset, -9223372036854775807)
GROUP BY ALL"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the click archive."""
    return find_gaps(Dataset(spark, data_dir).click_history())


OFFSET_GAPS_SQL = """
SELECT partition_id, lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing
FROM click_history QUALIFY missing > 0"""


def drop_resent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated archive, and return each click's duplicate counts from retries and redelivery."""
    deduplicated = write_table(
        drop_copies(Dataset(spark, data_dir).click_history()),
        f"{create_workspace(spark)}/archive",
    )
    return deduplicated.select(
        *POSITION_SCHEMA.names, "seller_id", "resent", "redelivered"
    )


DROP_RESENT_CLICKS_SQL = """
SELECT first(partition_id ORDER BY arrival_ts, partition_id, record_offset) AS partition_id,
       first(record_offset ORDER BY arrival_ts, partition_id, record_offset) AS record_offset, seller_id,
       count(DISTINCT (partition_id, record_offset)) - 1 AS resent, count(*) - resent - 1 AS redelivered
FROM click_history GROUP BY record_ts, seller_id, ad_id, payload_ts_ms, page_url"""


def archive_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records consumed by every group from a copy of the click log, and return record counts by outcome."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_workspace(spark)
    log = FolderLog(spark, f"{work_dir}/log")
    log.forward(dataset.click_log().read_for_decoding(), "copy")
    outputs = open_click_table(spark, f"{work_dir}/archive"), Quarantine(
        spark, f"{work_dir}/quarantine"
    )
    return archive_consumed_records(log, dataset.offset_commits(), *outputs)


ARCHIVE_CLICK_LOG_SQL = f"""WITH {DECODED_CTE},{COMMITS_CTE},
cuts AS (
    SELECT partition_id, min(next_offset) AS cut_offset FROM commits GROUP BY ALL
    HAVING count(next_offset) = (SELECT count(DISTINCT group_name) FROM offset_commits)
),
placed AS (
    SELECT *, coalesce(record_offset < cut_offset, false) AS leaves FROM decoded LEFT JOIN cuts USING (partition_id)
)
SELECT partition_id, cut_offset, count(*) FILTER (leaves AND reason IS NULL) AS archived,
       count(reason) FILTER (leaves) AS quarantined, count(*) FILTER (NOT leaves) AS kept,
       min(record_offset) FILTER (NOT leaves) AS first_kept_offset
FROM placed GROUP BY ALL"""
