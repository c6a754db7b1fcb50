"""Queries that format and publish clicks and counts as JSON records or human-readable text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions import formats
from clicktally.operators.clicks import clicks_from_archive
from clicktally.operators.codec import decode_rows, encode_counts
from clicktally.operators.decode import fail_on_rejected
from clicktally.operators.lateness import count_on_time
from clicktally.plans.publishing import (
    RECEIPT_SCHEMA,
    SELLER_HOUR_SCHEMA,
    send_clicks,
    send_counts,
    send_seller_hours,
    send_with_receipts,
    write_report,
)
from clicktally.queries import sql_views
from clicktally.schemas import CLICK_SCHEMA, COUNT_RECORD_SCHEMA, POSITION_SCHEMA
from clicktally.sources.batches import BatchTable
from clicktally.sources.dataset import Dataset
from clicktally.sources.logs import FolderLog
from clicktally.sources.workspace import create_workspace


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a click log as JSON keyed by seller, and return the records written."""
    target = FolderLog(spark, f"{create_workspace(spark)}/clicks")
    send_clicks(Dataset(spark, data_dir).click_outbox(), target)
    return target.read().select("record_key", F.col("record_value").cast("string"))


PUBLISH_CLICKS_SQL = """
SELECT seller_id AS record_key,
       CASE WHEN coalesce(seller_id, ad_id, page_url) IS NOT NULL OR payload_ts_ms IS NOT NULL THEN CAST(json_object(
           'seller_id', seller_id, 'ad_id', ad_id, 'timestamp', coalesce(payload_ts_ms, 0), 'page_url', page_url
       ) AS VARCHAR) END AS record_value
FROM click_outbox"""


def delivery_receipts(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Publish the outbox in batches, and return each click's receipt joined to the log on partition and offset."""
    work_dir = create_workspace(spark)
    outbox = Dataset(spark, data_dir).click_outbox()
    target = FolderLog(spark, f"{work_dir}/clicks")
    receipts = BatchTable(spark, f"{work_dir}/receipts", RECEIPT_SCHEMA)
    for batch_number in range(1, num_batches + 1):
        batch = outbox.filter(
            F.pmod(F.xxhash64(*CLICK_SCHEMA.names), F.lit(num_batches))
            == batch_number - 1
        )
        send_with_receipts(batch, target, receipts, batch_number)
    receipts_with_records = receipts.read().join(
        target.read(), POSITION_SCHEMA.names, "left"
    )
    return receipts_with_records.select(
        *RECEIPT_SCHEMA.names, "record_key", F.col("record_value").cast("string")
    )


def publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored counts to a count log, to feed or reseed consumers, and return the records written."""
    target = FolderLog(spark, f"{create_workspace(spark)}/counts", COUNT_RECORD_SCHEMA)
    send_counts(Dataset(spark, data_dir).stored_counts(), target)
    return target.read().select("record_key", "record_value")


PUBLISH_COUNTS_SQL = f"""
SELECT seller_id || '@' || window_start AS record_key, {sql_views.count_json_sql("click_count")} AS record_value
FROM stored_counts"""


def format_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the archive's on-time counts as the final record a counter would publish for each window."""
    return encode_counts(
        count_on_time(clicks_from_archive(Dataset(spark, data_dir).click_history()))
    )


FORMAT_COUNT_RECORDS_SQL = f"""WITH {sql_views.ARCHIVED_CLICKS_CTE}
SELECT seller_id || '@' || window_start AS record_key, {sql_views.count_json_sql()} AS record_value
FROM ({sql_views.ON_TIME_COUNTS_SELECT})"""


def window_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count log record key for each stored count."""
    counts = Dataset(spark, data_dir).stored_counts()
    return counts.select(
        "seller_id", "window_start", formats.window_key().alias("record_key")
    )


WINDOW_KEY_SQL = "SELECT seller_id, window_start, seller_id || '@' || window_start AS record_key FROM stored_counts"


def count_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored count as JSON, flagging values that differ from the legacy counter's unescaped output."""
    value = formats.format_count_value()
    needs_escaping = formats.needs_escaping("seller_id")
    counts = Dataset(spark, data_dir).stored_counts()
    return counts.select(
        "seller_id",
        "window_start",
        value.alias("record_value"),
        needs_escaping.alias("needs_escaping"),
    )


COUNT_JSON_SQL = rf"""
SELECT seller_id, window_start, {sql_views.count_json_sql("click_count")} AS record_value,
       regexp_matches(seller_id, '["\\\x00-\x1f]') AS needs_escaping
FROM stored_counts"""


def nested_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts as one nested JSON record per seller and hour, then read the records back and decode them."""
    target = FolderLog(spark, f"{create_workspace(spark)}/hours", COUNT_RECORD_SCHEMA)
    send_seller_hours(Dataset(spark, data_dir).stored_counts(), target)
    total = F.aggregate(
        "windows.count", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return fail_on_rejected(decode_rows(target.read(), SELLER_HOUR_SCHEMA)).select(
        "seller_id",
        "hour_start",
        "record_value",
        F.size("windows").cast("long").alias("windows"),
        total.alias("total"),
    )


NESTED_JSON_ROUND_TRIP_SQL = f"""
SELECT seller_id, hour_start,
       CAST(json_object(
           'seller_id', seller_id, 'hour_start', hour_start,
           'windows', list({{'window_start': window_start, 'count': click_count}} ORDER BY window_start)
       ) AS VARCHAR) AS record_value,
       count(*) AS windows, CAST(sum(click_count) AS BIGINT) AS total
FROM (SELECT *, {sql_views.floor_to_multiple_sql("window_start", 3_600_000)} AS hour_start FROM stored_counts)
GROUP BY seller_id, hour_start"""


def count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored counts as a text report, and return the report line for each window."""
    counts = Dataset(spark, data_dir).stored_counts()
    write_report(counts, f"{create_workspace(spark)}/report")
    return counts.select(
        "seller_id", "window_start", formats.format_report_line().alias("line")
    )


COUNT_REPORT_SQL = """
SELECT seller_id, window_start,
       '[AGGREGATION] Seller: ' || seller_id || ' | Count: ' || click_count || ' | Window: '
       || replace(strftime(make_timestamp(window_start * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '') || ' to '
       || replace(strftime(make_timestamp(window_end * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '') AS line
FROM stored_counts"""


def describe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each outbox click as a display string for logging and debugging."""
    return (
        Dataset(spark, data_dir)
        .click_outbox()
        .select("seller_id", formats.format_click_description().alias("description"))
    )


DESCRIBE_CLICKS_SQL = """
SELECT seller_id,
       printf('AdClick{sellerId=''%s'', adId=''%s'', timestamp=%d, pageUrl=''%s''}', coalesce(seller_id, 'null'),
              coalesce(ad_id, 'null'), coalesce(payload_ts_ms, 0), coalesce(page_url, 'null')) AS description
FROM click_outbox"""
