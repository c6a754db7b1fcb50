"""Queries that read, validate and decode the raw click log."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions.times import floor_to
from clicktally.operators.clicks import decode_events, rekey, with_seller
from clicktally.operators.decode import BadRecordError, filter_valid, decode_records
from clicktally.operators.log_health import (
    find_first_invalid_records,
    summarize_partitions,
)
from clicktally.operators.windows import DEFAULT_WINDOW_MS, assign_windows
from clicktally.plans.ingest import (
    open_click_table,
    ingest,
    recover_unknown_field_records,
)
from clicktally.queries.sql_views import DECODED_CTE, floor_to_multiple_sql
from clicktally.schemas import (
    CLICK_RECORD_SCHEMA,
    DECODED_CLICK_SCHEMA,
    POSITION_SCHEMA,
)
from clicktally.sources.batches import BatchTable, Quarantine
from clicktally.sources.dataset import Dataset
from clicktally.sources.replay import Replay
from clicktally.sources.workspace import create_workspace
from clicktally.streaming.intake import start_ingest, start_landing
from clicktally.streaming.running import AVAILABLE_NOW, AS_FAST_AS_POSSIBLE

logger = logging.getLogger(__name__)

_CLICK_COLUMNS = ", ".join(DECODED_CLICK_SCHEMA.names)


def _run_ingest(spark: SparkSession, data_dir: str) -> tuple[BatchTable, Quarantine]:
    work_dir = create_workspace(spark)
    click_table = open_click_table(spark, f"{work_dir}/clicks")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    ingest(
        Dataset(spark, data_dir).click_log().read_for_decoding(),
        click_table,
        "initial",
        quarantine,
    )
    return click_table, quarantine


def click_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw click log into a landing directory and summarize the landed records per partition."""
    work_dir = create_workspace(spark)
    source = Dataset(spark, data_dir).click_log(in_any_order=True)
    start_landing(
        source, f"{work_dir}/landed", f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return summarize_partitions(
        spark.read.schema(CLICK_RECORD_SCHEMA).parquet(f"{work_dir}/landed")
    )


CLICK_STREAM_SCAN_SQL = """
SELECT topic, partition_id, count(*) AS records, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       min(epoch_ms(record_ts)) AS min_record_ms, max(epoch_ms(record_ts)) AS max_record_ms,
       count(*) - count(record_value) AS null_values,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes
FROM click_records GROUP BY ALL"""


def decode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log, quarantining invalid records, and return the typed click table."""
    click_table, _ = _run_ingest(spark, data_dir)
    return click_table.read()


DECODE_CLICKS_SQL = (
    f"WITH {DECODED_CTE} SELECT {_CLICK_COLUMNS} FROM decoded WHERE reason IS NULL"
)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log and return each quarantined record unchanged, with its log position and rejection reason."""
    _, quarantine = _run_ingest(spark, data_dir)
    return quarantine.read().select(
        *POSITION_SCHEMA.names, "reason", "record_key", "record_value"
    )


QUARANTINE_BAD_RECORDS_SQL = f"""WITH {DECODED_CTE}
SELECT partition_id, record_offset, reason, record_key, record_value FROM decoded WHERE reason IS NOT NULL"""


def replay_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess records quarantined only for unknown fields into the click table and return them."""
    click_table, quarantine = _run_ingest(spark, data_dir)
    return recover_unknown_field_records(quarantine, click_table)


REPLAY_QUARANTINED_RECORDS_SQL = f"""WITH {DECODED_CTE}
SELECT {_CLICK_COLUMNS} FROM decoded WHERE reason = 'unknown_field' AND NOT has_wrong_type AND record_ms >= 0"""


def halt_on_bad_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fail-fast ingestion and report the first invalid record blocking each partition."""
    work_dir = create_workspace(spark)
    source = Dataset(spark, data_dir).click_log()
    replay = Replay.by_offset(source)
    click_table = open_click_table(spark, f"{work_dir}/clicks")
    try:
        replay.play(
            start_ingest(
                replay.log,
                click_table,
                f"{work_dir}/checkpoint",
                trigger=AS_FAST_AS_POSSIBLE,
            )
        )
    except StreamingQueryException as exc:
        cause = BadRecordError.behind(exc)
        if cause is None:
            raise
        logger.warning("The strict ingest stopped: %s", cause)
    return find_first_invalid_records(source.read())


HALT_ON_BAD_RECORD_SQL = f"""WITH {DECODED_CTE},
blockages AS (
    SELECT partition_id, min(record_offset) AS bad_offset, arg_min(reason, record_offset) AS reason
    FROM decoded WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT partition_id, bad_offset, reason,
       count(*) FILTER (bad_offset IS NULL OR record_offset < bad_offset) AS clean_records,
       count(*) FILTER (record_offset >= bad_offset) AS blocked_records
FROM click_records LEFT JOIN blockages USING (partition_id) GROUP BY ALL"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded click's event time and window, plus the window derived from its payload timestamp."""
    events = filter_valid(
        decode_events(
            Dataset(spark, data_dir).click_log().read_for_decoding(), ["payload_ts_ms"]
        )
    )
    payload_window_start = F.when(
        F.col("payload_ts_ms") >= 0, floor_to("payload_ts_ms", DEFAULT_WINDOW_MS)
    )
    return assign_windows(events).select(
        *POSITION_SCHEMA.names,
        "event_ms",
        "window_start",
        "window_end",
        payload_window_start.alias("payload_window_start"),
    )


ASSIGN_EVENT_TIME_SQL = f"""WITH {DECODED_CTE}
SELECT partition_id, record_offset, record_ms AS event_ms,
       {floor_to_multiple_sql("record_ms", 5000)} AS window_start, window_start + 5000 AS window_end,
       CASE WHEN payload_ts_ms >= 0 THEN {floor_to_multiple_sql("payload_ts_ms", 5000)} END AS payload_window_start
FROM decoded WHERE reason IS NULL"""


def drop_null_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded clicks with a non-null seller ID. Only these can be counted or advance stream time."""
    decoded = decode_records(Dataset(spark, data_dir).click_log().read_for_decoding())
    return with_seller(filter_valid(decoded)).select(*DECODED_CLICK_SCHEMA.names)


DROP_NULL_SELLERS_SQL = f"{DECODE_CLICKS_SQL} AND seller_id IS NOT NULL"


def rekey_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each archived click by the seller ID in its payload and report whether the original key matched."""
    return rekey(Dataset(spark, data_dir).click_history()).select(
        *POSITION_SCHEMA.names, "old_key", "new_key", "key_state"
    )


REKEY_BY_SELLER_SQL = """
SELECT partition_id, record_offset, record_key AS old_key, seller_id AS new_key,
       CASE WHEN record_key IS NULL THEN 'missing' WHEN record_key = seller_id THEN 'same' ELSE 'wrong' END AS key_state
FROM click_history WHERE seller_id IS NOT NULL"""
