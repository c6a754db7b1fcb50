"""Jobs that export typed rows as JSON records and reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clicktally.functions.formats import format_report_line
from clicktally.functions.times import HOUR_MS, floor_to
from clicktally.operators.codec import encode_clicks, encode_counts, encode_rows
from clicktally.schemas import INT, LONG, POSITION_SCHEMA, STRING, build_schema
from clicktally.sources.batches import BatchTable
from clicktally.sources.logs import FolderLog, Log

logger = logging.getLogger(__name__)

RECEIPT_SCHEMA = build_schema(
    build_schema(seller_id=STRING, send_no=INT), POSITION_SCHEMA
)
SELLER_HOUR_SCHEMA = build_schema(
    seller_id=STRING,
    hour_start=LONG,
    windows=ArrayType(build_schema(window_start=LONG, count=LONG)),
)


def send_clicks(
    clicks: DataFrame, target: Log, label: str | None = None
) -> DataFrame | None:
    """Publish typed clicks, keyed by seller. Return the written records if the target log reports them."""
    return target.append(encode_clicks(clicks), label)


def send_with_receipts(
    clicks: DataFrame, target: Log, receipts: BatchTable, send_no: int
) -> None:
    """Publish typed clicks, append a ``RECEIPT_SCHEMA`` row for each written record and log a summary.

    ``send_no`` is the idempotency key for a send to this log. Retrying with it duplicates neither records nor receipts.
    """
    if not isinstance(target, FolderLog):
        raise ValueError(
            "receipts need a folder log, since Spark's connector does not say where a topic put a record"
        )
    label = f"send-{send_no:010d}"
    sent_records = send_clicks(clicks, target, label)
    receipts.append(
        sent_records.withColumns(
            {"seller_id": F.col("record_key"), "send_no": F.lit(send_no)}
        ),
        label,
    )
    log_send_summary(sent_records, f"Send {send_no}")


def log_send_summary(sent_records: DataFrame, name: str = "The send") -> None:
    """Log the number of records sent and their offset range in each partition."""
    aggregations = [
        F.count("*").alias("records"),
        F.min("record_offset"),
        F.max("record_offset"),
    ]
    partition_stats = sorted(
        sent_records.groupBy("partition_id").agg(*aggregations).collect()
    )
    offset_ranges = [
        "partition {}: {} at offsets {} to {}".format(*stats)
        for stats in partition_stats
    ]
    logger.info(
        "%s wrote %d records (%s)",
        name,
        sum(row.records for row in partition_stats),
        "; ".join(offset_ranges),
    )


def send_counts(counts: DataFrame, target: Log, label: str | None = None) -> None:
    """Publish window counts, keyed by seller and window start."""
    target.append(encode_counts(counts), label)


def send_seller_hours(counts: DataFrame, target: Log, label: str | None = None) -> None:
    """Publish window counts as one ``SELLER_HOUR_SCHEMA`` record per seller and UTC hour, keyed by seller."""
    seller_hours = counts.groupBy(
        "seller_id", floor_to("window_start", HOUR_MS).alias("hour_start")
    ).agg(
        F.sort_array(F.collect_list(F.struct("window_start", "count"))).alias("windows")
    )
    target.append(
        encode_rows(seller_hours, SELLER_HOUR_SCHEMA, F.col("seller_id")), label
    )


def write_report(counts: DataFrame, output: str) -> None:
    """Write one human-readable line per window count to the new directory ``output``."""
    counts.select(format_report_line()).write.text(output)
