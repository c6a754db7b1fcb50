"""Conversion of decoded or archived records to *clicks*, the input to all count aggregations.

A click has a seller, an ``event_ms`` used for window assignment, and ``copies``: the number of
duplicate records it represents.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.decode import filter_valid, decode_records
from clicktally.schemas import CLICK_SCHEMA, POSITION_SCHEMA


class TimeSource(StrEnum):
    """The timestamp used as a click's event time for window assignment."""

    RECORD = "record"
    PAYLOAD = "payload"


def decode_events(
    records: DataFrame,
    fields: Sequence[str] = ("seller_id",),
    time: TimeSource = TimeSource.RECORD,
    key: Column | None = None,
) -> DataFrame:
    """Decode ``fields`` from raw records and add ``event_ms``. Records with a negative event time are rejected.

    ``key`` is an optional grouping expression over ``record_key`` and the click fields. It replaces ``seller_id``
    here and in all downstream counts; the original value is kept as ``payload_seller_id``.

    Only rejected rows keep their raw key and value, so the result is small enough to cache.
    """
    use_payload_time = TimeSource(time) is TimeSource.PAYLOAD
    event_ms = F.col("payload_ts_ms" if use_payload_time else "record_ms")
    reason = F.coalesce("reason", F.when(event_ms < 0, "negative_time"))
    raw_cols = {
        name: F.when(reason.isNotNull(), F.col(name))
        for name in ("topic", "record_key", "record_value")
    }
    required_fields = [*fields, "payload_ts_ms"] if use_payload_time else fields
    if key is None:
        decoded = decode_records(records, required_fields)
    else:
        group_key = F.when(reason.isNull(), key.cast("string"))
        decoded = decode_records(records).withColumns(
            {"payload_seller_id": F.col("seller_id"), "seller_id": group_key}
        )
        decoded = decoded.drop(
            *[name for name in CLICK_SCHEMA.names if name not in required_fields]
        )
    return decoded.withColumns({"event_ms": event_ms, "reason": reason, **raw_cols})


def with_seller(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``seller_id``. An empty string is a valid ID."""
    return df.filter(F.col("seller_id").isNotNull())


def clicks_from_events(events: DataFrame) -> DataFrame:
    """Extract valid clicks from the output of ``decode_events``."""
    clicks = with_seller(filter_valid(events)).drop(
        "record_ts", "record_ms", "topic", "record_key", "record_value"
    )
    return clicks.withColumn("copies", F.lit(1))


def clicks_from_archive(archive: DataFrame) -> DataFrame:
    """Extract clicks from the typed archive, using the record timestamp as event time."""
    time_cols = {
        "event_ms": F.unix_millis("record_ts"),
        "arrival_ms": F.unix_millis("arrival_ts"),
    }
    return with_seller(archive).withColumns({**time_cols, "copies": F.lit(1)})


def deduplicate_by_offset(clicks: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by partition and offset, summing ``copies``, so a heavily duplicated record is sorted only once."""
    return clicks.groupBy(
        *POSITION_SCHEMA.names, "seller_id", "event_ms", *extra_cols
    ).agg(F.sum("copies").alias("copies"))


def rekey(df: DataFrame, key: Column | str = "seller_id") -> DataFrame:
    """Replace ``record_key`` with ``key`` and drop rows where the new key is null.

    The result has ``old_key``, ``new_key`` and ``key_state``, which indicates whether the old key was the
    ``same``, ``missing`` or ``wrong``.
    """
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    return (
        df.withColumn(
            "new_key", (F.col(key) if isinstance(key, str) else key).cast("string")
        )
        .withColumnRenamed("record_key", "old_key")
        .filter(new_key.isNotNull())
        .withColumn(
            "key_state",
            F.when(old_key.isNull(), "missing")
            .when(old_key == new_key, "same")
            .otherwise("wrong"),
        )
    )
