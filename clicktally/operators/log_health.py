"""Health checks for the click log and its archive: volume, skew, invalid records, schema drift and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions import json_text
from clicktally.functions.columns import evaluate_once, coalesce_zero, sum_where
from clicktally.operators.decode import decode_records, is_plain_payload, rejected
from clicktally.schemas import CLICK_SCHEMA, CLICK_PAYLOAD_SCHEMA, POSITION_SCHEMA
from clicktally.sources.workspace import materialize

_STANDARD_PAYLOAD_SHAPE = '{"seller_id":"","ad_id":"","timestamp":0,"page_url":""}'


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return the size, offset range and timestamp range of each topic partition."""
    return records.groupBy("topic", "partition_id").agg(
        F.count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.unix_millis(F.min("record_ts")).alias("min_record_ms"),
        F.unix_millis(F.max("record_ts")).alias("max_record_ms"),
        F.count_if(F.col("record_value").isNull()).alias("null_values"),
        coalesce_zero(F.sum(F.octet_length("record_value"))).alias("value_bytes"),
    )


def measure_partition_skew(records: DataFrame) -> DataFrame:
    """Return each partition's record count relative to the mean, and its most frequent key."""
    has_key = F.col("record_key").isNotNull()
    key_counts = records.groupBy("partition_id", "record_key").count()
    mean_load = records.agg(
        F.try_divide(F.count("*"), F.count_distinct("partition_id"))
    ).scalar()
    top_key = F.min(
        F.when(has_key, F.struct((-F.col("count")).alias("negated"), "record_key"))
    )
    partition_stats = key_counts.groupBy("partition_id").agg(
        F.sum("count").alias("records"),
        sum_where(~has_key, "count").alias("null_keys"),
        F.count("record_key").alias("distinct_keys"),
        top_key["record_key"].alias("top_key"),
        coalesce_zero(-top_key["negated"]).alias("top_key_records"),
    )
    load_ratio = (F.col("records") / mean_load).alias("load_ratio")
    return partition_stats.select(
        "partition_id",
        "records",
        load_ratio,
        "null_keys",
        "distinct_keys",
        "top_key",
        "top_key_records",
    )


def find_first_invalid_records(records: DataFrame) -> DataFrame:
    """Find each partition's first invalid record, and count the records before it and from it onward."""
    first_invalid = F.min(F.struct("record_offset", "reason"))
    invalid_offsets = (
        rejected(decode_records(records, fields=()))
        .groupBy("partition_id")
        .agg(
            first_invalid["record_offset"].alias("bad_offset"),
            first_invalid["reason"].alias("reason"),
        )
    )
    blocked_count = F.count_if(F.col("record_offset") >= F.col("bad_offset"))
    return (
        records.join(F.broadcast(materialize(invalid_offsets)), "partition_id", "left")
        .groupBy("partition_id", "bad_offset", "reason")
        .agg(
            (F.count("*") - blocked_count).alias("clean_records"),
            blocked_count.alias("blocked_records"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile the top-level field names and value types of JSON object payloads, with first and last seen times.

    For duplicate field names, only the last value counts. Payloads are first normalized and grouped
    by shape. Producers emit few distinct shapes, and each is parsed only once.
    """
    value = F.col("record_value")
    has_standard_shape = is_plain_payload(value) & ~value.cast("string").contains(
        '":null'
    )
    payload_shape = F.when(has_standard_shape, _STANDARD_PAYLOAD_SHAPE).otherwise(
        json_text.normalize_scalars(json_text.decode_utf8(value))
    )
    agg_exprs = [
        F.sum("records").alias("records"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    ]
    record_ms = F.unix_millis("record_ts")
    shapes = (
        records.withColumns(
            {"records": F.lit(1), "first_ms": record_ms, "last_ms": record_ms}
        )
        .groupBy(payload_shape.alias("shape"))
        .agg(*agg_exprs)
    )
    index, name = F.col("index"), F.col("field_name")
    later_names = F.slice("members.name", index + 2, F.size("members"))
    return (
        shapes.select(
            "*",
            evaluate_once(
                members=json_text.parse_members(json_text.tag_scalars(F.col("shape")))
            ),
        )
        .select("*", F.posexplode("members").alias("index", "member"))
        .withColumns(
            {"field_name": F.col("member.name"), "token": F.col("member.token")}
        )
        .filter(~F.array_contains(later_names, name))
        .groupBy("field_name", json_text.token_kind(F.col("token")).alias("kind"))
        .agg(*agg_exprs)
        .withColumn("known", name.isin(CLICK_PAYLOAD_SCHEMA.names))
    )


def drop_copies(history: DataFrame) -> DataFrame:
    """Deduplicate archived clicks, keeping the earliest arrival and counting the duplicates dropped.

    ``resent`` counts duplicates written to a different log position by a producer retry, and
    ``redelivered`` counts repeated deliveries from the same position.
    """
    dedup_keys = ["record_ts", *CLICK_SCHEMA.names]
    delivery_cols = ["arrival_ts", *POSITION_SCHEMA.names, "record_key"]
    delivery_counts = history.groupBy(*dedup_keys, *delivery_cols).count()
    deduplicated = delivery_counts.groupBy(*dedup_keys).agg(
        F.min(F.struct(*delivery_cols)).alias("first"),
        (F.count("*") - 1).alias("resent"),
        F.sum(F.col("count") - 1).alias("redelivered"),
    )
    return deduplicated.select("*", "first.*").select(
        *history.columns, "resent", "redelivered"
    )
