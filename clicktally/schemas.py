"""Explicit schemas. Logs and tables are always read with one of these, never with schema inference.

Columns named ``*_ms`` or ``window_*`` hold epoch milliseconds.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSITION_SCHEMA = build_schema(partition_id=LONG, record_offset=LONG)

_ENVELOPE_SCHEMA = build_schema(
    POSITION_SCHEMA, record_ts=TIMESTAMP, topic=STRING, record_key=STRING
)
CLICK_RECORD_SCHEMA = build_schema(_ENVELOPE_SCHEMA, record_value=BINARY)
COUNT_RECORD_SCHEMA = build_schema(_ENVELOPE_SCHEMA, record_value=STRING)

# JSON payloads of the click and count logs, with fields in serialization order.
CLICK_PAYLOAD_SCHEMA = build_schema(
    seller_id=STRING, ad_id=STRING, timestamp=LONG, page_url=STRING
)
WINDOW_COUNT_SCHEMA = build_schema(
    seller_id=STRING, count=LONG, window_start=LONG, window_end=LONG
)

CLICK_SCHEMA = build_schema(
    seller_id=STRING, ad_id=STRING, payload_ts_ms=LONG, page_url=STRING
)
DECODED_CLICK_SCHEMA = build_schema(
    POSITION_SCHEMA, build_schema(record_ms=LONG), CLICK_SCHEMA
)
ARCHIVED_CLICK_SCHEMA = build_schema(
    POSITION_SCHEMA,
    build_schema(record_ts=TIMESTAMP, arrival_ts=TIMESTAMP, record_key=STRING),
    CLICK_SCHEMA,
)

STORED_COUNT_SCHEMA = build_schema(
    seller_id=STRING, window_start=LONG, window_end=LONG, click_count=LONG
)
COUNT_LOOKUP_SCHEMA = build_schema(
    lookup_id=LONG, seller_id=STRING, from_ms=LONG, to_ms=LONG, asked_ts=TIMESTAMP
)

NEXT_OFFSET_SCHEMA = build_schema(partition_id=LONG, next_offset=LONG)
OFFSET_COMMIT_SCHEMA = build_schema(
    build_schema(group_name=STRING), NEXT_OFFSET_SCHEMA, commit_ts=TIMESTAMP
)
