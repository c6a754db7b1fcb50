"""Serialization of typed rows to and from keyed JSON records."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from clicktally.functions import json_text
from clicktally.functions.columns import evaluate_once, coalesce_zero
from clicktally.functions.formats import format_count_value, json_value, window_key
from clicktally.schemas import CLICK_SCHEMA, CLICK_PAYLOAD_SCHEMA


def encode_rows(df: DataFrame, schema: StructType, key: Column) -> DataFrame:
    """Serialize rows to records whose value is a JSON object of the columns in ``schema``, which may be nested."""
    conformed = df.withColumn("record_key", key).to(
        StructType([*schema]).add("record_key", "string")
    )
    return conformed.select("record_key", json_value(schema).alias("record_value"))


def encode_counts(counts: DataFrame) -> DataFrame:
    """Serialize counts to records keyed by seller and window start."""
    return counts.select(
        window_key().alias("record_key"), format_count_value().alias("record_value")
    )


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Serialize clicks to records keyed by seller. A null timestamp becomes 0; an all-null click gets a null value."""
    has_data = reduce(or_, [F.col(name).isNotNull() for name in CLICK_SCHEMA.names])
    return clicks.withColumn("timestamp", coalesce_zero("payload_ts_ms")).select(
        F.col("seller_id").alias("record_key"),
        F.when(has_data, json_value(CLICK_PAYLOAD_SCHEMA)).alias("record_value"),
    )


def decode_rows(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record's JSON value, adding the fields of ``schema`` and a rejection ``reason``.

    ``reason`` is null for a record that matches the schema. Otherwise it is ``null_record``, ``malformed``,
    ``not_object``, ``unknown_field`` for a field at any depth that is not in the schema, or ``wrong_type``,
    which includes an object or array in a string field. For duplicate JSON keys, the last value is used.
    """
    value = F.col("record_value")
    text = F.col("_text")
    parsed = F.col("_parsed")
    is_parsed = json_text.is_parsed(parsed)
    is_object = json_text.is_parsed(json_text.parse_object(text, StructType()))
    reason = (
        F.when(~(is_parsed | is_object), json_text.object_rejection_reason(value))
        .when(
            reduce(
                or_,
                _build_nested_conditions(
                    F.col("_tagged"), schema, StructType, _has_unknown_field
                ),
            ),
            "unknown_field",
        )
        .when(
            reduce(
                or_,
                _build_nested_conditions(
                    F.col("_tagged"), schema, StringType, _is_nested
                ),
                ~is_parsed,
            ),
            "wrong_type",
        )
    )
    return (
        records.withColumn("_text", json_text.decode_utf8(value))
        .withColumns(
            {
                "_parsed": json_text.parse_object(text, schema),
                "_tagged": json_text.tag_scalars(text),
            }
        )
        .select(
            *records.columns,
            evaluate_once(
                **{name: parsed[name] for name in schema.names}, reason=reason
            )
        )
    )


def _has_unknown_field(token: Column, kind: StructType) -> Column:
    return F.size(F.array_except(F.json_object_keys(token), F.lit(kind.names))) > 0


def _is_nested(token: Column, kind: StringType) -> Column:
    """Detect an object or array in a string field, which the parser coerces to a string instead of rejecting."""
    return json_text.token_is_nested(token)


def _build_nested_conditions(
    token: Column, kind: DataType, target_type: type, predicate: Callable[..., Column]
) -> list[Column]:
    """Recursively build conditions that apply ``predicate`` to every value in ``token`` declared as ``target_type``."""
    conditions = [predicate(token, kind)] if isinstance(kind, target_type) else []
    names = F.map_keys(json_text.members(token))
    values = F.map_values(json_text.members(token))
    if isinstance(kind, StructType):
        for field in kind:
            conditions += _build_nested_conditions(
                json_text.last_value(names, values, field.name),
                field.dataType,
                target_type,
                predicate,
            )
    elif isinstance(kind, ArrayType | MapType):
        is_map = isinstance(kind, MapType)
        items, item_type = (
            (values, kind.valueType)
            if is_map
            else (json_text.parse_array(token), kind.elementType)
        )
        if _build_nested_conditions(token, item_type, target_type, predicate):
            conditions.append(
                F.exists(
                    items,
                    lambda item: reduce(
                        or_,
                        _build_nested_conditions(
                            item, item_type, target_type, predicate
                        ),
                    ),
                )
            )
    return conditions
