"""Validation and decoding of raw click records."""

import re
from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions import json_text
from clicktally.functions.columns import evaluate_once
from clicktally.schemas import CLICK_SCHEMA, CLICK_PAYLOAD_SCHEMA, STRING, build_schema

_REJECTION_TEMPLATE = "invalid record at partition %s, offset %s: %s"
_TEXT_FIELDS = ("seller_id", "ad_id", "page_url")
_TOKEN_SCHEMA = build_schema(**dict.fromkeys(CLICK_PAYLOAD_SCHEMA.names, STRING))

# Fast path: a plain payload has the publisher's exact format and no escape sequences. Nearly all records match.
_PLAIN_TEXT = f'(?:"{json_text.UNESCAPED_CHARACTER}*"|null)'
_PLAIN_PAYLOAD = (
    rf'\A\{{"seller_id":{_PLAIN_TEXT},"ad_id":{_PLAIN_TEXT},'
    rf'"timestamp":(?:0|[1-9][0-9]{{0,17}}),"page_url":{_PLAIN_TEXT}\}}\z'
)


class BadRecordError(ValueError):
    """Raised when a record is invalid and the job has no quarantine configured."""

    @classmethod
    def behind(cls, error: Exception) -> "BadRecordError | None":
        """Extract the bad record error, if any, from a streaming query failure. Spark preserves only its message."""
        match = re.search(
            _REJECTION_TEMPLATE % (r"-?\d+", r"-?\d+", r"\w+"), str(error)
        )
        return cls(match.group()) if match else None


def decode_records(
    records: DataFrame,
    fields: Sequence[str] = tuple(CLICK_SCHEMA.names),
    *,
    ignore_unknown_fields: bool = False,
) -> DataFrame:
    """Decode batch or streaming records, adding ``record_ms``, the click ``fields`` and a rejection ``reason``.

    ``reason`` is null for a valid record. Otherwise the click fields are undefined and ``reason`` is
    the first of the following that applies:

    - ``null_record``: a null value, or the JSON literal null.
    - ``malformed``: not UTF-8, or not starting with a complete standard JSON value.
    - ``not_object``: an array, string, number or boolean.
    - ``unknown_field``: a top-level field that is not in the click payload schema.
    - ``wrong_type``: an object or array in a string field, or a timestamp that is not a 64-bit number.
    - ``negative_time``: a record timestamp before the Unix epoch.

    Trailing text after the object is ignored, duplicate JSON keys use the last value, numbers and booleans
    in string fields are kept verbatim, and a missing timestamp defaults to 0. The whole payload is validated
    regardless of which ``fields`` are requested. Plain payloads take a fast path of one regex match and
    substring extraction; only the rest go through the JSON parser.
    """
    parsed = reduce(lambda df, step: df.withColumns(step), _parsing_steps(), records)
    return parsed.select(
        *records.columns,
        "record_ms",
        _decoded_columns(tuple(fields), ignore_unknown_fields),
    )


def is_plain_payload(value: Column) -> Column:
    """Return whether a record value is a valid click in the publisher's exact format, with no escape sequences."""
    return F.coalesce(json_text.decode_utf8(value).rlike(_PLAIN_PAYLOAD), F.lit(False))


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return each step's intermediate columns in dependency order. Only the JSON parser step runs without codegen."""
    value = F.col("record_value")
    is_plain = F.col("_plain")
    tagged = F.col("_tagged")
    members = F.col("_members")
    time_token = F.col("_tokens.timestamp")
    member_tokens = [
        json_text.last_value(members["name"], members["token"], name).alias(name)
        for name in _TOKEN_SCHEMA.names
    ]
    no_parse_error = F.lit(None).cast("string").alias(json_text.UNPARSED)
    return (
        {"record_ms": F.unix_millis("record_ts"), "_plain": is_plain_payload(value)},
        {
            "_tagged": F.when(
                ~is_plain, json_text.tag_scalars(json_text.decode_utf8(value))
            )
        },
        {
            "_tokens": F.when(
                ~json_text.may_exceed_limits(tagged),
                json_text.parse_object(tagged, _TOKEN_SCHEMA),
            ),
            "_members": F.when(
                json_text.may_exceed_limits(tagged), json_text.parse_members(tagged)
            ),
            "_no_object": F.when(~is_plain, json_text.object_rejection_reason(value)),
        },
        {
            "_tokens": F.when(members.isNull(), F.col("_tokens")).otherwise(
                F.struct(*member_tokens, no_parse_error)
            )
        },
        {
            "_time": F.when(time_token.isNull(), 0).otherwise(
                json_text.token_long(time_token)
            )
        },
    )


@cache
def _decoded_columns(fields: tuple[str, ...], ignore_unknown_fields: bool) -> Column:
    reason = F.coalesce(
        _payload_rejection_reason(ignore_unknown_fields),
        F.when(F.col("record_ms") < 0, "negative_time"),
    )
    return evaluate_once(
        **{name: _extract_field(name) for name in fields}, reason=reason
    )


def _payload_rejection_reason(ignore_unknown_fields: bool) -> Column:
    tokens = F.col("_tokens")
    reason = F.when(F.col("_plain"), None).when(
        ~json_text.is_parsed(tokens), F.col("_no_object")
    )
    if not ignore_unknown_fields:
        field_names = F.coalesce("_members.name", F.json_object_keys("_tagged"))
        unknown_fields = F.array_except(field_names, F.lit(CLICK_PAYLOAD_SCHEMA.names))
        reason = reason.when(F.size(unknown_fields) > 0, "unknown_field")
    has_nested_value = reduce(
        or_, [json_text.token_is_nested(tokens[name]) for name in _TEXT_FIELDS]
    )
    return reason.when(has_nested_value | F.col("_time").isNull(), "wrong_type")


def _extract_field(name: str) -> Column:
    parsed = (
        json_text.token_text(F.col("_tokens")[name])
        if name in _TEXT_FIELDS
        else F.col("_time")
    )
    return F.when(F.col("_plain"), _extract_plain_field(name)).otherwise(parsed)


def _extract_plain_field(name: str) -> Column:
    """Extract a field from a plain payload. Its strings contain no quotes, so the next JSON key delimits each value."""
    next_fields = CLICK_PAYLOAD_SCHEMA.names[CLICK_SCHEMA.names.index(name) + 1 :]
    text = F.col("record_value").cast("string")
    prefix = (
        F.substring_index(text, f',"{next_fields[0]}":', 1) if next_fields else text
    )
    if name not in _TEXT_FIELDS:
        return F.substring_index(prefix, ":", -1).try_cast("long")
    last_string = F.substring_index(F.substring_index(prefix, '"', -2), '"', 1)
    return F.when(prefix.endswith('"' if next_fields else '"}'), last_string)


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason`` and drop that column."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return decoded.filter(F.col("reason").isNotNull())


def rejection_message() -> Column:
    """Build an error message from a rejected record's partition, offset and reason."""
    return F.format_string(
        _REJECTION_TEMPLATE, "partition_id", "record_offset", "reason"
    )


def require_valid(decoded: DataFrame) -> None:
    """Raise ``BadRecordError`` for the first rejected record in a table or micro-batch, if any."""
    first_error = (
        rejected(decoded)
        .orderBy("partition_id", "record_offset")
        .select(rejection_message())
        .first()
    )
    if first_error is not None:
        raise BadRecordError(first_error[0])


def fail_on_rejected(decoded: DataFrame) -> DataFrame:
    """Pass a stream through unchanged; any micro-batch containing a rejected row fails and is not committed."""
    return decoded.filter(
        F.assert_true(F.col("reason").isNull(), rejection_message()).isNull()
    )
