"""Tests for record key and value formats, report lines and the codec. The corrupt records are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from clicktally.functions.formats import format_click_description, format_report_line
from clicktally.functions.times import iso_instant
from clicktally.operators.changelog import read_updates
from clicktally.operators.codec import (
    decode_rows,
    encode_clicks,
    encode_counts,
    encode_rows,
)
from clicktally.operators.decode import decode_records
from clicktally.plans.publishing import send_clicks, send_counts
from clicktally.schemas import (
    BOOLEAN,
    CLICK_SCHEMA,
    COUNT_RECORD_SCHEMA,
    LONG,
    STRING,
    WINDOW_COUNT_SCHEMA,
    build_schema,
)
from clicktally.sources.logs import FolderLog
from tests.support.awkward_tables import SELLERS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import create_dataframe

COUNT_ROW = ("Shop", 5, 1_732_639_275_000, 1_732_639_280_000)
NESTED_SCHEMA = build_schema(
    id=LONG,
    parts=ArrayType(build_schema(size=LONG)),
    by_name=MapType(STRING, build_schema(on=BOOLEAN)),
)


def test_count_record_encoding(spark):
    expected_value = '{"seller_id":"Shop","count":5,"window_start":1732639275000,"window_end":1732639280000}'
    assert collect_rows(
        encode_counts(create_dataframe(spark, [COUNT_ROW], WINDOW_COUNT_SCHEMA))
    ) == [("Shop@1732639275000", expected_value)]


def test_report_line_format(spark):
    expected_line = "[AGGREGATION] Seller: Shop | Count: 5 | Window: 2024-11-26T16:41:15Z to 2024-11-26T16:41:20Z"
    assert collect_rows(
        create_dataframe(spark, [COUNT_ROW], WINDOW_COUNT_SCHEMA).select(
            format_report_line()
        )
    ) == [(expected_line,)]


def test_iso_instant_formats_full_timestamp_range_in_utc(spark):
    expected = {
        0: "1970-01-01T00:00:00Z",
        -1: "1969-12-31T23:59:59.999Z",
        951_782_400_020: "2000-02-29T00:00:00.020Z",
        253_402_300_800_000: "+10000-01-01T00:00:00Z",
        2**63 - 1: "+292278994-08-17T07:12:55.807Z",
    }
    formatted_df = create_dataframe(
        spark, [(ms,) for ms in expected], "ms long"
    ).select("ms", iso_instant("ms"))
    assert dict(collect_rows(formatted_df)) == expected


def test_click_encoding_preserves_nulls_and_uses_minimal_json_escaping(spark):
    clicks_df = create_dataframe(
        spark,
        [('é/"\\\x1f\t\x7f\U0001f6d2', None, None, ""), (None,) * 4],
        CLICK_SCHEMA,
    )
    expected_value = '{"seller_id":"é/\\"\\\\\\u001F\\t\x7f\U0001f6d2","ad_id":null,"timestamp":0,"page_url":""}'
    assert_rows_equal(
        encode_clicks(clicks_df).select("record_value"), [(expected_value,), (None,)]
    )


def test_click_description_with_all_null_fields(spark):
    description_df = create_dataframe(spark, [(None,) * 4], CLICK_SCHEMA).select(
        format_click_description()
    )
    assert collect_rows(description_df) == [
        ("AdClick{sellerId='null', adId='null', timestamp=0, pageUrl='null'}",)
    ]


def test_published_clicks_round_trip(spark, work):
    clicks = [
        (seller, "".join(map(chr, range(128))), -(2**63), None) for seller in SELLERS
    ]
    log = FolderLog(spark, work)
    send_clicks(create_dataframe(spark, clicks, CLICK_SCHEMA), log)
    assert_rows_equal(decode_records(log.read()).select(*CLICK_SCHEMA.names), clicks)


def test_published_counts_round_trip(spark, work):
    counts = [(seller, 2**62, 5_000, 10_000) for seller in set(SELLERS)]
    log = FolderLog(spark, work, COUNT_RECORD_SCHEMA)
    send_counts(create_dataframe(spark, counts, WINDOW_COUNT_SCHEMA), log)
    assert_rows_equal(
        read_updates(log.read()).select(*WINDOW_COUNT_SCHEMA.names), counts
    )


def test_nested_schema_round_trips(spark):
    input_df = create_dataframe(
        spark,
        [(1, [{"size": 2}, {"size": None}], {"a": {"on": True}}), (2, [], None)],
        NESTED_SCHEMA,
    )
    decoded_df = decode_rows(
        encode_rows(input_df, NESTED_SCHEMA, F.lit("key")), NESTED_SCHEMA
    )
    assert (
        decoded_df.filter("reason is null")
        .select(*NESTED_SCHEMA.names)
        .orderBy("id")
        .collect()
        == input_df.orderBy("id").collect()
    )


def test_codec_rejects_schema_violations_at_any_depth(spark):
    expected = {
        '{"id":1}': None,
        '{"by_name":{"any name":{"on":false}}}': None,
        '{"id":1,"other":null}': "unknown_field",
        '{"parts":[{"size":1},{"weight":1}]}': "unknown_field",
        '{"by_name":{"a":{"off":true}}}': "unknown_field",
        '{"parts":[{"size":"large"}]}': "wrong_type",
        '{"parts":[': "malformed",
        "[]": "not_object",
        None: "null_record",
    }
    records_df = create_dataframe(
        spark, [(value,) for value in expected], "record_value string"
    )
    assert (
        dict(
            collect_rows(
                decode_rows(records_df, NESTED_SCHEMA).select("record_value", "reason")
            )
        )
        == expected
    )


def test_codec_rejects_nested_values_in_string_fields_and_validates_last_duplicate_key(
    spark,
):
    schema = StructType.fromDDL(
        "seller_id string, windows array<struct<count: long, tags: map<string, string>>>"
    )
    expected = {
        '{"seller_id":"{x}","windows":[{"tags":{"a":"[1]"}}]}': None,
        '{"seller_id":{"x":1}}': "wrong_type",
        '{"seller_id":"A","seller_id":[]}': "wrong_type",
        '{"windows":[{"tags":{"a":{}}}]}': "wrong_type",
        '{"windows":[],"windows":[{"count":1,"x":2}]}': "unknown_field",
    }
    records_df = create_dataframe(
        spark, [(value,) for value in expected], "record_value string"
    )
    assert (
        dict(
            collect_rows(
                decode_rows(records_df, schema).select("record_value", "reason")
            )
        )
        == expected
    )
