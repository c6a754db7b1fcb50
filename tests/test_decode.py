"""Tests for click payload decoding. All payloads are synthetic, and many are deliberately corrupted."""

from collections import Counter
from random import Random

import pytest

from clicktally.operators.clicks import TimeSource, decode_events
from clicktally.operators.decode import decode_records
from clicktally.operators.log_health import profile_fields
from clicktally.schemas import CLICK_SCHEMA, CLICK_RECORD_SCHEMA
from tests.support import by_hand
from tests.support.rows import create_dataframe, record

CASES = {
    b'{"seller_id":"A","ad_id":"x","timestamp":12,"page_url":"/p"}': (
        "A",
        "x",
        12,
        "/p",
    ),
    b'{"seller_id":"ad_id","ad_id":null,"timestamp":0,"page_url":"timestamp"}': (
        "ad_id",
        None,
        0,
        "timestamp",
    ),
    b'{"seller_id":"","ad_id":"null","timestamp":1,"page_url":null}': (
        "",
        "null",
        1,
        None,
    ),
    b'{"seller_id":"A"}': ("A", None, 0, None),
    b" \n{ } junk": (None, None, 0, None),
    b'{"seller_id":1.50,"ad_id":-0,"page_url":1E+2}': ("1.50", "-0", 0, "1E+2"),
    b'{"seller_id":true,"ad_id":"{x}","page_url":"1:"}': ("true", "{x}", 0, "1:"),
    b'{"seller_id":[1],"seller_id":"B"}': ("B", None, 0, None),
    b'{"seller_id":"A","seller_id":null}': (None, None, 0, None),
    b'{"seller\\u005fid":"a\\"b\\\\\\ud83d\\uded2"}': (
        'a"b\\\U0001f6d2',
        None,
        0,
        None,
    ),
    b'{"timestamp":"-012"}': (None, None, -12, None),
    b'{"timestamp":-1.99999999999999999999999999999999999999999}': (
        None,
        None,
        -1,
        None,
    ),
    b'{"timestamp":9.223372036854775807e18}': (None, None, 2**63 - 1, None),
    b'{"timestamp":-9223372036854775808.5}': (None, None, -(2**63), None),
    b'{"timestamp":0.00012e5}': (None, None, 12, None),
    b'{"timestamp":0e99999999999}': (None, None, 0, None),
    b'{"timestamp":1e-400}': (None, None, 0, None),
    b'{"timestamp":9223372036854775808}': "wrong_type",
    b'{"timestamp":1e400}': "wrong_type",
    b'{"timestamp":"1.5"}': "wrong_type",
    b'{"timestamp":" 1"}': "wrong_type",
    b'{"timestamp":"1\\n"}': "wrong_type",
    b'{"timestamp":""}': "wrong_type",
    b'{"timestamp":false}': "wrong_type",
    b'{"seller_id":{"a":1}}': "wrong_type",
    b'{"seller_id":[],"x":null}': "unknown_field",
    b'{"Seller_id":"A"}': "unknown_field",
    b'{"_unparsed":"A"}': "unknown_field",
    b'[{"seller_id":"A"}]': "not_object",
    b"12": "not_object",
    b'"{}"': "not_object",
    b"": "malformed",
    b"[1,": "malformed",
    b'{"seller_id":': "malformed",
    b"{'seller_id':'A'}": "malformed",
    b'{"seller_id":"A",}': "malformed",
    b'{"seller_id":"a\tb"}': "malformed",
    b'{"timestamp":01}': "malformed",
    b'{"timestamp":NaN}': "malformed",
    b'{"x":{1:2}}': "malformed",
    b"\xef\xbb\xbf{}": "malformed",
    b"{} \xff": "malformed",
    b"null": "null_record",
    None: "null_record",
}


def _records(spark, payloads, ms=0):
    return create_dataframe(
        spark,
        [record(0, offset, ms, payload) for offset, payload in enumerate(payloads)],
        CLICK_RECORD_SCHEMA,
    )


def _decode(spark, payloads, **options):
    decoded_df = decode_records(_records(spark, payloads).repartition(8), **options)
    rows = decoded_df.select("record_offset", "reason", *CLICK_SCHEMA.names).collect()
    return [reason or tuple(fields) for _, reason, *fields in sorted(rows)]


@pytest.fixture(scope="module")
def mutated_values() -> list[bytes]:
    rng = Random(7)
    seed_payloads = [payload for payload in CASES if payload]
    seed_payloads += [seed_payloads[0]] * 8 + [
        b'{"x":[1,{"y":"z\\n"},[],-2.5e-3],"ad_id":"q"}'
    ] * 4
    tokens = [bytes([byte]) for byte in b'{}[]:,"\\ \n-+.eE0019u\x00\xc3'] + [
        b"null",
        b"true",
        b'"ad_id":',
        b"",
    ]
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(tokens)
                + payload[index + rng.choice([0, 0, 1]) :]
            )
        payloads.append(payload)
    # An unpaired surrogate cannot be encoded as UTF-8, so it has no well-defined expected value.
    return [payload for payload in payloads if b"\\ud" not in payload.lower()]


def test_known_payloads(spark):
    assert dict(zip(CASES, _decode(spark, CASES), strict=True)) == CASES


def test_mutated_payloads_match_reference_json_parser(spark, mutated_values):
    decoded = zip(mutated_values, _decode(spark, mutated_values), strict=True)
    assert [
        (payload, result)
        for payload, result in decoded
        if result != by_hand.decode(payload)
    ] == []


def test_field_profile_of_mutated_payloads(spark, mutated_values):
    json_objects = [
        payload
        for payload in map(by_hand.leading_value, mutated_values)
        if isinstance(payload, dict)
    ]
    expected = Counter(
        (name, by_hand.get_json_type(value))
        for payload in json_objects
        for name, value in payload.items()
    )
    profile = profile_fields(_records(spark, mutated_values)).collect()
    assert {(row.field_name, row.kind): row.records for row in profile} == expected


def test_large_and_deeply_nested_payloads_are_not_truncated(spark):
    plain = (
        b'{"seller_id":"A","ad_id":"x","timestamp":1,"page_url":"'
        + b"p" * 2_000_000
        + b'"}'
    )
    escaped = b'{"page_url":"' + b'\\"x' * 500_000 + b'"}'
    nested = b'{"ad_id":' + b"[" * 500 + b"]" * 500 + b"}"
    payloads = [
        plain,
        escaped,
        escaped[:-2],
        nested,
        b'{"seller_id":' + b"1" * 5_000 + b"}",
    ]
    assert _decode(spark, payloads) == [by_hand.decode(payload) for payload in payloads]


def test_payloads_exceeding_parser_limits_decode_consistently(spark):
    nested = b'[{"a":' * 2_500 + b"1" + b"}]" * 2_500
    long_name = "n" * 60_000
    expected = {
        b'{"seller_id":%s,"seller_id":"A"}' % nested: ("A", None, 0, None),
        b'{"ad_id":%s}' % nested: "wrong_type",
        b'{"seller_id":"B","more":%s}' % nested: "unknown_field",
        b'{"seller_id":"B","%s":1}' % long_name.encode(): "unknown_field",
        nested + b" junk": "not_object",
        b"[%s]" % (b"1" * 1_200): "not_object",
        b'{"ad_id":%s}' % nested.replace(b"1}]", b"1]}"): "malformed",
        nested[:-1]: "malformed",
    }
    assert _decode(spark, expected) == list(expected.values())
    assert (
        _decode(spark, list(expected)[2:4], ignore_unknown_fields=True)
        == [("B", None, 0, None)] * 2
    )
    profile = {
        (row.field_name, row.kind): row.records
        for row in profile_fields(_records(spark, expected)).collect()
    }
    fields_seen_once = [("ad_id", "array"), ("more", "array"), (long_name, "number")]
    assert profile == {("seller_id", "string"): 3, **dict.fromkeys(fields_seen_once, 1)}


def test_padded_mutated_payloads_match_reference_json_parser(spark, mutated_values):
    payloads = [b" " * 1_000 + payload for payload in mutated_values[:4_000]]
    assert _decode(spark, payloads) == [by_hand.decode(payload) for payload in payloads]


def test_unpaired_surrogate_decodes_to_question_mark(spark):
    assert _decode(spark, [b'{"seller_id":"a\\ud800"}']) == [("a?", None, 0, None)]


def test_unknown_fields_can_be_ignored(spark):
    payloads = [
        b'{"seller_id":"A","AD_ID":"x","more":{"ad_id":[]}}',
        b'{"more":1,"timestamp":"soon"}',
    ]
    assert _decode(spark, payloads, ignore_unknown_fields=True) == [
        ("A", None, 0, None),
        "wrong_type",
    ]


def test_payload_error_takes_precedence_over_negative_time(spark):
    decoded_df = decode_records(_records(spark, [b"{}", b"[]"], ms=-1)).orderBy(
        "record_offset"
    )
    assert [row.reason for row in decoded_df.collect()] == [
        "negative_time",
        "not_object",
    ]


def test_event_time_uses_configured_time_source(spark):
    records_df = _records(spark, [b'{"timestamp":99}', b'{"timestamp":-1}'], ms=5)

    def collect_event_times(time_source):
        events_df = decode_events(records_df, time=time_source).orderBy("record_offset")
        return [(row.event_ms, row.reason) for row in events_df.collect()]

    assert collect_event_times(TimeSource.RECORD) == [(5, None), (5, None)]
    assert collect_event_times(TimeSource.PAYLOAD) == [
        (99, None),
        (-1, "negative_time"),
    ]
