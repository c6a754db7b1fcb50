"""Tests for secret scanning. Every key, password and token here is fake."""

import string
from random import Random

from clicktally.llm import queries
from clicktally.llm.secret_scan import find_secrets
from tests.llm import by_hand
from tests.llm.by_hand import documents
from tests.support.compare import assert_rows_equal

NON_SECRET_TEXTS = [
    "internationalization Donaudampfschifffahrt getElementsByClassName AbstractSingletonProxyFactoryBean",
    "XMLHttpRequestUpload MAX_CONNECTION_RETRIES_2 usr/local/lib/python3/site-packages convertUtf8ToBase64String",
    "123e4567-e89b-12d3-a456-426614174000 items/123e4567-e89b-12d3-a456-426614174000/edit 01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "D41D8CD98F00B204E9800998ECF8427E sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU= 4000123412341234",
    "backup-20240131T120000Z ------------------------",
]


def _collect_spans(spark, texts: list) -> list[list[tuple]]:
    rows = (
        find_secrets(documents(spark, dict(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


def test_query_matches_reference_patterns(spark, text_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = by_hand.find_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, by_hand.sha256(serialized_spans), serialized_spans)
        )
    assert_rows_equal(queries.secret_report(spark, text_dir), expected)


def test_patterns_match_leftmost_before_length_check(spark):
    fragments = [
        "ToKeN",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "secret",
        "=",
        ": ",
        '"',
        "😀",
        " ",
        "AKIA",
        "ABC123",
        "0af3" * 4,
    ]
    texts = [
        "".join(Random(seed).choices(fragments, k=25)) for seed in range(1_000)
    ] + ["token: secret: longenough"]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in _collect_spans(spark, texts)
    ]
    assert actual == [by_hand.find_secret_spans(text) for text in texts]


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, work):
    # These are fake test credentials.
    digest = "0af3" * 8
    cases = [
        ("password=12345678", (1, 0, 0), "assign:0:17", "password=[SECRET]"),
        ("password=1234567", (0, 0, 0), "", None),
        (
            '😀 {"API_KEY" : "AKIA123456789012"}',
            (1, 1, 0),
            "assign:4:32,access:16:32",
            '😀 {"API_KEY" : "[SECRET]"}',
        ),
        (
            f"my_token = '{digest}'",
            (1, 0, 1),
            "assign:3:44,hex:12:44",
            "my_token = '[SECRET]'",
        ),
        (
            f"{digest}apikey: notarealone",
            (1, 0, 1),
            "hex:0:33,assign:32:51",
            "[SECRET]: [SECRET]",
        ),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    docs_df.write.parquet(f"{work}/documents.parquet")
    report_df = queries.secret_report(spark, work).join(
        find_secrets(docs_df).drop("spans"), "doc_id"
    )
    assert_rows_equal(
        report_df.drop("spans"),
        [
            (doc_id, *counts, by_hand.sha256(spans), redacted)
            for doc_id, (_, counts, spans, redacted) in enumerate(cases)
        ],
    )


def test_detects_random_strings_but_not_identifiers_or_digests(spark):
    rng = Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = [
        prefix + "".join(rng.choices(alphabet, k=size))
        for prefix in ("", "key_")
        for size in range(20, 70)
    ]
    actual = _collect_spans(
        spark, [f"é uses {key}, they said" for key in keys] + NON_SECRET_TEXTS
    )
    assert actual == [[("random", 7, 7 + len(key))] for key in keys] + [[]] * len(
        NON_SECRET_TEXTS
    )


def test_detects_single_case_random_strings_but_not_long_words(spark):
    # These are fake test keys.
    keys = [
        "xkqzjwvbhtmfpgdr",
        "QZXKVJWPBHTMFGDR4821",
        "sk_qzxkvjwpbhtmfgdrlcyn",
        "production/qzxkvjwpbhtm4821",
    ]
    words = [
        "donaudampfschifffahrt",
        "GESCHWINDIGKEITSBEGRENZUNG",
        "anticonstitutionnellement2",
        "dieeinkeitpfkeit",
    ]
    actual = _collect_spans(
        spark, [f"é uses {text}, they said" for text in keys + words]
    )
    assert actual == [[("random", 7, 7 + len(key))] for key in keys] + [[]] * len(words)


def test_edge_case_rows_and_redaction(spark):
    digest = "0123456789abcdef" * 2
    filler = "text " * 400_000
    blob = "".join(Random(0).choices(string.ascii_letters + string.digits, k=300_000))
    rows = [
        (1, None),
        (2, ""),
        *[(3, f"token={digest}.x and {digest}")] * 2,
        (4, filler + blob),
        (None, digest),
    ]
    result_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "spans.kind", "redacted"
    )
    duplicates = [(3, ["assign", "hex", "hex"], "token=[SECRET] and [SECRET]")] * 2
    assert_rows_equal(
        result_df,
        [
            (1, [], None),
            (2, [], None),
            *duplicates,
            (4, ["random"], filler + "[SECRET]"),
        ],
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
