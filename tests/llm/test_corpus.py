"""Tests for the input handling shared by all operators. The corrupted text is synthetic."""

from clicktally.llm.secret_scan import find_secrets
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_dataframe


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    malformed_df = create_dataframe(
        spark, [(1, b"\xff token=notarealone")], "doc_id long, text binary"
    )
    secrets_df = find_secrets(malformed_df.selectExpr("doc_id", "string(text) AS text"))
    assert_rows_equal(
        secrets_df.select("redacted"), [("\N{REPLACEMENT CHARACTER} token=[SECRET]",)]
    )
