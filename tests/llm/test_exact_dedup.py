"""Tests for exact deduplication. All texts here are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from clicktally.llm import queries
from clicktally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.by_hand import documents
from tests.support.compare import assert_matches_sql, assert_rows_equal, get_query_plan

LONG_TEXT = "word " * 400_000
DUPLICATE_GROUPS = [
    {3: "a b", -1: "a \t\r\n\v\f b", 8: "a\nb"},
    {4: " a b"},
    {5: "a\xa0b"},
    {6: "A b"},
    {10: None, 11: ""},
    {12: " ", 13: "\n\n"},
    {20: LONG_TEXT + "x", 21: LONG_TEXT + " x"},
    {22: LONG_TEXT + "y"},
    dict.fromkeys(range(100, 600), "copied"),
]


def test_query_matches_sql_without_python_udfs(spark, text_dir):
    result_df = queries.exact_duplicate_groups(spark, text_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    assert_matches_sql(result_df, text_dir, queries.EXACT_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize("digest", [sha256, lambda content: F.length(content) % 2])
def test_groups_by_full_content_despite_hash_collisions(spark, digest):
    docs_df = documents(
        spark,
        {doc_id: text for group in DUPLICATE_GROUPS for doc_id, text in group.items()},
    )
    expected = [
        (doc_id, min(group), len(group), doc_id == min(group))
        for group in DUPLICATE_GROUPS
        for doc_id in group
    ]
    assert_rows_equal(find_exact_duplicates(docs_df, digest).drop("digest"), expected)


def test_duplicate_rows_get_same_result_and_only_one_is_kept(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, None)])
    expected = [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True)]
    assert_rows_equal(find_exact_duplicates(docs_df).drop("digest"), expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "keep_id"),
        [(1, "a", "clash"), (3, None, "clash")],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
