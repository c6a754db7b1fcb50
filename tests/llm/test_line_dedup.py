"""Tests for cross-site boilerplate removal. All texts here are synthetic."""

import re

from clicktally.llm import queries
from clicktally.llm.line_dedup import remove_boilerplate
from tests.llm.by_hand import table
from tests.support.compare import assert_matches_sql, assert_rows_equal, get_query_plan

SCHEMA = "doc_id long, text string, source string"


def test_query_matches_sql_without_python_udfs(spark, text_dir):
    result_df = queries.texts_without_boilerplate(spark, text_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    assert_matches_sql(result_df, text_dir, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "menu\nown\n\nfirst\nmenu", "a"),
        (1, "menu\nown\n\nfirst\nmenu", "a"),
        (2, "own\n\n \tmenu\r\n", "a"),
        (3, "menu", "b"),
        (4, "Menu\nown\nmenu", None),
        (5, None, "c"),
        (6, "", "d"),
        (None, "own", "e"),
    ]
    cleaned = [(1, "own\n\nfirst", 5, 2)] * 2 + [
        (2, "own\n\n", 4, 1),
        (3, "", 1, 1),
        (4, "Menu\nown", 3, 1),
    ]
    assert_rows_equal(
        remove_boilerplate(table(spark, rows, SCHEMA), min_sites=2),
        [*cleaned, (5, "", 1, 0), (6, "", 1, 0)],
    )


def test_empty_source_counts_as_site(spark):
    rows = [(1, "menu", ""), (2, "menu", "b")]
    assert_rows_equal(
        remove_boilerplate(table(spark, rows, SCHEMA), min_sites=2).select("text"),
        [("",), ("",)],
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [5, 150, *range(390, 411), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(900)
    ]
    first_doc = (
        remove_boilerplate(table(spark, rows, SCHEMA), min_sites=400, precision=8)
        .where("doc_id = 0")
        .first()
    )
    assert first_doc.text.splitlines() == [
        f"on {n} sites" for n in site_counts if n < 400
    ]


def test_document_with_many_lines(spark):
    unique_lines = [f"line {number}" for number in range(100_000)]
    rows = [(1, "\nmenu\n".join(unique_lines), "a"), (2, "menu", "b")]
    assert remove_boilerplate(table(spark, rows, SCHEMA), min_sites=2).orderBy(
        "doc_id"
    ).first().text == "\n".join(unique_lines)


def test_empty_input(spark):
    assert remove_boilerplate(table(spark, [], SCHEMA)).isEmpty()
