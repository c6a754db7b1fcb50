"""Tests for the text processing CLI. All inputs, including the chat turns and the password, are synthetic."""

import pytest

from clicktally.llm.cli import COMMANDS, main
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_dataframe

SAMPLE_TEXT = "one two three four five"
TABLES = {
    "docs": (
        [(1, SAMPLE_TEXT, "a"), (2, SAMPLE_TEXT, "b"), (3, "password=nonesuch", "b")],
        "doc_id long, text string, host string",
    ),
    "items": ([(7, SAMPLE_TEXT)], "item_id long, text string"),
    "labels": ([(1, 0)], "doc_id long, toxic int"),
    "pages": (
        [(1, "/", "<nav>Home</nav><p>Hi")],
        "page_id long, url string, html string",
    ),
    "turns": (
        [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")],
        "conv_id long, turn long, role string, text string",
    ),
}
# Each case is (command line, output column expression, expected values).
CLI_CASES = [
    ("extract --pages @pages", "text", ["Hi"]),
    ("drop-copies --docs @docs", "doc_id", [1, 3]),
    ("group-similar --docs @docs --percent 90", "component_id", [1, 1, 3]),
    ("cut-passages --docs @docs --words 4", "n_removed", [0, 5, 0]),
    ("cut-boilerplate --docs @docs --site host --min-sites 2", "n_removed", [1, 1, 0]),
    ("find-leaks --docs @docs --benchmark @items", "doc_id", [1, 2]),
    ("score-toxicity --docs @docs --labels @labels", "score < 0.5", [True] * 3),
    ("find-secrets --docs @docs", "redacted", [None, None, "password=[SECRET]"]),
    ("format-chats --turns @turns --tokens 20", "size(loss_spans)", [0, 1]),
    ("pack --docs @docs --tokens 64", "size(doc_ids)", [3]),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("texts")
    for name, (rows, schema) in TABLES.items():
        create_dataframe(spark, rows, schema).write.parquet(str(input_dir / name))
    return input_dir


@pytest.mark.parametrize(
    "line, column, values", CLI_CASES, ids=[command.__name__ for command in COMMANDS]
)
def test_command_writes_expected_output(
    spark, tables, work, monkeypatch, line, column, values
):
    monkeypatch.setattr("clicktally.cli.build_session", lambda name: spark)
    assert (
        main([*line.replace("@", f"{tables}/").split(), "--output", f"{work}/result"])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{work}/result").selectExpr(column),
        [(value,) for value in values],
    )
