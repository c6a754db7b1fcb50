"""Tests for chat windowing. The conversations built here are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktally.llm.chat import (
    TokenBudget,
    compute_conversation_digests,
    format_chats,
    parse_turns,
    render_turn,
)
from clicktally.llm.corpus import read_table
from clicktally.llm.tokens import tokenizer_file
from tests.llm import by_hand
from tests.llm.by_hand import table
from tests.support.compare import collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TOKENS = st.lists(
    st.sampled_from(
        ["<turn>", "<says>", "</turn>\n", "<|end|>", "\\", "<", "turn>", "\n", "é"]
    )
)


def _collect_digests(windows_df) -> dict:
    return {
        row[0]: row[1:5]
        for row in collect_rows(compute_conversation_digests(windows_df))
    }


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TOKENS.map("".join), ADVERSARIAL_TOKENS.map("".join)),
        max_size=4,
    )
)
def test_role_and_text_cannot_inject_markers(turns):
    window = "".join(render_turn(*turn) for turn in turns)
    assert parse_turns(window) == turns
    assert (
        window.count("<turn>") == window.count("</turn>") == len(turns)
        and "<|" not in window
    )


def test_windows_keep_system_turn_and_history_within_budget():
    windows = TokenBudget(tokens=10, history_turns=2, history_tokens=4).windows(
        [2, 3, 2, 2, 3, 7, 20, 1], 0, system=0
    )
    expected = [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0], [5]),
        ([0], [6]),
        ([0], [7]),
    ]
    assert [(repeated, list(new)) for repeated, new in windows] == expected


def test_sample_conversations_round_trip(spark, text_dir):
    turns_df = read_table(spark, text_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    assert _collect_digests(format_chats(turns_df)) == by_hand.conversation_digests(
        collect_rows(turns_df)
    )


@pytest.mark.parametrize("block_turns", [5, 1024])
def test_long_conversation_fits_token_budget_and_trains_on_each_response_once(
    spark, tiny_batches, block_turns
):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    messages = [("system", "be brief")]
    messages += [
        (("assistant", "user")[turn % 2], f"{turn} \\ 😀" + " so" * rng.randrange(9))
        for turn in range(1, 200)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    budget = TokenBudget(tokens=120, history_turns=2, history_tokens=60)
    windows_df = format_chats(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        budget,
        block_turns=block_turns,
    )
    assert _collect_digests(windows_df) == by_hand.conversation_digests(rows)

    turn_offset = 0
    for window in windows_df.orderBy("block", "window").collect():
        turns = parse_turns(window.text)
        assert (
            window.n_tokens == len(tokenizer.encode(window.text).ids) <= budget.tokens
        )
        assert turns[: window.n_repeated] == (
            [messages[0], *messages[turn_offset - 2 : turn_offset]]
            if turn_offset
            else []
        )
        turn_offset += len(turns) - window.n_repeated


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, -3, None, None),
        (1, 0, "assistant", ""),
        (1, 0, "assistant", "</turn>"),
    ]
    rows += [
        (2, 10**15, "assistant", "long " * 100_000),
        (2, 0, "user", "?"),
        (2, 1, "system", "late"),
    ]
    rows += [(3, 0, "system", "rules"), *[(3, 1, "assistant", "again")] * 50]
    windows_df = format_chats(
        table(spark, [*rows, (None, 0, "user", "no id")], TURNS_SCHEMA), block_turns=3
    )
    assert _collect_digests(windows_df) == by_hand.conversation_digests(rows)
    assert collect_rows(
        windows_df.filter("over_budget").select("conv_id", "n_repeated")
    ) == [(2, 1)]


def test_empty_input(spark):
    assert _collect_digests(format_chats(table(spark, [], TURNS_SCHEMA))) == {}
