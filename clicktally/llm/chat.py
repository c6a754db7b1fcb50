"""Format conversations as training windows that fit a token budget.

A turn is serialized as ``<turn>role<says>text</turn>`` followed by a newline. In roles and texts, backslashes are
doubled, and a backslash is inserted after the ``<`` of anything that looks like a delimiter or a special token. This
prevents text from injecting a turn, and removing the escape characters restores the original text.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.times import floor_div
from clicktally.llm.arrays import Batches, batched, iter_chunks, make_arrow_mapper
from clicktally.llm.corpus import text_or_empty
from clicktally.llm.tokens import Vocabulary

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>\n"
_NEEDS_ESCAPE = re.compile(r"\\|<(?=turn>|says>|/turn>|\|)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(f"{_OPEN}(.*?){_SAYS}(.*?){_CLOSE}", re.DOTALL)

_WINDOW_SCHEMA = (
    "conv_id long, block long, window long, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_repeated long, n_tokens long, over_budget boolean"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)

# Turns with a null turn number sort last.
_LAST_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, and the maximum overlap with the previous window in turns and tokens."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def windows(
        self, token_counts: list[int], start: int, system: int | None
    ) -> Iterator[tuple[list[int], range]]:
        """Yield the indices of the repeated and new turns of each window, beginning at turn ``start``."""
        offsets = list(accumulate(token_counts, initial=0))
        while start < len(token_counts):
            pinned = [system] if system is not None and system < start else []
            available_tokens = self.tokens - sum(token_counts[turn] for turn in pinned)
            history_budget = max(
                min(self.history_tokens, available_tokens - token_counts[start]), 0
            )
            min_history_start = max(
                start - self.history_turns, system + 1 if pinned else 0
            )
            history_start = bisect_left(
                offsets, offsets[start] - history_budget, min_history_start, start
            )
            end = max(
                bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
                start + 1,
            )
            yield [*pinned, *range(history_start, start)], range(start, end)
            start = end


def escape(text: str) -> str:
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str, text: str) -> str:
    return f"{_OPEN}{escape(role)}{_SAYS}{escape(text)}{_CLOSE}"


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window's text into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(window_text)
    ]


def format_chats(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_path: str | None = None,
    block_turns: int = 1024,
) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows of complete turns.

    Each window after the first starts with the conversation's first system turn and recent history, ``n_repeated``
    turns in total. Its ``loss_spans`` (code point offsets into ``text``) cover only the text of new assistant turns,
    so each is a training target exactly once. Turns are never truncated: one that does not fit alongside the system
    turn gets a window flagged ``over_budget``. A new window also starts at every multiple of ``block_turns``, so the
    blocks of a very long conversation are distributed across tasks. Windows are ordered by ``block`` and ``window``.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept as separate turns.
    """
    if block_turns <= max(budget.history_turns, 1):
        raise ValueError("a block must be longer than the history")
    vocabulary = Vocabulary(tokenizer_path)

    def render_and_count_tokens(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            rows = chunk.to_pylist()
            rendered = [render_turn(row["role"], row["text"]) for row in rows]
            for row, text, token_ids in zip(
                rows, rendered, vocabulary.encode(pa.array(rendered))
            ):
                yield row | {"text": text, "tokens": len(token_ids)}

    def build_windows(batches: Batches) -> Iterator[tuple]:
        for key, block in groupby(
            render_and_count_tokens(batches), itemgetter("conv_id", "block")
        ):
            for window_index, window in enumerate(
                _build_block_windows(block, budget, 4 * block_turns)
            ):
                yield *key, window_index, *window

    return (
        _assign_blocks_with_context(turns, block_turns, budget.history_turns)
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(make_arrow_mapper(build_windows, _WINDOW_SCHEMA), _WINDOW_SCHEMA)
    )


def _assign_blocks_with_context(
    turns: DataFrame, block_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``block``, and copy it as ``context`` to later blocks whose first window may repeat it."""
    key_columns = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    df = turns.select(*key_columns, text_or_empty("role"), text_or_empty()).filter(
        F.col("conv_id").isNotNull()
    )
    df = df.withColumn(
        "block", F.coalesce(floor_div("turn", block_turns), F.lit(_LAST_BLOCK))
    )

    is_block_tail = (
        F.pmod("turn", F.lit(block_turns)) >= block_turns - history_turns
    ) & (F.col("role") != "system")
    context_flags = F.when(is_block_tail, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    with_history = df.withColumn("context", F.explode(context_flags))
    with_history = with_history.withColumn(
        "block", F.col("block") + F.col("context").cast("long")
    )

    first_system_turn = F.min(F.struct("block", "turn", "role", "text")).alias("system")
    system_turns = (
        df.filter(F.col("role") == "system").groupBy("conv_id").agg(first_system_turn)
    )
    later_blocks = (
        df.select("conv_id", "block")
        .distinct()
        .join(system_turns, "conv_id")
        .filter("block > system.block")
    )
    pinned = later_blocks.select(
        "conv_id", "block", "system.turn", "system.role", "system.text"
    )
    return with_history.unionByName(pinned.withColumn("context", F.lit(True)))


def _build_block_windows(
    block: Iterable[dict], budget: TokenBudget, batch_size: int
) -> Iterator[tuple]:
    """Yield a block's windows. Rows are processed in batches because any number of them may share a turn number."""
    context_turns = []
    for batch in batched(block, batch_size):
        turns = context_turns + batch
        system_index = next(
            (i for i, turn in enumerate(turns) if turn["role"] == "system"), None
        )
        first_new = sum(turn["context"] for turn in turns)
        for repeated, new in budget.windows(
            [turn["tokens"] for turn in turns], first_new, system_index
        ):
            window_turns = [turns[i] for i in (*repeated, *new)]
            starts = accumulate((len(turn["text"]) for turn in window_turns), initial=0)
            spans = [
                (
                    start + turn["text"].index(_SAYS) + len(_SAYS),
                    start + len(turn["text"]) - len(_CLOSE),
                )
                for i, (start, turn) in enumerate(zip(starts, window_turns))
                if i >= len(repeated) and turn["role"] == "assistant"
            ]
            tokens = sum(turn["tokens"] for turn in window_turns)
            yield "".join(turn["text"] for turn in window_turns), spans, len(
                repeated
            ), tokens, tokens > budget.tokens
        cutoff = len(turns) - budget.history_turns
        context_turns = [
            turn | {"context": True}
            for i, turn in enumerate(turns)
            if i == system_index or i >= cutoff
        ]


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Aggregate windows into one digest row per conversation, to audit that no turn was lost or duplicated.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Partial SHA-256 hashes cannot be merged, so a single
    task streams over a conversation's windows, holding one at a time.
    """

    def hash_conversations(batches: Batches) -> Iterator[tuple]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turn_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for window in conversation:
                new_turns = parse_turns(window["text"])[window["n_repeated"] :]
                span_texts = (
                    window["text"][span["start"] : span["end"]]
                    for span in window["loss_spans"]
                )
                loss_text = "".join(map(unescape, span_texts))
                turn_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(new_turns)
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(window["text"])
                n_windows = n_windows + 1
            yield conv_id, n_turns, turn_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "window"
    )
    return sorted_windows.mapInArrow(
        make_arrow_mapper(hash_conversations, _DIGEST_SCHEMA), _DIGEST_SCHEMA
    )
