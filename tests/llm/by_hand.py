"""Brute-force reference implementations of the operators over ``{doc_id: text}``, and synthetic text generators."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_dataframe

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "salt salts content digest keep_id kept component cell band sketch start length piece ids line position version "
    "removed site label score size item words gram spans starts block context window listed_id"
).split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        create_dataframe(spark, rows, schema)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("clash")))
        .coalesce(3)
    )


def documents(spark: SparkSession, rows: dict | list) -> DataFrame:
    return table(
        spark,
        list(rows.items()) if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )


def generate_words(seed: int, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate a reproducible list of synthetic words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_groups(texts: dict) -> dict:
    """Return ``(n_shingles, component_id)`` for each document, using all-pairs comparison."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    unvisited, groups = set(shingle_sets), {}
    for root_id in shingle_sets:
        queue = [root_id] if root_id in unvisited else []
        unvisited.discard(root_id)
        for doc_id in queue:
            doc_shingles, groups[doc_id] = shingle_sets[doc_id], (
                len(shingle_sets[doc_id]),
                root_id,
            )
            neighbors = {
                other_id
                for other_id in unvisited
                if doc_shingles
                and _is_near_duplicate(doc_shingles, shingle_sets[other_id])
            }
            queue += neighbors
            unvisited -= neighbors
    return groups


def _is_near_duplicate(left: set, right: set) -> bool:
    intersection_size = len(left & right)
    return 100 * intersection_size >= 75 * (len(left) + len(right) - intersection_size)


def remove_repeated_spans(texts: dict, ngram_size: int = 50) -> dict:
    """Return each document's words after removing n-grams that appear in an earlier document."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions = {
            pos
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(i, i + ngram_size)
        }
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained_words


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans that match the fixed secret patterns. Minimum lengths are checked after matching."""
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def conversation_digests(rows: list[tuple]) -> dict:
    """Compute ``(n_turns, turns_sha256, loss_chars, loss_sha256)`` from ``(conv_id, turn, role, text)`` rows."""
    conversations, digests = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests[conv_id] = (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests
