"""Tests for substring deduplication. All texts built here are synthetic."""

from random import Random

import pytest

from clicktally.llm import queries, substring_dedup
from clicktally.llm.substring_dedup import remove_repeated_passages
from tests.llm import by_hand
from tests.llm.by_hand import documents, generate_words
from tests.support.compare import assert_rows_equal


def _collect_words_by_doc(df) -> dict:
    return {row.doc_id: by_hand.split_words(row.text) for row in df.collect()}


def test_query_matches_brute_force(spark, text_dir, sample_texts):
    word_counts = {
        doc_id: len(by_hand.split_words(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(remaining_words),
            by_hand.sha256(" ".join(remaining_words)),
        )
        for doc_id, remaining_words in by_hand.remove_repeated_spans(
            sample_texts
        ).items()
    ]
    assert_rows_equal(queries.repeated_passage_report(spark, text_dir), expected)


@pytest.mark.parametrize(
    "window, doublings, vocabulary", [(1, 2, 900), (7, 0, 3), (11, 5, 2), (50, 2, 2)]
)
def test_overlapping_texts_match_brute_force(
    spark, tiny_batches, window, doublings, vocabulary
):
    rng = Random(window)
    texts = [generate_words(0, 300, vocabulary)]
    for seed in range(1, 60):
        source = rng.choice(texts)
        length = window + rng.choice([-1, 0, 1, 30])
        start = rng.randrange(len(source))
        suffix = [f"end{seed}"] if seed % 2 else []
        texts.append(
            generate_words(seed, 1 + seed % 20, vocabulary)
            + source[start : start + length]
            + suffix
        )
    shuffled = dict(zip(rng.sample(range(-30, 30), 60), map(" ".join, texts)))
    result_df = remove_repeated_passages(documents(spark, shuffled), window, doublings)
    assert _collect_words_by_doc(result_df) == by_hand.remove_repeated_spans(
        shuffled, window
    )


def test_edge_case_rows_and_whitespace_preservation(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, "x\n a\tb c\n\ny  A b c"),
        (3, None),
        (4, " "),
        (None, "a b c"),
    ]
    expected = [(1, "a b c a b c", 6, 0, [])] * 2 + [
        (2, "x\n \n\ny  A b c", 8, 3, [(1, 4)]),
        (3, "", 0, 0, []),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [*expected, (4, " ", 0, 0, [])]


def test_long_texts_and_high_frequency_passage(spark):
    long_words = generate_words(1, 200_000)
    passage = generate_words(2, 55)
    texts = {doc_id: " ".join([f"own{doc_id}", *passage]) for doc_id in range(10, 400)}
    texts |= {
        1: " ".join(long_words),
        2: " ".join(["new", *long_words[-120_000:]]),
        3: "a b " * 50_000,
        4: "b a " * 25,
    }
    expected = {doc_id: [f"own{doc_id}"] for doc_id in range(11, 400)} | {
        2: ["new"],
        4: [],
    }
    expected |= {doc_id: texts[doc_id].split() for doc_id in (1, 3, 10)}
    assert (
        _collect_words_by_doc(remove_repeated_passages(documents(spark, texts)))
        == expected
    )


def test_candidates_without_repeats_are_pruned_between_levels(spark, monkeypatch):
    doc_ids_by_level = {}
    original_find_repeats = substring_dedup._find_repeats

    def spy(candidates, size, levels, window):
        doc_ids_by_level[levels[-1]] = {row.doc_id for row in candidates.collect()}
        return original_find_repeats(candidates, size, levels, window)

    monkeypatch.setattr(substring_dedup, "_find_repeats", spy)
    texts = {
        1: generate_words(1, 90),
        2: generate_words(1, 90),
        3: generate_words(3, 90),
    }
    remove_repeated_passages(
        documents(spark, {doc_id: " ".join(words) for doc_id, words in texts.items()})
    )
    assert doc_ids_by_level == {13: {1, 2, 3}, 26: {1, 2}, 50: {1, 2}}


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
