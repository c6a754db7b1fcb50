"""Tests for near-duplicate detection. All texts built here are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clicktally.llm import near_dedup, queries
from clicktally.llm.components import EDGE_SCHEMA, components
from clicktally.llm.minhash import MinHash, hamming_distance
from clicktally.llm.near_dedup import find_near_duplicates
from clicktally.llm.overlap import count_shared_shingles
from tests.llm import by_hand
from tests.llm.by_hand import documents, replace_random_words, generate_words
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_dataframe


def _expected_rows(texts: dict) -> list[tuple]:
    groups = by_hand.near_duplicate_groups(texts)
    return [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, (size, component_id) in groups.items()
    ]


def test_query_matches_brute_force(spark, text_dir, sample_texts):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, text_dir), _expected_rows(sample_texts)
    )


def test_finds_all_borderline_duplicates_in_skewed_buckets(spark, tiny_batches):
    base = generate_words(1, 150)
    passage = generate_words(2, 60)
    chain = [generate_words(3, 100)]
    variants = [replace_random_words(base, seed % 7, seed) for seed in range(150)]
    overlapping_docs = [
        passage + generate_words(100 + seed, 8 + seed % 8) for seed in range(40)
    ]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 2, 1_000 + seed))
    all_docs = variants + overlapping_docs + chain
    texts = dict(
        zip(Random(0).sample(range(-500, 500), len(all_docs)), map(" ".join, all_docs))
    )
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts), block_size=8),
        _expected_rows(texts),
    )


def test_avoids_all_pairs_comparison_for_shared_passages_and_variants(
    spark, monkeypatch
):
    calls, original_meet = [], near_dedup._meet

    def spy(grouped, visits):
        calls.append((visits, original_meet(grouped, visits)))
        return calls[-1][1]

    monkeypatch.setattr(near_dedup, "_meet", spy)
    passage = generate_words(1, 100)
    original = generate_words(2, 400)
    overlapping_docs = [
        passage + [f"own{seed}x{i}" for i in range(20 + seed % 40)]
        for seed in range(150)
    ]
    all_docs = [
        *overlapping_docs,
        *[replace_random_words(original, 10, seed) for seed in range(100)],
        original,
    ]
    texts = dict(enumerate(map(" ".join, all_docs)))
    assert_rows_equal(
        find_near_duplicates(documents(spark, texts), block_size=8),
        _expected_rows(texts),
    )
    assert [df.count() for visits, df in calls if visits > 2] == [0, 0]


def test_counts_shingles_shared_with_other_components(spark):
    rng = Random(0)
    docs = {
        doc_id: (doc_id % 7, set(rng.sample(range(2_000), 1 + doc_id)))
        for doc_id in range(60)
    }
    rows = [
        (doc_id, component, np.array(sorted(shingles), np.uint64).tobytes())
        for doc_id, (component, shingles) in docs.items()
    ]
    expected = [
        (
            doc_id,
            len(
                shingles
                & {
                    shingle
                    for other, other_shingles in docs.values()
                    if other != component
                    for shingle in other_shingles
                }
            ),
        )
        for doc_id, (component, shingles) in docs.items()
    ]
    assert_rows_equal(
        count_shared_shingles(
            create_dataframe(
                spark, rows, "doc_id long, component long, shingles binary"
            )
        ),
        expected,
    )


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    long_words = generate_words(1, 150_000)
    at_threshold = generate_words(2, 404)
    below_threshold = generate_words(3, 404)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One two",
        5: "one\tTWO ",
        6: "two one",
        7: "É",
        8: "é",
        9: "a " * 9,
    }
    texts |= {
        10: "a a a a a",
        11: "a a a a",
        20: " ".join(long_words),
        21: " ".join(replace_random_words(long_words, 500, 1)),
    }
    texts |= {
        30: " ".join(at_threshold),
        31: " ".join(at_threshold[:304]),
        32: " ".join(below_threshold),
        33: " ".join(below_threshold[:303]),
    }
    expected = _expected_rows(texts)
    assert {
        doc_id: component_id
        for doc_id, _, component_id, is_kept in expected
        if not is_kept
    } == {5: 4, 10: 9, 21: 20, 31: 30}
    rows = [(31, texts[31]), (None, texts[30]), *texts.items()]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)), [*expected, (31, 300, 30, False)]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shared, error", [(300, 0.025), (380, 0.012)])
def test_odd_sketches_estimate_high_similarity_without_false_negatives(shared, error):
    minhash = MinHash()
    texts = [generate_words(seed, 404, 10**9) for seed in range(500)]
    full_signatures, prefix_signatures = (
        minhash.signatures(
            minhash.shingle_sets(
                pa.array([" ".join(words[: size + 4]) for words in texts])
            )
        )
        for size in (400, shared)
    )
    distances = hamming_distance(
        minhash.odd_sketches(full_signatures), minhash.odd_sketches(prefix_signatures)
    )
    assert np.sqrt(np.mean((minhash.similarity(distances) - shared / 400) ** 2)) < error
    assert distances.max() <= minhash.most_odd_bits
    assert (
        minhash.band_keys(full_signatures) == minhash.band_keys(prefix_signatures)
    ).sum(axis=1).min() >= minhash.shared_bands


def test_connected_components_spanning_multiple_tasks(spark):
    path = Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (leaf, 100) for leaf in range(101, 140)
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (leaf, 100) for leaf in range(101, 140)
    ]
    assert_rows_equal(
        components(create_dataframe(spark, edges, EDGE_SCHEMA), links_per_task=40),
        expected,
    )
