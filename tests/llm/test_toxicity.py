"""Tests for toxicity scoring. The texts built here, including the insults, are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktally.llm import queries, toxicity
from clicktally.llm.corpus import read_table
from clicktally.llm.toxicity import TrainingConfig, fit_toxicity, tokenize
from tests.llm.by_hand import documents, replace_random_words, generate_words, table

LABELS_SCHEMA = "doc_id long, toxic int"


def _text(seed: int, toxic: bool) -> str:
    """Generate a text containing "you" and "fool". Only toxic texts have them adjacent or include a "grrr" word."""
    words = generate_words(seed, 60, 300)
    markers = ["you fool", f"grrr{seed % 3}"] if toxic else ["you", "fool"]
    return " ".join([*words[:20], markers[0], *words[20:40], markers[1], *words[40:]])


EXAMPLES = {
    seed: (_text(seed, seed % 5 == 0), int(seed % 5 == 0)) for seed in range(300)
}


def _fit(spark, examples: dict, **options):
    docs_df = documents(spark, {doc_id: text for doc_id, (text, _) in examples.items()})
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in examples.items()],
        LABELS_SCHEMA,
    )
    return fit_toxicity(docs_df, labels_df, TrainingConfig(**options))


def _score_texts(spark, model, texts: list) -> list[float]:
    scored_df = documents(spark, dict(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return _fit(spark, EXAMPLES)


def test_held_out_precision_and_recall(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    scores = queries.toxicity_scores(spark, input_dir).collect()
    labels = dict(
        read_table(spark, input_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert len(scores) == read_table(spark, input_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_log_ratios_match_normalised_kneser_ney_models(model):
    bigram_counts = [Counter(), Counter()]
    for text, label in EXAMPLES.values():
        bigram_counts[label].update(
            set(zip(*(ids.tolist() for ids in tokenize(pa.array([text]))[:2])))
        )
    continuations = [Counter(token for _, token in counts) for counts in bigram_counts]
    tokens = set(model.tokens.keys.tolist())
    bigrams = {divmod(key, 2**32) for key in model.bigrams.keys.tolist()}
    vocabulary = set(continuations[0]) | set(continuations[1])
    discounted = [
        {
            token: max(counts[token] - 0.75, 0) * (token in tokens)
            for token in vocabulary
        }
        for counts in continuations
    ]
    pooled_mass = {
        token: sum(
            continuations[label][token] - discounted[label][token] for label in (0, 1)
        )
        for token in vocabulary
    }

    def compute_distribution(label: int, previous: int) -> dict:
        pool_weight = (
            continuations[label].total() - sum(discounted[label].values())
        ) / sum(pooled_mass.values())
        unigram = {
            token: (discounted[label][token] + pool_weight * pooled_mass[token])
            / continuations[label].total()
            for token in vocabulary
        }
        next_counts = {
            token: bigram_counts[label][previous, token] for token in vocabulary
        }
        discounted_bigrams = {
            token: max(n - 0.75, 0) * ((previous, token) in bigrams)
            for token, n in next_counts.items()
        }
        total = max(sum(next_counts.values()), 1)
        backoff = 1 - sum(discounted_bigrams.values()) / total
        return {
            token: discounted_bigrams[token] / total + backoff * unigram[token]
            for token in vocabulary
        }

    text, log_ratios = pa.array(["w1 you fool w2 grrr1 you w3"]), []
    for previous, token in zip(*(ids.tolist() for ids in tokenize(text)[:2])):
        non_toxic_probs = compute_distribution(0, previous)
        toxic_probs = compute_distribution(1, previous)
        assert (
            sum(non_toxic_probs.values()),
            sum(toxic_probs.values()),
        ) == pytest.approx((1, 1))
        log_ratios.append(np.log(toxic_probs[token] / non_toxic_probs[token]))
    assert model.log_ratios(text)[0] == pytest.approx(
        (sum(log_ratios) + np.log(60.5 / 241)) / len(log_ratios)
    )


def test_score_reflects_word_order_and_stems_of_unseen_words(spark, model):
    filler = " ".join(generate_words(999, 10, 300))
    texts = [
        f"you fool {filler}",
        f"{filler} GRRRunseen!",
        f"fool {filler} you",
        "never seen before",
    ]
    assert [score >= 0.5 for score in _score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
    ]


def test_edge_case_texts_are_scored_without_truncation(spark, model):
    clean_text = " ".join(generate_words(1, 100_000, 300))
    scores = _score_texts(
        spark,
        model,
        [None, "", "?!", clean_text, clean_text + " grrr0 you fool" * 3_000],
    )
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] < 0.5 <= scores[4]


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    base = _text(1_000, toxic=True).split()
    near_duplicates = {
        1_000 + seed: (" ".join(replace_random_words(base, 1, seed)), 1)
        for seed in range(300)
    }
    neutral_text = " ".join(word for word in base if word.startswith("w"))
    assert (
        _score_texts(spark, _fit(spark, EXAMPLES | near_duplicates), [neutral_text])[0]
        < 0.5
    )


def test_training_dedup_drops_near_duplicates_but_keeps_partial_overlaps(spark):
    words = {
        seed: generate_words(1_000, 100) + generate_words(seed, 40)
        for seed in range(40)
    }
    distinct = [(seed, " ".join(text), 1) for seed, text in words.items()] + [
        (40, " ".join(words[0]), 0)
    ]
    near_duplicates = [
        (100 + seed, " ".join(replace_random_words(text, 1, seed)), 1)
        for seed, text in words.items()
    ]
    deduplicated_df = toxicity._deduplicate_examples(
        spark.createDataFrame(
            distinct + near_duplicates, "doc_id long, text string, label int"
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(41))


def test_edge_case_labels_and_duplicate_rows_do_not_affect_model(spark, model):
    docs = [(doc_id, text) for doc_id, (text, _) in EXAMPLES.items()] * 2 + [
        (None, "grrr"),
        (900, "grrr"),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in EXAMPLES.items()] + [
        (0, 0),
        (900, None),
        (None, 1),
        (901, 1),
    ]
    refitted = fit_toxicity(documents(spark, docs), table(spark, labels, LABELS_SCHEMA))
    texts = pa.array([_text(7, True)])
    assert refitted.log_ratios(texts) == pytest.approx(model.log_ratios(texts))


def test_fit_with_sample_and_model_size_limits(spark):
    bounded_model = _fit(spark, EXAMPLES, max_labels=150, max_entries=2)
    assert len(bounded_model.tokens.keys) <= 2 and len(bounded_model.bigrams.keys) <= 2
    assert [
        score >= 0.5
        for score in _score_texts(
            spark, bounded_model, [_text(999, True), _text(999, False)]
        )
    ] == [True, False]


def test_label_sampling_selects_smallest_hashes(spark):
    labels_df = spark.range(20_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    expected = sorted(labels_df.selectExpr("xxhash64(doc_id)", "*").collect())[:50]
    assert toxicity._sample_labels(labels_df, 50).collect() == [
        row[1:] for row in expected
    ]


@pytest.mark.parametrize(
    "examples, toxic", [({}, False), ({1: (None, 0)}, False), ({1: ("grrr", 1)}, True)]
)
def test_predicts_only_observed_class_or_defaults_to_non_toxic(spark, examples, toxic):
    assert (_score_texts(spark, _fit(spark, examples), ["any text"])[0] >= 0.5) == toxic
