"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for ordinary text.

For class c, with bigram counts C, continuation counts N (the number of distinct preceding tokens) and discount D:

    P_c(w | v) = max(C_c(v, w) - D, 0) / C_c(v) + backoff_c(v) * P_c(w)
    P_c(w)     = max(N_c(w) - D, 0) / N_c       + backoff_c    * S(w) / S

Per-class counts are kept only for *discriminative* n-grams, which are significantly more frequent in one class. All
other counts go to the backoff together with the discounts, and ``S`` pools the backoff mass of both classes. A rare
n-gram is therefore equally likely under both models instead of adding noise, and the model stays small.

A token is either a word's first four bytes or its remainder, so a known stem generalizes to unseen word forms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.arrays import (
    Batches,
    iter_chunks,
    from_binary_array,
    mix64,
    to_numpy,
    counts_to_offsets,
    find_runs,
)
from clicktally.llm.buckets import PACKED_SCHEMA, bucket_count, pack, coalesce_arrays
from clicktally.llm.corpus import hint_shuffle_join, stored, text_or_empty, select_texts
from clicktally.llm.near_dedup import find_near_duplicates
from clicktally.llm.words import split_normalized_words, hash_spans

_STEM_BYTES = 4
# Reserved token ids: the text boundary, and a wildcard under which a token's occurrences as a context are counted.
_BOUNDARY, _ANY = 0, 1

# A bigram stores its previous token in the high 32 bits. Counts are ordered (ordinary, toxic).
_BIGRAM_COUNT_DTYPE = np.dtype([("bigram", "<u8"), ("counts", "<u4", 2)])
_COUNTS_SCHEMA = "previous long, token long, ordinary long, toxic long, ordinary_kinds long, toxic_kinds long"
_MIN_FEATURE_COUNT = 3

# The change in per-token log-likelihood ratio that multiplies the score's odds by e.
_SCORE_SCALE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    At most ``max_labels`` labelled rows are used, sampled by a hash of their ids. The model keeps the
    ``max_entries`` most discriminative tokens and as many bigrams. To qualify, a token or bigram must be at least
    ``min_ratio`` times as frequent in one class as in the other.
    """

    max_labels: int = 500_000
    max_entries: int = 200_000
    discount: float = 0.75
    min_ratio: float = 3.0


@dataclass(frozen=True)
class _LookupTable:
    """A vectorized key-value lookup using binary search over sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(default, keys.shape)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class ToxicityModel:
    """Both class models, stored as toxic-to-ordinary log ratios in which the pooled counts mostly cancel."""

    prior: float
    bigrams: _LookupTable
    backoffs: _LookupTable
    tokens: _LookupTable
    other_tokens: float

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic-to-ordinary log-likelihood ratio, including priors and normalized by length."""
        previous, token, lengths = tokenize(texts)
        backoff_ratios = self.backoffs.get(previous, 0.0) + self.tokens.get(
            token, self.other_tokens
        )
        ratios = self.bigrams.get(previous << 32 | token, backoff_ratios)
        return (
            np.add.reduceat(ratios, counts_to_offsets(lengths)[:-1]) + self.prior
        ) / lengths

    def score(self, text: str = "text") -> Column:
        """Score a text of any length from 0 to 1, where 0.5 or more means toxic is the more likely class.

        Texts that are null, empty or have no words are scored on the class priors alone.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                ratios = [
                    self.log_ratios(chunk["text"])
                    for chunk in iter_chunks([pa.record_batch({"text": texts})])
                ]
                yield pa.array(
                    (1 + np.tanh(np.concatenate([[], *ratios]) / (2 * _SCORE_SCALE)))
                    / 2
                )

        return toxicity(text_or_empty(text))


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bigram's previous and current token ids, including boundaries, and the bigram count per text."""
    words = split_normalized_words(texts)
    stem_ends = np.minimum(words.starts + _STEM_BYTES, words.ends)
    long_words = np.flatnonzero(stem_ends < words.ends)
    token_offsets = counts_to_offsets(1 + (stem_ends < words.ends))
    stem_indices = token_offsets[:-1] + words.owners() + 1
    ids = np.full(token_offsets[-1] + len(texts) + 1, _BOUNDARY, np.uint64)
    ids[stem_indices] = hash_spans(words.data, words.starts, stem_ends) >> 32 | 2
    ids[stem_indices[long_words] + 1] = (
        hash_spans(words.data, stem_ends[long_words], words.ends[long_words])
        & 0xFFFFFFFF
        | 2
    )
    return ids[:-1], ids[1:], np.diff(token_offsets[words.first]) + 1


def held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the models on the documents listed in ``labels`` (``doc_id``, ``toxic`` of 0 or 1).

    Null labels and labels without a document are ignored, and a document with both labels is toxic. Duplicate rows
    and near duplicates count once, as does a bigram within a document; otherwise a heavily duplicated text would make
    all its words look discriminative. Near duplicates are grouped transitively at a Jaccard similarity of at least
    0.75, and count once per class; texts that only share a passage all count. If the training data has only one
    class, the model always predicts that class. With no training data, it always predicts ordinary.
    """
    # Both broadcasts have at most max_labels rows, so the corpus is read once and is not shuffled.
    sampled_labels = F.broadcast(_sample_labels(labels, config.max_labels))
    sampled_docs = stored(select_texts(docs).join(sampled_labels, "doc_id").distinct())
    examples = stored(_deduplicate_examples(sampled_docs))
    total_bytes, n_examples, n_toxic = (
        examples.agg(F.sum("size"), F.count("*"), F.sum("label")).fillna(0).first()
    )
    training_docs = sampled_docs.join(F.broadcast(examples), "doc_id", "left_semi")

    buckets = bucket_count(docs.sparkSession, total_bytes / (2 * _STEM_BYTES))
    packed = training_docs.mapInArrow(partial(_count_bigrams, buckets), PACKED_SCHEMA)
    counts = stored(
        packed.groupBy("bucket").applyInArrow(_count_tokens, _COUNTS_SCHEMA)
    )
    return _estimate_model(
        counts, math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1)), config
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return the ``label`` of the ``max_labels`` documents with the smallest id hashes."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    # A global limit runs in a single task. Hashes are uniform, so it is enough to send it twice the required fraction.
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * (max_labels + 100) / max(valid_labels.count(), 1)
    return (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_labels)
    )


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Keep the example with the smallest id per class and near-duplicate group, with its ``size`` in bytes."""
    sizes = labelled_docs.groupBy("doc_id", "label").agg(
        F.max(F.octet_length("text")).alias("size")
    )
    return (
        find_near_duplicates(labelled_docs)
        .join(hint_shuffle_join(sizes), "doc_id")
        .groupBy("component_id", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size"))
        .drop("component_id")
    )


def _sum_by_bigram(records: np.ndarray) -> np.ndarray:
    """Sum the counts into one record per bigram."""
    records = records[np.argsort(records["bigram"])]
    starts, _ = find_runs(records["bigram"])
    totals = records[starts]
    totals["counts"] = np.add.reduceat(records["counts"], starts)
    return totals


def _count_bigrams(buckets: int, batches: Batches) -> Batches:
    """Count bigrams and contexts within a partition, bucketed by token so that a token's counts are co-located."""

    def count_per_document(chunk: pa.RecordBatch) -> np.ndarray:
        previous, token, lengths = tokenize(chunk["text"])
        bigrams = previous << 32 | token
        row_indices = np.repeat(np.arange(len(chunk), dtype=np.uint64), lengths)
        keys = mix64(bigrams) + row_indices
        order = np.argsort(keys)
        unique_indices = order[find_runs(keys[order])[0]]
        records = np.empty(len(unique_indices), _BIGRAM_COUNT_DTYPE)
        records["bigram"] = bigrams[unique_indices]
        records["counts"] = np.eye(2, dtype=np.uint32)[
            to_numpy(chunk["label"])[row_indices[unique_indices]]
        ]
        return records

    for records in map(
        _sum_by_bigram, coalesce_arrays(map(count_per_document, iter_chunks(batches)))
    ):
        contexts = records.copy()
        contexts["bigram"] = _ANY << 32 | records["bigram"] >> 32
        records = np.concatenate([records, _sum_by_bigram(contexts)])
        yield pack(records, records["bigram"] & 0xFFFFFFFF, buckets)


def _count_tokens(bucket: pa.Table) -> pa.Table:
    """Return one row per token, with its context and continuation counts, and one row per frequent bigram."""
    records = _sum_by_bigram(from_binary_array(bucket["records"], _BIGRAM_COUNT_DTYPE))
    previous = (records["bigram"] >> 32).view(np.int64)
    token = (records["bigram"] & 0xFFFFFFFF).view(np.int64)
    counts = records["counts"].astype(np.int64)
    is_token = previous == _ANY
    token_indices = np.searchsorted(token[is_token], token)
    continuation_counts = [
        np.bincount(token_indices, ~is_token & (class_counts > 0)).astype(np.int64)
        for class_counts in counts.T
    ]
    selected = np.flatnonzero(is_token | (counts.sum(axis=1) >= _MIN_FEATURE_COUNT))
    columns = [
        previous[selected],
        token[selected],
        *counts[selected].T.copy(),
        *[
            class_counts[token_indices[selected]]
            for class_counts in continuation_counts
        ],
    ]
    return pa.table(
        columns,
        ["previous", "token", "ordinary", "toxic", "ordinary_kinds", "toxic_kinds"],
    )


def _log_likelihood_ratio(
    ordinary_col: str, toxic_col: str, totals: np.ndarray
) -> Column:
    """Return half the G-test statistic of two count columns, with expected counts proportional to class ``totals``."""
    row_total = F.col(ordinary_col) + F.col(toxic_col)
    proportions = (totals / totals.sum()).tolist()
    terms = [
        F.col(name) * F.log(F.col(name) / (row_total * proportion))
        for name, proportion in zip((ordinary_col, toxic_col), proportions)
    ]
    return sum(F.coalesce(term, F.lit(0.0)) for term in terms)


def _estimate_model(
    counts: DataFrame, prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Collect only the discriminative n-grams to the driver and convert their counts to probability ratios."""
    tokens = counts.filter(F.col("previous") == _ANY)
    bigrams = counts.filter(F.col("previous") != _ANY)
    sums = (
        tokens.agg(*map(F.sum, ("ordinary", "toxic", "ordinary_kinds", "toxic_kinds")))
        .fillna(0)
        .first()
    )
    totals = np.array(sums[:2], float)
    continuation_totals = np.array(sums[2:], float)
    if not totals.all():
        empty_table = _LookupTable(np.empty(0, np.uint64), np.empty(0))
        return ToxicityModel(prior, empty_table, empty_table, empty_table, 0.0)

    # Correct for multiple comparisons: among this many n-grams, hardly any would reach the threshold by chance.
    min_llr = math.log(
        1
        + counts.filter(
            F.col("ordinary") + F.col("toxic") >= _MIN_FEATURE_COUNT
        ).count()
    )
    rates = [
        F.col(name) / total
        for name, total in zip(("ordinary", "toxic"), totals.tolist())
    ]
    meets_min_ratio = F.greatest(*rates) >= config.min_ratio * F.least(*rates)

    def select_features(df: DataFrame, llr: Column) -> DataFrame:
        ranked = df.filter(meets_min_ratio & (llr >= min_llr)).orderBy(
            llr.desc(), "previous", "token"
        )
        return ranked.limit(config.max_entries)

    top_tokens = (
        select_features(
            tokens,
            _log_likelihood_ratio("ordinary_kinds", "toxic_kinds", continuation_totals),
        )
        .toArrow()
        .sort_by("token")
    )
    contexts = tokens.select("token", "ordinary", "toxic").toDF(
        "previous", "ordinary_after", "toxic_after"
    )
    top_bigrams = contexts.join(
        F.broadcast(
            select_features(bigrams, _log_likelihood_ratio("ordinary", "toxic", totals))
        ),
        "previous",
    ).toArrow()
    top_bigrams = top_bigrams.sort_by(
        [("previous", "ascending"), ("token", "ascending")]
    )
    return _fit_kneser_ney(
        top_tokens, top_bigrams, continuation_totals, prior, config.discount
    )


def _fit_kneser_ney(
    top_tokens: pa.Table,
    top_bigrams: pa.Table,
    continuation_totals: np.ndarray,
    prior: float,
    discount: float,
) -> ToxicityModel:
    """Apply the module's Kneser-Ney formulas to the selected tokens and bigrams, using one array column per class."""

    def stack_class_counts(table: pa.Table, suffix: str) -> np.ndarray:
        return np.stack(
            [to_numpy(table[name + suffix]) for name in ("ordinary", "toxic")], axis=1
        ).astype(float)

    def log_ratio(values: np.ndarray) -> np.ndarray:
        return np.log(values[..., 1] / values[..., 0])

    top_token_ids = to_numpy(top_tokens["token"]).astype(np.uint64)
    backoff_mass = continuation_totals - np.maximum(
        stack_class_counts(top_tokens, "_kinds") - discount, 0
    ).sum(axis=0)

    def compute_unigram_probs(table: pa.Table) -> np.ndarray:
        continuation_counts = stack_class_counts(table, "_kinds")
        discounted_counts = (
            np.maximum(continuation_counts - discount, 0)
            * np.isin(to_numpy(table["token"]).astype(np.uint64), top_token_ids)[
                :, None
            ]
        )
        pooled_probs = (continuation_counts - discounted_counts).sum(
            axis=1, keepdims=True
        ) / backoff_mass.sum()
        return (discounted_counts + backoff_mass * pooled_probs) / continuation_totals

    previous, token = (
        to_numpy(top_bigrams[name]).astype(np.uint64) for name in ("previous", "token")
    )
    discounted_probs = np.maximum(
        stack_class_counts(top_bigrams, "") - discount, 0
    ) / np.maximum(stack_class_counts(top_bigrams, "_after"), 1)
    starts, lengths = find_runs(previous)
    backoff = 1 - np.add.reduceat(discounted_probs, starts)
    bigram_probs = discounted_probs + np.repeat(
        backoff, lengths, axis=0
    ) * compute_unigram_probs(top_bigrams)
    return ToxicityModel(
        prior,
        _LookupTable(previous << 32 | token, log_ratio(bigram_probs)),
        _LookupTable(previous[starts], log_ratio(backoff)),
        _LookupTable(top_token_ids, log_ratio(compute_unigram_probs(top_tokens))),
        float(log_ratio(backoff_mass / continuation_totals)),
    )
