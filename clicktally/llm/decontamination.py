"""Detect benchmark items in training documents, including edited or paraphrased copies.

Item n-grams serve as seeds. The passages around seed hits are joined to the items, and each pair is scored with a
word-level Smith-Waterman alignment. Candidates with a rare seed are aligned directly. The many candidates with only
common seeds are first trimmed using a guaranteed upper bound on the score, then deduplicated before alignment. Seed
frequency therefore affects the cost, but never the result.

The corpus is scanned twice, to count n-grams and to extract passages, and only those passages are shuffled. Only a
Bloom filter of bounded size is sent to all tasks, regardless of benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.arrays import (
    Batches,
    to_binary_array,
    iter_chunks,
    to_list_array,
    to_numpy,
    counts_to_offsets,
    concat_ranges,
    make_arrow_mapper,
    find_runs,
)
from clicktally.llm.buckets import coalesce_arrays
from clicktally.llm.corpus import hint_shuffle_join, stored, text_or_empty, select_texts
from clicktally.llm.salting import salt, salted_join
from clicktally.llm.words import hash_ngrams, split_normalized_words

MATCH, MISMATCH, GAP = 2, -1, -1

_PASSAGE_SCHEMA = "doc_id long, first_word long, words binary, hits array<struct<gram: long, at: long>>"
_TRIMMED_EXCERPT_SCHEMA = "doc_id long, item long, first_word long, words binary"
_ALIGNMENT_SCHEMA = "item_id long, score int, similarity double, start long, end long"
_WORD_BYTES = 8


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    The alignment must score at least as high as a verbatim match of the fraction ``share`` of the item. To exclude
    common phrases, that length has a floor of ``least_words`` (or the full item, if shorter). It is capped at
    ``ample_words``. An n-gram of ``seed_words`` words is rare if joining its corpus occurrences to items produces at
    most ``rare_pairs`` pairs.
    """

    seed_words: int = 3
    rare_pairs: int = 32
    share: float = 0.5
    least_words: int = 7
    ample_words: int = 13

    def required_score(self, item_length: int) -> float:
        return MATCH * min(
            max(self.share * item_length, min(item_length, self.least_words)),
            self.ample_words,
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Case and punctuation are ignored. Each row has ``doc_id``, ``item_id``, the best alignment's ``score``, its
    ``similarity`` (the score as a fraction of the item's maximum), and the aligned word offsets in the document,
    from ``start`` to ``end`` (exclusive). Ties are broken in favour of the earliest alignment.

    Uncontaminated documents, including null and empty ones, produce no rows. Duplicate rows in either input count
    once. Items shorter than a seed never match, and items with a null id are reported with a null ``item_id``.
    Documents and items are never truncated.
    """
    texts = select_texts(docs)
    deduped = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    items = deduped.mapInArrow(
        partial(_tokenize_items, matching),
        "item_id long, item_words binary, grams array<long>",
    )
    items = stored(items.withColumn("item", F.xxhash64("item_id", "item_words")))
    length = (F.length("item_words") / _WORD_BYTES).cast("long").alias("length")
    grams = items.select(
        "item", length, salt("item"), F.posexplode("grams").alias("offset", "gram")
    )
    seeds = stored(_find_seed_ngrams(grams, texts, matching))

    max_item_length = seeds.agg(F.max("length")).first()[0] or 0
    extract_passages = partial(
        _extract_passages, _BloomFilter(seeds), matching.seed_words, 2 * max_item_length
    )
    passages = texts.mapInArrow(extract_passages, _PASSAGE_SCHEMA)
    passages = stored(
        passages.withColumn("passage", F.xxhash64("doc_id", "first_word", "words"))
    )

    excerpts = stored(_extract_excerpts(passages, seeds))
    items = items.drop("grams")
    matches = _align_excerpts(
        salted_join(excerpts.filter("rare"), items, "item"), "doc_id", matching
    )
    matches = matches.unionByName(
        _match_common_excerpts(excerpts.filter("NOT rare"), items, matching)
    )
    rank_window = Window.partitionBy("doc_id", "item_id").orderBy(
        F.desc("score"), "start", "end", "similarity"
    )
    return (
        matches.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


class _BloomFilter:
    """Bloom filter over a ``gram`` column, used by tasks to prefilter n-grams. Uses at most 16 MB.

    A very large benchmark produces more false positives, which the join with the actual n-grams then drops.
    """

    _MOST_BITS = 1 << 27
    _PROBES = 4

    def __init__(self, grams: DataFrame):
        num_bits = min(self._MOST_BITS, 128 << grams.count().bit_length())
        self._mask = num_bits - 1
        low_bits = F.col("gram").bitwiseAND(self._mask)
        step = F.shiftrightunsigned("gram", 32)
        probes = F.array(
            *[
                (low_bits + probe * step).bitwiseAND(self._mask)
                for probe in range(self._PROBES)
            ]
        )
        nonzero_words = (
            grams.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[to_numpy(nonzero_words["word"])] = to_numpy(nonzero_words["bits"])
        self._bytes = bitset.view(np.uint8)

    def matches(self, grams: np.ndarray) -> np.ndarray:
        """Return the indices of the ``grams`` that may be in the filter."""
        indices = np.arange(len(grams))
        for probe in range(self._PROBES):
            bit = (grams + probe * (grams >> 32) & self._mask).view(np.int64)
            present = np.flatnonzero(
                self._bytes[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
            )
            indices, grams = indices[present], grams[present]
        return indices


class _NgramHits:
    """Positions of the n-grams that pass a Bloom filter: ``at`` indexes ``hashes`` and ``row`` indexes the texts."""

    def __init__(self, texts: pa.Array, bloom: _BloomFilter, seed_words: int):
        words = split_normalized_words(texts)
        self.hashes = words.hashes()
        self.first = words.first
        grams = hash_ngrams(self.hashes, seed_words)
        positions = bloom.matches(grams)
        rows = np.searchsorted(words.first, positions, "right") - 1
        within_text = positions + seed_words <= words.first[rows + 1]
        self.at = positions[within_text]
        self.row = rows[within_text]
        self.grams = grams[self.at].view(np.int64)


def _tokenize_items(matching: MatchConfig, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = split_normalized_words(chunk["text"])
        hashes = words.hashes()
        counts = np.maximum(words.counts - matching.seed_words + 1, 0)
        grams = hash_ngrams(hashes, matching.seed_words)[
            concat_ranges(words.first[:-1], counts)
        ].view(np.int64)
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "item_words": to_binary_array(hashes, words.counts),
                "grams": to_list_array(grams, counts),
            }
        )


def _find_seed_ngrams(
    grams: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the item n-grams that occur in the corpus, flagged as ``rare`` based on their counts on both sides."""
    bloom = _BloomFilter(grams)

    def count_ngrams(batches: Batches) -> Batches:
        for hits in coalesce_arrays(
            _NgramHits(chunk["text"], bloom, matching.seed_words).grams
            for chunk in iter_chunks(batches)
        ):
            yield pa.record_batch(
                list(np.unique(hits, return_counts=True)), ["gram", "in_corpus"]
            )

    pair_counts = stored(
        texts.select("text")
        .mapInArrow(count_ngrams, "gram long, in_corpus long")
        .unionByName(
            grams.select("gram", F.lit(1).alias("in_items")), allowMissingColumns=True
        )
        .groupBy("gram")
        .agg(
            F.coalesce(F.sum("in_corpus") * F.sum("in_items"), F.lit(0)).alias("pairs")
        )
    )
    return (
        salted_join(grams, pair_counts, "gram")
        .filter(F.col("pairs") > 0)
        .select(
            "gram",
            "item",
            "offset",
            "length",
            (F.col("pairs") <= matching.rare_pairs).alias("rare"),
        )
    )


def _extract_passages(
    seeds: _BloomFilter, seed_words: int, reach: int, batches: Batches
) -> Batches:
    """Extract the passages within ``reach`` words of any seed hit, merging overlapping ranges."""
    for chunk in iter_chunks(batches):
        hits = _NgramHits(chunk["text"], seeds, seed_words)
        run_starts, counts = find_runs(
            hits.row, np.cumsum(np.diff(hits.at, prepend=0) > 2 * reach)
        )
        rows = hits.row[run_starts]
        starts = np.maximum(hits.at[run_starts] - reach, hits.first[rows])
        lengths = (
            np.minimum(hits.at[run_starts + counts - 1] + reach, hits.first[rows + 1])
            - starts
        )
        hit_structs = pa.StructArray.from_arrays(
            [hits.grams, hits.at - np.repeat(starts, counts)], ["gram", "at"]
        )
        yield pa.record_batch(
            {
                "doc_id": to_numpy(chunk["doc_id"])[rows],
                "first_word": starts - hits.first[rows],
                "words": to_binary_array(
                    hits.hashes[concat_ranges(starts, lengths)], lengths
                ),
                "hits": to_list_array(hit_structs, counts),
            }
        )


def _extract_excerpts(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract an excerpt at each candidate item position implied by the seed hits, padded to allow for insertions."""
    hits = passages.select("passage", salt("passage"), F.inline("hits"))
    item_start = F.col("at") - F.col("offset")
    length = F.col("length")
    candidates = (
        salted_join(hits, seeds, "gram")
        .groupBy("passage", "item", F.floor(item_start / length))
        .agg(
            F.greatest(F.min(item_start - length), F.lit(0)).alias("from"),
            F.max(item_start + 2 * length).alias("to"),
            F.bool_or("rare").alias("rare"),
        )
    )
    first_byte = F.col("from") * _WORD_BYTES + 1
    num_bytes = (F.col("to") - F.col("from")) * _WORD_BYTES
    return candidates.join(hint_shuffle_join(passages), "passage").select(
        "doc_id",
        "item",
        "rare",
        salt("passage"),
        (F.col("first_word") + F.col("from")).alias("first_word"),
        F.substring("words", first_byte.cast("int"), num_bytes.cast("int")).alias(
            "words"
        ),
    )


def _match_common_excerpts(
    excerpts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Trim, deduplicate and align the excerpts that have only common seeds.

    Most of them contain either just a common phrase or the same match as many other excerpts.
    """
    trim = make_arrow_mapper(partial(_trim_excerpts, matching), _TRIMMED_EXCERPT_SCHEMA)
    candidates = salted_join(excerpts, items, "item").mapInArrow(
        trim, _TRIMMED_EXCERPT_SCHEMA
    )
    excerpt_key = F.concat_ws(":", "item", F.sha2("words", 256))
    candidates = stored(
        candidates.withColumns(
            {"excerpt": excerpt_key, "salt": salt("doc_id", "first_word")}
        )
    )
    deduped = candidates.select("excerpt", "item", "words").distinct()
    deduped = deduped.withColumns({"first_word": F.lit(0), "salt": salt("excerpt")})
    matches = _align_excerpts(salted_join(deduped, items, "item"), "excerpt", matching)
    bounds = [
        (F.col("first_word") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    return salted_join(candidates, matches, "excerpt").select(
        "doc_id", "item_id", "score", "similarity", *bounds
    )


def _trim_excerpts(matching: MatchConfig, batches: Batches) -> Iterator[tuple]:
    """Trim each excerpt to the span that an alignment with the required score could match, or drop it if none exists.

    The upper bound on a span's score treats every word that also occurs in the item as a match.
    """
    for pair, item, passage in _iter_pairs(batches):
        sorted_words = np.sort(item)
        in_item = (
            sorted_words.take(sorted_words.searchsorted(passage), mode="clip")
            == passage
        )
        prefix_sums = counts_to_offsets(np.where(in_item, MATCH, max(MISMATCH, GAP)))
        upper_bounds = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        candidates = np.flatnonzero(
            in_item & (upper_bounds >= matching.required_score(len(item)))
        )
        if len(candidates):
            start = int(candidates[0])
            end = int(candidates[-1]) + 1
            yield pair["doc_id"], pair["item"], pair["first_word"] + start, passage[
                start:end
            ].tobytes()


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and the first such alignment's end offsets in the item and passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # The gap penalty is linear, so a running maximum covers gaps of every length in the passage.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def _iter_pairs(batches: Batches) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each row with the word hashes of its item and its excerpt."""
    for pair in (
        row for chunk in iter_chunks(batches, "words") for row in chunk.to_pylist()
    ):
        yield pair, np.frombuffer(pair["item_words"], np.uint64), np.frombuffer(
            pair["words"], np.uint64
        )


def _align_excerpts(pairs: DataFrame, key: str, matching: MatchConfig) -> DataFrame:
    """Return the ``key`` column and best alignment for each excerpt that matches its item."""
    schema = f"{key} {pairs.schema[key].dataType.simpleString()}, {_ALIGNMENT_SCHEMA}"
    return pairs.mapInArrow(
        make_arrow_mapper(partial(_align_batches, matching, key), schema), schema
    )


def _align_batches(
    matching: MatchConfig, key: str, batches: Batches
) -> Iterator[tuple]:
    for pair, item, passage in _iter_pairs(batches):
        min_score, passage_words = matching.required_score(len(item)), set(
            passage.tolist()
        )
        if MATCH * sum(word in passage_words for word in item.tolist()) < min_score:
            continue
        score, item_end, end = smith_waterman(item, passage)
        if score >= min_score:
            length = smith_waterman(item[:item_end][::-1], passage[:end][::-1])[2]
            end += pair["first_word"]
            yield pair[key], pair["item_id"], score, score / (
                MATCH * len(item)
            ), end - length, end
