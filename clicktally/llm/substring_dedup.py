"""Substring deduplication: remove passages that occur in an earlier document, using level-wise n-gram doubling.

A window of words can only repeat if the shorter n-grams inside it do. Each level finds the n-grams of its length
that occur in multiple documents. Only those are extended to twice the length, and only the surrounding text is
passed to the next level, until the full window length is reached or no candidates remain.

The first level does not need to compare every short n-gram. Each full window is represented by its minimizer, the
n-gram with the smallest hash, which is then extended deterministically. Identical windows therefore select the same
anchor n-gram at every level, so no duplicate is missed, while adjacent windows usually share one anchor and one record.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktally.llm.arrays import (
    Batches,
    iter_chunks,
    from_binary_array,
    to_list_array,
    mix64,
    to_numpy,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from clicktally.llm.buckets import PACKED_SCHEMA, bucket_count, pack, coalesce_arrays
from clicktally.llm.corpus import (
    hint_shuffle_join,
    stored,
    total_text_bytes,
    select_texts,
)
from clicktally.llm.words import Words, hash_ngrams, sliding_minimum

# An anchor n-gram's 96-bit hash, and the word range covered by the full windows it represents.
_PROBE = np.dtype(
    [
        ("hash", "<u8"),
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
    ]
)
_SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])

_FOUND = "doc_id long, found_starts array<int>, found_ends array<int>"
_EXCERPTS = "doc_id long, text string, starts array<int>, lengths array<int>"
_RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"

_TYPICAL_WORD_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so the first occurrence is always kept, as are repeats within one document. The search starts at ``window``
    halved ``doublings`` times; this affects the cost but not the result.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed``, and the ``removed`` word index ranges, end exclusive. Nothing is removed from null, empty or short
    texts, and long texts are searched in full. Rows with the same id are one document and have the same ranges removed.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings must not be negative")
    seed_length = -(-window >> doublings)
    *prefilter_levels, _ = levels = sorted(
        {min(seed_length << level, window) for level in range(doublings + 1)}
    )

    texts = candidates = select_texts(docs)
    size = total_text_bytes(candidates)
    for level in range(len(prefilter_levels)):
        if not size:
            break
        candidate_ranges = _find_repeats(candidates, size, levels[: level + 1], window)
        candidates = stored(
            candidates.join(hint_shuffle_join(candidate_ranges), "doc_id").mapInArrow(
                _keep_matched_ranges, _EXCERPTS
            )
        )
        size = total_text_bytes(candidates)
    duplicate_ranges = _find_repeats(candidates, size, levels, window)
    return texts.join(hint_shuffle_join(duplicate_ranges), "doc_id", "left").mapInArrow(
        _remove_matched_ranges, _RESULT
    )


def _find_repeats(
    candidates: DataFrame, size: int, levels: list[int], window: int
) -> DataFrame:
    """Return each document's word ranges covered by full windows whose anchor of length ``levels[-1]`` is repeated.

    Below the full window length, first occurrences are included because the next level compares against them.
    """
    is_final = levels[-1] == window
    probes_per_word = (
        1 if is_final else min(1, 2 ** len(levels) / (window - levels[0] + 2))
    )
    n_buckets = bucket_count(
        candidates.sparkSession, size / _TYPICAL_WORD_BYTES * probes_per_word
    )

    def emit_probes(batches: Batches) -> Batches:
        for probes in coalesce_arrays(
            _build_probes(chunk, levels, window) for chunk in iter_chunks(batches)
        ):
            is_repeated, has_earlier = _flag_duplicate_probes(probes)
            # Duplicates found map-side need no further matching, so a hot n-gram only sends its first occurrence
            # to its hash bucket.
            resolved = _to_passthrough_records(
                probes[has_earlier if is_final else is_repeated]
            )
            yield pack(resolved, resolved["doc_id"], n_buckets)
            yield pack(probes[~has_earlier], probes["hash"][~has_earlier], n_buckets)

    def match_probes(bucket: pa.Table) -> pa.Table:
        records = from_binary_array(bucket["records"], _PROBE)
        probes = records[records["check"] != 0]
        is_repeated, has_earlier = _flag_duplicate_probes(probes)
        spans = _merge_spans(
            np.concatenate(
                [
                    records[records["check"] == 0],
                    probes[has_earlier if is_final else is_repeated],
                ]
            )
        )
        return pa.table(pack(spans, spans["doc_id"], n_buckets))

    matched_spans = (
        candidates.mapInArrow(emit_probes, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(match_probes, PACKED_SCHEMA)
    )
    return stored(
        matched_spans.groupBy("bucket").applyInArrow(_spans_by_document, _FOUND)
    )


def _encode_positions(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
    """Pack each word's row index (high 32 bits) and position in the original document (low 32 bits) into an integer."""
    if "starts" in chunk.schema.names:
        positions = concat_ranges(
            to_numpy(chunk["starts"].flatten()), to_numpy(chunk["lengths"].flatten())
        )
    else:
        positions = concat_ranges(0, words.counts)
    return words.owners() << 32 | positions


def _build_probes(chunk: pa.RecordBatch, levels: list[int], window: int) -> np.ndarray:
    """Build one probe for each run of adjacent full windows that share an anchor of length ``levels[-1]``."""
    words = Words(chunk["text"])
    positions = _encode_positions(chunk, words)
    hashes = words.hashes()
    last_positions = positions[window - 1 :]
    window_starts = np.flatnonzero(
        last_positions - positions[: len(last_positions)] == window - 1
    )
    anchors = window_starts
    if levels[-1] < window:
        seed_hashes = hash_ngrams(hashes, levels[0])
        indexed_hashes = seed_hashes >> 32 << 32 | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        anchors = (
            sliding_minimum(indexed_hashes, window - levels[0] + 1)[window_starts]
            & 0xFFFFFFFF
        ).view(np.int64)
        for length, next_length in pairwise(levels):
            anchors = np.where(
                anchors + next_length <= window_starts + window,
                anchors,
                np.maximum(anchors + length - next_length, window_starts),
            )
    run_starts, run_lengths = find_runs(
        anchors, window_starts - np.arange(len(window_starts))
    )

    probes = np.empty(len(run_starts), _PROBE)
    probes["hash"] = hash_ngrams(hashes, levels[-1])[anchors[run_starts]]
    probes["check"] = (
        hash_ngrams(mix64(hashes), levels[-1])[anchors[run_starts]] >> 32 | 1
    )
    probes["doc_id"] = to_numpy(chunk["doc_id"])[
        positions[window_starts[run_starts]] >> 32
    ]
    probes["start"] = positions[window_starts[run_starts]] & 0xFFFFFFFF
    probes["length"] = run_lengths + window - 1
    return probes


def _flag_duplicate_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: probes whose hash occurs in any other document, and in a document with a smaller id."""
    order = np.lexsort((probes["check"], probes["hash"]))
    starts, counts = find_runs(probes["hash"][order], probes["check"][order])
    doc_ids = probes["doc_id"][order]
    min_ids = np.minimum.reduceat(doc_ids, starts)
    max_ids = np.maximum.reduceat(doc_ids, starts)
    is_repeated, has_earlier = np.empty((2, len(probes)), bool)
    is_repeated[order], has_earlier[order] = (
        np.repeat(min_ids < max_ids, counts),
        np.repeat(min_ids, counts) < doc_ids,
    )
    return is_repeated, has_earlier


def _merge_spans(records: np.ndarray) -> np.ndarray:
    """Sort the spans in ``records`` and merge overlapping or adjacent spans within each document."""
    order = np.lexsort((records["start"], records["doc_id"]))
    doc_ids = records["doc_id"][order]
    _, counts = find_runs(doc_ids)
    starts = np.repeat(np.arange(len(counts)), counts) << 32 | records["start"][order]
    max_ends = np.maximum.accumulate(starts + records["length"][order])
    run_starts, run_lengths = find_runs(np.cumsum(starts > np.roll(max_ends, 1)))
    spans = np.empty(len(run_starts), _SPAN)
    spans["doc_id"], spans["start"] = (
        doc_ids[run_starts],
        starts[run_starts] & 0xFFFFFFFF,
    )
    spans["length"] = max_ends[run_starts + run_lengths - 1] - starts[run_starts]
    return spans


def _to_passthrough_records(probes: np.ndarray) -> np.ndarray:
    """Merge the spans of ``probes`` into pass-through records, marked by a ``check`` of 0, which no hash produces."""
    spans = _merge_spans(probes)
    records = np.zeros(len(spans), _PROBE)
    records[list(_SPAN.names)] = spans
    return records


def _spans_by_document(bucket: pa.Table) -> pa.Table:
    spans = _merge_spans(from_binary_array(bucket["records"], _SPAN))
    run_starts, counts = find_runs(spans["doc_id"])
    starts = to_list_array(spans["start"].copy(), counts)
    ends = to_list_array(spans["start"] + spans["length"], counts)
    return pa.table(
        {
            "doc_id": spans["doc_id"][run_starts],
            "found_starts": starts,
            "found_ends": ends,
        }
    )


class _MatchedRanges:
    """The matched ranges of a chunk's rows, as document word positions and as byte offsets into ``words.data``."""

    def __init__(self, chunk: pa.RecordBatch):
        self.words = Words(chunk["text"])
        positions = _encode_positions(chunk, self.words)
        rows = to_numpy(pc.list_parent_indices(chunk["found_starts"]))
        locate = partial(np.searchsorted, positions)
        starts, ends = (
            locate(rows << 32 | to_numpy(chunk[name].flatten()))
            for name in ("found_starts", "found_ends")
        )
        is_nonempty = starts < ends
        rows, starts, ends = rows[is_nonempty], starts[is_nonempty], ends[is_nonempty]
        self.starts = (positions[starts] & 0xFFFFFFFF).astype(np.int32)
        self.lengths = (ends - starts).astype(np.int32)
        self.per_row = np.bincount(rows, minlength=len(chunk))
        self.words_per_row = np.bincount(rows, self.lengths, len(chunk)).astype(
            np.int64
        )
        offsets = (
            np.stack([self.words.starts[starts], self.words.ends[ends - 1]], axis=1)
            .ravel()
            .tolist()
        )
        self.byte_edges = [
            offsets[low:high]
            for low, high in pairwise(counts_to_offsets(2 * self.per_row))
        ]

    def text(self, offsets: list[int], separator: bytes) -> bytes:
        """Join the byte slices given by alternating start and end ``offsets`` with ``separator``."""
        return separator.join(
            self.words.data[start:end]
            for start, end in zip(offsets[0::2], offsets[1::2])
        )


def _keep_matched_ranges(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        matches = _MatchedRanges(chunk)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(
                    [matches.text(offsets, b" ") for offsets in matches.byte_edges],
                    pa.string(),
                ),
                "starts": to_list_array(matches.starts, matches.per_row),
                "lengths": to_list_array(matches.lengths, matches.per_row),
            }
        )


def _remove_matched_ranges(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        matches = _MatchedRanges(chunk)
        bounds = pairwise(matches.words.text_starts.tolist())
        cleaned = [
            matches.text([start, *offsets, end - 1], b"")
            for (start, end), offsets in zip(bounds, matches.byte_edges)
        ]
        removed = pa.StructArray.from_arrays(
            [matches.starts, matches.starts + matches.lengths], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(cleaned, pa.string()),
                "n_words": matches.words.counts,
                "n_removed": matches.words_per_row,
                "removed": to_list_array(removed, matches.per_row),
            }
        )
