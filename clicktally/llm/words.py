"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktally.llm.arrays import mix64, counts_to_offsets, concat_ranges

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words:
    """The words of a batch of texts, stored as offsets into a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word ``first[t]``, and
    occupies ``data`` from ``text_starts[t]`` up to the separator space before ``text_starts[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NOT_SPACE):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in full, in 8-byte blocks. ``data`` must have eight bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_blocks)
    offsets = concat_ranges(1, n_tail_blocks) * 8
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
        counts_to_offsets(n_tail_blocks)[:-1],
    )
    return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, for comparisons that ignore case and punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return Words(pc.utf8_lower(cleaned), _LETTER_OR_DIGIT)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``length`` by doubling; the last step may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` items, including n-grams that cross text boundaries."""
    for step in _doubling_steps(length):
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
    return hashes


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values
