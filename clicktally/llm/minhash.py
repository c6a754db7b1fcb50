"""MinHash signatures, LSH band keys and odd sketches for shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each sample. Samples that two documents share
cancel in the XOR of their sketches, so all its bits measure the few samples that differ. That makes it most
precise for high similarities, where a signature of the same size is least informative.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicktally.llm.arrays import mix64, counts_to_offsets
from clicktally.llm.words import Words, hash_ngrams

# False negative rate of LSH banding, or of the sketch filter, for a pair exactly at the threshold.
_MISS_RATE = 3.4e-6
_MISS_SIGMAS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Parameters and hashing for near-duplicate detection. ``percent`` is the minimum Jaccard similarity of a match."""

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    sketch_bits: int = 2048
    band_rows: int = 4
    shared_bands: int = 3

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "shingles need a word, percent must be 1 to 100, and sketch_bits a multiple of 64"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands for a matching pair to share ``shared_bands`` with high probability."""
        p_match = (self.percent / 100) ** self.band_rows
        for bands in range(self.shared_bands, self.samples // self.band_rows + 1):
            p_miss = sum(
                math.comb(bands, k) * p_match**k * (1 - p_match) ** (bands - k)
                for k in range(self.shared_bands)
            )
            if p_miss <= _MISS_RATE:
                return bands
        raise ValueError(
            f"a similarity of {self.percent}% needs more samples or fewer band_rows"
        )

    @property
    def most_odd_bits(self) -> int:
        """A high-probability upper bound on the Hamming distance between the sketches of a matching pair."""
        similarity = self.percent / 100
        load = 2 * self.samples * (1 - similarity) / self.sketch_bits
        expected_distance = self.sketch_bits / 2 * (1 - math.exp(-2 * load))
        sampling_variance = (
            4 * self.samples * similarity * (1 - similarity) * math.exp(-4 * load)
        )
        collision_variance = (
            self.sketch_bits / 4 * (1 - math.exp(-4 * load) * (1 + 4 * load))
        )
        return math.ceil(
            expected_distance
            + _MISS_SIGMAS * math.sqrt(sampling_variance + collision_variance)
        )

    def similarity(self, distance: np.ndarray | int) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * np.asarray(distance, float) / self.sketch_bits, 1 / self.sketch_bits
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        sets = []
        for start, count in zip(words.first.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                sets.append(hash_ngrams(hashes[start : start + count], count) + count)
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(
                    sorted_shingles[
                        np.concatenate(
                            [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                        )
                    ]
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. Rows for empty sets are placeholders."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = (mix64(np.concatenate(padded_sets)) >> 32).astype(np.uint32) | 1
        starts = counts_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
        multipliers = (
            mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        indexed_hashes = (
            np.stack(min_hashes, axis=1).astype(np.uint64)
            | np.arange(self.samples, dtype=np.uint64) << 32
        )
        return mix64(indexed_hashes)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature."""
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            len(signatures), -1, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit words per signature, with each bit set if an odd number of samples hash to it."""
        n_rows, n_bits = len(signatures), self.sketch_bits
        bit_indices = (signatures % n_bits).view(np.int64) + np.arange(n_rows)[
            :, None
        ] * n_bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_rows * n_bits).astype(np.uint8)
            & 1
        )
        return np.packbits(parity).view(np.uint64).reshape(n_rows, -1)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between each pair of sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)
