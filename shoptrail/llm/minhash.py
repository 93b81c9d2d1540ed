"""Executor-side computation and comparison of shingle sets and b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.batches import (
    Words,
    hash_strings,
    sizes_to_offsets,
    mix64,
    span_indices,
)

# Skip exact verification of a pair whose estimated similarity is this many standard deviations below the threshold.
ESTIMATE_MARGIN = 6

_SHINGLES_PER_BLOCK = 512
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, after ASCII
    lower-casing. A shorter text has one shingle, and a text without words has none. A signature keeps the low ``bits``
    of each of ``n_hashes`` MinHash values. LSH bands are as wide as possible while keeping the false negative rate at
    most ``max_miss`` for a pair exactly at the Jaccard ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        if self.n_hashes < 64 or self.n_hashes % 64 or not 1 <= self.bits <= 16:
            raise ValueError("n_hashes must be a multiple of 64, and bits from 1 to 16")

    @cached_property
    def band_width(self) -> int:
        """The number of MinHash values per LSH band."""
        widths = range(1, self.n_hashes + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (self.n_hashes // w) <= self.max_miss
            ),
            default=1,
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        hash_seeds = np.arange(1, self.n_hashes + 1, dtype=np.uint64) + np.uint64(
            self.seed * self.n_hashes % 2**63
        )
        return mix64(hash_seeds) | np.uint64(1)

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        starts = sizes_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[span_indices(starts[:-1], words.counts)] = hash_strings(words.distinct)[
            words.codes
        ]
        hashes = padded
        for offset in range(1, self.shingle_words):
            hashes = mix64(hashes[:-1]) + padded[offset:]
        n_shingles = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _sorted_distinct(hashes[start : start + n])
            for start, n in zip(starts.tolist(), n_shingles.tolist())
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash values, with one row per set and one column per hash function."""
        multipliers = self._multipliers.astype(np.uint32)
        minima = np.full((len(sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32)
        for row, shingles in zip(minima, sets):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_BLOCK):
                np.minimum(
                    row,
                    (values[start : start + _SHINGLES_PER_BLOCK] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return minima

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each set. Sets that share a key are candidate pairs."""
        n_bands = self.n_hashes // self.band_width
        terms = mix64(minima + self._multipliers)[:, : n_bands * self.band_width]
        return (
            terms.reshape(len(minima), n_bands, self.band_width)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's MinHash values into a row of bytes, one bit plane at a time, least significant first."""
        return np.hstack(
            [np.packbits(minima >> bit & 1, axis=1) for bit in range(self.bits)]
        )

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity, correcting for random collisions in the low bits."""
        planes = signatures.view(np.uint64).reshape(len(signatures), self.bits, -1).T
        n_mismatches = sum(
            np.bitwise_count(
                np.bitwise_or.reduce(word[:, :, None] ^ word[:, None, :])
            ).astype(np.int32)
            for word in planes
        )
        p_collision = 2.0**-self.bits
        return (1 - n_mismatches / self.n_hashes - p_collision) / (1 - p_collision)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.threshold
        return self.threshold - ESTIMATE_MARGIN * math.sqrt(
            p_match * (1 - p_match) / self.n_hashes
        ) / (1 - p_collision)

    def reach_threshold(self, sets: list[np.ndarray]) -> np.ndarray:
        """Test off-diagonal pairs of ``sets`` against the Jaccard threshold, using exact integer arithmetic."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return threshold.denominator * intersections >= threshold.numerator * (
            sizes[:, None] + sizes - intersections
        )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the set-shingle incidence matrix, in bounded column blocks."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    set_idx = set_idx[is_shared]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[set_idx[block], columns[block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
