"""Word shingling, MinHash signatures and LSH banding for a given similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import xxhash

from orbitherm.llm.arrays import lengths_to_offsets
from orbitherm.llm.words import WHITESPACE_LOWER_TABLE, Words


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    For a pair exactly at the threshold, banding and signature comparison each have a false negative
    rate of at most `miss_rate`. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold lies above 0 and up to 1"
            )
        if self._band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for this threshold and miss rate"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The decimal threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    @cached_property
    def band_size(self) -> int:
        """The largest band size that satisfies `miss_rate`, which minimises false positives."""
        sizes = range(1, self.n_hashes + 1)
        return max(
            size for size in sizes if self._band_miss_rate(size) <= self.miss_rate
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature values for a pair to remain a candidate."""
        n, p = self.n_hashes, self.ratio
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(probability <= self.miss_rate for probability in cdf)

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
        `shingle_words` words is treated as a single shingle.
        """
        words = Words.of(texts, WHITESPACE_LOWER_TABLE)
        shingles, counts = words.gram_hashes(self.shingle_words, short_as_one=True)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = np.ones(len(shingles), bool)
        distinct_mask[1:] = shingles[1:] != shingles[:-1]
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift universal hashing."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        hashed = np.empty_like(shingles)
        min_hashes = np.zeros((self.n_hashes, len(offsets) - 1), np.uint64)
        for row, (multiplier, addend) in zip(min_hashes, self._coefficients):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += addend
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray(min_hashes.T >> 32, np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band. Different bands share no keys."""
        n_bands = self.n_hashes // self.band_size
        weighted = (signatures * self._coefficients[:, 0])[
            :, : n_bands * self.band_size
        ]
        return weighted.reshape(len(signatures), n_bands, self.band_size).sum(axis=2)

    def _band_miss_rate(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (self.n_hashes // band_size)

    @cached_property
    def _coefficients(self) -> np.ndarray:
        coefficients = [
            xxhash.xxh3_64_intdigest(b"%d" % n) | 1 for n in range(2 * self.n_hashes)
        ]
        return np.array(coefficients, np.uint64).reshape(self.n_hashes, 2)
