"""Shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010)."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from talkmill.llm.core import arrays
from talkmill.llm.core.words import hash_shingles, split_words

# Vectorized predicate: takes left and right row indices and returns a mask of matching pairs.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Shingles per chunk, sized to stay in the CPU cache across all permutations.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class MinHash:
    """Finds sets of `shingle_words`-word shingles with Jaccard similarity of at least `percent`.

    A signature stores the low `bits` bits of each of the `permutations` MinHash values. The LSH
    band height and the minimum estimate for exact verification are derived from `miss_rate`, which
    bounds each step's false negative rate for pairs exactly at the threshold. The rate is much
    lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "signatures must fill 64-bit words with 1, 2, 4 or 8 bits a minimum"
            )
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity a percentage above zero"
            )

    @cached_property
    def band_height(self) -> int:
        """The most rows per LSH band that `miss_rate` allows, which minimizes false positives."""
        threshold = self.percent / 100
        n_perms = self.permutations
        heights = range(1, n_perms + 1)
        valid_heights = (
            h for h in heights if (1 - threshold**h) ** (n_perms // h) <= self.miss_rate
        )
        return max(valid_heights, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate.

        A pair exactly at the threshold falls below it with probability at most `miss_rate`.
        """
        n_perms = self.permutations
        collision_prob = 2.0**-self.bits
        p = collision_prob + (1 - collision_prob) * self.percent / 100
        pmf = (
            math.comb(n_perms, k) * p**k * (1 - p) ** (n_perms - k)
            for k in range(n_perms + 1)
        )
        return self._corrected(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a ragged array."""
        words = split_words(texts)
        hashes, offsets = hash_shingles(words.hashes, words.offsets, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = arrays.is_run_start(hashes)
        distinct_mask[offsets[offsets < len(hashes)]] = True
        return hashes[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]

    def minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a row of MinHash values per set, one per permutation. Empty sets get zeros."""
        seeds = arrays.mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        multipliers = seeds.astype(np.uint32) | 1
        values = hashes.astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        bounds = np.append(offsets[nonempty_rows], offsets[-1])
        raw_minima = np.empty((self.permutations, len(nonempty_rows)), np.uint32)
        for rows in arrays.row_slices(bounds, _CACHED_SHINGLES):
            chunk = values[bounds[rows.start] : bounds[rows.stop]]
            permuted = np.empty_like(chunk)
            starts = bounds[rows] - bounds[rows.start]
            for i, multiplier in enumerate(multipliers):
                np.multiply(chunk, multiplier, out=permuted)
                np.minimum.reduceat(permuted, starts, out=raw_minima[i, rows])
        minima = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        # Mix the minima because the low bits of a product barely depend on the multiplier.
        minima[nonempty_rows] = arrays.mix64(raw_minima.T + seeds)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one key per LSH band for each set. Sets that share a key are candidates."""
        n_bands = self.permutations // self.band_height
        banded = minima[:, : n_bands * self.band_height].reshape(
            len(minima), n_bands, -1
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into one row of 64-bit words per set."""
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        return (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signature pairs, correcting for random collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**step
        diff_bits &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.permutations - np.bitwise_count(diff_bits).sum(axis=1)
        )

    def plausible(self, members: pa.Table) -> PairTest:
        """Build a predicate that prefilters row pairs by ``signature`` and ``n_shingles`` ratio."""
        packed, _ = arrays.to_ragged_bytes(members["signature"])
        signatures = packed.view(np.uint64).reshape(len(members), -1)
        sizes = arrays.numbers(members["n_shingles"])

        def check_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            a, b = sizes[left], sizes[right]
            sizes_compatible = 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
            estimates = self.estimate(signatures[left], signatures[right])
            return sizes_compatible & (estimates >= self.least_estimate)

        return check_pairs

    def confirmed(self, members: pa.Table) -> PairTest:
        """Build a predicate that applies `plausible`, then checks exact Jaccard on ``shingles``.

        Each call to the predicate must use at most one distinct left row per ``tile``.
        """
        prefilter = self.plausible(members)
        sizes = arrays.numbers(members["n_shingles"])
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        hashes = arrays.to_ragged_bytes(members["shingles"])[0].view(np.int64)
        tiles = np.repeat(arrays.numbers(members["tile"]), sizes)
        distinct_hashes, shingle_ids = np.unique(hashes + tiles, return_inverse=True)
        in_left = np.zeros(len(distinct_hashes), np.int32)

        def check_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = prefilter(left, right)
            left, right = left[is_match], right[is_match]
            pivots = np.unique(left)
            pivot_shingle_ids = shingle_ids[
                arrays.ranges(starts[pivots], sizes[pivots])
            ]
            in_left[pivot_shingle_ids] = 1
            is_shared = in_left[shingle_ids[arrays.ranges(starts[right], sizes[right])]]
            in_left[pivot_shingle_ids] = 0
            n_shared = arrays.reduce_rows(
                np.add, is_shared, arrays.lengths_to_offsets(sizes[right])
            ).astype(int)
            is_match[is_match] = 100 * n_shared >= self.percent * (
                sizes[left] + sizes[right] - n_shared
            )
            return is_match

        return check_pairs

    def _corrected(self, n_matches):
        collision_prob = 2.0**-self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)
