"""Select anchor positions based only on the bytes that follow, so duplicates share anchors."""

from dataclasses import dataclass

import numpy as np

from talkmill.llm.core import arrays

# Positions processed per chunk, which keeps the working arrays small regardless of text length.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors so that every `window` of bytes contains an anchor and its `context`.

    A position is an anchor if the first or last n-gram of its context has the minimum hash (closed
    syncmers; Edgar, 2021). In any text, every run of `max_gap` positions contains an anchor.
    """

    window: int

    def __post_init__(self):
        if self.window < 4:
            raise ValueError("a repeat has at least four bytes")

    @property
    def context(self) -> int:
        return min(self.window // 2, 100)

    @property
    def max_gap(self) -> int:
        return self.context - self._gram

    @property
    def _gram(self) -> int:
        return min(self.context // 2, 8)

    def find(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions in the ragged array `data` and the row index of each."""
        chunk_anchors = (
            start + self._in_slab(data[start : start + _CHUNK_SIZE + self.context - 1])
            for start in range(0, len(data) - self.context + 1, _CHUNK_SIZE)
        )
        anchors = np.concatenate([np.empty(0, np.int64), *chunk_anchors])
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        in_bounds = anchors + self.context <= offsets[rows + 1]
        return anchors[in_bounds], rows[in_bounds]

    def context_hashes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each anchor's context."""
        words = arrays.sliding_uint64_view(data)
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, self.max_gap + 1, self._gram):
            hashes = arrays.mix64(hashes + self._grams(words[anchors + offset]))
        return hashes.view(np.int64)

    def _grams(self, words: np.ndarray) -> np.ndarray:
        return words & np.uint64(2 ** (8 * self._gram) - 1)

    def _in_slab(self, data: np.ndarray) -> np.ndarray:
        ngrams = self._grams(
            arrays.sliding_uint64_view(data)[: len(data) - self._gram + 1]
        )
        hashes = (ngrams * arrays.GOLDEN_GAMMA >> 32).astype(np.uint32)
        rolling_min, span, gap = hashes, 1, self.max_gap
        while span < gap:
            step = min(span, gap - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return np.flatnonzero(
            (hashes[:-gap] <= rolling_min[1:]) | (hashes[gap:] < rolling_min[:-1])
        )
