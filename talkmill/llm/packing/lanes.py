"""Fill many windows at once, so that a single corpus search serves all their seeds.

A *lane* is a chain of windows, each seeded by the overflow of the previous one. After a search,
lanes claim their best unplaced hit in round-robin order. A lane that runs out of hits keeps its
window open for the next search, so it always gets the best remaining document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# These limits bound the memory of one search. Unfilled windows carry over to the next search.
_SEEDS_PER_SEARCH = 2**13
_HITS_PER_SEARCH = 2**22
_WINDOWS_PER_LANE = 8
_HITS_PER_BATCH = 128


@dataclass
class _Lane:
    sequence: int
    seed: int = 0
    offset: int = 0


class Lanes:
    """Assigns documents with the given token `lengths` to lanes; small corpora use `min_lanes`."""

    def __init__(self, lengths: np.ndarray, window: int, min_lanes: int):
        self._lengths = lengths
        self._left = lengths.copy()
        self._window = window
        self._unopened = max(-(-int(lengths.sum()) // window), min_lanes)
        num_lanes = min(
            max(self._unopened // _WINDOWS_PER_LANE, min_lanes), _SEEDS_PER_SEARCH
        )
        self._lanes = [_Lane(lane_id << 32) for lane_id in range(num_lanes)]
        self._first_unplaced = 0

    def fill(
        self, search_fn: Callable[[list[int], np.ndarray, int], tuple]
    ) -> Iterator[tuple]:
        """Yield (document, start, length, sequence, offset, score) until all tokens are placed."""
        for lane in self._lanes:
            yield from self._open(lane, 0)
        while self._left.any():
            open_lanes = [lane for lane in self._lanes if lane.offset]
            free_tokens = sum(self._window - lane.offset for lane in open_lanes)
            depth = min(max(_HITS_PER_SEARCH // len(open_lanes), 1), free_tokens)
            results = search_fn(
                [lane.seed for lane in open_lanes], self._left > 0, depth
            )
            yield from self._settle(
                list(zip(open_lanes, map(self._unclaimed, *results)))
            )
            # Avoid holding the results of two searches in memory at once.
            del results

    def _settle(self, pending: list[tuple[_Lane, Iterator]]) -> Iterator[tuple]:
        while pending:
            current_round, pending = pending, []
            for lane, hits in current_round:
                if hit := next(hits, None):
                    yield self._place(lane, *hit)
                    if lane.offset:
                        pending.append((lane, hits))
                    else:
                        yield from self._open(lane, hit[0])

    def _unclaimed(
        self, doc_indices: np.ndarray, scores: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        for start in range(0, len(doc_indices), _HITS_PER_BATCH):
            for i in start + np.flatnonzero(
                self._left[doc_indices[start : start + _HITS_PER_BATCH]]
            ):
                if self._left[doc_indices[i]]:
                    yield int(doc_indices[i]), float(scores[i])

    def _open(self, lane: _Lane, seed: int) -> Iterator[tuple]:
        """Open a window with the remainder of `seed`, falling back to the first unplaced document.

        The lane ends instead if the windows already open can hold all remaining tokens.
        """
        while self._unopened and not lane.offset:
            while not self._left[seed]:
                if self._first_unplaced == len(self._left):
                    return
                seed = self._first_unplaced
                self._first_unplaced += 1
            self._unopened -= 1
            lane.seed = seed
            yield self._place(lane, seed, np.nan)

    def _place(self, lane: _Lane, doc_index: int, score: float) -> tuple:
        remaining = int(self._left[doc_index])
        start = int(self._lengths[doc_index]) - remaining
        length = min(remaining, self._window - lane.offset)
        piece = doc_index, start, length, lane.sequence, lane.offset, score
        self._left[doc_index] -= length
        windows_closed, lane.offset = divmod(lane.offset + length, self._window)
        lane.sequence += windows_closed
        return piece
