"""Map normalised text to piece ids by finding the shortest path through a weighted transducer.

The *lexicon* is a trie: it reads a piece's characters, then emits its id and returns to the root.
An out-of-vocabulary character has a fallback arc, which emits its bytes or the unknown piece.
Weights are in the tropical semiring: they are summed along a path, and the minimum is chosen.

For a unigram model, a piece's weight is simply its negated score. BPE scores are merge priorities,
so minimising the total weight does not reproduce BPE. Instead, the lexicon is composed with a
filter whose state is the last piece emitted, and whose arc to the next piece has infinite weight if
merging would not leave the two adjacent. Exactly one path keeps a finite weight: the BPE
tokenization (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
"""

import math
import re
from functools import cache, lru_cache
from itertools import pairwise

from talkmill.llm.sentence_pieces.model import PieceKind, Model

# Added to the maximum piece weight to get the weight of a fallback arc.
_FALLBACK_PENALTY = 10
# Label of the arc that emits a piece without consuming input.
_EPSILON = ""


class PieceTransducer:
    def __init__(self, model: Model):
        self._fixed = model.ids(PieceKind.USER_DEFINED)
        self._ids = model.ids(PieceKind.NORMAL)
        self._scores = {
            text: model.pieces[piece_id].score for text, piece_id in self._ids.items()
        }
        # The filter has an arc for every pair of pieces, so compute arcs lazily and cache them.
        self._merges_of = cache(self._merges_of)
        self._may_follow = lru_cache(2**17)(self._may_follow)
        self._root: dict = {}
        for text, score in self._scores.items():
            if not model.merges_pairs or self._results_from_merging(text):
                state = self._root
                for char in text:
                    state = state.setdefault(char, {})
                state[_EPSILON] = text, -score
        self._fallback_weight = _FALLBACK_PENALTY - min(
            self._scores.values(), default=0
        )
        (self.unknown_id,) = model.ids(PieceKind.UNKNOWN).values()
        byte_vocab = model.ids(PieceKind.BYTE)
        self._byte_ids = model.byte_fallback and [
            byte_vocab[f"<0x{b:02X}>"] for b in range(256)
        ]
        self._is_filtered = model.merges_pairs
        longest_first = sorted(self._fixed, key=len, reverse=True)
        self._fixed_pattern = re.compile(
            "(" + "|".join(map(re.escape, longest_first)) + ")"
        )

    def encode(self, text: str) -> list[int]:
        """Return the piece ids on the shortest path. User-defined pieces always take precedence."""
        if not self._fixed:
            return self._shortest_path(text)
        parts = self._fixed_pattern.split(text)
        paths = (
            [self._fixed[part]] if idx % 2 else self._shortest_path(part)
            for idx, part in enumerate(parts)
        )
        return [piece_id for path in paths for piece_id in path]

    def _shortest_path(self, text: str) -> list[int]:
        """Compose with `text` on the fly and relax the arcs in position order.

        The filter allows only one piece to end at each position, so a position identifies a state.
        """
        length, root = len(text), self._root
        distances = [0.0] + [math.inf] * length
        best_pieces = [""] * (length + 1)
        may_follow = self._may_follow
        for start, char in enumerate(text):
            distance = distances[start]
            previous = self._is_filtered and best_pieces[start]
            arcs = [] if char in self._ids else [(char, self._fallback_weight)]
            state, end = root, start
            while end < length and (state := state.get(text[end])):
                end += 1
                if _EPSILON in state:
                    arcs.append(state[_EPSILON])
            for piece, weight in arcs:
                end = start + len(piece)
                if distance + weight < distances[end] and (
                    not previous or not best_pieces[end] and may_follow(previous, piece)
                ):
                    distances[end], best_pieces[end] = distance + weight, piece
        reversed_ids = []
        while length:
            piece = best_pieces[length]
            length -= len(piece)
            reversed_ids += (
                [self._ids[piece]]
                if piece in self._ids
                else self._fallback(piece)[::-1]
            )
        return reversed_ids[::-1]

    def _fallback(self, char: str) -> list[int]:
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in char.encode()]
        return [self.unknown_id]

    def _results_from_merging(self, piece: str) -> bool:
        _, first_symbol, _ = self._merges_of(piece)[-1]
        return first_symbol == piece

    def _may_follow(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left_steps = self._merges_of(left)
        right_steps = self._merges_of(right)
        i = j = 0
        while True:
            (left_priority, _, last), (right_priority, first, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_priority = self._scores.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                i += 1
            else:
                j += 1

    def _merges_of(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (priority, first symbol, last symbol) before each merge and after the last."""
        symbols, steps = list(piece), []
        while True:
            priorities = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -math.inf:
                return steps
            idx = priorities.index(max_priority)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
