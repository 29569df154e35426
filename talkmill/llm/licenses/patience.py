"""Patience alignment of two word sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Anchors are the longest increasing subsequence of the words that occur exactly once on each
    side. Gaps between anchors are aligned the same way, since more words are unique within a gap.
    """
    pairs: list[Pair] = []
    sentinels = (-1, -1), (len(text), len(template))
    gaps = [sentinels]
    while gaps:
        gap_start, gap_end = gaps.pop()
        (i, j), (end_i, end_j) = gap_start, gap_end
        # Extend existing matches over adjacent equal words, even if they are not unique.
        while gap_start != sentinels[0] and i + 1 < end_i and j + 1 < end_j:
            if text[i + 1] != template[j + 1]:
                break
            i, j = i + 1, j + 1
            pairs.append((i, j))
        while gap_end != sentinels[1] and i + 1 < end_i and j + 1 < end_j:
            if text[end_i - 1] != template[end_j - 1]:
                break
            end_i, end_j = end_i - 1, end_j - 1
            pairs.append((end_i, end_j))
        local_anchors = _find_anchors(text[i + 1 : end_i], template[j + 1 : end_j])
        if anchors := [(i + 1 + left, j + 1 + right) for left, right in local_anchors]:
            pairs += anchors
            gaps += pairwise([(i, j), *anchors, (end_i, end_j)])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    reversed_pairs = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Find the anchors in a gap, falling back to the earliest shared word if none is unique."""
    if not text or not template:
        return []
    text_counts = Counter(text)
    template_counts = Counter(template)
    first_index = {word: i for i, word in reversed(list(enumerate(template)))}
    common = [
        (i, first_index[word]) for i, word in enumerate(text) if word in template_counts
    ]
    unique = [
        pair
        for pair in common
        if text_counts[text[pair[0]]] == template_counts[text[pair[0]]] == 1
    ]
    return longest_increasing_subsequence(unique) or sorted(common, key=sum)[:1]
