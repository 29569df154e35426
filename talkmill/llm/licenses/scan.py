"""Match documents against license templates within each partition, without a shuffle.

Alignment is expensive, so candidates are prefiltered by word counts, first per document and then
per window. Only those with enough template words to reach the minimum coverage are aligned. The
prefilter has no false negatives.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.tasks import map_batches
from talkmill.llm.core.words import PUNCTUATION, split_words
from talkmill.llm.licenses.patience import align
from talkmill.llm.licenses.templates import TEMPLATES, Template

_MATCH_SCHEMA = "struct<license: string, category: string, coverage: double, start: long, end: long>"
_MATCH_TYPE = pa.struct(
    {
        "license": "utf8",
        "category": "utf8",
        "coverage": "double",
        "start": "int64",
        "end": "int64",
    }
)
# Almost any common word could start a match with a long template, so require an n-gram instead.
_LONG_TEMPLATE, _OPENING_RUN = 500, 3
# Bounds memory use: each row needs a count for every word in the template vocabulary.
_ROWS_PER_BATCH = 1024


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against `templates`, ordered by position.

    Matching ignores case and ASCII punctuation. A match must align at least `min_coverage` of a
    template's words within a window 1.5 times the template's length. Overlaps are resolved by most
    aligned words, then highest coverage, shortest span and earliest start. For templates over 500
    words, a match must start with three consecutive template words.

    Each match contains ``license``, ``category``, ``coverage``, and ``start`` and ``end`` offsets
    in code points. Null or empty text has no matches.
    """
    schema = f"doc_id long, matches array<{_MATCH_SCHEMA}>"
    return map_batches(
        documents.select_texts(docs), _Scanner(templates, min_coverage).scan, schema
    )


class _Hit(NamedTuple):
    """A template match, with the indices of its first and last words in the document."""

    template: Template
    aligned: int
    coverage: float
    first: int
    last: int

    def precedence(self) -> tuple:
        return -self.aligned, -self.coverage, self.last - self.first, self.first


class _Pattern:
    """A template encoded as word IDs from the scanner's vocabulary."""

    def __init__(self, template: Template, vocabulary: np.ndarray, min_coverage: float):
        # After splitting on braces, the odd-indexed parts hold the required words.
        parts = split_words(pa.array(re.split("[{}]", template.text)), PUNCTUATION)
        self.template = template
        self.words = np.searchsorted(vocabulary, parts.hashes).tolist()
        self.required = set(
            np.flatnonzero(arrays.offsets_to_row_indices(parts.offsets) % 2).tolist()
        )
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)
        self.counts = Counter(self.words)
        self.run = _OPENING_RUN if len(self.words) > _LONG_TEMPLATE else 1
        start_positions = reversed(range(len(self.words) - self.needed + 1))
        self.openers = {tuple(self.words[i : i + self.run]): i for i in start_positions}

    def could_match(self, word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of documents that could match, given a document-term count matrix."""
        shared_counts = np.minimum(
            word_counts[:, list(self.counts)], list(self.counts.values())
        )
        required_counts = word_counts[:, [self.words[i] for i in self.required]]
        return (shared_counts.sum(axis=1) >= self.needed) & required_counts.all(axis=1)

    def hits(self, word_ids: np.ndarray) -> Iterator[_Hit]:
        """Yield matches by aligning a window at each candidate start position."""
        exact_match_end, seen = -1, set()
        for start in np.flatnonzero(
            np.isin(word_ids, [ngram[0] for ngram in self.openers])
        ).tolist():
            template_start = self.openers.get(
                tuple(word_ids[start : start + self.run].tolist())
            )
            if (
                start <= exact_match_end
                or template_start is None
                or (start, template_start) in seen
            ):
                continue
            window = word_ids[start : start + 3 * len(self.words) // 2].tolist()
            if (self.counts & Counter(window)).total() < self.needed:
                continue
            pairs = self._aligned(window, template_start)
            if len(pairs) >= self.needed and self.required <= {j for _, j in pairs}:
                last = start + pairs[-1][0]
                yield _Hit(
                    self.template, len(pairs), len(pairs) / len(self.words), start, last
                )
                if len(pairs) == len(self.words) == last + 1 - start:
                    exact_match_end = last
            if self.run > 1:
                # Restarting from a pair in this alignment would only reproduce its suffix.
                seen.update((start + i, j) for i, j in pairs)

    def _aligned(self, window: list[int], template_start: int) -> list[tuple[int, int]]:
        """Align `window` with the template, anchoring its first word at `template_start`."""
        sentinel = object()
        pairs = align(
            [sentinel, *window[1:]], [sentinel, *self.words[template_start + 1 :]]
        )
        return [(i, template_start + j) for i, j in pairs]


class _Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        texts = pa.array([template.text for template in templates], pa.string())
        # The maximum uint64 sorts last and represents all out-of-vocabulary words.
        hashes = np.append(split_words(texts, PUNCTUATION).hashes, np.uint64(2**64 - 1))
        self._vocabulary = np.unique(hashes)
        self._patterns = [
            _Pattern(template, self._vocabulary, min_coverage) for template in templates
        ]

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], PUNCTUATION)
        vocab_size = len(self._vocabulary)
        word_ids = np.searchsorted(self._vocabulary, words.hashes)
        word_ids[self._vocabulary[word_ids] != words.hashes] = vocab_size - 1
        flat_indices = (
            arrays.offsets_to_row_indices(words.offsets) % _ROWS_PER_BATCH * vocab_size
            + word_ids
        )

        hits_by_row: dict[int, list[_Hit]] = {}
        for chunk_start in range(0, len(batch), _ROWS_PER_BATCH):
            n_rows = min(_ROWS_PER_BATCH, len(batch) - chunk_start)
            chunk_indices = flat_indices[
                words.offsets[chunk_start] : words.offsets[chunk_start + n_rows]
            ]
            word_counts = np.bincount(
                chunk_indices, minlength=n_rows * vocab_size
            ).reshape(-1, vocab_size)
            for pattern in self._patterns:
                for row in (
                    chunk_start + np.flatnonzero(pattern.could_match(word_counts))
                ).tolist():
                    row_word_ids = word_ids[words.offsets[row] : words.offsets[row + 1]]
                    hits_by_row.setdefault(row, []).extend(pattern.hits(row_word_ids))

        text_bytes, offsets = arrays.to_ragged_bytes(batch["text"])
        continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)
        matches: list[list[tuple]] = [[] for _ in range(len(batch))]
        for row, row_hits in hits_by_row.items():
            for hit in _remove_overlaps(row_hits):
                first, last = words.offsets[row] + (hit.first, hit.last)
                byte_offsets = np.array(
                    [offsets[row], words.starts[first], words.ends[last]]
                )
                doc_start, start, end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                name, category, _ = hit.template
                matches[row].append(
                    (name, category, hit.coverage, start - doc_start, end - doc_start)
                )
        matches_column = pa.array(matches, pa.list_(_MATCH_TYPE))
        return pa.record_batch({"doc_id": batch["doc_id"], "matches": matches_column})


def _remove_overlaps(hits: list[_Hit]) -> list[_Hit]:
    covered_positions, selected_hits = set(), []
    for hit in sorted(hits, key=_Hit.precedence):
        span = range(hit.first, hit.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected_hits.append(hit)
    return sorted(selected_hits, key=lambda hit: hit.first)
