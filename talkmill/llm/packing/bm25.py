"""A sharded BM25 inverted index in which every shard scores with corpus-wide statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import prepare_session
from talkmill.llm.core.words import PUNCTUATION, Words, split_words

K1, B = 1.2, 0.75

# Words are hashed to term ids and documents to routing keys, so the statistics have a fixed size.
TERM_BITS, ROUTE_BITS = 20, 16
_TERMS, _ROUTES = 2**TERM_BITS, 2**ROUTE_BITS
# Per-row overhead added to the text size, which bounds the row count of a shard of empty texts.
_ROW_BYTES = 256
# A term is stored densely if it occurs in more than this fraction of a shard's documents.
_DENSE_SHARE = 1 / 16


@dataclass(frozen=True)
class CorpusStatistics:
    """The IDF of each term, the mean document length, and the byte offsets of the routing keys.

    A document's routing key is the MinHash of its words: two documents share a key with probability
    equal to the Jaccard similarity of their vocabularies. The keys' byte ranges are concatenated
    and split into equal-sized shards.
    """

    idf: np.ndarray
    mean_words: float
    route_offsets: np.ndarray


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute statistics over the ``text`` column, aggregating per partition before the shuffle."""
    prepare_session(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        _count_partition, "slot int, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_TERMS + _ROUTES + 2, np.int64)
    counts[arrays.numbers(totals["slot"])] = arrays.numbers(totals["count"])
    doc_freqs, route_bytes, (num_docs, num_words) = np.split(
        counts, [_TERMS, _TERMS + _ROUTES]
    )
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return CorpusStatistics(
        idf,
        max(num_words, 1) / max(num_docs, 1),
        arrays.lengths_to_offsets(route_bytes),
    )


def shards_of(
    route_offsets: np.ndarray, shard_bytes: int, texts: pa.Array, salts: pa.Array
) -> np.ndarray:
    """Return the shard id of each text.

    The salt selects an offset in the routing key's byte range, spreading hot keys across shards.
    """
    routing_keys = _compute_routing_keys(split_words(texts, PUNCTUATION))
    starts = route_offsets[routing_keys]
    lengths = np.diff(route_offsets)[routing_keys]
    return (starts + arrays.numbers(salts) % np.maximum(lengths, 1)) // shard_bytes


def build_postings(
    texts: pa.Array, statistics: CorpusStatistics
) -> tuple[np.ndarray, ...]:
    """Return (term, document index, BM25 weight) arrays, sorted by term and then by document."""
    words = split_words(texts, PUNCTUATION)
    terms, doc_indices, term_freqs = arrays.count_pairs(
        _terms(words), arrays.offsets_to_row_indices(words.offsets), 32
    )
    length_norms = K1 * (1 - B + B * words.counts / statistics.mean_words)
    saturated_tf = term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_indices])
    return terms, doc_indices, statistics.idf[terms] * saturated_tf


class ShardIndex:
    """The inverted index of one shard, mapping each term to its documents and BM25 weights.

    Common terms are stored as dense rows, which are much faster to sum than posting lists.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        terms, self._holders, self._weights = build_postings(texts, statistics)
        self._size = len(texts)
        self._starts = np.append(np.flatnonzero(arrays.is_run_start(terms)), len(terms))
        self._lengths, list_indices = np.diff(
            self._starts
        ), arrays.offsets_to_row_indices(self._starts)

        is_common = self._lengths > self._size * _DENSE_SHARE
        is_dense = is_common[list_indices]
        dense_rows = (np.cumsum(is_common) - 1)[list_indices[is_dense]]
        self._rows = np.zeros((is_common.sum(), self._size), np.float32)
        self._rows[dense_rows, self._holders[is_dense]] = self._weights[is_dense]
        self._rows_of = self._by_document(self._holders[is_dense], dense_rows)
        # Skip single-document posting lists, which can only match the seed itself.
        is_sparse = ~is_dense & (self._lengths[list_indices] > 1)
        self._lists_of = self._by_document(
            self._holders[is_sparse], list_indices[is_sparse]
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score the shard's other documents with BM25, querying the distinct words of `seed`."""
        list_indices = self._lists_of[seed]
        postings = arrays.ranges(
            self._starts[list_indices], self._lengths[list_indices]
        )
        sparse_scores = np.bincount(
            self._holders[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._rows[self._rows_of[seed]].sum(axis=0)

    def _by_document(
        self, doc_indices: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        doc_indices, values, _ = arrays.count_pairs(doc_indices, values, 32)
        return np.split(values, np.searchsorted(doc_indices, np.arange(1, self._size)))


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_TERMS + _ROUTES + 2, np.int64)
    doc_freqs, route_bytes, totals = np.split(counts, [_TERMS, _TERMS + _ROUTES])
    for batch in batches:
        words = split_words(batch["text"], PUNCTUATION)
        _, terms, _ = arrays.count_pairs(
            arrays.offsets_to_row_indices(words.offsets), _terms(words), TERM_BITS
        )
        doc_bytes = np.diff(arrays.to_ragged_bytes(batch["text"])[1]) + _ROW_BYTES
        np.add.at(doc_freqs, terms, 1)
        np.add.at(route_bytes, _compute_routing_keys(words), doc_bytes)
        totals += len(batch), len(words.hashes)
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "count": counts[slots]})


def _terms(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (_TERMS - 1)


def _compute_routing_keys(words: Words) -> np.ndarray:
    min_hashes = arrays.reduce_rows(np.minimum, words.hashes, words.offsets)
    return min_hashes.view(np.int64) & (_ROUTES - 1)
