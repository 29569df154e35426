"""Score a batch of seeds against every unplaced document in the corpus and keep the top-k hits.

A hit is encoded as a 64-bit integer that increases with the score, with ties going to the lower
document number. Zero means no hit.

A task that scans a tenth of the documents sees about a tenth of a seed's top hits, so it keeps only
slightly more than that and reports the best hit it dropped. If a dropped hit could affect a seed's
result, that seed is searched again with full-length hit lists. The row order of the index therefore
affects only the run time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from talkmill.llm.core import arrays
from talkmill.llm.core.tasks import StagingArea, map_batches, map_groups
from talkmill.llm.packing.bm25 import TERM_BITS
from talkmill.runtime import session_settings

# Number of most frequent terms scored by matrix multiplication; the rest use posting lists.
_DENSE_TERMS = 384
_DOCUMENTS_PER_BATCH = 768
_POSTINGS_PER_BATCH = 2**16
_SEEDS_PER_BATCH = 2**10
# Seed lists are padded to whole chunks, which NumPy can copy without a per-seed index.
_CHUNK_SIZE = 16
# Seeds and hit lists can be any length, so memory is bounded by terms and hits, not by seed count.
_TERMS_PER_PASS = 2**22
_HITS_PER_MERGE = 2**15
_MAX_DOC_NUMBER = 2**32 - 1
# A smaller index scans so quickly that rewriting it to drop placed documents is not worthwhile.
_TERMS_WORTH_A_COPY = 2**23

_POSTINGS_SCHEMA = "key long, terms binary, weights binary"
_HITS_SCHEMA = "first long, hits binary"

# A task buffers one row group at a time. Small row groups also let searches split the index evenly.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2**22),
    "parquet.page.size": str(2**18),
}
# Each input split allocates new buffers, and large ones would push the heap to its limit.
_SMALL_BUFFER_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "parquet.read.allocation.size": str(2**18),
}
# Every task emits a hit list per seed, so use few tasks and balance them with small input splits.
_SMALL_READ_CONF = _SMALL_BUFFER_CONF | {
    "spark.sql.files.maxPartitionBytes": str(2**22),
    "spark.sql.files.openCostInBytes": str(2**16),
}


@dataclass(frozen=True)
class _SearchRequest:
    """The terms of each seed and the document numbers of each shard, as two ragged arrays.

    Placed documents are marked with `_MAX_DOC_NUMBER`. `share` is the fraction of the remaining
    documents that a task expects to be among a seed's top `depth` hits.
    """

    terms: np.ndarray
    offsets: np.ndarray
    dense_terms: np.ndarray
    numbers: np.ndarray
    shard_offsets: np.ndarray
    depth: int
    share: float


class CorpusSearch:
    """Searches a stored index with ``key``, ``terms`` and ``weights`` columns.

    Documents are numbered by their position in `keys`. A key holds the shard id in its high 32 bits
    and the row within that shard in its low 32 bits. `term_counts` gives the terms per document.
    """

    def __init__(
        self,
        index_df: DataFrame,
        keys: np.ndarray,
        term_counts: np.ndarray,
        idf: np.ndarray,
    ):
        self._index = index_df
        self._keys = keys
        self._sizes = term_counts
        self._by_key = np.argsort(keys).astype(np.uint32)
        self._shard_offsets = arrays.lengths_to_offsets(np.bincount(keys >> 32))
        self._dense_terms = np.argsort(idf, kind="stable")[:_DENSE_TERMS].copy()
        self._stored_terms = term_counts.sum()
        self._tasks = index_df.sparkSession.sparkContext.defaultParallelism

    def best(
        self, seeds: list[int], is_unplaced: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return the numbers and scores of each seed's top `depth` unplaced documents, best first."""
        doc_numbers = np.where(is_unplaced[self._by_key], self._by_key, _MAX_DOC_NUMBER)
        num_candidates = np.count_nonzero(is_unplaced)
        hits = np.zeros((len(seeds), min(depth, num_candidates)), "<i8")
        for share in (depth / num_candidates, 1):
            pending_rows = np.flatnonzero(hits[:, -1] == 0)
            pending_seeds = np.take(seeds, pending_rows)
            for seed_slice in arrays.row_slices(
                arrays.lengths_to_offsets(self._sizes[pending_seeds]), _TERMS_PER_PASS
            ):
                for start, block in self._pass(
                    pending_seeds[seed_slice], doc_numbers, hits.shape[1], share
                ):
                    hits[pending_rows[seed_slice][start : start + len(block)]] = block
        hit_fields = hits.view("<u4").reshape(*hits.shape, 2)
        np.subtract(_MAX_DOC_NUMBER, hit_fields[..., 0], out=hit_fields[..., 0])
        return hit_fields[..., 0], hit_fields[..., 1].view("<f4")

    def narrow(self, needed: np.ndarray, stages: StagingArea) -> None:
        """Compact a large index to the `needed` documents, if that more than halves the scan size."""
        needed_terms = self._sizes[needed].sum()
        if self._stored_terms <= max(2 * needed_terms, _TERMS_WORTH_A_COPY):
            return
        spark = self._index.sparkSession
        shared = spark.sparkContext.broadcast(
            (needed[self._by_key], self._shard_offsets)
        )
        postings_df = self._index.select("key", "terms", "weights").coalesce(
            self._tasks
        )
        with session_settings(spark, _SMALL_READ_CONF | SMALL_ROW_GROUP_OPTIONS):
            self._index = stages.keep(
                map_batches(
                    postings_df, partial(_filter_needed_rows, shared), _POSTINGS_SCHEMA
                )
            )
        self._stored_terms = needed_terms
        shared.destroy()

    def _pass(
        self, seeds: np.ndarray, doc_numbers: np.ndarray, depth: int, share: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Scan the index once and yield (start row, confirmed hits) for each block of seeds."""
        spark = self._index.sparkSession
        terms, offsets = self._terms(seeds)
        request = spark.sparkContext.broadcast(
            _SearchRequest(
                terms,
                offsets,
                self._dense_terms,
                doc_numbers,
                self._shard_offsets,
                depth,
                share,
            )
        )
        del terms
        postings_df = self._index.select("key", "terms", "weights").coalesce(
            self._tasks
        )
        hits_df = postings_df.mapInArrow(
            partial(_search, request), f"{_HITS_SCHEMA}, floors binary"
        )
        merged_df = map_groups(
            hits_df, ["first"], partial(_merge_top_hits, depth), _HITS_SCHEMA
        ).coalesce(self._tasks)
        with StagingArea() as stages:
            with session_settings(spark, _SMALL_READ_CONF):
                staged_df = stages.keep(merged_df)
            for start, data in staged_df.toLocalIterator():
                yield start, np.frombuffer(data, "<i8").reshape(-1, depth)
        request.destroy()

    def _terms(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seed_keys = pa.table({"key": self._keys[seeds], "seed": np.arange(len(seeds))})
        spark = self._index.sparkSession
        seeds_df = self._index.join(broadcast(spark.createDataFrame(seed_keys)), "key")
        # Otherwise Arrow's allocator retains memory from earlier tables on top of the terms and hits.
        pa.default_memory_pool().release_unused()
        with session_settings(spark, _SMALL_BUFFER_CONF):
            data = b"".join(
                terms for _, terms in sorted(seeds_df.select("seed", "terms").collect())
            )
        return np.frombuffer(data, "<i4"), arrays.lengths_to_offsets(self._sizes[seeds])


class _QueryIndex:
    """An inverted index from each term to the seeds that contain it."""

    def __init__(self, request: _SearchRequest):
        self.size = len(request.offsets) - 1
        # Padding entries point to dummy columns after the seed columns.
        columns = np.arange(
            self.size + _CHUNK_SIZE, dtype=np.min_scalar_type(self.size + _CHUNK_SIZE)
        )
        pairs = request.terms.astype(np.int64)
        lengths = np.bincount(pairs, minlength=2**TERM_BITS)
        pairs <<= 32
        pairs |= columns[: self.size].repeat(np.diff(request.offsets))
        pairs.sort()
        seeds = pairs.astype(columns.dtype)
        starts = arrays.lengths_to_offsets(lengths)
        del pairs
        self._rows = np.zeros((len(request.dense_terms), len(columns)), np.float32)
        for row, term in zip(self._rows, request.dense_terms):
            row[seeds[starts[term] : starts[term + 1]]] = 1

        query_terms = np.flatnonzero(lengths)
        chunk_offsets = arrays.lengths_to_offsets(
            -(-lengths[query_terms] // _CHUNK_SIZE)
        )
        chunk_lengths = np.full((chunk_offsets[-1], 1), _CHUNK_SIZE, np.uint8)
        chunk_lengths[chunk_offsets[1:] - 1, 0] = (
            lengths[query_terms] - 1
        ) % _CHUNK_SIZE + 1
        self._chunks = np.tile(columns[self.size :], chunk_lengths.shape)
        self._chunks[np.arange(_CHUNK_SIZE, dtype=np.uint8) < chunk_lengths] = seeds
        # Each term maps to (first chunk, chunk count), or to (dense row, -1) if it is dense.
        self._places = np.zeros((2**TERM_BITS, 2), np.int32)
        self._places[query_terms, 0], self._places[query_terms, 1] = chunk_offsets[
            :-1
        ], np.diff(chunk_offsets)
        self._places[request.dense_terms] = [
            (row, -1) for row in range(len(self._rows))
        ]
        self._scores = np.empty((_DOCUMENTS_PER_BATCH, len(columns)), np.float32)

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the BM25 score of each document (row) for the distinct words of each seed (column).

        The result is a view of a buffer that the next call overwrites.
        """
        data, offsets = arrays.to_ragged_bytes(batch["terms"])
        weights = arrays.to_ragged_bytes(batch["weights"])[0].view("<f4")
        offsets = offsets // 4
        positions, chunk_counts = self._places.take(data.view("<i4"), axis=0).T
        dense = np.flatnonzero(chunk_counts < 0)
        sparse = np.flatnonzero(chunk_counts > 0)
        dense_weights = np.zeros((len(batch), len(self._rows)), np.float32)
        dense_weights[
            arrays.offsets_to_row_indices(np.searchsorted(dense, offsets)),
            positions[dense],
        ] = weights[dense]
        scores = np.matmul(dense_weights, self._rows, out=self._scores[: len(batch)])

        positions = positions[sparse]
        chunk_counts = chunk_counts[sparse]
        weights = weights[sparse]
        term_offsets = np.searchsorted(sparse, offsets)
        posting_offsets = (
            arrays.lengths_to_offsets(chunk_counts)[term_offsets] * _CHUNK_SIZE
        )
        for doc_slice in arrays.row_slices(posting_offsets, _POSTINGS_PER_BATCH):
            term_slice = slice(
                term_offsets[doc_slice.start], term_offsets[doc_slice.stop]
            )
            seeds = self._chunks.take(
                arrays.ranges(positions[term_slice], chunk_counts[term_slice]), axis=0
            ).ravel()
            increments = weights[term_slice].repeat(
                chunk_counts[term_slice] * _CHUNK_SIZE
            )
            bounds = (
                posting_offsets[doc_slice.start : doc_slice.stop + 1]
                - posting_offsets[doc_slice.start]
            ).tolist()
            for row, posting_slice in zip(
                scores[doc_slice], map(slice, bounds, bounds[1:])
            ):
                np.add.at(row, seeds[posting_slice], increments[posting_slice])
        return scores[:, : self.size]


class _TopHits:
    """Tracks each seed's running top-k in `hits` and its best dropped hit in `floors`."""

    def __init__(self, seeds: int):
        self.hits = np.zeros((seeds, 0), "<i8")
        self.floors = np.zeros(seeds, "<i8")

    def add(self, scores: np.ndarray, doc_numbers: np.ndarray, length: int) -> None:
        """Merge in a batch of scored documents, keeping the top `length` hits per seed."""
        num_seeds, prev_length = self.hits.shape
        if not prev_length and length < len(scores):
            min_scores = np.partition(scores.T.copy(), -length - 1)[
                :, -length - 1
            ].copy()
        else:
            min_scores = (self.floors >> 32).astype("<u4").view("<f4")
        rows, seeds = np.divmod(np.flatnonzero(scores >= min_scores), num_seeds)
        new_hits = (
            scores[rows, seeds].view("<u4").astype("<i8") << 32
            | (_MAX_DOC_NUMBER - doc_numbers)[rows]
        )
        is_above_floor = new_hits > self.floors[seeds]
        new_hits = new_hits[is_above_floor]
        seeds = seeds[is_above_floor].astype(np.min_scalar_type(num_seeds))
        counts = np.bincount(seeds, minlength=num_seeds)

        # Append the new hits to the existing ones, then partition to move the top hits to the end.
        extra_slots = max(counts.max(), length + 1 - prev_length)
        hits = np.zeros((num_seeds, prev_length + extra_slots), "<i8")
        hits[:, :prev_length] = self.hits
        hits[:, prev_length:][np.arange(extra_slots) < counts[:, None]] = new_hits[
            np.argsort(seeds, kind="stable")
        ]
        hits.partition(-length - 1)
        self.hits = hits[:, -length:].copy()
        self.floors = np.maximum(self.floors, hits[:, -length - 1])


def _search(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    request = shared.value
    query_index = _QueryIndex(request)
    top_hits_by_start = {
        start: _TopHits(min(_SEEDS_PER_BATCH, query_index.size - start))
        for start in range(0, query_index.size, _SEEDS_PER_BATCH)
    }
    expected_hits = 0
    for batch in _iter_unplaced_batches(request, batches):
        scores = query_index.scores(batch)
        doc_numbers = arrays.numbers(batch["number"])
        expected_hits += len(batch) * request.share
        # Allow six standard deviations, so random variation almost never forces a second pass.
        length = min(int(expected_hits + 6 * expected_hits**0.5) + 6, request.depth)
        for start, top_hits in top_hits_by_start.items():
            top_hits.add(
                scores[:, start : start + _SEEDS_PER_BATCH], doc_numbers, length
            )
    step = max(_HITS_PER_MERGE // request.depth, 1)
    for start, top_hits in top_hits_by_start.items():
        for offset in range(0, len(top_hits.hits), step):
            hits, floors = (
                values[offset : offset + step].tobytes()
                for values in (top_hits.hits, top_hits.floors)
            )
            yield pa.record_batch(
                {"first": [start + offset], "hits": [hits], "floors": [floors]}
            )


def _filter_needed_rows(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(_lookup_by_key(batch, *shared.value))


def _lookup_by_key(
    batch: pa.RecordBatch, values: np.ndarray, shard_offsets: np.ndarray
) -> np.ndarray:
    """Look up each ``key`` in a ragged array with one row per shard."""
    shard_ids, rows = np.divmod(arrays.numbers(batch["key"]), 2**32)
    return values[shard_offsets[shard_ids] + rows]


def _iter_unplaced_batches(
    request: _SearchRequest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter to unplaced documents, add their ``number``, and regroup them into full batches."""
    buffered = None
    for batch in batches:
        doc_numbers = _lookup_by_key(batch, request.numbers, request.shard_offsets)
        unplaced = batch.append_column("number", pa.array(doc_numbers)).filter(
            doc_numbers != _MAX_DOC_NUMBER
        )
        buffered = pa.concat_batches([buffered, unplaced]) if buffered else unplaced
        while len(buffered) >= _DOCUMENTS_PER_BATCH:
            yield buffered[:_DOCUMENTS_PER_BATCH]
            buffered = buffered[_DOCUMENTS_PER_BATCH:]
    if buffered:
        yield buffered


def _merge_top_hits(depth: int, task_results: pa.Table) -> pa.Table:
    """Merge per-task hits into the top `depth`, zeroing any that rank below a dropped hit."""
    floors = (
        arrays.to_ragged_bytes(task_results["floors"])[0]
        .view("<i8")
        .reshape(len(task_results), -1)
        .max(axis=0)
    )
    data, offsets = arrays.to_ragged_bytes(task_results["hits"])
    hits_by_task = np.split(data.view("<i8"), offsets[1:-1] // 8)
    hits_by_task = [task_hits.reshape(len(floors), -1) for task_hits in hits_by_task]
    pad_width = max(depth - sum(task_hits.shape[1] for task_hits in hits_by_task), 0)
    hits = np.hstack([*hits_by_task, np.zeros((len(floors), pad_width), "<i8")])
    hits.partition(-depth, axis=1)
    top_hits = np.sort(hits[:, -depth:], axis=1)[:, ::-1]
    top_hits[top_hits < floors[:, None]] = 0
    return pa.table({"first": task_results["first"][:1], "hits": [top_hits.tobytes()]})
