"""Cached tokenisation by segment: a text span that no token crosses and that recurs in a corpus."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from talkmill.llm.core import arrays
from talkmill.paths import SharedPath

_CACHE_SLOTS = 2**22


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from `path` (local or URI), or `default_name` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return SharedPath(spark, uri).read_bytes()


class SegmentCache:
    """Caches the token ids of distinct segments, and resets when it exceeds `capacity` bytes."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 48 * 2**20
    ):
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_segment_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of UTF-8 texts into a ragged array of token ids.

        `is_segment_start` has one flag for each byte except the first.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_segment_start
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            arrays.to_binary_column(data, boundaries)
            .view(pa.string())
            .dictionary_encode()
        )
        token_ids, offsets = arrays.to_ragged_lists(self._ids_of(segments.dictionary))
        dict_indices = arrays.numbers(segments.indices)
        lengths = np.diff(offsets)[dict_indices]
        token_offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return token_ids[arrays.ranges(offsets[dict_indices], lengths)], token_offsets

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        if self._known.nbytes > self._capacity:
            self._forget()
        data, offsets = arrays.to_ragged_bytes(distinct_segments)
        slots = arrays.hash_slices(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        # Each slot points to the last segment hashed to it, so check for collisions.
        rows = self._rows[slots]
        is_miss = pc.not_equal(self._known["segment"].take(rows), distinct_segments)
        miss_indices = np.flatnonzero(arrays.numbers(is_miss))
        new_segments = distinct_segments.filter(is_miss)
        new_entries = pa.record_batch(
            [new_segments, self._encode(new_segments)], self._known.schema
        )
        rows[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        self._known = pa.concat_batches([self._known, new_entries])
        # Release the old batch's memory, which the allocator would retain even on an idle worker.
        pa.default_memory_pool().release_unused()
        self._rows[slots[miss_indices]] = rows[miss_indices]
        return self._known["ids"].take(rows)

    def _forget(self) -> None:
        """Clear the cache by pointing all slots to an empty sentinel that is never looked up."""
        empty_ids = pa.array([[]], pa.list_(pa.int32()))
        self._known = pa.record_batch({"segment": [""], "ids": empty_ids})
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
