"""Find repeated spans in the suffix array by comparing the prefixes of adjacent suffixes.

The array contains only suffixes that start at anchors. Each window is assigned to its first anchor,
which is at the same offset in equal windows. A stable sort on the preceding byte therefore gives
the order of the suffixes that start one byte earlier, and this repeats back to the previous anchor.

Tasks process the array in chunks. A run of equal prefixes at a chunk boundary may continue in the
next chunk, so its distinct windows are counted across chunks. Runs can be arbitrarily long.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from talkmill.llm.core import arrays
from talkmill.llm.core.documents import KEY_COLUMNS
from talkmill.llm.core.tasks import BATCH_BYTES, StagingArea, flat_map_batches
from talkmill.llm.suffix_dedup.phrases import Block
from talkmill.llm.suffix_dedup.sample_sort import iter_blocks, read_int64_column

# `around` holds the `lead` bytes before the anchor, followed by up to one window from the anchor.
_SUFFIX_SCHEMA = (
    "key_id long, key_hash long, position long, rank long, lead long, around binary"
)
_MATCH_SCHEMA = (
    "key_id long, key_hash long, start long, end long, repeated boolean, window binary"
)


def find_repeated_spans(
    ranked_blocks: DataFrame, window: int, stages: StagingArea
) -> DataFrame:
    """Return spans (`KEY_COLUMNS`, ``start``, ``end``) that cover exactly the repeated windows."""
    suffixes = flat_map_batches(
        ranked_blocks, partial(_extract_suffixes, window), _SUFFIX_SCHEMA
    )
    # Range-partition by location as well as rank, so that many equal suffixes don't cause skew.
    suffix_array = suffixes.repartitionByRange(
        "rank", *KEY_COLUMNS, "position"
    ).sortWithinPartitions("rank")
    matches = stages.keep(
        flat_map_batches(
            suffix_array, partial(_compare_adjacent_suffixes, window), _MATCH_SCHEMA
        )
    )
    boundary_windows = matches.filter("window IS NOT NULL")
    shared_windows = boundary_windows.groupBy("window").count().filter("count > 1")
    cross_chunk_matches = boundary_windows.filter("NOT repeated").join(
        shared_windows, "window", "left_semi"
    )
    return (
        matches.filter("repeated")
        .unionByName(cross_chunk_matches)
        .select(*KEY_COLUMNS, "start", "end")
    )


def _extract_suffixes(window: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row in iter_blocks(batch):
        block = Block(row)
        starts = np.maximum(np.append(0, block.anchors[:-1] + 1), block.piece_starts)
        lengths = np.minimum(block.anchors + window, block.piece_ends) - starts
        shifts = (
            arrays.numbers(block.pieces.field("start"))[block.piece_of]
            - block.piece_starts
        )
        valid_indices = np.flatnonzero(lengths >= window)
        for row_slice in arrays.row_slices(
            arrays.lengths_to_offsets(lengths[valid_indices]), BATCH_BYTES
        ):
            indices = valid_indices[row_slice]
            surrounding_bytes = block.data[
                arrays.ranges(starts[indices], lengths[indices])
            ]
            yield pa.record_batch(
                {
                    **{
                        name: block.pieces.field(name).take(block.piece_of[indices])
                        for name in KEY_COLUMNS
                    },
                    "position": block.anchors[indices] + shifts[indices],
                    "rank": read_int64_column(row, "ranks")[indices],
                    "lead": block.anchors[indices] - starts[indices],
                    "around": arrays.to_binary_column(
                        surrounding_bytes, arrays.lengths_to_offsets(lengths[indices])
                    ),
                }
            )


def _compare_adjacent_suffixes(
    window: int, chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within `chunk`, then the distinct windows at its boundaries."""
    data, offsets = arrays.to_ragged_bytes(chunk["around"])
    lead_lengths = arrays.numbers(chunk["lead"])
    anchors = offsets[:-1] + lead_lengths
    prefix_lengths = offsets[1:] - anchors
    windows = sliding_window_view(np.pad(data, (0, window)), window)
    lcp_lengths = _compute_lcp_lengths(windows[anchors], prefix_lengths)

    min_shifts = np.full(len(chunk), window)
    max_shifts = np.full(len(chunk), -1)
    boundary_windows = []
    for shift, order, lead_group_ids in _iter_shifted_suffix_orders(
        data, anchors, lead_lengths
    ):
        run_ids = np.cumsum(lcp_lengths < window - shift)
        is_group_start = arrays.is_run_start(lead_group_ids, run_ids[order])
        is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
        matched = order[is_repeated]
        min_shifts[matched], max_shifts[matched] = (
            np.minimum(min_shifts[matched], shift),
            shift,
        )
        is_boundary = (run_ids[order] == 1) | (run_ids[order] == run_ids[-1])
        is_boundary &= is_group_start & (prefix_lengths[order] >= window - shift)
        boundary_windows.append(
            (
                order[is_boundary],
                np.full(is_boundary.sum(), shift),
                is_repeated[is_boundary],
            )
        )

    def build_matches(
        row_indices, start_shifts, end_shifts, is_repeated, content
    ) -> pa.RecordBatch:
        positions = arrays.numbers(chunk["position"])[row_indices]
        span = {
            "start": positions - start_shifts,
            "end": positions - end_shifts + window,
        }
        keys = {name: chunk[name].take(row_indices) for name in KEY_COLUMNS}
        return pa.record_batch(
            {**keys, **span, "repeated": is_repeated, "window": content}
        )

    row_indices = np.flatnonzero(max_shifts >= 0)
    nulls = pa.nulls(len(row_indices), pa.binary())
    yield build_matches(
        row_indices,
        max_shifts[row_indices],
        min_shifts[row_indices],
        np.ones(len(row_indices), bool),
        nulls,
    )
    row_indices, shifts, is_repeated = map(np.concatenate, zip(*boundary_windows))
    content_offsets = np.arange(len(row_indices) + 1) * window
    content = arrays.to_binary_column(
        windows[anchors[row_indices] - shifts], content_offsets
    )
    yield build_matches(row_indices, shifts, shifts, is_repeated, content)


def _compute_lcp_lengths(prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with its predecessor."""
    mismatches = np.pad(
        prefixes[1:] != prefixes[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    return np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    )


def _iter_shifted_suffix_orders(
    data: np.ndarray, anchors: np.ndarray, lead_lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each backward shift from the anchors, with row indices sorted by the shifted suffixes.

    The third element holds group ids, shared by suffixes that are equal up to their anchors.
    """
    order = np.arange(len(anchors))
    lead_group_ids = np.zeros(len(anchors), np.int64)
    yield 0, order, lead_group_ids
    for shift in range(1, lead_lengths.max() + 1):
        in_range = lead_lengths[order] >= shift
        order = order[in_range]
        lead_group_ids = lead_group_ids[in_range]
        first_bytes = data[anchors[order] - shift]
        permutation = np.argsort(first_bytes, kind="stable")
        order = order[permutation]
        lead_group_ids = np.cumsum(
            arrays.is_run_start(first_bytes[permutation], lead_group_ids[permutation])
        )
        yield shift, order, lead_group_ids
