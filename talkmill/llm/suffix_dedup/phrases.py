"""Reduce a corpus to the segments that may contain a repeat, and split them into phrases.

A *phrase* runs from one anchor to the end of the next anchor's context. No phrase with a successor
is a prefix of another, so suffixes that start at anchors sort the same by phrases as they do by
bytes (Kempa and Kociumaka, "String Synchronizing Sets", STOC 2019). The suffix sort therefore
processes roughly one symbol per fifty bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    monotonically_increasing_id,
)

from talkmill.llm.core import arrays
from talkmill.llm.core.documents import KEY_COLUMNS
from talkmill.llm.core.tasks import StagingArea, map_batches
from talkmill.llm.suffix_dedup.anchors import AnchorSelector
from talkmill.llm.suffix_dedup.sample_sort import RankingSpec, as_records

# Long segments are split into overlapping pieces of at most this many windows.
_WINDOWS_PER_PIECE = 2**15
_BLOCK_SCHEMA = (
    "depth long, pieces array<struct<"
    "key_id: long, key_hash: long, start: long, content: binary, anchors: array<int>>>"
)


def build_candidate_blocks(
    texts: DataFrame,
    selector: AnchorSelector,
    anchors_per_block: int,
    stages: StagingArea,
) -> DataFrame:
    """Return all segments of `texts` that may repeat, as the ``pieces`` of numbered blocks.

    A window that contains a unique context can't repeat and is dropped. Everything else is kept,
    so a hash collision only adds candidates. ``depth`` is the maximum number of phrases spanned
    by any window in the block.
    """
    schema = "key_id long, key_hash long, position int, context long"
    anchors = map_batches(texts, partial(_hash_anchors, selector), schema)
    unique_anchors = (
        anchors.groupBy("context")
        .agg(
            count("*").alias("n"),
            *(F.min(name).alias(name) for name in (*KEY_COLUMNS, "position"))
        )
        .filter("n = 1")
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("position").alias("unique"))
    )
    with StagingArea() as local_stages:
        joined = texts.join(local_stages.keep(unique_anchors), KEY_COLUMNS, "left")
        joined = joined.withColumn(
            "unique", coalesce("unique", array().cast("array<int>"))
        )
        blocks = joined.mapInArrow(
            partial(_pack_blocks, selector, anchors_per_block), _BLOCK_SCHEMA
        )
        return stages.keep(blocks.withColumn("block", monotonically_increasing_id()))


def make_phrase_ranking(selector: AnchorSelector) -> RankingSpec:
    """Return a ranking spec that orders the phrases of blocks lexicographically by bytes."""
    width = selector.max_gap + selector.context + 1
    return RankingSpec(partial(_build_phrase_records, selector, width), width)


class Block:
    """The pieces of one block, with `anchors` as positions in their concatenated `data`."""

    def __init__(self, block: pa.RecordBatch):
        self.pieces = block["pieces"].flatten()
        self.data, offsets = arrays.to_ragged_bytes(self.pieces.field("content"))
        anchors, anchor_offsets = arrays.to_ragged_lists(self.pieces.field("anchors"))
        self.piece_of = arrays.offsets_to_row_indices(anchor_offsets)
        self.piece_starts, self.piece_ends = (
            offsets[self.piece_of],
            offsets[self.piece_of + 1],
        )
        self.anchors = self.piece_starts + anchors


def _build_phrase_records(
    selector: AnchorSelector, width: int, row: pa.RecordBatch
) -> np.ndarray:
    """Zero-pad each phrase and append its length, which distinguishes padding from zero bytes."""
    block = Block(row)
    next_anchors = np.append(block.anchors[1:], len(block.data))
    lengths = (
        np.minimum(next_anchors + selector.context, block.piece_ends) - block.anchors
    )
    phrases = sliding_window_view(np.pad(block.data, (0, width)), width)[block.anchors]
    phrases *= np.arange(width, dtype=np.uint8) < lengths.astype(np.uint8)[:, None]
    phrases[:, -1] = lengths
    return as_records(phrases)


def _hash_anchors(selector: AnchorSelector, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.to_ragged_bytes(batch["text"])
    anchors, row_indices = selector.find(data, offsets)
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
            "position": (anchors - offsets[row_indices]).astype(np.int32),
            "context": selector.context_hashes(data, anchors),
        }
    )


def _pack_blocks(
    selector: AnchorSelector, anchors_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_pieces, pending_anchor_count, depth = [], 0, 1

    def build_block() -> pa.RecordBatch:
        pieces = pa.concat_arrays(pending_pieces)
        content = arrays.to_list_column(pieces, [0, len(pieces)])
        return pa.record_batch({"depth": [depth], "pieces": content})

    for batch in batches:
        pieces, anchor_offsets, batch_depth = _extract_pieces(selector, batch)
        depth = max(depth, batch_depth)
        for row_slice in arrays.row_slices(anchor_offsets, anchors_per_block):
            anchor_count = (
                anchor_offsets[row_slice.stop] - anchor_offsets[row_slice.start]
            )
            if (
                pending_pieces
                and pending_anchor_count + anchor_count > anchors_per_block
            ):
                yield build_block()
                pending_pieces, pending_anchor_count = [], 0
            pending_pieces.append(pieces[row_slice])
            pending_anchor_count += anchor_count
    if pending_pieces:
        yield build_block()


def _extract_pieces(
    selector: AnchorSelector, batch: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray, int]:
    """Return a batch's pieces, their anchor offsets, and the maximum phrase count per window."""
    data, offsets = arrays.to_ragged_bytes(batch["text"])
    unique_anchors, unique_offsets = arrays.to_ragged_lists(batch["unique"])
    unique_anchors = (
        unique_anchors + offsets[arrays.offsets_to_row_indices(unique_offsets)]
    )
    # Segments are delimited by text boundaries and unique contexts, which they only partly overlap.
    starts = np.sort(np.concatenate([offsets[:-1], unique_anchors + 1]))
    ends = np.sort(np.concatenate([offsets[1:], unique_anchors + selector.context - 1]))
    counts = np.maximum((ends - starts - selector.window) // _WINDOWS_PER_PIECE + 1, 0)
    starts = (
        np.repeat(starts, counts)
        + arrays.ranges(0 * counts, counts) * _WINDOWS_PER_PIECE
    )
    lengths = np.minimum(
        np.repeat(ends, counts) - starts, _WINDOWS_PER_PIECE + selector.window - 1
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1

    content = data[arrays.ranges(starts, lengths)]
    piece_offsets = arrays.lengths_to_offsets(lengths)
    anchors, piece_indices = selector.find(content, piece_offsets)
    anchor_offsets = np.searchsorted(anchors, piece_offsets)
    window_end_indices = np.searchsorted(
        anchors, anchors + selector.window - selector.context
    )
    relative_anchors = (anchors - piece_offsets[piece_indices]).astype(np.int32)
    pieces = pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
            "start": starts - offsets[row_indices],
            "content": arrays.to_binary_column(content, piece_offsets),
            "anchors": arrays.to_list_column(relative_anchors, anchor_offsets),
        }
    )
    depth = int((window_end_indices - np.arange(len(anchors))).max(initial=1))
    return pieces.to_struct_array(), anchor_offsets, depth
