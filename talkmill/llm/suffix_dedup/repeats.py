"""Exact substring deduplication: remove repeated substrings from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    octet_length,
    shiftleft,
)

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.documents import KEY_COLUMNS
from talkmill.llm.core.tasks import StagingArea, map_batches, materialize
from talkmill.llm.suffix_dedup.anchors import AnchorSelector
from talkmill.llm.suffix_dedup.difference_cover import rank_suffixes
from talkmill.llm.suffix_dedup.neighbours import find_repeated_spans
from talkmill.llm.suffix_dedup.phrases import (
    build_candidate_blocks,
    make_phrase_ranking,
)
from talkmill.llm.suffix_dedup.sample_sort import SampleSort

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 200, block_size: int = 2**16
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are treated as UTF-8, and substrings never cross documents. All occurrences are removed,
    within or across documents, overlapping or not, and are detected on the original input. The
    result is exact: bytes are compared, not just hashes. Nothing is removed from a null or short
    text, and a duplicate row counts as a repeat of its whole text.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets (end
    exclusive), and the remaining bytes in ``kept``, which may be cut mid-character. `block_size`
    is the number of suffixes a task sorts at a time and does not affect the result.
    """
    selector = AnchorSelector(min_bytes)
    texts = documents.to_keyed_rows(docs).select(
        *KEY_COLUMNS, documents.doc_id(), documents.text()
    )
    eligible_texts = texts.filter(octet_length("text") >= min_bytes).drop("doc_id")
    with StagingArea() as stages:
        blocks = build_candidate_blocks(eligible_texts, selector, block_size, stages)
        block_count, depth = blocks.agg(count("*"), F.max("depth")).first()
        sorter = SampleSort.for_blocks(block_count, block_size)
        phrase_ranks = sorter.rank(blocks, make_phrase_ranking(selector), stages)
        suffix_ranks = rank_suffixes(
            phrase_ranks.toDF("block", "symbols"), depth or 1, sorter, stages
        )
        spans = find_repeated_spans(
            blocks.join(suffix_ranks, "block"), min_bytes, stages
        )
        spans_by_doc = materialize(_group_spans_by_document(spans, min_bytes))
    empty_spans = array().cast("array<long>")
    joined = texts.join(spans_by_doc, KEY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )
    return map_batches(joined.drop(*KEY_COLUMNS), _remove_spans, _RESULT_SCHEMA)


def _group_spans_by_document(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Collect each document's ``spans``, packing each start and end into one 64-bit integer.

    Spans that start within `min_bytes` of each other overlap. Merging them first keeps the list
    much shorter than the text, even if a repeat starts at every byte.
    """
    merged = spans.groupBy(*KEY_COLUMNS, floor(col("start") / min_bytes)).agg(
        (shiftleft(F.min("start"), 32) + F.max("end")).alias("span")
    )
    return merged.groupBy(*KEY_COLUMNS).agg(collect_list("span").alias("spans"))


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = arrays.to_ragged_bytes(batch["text"])
    packed_spans, span_offsets = arrays.to_ragged_lists(batch["spans"])
    row_indices = arrays.offsets_to_row_indices(span_offsets)
    starts, ends = (
        np.sort(offsets[row_indices] + endpoints)
        for endpoints in np.divmod(packed_spans, 2**32)
    )
    is_span_start = arrays.is_run_start(row_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    row_indices, starts, ends = (
        row_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    spans = pa.record_batch(
        {"start": starts - offsets[row_indices], "end": ends - offsets[row_indices]}
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": arrays.to_list_column(spans.to_struct_array(), span_offsets),
            "kept": arrays.to_binary_column(data[keep_mask], kept_offsets),
        }
    )
