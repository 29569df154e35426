"""Tests for the array helpers and for staging intermediate results in shared storage."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill.llm.core import arrays, documents
from talkmill.llm.core.segments import SegmentCache
from talkmill.llm.core.tasks import StagingArea
from talkmill.llm.core.words import hash_shingles, split_words
from talkmill.paths import SharedPath

TEXTS = st.lists(
    st.text("aAbé\0 \n\t", max_size=30) | st.text("ab", min_size=60, max_size=80)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, size):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    hashes, offsets = hash_shingles(words.hashes, words.offsets, size)
    tokenized = [re.findall(r"[^ \n\t]+", text.replace("A", "a")) for text in texts]
    expected = [
        [tuple(row[i : i + size]) for i in range(max(len(row) - size + 1, bool(row)))]
        for row in tokenized
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for row in expected for shingle in row]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_segment_cache_encodes_each_segment_once_and_handles_overflow():
    cache_misses = []

    def encode_code_points(segments: pa.Array) -> pa.ListArray:
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [list(map(ord, s)) for s in segments.to_pylist()], pa.list_(pa.int32())
        )

    def round_trip(cache: SegmentCache, texts: list[str]) -> list[str]:
        data, offsets = arrays.to_ragged_bytes(pa.array(texts))
        ids, offsets = cache.encode(data, offsets, data[1:] == ord(" "))
        return ["".join(map(chr, ids[start:end])) for start, end in pairwise(offsets)]

    batches = [["a b b", "", "a c"], [""], ["a c d", " b"]]
    for cache in (
        SegmentCache(encode_code_points, capacity=1),
        SegmentCache(encode_code_points),
    ):
        cache_misses.clear()
        assert [round_trip(cache, texts) for texts in batches] == batches
    assert cache_misses == ["a", " b", " c", " d"]


def test_staging_area_writes_files_and_deletes_them_on_exit(spark):
    with StagingArea() as staging:
        files = [
            SharedPath(spark, name)
            for name in staging.keep(spark.range(5)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_select_texts_replaces_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert documents.select_texts(docs).toArrow().to_pylist() == [
        {"doc_id": 1, "text": "a\ufffdb"}
    ]
