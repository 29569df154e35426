"""Compare distributed suffix sorting and substring deduplication with brute-force results."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkmill.llm import queries
from talkmill.llm.core.tasks import StagingArea
from talkmill.llm.suffix_dedup import remove_repeats, sample_sort
from talkmill.llm.suffix_dedup.anchors import AnchorSelector
from talkmill.llm.suffix_dedup.difference_cover import rank_suffixes
from talkmill.llm.suffix_dedup.sample_sort import (
    RankingSpec,
    SampleSort,
    as_records,
    read_int64_column,
)
from talkmill.runtime import session_settings
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
)

SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}


def brute_force_suffix_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + min_bytes]) for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return sort_rows(results)


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_suffix_dedup(
            read_sample_texts(sample_dir), 200
        )
    ]
    assert collect_sorted_tuples(
        queries.deduplicated_substrings(spark, sample_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize("one_cut", [sample_sort.ONE_CUT_BUCKETS, 2])
def test_deduplicates_edge_case_skewed_and_periodic_texts_across_blocks(
    spark, monkeypatch, one_cut
):
    monkeypatch.setattr(sample_sort, "ONE_CUT_BUCKETS", one_cut)
    rng = random.Random(1)
    passage = generate_text(1, 120)
    substrings = [
        passage[rng.randrange(300) :][: rng.randint(150, 260)] for _ in range(60)
    ]
    near_threshold = [
        f"{marker}{generate_text(n, 60)[:n]}{marker}"
        for n in (199, 200, 201)
        for marker in "<>"
    ]
    across_documents = [
        generate_text(5, 60)[:150],
        generate_text(5, 60)[150:300],
        generate_text(5, 60)[:300],
    ]
    periodic = [
        "a" * 200,
        "b" * 201,
        "\0" * 450,
        "cd" * 101,
        "é" * 150 + "è",
        "x" + "fgh " * 90,
    ]
    skewed = [
        f"{generate_text(seed, 9)} {generate_text(2, 40)} {generate_text(-seed, 7, 90)}"
        for seed in range(1000, 1080)
    ]
    rows = with_edge_case_rows(
        [*substrings, *near_threshold, *across_documents, *periodic, *skewed]
    )
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        result_df = remove_repeats(make_documents_df(spark, rows), block_size=64)
        assert collect_sorted_tuples(result_df) == brute_force_suffix_dedup(rows, 200)


@pytest.mark.parametrize("size", [4, 15])
def test_removes_overlapping_duplicates_with_small_alphabet(spark, size):
    rng = random.Random(size)
    alphabet = "a\0" if size > 4 else "a\0bcdefghij"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(120))))
        for doc_id in range(40)
    ]
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        result_df = remove_repeats(
            make_documents_df(spark, rows), min_bytes=size, block_size=128
        )
        assert collect_sorted_tuples(result_df) == brute_force_suffix_dedup(rows, size)


def test_deduplicates_long_texts_with_large_min_bytes(spark):
    long_text = generate_text(7, 12_000)
    parts = long_text[:40_000], long_text[40_000:40_499], long_text[50_000:]
    rows = [(1, long_text + " one end"), (2, "#".join(parts))]
    assert collect_sorted_tuples(
        remove_repeats(make_documents_df(spark, rows), min_bytes=500)
    ) == brute_force_suffix_dedup(rows, 500)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_two_level_partitioning_preserves_order_and_bounds_bucket_size_with_hot_key(
    spark,
):
    values = np.random.default_rng(0).integers(1, 10**6, (600, 30))
    values[:, ::3] = 500_000
    rows = [(block, row.tobytes()) for block, row in enumerate(values)]
    blocks_df = spark.createDataFrame(rows, "block long, symbols binary")
    ranking_spec = RankingSpec(
        lambda row: as_records(
            read_int64_column(row, "symbols")[:, None].astype(">i8")
        ),
        8,
    )
    with StagingArea() as staging:
        ranked = sorted(
            SampleSort(30, fan_out=25).rank(blocks_df, ranking_spec, staging).collect()
        )
    ranks = np.concatenate([np.frombuffer(row.ranks, np.int64) for row in ranked])
    dense_ranks = (
        np.unique(array, return_inverse=True)[1] for array in (ranks, values.ravel())
    )
    assert np.array_equal(*dense_ranks)
    assert np.bincount(np.unique(ranks) >> 32).max() < 4 * 30


def test_fan_out_stays_bounded_up_to_100_million_blocks():
    fan_outs = [
        SampleSort.for_blocks(num_blocks, 2**16).fan_out
        for num_blocks in (0, 4096, 4097, 10**8)
    ]
    assert fan_outs == [1, 1, 2, 10**4]


@pytest.mark.parametrize("fan_out", [1, 3])
def test_difference_cover_sorts_suffixes_to_requested_depth(spark, fan_out):
    rng = random.Random(3)
    strings = [
        rng.choices([1, 2, 256], [12, 1, 1], k=size)
        for size in (1, 2, 3, 4, 60, 61, 62)
    ]
    rows = [(block, np.array(string).tobytes()) for block, string in enumerate(strings)]
    with StagingArea() as staging:
        blocks_df = spark.createDataFrame(rows, "block long, symbols binary")
        ranked = sorted(
            (rank, strings[block][offset : offset + 27])
            for block, ranks in rank_suffixes(
                blocks_df, 27, SampleSort(16, fan_out), staging
            ).collect()
            for offset, rank in enumerate(np.frombuffer(ranks, np.int64))
        )
    prefixes = [prefix for _, prefix in ranked]
    assert prefixes == sorted(
        s[offset : offset + 27] for s in strings for offset in range(len(s))
    )
    assert len(dict(ranked)) == len({(rank, tuple(prefix)) for rank, prefix in ranked})


@settings(deadline=None)
@given(st.text("ab", min_size=40, max_size=200), st.integers(4, 40))
def test_every_window_contains_anchor_and_its_context(text, window):
    selector = AnchorSelector(window)
    anchors, _ = selector.find(
        np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
    )
    for start in range(len(text) - window + 1):
        first_anchor = anchors[anchors >= start][0]
        assert (
            first_anchor < start + selector.max_gap
            and first_anchor + selector.context <= start + window
        )
