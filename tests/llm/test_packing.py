"""Tests for retrieval-based packing: token coverage, window utilisation and BM25 neighbours."""

import math
import os
import weakref
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talkmill.llm import queries
from talkmill.llm.packing import bm25, pack_by_retrieval, padded_sequences, search
from talkmill.llm.packing.lanes import Lanes
from talkmill.llm.packing.sequences import fill_windows
from talkmill.llm.packing.token_ids import TokenEncoder
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_texts,
    collect_sorted_tuples,
    with_edge_case_rows,
    word,
)
from tests.support.comparing import collect_dicts

FRAGMENTS = [*"ab.,'s1 \n\t", "  ", "é", " ", " ", "😀", "'ll", "<|endoftext|>", "The"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(segments: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting its segments are contiguous and non-empty."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        lengths[segment["sequence_id"]] += segment["length"]
    return list(lengths.values())


def test_query_packs_every_token_once_with_minimal_padding(spark, sample_dir, ids_of):
    expected = {doc_id: ids_of(text) for doc_id, text in read_sample_texts(sample_dir)}
    segments = collect_dicts(queries.packed_segments(spark, sample_dir))
    token_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids = expected[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            token_counts[segment["doc_id"]],
            len(ids),
        )
        segment_tokens = np.array(ids[segment["start"] :][: segment["length"]], "<u4")
        assert segment["ids_crc32"] == zlib.crc32(segment_tokens.tobytes())
        token_counts[segment["doc_id"]] += segment["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(segments)
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_edge_case_rows_and_skewed_text_are_spread_across_small_shards(spark, ids_of):
    rows = with_edge_case_rows(
        [*(generate_text(n, n) for n in range(60)), *["same " * 40] * 150, "x" * 20_000]
    )
    segments = collect_dicts(
        pack_by_retrieval(make_documents_df(spark, rows), window=48, shard_bytes=8000)
    )
    actual = Counter(
        (segment["doc_id"], segment["start"] + i, token)
        for segment in segments
        for i, token in enumerate(np.frombuffer(segment["ids"], "<u4").tolist())
    )
    assert actual == Counter(
        (row[0], *token) for row in rows for token in enumerate(ids_of(row[1]))
    )
    docs_per_shard = Counter(
        segment["sequence_id"] >> 32 for segment in segments if segment["start"] == 0
    )
    assert max(docs_per_shard.values()) < 50
    assert sum(length < 48 for length in sequence_lengths(segments)) <= len(
        docs_per_shard
    )


def test_windows_group_documents_by_topic(spark):
    rng = np.random.default_rng(0)
    doc_word_ids = (i % 5 * 100 + rng.integers(30, size=15) for i in range(200))
    texts = [" ".join(map(word, word_ids)) for word_ids in doc_word_ids]
    topics = defaultdict(set)
    for segment in collect_dicts(
        pack_by_retrieval(make_documents_df(spark, enumerate(texts)), window=128)
    ):
        topics[segment["sequence_id"]].add(segment["doc_id"] % 5)
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics.values()) <= 4 < len(topics) / 10
    )


def test_selects_top_scoring_neighbours_across_all_shards(spark, ids_of, monkeypatch):
    monkeypatch.setattr("talkmill.llm.packing.lanes._HITS_PER_SEARCH", 30_000)
    # Use enough rows that a task has to merge hits from several batches.
    texts = [
        generate_text(seed, 10 + seed % 50, vocabulary=900) for seed in range(1000)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    full_index = bm25.ShardIndex(pa.array(texts), bm25.compute_corpus_statistics(docs))
    scores = np.array([full_index.scores(seed) for seed in range(len(texts))])
    segments = collect_dicts(pack_by_retrieval(docs, window=512, shard_bytes=4000))
    seeds = {
        segment["sequence_id"]: segment["doc_id"]
        for segment in segments
        if not segment["offset"]
    }
    neighbours = [segment for segment in segments if segment["offset"]]
    expected = [
        scores[seeds[segment["sequence_id"]], segment["doc_id"]]
        for segment in neighbours
    ]
    assert [segment["score"] for segment in neighbours] == pytest.approx(
        expected, rel=1e-5
    )

    first_sequences = sorted(sequence for sequence in seeds if sequence % 2**32 == 0)
    placed_ids = [seeds[sequence] for sequence in first_sequences]
    for sequence in first_sequences:
        sequence_neighbours = (
            segment for segment in neighbours if segment["sequence_id"] == sequence
        )
        first_neighbour = min(
            sequence_neighbours, key=lambda segment: segment["offset"]
        )
        best_score = np.delete(scores[seeds[sequence]], placed_ids).max()
        assert first_neighbour["score"] == pytest.approx(best_score, rel=1e-5)
        placed_ids.append(first_neighbour["doc_id"])


@pytest.mark.parametrize("hits", [1, 100, 10**6])
def test_lane_searches_again_when_its_hits_are_already_placed(monkeypatch, hits):
    monkeypatch.setattr("talkmill.llm.packing.lanes._HITS_PER_SEARCH", hits)
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 90, 300)
    scores = rng.random((300, 300)) + rng.random(300)

    def fake_search(seeds, unplaced, depth):
        masked_scores = np.where(unplaced, scores[seeds], -1)
        hit_indices = np.argsort(-masked_scores)[:, : min(depth, unplaced.sum())]
        return hit_indices, np.take_along_axis(masked_scores, hit_indices, axis=1)

    remaining, seeds = lengths.copy(), {}
    for document, start, length, sequence, offset, score in Lanes(lengths, 64, 5).fill(
        fake_search
    ):
        seed = seeds.setdefault(sequence, document)
        assert (
            start == lengths[document] - remaining[document] and offset + length <= 64
        )
        assert (
            not offset
            or score == scores[seed, document] == scores[seed, remaining > 0].max()
        )
        remaining[document] -= length
    assert not remaining.any() and len(seeds) == math.ceil(lengths.sum() / 64)


def test_hits_are_released_before_next_search(monkeypatch):
    monkeypatch.setattr("talkmill.llm.packing.lanes._HITS_PER_SEARCH", 5)
    hit_refs = []

    def fake_search(seeds, unplaced, depth):
        assert all(ref() is None for ref in hit_refs)
        hit_indices = np.tile(np.flatnonzero(unplaced)[:depth], (len(seeds), 1)).copy()
        hit_refs.append(weakref.ref(hit_indices))
        return hit_indices, np.ones(hit_indices.shape)

    assert (
        sum(segment[2] for segment in Lanes(np.full(40, 10), 64, 5).fill(fake_search))
        == 400
    )
    assert len(hit_refs) > 1


def test_search_bounds_broadcast_and_merge_sizes_for_long_seeds_and_large_depth(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    # Integer weights sum exactly and produce many tied scores.
    weights = rng.integers(1, 4, (2000, 900)) * (rng.random((2000, 900)) < 0.2)
    weights[7] = 0
    keys = rng.permutation(
        [shard << 32 | row for shard in (0, 3) for row in range(1000)]
    )
    index = {
        "key": keys,
        "terms": [np.flatnonzero(row).astype("<i4").tobytes() for row in weights],
        "weights": [row[row > 0].astype("<f4").tobytes() for row in weights],
    }
    term_counts = np.count_nonzero(weights, axis=1)
    broadcast_sizes = []
    merge_sizes = []
    broadcast = spark.sparkContext.broadcast
    map_groups = search.map_groups

    def spy_broadcast(request):
        broadcast_sizes.append(len(request.terms))
        return broadcast(request)

    def spy_map_groups(hits_df, *args):
        merge_sizes.append(hits_df.selectExpr("max(length(hits)) / 8").first()[0])
        return map_groups(hits_df, *args)

    monkeypatch.setattr(search, "_TERMS_PER_PASS", 6000)
    monkeypatch.setattr(search, "map_groups", spy_map_groups)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    index_df = spark.createDataFrame(pa.table(index)).coalesce(2)
    corpus = search.CorpusSearch(index_df, keys, term_counts, np.arange(900))
    unplaced = np.arange(2000) % 3 > 0
    hit_indices, scores = corpus.best(list(range(60)), unplaced, 1200)

    all_scores = np.where(unplaced, (weights[:60] > 0) @ weights.T, -1)
    assert np.array_equal(hit_indices, np.argsort(-all_scores, kind="stable")[:, :1200])
    assert np.array_equal(scores, np.take_along_axis(all_scores, hit_indices, axis=1))
    assert (
        sum(broadcast_sizes) == term_counts[:60].sum()
        and max(broadcast_sizes) <= 6000 + term_counts.max()
    )
    assert max(merge_sizes) <= 2**15


def count_hits_per_pass(
    spark, monkeypatch, weights: np.ndarray, seeds: int, depth: int
) -> list:
    """Check a search against brute force and return the number of hits emitted in each pass."""
    keys = np.arange(len(weights))
    hit_counts = []
    map_groups = search.map_groups
    index = {
        "key": keys,
        "terms": [np.flatnonzero(row).astype("<i4").tobytes() for row in weights],
        "weights": [row[row > 0].astype("<f4").tobytes() for row in weights],
    }

    def spy_map_groups(hits_df, *args):
        hit_counts.append(hits_df.selectExpr("sum(length(hits)) / 8").first()[0])
        return map_groups(hits_df, *args)

    monkeypatch.setattr(search, "map_groups", spy_map_groups)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    index_df = spark.createDataFrame(pa.table(index)).repartitionByRange(8, "key")
    term_counts = np.count_nonzero(weights, axis=1)
    idf = np.arange(weights.shape[1])
    corpus = search.CorpusSearch(
        index_df.sortWithinPartitions("key"), keys, term_counts, idf
    )
    hit_indices, scores = corpus.best(list(range(seeds)), keys >= seeds, depth)

    all_scores = np.where(
        keys >= seeds, (weights[:seeds] > 0) @ weights.T.astype(float), -1
    )
    assert np.array_equal(
        hit_indices, np.argsort(-all_scores, kind="stable")[:, :depth]
    )
    assert np.array_equal(scores, np.take_along_axis(all_scores, hit_indices, axis=1))
    return hit_counts


def random_integer_weights(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.integers(1, 9, (num_rows, 500)) * (rng.random((num_rows, 500)) < 0.1)


def test_tasks_emit_fewer_than_twice_the_requested_hits(spark, monkeypatch):
    (hit_count,) = count_hits_per_pass(
        spark, monkeypatch, random_integer_weights(10_000), seeds=1100, depth=512
    )
    assert hit_count < 2 * 1100 * 512


def test_finds_all_top_hits_when_skewed_to_one_partition(spark, monkeypatch):
    weights = random_integer_weights(10_000)
    weights[3], weights[5100:5900] = 0, weights[4]
    _, second_pass_hits = count_hits_per_pass(
        spark, monkeypatch, weights, seeds=40, depth=512
    )
    assert second_pass_hits < 8 * 10 * 512


def test_pruning_placed_documents_from_index_does_not_change_output(spark, monkeypatch):
    rows = with_edge_case_rows(
        [generate_text(seed, 10 + seed % 50, vocabulary=300) for seed in range(120)]
    )
    docs = make_documents_df(spark, rows)
    index_sizes = []
    original_best = search.CorpusSearch.best

    def collect_segments() -> Counter:
        return Counter(
            pack_by_retrieval(docs, window=256, shard_bytes=4000).toJSON().collect()
        )

    def spy_best(corpus, *args):
        index_sizes.append(corpus._index.count())
        return original_best(corpus, *args)

    expected = collect_segments()
    monkeypatch.setattr(search, "_TERMS_WORTH_A_COPY", 0)
    monkeypatch.setattr(search.CorpusSearch, "best", spy_best)
    assert collect_segments() == expected
    assert index_sizes[0] == len(rows) > 2 * index_sizes[-1]


def test_shard_bm25_scores_use_corpus_wide_statistics(spark):
    texts = [generate_text(seed, 5 + 3 * seed, vocabulary=40) for seed in range(12)]
    counts = [Counter(text.split()) for text in texts]
    mean_length = sum(term_freqs.total() for term_freqs in counts) / len(counts)

    def score_term(term: str, term_freqs: Counter) -> float:
        doc_freq = sum(term in other for other in counts)
        idf = math.log(1 + (len(counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return idf * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)

    statistics = bm25.compute_corpus_statistics(
        make_documents_df(spark, enumerate(texts))
    )
    scores = bm25.ShardIndex(pa.array(texts[3:8]), statistics).scores(0)
    expected = [
        sum(score_term(term, term_freqs) for term in counts[3])
        for term_freqs in counts[4:8]
    ]
    assert scores[1:] == pytest.approx(expected)


def test_overflowing_document_seeds_next_window():
    scores = {0: np.array([9.0, 1, 1, 5]), 3: np.array([9.0, 2, 2, 9])}
    segments = [segment[:5] for segment in fill_windows([3, 1, 1, 4], scores.get, 5)]
    assert segments[:2] == [(0, 0, 3, 0, 0), (3, 0, 2, 0, 3)]
    assert segments[2:] == [(3, 2, 2, 1, 0), (1, 0, 1, 1, 2), (2, 0, 1, 1, 3)]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, serialize_ids(7)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 2, serialize_ids(8, 9)),
    ]
    segments_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(1, 3, serialize_ids(5, 6, 7, 1, 1)), (2, 2, serialize_ids(8, 9))]
    assert (
        collect_sorted_tuples(padded_sequences(segments_df, window=5, pad_id=1))
        == expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    encoder = TokenEncoder(tokenizer_file(name).read_bytes())
    reference = Tokenizer.from_file(str(tokenizer_file(name)))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_empty_input_returns_no_rows(spark):
    assert pack_by_retrieval(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_shards(spark, monkeypatch, doc_id):
    monkeypatch.setattr("talkmill.llm.packing.sequences._COPIES_PER_RUN", 300)
    rows = [(doc_id, "the same words")] * 1000 + [
        (doc_id, "another"),
        (8, "alone"),
        (9, None),
    ]
    segments = pack_by_retrieval(
        make_documents_df(spark, rows), shard_bytes=20_000
    ).collect()
    first_segments = [segment for segment in segments if segment.start == 0]
    assert Counter(segment.doc_id for segment in first_segments) == {
        doc_id: 1001,
        8: 1,
        9: 1,
    }
    assert sum(segment.length for segment in segments) == sum(
        segment.doc_tokens for segment in first_segments
    )
    assert (
        max(Counter(segment.sequence_id >> 32 for segment in first_segments).values())
        < 150
    )
