"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from talkmill.llm import expected_sql, queries
from talkmill.llm.search import build_index, exact_top_k, graph
from tests.llm.support import sort_rows, collect_sorted_tuples, make_vectors_df
from tests.support.comparing import assert_matches_sql, table_rows

INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan]),
    (930, [-math.inf]),
    (None, [9.0]),
]


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int, convert=float
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = []
        for vec_id, vector in rows:
            score = convert(0)
            for a, b in zip(query, vector):
                score += convert(a) * convert(b)
            scored += [(-score, vec_id)] * (vec_id != query_id)
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, vec_id, 0 - score) for rank, (score, vec_id) in top_k
        ]
    return sort_rows(results)


def quantised(value: float) -> int:
    return math.floor(1024 * value)


def make_edge_case_vectors() -> list[tuple]:
    """Generate random vectors, a third identical, plus duplicate rows and IDs and mixed lengths."""
    rng = np.random.default_rng(1)
    rows = [
        (i, [0.9] * 6 if i % 3 == 0 else rng.normal(size=6).tolist())
        for i in range(240)
    ]
    return [*rows, rows[10], rows[3], (20, rows[1][1]), (-10, [3.0]), (250, [1.0] * 9)]


def test_exact_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_neighbours(spark, sample_dir)
    assert_matches_sql(result, expected_sql.TOP_TEN_INTEGER_PRODUCTS, sample_dir)


def test_exact_search_across_tiles_with_ties_and_edge_case_rows(spark):
    rows = [*make_edge_case_vectors(), (260, []), (270, [0.0] * 6)]
    df = make_vectors_df(spark, rows + INVALID_VECTORS)
    result = exact_top_k(df.filter("nvl(vec_id, 0) % 10 = 0"), df, 7, block_rows=25)
    assert collect_sorted_tuples(result) == brute_force_top_k(
        [r for r in rows if r[0] % 10 == 0], rows, 7, quantised
    )


def test_exact_search_beyond_double_precision_with_fewer_than_k_rows(spark):
    rows = [
        (1, [2.0**20, 0.001]),
        (2, [2.0**20, 0.001]),
        (3, [2.0**20, 0.002]),
        (4, [-3.0, 0.0]),
    ]
    df = make_vectors_df(spark, rows)
    assert collect_sorted_tuples(exact_top_k(df, df, 10)) == brute_force_top_k(
        rows, rows, 10, quantised
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = make_vectors_df(spark, [(1, [1e300]), (2, [1e30]), (3, [-1e30])])
    expected = [(1, 1, 2, 2**61 - 1), (1, 2, 3, 1 - 2**61)]
    assert (
        collect_sorted_tuples(exact_top_k(df.filter("vec_id = 1"), df, 2)) == expected
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = make_vectors_df(spark, rows)
    assert exact_top_k(df, df, 3).isEmpty()
    index = build_index(df)
    assert index.recall_by_probes(df, 3).tolist() == [1]
    assert index.search(df, 3, probes=1).isEmpty()


def test_approximate_query_meets_recall_target_with_exact_scores(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in table_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    actual = collect_sorted_tuples(queries.approximate_neighbours(spark, sample_dir))
    matches = {(row[0], *row[2:4]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    assert len(actual) == len(expected) and len(matches) >= 0.95 * len(expected)


def test_probing_all_partitions_matches_brute_force_and_one_probe_returns_k_results(
    spark,
):
    rows = make_edge_case_vectors()
    query_rows = [row for row in rows if row[0] % 10 == 0]
    df = make_vectors_df(
        spark, [*rows, *INVALID_VECTORS, (940, [0.0, -0.0]), (950, [])]
    )
    index = build_index(df, block_rows=20)
    queries_df = df.filter("nvl(vec_id, 0) % 10 = 0")
    assert index.sizes.sum() == len(rows)
    assert collect_sorted_tuples(
        index.search(queries_df, 7, probes=64)
    ) == brute_force_top_k(query_rows, rows, 7)
    assert index.search(queries_df, 150, probes=1).count() == 150 * len(query_rows)


def test_clustered_vectors_need_few_probes_with_router_trained_on_sample(spark):
    rng = np.random.default_rng(2)
    points = np.tile(rng.normal(size=(32, 24)), (60, 1)) + 0.2 * rng.normal(
        size=(1920, 24)
    )
    df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(df, partitions=16, sample_size=800)
    assert index.sizes.sum() == 1920 and index.sizes.max() < 1920 / 6
    assert index.recall_by_probes(df, 10, trials=100)[1] >= 0.95


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, 803)
    neighbours = graph.build_knn_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), 6
    )
    partition_ids = graph.partition_graph(neighbours, 3, rng)
    assert set(np.bincount(partition_ids)) == {100, 101}
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15
