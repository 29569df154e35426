"""Tests that sketch estimates stay within their documented error bounds of the exact values."""

import bisect
from itertools import combinations

import pytest

from talkmill.plans.expected_sql import CHAT_STATS
from talkmill.sketches import expected_sql, queries, users
from talkmill.sketches.distributions import QUANTILES
from talkmill.sources.dataset import Dataset
from tests.support.comparing import collect_dicts, query_duckdb_rows


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic log with too many distinct users for any sketch to store exactly."""
    folder = tmp_path_factory.mktemp("crowd")
    bot_sender_expr = (
        "CASE WHEN id % 499 = 0 THEN 'heavy' WHEN id % 1009 = 1 THEN 'light' END"
    )
    spark.range(300_000).selectExpr(
        "string(TIMESTAMP_NTZ '2024-04-01' + INTERVAL 4 DAYS * (id div 75000)) AS created_time",
        f"coalesce({bot_sender_expr}, string(pmod(xxhash64(id), 400000))) AS sender_id",
        "'pay' AS intent_name",
        "'pay' AS final_intent",
        "pmod(hash(id), 10007) / 10007 AS intent_confidence",
    ).write.parquet(str(folder / "processed_logs.parquet"))
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_rows_by_key(
    actual: list[dict], expected: list[dict], *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair actual and expected rows on `key_columns`; each key must appear once on each side."""
    by_key = [
        {tuple(row[col] for col in key_columns): row for row in rows}
        for rows in (actual, expected)
    ]
    assert by_key[0].keys() == by_key[1].keys() and len(actual) == len(expected) > 0
    return [(row, by_key[1][key]) for key, row in by_key[0].items()]


def test_hashed_daily_users_never_overcount_and_stay_within_tolerance(spark, data_dir):
    estimates = collect_dicts(queries.hashed_daily_users(spark, data_dir))
    for row, exact in pair_rows_by_key(
        estimates, query_duckdb_rows(CHAT_STATS, data_dir), "log_date"
    ):
        assert row["total_messages"] == exact["total_messages"]
        assert row["unique_users"] <= exact["unique_users"]
        assert row["unique_users"] == pytest.approx(
            exact["unique_users"], rel=0.01, abs=1
        )


def test_daily_users(spark, data_dir):
    estimates = collect_dicts(queries.approx_daily_users(spark, data_dir))
    for row, exact in pair_rows_by_key(
        estimates, query_duckdb_rows(CHAT_STATS, data_dir), "log_date"
    ):
        assert row["total_messages"] == exact["total_messages"]
        assert row["approx_users"] == pytest.approx(
            exact["unique_users"], rel=0.05, abs=2
        )


def test_sketches_are_compact_and_merge_across_overlapping_inputs(spark, crowd_dir):
    log = Dataset(spark, crowd_dir).log()
    low_confidence_df = log.filter("intent_confidence < 0.7")
    high_confidence_df = log.filter("intent_confidence > 0.3")
    sketches = users.build_daily_sketches(low_confidence_df).union(
        users.build_daily_sketches(high_confidence_df)
    )
    assert all(len(row["user_state"]) < 17_000 for row in collect_dicts(sketches))
    estimates = collect_dicts(users.estimate_daily_users(sketches))
    for row, exact in pair_rows_by_key(
        estimates, query_duckdb_rows(CHAT_STATS, crowd_dir), "log_date"
    ):
        assert row["approx_users"] == pytest.approx(exact["unique_users"], rel=0.05)


def test_intent_users_by_period(spark, data_dir):
    estimates = collect_dicts(queries.approx_intent_users_by_period(spark, data_dir))
    exact_rows = query_duckdb_rows(expected_sql.EXACT_INTENT_USERS_BY_PERIOD, data_dir)
    for row, exact in pair_rows_by_key(
        estimates, exact_rows, "intent_group", "grain", "period_start"
    ):
        assert row["total_queries"] == exact["total_queries"]
        assert row["approx_users"] == pytest.approx(exact["users"], rel=0.05, abs=3)
        assert bool(row["approx_users"]) == bool(exact["users"])


def test_returning_users(spark, data_dir):
    users_by_week = {
        r["week"]: set(r["users"])
        for r in query_duckdb_rows(expected_sql.USERS_PER_WEEK, data_dir)
    }
    week_pairs = [
        {"week_a": a, "week_b": b} for a, b in combinations(sorted(users_by_week), 2)
    ]
    estimates = collect_dicts(queries.approx_returning_users(spark, data_dir))
    for row, _ in pair_rows_by_key(estimates, week_pairs, "week_a", "week_b"):
        a, b = users_by_week[row["week_a"]], users_by_week[row["week_b"]]
        assert row["approx_either"] == pytest.approx(len(a | b), rel=0.05, abs=2)
        assert row["approx_both"] == pytest.approx(
            len(a & b), abs=max(2, 0.02 * len(a | b))
        )


def test_confidence_quantiles(spark, data_dir):
    estimates = collect_dicts(queries.approx_confidence_quantiles(spark, data_dir))
    exact_rows = query_duckdb_rows(expected_sql.SORTED_CONFIDENCES, data_dir)
    for row, exact in pair_rows_by_key(
        estimates, exact_rows, "week_start", "predicted_intent"
    ):
        values = exact["confidences"]
        n = len(exact["confidences"])
        assert row["scored"] == n and row["p10"] <= row["p50"] <= row["p90"]
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )


def test_heavy_senders(spark, data_dir):
    exact_counts = dict(
        map(dict.values, query_duckdb_rows(expected_sql.ROWS_PER_SENDER, data_dir))
    )
    total = sum(exact_counts.values())
    estimates = {
        row["sender_id"]: row
        for row in collect_dicts(queries.approx_heavy_senders(spark, data_dir))
    }
    assert set(estimates) >= {
        sender for sender, count in exact_counts.items() if count >= 0.002 * total
    }
    for sender, row in estimates.items():
        assert exact_counts[sender] >= 0.001 * total and row["total_rows"] == total
        assert row["approx_rows"] == pytest.approx(
            exact_counts[sender], abs=0.001 * total
        )
