"""Tests for operators against brute-force results, including hot keys. All rows are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from talkmill.analysis import conversations, expected_sql
from talkmill.operators import days, lookup, sessions
from talkmill.operators.cleaning import is_after_cutoff, parse_timestamps
from talkmill.operators.components import connected_components
from talkmill.operators.dedup import first_delivered, latest_versions
from talkmill.operators.key_ranges import KeyRanges, band_aggregates, build_band_sql
from talkmill.operators.markov import compute_hitting_probabilities
from talkmill.operators.overlap import find_overlapping_pairs
from talkmill.operators.ranking import exact_percentiles, rank_by_count
from talkmill.runtime import session_settings
from talkmill.schemas import TIME_COLUMNS, SchemaError
from talkmill.sources.dataset import Dataset
from tests.support.comparing import assert_matches_sql, assert_rows
from tests.support.frames import make_df, make_log, make_prediction_export
from tests.support.watching import (
    largest_partition_share,
    get_query_plan,
    get_pushed_filters,
)

# Disable automatic broadcast joins and partition coalescing to get the plans used for large inputs.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TRANSITIONS_SCHEMA = "state string, next_state string, share double"


@pytest.fixture
def few_rows_are_hot(monkeypatch):
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)


def test_dedup_keeps_first_delivered_row_and_groups_null_ids():
    export = make_prediction_export(
        {"id": 1, "src_ord": 9}, {"id": 1, "src_ord": 2}, {"src_ord": 7}, {"src_ord": 5}
    )
    assert_rows(first_delivered(export).select("id", "src_ord"), [(1, 2), (None, 5)])


def test_partial_dedup_runs_before_shuffle(spark, sample_dir):
    plan = get_query_plan(first_delivered(Dataset(spark, sample_dir).predictions()))
    assert "row_number(), 1, Partial" in plan


def test_latest_version_is_selected_by_timestamp_then_delivery_order():
    export = make_prediction_export(
        {"id": 1, "last_updated_time": "2024-05-01 10:00:00.000001"},
        {"id": 1, "last_updated_time": "2024-05-01 10:00:00"},
        {"id": 1, "last_updated_time": "junk"},
        {"id": 2},
        {"id": 2},
        {"id": None},
    )
    assert_rows(
        latest_versions(parse_timestamps(export)).select("id", "src_ord"),
        [(1, 0), (2, 4)],
    )


def test_parse_timestamps_is_idempotent():
    parsed_df = parse_timestamps(
        make_df([(1, "02/07/2024 15.40.45")], "ID bigint, CREATED_TIME string")
    )
    assert parsed_df.columns == ["id", "created_time"]
    assert_rows(parse_timestamps(parsed_df), [(1, datetime(2024, 7, 2, 15, 40, 45))])


def test_cutoff_filter_requires_time_column():
    with pytest.raises(SchemaError, match="cutoff"):
        is_after_cutoff(make_df([], "id bigint"), "2024-01-01T00:00:00", TIME_COLUMNS)


@pytest.mark.parametrize("hot_keys", [[], [0], [1, 2, 99]])
def test_lookup_join_result_is_independent_of_hot_keys(hot_keys):
    keys = [None, None, 0, 1, 1, 1, 2, 3]
    names = {None: "null", 0: "zero", 1: "one", 4: "four"}
    df = make_df(list(enumerate(keys)), "place int, key bigint")
    lookup_df = make_df(list(names.items()), "key bigint, name string")
    expected = [(index, key, names.get(key)) for index, key in enumerate(keys)]
    assert_rows(lookup.lookup_join(df, lookup_df, "key", hot_keys), expected)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, few_rows_are_hot, hot_key
):
    df = spark.range(8000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup.lookup_join(
            df, lookup_df, "key", lookup.find_hot_keys(df, "key")
        )
        assert largest_partition_share(joined_df) < 0.3


def test_lookup_join_rejects_too_many_hot_keys(spark):
    with pytest.raises(ValueError, match="broadcast"):
        lookup.lookup_join(
            spark.range(1), spark.range(1), "id", range(lookup.MAX_HOT_KEYS + 1)
        )


@pytest.mark.parametrize("claimed_rows", [2, lookup.MAX_BROADCAST_KEYS + 1])
def test_prefilter_keeps_all_matches_with_hashes_or_bloom_filter(claimed_rows):
    table = make_df([(None,), (1,), (2,), (2,)], "id bigint")
    batch = make_df([(None,), (2,)], "id bigint")
    assert_rows(
        lookup.prefilter_by_keys(table, "id", batch, claimed_rows),
        [(None,), (2,), (2,)],
    )
    assert_rows(
        lookup.get_prefilter_complement(table, "id", batch, claimed_rows), [(1,)]
    )


def test_bloom_filter_prunes_when_undersized_and_is_skipped_above_key_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "FILTER_WORDS", 128)
    table = spark.range(50_000)
    batch = spark.range(1000)
    filtered_df = lookup.prefilter_by_keys(
        table, "id", batch, lookup.MAX_BROADCAST_KEYS + 1
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 4000
    )
    assert (
        lookup.prefilter_by_keys(table, "id", batch, lookup.MAX_FILTERED_KEYS + 1)
        is table
    )
    assert lookup.get_prefilter_complement(
        table, "id", batch, lookup.MAX_FILTERED_KEYS + 1
    ).isEmpty()


def test_outlier_keys_do_not_widen_batch_key_range():
    keys = [
        None,
        -(2**63),
        1,
        *(3**power for power in range(20)),
        *range(10**10, 10**10 + 99),
    ]
    batch = make_df(list(zip(keys)), "id bigint")
    bands = batch.groupBy(expr(build_band_sql(batch, "id"))).agg(*band_aggregates("id"))
    key_ranges = KeyRanges.from_bands(bands.collect())
    assert (
        key_ranges.ranges[-1] == (10**10, 10**10 + 98) and len(key_ranges.ranges) <= 8
    )
    assert (
        key_ranges.count == batch.filter(key_ranges.hold("id")).count() == len(keys) - 1
    )


@pytest.mark.parametrize("offsets", [[], [3], [0, 1, 2, 7, 9], range(0, 200, 2)])
def test_day_filter_selects_exact_days(offsets):
    all_days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(200)]
    timestamps = [
        f"{day} {time}"
        for day in all_days
        for time in ("00:00:00", "23:59:59", "12:00")
    ]
    log = make_log(*((timestamp, "ann", "pay") for timestamp in [*timestamps, None]))
    selected_days = [all_days[offset] for offset in offsets]
    other_days = [day for day in all_days if day not in selected_days]
    assert_rows(
        days.filter_by_days(log, selected_days).select("log_date"),
        zip(selected_days * 2),
    )
    assert_rows(
        days.filter_by_days(log, selected_days, invert=True).select("log_date"),
        zip(other_days * 2),
    )


def test_day_filter_is_pushed_down_to_scan(spark, sample_dir):
    log = Dataset(spark, sample_dir).log()
    selected_days = [date(2024, 3, 5), date(2024, 4, 28)]
    pushed_filters = get_pushed_filters(days.filter_by_days(log, selected_days))
    assert "LessThanOrEqual(created_time,2024-03-05 23:59:59)" in pushed_filters
    pushed_filters = get_pushed_filters(
        days.filter_by_days(log, selected_days, invert=True)
    )
    assert "GreaterThan(created_time,2024-03-05 23:59:59)" in pushed_filters


def test_ranks_are_consecutive_and_ties_break_by_code_point():
    rng = random.Random(1)
    names = ["", "～", "\U0001f642", *map(str, range(50))]
    rows = [(name, rng.randrange(5) if name.isdigit() else 2) for name in names]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    ranked_df = rank_by_count(
        make_df(rows, "name string, total bigint"), "total", "name"
    )
    assert_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


def test_percentiles_are_exact():
    rng = random.Random(2)
    groups = {
        "wide": [int(rng.lognormvariate(12, 4)) for _ in range(997)],
        "narrow": [10**9 + rng.randrange(300) for _ in range(200)],
        "mostly zero": [0] * 95 + [1] * 5,
        "single": [2**62],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "most": 100}
    df = make_df(
        [(key, n) for key in groups for n in groups[key]], "key string, n bigint"
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows(exact_percentiles(df, ["key"], "n", percentiles), expected)


def test_connected_components_handles_long_chains():
    chain = random.Random(3).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 50), (52, 51), (50, 52), (60, 60)]
    components = connected_components(make_df(edges, "a bigint, b bigint"), "a", "b")
    assert_rows(components, [*((node, 0) for node in range(1, 40)), (51, 50), (52, 50)])


def test_overlaps_are_exact_with_members_shared_by_all_sets():
    rng = random.Random(4)
    sets = {
        owner: {-1, *rng.sample(range(-6, 0), 2), *rng.sample(range(90), owner)}
        for owner in range(24)
    }
    df = make_df(
        [(owner, m) for owner in sets for m in sets[owner]], "owner int, member int"
    )
    owners_by_set_size = sorted(sets, key=lambda owner: (len(sets[owner]), owner))
    expected = [
        (a, b, overlap)
        for a, b in combinations(owners_by_set_size, 2)
        if (overlap := len(sets[a] & sets[b])) >= 2
        and 100 * overlap >= 35 * len(sets[a])
    ]
    assert_rows(find_overlapping_pairs(df, 2, 35, max_narrow_width=3), expected)


def test_hitting_probabilities_match_closed_form_solution():
    transitions = [
        *(("a", "a", 0.1), ("a", "b", 0.3), ("a", "goal", 0.2), ("a", None, 0.4)),
        *(
            ("b", "a", 0.2),
            ("b", "aside", 0.8),
            ("aside", None, 1.0),
            ("goal", "a", 1.0),
        ),
    ]
    transitions_df = make_df(transitions, TRANSITIONS_SCHEMA)
    probability_from_a = 0.2 / (1 - 0.1 - 0.3 * 0.2)
    assert_rows(
        compute_hitting_probabilities(transitions_df, ["goal"]),
        [
            ("a", probability_from_a),
            ("b", 0.2 * probability_from_a),
            ("aside", 0.0),
            ("goal", 1.0),
        ],
    )


def test_hitting_probabilities_match_fixed_point_iteration_for_large_chain():
    rng = random.Random(5)
    states = [f"s{index}" for index in range(1500)]
    transitions = [
        (state, next_state, probability)
        for state in states
        for next_state, probability in zip(
            [*rng.sample(states, 2), None], (0.3, 0.2, 0.5)
        )
    ]
    targets = dict.fromkeys(states[:100], 1.0)
    expected = dict.fromkeys(states, 0.0)
    for _ in range(80):
        next_estimate = dict.fromkeys(states, 0.0)
        for state, next_state, probability in transitions:
            next_estimate[state] += probability * expected.get(next_state, 0.0)
        expected = next_estimate | targets
    transitions_df = make_df(transitions, TRANSITIONS_SCHEMA)
    actual = dict(compute_hitting_probabilities(transitions_df, targets).collect())
    assert actual == pytest.approx(expected, abs=1e-11)


def test_hitting_probabilities_converge_for_slowly_absorbing_chain():
    transitions = [
        ("a", "b", 1.0),
        ("b", "a", 0.999),
        ("b", "goal", 0.00025),
        ("b", None, 0.00075),
    ]
    assert_rows(
        compute_hitting_probabilities(
            make_df(transitions, TRANSITIONS_SCHEMA), ["goal"]
        ),
        [("a", 0.25), ("b", 0.25)],
    )


def test_non_absorbing_chain_is_rejected():
    transitions_df = make_df([("a", "b", 1.0), ("b", "a", 1.0)], TRANSITIONS_SCHEMA)
    with pytest.raises(ValueError, match="neither to a target nor to a stop"):
        compute_hitting_probabilities(transitions_df, ["goal"])


@pytest.mark.parametrize(
    ("analysis", "statement"),
    [
        (conversations.intent_transitions, expected_sql.INTENT_TRANSITIONS),
        (conversations.miss_streaks, expected_sql.MISS_STREAKS),
        (conversations.rephrased_misses, expected_sql.REPHRASED_MISSES),
    ],
    ids=["transitions", "streaks", "rephrased"],
)
def test_splitting_hot_user_keys_preserves_results(
    spark, odd_dir, few_rows_are_hot, analysis, statement
):
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "23"}
    ):
        assert_matches_sql(analysis(Dataset(spark, odd_dir).log()), statement, odd_dir)


def test_single_long_session_is_distributed_across_partitions(spark, few_rows_are_hot):
    time_expr = (
        "string(TIMESTAMP_NTZ '2024-04-01' + INTERVAL 1 SECOND * id) AS created_time"
    )
    log = spark.range(5000).selectExpr(
        "id", time_expr, "'guest' AS sender_id", "'pay' AS final_intent"
    )
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}
    ):
        steps = sessions.steps(log)
        assert largest_partition_share(steps) < 0.2
        assert steps.filter(col("next_intent").isNull()).count() == 1
