"""Test analyses with no SQL equivalent, and cases with known results. Inline rows are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from talkmill.analysis import conversations, expected_sql, health, intents, queries
from talkmill.audits.queries import log_preview
from talkmill.functions.intents import MISS_INTENTS
from tests.support.comparing import assert_rows, query_duckdb_rows, table_rows
from tests.support.frames import make_df, make_log

DAILY_QUERIES_SCHEMA = "log_date date, intent_group string, total_queries bigint"


def test_miss_probabilities_match_fixed_point_iteration(spark, data_dir):
    transitions = query_duckdb_rows(expected_sql.INTENT_TRANSITIONS, data_dir)
    visits, probs = Counter(), Counter()
    for transition in transitions:
        visits[transition["from_intent"]] += transition["transitions"]
    for _ in range(500):
        next_probs = Counter()
        for transition in transitions:
            next_probs[transition["from_intent"]] += (
                transition["share"] * probs[transition["to_intent"]]
            )
        probs = Counter(dict(next_probs) | dict.fromkeys(MISS_INTENTS, 1.0))
    expected = [(intent, visits[intent], probs[intent]) for intent in visits]
    assert_rows(queries.miss_reach_probability(spark, data_dir), expected)


@pytest.mark.parametrize("training_days", [13, 14, 18])
def test_forecast_matches_least_squares_fit(training_days):
    run_date = date(2024, 5, 1)
    training_offsets = np.arange(-training_days, 0)
    forecast_offsets = np.arange(7)
    counts = np.random.default_rng(1).integers(1, 50, training_days) * (
        training_offsets % 5 != 0
    )
    rows = [
        (run_date + timedelta(int(day)), "pay", int(n))
        for day, n in zip(training_offsets, counts)
        if n
    ]

    def build_design_matrix(days):
        return np.column_stack([np.eye(7)[days % 7], days])

    predicted = (
        build_design_matrix(forecast_offsets)
        @ np.linalg.lstsq(build_design_matrix(training_offsets), counts)[0]
    ).clip(0.01)
    expected = [
        ("pay", run_date + timedelta(day), float(predicted[day])) for day in range(7)
    ]
    forecast_df = intents.forecast_queries(
        make_df(rows, DAILY_QUERIES_SCHEMA), run_date
    )
    assert_rows(forecast_df, expected if training_days >= 14 else [])


def test_reports_outage_as_single_incident_and_ignores_normal_hours(spark):
    log_df = spark.range(48 * 60).selectExpr(
        "string(TIMESTAMP_NTZ '2024-05-01' + INTERVAL 1 MINUTE * id) AS created_time",
        "'web' AS channel",
        "if(id % 10 = 0 OR id div 60 IN (30, 31), 'fallback', 'pay') AS final_intent",
    )
    incidents_df = health.miss_rate_incidents(log_df).drop("expected_misses")
    assert_rows(incidents_df, [("web", datetime(2024, 5, 2, 6), 2, 120, 120)])


def test_drift_ranges_from_zero_to_one_bit():
    weeks = [date(2024, 4, day) for day in (1, 8, 15)]
    rows = [(weeks[0], "pay", 5), (weeks[1], "pay", 50), (weeks[2], "ask", 7)]
    drift_df = health.intent_mix_drift(make_df(rows, DAILY_QUERIES_SCHEMA))
    assert_rows(drift_df, [(weeks[1], 0.0, "pay", 0.0), (weeks[2], 1.0, "ask", 1.0)])


def test_miss_streak_ends_at_session_boundary():
    turns = [
        ("10:00:00", "fallback"),
        ("10:30:00", "bot_khong_hieu"),
        ("11:00:01", "fallback"),
    ]
    turns += [("11:00:02", "fallback"), ("11:00:03", None)]
    log_df = make_log(
        *((f"2024-05-01 {time}", "ann", intent) for time, intent in turns)
    )
    streaks_df = conversations.miss_streaks(log_df).select(
        "streak_no", "misses", "next_intent"
    )
    assert_rows(streaks_df, [(1, 2, None), (2, 2, "")])


def test_missed_phrase_is_attributed_to_next_intent():
    turns = [
        ("10:00:00", "ann", "fallback", "Wheres  my box"),
        ("10:01:00", "ann", "track", "track my parcel"),
        ("10:00:00", "bob", "bot_khong_hieu", "wheres my box"),
        ("10:30:00", "bob", "track", "parcel"),
        ("10:00:00", "cy", "fallback", "wheres my box"),
        ("10:01:00", "cy", "refund", "money back"),
        ("10:00:00", "di", "fallback", "wheres my box"),
        ("10:30:01", "di", "track", "too late to count"),
    ]
    log_df = make_log(*((f"2024-05-01 {time}", *rest) for time, *rest in turns))
    assert_rows(
        conversations.rephrased_misses(log_df),
        [("wheres my box", "track", 2, 2, 2 / 3)],
    )


def test_repeat_contacts_use_complete_seven_day_windows():
    days_by_user = {"ann": (1, 1, 8, 16), "bob": (12, 13), "cy": (13,), "": (1, 2)}
    turns = [
        (f"2024-05-{d:02} 10:00:00", user, "pay")
        for user in days_by_user
        for d in days_by_user[user]
    ]
    log_df = make_log(*turns, ("2024-05-01 10:00:00", "ann", "fallback"))
    assert_rows(
        health.repeat_contacts(log_df, date(2024, 5, 20)), [("pay", 3, 2, 2 / 3)]
    )


def test_preview_returns_subset_of_stored_rows(spark, data_dir):
    preview_df = log_preview(spark, data_dir)
    log_rows = table_rows(data_dir, "processed_logs")
    preview_counts = Counter(map(tuple, preview_df.collect()))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        tuple(row[name] for name in preview_df.columns) for row in log_rows
    )
