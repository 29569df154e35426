"""Tests for the daily statistics tables, their jobs and the full pipeline, using synthetic log rows."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from talkmill.audits import log as log_audits
from talkmill.plans import dashboard, stats_load
from talkmill.plans.chain import exports_to_charts
from talkmill.plans.log_load import load_log
from talkmill.plans.log_sql import USERS_OF_DAY_SQL, query_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.sources.dataset import Dataset
from talkmill.tables.batches import BatchTable
from talkmill.tables.bitmaps import UserBitmaps
from talkmill.tables.daily import DailyTable
from talkmill.tables.stats import ChatStats, FallbackStats
from tests.support.comparing import assert_rows
from tests.support.frames import (
    make_chat_export,
    make_df,
    make_log,
    make_prediction_export,
)
from tests.support.watching import (
    list_data_files,
    get_query_plan,
    get_pushed_filters,
    stopped_at,
)

MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))


def at(day: date) -> str:
    return f"{day} 10:00:00"


@pytest.fixture
def log():
    return make_log(
        (at(MAY_1), "ann", "pay"),
        (at(MAY_1), "ann", "fallback"),
        (at(MAY_1), "Ann", "x" * 101),
        (at(MAY_2), "", None),
        ("01-MAY-24 10.00.00", "bob", "pay"),
        ("", "bob", "pay"),
    )


def test_load_is_idempotent_and_visible_to_sql_clients(spark, warehouse, log):
    for _ in range(2):
        stats_load.load_statistics(log, warehouse, "chats", "intents")
    assert_rows(
        spark.table(f"{warehouse.namespace}.chats"), [(MAY_1, 3, 2), (MAY_2, 1, 0)]
    )
    assert_rows(
        spark.table(f"{warehouse.namespace}.intents"),
        [(MAY_1, "pay", 1, 0), (MAY_1, "fallback", 1, 1), (MAY_2, "", 1, 0)],
    )


def test_load_reports_excluded_row_counts(warehouse, store, log):
    stats_load.load_statistics(log, warehouse)
    metrics_df = store.history.read().select(
        "figures.malformed_times", "figures.long_intent_rows"
    )
    assert_rows(metrics_df, [("1", "1")])


def test_failed_load_raises_and_is_recorded_in_history(warehouse, store, log):
    with stopped_at(ChatStats, "refresh"):
        stats_load.load_statistics(log, warehouse)
    assert_rows(
        store.history.read().select("task_name", "run_state"), [("gold_load", "FAILED")]
    )
    assert not list_data_files(warehouse.folder)


def test_bucketed_table_groups_by_intent_without_shuffle(warehouse, log):
    stats = FallbackStats(warehouse, bucketed=True)
    stats.refresh(log)
    totals = stats.read().groupBy("intent_group").sum("total_queries")
    assert "Exchange" not in get_query_plan(totals) + get_query_plan(
        dashboard.intent_history(stats.read())
    )
    assert_rows(totals, [("pay", 1), ("fallback", 1), ("", 1)])


@pytest.mark.parametrize("buckets", [2, 3])
def test_intent_lifespans_use_bucketing_after_repeated_refreshes(warehouse, buckets):
    may_7, may_9 = date(2024, 5, 7), date(2024, 5, 9)
    pay_rows = ((at(day), "ann", "pay") for day in (MAY_1, MAY_3, MAY_3, may_7, may_7))
    log = make_log(*pay_rows, (at(may_9), "bob", None))
    stats = FallbackStats(warehouse, bucketed=True, buckets=buckets)
    for days in (None, None, [MAY_3]):
        stats.refresh(log, days)
    lifespans = dashboard.intent_lifespans(stats.read())
    assert "hashpartitioning(intent_group" not in get_query_plan(lifespans)
    row_with_gaps_and_tied_peaks = ("pay", MAY_1, may_7, 3, 5, MAY_3, 2, 3, 2)
    assert_rows(
        lifespans,
        [row_with_gaps_and_tied_peaks, ("", may_9, may_9, 1, 1, may_9, 1, 0, 0)],
    )


@pytest.mark.parametrize("call_no", [1, 2])
def test_interrupted_batch_is_merged_exactly_once_on_retry(warehouse, log, call_no):
    stats = ChatStats(warehouse)
    stats.refresh(log)
    files_before = list_data_files(warehouse.folder)
    batch = make_log(
        (at(MAY_1), "ann", "pay"), (at(MAY_1), "cy", "pay"), (at(MAY_3), "ann", "pay")
    )
    with stopped_at(DailyTable, "mark_batch", call_no):
        stats.accumulate(batch, "batch")
    for _ in range(2):
        stats.accumulate(batch, "batch")
    assert_rows(stats.read(), [(MAY_1, 5, 3), (MAY_2, 1, 0), (MAY_3, 1, 1)])
    assert stats.members().count() == 4
    assert files_before < list_data_files(warehouse.folder)


def test_accumulate_handles_extreme_dates(warehouse):
    days = [date(24, 4, 28), date(1582, 10, 10), date(9999, 12, 31)]
    stats = ChatStats(warehouse)
    stats.accumulate(make_log(*((at(day), "ann", "pay") for day in days)), "batch")
    assert_rows(stats.read(), [(day, 1, 1) for day in days])


def test_hashed_user_sets_merge_without_storing_sender_ids(spark, warehouse, log):
    stats = ChatStats(warehouse, hashed=True)
    stats.refresh(log)
    stats.accumulate(log, "again")
    assert_rows(stats.read(), [(MAY_1, 6, 2), (MAY_2, 2, 0)])
    assert not any(
        b"sender_id" in file.read_bytes() for file in list_data_files(warehouse.folder)
    )


def test_nightly_refresh_overwrites_only_previous_day(warehouse, store, log):
    stats = ChatStats(warehouse)
    yesterday = date.today() - timedelta(days=1)
    stats.refresh(log)
    updated_log = make_log((at(MAY_1), "cy", "pay"), (at(yesterday), "cy", "pay"))
    stats_load.refresh_yesterday(stats, updated_log, store.history)
    stats_load.refresh_yesterday(stats, updated_log, store.history, MAY_3)
    assert_rows(stats.read(), [(MAY_1, 3, 2), (yesterday, 1, 1)])
    runs = store.history.read().select("task_name", "run_state")
    assert_rows(runs, [("gold_chat_stats", "SUCCESS")] * 2)


def test_backfill_loads_missed_days_idempotently(warehouse, store, log):
    stats = FallbackStats(warehouse)
    stats_load.refresh_yesterday(stats, log, store.history, MAY_2)
    files_before = list_data_files(warehouse.folder)
    with stopped_at(FallbackStats, "refresh"):
        stats_load.refresh_yesterday(stats, log, store.history, MAY_3)
    for _ in range(2):
        backfilled_df = stats_load.backfill_missed_days(
            stats, log, store.history.read(), MAY_3
        )
    assert_rows(backfilled_df, [(MAY_2, "", 1, 0, 1)])
    assert files_before < list_data_files(warehouse.folder)


def test_refresh_removes_group_emptied_by_upsert(warehouse, store, log):
    stats = FallbackStats(warehouse)
    stats.refresh(store.adopt(log, None).log.read())
    unaffected_files = list_data_files(warehouse.folder, f"*/log_date={MAY_2}")
    report = upsert_log(
        make_chat_export(),
        make_prediction_export({"id": 1, "intent_name": "pay"}),
        store,
    )
    assert stats_load.refresh_affected_days(stats, store.log, report.load_id) == [MAY_1]
    assert_rows(stats.read(), [(MAY_1, "pay", 2, 0), (MAY_2, "", 1, 0)])
    assert list_data_files(warehouse.folder, f"*/log_date={MAY_2}") == unaffected_files


def test_console_load_is_idempotent_and_quarantines_invalid_lines(warehouse):
    raw_lines = [
        "“2024-05-01”, pay ,4,",
        "2024-05-01,pay,1,1,more",
        "",
        "WARNING: slow",
    ]
    raw_lines += [
        "2024-02-30,pay,1,1",
        "2024-05-01,pay,-1,0",
        f"2024-05-01,{'x' * 101},1,1",
        '""',
    ]
    lines_df = make_df(list(zip(raw_lines)), "line_text string")
    stats = FallbackStats(warehouse)
    quarantine = BatchTable(warehouse, "rejected")
    for _ in range(2):
        stats_load.load_console_lines(lines_df, stats, quarantine, "capture")
    assert_rows(stats.read(), [(MAY_1, "pay", 5, 1)])
    reasons = [
        "too_few_fields",
        "bad_date",
        "bad_count",
        "intent_too_long",
        "too_few_fields",
    ]
    assert_rows(
        quarantine.read().select("line_text", "problem"), zip(raw_lines[3:], reasons)
    )


def test_strict_validation_fails_on_malformed_rows_but_allows_missing_timestamps(
    warehouse, log
):
    quarantine = BatchTable(warehouse, "rejected")
    with pytest.raises(log_audits.RejectedRowsError, match="malformed_time"):
        log_audits.quarantine_rejected_rows(log, quarantine, strict=True)
    reasons_df = quarantine.read().select("problem")
    assert_rows(reasons_df, [("no_time",), ("malformed_time",), ("intent_too_long",)])
    log_audits.quarantine_rejected_rows(
        log.filter("created_time = ''"), quarantine, strict=True
    )


def test_pipeline_recovers_from_interruption_and_is_idempotent(warehouse, store):
    predictions = make_prediction_export(
        {"id": 1, "intent_name": "pay", "created_time": at(MAY_1)}
    )
    pipeline_args = (
        make_chat_export(),
        predictions,
        store,
        ChatStats(warehouse),
        FallbackStats(warehouse),
    )
    with stopped_at(FallbackStats, "refresh"):
        exports_to_charts(*pipeline_args)
    assert_rows(
        exports_to_charts(*pipeline_args),
        [
            ("messages_per_day", "2024-05-01", 1, 1, None),
            ("top_intents", "pay", 1, 1, None),
            ("intent_share", "pay", 1, None, 1.0),
        ],
    )
    files_before = list_data_files(warehouse.folder)
    exports_to_charts(*pipeline_args)
    assert list_data_files(warehouse.folder) == files_before


@pytest.mark.parametrize("start", ["adopt", "first load"])
def test_daily_refresh_prunes_unaffected_partitions(warehouse, store, start):
    def make_predictions(*days: date):
        return make_prediction_export(
            *({"id": day.day, "created_time": at(day)} for day in days)
        )

    if start == "adopt":
        store.adopt(make_log((at(MAY_1), None, None), (at(MAY_2), None, None)), None)
    else:
        load_log(make_chat_export(), make_predictions(MAY_1, MAY_2), store)
    tables = ChatStats(warehouse), FallbackStats(warehouse)
    stats_load.refresh_new_loads(tables, store.log, store.history)
    report = load_log(make_chat_export(), make_predictions(MAY_3), store)
    for file in list_data_files(warehouse.folder, f"processed_logs/LOG_DATE={MAY_1}"):
        file.write_bytes(b"damaged on purpose")

    assert stats_load.refresh_new_loads(tables, store.log, store.history) == [
        report.load_id
    ]
    for stats in tables:
        stats_load.refresh_yesterday(
            stats, store.log.read_by_day(), store.history, MAY_3
        )
    assert_rows(tables[0].read(), [(day, 1, 0) for day in (MAY_1, MAY_2, MAY_3)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.log.read().collect()


def test_in_progress_load_is_reprocessed_on_next_refresh(warehouse, store, log):
    refresh_args = [FallbackStats(warehouse)], store.adopt(log, None).log, store.history
    with store.log.journal.writing("slow"):
        assert stats_load.refresh_new_loads(*refresh_args) == ["imported", "slow"]
    assert stats_load.refresh_new_loads(*refresh_args) == ["slow"]
    assert stats_load.refresh_new_loads(*refresh_args) == []


def test_partial_refresh_omits_malformed_times_metric(warehouse, log):
    assert FallbackStats(warehouse).refresh(log, [MAY_1]) == {"long_intent_rows": 1}
    assert ChatStats(warehouse).refresh(log, [MAY_1]) == {}


def test_fallback_percentages_round_half_up():
    counts = [("a", 20000, 201), ("b", 3, 2), ("c", 0, 0)]
    stats = make_df(
        counts, "intent_group string, total_queries bigint, fallback_queries bigint"
    )
    assert dashboard.fallback_percentages(stats).collect() == [
        ("a", 20000, 201, 1.01),
        ("b", 3, 2, 66.67),
        ("c", 0, 0, None),
    ]


def test_user_bit_positions_are_stable_across_refreshes(warehouse):
    bitmaps = UserBitmaps(warehouse)
    bitmaps.refresh(make_log((at(MAY_1), "ann", "pay"), (at(MAY_1), "bob", "pay")))
    bitmaps.refresh(make_log((at(MAY_2), "abe", "pay"), (at(MAY_2), "bob", "pay")))
    all_time_df = bitmaps.users_by_period().filter("grain = 'all'")
    assert_rows(
        all_time_df.select("active_days", "unique_users", "daily_regulars"), [(2, 3, 1)]
    )


def test_query_log_binds_parameters_propagates_errors_and_leaves_no_temp_view(
    spark, log
):
    views_before = spark.catalog.listTables()
    statement = "SELECT id FROM {log} WHERE sender_id = :sender"
    assert_rows(query_log(log, statement, sender="Ann"), [(2,)])
    assert_rows(query_log(log, statement, sender="' OR true --"), [])
    with pytest.raises(AnalysisException):
        query_log(log, "SELECT nothing FROM {log}")
    assert spark.catalog.listTables() == views_before


def test_bound_date_filter_is_pushed_down(spark, sample_dir):
    users = query_log(Dataset(spark, sample_dir).log(), USERS_OF_DAY_SQL, day=MAY_1)
    assert "LessThan(created_time,2024-05-02)" in get_pushed_filters(users)
