"""Tests for log loads, upserts and repairs, including failure recovery. All chats are synthetic."""

from dataclasses import asdict
from datetime import date, datetime

import pytest

from talkmill.operators import lookup
from talkmill.operators.days import filter_by_days
from talkmill.plans import expected_sql, log_batch, log_queries, log_repair, log_upsert
from talkmill.plans.log_batch import ChatScope, LoadOptions
from talkmill.plans.log_catch_up import catch_up, daily_run_report
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log, read_with_merge_outcome
from talkmill.schemas import LOG_SCHEMA, SchemaError
from talkmill.sources.dataset import Dataset
from talkmill.sql_parts import CUTOFF, TYPED_CHATS, TYPED_PREDICTIONS
from talkmill.tables.checkpoint import Checkpoint
from talkmill.tables.log import LogTable
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    query_duckdb_rows,
    table_rows,
)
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
    stopped_after,
    stopped_at,
    unregister_day,
)

BEFORE = "2024-05-01 11:00:00"
AT_CUTOFF = "2024-05-01 12:00:00"
AFTER = "2024-05-01 13:00:00"


@pytest.fixture
def loaded(store) -> LogStore:
    """Return a store containing prediction 1, with its checkpoint at noon."""
    existing_row = {
        "id": 1,
        "sender_id": "ann",
        "created_time": BEFORE,
        "final_intent": "old",
    }
    return store.adopt(make_df([existing_row], LOG_SCHEMA), "2024-05-01T12:00:00")


@pytest.fixture
def exports():
    chats = make_chat_export(
        {"id": 10, "sender_id": "early", "created_time": BEFORE},
        {"id": 20, "sender_id": "bob", "created_time": AFTER},
    )
    predictions = make_prediction_export(
        {
            "id": 1,
            "intent_name": "new",
            "created_time": BEFORE,
            "last_updated_time": AFTER,
        },
        {
            "id": 2,
            "id_chatlog": 20,
            "intent_name": "too early",
            "created_time": AT_CUTOFF,
        },
        {"id": 2, "id_chatlog": 20, "intent_name": "pay", "created_time": f"{AFTER}.9"},
        {
            "id": 3,
            "id_chatlog": 10,
            "intent_name": "ask",
            "created_time": f"{AT_CUTOFF}.000001",
        },
        {"id": 4, "id_chatlog": 20, "intent_name": "lost", "created_time": "junk"},
    )
    return chats, predictions


def read_log_key_columns(store: LogStore):
    return store.log.read().select("id", "sender_id", "final_intent")


def test_load_appends_only_new_ids_and_reports_row_counts(loaded, exports):
    report = load_log(*exports, loaded, load_id="night")
    assert_rows(
        read_log_key_columns(loaded),
        [(1, "ann", "old"), (2, "bob", "pay"), (3, None, "ask")],
    )
    assert asdict(report) == {
        "load_id": "night",
        "chat_rows": 2,
        "prediction_rows": 5,
        "chats_after_filter": 1,
        "predictions_after_filter": 3,
        "chats_without_id": 0,
        "chats_without_created_time": 0,
        "predictions_without_id": 0,
        "predictions_without_created_time": 1,
        "predictions_without_last_updated_time": 4,
        "chats_with_unreadable_id": 0,
        "chats_with_unreadable_created_time": 0,
        "predictions_with_unreadable_id": 0,
        "predictions_with_unreadable_created_time": 1,
        "predictions_with_unreadable_last_updated_time": 0,
        "merged_rows": 3,
        "already_stored": 1,
        "written_rows": 2,
        "written_with_sender": 1,
        "cutoff_before": "2024-05-01T12:00:00",
        "cutoff_after": "2024-05-01T13:00:00",
    }
    assert_rows(
        loaded.history.read().select("run_key", "figures.written_rows"),
        [("night", "2")],
    )


def test_rerun_leaves_table_and_checkpoint_unchanged(warehouse, store, exports):
    assert load_log(*exports, store).written_rows == 4
    files_before = list_data_files(warehouse.folder)
    version_count = len(store.checkpoint.folder.children())
    assert load_log(*exports, store).written_rows == 0
    assert list_data_files(warehouse.folder) == files_before
    assert len(store.checkpoint.folder.children()) == version_count


def test_all_chats_scope_joins_chats_before_cutoff(loaded, exports):
    load_log(*exports, loaded, LoadOptions(ChatScope.ALL))
    assert_rows(read_log_key_columns(loaded).filter("id = 3"), [(3, "early", "ask")])


def test_schema_change_is_recorded_in_run_history(loaded, exports):
    load_log(
        exports[0].drop("channel"),
        exports[1],
        loaded,
        LoadOptions(keep_export_date=True),
    )
    expected_change = "added columns ['export_date'], missing columns ['channel']"
    assert_rows(
        loaded.history.read().select("figures.schema_change"), [(expected_change,)]
    )


def test_empty_initial_load_writes_no_table_or_checkpoint(store):
    load_log(make_chat_export({"id": 1}), make_prediction_export(), store)
    assert not store.log.exists() and store.checkpoint.read() is None


def test_load_keeps_extra_columns_and_prefers_predictions_on_name_conflict(store):
    chats = make_df(
        [(0, "c1", "chat", "phone", "x", "02/07/2024 15.40.45.5")],
        "src_ord bigint, ID string, Site string, DEVICE string, old_chat string, "
        "CREATED_TIME string",
    )
    predictions = make_df(
        [(0, "p1", "c1", "pay", "prediction", datetime(2024, 7, 3, 1, 2, 3, 4))],
        "src_ord bigint, ID string, ID_CHATLOG string, INTENT_NAME string, SITE string, "
        "SEEN timestamp_ntz",
    )
    load_log(chats, predictions, store)
    assert collect_dicts(store.log.read()) == [
        {
            "id": "p1",
            "id_chatlog": "c1",
            "intent_name": "pay",
            "site": "prediction",
            "seen": "2024-07-03 01:02:03",
            "device": "phone",
            "created_time": "2024-07-02 15:40:45",
            "final_intent": "pay",
        }
    ]


def test_invalid_export_schemas_are_rejected_before_writing(store, exports):
    chats, predictions = exports
    invalid_exports = {
        "lack required columns: intent_name": predictions.drop("intent_name"),
        "can't match": predictions.withColumn("id_chatlog", predictions.intent_name),
        "collide in upper case": predictions.selectExpr("*", "id AS Id"),
    }
    for message, invalid_df in invalid_exports.items():
        with pytest.raises(SchemaError, match=message):
            load_log(chats, invalid_df, store)
    assert not store.log.exists()


def test_load_fails_if_stored_ids_are_unreadable(warehouse, loaded, exports):
    files_before = list_data_files(warehouse.folder)
    for file in files_before:
        file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_log(*exports, loaded)
    assert list_data_files(warehouse.folder) == files_before
    assert loaded.checkpoint.read() == "2024-05-01T12:00:00"


@pytest.mark.parametrize(
    ("owner", "step"), [(LogTable, "append"), (Checkpoint, "save")]
)
def test_retried_load_matches_uninterrupted_load(loaded, exports, owner, step):
    with stopped_at(owner, step):
        load_log(*exports, loaded, load_id="night")
    assert load_log(*exports, loaded, load_id="night").written_rows == 2
    assert_rows(
        read_log_key_columns(loaded),
        [(1, "ann", "old"), (2, "bob", "pay"), (3, None, "ask")],
    )
    assert loaded.checkpoint.read() == "2024-05-01T13:00:00"
    attempts = loaded.history.read().select("attempt_no", "run_state")
    assert_rows(attempts, [(1, "FAILED"), (2, "SUCCESS")])


def test_load_plan_avoids_slow_operators_and_scans_only_log_ids(spark, sample_dir):
    plan = get_query_plan(log_queries.preview_next_load(Dataset(spark, sample_dir)))
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )
    log_scans = [node for node in plan.split("\n\n") if "processed_logs" in node]
    assert log_scans and all(
        "ReadSchema: struct<id:bigint>" in scan for scan in log_scans
    )


def test_large_batch_path_returns_same_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(log_batch, "_SMALL_BATCH", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    appended_df = log_queries.preview_next_load(Dataset(spark, odd_dir))
    assert_matches_sql(appended_df, expected_sql.APPENDED_ROWS, odd_dir)


def test_unused_chat_columns_are_pruned(spark, sample_dir):
    senders = log_queries.preview_next_load(Dataset(spark, sample_dir)).select(
        "sender_id"
    )
    assert "message_text" not in get_query_plan(senders)


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_upsert_updates_predictions_and_preserves_chat_columns(
    loaded, exports, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(log_upsert, "MAX_BROADCAST_UPDATES", broadcast_limit)
    report = upsert_log(*exports, loaded)
    merged_df = read_with_merge_outcome(loaded.log, report.load_id)
    assert_rows(
        merged_df.select("id", "sender_id", "final_intent", "outcome"),
        [
            (1, "ann", "new", "updated"),
            (2, "bob", "pay", "inserted"),
            (3, "early", "ask", "inserted"),
        ],
    )
    metrics = loaded.history.read().select(
        "figures.written_rows", "figures.updated_rows"
    )
    assert_rows(metrics, [("2", "1")])


def test_upsert_rewrites_only_partitions_with_updated_ids(warehouse, loaded, exports):
    loaded.log.append(
        make_df([{"id": 99, "created_time": "2024-04-30 10:00:00"}], LOG_SCHEMA),
        "other",
    )
    other_partition = warehouse.folder, "processed_logs/LOG_DATE=2024-04-30"
    files_before = list_data_files(*other_partition)
    upsert_log(*exports, loaded)
    assert files_before and list_data_files(*other_partition) == files_before


def test_repeated_upsert_does_not_restore_older_version(warehouse, store):
    store.adopt(make_df([], LOG_SCHEMA), "2024-05-01T10:00:00")
    predictions = make_prediction_export(
        {"id": 1, "intent_name": "older", "created_time": f"{AT_CUTOFF}.5"},
        {
            "id": 1,
            "intent_name": "newer",
            "created_time": "junk",
            "last_updated_time": BEFORE,
        },
        {"id": 2, "intent_name": "other", "created_time": AT_CUTOFF},
    )
    upsert_log(make_chat_export(), predictions, store)
    files_before = list_data_files(warehouse.folder)
    upsert_log(make_chat_export(), predictions.orderBy("intent_name"), store)
    assert_rows(read_log_key_columns(store), [(1, None, "newer"), (2, None, "other")])
    assert list_data_files(warehouse.folder) == files_before


@pytest.mark.parametrize("job", [load_log, upsert_log])
def test_retry_recovers_rows_in_unregistered_partitions(loaded, job):
    exports = make_chat_export(), make_prediction_export(
        {"id": 2, "created_time": "2024-05-02 08:00:00"}
    )
    with stopped_after(LogTable, "append"):
        job(*exports, loaded, load_id="night")
    unregister_day(loaded.log, "2024-05-02")
    job(*exports, loaded, load_id="night")
    assert_rows(loaded.log.read().select("id"), [(1,), (2,)])
    assert loaded.checkpoint.read() == "2024-05-02T08:00:00"


@pytest.mark.parametrize(
    "table_format", ["orc", "org.apache.spark.sql.execution.datasources.orc"]
)
def test_log_supports_configured_catalog_and_format(
    spark, tmp_path, exports, table_format
):
    # The library does not recognize the fully qualified format name, so it defers to the catalog.
    namespace = f"spark_catalog.format_{len(table_format)}"
    store = LogStore.open(Warehouse(spark, namespace, str(tmp_path), table_format))
    store.adopt(
        make_df([{"id": 1, "sender_id": "ann"}], LOG_SCHEMA), "2024-05-01T12:00:00"
    )
    upsert_log(*exports, store)
    next_predictions = make_prediction_export(
        {"id": 5, "created_time": "2024-05-02 08:00:00"}
    )
    load_log(make_chat_export(), next_predictions, store)
    stored_df = spark.table(f"{namespace}.processed_logs").select("id", "final_intent")
    assert_rows(stored_df, [(1, "new"), (2, "pay"), (3, "ask"), (5, None)])
    assert list(tmp_path.rglob("*.orc")) and not list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("owner", "step"), [(LogTable, "append"), (Checkpoint, "save")]
)
def test_retry_completes_interrupted_upsert(loaded, exports, owner, step):
    with stopped_at(owner, step):
        upsert_log(*exports, loaded, "night")
    upsert_log(*exports, loaded, "night")
    assert_rows(
        read_log_key_columns(loaded),
        [(1, "ann", "new"), (2, "bob", "pay"), (3, "early", "ask")],
    )
    assert loaded.checkpoint.read() == "2024-05-01T13:00:00"


def simulate_scheduled_loads(data_dir: str) -> list[tuple]:
    """Simulate the scheduled load for each export date, row by row in plain Python."""
    chats, predictions = (
        query_duckdb_rows(f"FROM {export} ORDER BY src_ord DESC", data_dir)
        for export in (TYPED_CHATS, TYPED_PREDICTIONS)
    )
    stored_ids = [row["id"] for row in table_rows(data_dir, "processed_logs")]
    cutoff = query_duckdb_rows(f"SELECT {CUTOFF} AS cutoff", data_dir)[0]["cutoff"]

    def deduplicate_new_rows(export: list[dict], day: date, *time_columns: str) -> dict:
        delivered = (row for row in export if row["export_date"] <= day)
        new_rows = (
            row
            for row in delivered
            if any(row[col] and row[col] > cutoff for col in time_columns)
        )
        return {row["id"]: row for row in new_rows}

    runs = []
    for day in sorted({row["export_date"] for row in chats + predictions}):
        new_chats, existing_ids = deduplicate_new_rows(chats, day, "created_time"), set(
            stored_ids
        )
        new_predictions = deduplicate_new_rows(
            predictions, day, "created_time", "last_updated_time"
        )
        appended = [
            row for row in new_predictions.values() if row["id"] not in existing_ids
        ]
        senders = [
            new_chats.get(row["id_chatlog"], {}).get("sender_id") for row in appended
        ]
        stored_ids += [row["id"] for row in appended]
        timestamps = filter(None, [cutoff, *(row["created_time"] for row in appended)])
        previous_cutoff, cutoff = cutoff, max(timestamps).replace(microsecond=0)
        counts = len(appended), len(senders) - senders.count(None), len(stored_ids)
        runs.append((day, *counts, previous_cutoff.isoformat(), cutoff.isoformat()))
    return runs


def test_daily_loads_match_python_simulation(spark, data_dir):
    assert_rows(
        log_queries.run_daily_loads(spark, data_dir), simulate_scheduled_loads(data_dir)
    )


def test_interrupted_catch_up_resumes_at_first_incomplete_run(store):
    days = [date(2024, 5, 1), date(2024, 5, 2)]
    rows = [
        {"id": day.day, "export_date": day, "created_time": f"{day} 08:00:00"}
        for day in days
    ]
    exports = make_chat_export(*rows), make_prediction_export(*rows)
    with stopped_at(Checkpoint, "save", call_no=2):
        catch_up(*exports, store)
    assert catch_up(*exports, store) == days[1:]
    report = daily_run_report(store).select(
        "appended_rows", "table_rows", "cutoff_after"
    )
    assert_rows(report, [(1, 1, "2024-05-01T08:00:00"), (1, 2, "2024-05-02T08:00:00")])


@pytest.mark.parametrize("scope", ChatScope)
def test_catch_up_skips_rows_before_cutoff_but_still_counts_them(
    warehouse, monkeypatch, scope
):
    first_day = {"export_date": date(2024, 5, 1)}
    second_day = {"export_date": date(2024, 5, 2)}
    chats = make_chat_export(
        first_day | {"id": 10, "sender_id": "ann", "created_time": BEFORE},
        first_day | {"id": None, "created_time": "junk"},
    )
    predictions = make_prediction_export(
        first_day | {"id": 1, "created_time": BEFORE},
        first_day | {"id": 2, "created_time": f"{AT_CUTOFF}.5"},
        first_day
        | {"id": 3, "created_time": BEFORE, "last_updated_time": "9999-12-31 00:00:00"},
        first_day | {"id": 4, "created_time": "junk"},
        second_day | {"id": 5, "id_chatlog": 10, "created_time": AFTER},
        second_day | {"id": None, "created_time": BEFORE},
    )
    runs, options = [], LoadOptions(scope)

    def load_log_spy(*args, **kwargs):
        runs.append((args[1], load_log(*args, **kwargs)))

    monkeypatch.setattr("talkmill.plans.log_catch_up.load_log", load_log_spy)
    days = catch_up(chats, predictions, LogStore.open(warehouse), options)
    second_run_predictions = runs[1][0]
    assert sorted(row.id for row in second_run_predictions.collect()) == [2, 3, 5]
    assert "GreaterThanOrEqual(_latest_second" in get_pushed_filters(
        second_run_predictions
    )

    baseline_store = LogStore.open(warehouse, "plain")
    for day, (_, report) in zip(days, runs, strict=True):
        exports_to_date = (
            export.filter(export.export_date <= day) for export in (chats, predictions)
        )
        assert (
            load_log(*exports_to_date, baseline_store, options, report.load_id)
            == report
        )


def test_repairs_report_counts_and_are_idempotent(warehouse):
    rows = [
        {"id": 1, "id_chatlog": 5, "created_time": "01-MAY-24 01.00.00 PM"},
        {
            "id": 1,
            "id_chatlog": 5,
            "created_time": "junk",
            "last_updated_time": "",
            "channel": "",
        },
        {"id": 2, "id_chatlog": None},
    ]
    log = make_df(rows, LOG_SCHEMA)
    chats = make_chat_export({"id": 5, "sender_id": "ann"}, {"sender_id": "bob"})
    repairs = {
        "unique": (log_repair.remove_duplicates, (), {"removed_rows": 1}),
        "filled": (log_repair.backfill_chat_columns, (chats,), {"repaired_rows": 1}),
        "timed": (
            log_repair.repair_times,
            (),
            {"changed_rows": 2, "created_time_became_null": 1},
        ),
    }
    for name, (repair, extra_args, expected_counts) in repairs.items():
        first_run = repair(log, *extra_args, warehouse, name)
        second_run = repair(first_run.rows, *extra_args, warehouse, f"{name}_again")
        assert first_run.counts.items() >= expected_counts.items()
        assert second_run.counts.items() >= dict.fromkeys(expected_counts, 0).items()


def test_day_filter_prunes_other_partitions(warehouse):
    log = make_log(
        (AFTER, "ann", "pay"),
        ("2024-05-02 09:00:00", "bob", "ask"),
        (None, "cy", "ask"),
    )
    table = log_repair.partition_by_day(log, warehouse, "by_day")
    assert table.read().count() == 3
    for file in list_data_files(table.folder) - list_data_files(
        table.folder, "log_date=2024-05-02"
    ):
        file.write_bytes(b"damaged on purpose")
    assert_rows(
        filter_by_days(table.read(), [date(2024, 5, 2)]).select("sender_id"), [("bob",)]
    )
