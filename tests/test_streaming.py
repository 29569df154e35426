"""Tests for stream restarts, late data and duplicates, using synthetic rows."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from talkmill import schemas
from talkmill.streaming.answers import AnswerMatches
from talkmill.streaming.log_rows import (
    LOG_ROW_SCHEMA,
    MissRateWindows,
    UserSessions,
    stream_daily_stats,
)
from talkmill.streaming.predictions import (
    LatestPredictions,
    stream_fallback_stats,
    stream_log_load,
)
from talkmill.streaming.runner import StreamRun, stream_export, stream_folder
from talkmill.streaming.workbooks import WorkbookIngest
from talkmill.tables.stats import ChatStats, FallbackStats
from tests.support.comparing import assert_rows
from tests.support.frames import make_chat_export, make_df, write_table
from tests.support.watching import SimulatedCrash, list_data_files, unregister_day
from tests.support.workbooks import make_edge_case_workbook_files, write_files

DAY = date(2024, 3, 10)


def at(time_of_day: str) -> str:
    """Return a timestamp string on DAY, when DST skips from 02:00 to 03:00 in the session time zone."""
    return f"{DAY} {time_of_day}"


@dataclass(frozen=True)
class CrashingRun(StreamRun):
    """A run that crashes after writing its second micro-batch but before committing it."""

    def start(self, stream, batch_handler, mode="append"):
        def handle_then_crash(batch: DataFrame, batch_id: str) -> None:
            batch_handler(batch, batch_id)
            if batch_id.endswith("1"):
                raise SimulatedCrash("stopped after a batch")

        return super().start(stream, handle_then_crash, mode)


@pytest.fixture
def run_with_stop(tmp_path):
    def crash_and_restart(start_query: Callable[[StreamRun], StreamingQuery]) -> None:
        with pytest.raises(Exception, match="stopped after a batch"):
            start_query(CrashingRun(str(tmp_path / "progress"))).awaitTermination()
        start_query(StreamRun(str(tmp_path / "progress"))).awaitTermination()

    return crash_and_restart


def make_file_stream(folder: Path, schema: str, *batches: list) -> DataFrame:
    """Write each of `batches` to its own file and return a stream that reads one per micro-batch."""
    source_order = count()
    for index, rows in enumerate(batches):
        file = folder / f"{index}.parquet"
        numbered_rows = [
            {"src_ord": next(source_order)} | row if isinstance(row, dict) else row
            for row in rows
        ]
        write_table(file, numbered_rows, schema)
        os.utime(file, (1000 + index, 1000 + index))
    return stream_folder(SparkSession.active(), str(folder), schema, files_per_batch=1)


def test_file_arriving_weeks_late_is_ingested(spark, tmp_path):
    ingested_rows = []
    folder = tmp_path / "in"
    run = StreamRun(str(tmp_path / "progress"))
    for week in (9, 1):
        write_table(folder / f"{week}.parquet", [(week,)], "week int")
        os.utime(folder / f"{week}.parquet", (0, week * 7 * 86_400))
        stream = stream_folder(spark, str(folder), "week int", files_per_batch=1)
        run.start(
            stream, lambda batch, _: ingested_rows.extend(batch.collect())
        ).awaitTermination()
    assert ingested_rows == [(9,), (1,)]


def test_log_stream_appends_each_id_exactly_once(
    warehouse, store, tmp_path, run_with_stop
):
    log = store.log.fill_from(
        make_df([{"id": 1, "final_intent": "stored"}], schemas.LOG_SCHEMA)
    )
    chats = make_chat_export({"id": 7, "sender_id": "ann"})
    predictions = make_file_stream(
        tmp_path / "in",
        schemas.PREDICTION_EXPORT_SCHEMA,
        [
            {"id": 1},
            {"id": 2, "id_chatlog": 7, "intent_name": "pay"},
            {"intent_name": "no id"},
        ],
        [
            {"id": 2, "intent_name": "again"},
            {"id": 3, "intent_name": "ask"},
            {"id": None},
        ],
    )
    run_with_stop(lambda run: stream_log_load(predictions, chats, log, run))
    assert_rows(
        log.read().select("id", "sender_id", "final_intent"),
        [
            (1, None, "stored"),
            (2, "ann", "pay"),
            (3, None, "ask"),
            (None, None, "no id"),
        ],
    )
    files_before = list_data_files(warehouse.folder)
    idle_run = StreamRun(str(tmp_path / "progress"))
    stream_log_load(predictions, chats, log, idle_run).awaitTermination()
    assert list_data_files(warehouse.folder) == files_before


def test_restarted_stream_recovers_unregistered_partitions(store, tmp_path):
    batches = [{"id": 1}], [{"id": 2, "created_time": at("10:00:00")}]
    predictions = make_file_stream(
        tmp_path / "in", schemas.PREDICTION_EXPORT_SCHEMA, *batches
    )
    load_args = predictions, make_chat_export(), store.log
    with pytest.raises(Exception, match="stopped after a batch"):
        stream_log_load(
            *load_args, CrashingRun(str(tmp_path / "progress"))
        ).awaitTermination()
    unregister_day(store.log, str(DAY))
    stream_log_load(
        *load_args, StreamRun(str(tmp_path / "progress"))
    ).awaitTermination()
    assert_rows(store.log.read().select("id"), [(1,), (2,)])


def test_chats_are_read_only_for_first_batch(spark, store, tmp_path):
    class ChatCorruptingRun(StreamRun):
        def start(self, stream, batch_handler, mode="append"):
            def handle_then_corrupt(batch: DataFrame, batch_id: str) -> None:
                batch_handler(batch, batch_id)
                (tmp_path / "chats.parquet").write_bytes(b"damaged on purpose")

            return super().start(stream, handle_then_corrupt, mode)

    chat = {"src_ord": 0, "id": 7, "sender_id": "ann"}
    write_table(tmp_path / "chats.parquet", [chat], schemas.CHAT_EXPORT_SCHEMA)
    chats = spark.read.parquet(str(tmp_path / "chats.parquet"))
    batches = ([{"id": row_id, "id_chatlog": 7}] for row_id in range(2))
    predictions = make_file_stream(
        tmp_path / "in", schemas.PREDICTION_EXPORT_SCHEMA, *batches
    )
    run = ChatCorruptingRun(str(tmp_path / "progress"))
    stream_log_load(predictions, chats, store.log, run).awaitTermination()
    assert_rows(store.log.read().select("id", "sender_id"), [(0, "ann"), (1, "ann")])


def test_exports_without_src_ord_are_ordered_by_file_and_row(spark, store, tmp_path):
    schema = "id bigint, id_chatlog bigint, intent_name string"
    folder = tmp_path / "in"
    folder.mkdir()
    for arrival_order, (name, rows) in enumerate(
        {"z": "1,,b\n1,,a\n1,,c", "a": "2,,d\n1,,e"}.items()
    ):
        (folder / f"{name}.csv").write_text(f"id,id_chatlog,intent_name\n{rows}\n")
        os.utime(folder / f"{name}.csv", (0, 1000 + arrival_order))
    predictions = stream_export(spark, str(folder), schema, 2, "csv")
    run = StreamRun(str(tmp_path / "progress"))
    stream_log_load(predictions, make_chat_export(), store.log, run).awaitTermination()
    assert_rows(store.log.read().select("id", "final_intent"), [(1, "b"), (2, "d")])


@pytest.mark.parametrize(
    ("schema", "refusal"),
    [
        (schemas.PREDICTION_EXPORT_SCHEMA, "has no src_ord"),
        (schemas.PREDICTION_FIELDS, "whole number"),
    ],
)
def test_stream_rejects_exports_without_valid_source_order(
    warehouse, tmp_path, schema, refusal
):
    row = {"id": 1, "id_chatlog": 1, "created_time": at("10:00:00")}
    write_table(tmp_path / "in" / "0.parquet", [row], schemas.PREDICTION_FIELDS)
    stream = stream_export(
        warehouse.spark, str(tmp_path / "in"), schema, files_per_batch=1
    )
    with pytest.raises(Exception, match=refusal):
        run = StreamRun(str(tmp_path / "progress"))
        AnswerMatches(warehouse).follow(stream, stream, run).awaitTermination()


def test_fallback_stats_count_only_first_row_per_id(warehouse, tmp_path, run_with_stop):
    fallback_row = {"intent_name": "fallback", "created_time": at("02:30:00")}
    predictions = make_file_stream(
        tmp_path / "in",
        schemas.PREDICTION_EXPORT_SCHEMA,
        [fallback_row | {"id": 1}, {"id": 2, "created_time": "junk"}, fallback_row],
        [fallback_row | {"id": row_id} for row_id in (1, 2, 3, None)],
    )
    stats = FallbackStats(warehouse)
    run_with_stop(lambda run: stream_fallback_stats(predictions, stats, warehouse, run))
    assert_rows(stats.read(), [(DAY, "fallback", 3, 3)])


def test_users_are_deduplicated_across_batches(warehouse, tmp_path, run_with_stop):
    batches = [
        [(at("10:00:00"), user, "pay") for user in users]
        for users in ("ab", "bc", "ca")
    ]
    log = make_file_stream(tmp_path / "in", LOG_ROW_SCHEMA, *batches)
    stats = ChatStats(warehouse)
    run_with_stop(lambda run: stream_daily_stats(log, stats, run))
    assert_rows(stats.read(), [(DAY, 6, 3)])


def test_stale_version_does_not_overwrite_latest_prediction(
    warehouse, tmp_path, run_with_stop
):
    predictions = make_file_stream(
        tmp_path / "in",
        schemas.PREDICTION_EXPORT_SCHEMA,
        [
            {"id": 1, "intent_name": "newer", "last_updated_time": at("03:00:00")},
            {"id": 2},
        ],
        [
            {"id": 1, "last_updated_time": at("02:30:00")},
            {"id": 2, "intent_name": "last"},
            {},
        ],
    )
    latest = LatestPredictions(warehouse)
    run_with_stop(lambda run: latest.follow(predictions, run))
    latest_df = latest.read().select("id", "final_intent", "rows_seen")
    assert_rows(latest_df, [(1, "newer", 2), (2, "last", 2)])


def test_answers_join_to_chats_regardless_of_arrival_order(
    warehouse, tmp_path, run_with_stop
):
    def make_chat(chat_id: int) -> dict:
        return {"id": chat_id, "created_time": at("01:55:00")}

    def make_answer(chat_id: int, time_of_day: str) -> dict:
        return {"id_chatlog": chat_id, "created_time": at(time_of_day)}

    chats = make_file_stream(
        tmp_path / "chats",
        schemas.CHAT_EXPORT_SCHEMA,
        [make_chat(1)],
        [make_chat(2), make_chat(3)],
    )
    predictions = make_file_stream(
        tmp_path / "predictions",
        schemas.PREDICTION_EXPORT_SCHEMA,
        [make_answer(2, "01:55:00"), make_answer(3, "01:54:59.999999")],
        [make_answer(1, "02:05:00"), make_answer(3, "02:05:00.000001")],
    )
    matches = AnswerMatches(warehouse)
    run_with_stop(lambda run: matches.follow(chats, predictions, run))
    assert_rows(
        matches.read(), [(0, 2, 1, 600_000_000), (1, 0, 2, 0), (2, None, 3, None)]
    )


def test_late_row_updates_all_four_sliding_windows(warehouse, tmp_path, run_with_stop):
    log = make_file_stream(
        tmp_path / "in",
        LOG_ROW_SCHEMA,
        [(at("03:00:00"), "ann", "pay")],
        [(at("02:59:59"), None, "fallback"), ("junk", "ann", "fallback")],
    )
    windows = MissRateWindows(warehouse)
    run_with_stop(lambda run: windows.follow(log, run))
    assert_rows(
        windows.read(),
        [
            (datetime(2024, 3, 10, 2, 0), 1, 1, 1.0),
            *((datetime(2024, 3, 10, 2, minute), 2, 1, 0.5) for minute in (15, 30, 45)),
            (datetime(2024, 3, 10, 3, 0), 1, 0, 0.0),
        ],
    )


def test_late_row_merges_two_sessions(warehouse, tmp_path, run_with_stop):
    log = make_file_stream(
        tmp_path / "in",
        LOG_ROW_SCHEMA,
        [
            (at(time_of_day), "ann", "pay")
            for time_of_day in ("01:40:00", "02:40:00", "03:10:01")
        ],
        [(at("02:10:00"), "ann", "fallback"), (at("02:10:00"), "", "pay")],
        [(at("01:50:00"), "ann", "pay")],
    )
    sessions = UserSessions(warehouse)
    run_with_stop(lambda run: sessions.follow(log, run))
    assert_rows(
        sessions.read(),
        [
            ("ann", at("01:40:00"), at("02:40:00"), 4, 1),
            ("ann", at("03:10:01"), at("03:10:01"), 1, 0),
        ],
    )


def test_each_workbook_is_ingested_exactly_once(warehouse, tmp_path, run_with_stop):
    files = make_edge_case_workbook_files()
    duplicate_file = (files[0][0], "again.xlsx", *files[0][2:])
    folder = write_files(tmp_path / "in", [*files, duplicate_file])
    ingest = WorkbookIngest(warehouse)
    run_with_stop(lambda run: ingest.follow(folder, run, files_per_batch=6))
    assert_rows(ingest.chats().groupBy("file_id").count(), [(1, 7), (4, 7)])
    assert_rows(ingest.predictions().groupBy("file_id").count(), [(2, 3), (3, 2)])
    assert_rows(ingest.unusable_files().select("file_id"), zip([6, 7, 8, 9, 10]))
