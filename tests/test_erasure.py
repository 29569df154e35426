"""Tests for user data erasure. All senders and messages are synthetic."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from talkmill.operators import listed_users
from talkmill.plans.erasure import OldVersionsRemainError, erase_users
from talkmill.plans.log_archive import archive_old_days
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.stats import ChatStats
from tests.support.comparing import assert_rows
from tests.support.frames import (
    make_chat_export,
    make_df,
    make_log,
    make_prediction_export,
)
from tests.support.watching import list_data_files, local, stopped_at, unregister_day

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)


@pytest.fixture
def stats(store, warehouse) -> ChatStats:
    """Populate the log and return chat stats accumulated from it in two batches."""
    log_df = make_log(
        (f"{MAY_1} 10:00:00", "zelda", "pay", "secret one"),
        (f"{MAY_1} 10:01:00", "\xa0“zelda” ", "pay", "secret two"),
        (f"{MAY_1} 10:02:00", "Zelda", "pay", "hi"),
        (f"{MAY_1} 10:03:00", '""', "pay", "hi"),
        (f"{MAY_2} 10:00:00", "bob", "ask", "hi"),
        ("junk", "zelda", "ask", "secret three"),
    )
    store.adopt(log_df, None)
    stats = ChatStats(warehouse)
    stats.accumulate(log_df.filter("id = 0"), "first")
    stats.accumulate(log_df.filter("id > 0"), "second")
    return stats


def make_erasure_requests():
    return make_df(
        [('"zelda"',), ("zelda",), (None,), (" ",), ("nobody",)], "sender_id string"
    )


def assert_erased(store, stats) -> None:
    unchanged_rows = [(2, "Zelda", "hi"), (3, '""', "hi"), (4, "bob", "hi")]
    history_df = store.log.read_history().select("id", "sender_id", "message_text")
    assert_rows(
        history_df, [*unchanged_rows, *((row_id, None, None) for row_id in (0, 1, 5))]
    )
    assert_rows(stats.read(), [(MAY_1, 4, 2), (MAY_2, 1, 1)])
    assert_rows(stats.members(), [(MAY_1, "Zelda"), (MAY_1, '""'), (MAY_2, "bob")])


def find_files_with_erased_data(warehouse) -> list[str]:
    def read_content(file) -> str:
        is_parquet = file.suffix == ".parquet"
        return str(
            pq.ParquetFile(file).read().to_pylist() if is_parquet else file.read_bytes()
        )

    files = (file for file in local(warehouse.folder).rglob("*") if file.is_file())
    return [
        str(file) for file in files if re.search("zelda|secret", read_content(file))
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_erases_all_sender_id_variants_from_every_file(
    store, stats, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(listed_users, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert find_files_with_erased_data(warehouse)
    report = erase_users(make_erasure_requests(), store, stats)
    assert (report.listed_users, report.erased_rows, report.days_of_user_sets) == (
        2,
        3,
        1,
    )
    assert_erased(store, stats)
    assert not find_files_with_erased_data(warehouse)


def test_skips_unaffected_partitions_and_rerun_or_reload_writes_nothing(
    store, stats, warehouse
):
    unaffected_files = list_data_files(warehouse.folder, f"*/*={MAY_2}")
    erase_users(make_erasure_requests(), store, stats)
    files = list_data_files(warehouse.folder)
    assert unaffected_files and unaffected_files == list_data_files(
        warehouse.folder, f"*/*={MAY_2}"
    )
    assert erase_users(make_erasure_requests(), store, stats).erased_rows == 0
    assert (
        load_log(
            make_chat_export(), make_prediction_export({"id": 0}), store
        ).written_rows
        == 0
    )
    assert list_data_files(warehouse.folder) == files


@pytest.mark.parametrize("write_no", [1, 2, 3])
def test_rerun_completes_interrupted_erasure(store, stats, warehouse, write_no):
    with stopped_at(RewritableTable, "replace_partitions", write_no):
        erase_users(make_erasure_requests(), store, stats)
    erase_users(make_erasure_requests(), store, stats)
    assert_erased(store, stats)
    assert not find_files_with_erased_data(warehouse)


def test_rerun_restores_partition_lost_in_interrupted_overwrite(
    store, stats, warehouse
):
    with stopped_at(RewritableTable, "replace_partitions", 3):
        erase_users(make_erasure_requests(), store, stats)
    for file in list_data_files(warehouse.folder, f"processed_logs/*={MAY_1}"):
        file.unlink()
    unregister_day(store.log, str(MAY_1))
    erase_users(make_erasure_requests(), store, stats)
    assert_erased(store, stats)


def test_erases_rewritten_and_archived_partitions_and_reports_old_versions(
    store, stats, warehouse
):
    upsert_log(
        make_chat_export(),
        make_prediction_export({"id": 5, "intent_name": "pay"}),
        store,
    )
    archive_old_days(store, MAY_2, warehouse)
    with pytest.raises(OldVersionsRemainError) as exc_info:
        erase_users(make_erasure_requests(), store, stats)
    assert_erased(store, stats)
    folders = tuple(folder.removeprefix("file:") for folder in exc_info.value.folders)
    assert len(folders) == 2 and all("/_superseded/" in folder for folder in folders)
    assert all(
        file.startswith(folders) for file in find_files_with_erased_data(warehouse)
    )
