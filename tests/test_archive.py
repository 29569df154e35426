"""Test that old date partitions are archived without changing the behavior of other jobs."""

import uuid
from datetime import date

import pytest

from talkmill.plans import stats_load
from talkmill.plans.log_archive import archive_old_days, read_log_with_archive
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.tables.archive import ArchiveMetadata
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.stats import FallbackStats
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.frames import make_chat_export, make_log, make_prediction_export
from tests.support.watching import stopped_at

MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))


@pytest.fixture
def filled(store) -> LogStore:
    """Seed the store with IDs 0-2 on May 1-3 (ID 0 duplicated) and ID 3 with an invalid date."""
    log_df = make_log(
        *((f"{day} 10:00:00", "ann", "pay") for day in (MAY_1, MAY_2, MAY_3, "junk"))
    )
    return store.adopt(log_df.union(log_df.filter("id = 0")), None)


def predictions(day: date, *ids: int | None):
    rows = (
        {"id": row_id, "intent_name": "ask", "created_time": f"{day} 11:00:00"}
        for row_id in ids
    )
    return make_prediction_export(*rows)


def assert_storage_locations(
    store: LogStore, archived_ids: list, retained_ids: list
) -> None:
    expected = [(row_id, "archive") for row_id in archived_ids] + [
        (row_id, "log") for row_id in retained_ids
    ]
    assert_rows(read_log_with_archive(store.log).select("id", "stored_in"), expected)


def test_late_rows_are_archived_on_next_run_and_archived_ids_are_not_reloaded(
    filled, warehouse
):
    report = archive_old_days(filled, MAY_3, warehouse)
    assert (report.moved_days, report.moved_rows, report.kept_rows) == (2, 3, 2)
    assert (
        load_log(
            make_chat_export(), predictions(MAY_1, 0, 9, None), filled
        ).written_rows
        == 2
    )
    assert_storage_locations(filled, [0, 0, 1], [2, 3, 9, None])

    assert [
        archive_old_days(filled, MAY_3, warehouse).moved_rows for _ in range(2)
    ] == [2, 0]
    assert (
        load_log(make_chat_export(), predictions(MAY_3, 9, None), filled).written_rows
        == 0
    )
    assert_storage_locations(filled, [0, 0, 1, 9, None], [2, 3])


@pytest.mark.parametrize(
    "stop",
    [
        (RewritableTable, "append"),
        (ArchiveMetadata, "mark_copied"),
        (RewritableTable, "_switch", 2),
        (ArchiveMetadata, "mark_done"),
    ],
    ids=lambda crash_point: crash_point[1],
)
def test_interrupted_archival_completes_before_load_appends_to_its_partitions(
    filled, warehouse, stop
):
    archive_old_days(filled, MAY_2, warehouse)
    load_log(make_chat_export(), predictions(MAY_1, 8), filled)
    with stopped_at(*stop):
        archive_old_days(filled, MAY_3, warehouse)
    load_log(make_chat_export(), predictions(MAY_2, 1, 8, 9), filled)
    assert_storage_locations(filled, [0, 0, 1, 8], [2, 3, 9])


def test_stats_and_upserts_include_archived_rows(filled, warehouse):
    stats = FallbackStats(warehouse)
    stats_load.refresh_new_loads([stats], filled.log, filled.history)
    archive_old_days(filled, MAY_3, warehouse)
    upsert_log(make_chat_export(), predictions(MAY_1, 1, 9), filled)
    stats_load.refresh_new_loads([stats], filled.log, filled.history)
    expected = [
        (MAY_1, "pay", 2),
        (MAY_1, "ask", 1),
        (MAY_2, "ask", 1),
        (MAY_3, "pay", 1),
    ]
    assert_rows(stats.read().drop("fallback_queries"), expected)


def test_fully_archived_log_reopens_without_metastore(spark, store, warehouse):
    store.adopt(make_log((f"{MAY_1} 10:00:00", "ann", "pay")), None)
    archive_old_days(store, MAY_3, warehouse)
    reopened = LogStore.open(
        Warehouse(spark, f"new_{uuid.uuid4().hex}", str(warehouse.folder))
    )
    assert (
        load_log(make_chat_export(), predictions(MAY_3, 0), reopened).written_rows == 0
    )


def test_rejects_archiving_to_source_table_or_second_archive(filled, warehouse):
    with pytest.raises(ValueError, match="its own archive"):
        archive_old_days(filled, MAY_2, warehouse, "processed_logs")
    archive_old_days(filled, MAY_2, warehouse)
    with pytest.raises(ValueError, match="another archive"):
        archive_old_days(filled, MAY_3, warehouse, "second")
    assert_storage_locations(filled, [0, 0], [1, 2, 3])
