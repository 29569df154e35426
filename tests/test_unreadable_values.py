"""Tests for data quality metrics on values that load as null, using synthetic malformed values."""

import pytest

from talkmill.plans.log_load import load_log
from talkmill.plans.workbook_load import load_workbook_folder, read_latest_cell_quality
from talkmill.schemas import SchemaError
from talkmill.tables.batches import BatchTable
from tests.support.comparing import assert_rows
from tests.support.frames import make_chat_export, make_prediction_export
from tests.support.workbooks import NumericCell, build_workbook, write_files

HEADER = ["id", "id_chatlog", "intent_name"]
SHEETS = {
    3: ("chat", [["id", "created_time"], [1, ""], [2, " "], ["c-3", "junk"]]),
    5: ("chat", [["id", "channel"], [NumericCell("4.5")], [None, "web"]]),
    7: (
        "predict",
        [[*HEADER, "nlu_threshold"], ["p-1", 1, "pay", "0.5"], ["p-2", None, "ask", 1]],
    ),
}


@pytest.fixture
def load(store, warehouse, tmp_path):
    files = [
        (file_id, "a.xlsx", kind, None, build_workbook(rows))
        for file_id, (kind, rows) in SHEETS.items()
    ]
    folder = write_files(tmp_path, files)
    quarantine = BatchTable(warehouse, "unusable")
    return lambda **options: load_workbook_folder(folder, store, quarantine, **options)


@pytest.mark.parametrize("extra_columns", [False, True])
def test_missing_blank_and_unparseable_cells_are_counted_separately(
    store, load, extra_columns
):
    report = load(extra_columns=extra_columns)
    assert (report.chats_without_id, report.chats_with_unreadable_id) == (3, 2)
    assert not [name for name in store.log.read().columns if name.startswith("_")]
    missing_columns = ("INTENT_CONFIDENCE", "CREATED_TIME", "LAST_UPDATED_TIME")
    expected = [
        ("chat", "ID", 5, 0, 1, 2, 2, 3, 4),
        ("chat", "CREATED_TIME", 5, 2, 1, 2, 1, 3, 3),
        ("predict", "ID", 2, 0, 0, 2, 1, 7, 2),
        ("predict", "ID_CHATLOG", 2, 0, 1, 0, 0, None, None),
        ("predict", "NLU_THRESHOLD", 2, 0, 0, 1, 1, 7, 2),
        *(("predict", name, 2, 2, 0, 0, 0, None, None) for name in missing_columns),
    ]
    assert_rows(read_latest_cell_quality(store.history), expected)


def test_string_ids_load_idempotently_and_cannot_mix_with_numeric_ids(store, load):
    first_report = load(id_type="string")
    second_report = load(id_type="string")
    assert (
        first_report.predictions_with_unreadable_id,
        second_report.written_rows,
    ) == (0, 0)
    with pytest.raises(SchemaError, match="can't match id"):
        load()
    assert_rows(
        store.log.read().select("id", "id_chatlog"), [("p-1", "1"), ("p-2", None)]
    )


@pytest.mark.parametrize("cutoff", [None, "2024-05-01T00:00:00"])
def test_non_workbook_load_records_unparseable_timestamp_counts(store, cutoff):
    if cutoff:
        store.checkpoint.save(cutoff)
    timestamps = [None, "", " ", "junk", "2024-05-02 10:00:00"]
    rows = [
        {"id": row_id, "created_time": timestamp}
        for row_id, timestamp in enumerate(timestamps)
    ]
    load_log(make_chat_export(*rows[:3]), make_prediction_export(*rows), store)
    metrics = store.history.read().first().figures
    assert metrics["chats_with_unreadable_created_time"] == "1"
    assert metrics["predictions_with_unreadable_created_time"] == "2"
    assert metrics["predictions_without_created_time"] == "4"
    assert metrics["predictions_with_unreadable_last_updated_time"] == "0"
