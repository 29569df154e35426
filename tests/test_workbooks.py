"""Tests for workbook parsing, validation and loading against hand-written rows and a reference reader."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from talkmill.plans.workbook_load import load_workbook_folder
from talkmill.schemas import CHAT_LAYOUT, PREDICTION_LAYOUT, WORKBOOK_FILES_SCHEMA
from talkmill.sources import queries, workbooks
from talkmill.sources.dataset import Dataset
from talkmill.tables.batches import BatchTable
from tests.support import plain_sheets
from tests.support.comparing import assert_rows
from tests.support.frames import make_df
from tests.support.workbooks import (
    make_edge_case_workbook_files,
    build_workbook,
    write_files,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_files(tmp_path, make_edge_case_workbook_files())


@pytest.fixture
def quarantine(warehouse) -> BatchTable:
    return BatchTable(warehouse, "unusable_workbooks")


def test_parses_all_cell_types_and_quarantines_invalid_files(spark, folder, quarantine):
    typed_df = workbooks.extract_typed_rows(
        workbooks.read_workbook_folder(spark, folder, quarantine), CHAT_LAYOUT
    )
    assert_rows(
        typed_df.filter("file_id = 1").drop("file_id", "channel"),
        [
            (2, 1, "007", datetime(2024, 5, 6, 15, 7, 41, 250318), " two\r\nlines "),
            (4, 2, "ann", datetime(2024, 5, 6, 12, 0, 0, 1000), None),
            (6, 3, None, datetime(2024, 5, 6, 6), "<&>"),
            (7, 1, "bob", None, "again"),
            (8, None, None, None, "no id"),
            (9, 9007199254740993, None, None, None),
            (10, None, None, None, None),
        ],
    )
    assert_rows(
        quarantine.read().select("file_id", "verdict", "missing_columns"),
        [
            (6, "missing_columns", "ID"),
            (7, "missing_columns", "ID,INTENT_NAME"),
            *((file_id, "unreadable", None) for file_id in (8, 9, 10)),
        ],
    )


@pytest.mark.parametrize(
    "layout", [CHAT_LAYOUT, PREDICTION_LAYOUT], ids=lambda layout: layout.kind
)
def test_typed_rows_match_reference_reader(spark, data_dir, layout):
    sheets = workbooks.parse_workbooks(Dataset(spark, data_dir).workbook_files())
    expected = [row.values() for row in plain_sheets.read_typed_rows(data_dir, layout)]
    assert expected
    assert_rows(workbooks.extract_typed_rows(sheets, layout), expected)


def test_validation_results_match_reference_reader(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file in plain_sheets.sheets(data_dir):
        validation_result = "unreadable", None, None
        if "header" in file:
            layout = (
                PREDICTION_LAYOUT if file["export_kind"] == "predict" else CHAT_LAYOUT
            )
            missing_columns = ",".join(
                name for name in layout.required if name not in file["header"]
            )
            verdict = (
                "missing_columns"
                if missing_columns
                else "ok" if file["rows"] else "no_rows"
            )
            validation_result = verdict, len(file["rows"]), missing_columns.upper()
        expected.append(
            (
                file["file_id"],
                *validation_result,
                first_id_by_content.get(file["file_bytes"]),
            )
        )
        first_id_by_content.setdefault(file["file_bytes"], file["file_id"])
    assert_rows(queries.validate_workbooks(spark, data_dir), expected)


def test_inferred_schema_matches_reference_reader(spark, data_dir):
    file_counts = Counter()
    type_counts_by_column = defaultdict(Counter)
    for file in plain_sheets.sheets(data_dir):
        for name, position in file.get("header", {}).items():
            column = file["export_kind"], name.upper()
            file_counts[column] += 1
            type_counts_by_column[column].update(
                row[position][0] for row in file["rows"].values() if position in row
            )
    spark_types = {(): "empty", ("date",): "timestamp", ("whole",): "bigint"}
    spark_types |= {("fraction",): "double", ("fraction", "whole"): "double"}
    expected = [
        (
            *column,
            file_counts[column],
            *(
                type_counts[cell_type]
                for cell_type in ("text", "date", "whole", "fraction")
            ),
            spark_types.get(tuple(sorted(type_counts)), "string"),
        )
        for column, type_counts in type_counts_by_column.items()
    ]
    assert_rows(queries.infer_workbook_schema(spark, data_dir), expected)


def test_large_sheet_is_parsed_in_chunks_without_data_loss():
    content = build_workbook([["ID"], *([row_id] for row_id in range(25_000))])
    sheets = workbooks.parse_workbooks(
        make_df([(1, "long.xlsx", "chat", None, content)], WORKBOOK_FILES_SCHEMA)
    )
    assert sheets.count() > 1
    assert_rows(
        workbooks.get_file_verdicts(sheets).select("verdict", "data_rows"),
        [("ok", 25_000)],
    )
    typed_df = workbooks.extract_typed_rows(sheets, CHAT_LAYOUT).select("row_no", "id")
    assert_rows(typed_df, enumerate(range(25_000), start=2))


def test_loads_workbook_folder_into_log(store, folder, quarantine):
    report = load_workbook_folder(folder, store, quarantine, extra_columns=True)
    assert_rows(
        store.log.read().select(
            "id", "sender_id", "device", "model_tag", "final_intent"
        ),
        [
            (10, "007", "phone", None, "bot_khong_hieu"),
            (11, None, None, None, "fallback"),
            (12, None, None, None, " ask"),
            (13, "ann", None, "v2", "ask"),
        ],
    )
    assert report.cutoff_after == store.checkpoint.read() == "2024-05-07T00:00:00"


def test_single_pass_read_matches_two_pass_rows_and_verdicts(
    spark, warehouse, folder, quarantine
):
    sheets = workbooks.read_workbook_folder(spark, folder, quarantine)
    single_pass_quarantine = BatchTable(warehouse, "set_aside")
    layouts = [CHAT_LAYOUT, PREDICTION_LAYOUT]
    single_pass_dfs = workbooks.read_typed_folder(
        spark, folder, single_pass_quarantine, layouts
    )
    for layout, typed_df in zip(layouts, single_pass_dfs):
        assert_rows(typed_df, workbooks.extract_typed_rows(sheets, layout).collect())
    assert_rows(single_pass_quarantine.read(), quarantine.read().collect())


def test_reads_empty_files_with_special_characters_in_name(spark, tmp_path):
    files = [
        (1, "a b+c%20é.xlsx", "chat", None, b""),
        (2, "d e+f%20é.xlsx", "chat", None, b"x"),
    ]
    files_df = workbooks.read_workbook_files(spark, write_files(tmp_path, files))
    assert_rows(files_df.select("file_id", "file_bytes"), [(1, b""), (2, b"x")])


@pytest.mark.parametrize(
    ("id_type", "lost_ids", "expected"),
    [
        ("string", 0, [("p-1", "ann"), ("p-2", "bob"), ("3", None)]),
        ("bigint", 2, [(None, "ann"), (3, None)]),
    ],
)
def test_non_numeric_ids_are_preserved_as_strings_or_counted_as_missing(
    store, tmp_path, quarantine, id_type, lost_ids, expected
):
    chats = build_workbook([["ID", "SENDER_ID"], ["c-1", "ann"], [12.0, "bob"]])
    rows = [["p-1", "c-1", "pay"], ["p-2", "12", "ask"], [3, 99, "ask"]]
    predictions = build_workbook([["ID", "ID_CHATLOG", "INTENT_NAME"], *rows])
    files = [
        (1, "c.xlsx", "chat", None, chats),
        (2, "p.xlsx", "predict", None, predictions),
    ]
    report = load_workbook_folder(
        write_files(tmp_path, files), store, quarantine, id_type=id_type
    )
    assert report.predictions_without_id == lost_ids
    assert_rows(store.log.read().select("id", "sender_id"), expected)
