"""Tests for CSV, JSON and Parquet exports. All records, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest

from talkmill import schemas
from talkmill.operators.cleaning import is_after_cutoff
from talkmill.operators.dedup import first_delivered
from talkmill.sources.dataset import Dataset
from talkmill.sources.exports import (
    discover_schema,
    write_typed_export,
    read_export,
    write_export,
)
from talkmill.tables.batches import BatchTable
from tests.support.comparing import assert_rows, table_rows
from tests.support.frames import make_prediction_export, write_table
from tests.support.watching import get_pushed_filters

NOTES_SCHEMA = "id bigint, note string"


@pytest.fixture
def quarantine(warehouse) -> BatchTable:
    return BatchTable(warehouse, "unfit_records")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_strings_round_trip(
    spark, odd_dir, tmp_path, quarantine, file_format
):
    export_dir = str(tmp_path / "chats")
    write_export(Dataset(spark, odd_dir).chats(), export_dir, file_format)
    empty_value = None if file_format == "csv" else ""
    expected = [
        [empty_value if value == "" else value for value in row.values()]
        for row in table_rows(odd_dir, "chat_logs")
    ]
    df = read_export(
        spark, export_dir, schemas.CHAT_EXPORT_SCHEMA, file_format, quarantine
    )
    assert_rows(
        df.select(*schemas.parse_field_types(schemas.CHAT_EXPORT_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        ("csv", ["id,note", "1,fine", "x,not a number", "3,too,many"]),
        ("json", ['{"id": 1, "note": "fine"}', '{"id": "x"}', '{"id": 3']),
    ],
)
def test_malformed_records_raise_unless_quarantined(
    spark, tmp_path, quarantine, file_format, lines
):
    (tmp_path / "notes").write_text("\n".join(lines))
    valid_df = read_export(spark, str(tmp_path), NOTES_SCHEMA, file_format, quarantine)
    assert_rows(valid_df.select("id", "note"), [(1, "fine")])
    assert_rows(quarantine.read().select("record"), zip(lines[-2:]))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_export(spark, str(tmp_path), NOTES_SCHEMA, file_format).collect()


def test_csv_header_schema_mismatch_raises(spark, tmp_path, quarantine):
    (tmp_path / "notes.csv").write_text("note,id\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path), NOTES_SCHEMA, "csv", quarantine)


def test_infers_types_of_undeclared_columns(spark, tmp_path, quarantine):
    (tmp_path / "notes.csv").write_text(
        "NOTE,app v.,ID,seen\n007,1.5,1,2024-03-10 02:30:00\n"
    )
    schema = discover_schema(spark, str(tmp_path), NOTES_SCHEMA, "csv")
    df = read_export(spark, str(tmp_path), schema, "csv", quarantine).drop("src_ord")
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "double",
        "bigint",
        "timestamp_ntz",
    ]
    assert_rows(df, [("007", 1.5, 1, datetime(2024, 3, 10, 2, 30))])


def test_parquet_type_mismatch_raises(spark, tmp_path):
    write_table(tmp_path / "notes.parquet", [("1", "fine")], "ID string, note string")
    with pytest.raises(schemas.SchemaError, match="declared bigint"):
        read_export(spark, str(tmp_path), NOTES_SCHEMA)


def test_source_order_is_by_file_name_then_line(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "id,note\n1,later file\n2,first line\n2,later line\n"
    )
    (tmp_path / "a.csv").write_text("id,note\n1,first file\n")
    deduped_df = first_delivered(read_export(spark, str(tmp_path), NOTES_SCHEMA, "csv"))
    assert_rows(deduped_df.select("id", "note"), [(1, "first file"), (2, "first line")])


def test_parquet_source_order_allows_predicate_pushdown(spark, tmp_path):
    write_table(tmp_path / "b.parquet", [(1, "later file")], NOTES_SCHEMA)
    write_table(
        tmp_path / "a.parquet",
        [(2, "other"), (1, "first row"), (1, "later row")],
        NOTES_SCHEMA,
    )
    deduped_df = first_delivered(
        read_export(spark, str(tmp_path), NOTES_SCHEMA)
    ).filter("id = 1")
    assert_rows(deduped_df.select("note"), [("first row",)])
    assert "EqualTo(id,1)" in get_pushed_filters(deduped_df)


def test_typed_export_overwrites_same_date_and_allows_cutoff_pushdown(warehouse):
    next_day = {
        "export_date": date(2024, 5, 2),
        "created_time": "02-MAY-24 01.00.00 PM",
    }
    write_typed_export(
        make_prediction_export({"id": 1}, {"id": 2} | next_day), warehouse, "landed"
    )
    typed_df = write_typed_export(
        make_prediction_export({"id": 3} | next_day), warehouse, "landed"
    ).read()
    assert_rows(
        typed_df.select("id", "created_time"),
        [(1, None), (3, datetime(2024, 5, 2, 13))],
    )
    new_df = typed_df.filter(
        is_after_cutoff(typed_df, "2024-05-02T00:00:00", schemas.TIME_COLUMNS)
    )
    assert "GreaterThan(created_time" in get_pushed_filters(new_df)
