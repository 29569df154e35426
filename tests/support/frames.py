"""Build small DataFrames and Parquet files from inline test rows. All values are synthetic."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from talkmill import schemas

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Sequence[Sequence | dict]


def make_arrow_table(rows: Rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples in `schema` order or dicts (missing keys become null)."""
    types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in schemas.parse_field_types(schema).items()
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(rows: Rows, schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Rows, schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_chat_export(*rows: dict) -> DataFrame:
    """Build a chat export DataFrame with `rows` in source order."""
    return make_df(_with_export_metadata(rows), schemas.CHAT_EXPORT_SCHEMA)


def make_prediction_export(*rows: dict) -> DataFrame:
    """Build a prediction export DataFrame with `rows` in source order."""
    return make_df(_with_export_metadata(rows), schemas.PREDICTION_EXPORT_SCHEMA)


def make_log(*turns: tuple) -> DataFrame:
    """Build a log from (created_time, sender_id, final_intent[, message_text]), assigning IDs."""
    columns = ("created_time", "sender_id", "final_intent", "message_text")
    return make_df(
        [dict(zip(columns, turn), id=i) for i, turn in enumerate(turns)],
        schemas.LOG_SCHEMA,
    )


def _with_export_metadata(rows: Sequence[dict]) -> list[dict]:
    return [
        {"src_ord": i, "export_date": date(2024, 5, 1)} | row
        for i, row in enumerate(rows)
    ]
