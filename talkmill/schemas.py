"""Input schemas and fail-fast schema validation."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

# Ingestion metadata columns, which are not part of the conversation data.
SOURCE_ORDER = "src_ord"
EXPORT_DATE = "export_date"

CHAT_FIELDS = "id bigint, sender_id string, created_time string, channel string, message_text string"
PREDICTION_FIELDS = (
    "id bigint, id_chatlog bigint, intent_name string, intent_confidence double, "
    "nlu_threshold double, created_time string, last_updated_time string"
)
DELIVERY_FIELDS = f"{SOURCE_ORDER} bigint, {EXPORT_DATE} date"
CHAT_EXPORT_SCHEMA = f"{DELIVERY_FIELDS}, {CHAT_FIELDS}"
PREDICTION_EXPORT_SCHEMA = f"{DELIVERY_FIELDS}, {PREDICTION_FIELDS}"
LOG_SCHEMA = (
    f"{PREDICTION_FIELDS}, sender_id string, channel string, message_text string, "
    "final_intent string"
)
WORKBOOK_FILES_SCHEMA = (
    "file_id bigint, file_name string, export_kind string, modified_at timestamp_ntz, "
    "file_bytes binary"
)
CONSOLE_LINES_SCHEMA = "line_id bigint, capture_id bigint, line_text string"
TASK_RUNS_SCHEMA = (
    "run_id bigint, task_name string, create_time timestamp_ntz, finish_time timestamp_ntz, "
    "run_state string, attempt_no int, error_message string"
)
CHECKPOINT_VERSIONS_SCHEMA = (
    "checkpoint_id bigint, saved_at timestamp_ntz, json_text string"
)

ID_COLUMNS = ("id", "id_chatlog")
ID_TYPES = ("bigint", "string")
TIME_COLUMNS = ("created_time", "last_updated_time")
SCORE_COLUMNS = ("intent_confidence", "nlu_threshold")
CHAT_COLUMNS = ("sender_id", "channel", "message_text")


@dataclass(frozen=True)
class ExportLayout:
    """The name, declared fields and required columns of an export kind."""

    kind: str
    fields: str
    required: tuple[str, ...]

    def with_ids(self, id_type: str) -> Self:
        """Return a copy whose ID columns have `id_type`, which must be one of `ID_TYPES`."""
        if id_type not in ID_TYPES:
            raise ValueError(f"ids are one of {', '.join(ID_TYPES)}, not {id_type}")
        fields = re.sub(r"\b(id|id_chatlog) \w+", rf"\1 {id_type}", self.fields)
        return replace(self, fields=fields)


CHAT_LAYOUT = ExportLayout("chat", CHAT_FIELDS, ("id",))
PREDICTION_LAYOUT = ExportLayout(
    "predict",
    f"{PREDICTION_FIELDS}, model_tag string",
    ("id", "id_chatlog", "intent_name"),
)


class SchemaError(ValueError):
    """Raised when an input's schema prevents the job from running safely."""


def parse_field_types(ddl: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema such as ``"id bigint, name string"``."""
    return dict(field.split() for field in ddl.split(","))


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces in a header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_lower_case_names(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `SchemaError` on case-insensitive duplicates."""
    name_counts = Counter(name.upper() for name in rows.columns)
    duplicate_names = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_names:
        raise SchemaError(
            f"column names collide in upper case: {', '.join(duplicate_names)}"
        )
    lowercase_names = [name.lower() for name in rows.columns]
    return rows if lowercase_names == rows.columns else rows.toDF(*lowercase_names)


def require_columns(rows: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise `SchemaError` if any `required` column is missing from `rows`, ignoring case."""
    present = {name.lower() for name in rows.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise SchemaError(f"{input_name} lack required columns: {', '.join(missing)}")


def require_same_type(
    rows: DataFrame, key: str, other_rows: DataFrame, other_key: str
) -> None:
    """Raise `SchemaError` if join key types differ, as the keys could silently fail to match."""
    dtype = dict(rows.dtypes)[key]
    other_dtype = dict(other_rows.dtypes)[other_key]
    if dtype != other_dtype:
        raise SchemaError(
            f"can't match {key}, which is {dtype}, with {other_key} as {other_dtype}"
        )
