"""Document join keys, so that results can be joined back even if ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# Rows with the same key have the same id and text. Keys sort by id, with null ids last.
KEY_COLUMNS = ["key_id", "key_hash"]


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so Python can decode it."""
    return make_valid_utf8(text()).alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text as non-null, valid UTF-8."""
    return docs.select(doc_id(), valid_text())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add `KEY_COLUMNS`, keep ``doc_id`` and ``text`` as is, and pack other columns into ``rest``."""
    return docs.select(
        coalesce(doc_id(), lit(2**63 - 1)).alias("key_id"),
        xxhash64(isnull("doc_id"), "text").alias("key_hash"),
        "doc_id",
        "text",
        struct(lit(0), *_other_columns(docs)).alias("rest"),
    )


def from_keyed_rows(keyed_df: DataFrame, like: DataFrame) -> DataFrame:
    """Invert `to_keyed_rows`, restoring the column names and order of `like`."""
    source_columns = [
        name if _is_core_column(name) else f"rest.c{i}"
        for i, name in enumerate(like.columns)
    ]
    return keyed_df.select(*source_columns).toDF(*like.columns)


def with_updated_lengths(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _is_core_column(name: str) -> bool:
    return name.lower() in ("doc_id", "text")


def _other_columns(docs: DataFrame) -> list[Column]:
    return [
        col("`" + name.replace("`", "``") + "`").alias(f"c{i}")
        for i, name in enumerate(docs.columns)
        if not _is_core_column(name)
    ]
