"""Data quality checks on the raw exports, to review before relying on a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from talkmill.functions.times import (
    normalise_clock,
    parse_export_time,
    format_stored_time,
)
from talkmill.operators.cleaning import is_after_cutoff, parse_timestamps
from talkmill.operators.dedup import aggregate_first_values
from talkmill.schemas import (
    CHAT_LAYOUT,
    EXPORT_DATE,
    PREDICTION_LAYOUT,
    SOURCE_ORDER,
    TIME_COLUMNS,
    quoted,
)


def parsed_times(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return every timestamp in both exports in its normalised, parsed and stored forms."""
    return _extract_time_values(chats, predictions).select(
        "time_column",
        SOURCE_ORDER,
        normalise_clock("text").alias("normalised"),
        "parsed",
        format_stored_time(col("parsed")).alias("stored_text"),
    )


def time_quality(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count blank, invalid and valid timestamps per column and export to detect format changes."""
    return (
        _extract_time_values(chats, predictions)
        .groupBy("time_column", EXPORT_DATE)
        .agg(
            expr("count_if(text IS NULL OR text = '') AS blank_rows"),
            expr("count_if(text != '' AND parsed IS NULL) AS unreadable_rows"),
            count("parsed").alias("readable_rows"),
            format_stored_time(F.min("parsed")).alias("earliest"),
            format_stored_time(F.max("parsed")).alias("latest"),
        )
    )


def repeated_ids(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    """Report each duplicate id's row count, version count and the row kept by deduplication."""
    return _summarize_duplicate_ids(chats, CHAT_LAYOUT.kind).unionByName(
        _summarize_duplicate_ids(predictions, PREDICTION_LAYOUT.kind)
    )


def join_coverage(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count matched and unmatched chats and predictions per export date, after deduplication.

    Predictions are pre-aggregated by join key to avoid skew: each chat's window partition gets at
    most one prediction row per export date, however many predictions reference it.
    """
    deduped_chats = aggregate_first_values(chats, EXPORT_DATE).selectExpr(
        "id AS id_chatlog", EXPORT_DATE, "1L AS row_count", "true AS is_chat"
    )
    prediction_counts = (
        aggregate_first_values(predictions, "id_chatlog", EXPORT_DATE)
        .groupBy("id_chatlog", EXPORT_DATE)
        .agg(count("*").alias("row_count"), lit(False).alias("is_chat"))
    )
    chat_window = Window.partitionBy("id_chatlog")
    outcome_sql = """CASE
        WHEN id_chatlog IS NULL THEN if(is_chat, 'chat_null_id', 'prediction_null_reference')
        WHEN has_both THEN if(is_chat, 'chat_answered', 'prediction_matched')
        ELSE if(is_chat, 'chat_unanswered', 'prediction_orphan') END"""
    return (
        deduped_chats.unionByName(prediction_counts)
        .withColumn(
            "has_both",
            F.min("is_chat").over(chat_window) != F.max("is_chat").over(chat_window),
        )
        .groupBy(EXPORT_DATE, expr(outcome_sql).alias("outcome"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def find_predictions_lost_to_cutoff(
    predictions: DataFrame, log: DataFrame, cutoff: str | None
) -> DataFrame:
    """Return predictions that are missing from the log and have no version after the cutoff.

    Incremental loads will never store these. ``reason`` is ``late``, or ``no_time`` if neither
    timestamp in the id's first row can be parsed.
    """
    parsed_predictions = parse_timestamps(predictions.filter("id IS NOT NULL"))
    any_after_cutoff = bool_or(
        is_after_cutoff(parsed_predictions, cutoff, TIME_COLUMNS)
    ).alias("ever_new")
    deduped_predictions = aggregate_first_values(
        parsed_predictions,
        SOURCE_ORDER,
        EXPORT_DATE,
        *TIME_COLUMNS,
        also=[any_after_cutoff],
    )
    skipped_predictions = deduped_predictions.filter("ever_new IS NOT TRUE")
    return skipped_predictions.join(
        log.select("id").distinct(), "id", "anti"
    ).selectExpr(
        "id",
        SOURCE_ORDER,
        EXPORT_DATE,
        "if(coalesce(created_time, last_updated_time) IS NULL, 'no_time', 'late') AS reason",
        f"datediff({EXPORT_DATE}, date(created_time)) AS days_late",
    )


def _extract_time_values(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    chat_times = chats.selectExpr(
        SOURCE_ORDER,
        EXPORT_DATE,
        "'chat_created' AS time_column",
        "created_time AS text",
    )
    prediction_times = predictions.selectExpr(
        SOURCE_ORDER,
        EXPORT_DATE,
        "created_time AS prediction_created",
        "last_updated_time AS prediction_updated",
    ).unpivot([SOURCE_ORDER, EXPORT_DATE], None, "time_column", "text")
    return chat_times.unionByName(prediction_times).withColumn(
        "parsed", parse_export_time("text")
    )


def _summarize_duplicate_ids(export: DataFrame, kind: str) -> DataFrame:
    data_columns = [
        quoted(name)
        for name in export.columns
        if name not in (SOURCE_ORDER, EXPORT_DATE)
    ]
    versions = export.groupBy(*data_columns).agg(
        count("*").alias("copies"),
        F.min(SOURCE_ORDER).alias("first"),
        F.max(SOURCE_ORDER).alias("last"),
    )
    return (
        versions.groupBy(lit(kind).alias("export_kind"), "id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("kept_src_ord"),
            F.max("last").alias("last_src_ord"),
        )
        .filter("copies > 1")
    )
