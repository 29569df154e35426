"""Audits of the stored log, its derived statistics and the task run history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, desc, explode, expr, when

from talkmill.functions.intents import is_too_long
from talkmill.functions.text import clean_id
from talkmill.operators.days import LOG_DATE, filter_valid_dates, with_log_date
from talkmill.operators.ranking import top_n
from talkmill.runtime import new_id
from talkmill.tables.batches import BatchTable


class RejectedRowsError(ValueError):
    """Raised when log rows fail validation during a strict statistics load."""


def row_count(log: DataFrame) -> DataFrame:
    """Count total rows, distinct ids, null-id rows and duplicates beyond each id's first row."""
    id_counts = log.groupBy("id").agg(count("*").alias("copies"))
    return id_counts.agg(
        expr("coalesce(sum(copies), 0) AS total_rows"),
        expr("count(id) AS distinct_ids"),
        expr("coalesce(sum(copies) FILTER (WHERE id IS NULL), 0) AS null_id_rows"),
    ).withColumn("surplus_rows", expr("total_rows - distinct_ids - null_id_rows"))


def preview(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the main columns of up to `limit` arbitrary log rows, for spot-checking a load."""
    return log.select("id", "sender_id", "final_intent", "created_time").limit(limit)


def sender_spellings(log: DataFrame) -> DataFrame:
    """Strip quotes and padding from each sender id and count the raw variants per cleaned id."""
    return (
        log.filter("sender_id IS NOT NULL")
        .groupBy("sender_id")
        .agg(count("*").alias("row_count"))
        .select("sender_id", clean_id().alias("clean_id"), "row_count")
        .withColumn("spellings", count("*").over(Window.partitionBy("clean_id")))
    )


def rejected_rows(log: DataFrame) -> DataFrame:
    """Return log rows excluded from a daily table, once per rejection reason (``problem``)."""
    timestamp_error = expr(
        f"""CASE WHEN created_time IS NULL OR created_time = '' THEN 'no_time'
        WHEN {LOG_DATE} IS NULL THEN 'malformed_time' END"""
    )
    errors = array(timestamp_error, when(is_too_long(), "intent_too_long"))
    return (
        with_log_date(log)
        .select("id", "created_time", "final_intent", explode(errors).alias("problem"))
        .filter("problem IS NOT NULL")
    )


def quarantine_rejected_rows(
    log: DataFrame, quarantine: BatchTable, *, strict: bool = False
) -> DataFrame:
    """Write the output of `rejected_rows` to `quarantine` and return the stored batch.

    If `strict` is set, raise `RejectedRowsError` after the write when any timestamp is malformed
    or any intent is too long. Missing timestamps never raise.
    """
    batch_id = new_id("check")
    quarantine.write(rejected_rows(log), batch_id)
    rejected = quarantine.read_batch(batch_id)
    if strict:
        error_counts = dict(
            rejected.filter("problem != 'no_time'").groupBy("problem").count().collect()
        )
        if error_counts:
            raise RejectedRowsError(
                f"{error_counts}; see batch {batch_id} of {quarantine.table.name}"
            )
    return rejected


def reconcile(
    log: DataFrame, chat_stats: DataFrame, fallback_stats: DataFrame
) -> DataFrame:
    """Compare log counts with the daily tables; mark each date ``ok``, ``stale`` or ``missing``."""
    log_counts = (
        filter_valid_dates(log)
        .groupBy(LOG_DATE)
        .agg(
            count("*").alias("log_rows"),
            count_if(is_too_long()).alias("long_intent_rows"),
        )
    )
    chat_totals = chat_stats.selectExpr(LOG_DATE, "total_messages AS chat_total")
    intent_totals = fallback_stats.groupBy(LOG_DATE).agg(
        F.sum("total_queries").alias("intent_total")
    )
    status_sql = """CASE WHEN chat_total = 0 THEN 'missing'
        WHEN log_rows = chat_total AND log_rows = intent_total + long_intent_rows THEN 'ok'
        ELSE 'stale' END"""
    return (
        log_counts.join(chat_totals, LOG_DATE, "left")
        .join(intent_totals, LOG_DATE, "left")
        .fillna(0)
        .withColumn("verdict", expr(status_sql))
    )


def get_latest_runs(task_runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most recently created runs across tasks, ranked from 1 in ``place``."""
    latest_runs = top_n(task_runs, limit, desc("create_time"), desc("run_id"))
    return latest_runs.select("run_id", "place", *task_runs.drop("run_id").columns)
