"""Dashboard charts and reports, computed from the daily tables without reading the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
)

from talkmill.operators.days import LOG_DATE
from talkmill.operators.ranking import rank_by_count, top_n
from talkmill.operators.stacking import union_with_labels
from talkmill.tables.stats import ChatStats, FallbackStats


def messages_per_day(chat_stats: DataFrame) -> DataFrame:
    """Return daily message counts for the line chart. Days without messages aren't filled in."""
    return chat_stats.select(LOG_DATE, "total_messages").orderBy(LOG_DATE)


def top_intents(fallback_stats: DataFrame) -> DataFrame:
    """Rank all intent groups by total queries across all days, for the bar chart."""
    return rank_by_count(
        _intent_totals(fallback_stats), "total", "intent_group"
    ).orderBy("place")


def intent_share(fallback_stats: DataFrame) -> DataFrame:
    """Return each intent group's share of all queries, for the pie chart."""
    totals = _intent_totals(fallback_stats)
    return totals.withColumn(
        "share", try_divide("total", totals.agg(F.sum("total")).scalar())
    )


def fallback_percentages(fallback_stats: DataFrame) -> DataFrame:
    """Return query and fallback counts and fallback percentage (two decimals) per intent group."""
    return (
        fallback_stats.groupBy("intent_group")
        .agg(
            F.sum("total_queries").alias("total"),
            F.sum("fallback_queries").alias("fallback"),
        )
        .withColumn("fallback_pct", expr("round(try_divide(100 * fallback, total), 2)"))
        .orderBy(desc("total"), "intent_group")
    )


def intent_history(fallback_stats: DataFrame) -> DataFrame:
    """Return each intent group's first, last and peak days, active day count and query counts.

    Ties for the peak go to the latest day. No shuffle is needed if the table is bucketed by group.
    """
    return fallback_stats.groupBy("intent_group").agg(
        F.min(LOG_DATE).alias("first_day"),
        F.max(LOG_DATE).alias("last_day"),
        count("*").alias("active_days"),
        F.sum("total_queries").alias("total"),
        max_by(LOG_DATE, struct("total_queries", LOG_DATE)).alias("peak_day"),
        F.max("total_queries").alias("peak_queries"),
    )


def intent_lifespans(fallback_stats: DataFrame) -> DataFrame:
    """Return each intent group's date range, earliest peak, longest gap and days since last seen.

    ``silent_days`` is relative to the table's latest day. Each group has at most one row per day,
    so window partitions stay small. Rows aren't shuffled if the table is bucketed by group.
    """
    previous_day = lag(LOG_DATE).over(
        Window.partitionBy("intent_group").orderBy(LOG_DATE)
    )
    with_gaps = fallback_stats.withColumn("gap", datediff(LOG_DATE, previous_day) - 1)
    lifespans = with_gaps.groupBy("intent_group").agg(
        F.min(LOG_DATE).alias("first_day"),
        F.max(LOG_DATE).alias("last_day"),
        count("*").alias("active_days"),
        F.sum("total_queries").alias("total_queries"),
        min_by(LOG_DATE, struct(-col("total_queries"), LOG_DATE)).alias("peak_day"),
        F.max("total_queries").alias("peak_queries"),
        expr("nvl(max(gap), 0) AS longest_gap_days"),
    )
    latest_day = fallback_stats.agg(F.max(LOG_DATE)).scalar()
    return lifespans.withColumn("silent_days", datediff(latest_day, "last_day"))


def all_charts(chat_stats: DataFrame, fallback_stats: DataFrame) -> DataFrame:
    """Union the three charts into columns ``chart``, ``label``, ``total``, ``place``, ``share``."""
    daily_messages = chat_stats.select(
        col(LOG_DATE).cast("string").alias("label"),
        col("total_messages").alias("total"),
        row_number().over(Window.orderBy(LOG_DATE)).alias("place"),
    )
    charts = {
        "messages_per_day": daily_messages,
        "top_intents": top_intents(fallback_stats).withColumnRenamed(
            "intent_group", "label"
        ),
        "intent_share": intent_share(fallback_stats).withColumnRenamed(
            "intent_group", "label"
        ),
    }
    return union_with_labels("chart", charts)


def preview_tables(
    chat_stats: ChatStats, fallback_stats: FallbackStats, limit: int = 10
) -> DataFrame:
    """Preview both tables after a load, returning each one's row count and first rows by key."""
    chat_df = chat_stats.read().withColumnRenamed("total_messages", "total")
    fallback_df = fallback_stats.read().withColumnRenamed("total_queries", "total")
    previews = {
        chat_stats.name: _preview_table(chat_df, limit, LOG_DATE),
        fallback_stats.name: _preview_table(
            fallback_df, limit, LOG_DATE, "intent_group"
        ),
    }
    stat_cols = ("intent_group", "total", "unique_users", "fallback_queries")
    return union_with_labels("table_name", previews).select(
        "table_name", "row_no", "table_rows", LOG_DATE, *stat_cols
    )


def _intent_totals(fallback_stats: DataFrame) -> DataFrame:
    return fallback_stats.groupBy("intent_group").agg(
        F.sum("total_queries").alias("total")
    )


def _preview_table(table: DataFrame, limit: int, *order_by: str) -> DataFrame:
    row_count = table.agg(count("*")).scalar()
    return top_n(table, limit, *order_by, place="row_no").withColumn(
        "table_rows", row_count
    )
