"""Sessionize the log without sending all rows of a high-volume user to a single task.

A user's rows, or *turns*, are ordered by time, id and final intent, and an inactivity gap longer
than `SESSION_GAP_SECONDS` starts a new session. A shared account can produce a large fraction of
all rows with no gaps, so the usual per-user window would be skewed. Two techniques avoid it:

* turns in the same half-hour slot always belong to the same session, so they can be pre-aggregated
  into a *span*, leaving at most one row per user and slot;
* a window over one *chunk* of a user's ordered turns can find each turn's neighbours, provided the
  chunk is padded with the boundary turns of the adjacent chunks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from talkmill.functions.intents import intent_label, is_miss
from talkmill.functions.times import time_slot
from talkmill.operators.days import filter_valid_times
from talkmill.operators.lookup import find_hot_keys
from talkmill.runtime import materialize

SESSION_GAP_SECONDS = 30 * 60
TURN_ORDER = ("log_time", "id", "final_intent")


def get_user_turns(log: DataFrame) -> DataFrame:
    """Return the log rows that have a user and a valid timestamp, added as ``log_time``."""
    return filter_valid_times(log.filter("sender_id != ''"))


def aggregate_spans(turns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate turns into one span per user and time slot, including any `extra_aggs`."""
    return (
        turns.groupBy(
            "sender_id", time_slot("log_time", SESSION_GAP_SECONDS).alias("_slot")
        )
        .agg(
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
            count("*").alias("messages"),
            count_if(is_miss()).alias("misses"),
            *extra_aggs,
        )
        .drop("_slot")
    )


def merge_spans(user_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge each user's spans into sessions. Spans may overlap, and may be whole sessions."""
    user_window = Window.partitionBy("sender_id").orderBy("first_time")
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_prior_end = F.max("last_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        user_spans.withColumn("_opens", ~_within_gap(max_prior_end, col("first_time")))
        .withColumn("_session", count_if("_opens").over(running_window))
        .groupBy("sender_id", "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("messages").alias("messages"),
            F.sum("misses").alias("misses"),
            *extra_aggs,
        )
        .drop("_session")
    )


def chunk_window(*extra_cols: str) -> WindowSpec:
    """Return the per-user, per-chunk window matching the partitioning and sort order of `steps`."""
    return Window.partitionBy("sender_id", "chunk").orderBy(*TURN_ORDER, *extra_cols)


def steps(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each turn with the ``previous_intent`` and ``next_intent`` in its session.

    These are empty strings if the adjacent turn has no intent, and null at session boundaries.
    ``copies`` is the number of consecutive identical turns a row represents. A user's ``chunk``
    numbers increase in turn order. The log's `extra_cols` are retained and used as tiebreakers.
    """
    turns = get_user_turns(log).select("sender_id", *TURN_ORDER, *extra_cols)
    hot_users = find_hot_keys(log.filter("sender_id != ''"), "sender_id")
    is_hot = col("sender_id").isin(hot_users)
    chunked = turns.filter(~is_hot).selectExpr("*", "1L AS copies", "0 AS chunk")
    if hot_users:
        chunked = chunked.unionByName(_split_into_chunks(turns.filter(is_hot)))

    window = chunk_window(*extra_cols)
    log_time = col("log_time")
    intent = intent_label()
    has_previous = _within_gap(lag(log_time).over(window), log_time)
    has_next = _within_gap(log_time, lead(log_time).over(window))
    adjacent_intents = {
        "previous_intent": when(has_previous, lag(intent).over(window)),
        "next_intent": when(has_next, lead(intent).over(window)),
    }
    return chunked.withColumns(adjacent_intents).filter("copies > 0")


def _split_into_chunks(turns: DataFrame) -> DataFrame:
    """Range-partition turns into even chunks, padded with adjacent turns with ``copies`` = 0."""
    deduped = turns.groupBy(*turns.columns).agg(count("*").alias("copies"))
    partitioned = deduped.repartitionByRange(*turns.columns)
    # Range boundaries can change on recomputation, so materialize the chunks once.
    chunks = materialize(partitioned.withColumn("chunk", spark_partition_id()))

    turn = struct(*turns.drop("sender_id").columns)
    user_window = Window.partitionBy("sender_id").orderBy("chunk")
    adjacent_turns = array(
        lag("last").over(user_window), lead("first").over(user_window)
    )
    boundary_rows = (
        chunks.groupBy("sender_id", "chunk")
        .agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
        .withColumn("beside", array_compact(adjacent_turns))
        .selectExpr("sender_id", "chunk", "inline(beside)", "0L AS copies")
    )
    return chunks.unionByName(boundary_rows)


def _within_gap(earlier: Column, later: Column) -> Column:
    return later - earlier <= expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
