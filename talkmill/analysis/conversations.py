"""Session analyses: duration, intent transitions and missed intents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from talkmill.functions.intents import MISS_INTENTS, intent_label, is_miss
from talkmill.functions.text import normalise_phrase
from talkmill.functions.times import format_stored_time
from talkmill.operators import sessions
from talkmill.operators.days import LOG_DATE
from talkmill.operators.markov import compute_hitting_probabilities
from talkmill.runtime import materialize


def daily_session_outcomes(log: DataFrame) -> DataFrame:
    """Aggregate session counts, lengths and miss outcomes by session start date."""
    last_turn = F.max(struct(*sessions.TURN_ORDER)).alias("last_turn")
    spans = sessions.aggregate_spans(sessions.get_user_turns(log), last_turn)
    return (
        sessions.merge_spans(spans, F.max("last_turn").alias("last_turn"))
        .groupBy(col("first_time").cast("date").alias(LOG_DATE))
        .agg(
            count("*").alias("sessions"),
            F.sum("messages").alias("messages"),
            count_if(col("misses") > 0).alias("sessions_with_miss"),
            count_if(is_miss("last_turn.final_intent")).alias("ended_in_miss"),
            expr("avg(bigint(last_time - first_time)) AS mean_seconds"),
        )
    )


def intent_transitions(log: DataFrame) -> DataFrame:
    """Count final intent transitions within sessions. A null ``to_intent`` marks a session end."""
    pair_counts = (
        sessions.steps(log)
        .groupBy(intent_label().alias("from_intent"), "next_intent")
        .agg(count("*").alias("onward"), expr("sum(copies - 1) AS repeated"))
    )
    # For a duplicated turn, every copy except the last counts as a self-transition.
    unpivot = "stack(2, next_intent, onward, from_intent, repeated) AS (to_intent, transitions)"
    intent_window = Window.partitionBy("from_intent")
    return (
        pair_counts.selectExpr("from_intent", unpivot)
        .filter("transitions > 0")
        .groupBy("from_intent", "to_intent")
        .agg(F.sum("transitions").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(intent_window)
        )
    )


def miss_reach_probability(log: DataFrame) -> DataFrame:
    """Compute the probability of reaching a miss from each final intent before the session ends.

    Models `intent_transitions` as a Markov chain.
    """
    edges = materialize(
        intent_transitions(log).toDF("state", "next_state", "transitions", "share")
    )
    visits = edges.groupBy("state").agg(F.sum("transitions").alias("visits"))
    probabilities = visits.join(
        compute_hitting_probabilities(edges, MISS_INTENTS), "state"
    )
    return probabilities.toDF("intent_group", "visits", "miss_probability")


def miss_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of two or more consecutive misses in a session, with the next intent.

    Streaks are numbered per user in two steps: first within each chunk of the user's turns, then
    offset by the number of streaks that started in earlier chunks. This gives all segments of a
    streak that crosses chunk boundaries the same number.
    """
    prev_is_miss = is_miss("previous_intent")
    next_is_miss = is_miss("next_intent")
    in_streak = is_miss() & (prev_is_miss | next_is_miss | (col("copies") > 1))
    window = sessions.chunk_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = materialize(
        sessions.steps(log)
        .filter(in_streak)
        .withColumn("begun_here", count_if(~prev_is_miss).over(window))
        .groupBy("sender_id", "chunk", "begun_here")
        .agg(
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
            F.sum("copies").alias("misses"),
            F.max(when(~next_is_miss, col("next_intent"))).alias("next_intent"),
        )
    )
    user_window = Window.partitionBy("sender_id").orderBy("chunk")
    chunk_offsets = (
        segments.groupBy("sender_id", "chunk")
        .agg(F.max("begun_here").alias("begun"))
        .withColumn("begun_earlier", F.sum("begun").over(user_window) - col("begun"))
    )
    return (
        segments.join(chunk_offsets, ["sender_id", "chunk"])
        .groupBy("sender_id", expr("int(begun_earlier + begun_here) AS streak_no"))
        .agg(
            format_stored_time(F.min("first_time")).alias("first_time"),
            format_stored_time(F.max("last_time")).alias("last_time"),
            F.sum("misses").alias("misses"),
            F.max("next_intent").alias("next_intent"),
        )
    )


def rephrased_misses(log: DataFrame, min_users: int = 2) -> DataFrame:
    """Infer the intent of missed phrases from the next turn in the session.

    A miss is *recovered* if the next turn of its session is understood. Returns one row per phrase
    and next intent with at least `min_users` distinct users, including the intent's ``share`` of
    all recoveries of the phrase. A high share makes the phrase a training example for the intent.
    """
    # Keep the text only for misses, to reduce the data passing through the expensive sort.
    missed_text = when(is_miss(), normalise_phrase("message_text"))
    recoveries = (
        sessions.steps(
            log.filter("sender_id != ''").withColumn("phrase", missed_text), "phrase"
        )
        .filter("phrase != '' AND next_intent != ''")
        .filter(~is_miss("next_intent"))
        .groupBy("phrase", col("next_intent").alias("reached_intent"))
        .agg(count("*").alias("recoveries"), count_distinct("sender_id").alias("users"))
    )
    share = col("recoveries") / F.sum("recoveries").over(Window.partitionBy("phrase"))
    return recoveries.withColumn("share", share).filter(col("users") >= min_users)
