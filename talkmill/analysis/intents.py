"""Intent analyses: query volumes, trends, forecasts and misses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from talkmill.functions.intents import NOT_UNDERSTOOD, is_fallback, is_miss
from talkmill.functions.text import normalise_phrase, user_id
from talkmill.operators.components import connected_components
from talkmill.operators.days import (
    LOG_DATE,
    filter_valid_dates,
    filter_valid_intent_groups,
)
from talkmill.operators.overlap import find_overlapping_pairs, compute_set_sizes
from talkmill.operators.ranking import top_n
from talkmill.runtime import materialize

# At least two full weeks are needed to separate the trend from weekly seasonality.
MIN_TRAINING_DAYS = 14
MIN_FORECAST = 0.01


def daily_miss_rates(log: DataFrame) -> DataFrame:
    """Return daily fallback and not-understood counts, with daily and rolling 7-day miss rates."""
    daily_counts = (
        filter_valid_dates(log)
        .groupBy(LOG_DATE)
        .agg(
            count("*").alias("total_queries"),
            count_if(is_fallback("final_intent")).alias("fallback_queries"),
            count_if(col("final_intent") == NOT_UNDERSTOOD).alias("not_understood"),
        )
    )
    window_7d = Window.orderBy(unix_date(LOG_DATE)).rangeBetween(-6, 0)
    misses = col("fallback_queries") + col("not_understood")
    return daily_counts.select(
        "*",
        (misses / col("total_queries")).alias("miss_rate"),
        (F.sum(misses).over(window_7d) / F.sum("total_queries").over(window_7d)).alias(
            "miss_rate_7d"
        ),
    )


def queries_per_day(log: DataFrame) -> DataFrame:
    """Count queries per day and intent group. The stored fallback table can be used instead."""
    grouped = filter_valid_intent_groups(log).groupBy(LOG_DATE, "intent_group")
    return grouped.agg(count("*").alias("total_queries"))


def top_intents_per_day(daily_queries: DataFrame, limit: int = 5) -> DataFrame:
    """Return each day's most frequent intent groups and their change from the prior calendar day."""
    intent_window = Window.partitionBy("intent_group").orderBy(unix_date(LOG_DATE))
    prev_day_window = intent_window.rangeBetween(-1, -1)
    rank_window = Window.partitionBy(LOG_DATE).orderBy(
        desc("total_queries"), "intent_group"
    )
    change = col("total_queries") - zeroifnull(
        F.sum("total_queries").over(prev_day_window)
    )
    return (
        daily_queries.withColumn("day_change", change)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= limit)
        .select(LOG_DATE, "place", "intent_group", "total_queries", "day_change")
    )


def forecast_queries(daily_queries: DataFrame, run_date: date) -> DataFrame:
    """Forecast query counts per intent group for the seven days starting on `run_date`.

    Fits a least-squares model to each group's history, with an intercept per weekday and a shared
    slope, treating missing days as 0. The fit has a closed form: the slope is the pooled
    within-weekday covariance of day and count divided by the pooled variance of the day. Dates of
    the same weekday are evenly spaced, so their mean and variance can be derived from their count
    without generating rows for the missing days.
    """
    history = materialize(
        daily_queries.filter(col(LOG_DATE) < run_date).select(
            "intent_group",
            datediff(LOG_DATE, lit(run_date)).alias("day"),
            "total_queries",
        )
    )
    training_days = -(history.agg(F.min("day")).first()[0] or 0)
    if training_days < MIN_TRAINING_DAYS:
        history = history.limit(0)

    # Day offset `ahead` from the run date shares its weekday with ahead - 7, ahead - 14 and so on.
    weekdays = history.selectExpr(
        "intent_group", "day", "total_queries", "explode(sequence(0, 6)) AS ahead"
    ).selectExpr(
        "*",
        "if(pmod(day, 7) = ahead, total_queries, 0) AS queries",
        f"double(({training_days} + ahead) div 7) AS days",
        "ahead - 3.5D * (days + 1) AS mean_day",
    )
    moments = weekdays.groupBy("intent_group", "ahead", "days", "mean_day").agg(
        expr("sum(queries) / days AS mean_queries"),
        expr("sum(queries * (day - mean_day)) AS covariation"),
        expr("49 * days * (days * days - 1) / 12 AS variation"),
    )
    intent_window = Window.partitionBy("intent_group")
    slope = F.sum("covariation").over(intent_window) / F.sum("variation").over(
        intent_window
    )
    forecast = col("mean_queries") + slope * (col("ahead") - col("mean_day"))
    return moments.select(
        "intent_group",
        date_add(lit(run_date), "ahead").alias("forecast_date"),
        greatest(forecast, lit(MIN_FORECAST)).alias("expected_queries"),
    )


def top_missed_messages(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequently missed phrases with their total row and affected user counts.

    Only missed messages are shuffled to rank the phrases. A second scan then counts rows and users
    for just the top `limit` phrases.
    """
    phrase = normalise_phrase("message_text").alias("phrase")
    miss_counts = (
        log.filter(is_miss())
        .select(phrase)
        .filter("phrase != ''")
        .groupBy("phrase")
        .agg(count("*").alias("misses"))
    )
    top_phrases = broadcast(top_n(miss_counts, limit, desc("misses"), "phrase"))
    grouped = (
        log.select(phrase, when(is_miss(), user_id()).alias("missed_user"))
        .join(top_phrases, "phrase")
        .groupBy("phrase", "place", "misses")
    )
    return grouped.agg(
        count("*").alias("total_rows"),
        count_distinct("missed_user").alias("missed_users"),
    )


def confusable_intent_groups(
    log: DataFrame, min_chats: int = 2, min_percent: int = 5
) -> DataFrame:
    """Group intents that are frequently predicted for the same chats.

    Two intents are linked if they share at least `min_chats` chats and at least `min_percent`
    percent of the rarer intent's chats. Each connected component forms a group, named after its
    lexicographically smallest intent.
    """
    intent_chats = materialize(
        log.filter("id_chatlog IS NOT NULL AND intent_name != ''")
        .filter(~is_fallback("intent_name"))
        .selectExpr("intent_name AS owner", "id_chatlog AS member")
        .distinct()
    )
    edges = find_overlapping_pairs(intent_chats, min_chats, min_percent)
    components = connected_components(edges, "owner", "other").withColumnRenamed(
        "node", "owner"
    )
    return (
        compute_set_sizes(intent_chats)
        .join(components, "owner", "left")
        .selectExpr("owner", "size", "coalesce(component, owner)")
        .toDF("intent_name", "chats", "group_name")
        .withColumn("group_size", count("*").over(Window.partitionBy("group_name")))
    )
