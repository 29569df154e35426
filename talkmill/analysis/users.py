"""Exact distinct user counts by period, channel and intent.

Each analysis starts from one row per user and day (or hour, or intent). This bounds the rows per
user, so high-volume shared accounts do not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    hour,
    lag,
    lead,
    least,
    lit,
    trunc,
)

from talkmill.functions.intents import is_miss
from talkmill.functions.text import user_id
from talkmill.operators.days import (
    LOG_DATE,
    filter_valid_dates,
    filter_valid_intent_groups,
    filter_valid_times,
    explode_periods,
)

ROLLING_DAYS = (1, 7, 28)


def users_by_period(daily_counts: DataFrame, daily_users: DataFrame) -> DataFrame:
    """Count messages, unique users and user days per week, month and overall, from `ChatStats`."""
    counts = explode_periods(daily_counts).selectExpr(
        "grain",
        "period_start",
        "total_messages",
        "0L AS unique_users",
        "unique_users AS user_days",
    )
    user_counts = (
        explode_periods(daily_users)
        .groupBy("grain", "period_start")
        .agg(count_distinct("sender_id").alias("unique_users"))
    )
    metric_cols = ("total_messages", "unique_users", "user_days")
    return (
        counts.unionByName(user_counts, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def rolling_active_users(log: DataFrame) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day with data.

    A visit keeps a user active until the window expires or the user's next visit, so each user is
    counted once. Visits are aggregated by date and number of days covered (``reach``), and only
    those counts are exploded across the covered days; user rows are never duplicated per window.
    """
    max_window_days = max(ROLLING_DAYS)
    user_window = Window.partitionBy("user").orderBy(LOG_DATE)
    days_to_next = datediff(lead(LOG_DATE).over(user_window), LOG_DATE)
    visit_counts = (
        filter_valid_dates(log)
        .select(LOG_DATE, user_id().alias("user"))
        .distinct()
        .withColumn("reach", least(days_to_next, lit(max_window_days)))
        .withColumn("is_first", lag(LOG_DATE).over(user_window).isNull())
        .groupBy(LOG_DATE, "reach", "is_first")
        .agg(count("user").alias("users"))
    )
    return (
        visit_counts.withColumn("age", expr("explode(sequence(0, reach - 1))"))
        .groupBy(date_add(LOG_DATE, "age").alias(LOG_DATE))
        .agg(
            expr("min(age) = 0 AS has_rows"),
            expr("sum(if(is_first AND age = 0, users, 0)) AS new_users"),
            *(
                expr(f"sum(if(age < {days}, users, 0)) AS users_{days}d")
                for days in ROLLING_DAYS
            ),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    cohort_activity = (
        filter_valid_dates(log.filter("sender_id != ''"))
        .select("sender_id", trunc(LOG_DATE, "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("sender_id")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
        )
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_users", cohort_size).withColumn(
        "retention", col("active_users") / col("cohort_users")
    )


def traffic_by_channel_and_hour(log: DataFrame) -> DataFrame:
    """Count messages, misses and unique users by channel and hour of day; null marks a subtotal."""
    per_user = (
        filter_valid_times(log)
        .groupBy(
            expr("coalesce(channel, '') AS channel"),
            hour("log_time").alias("hour_of_day"),
            user_id().alias("user"),
        )
        .agg(count("*").alias("messages"), count_if(is_miss()).alias("misses"))
    )
    return per_user.cube("channel", "hour_of_day").agg(
        F.sum("messages").alias("messages"),
        F.sum("misses").alias("misses"),
        count_distinct("user").alias("unique_users"),
    )


def daily_intent_sets(log: DataFrame) -> DataFrame:
    """Return the distinct chats and users per day and intent group, one chat or user per row."""
    keys = [LOG_DATE, "intent_group"]
    valid_rows = filter_valid_intent_groups(log).withColumn("sender_id", user_id())
    grouping_sets = [[*keys, "id_chatlog"], [*keys, "sender_id"]]
    return valid_rows.groupingSets(grouping_sets, *keys, "id_chatlog", "sender_id").agg(
        {}
    )


def intent_reach(daily_sets: DataFrame) -> DataFrame:
    """Count active days and distinct chats and users per intent group, from `daily_intent_sets`."""
    days = daily_sets.groupBy("intent_group").agg(
        count_distinct(LOG_DATE).alias("active_days")
    )
    distinct_counts = (
        daily_sets.drop(LOG_DATE)
        .distinct()
        .groupBy("intent_group")
        .agg(
            count("id_chatlog").alias("distinct_chats"),
            count("sender_id").alias("unique_users"),
        )
    )
    return days.join(distinct_counts, "intent_group")
