"""Estimate distinct users for any period from stored sketches, without rescanning the log.

A day can have multiple sketches, even ones built from overlapping rows; they are merged on read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_sketch_agg,
    theta_union_agg,
    trunc,
)

from talkmill.functions.text import user_id
from talkmill.operators.days import (
    LOG_DATE,
    filter_valid_dates,
    filter_valid_intent_groups,
    explode_periods,
)
from talkmill.runtime import session_settings
from talkmill.tables.warehouse import Table, Warehouse, write_partitioned

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_LG_K = 14
# Theta sketches can also be intersected. With 2^16 entries: 512 KB, and a standard error of 0.4%.
THETA_LG_K = 16

# By default, a task falls back to sort-based aggregation at 128 sketches.
# Raise the threshold: 4096 HLL sketches use at most 64 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def store_sketches(
    sketches_df: DataFrame, warehouse: Warehouse, table_name: str
) -> Table:
    """Write sketches partitioned by the first column (day or week), overwriting those periods."""
    with session_settings(sketches_df.sparkSession, _SKETCH_AGG_SETTINGS):
        return write_partitioned(
            warehouse, table_name, sketches_df, sketches_df.columns[0]
        )


def build_daily_sketches(log_df: DataFrame) -> DataFrame:
    """Compute the exact ``total_messages`` and an HLL sketch (``user_state``) per day."""
    return (
        filter_valid_dates(log_df)
        .groupBy(LOG_DATE)
        .agg(count("*").alias("total_messages"), _user_sketch_agg())
    )


def estimate_daily_users(sketches_df: DataFrame) -> DataFrame:
    """Return daily message counts and estimated users from `build_daily_sketches` output."""
    grouped = sketches_df.groupBy(LOG_DATE)
    return grouped.agg(
        F.sum("total_messages").alias("total_messages"), _user_estimate_agg()
    )


def build_daily_intent_sketches(log_df: DataFrame) -> DataFrame:
    """Compute exact ``total_queries`` and a ``user_state`` HLL sketch per day and intent group."""
    grouped = filter_valid_intent_groups(log_df).groupBy(LOG_DATE, "intent_group")
    return grouped.agg(count("*").alias("total_queries"), _user_sketch_agg())


def estimate_intent_users_by_period(sketches_df: DataFrame) -> DataFrame:
    """Return query counts and estimated users per intent group by week, by month and overall."""
    grouped = explode_periods(sketches_df).groupBy(
        "intent_group", "grain", "period_start"
    )
    return grouped.agg(
        F.sum("total_queries").alias("total_queries"), _user_estimate_agg()
    )


def build_weekly_sketches(log_df: DataFrame) -> DataFrame:
    """Build a Theta sketch (``user_state``) for each ``week`` with users, keyed by its Monday."""
    return (
        filter_valid_dates(log_df.filter("sender_id != ''"))
        .groupBy(trunc(LOG_DATE, "week").alias("week"))
        .agg(theta_sketch_agg("sender_id", THETA_LG_K).alias("user_state"))
    )


def estimate_weekly_overlaps(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of weeks.

    The number of weeks is bounded by the date range. Pairs are generated from the week keys alone,
    and only then joined to their sketches.
    """
    weekly_df = sketches_df.groupBy("week").agg(
        theta_union_agg("user_state", THETA_LG_K).alias("state")
    )
    later_weeks_window = Window.orderBy("week").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        weekly_df.select(
            "week", collect_list("week").over(later_weeks_window).alias("later")
        )
        .selectExpr("week AS week_a", "explode(later) AS week_b")
        .repartition("week_b")
        .join(weekly_df.toDF("week_a", "state_a"), "week_a")
        .join(weekly_df.toDF("week_b", "state_b"), "week_b")
        .selectExpr(
            "week_a",
            "week_b",
            f"theta_sketch_estimate(theta_union(state_a, state_b, {THETA_LG_K})) AS approx_either",
            "theta_sketch_estimate(theta_intersection(state_a, state_b)) AS approx_both",
        )
    )


def _user_sketch_agg() -> Column:
    return hll_sketch_agg(user_id(), HLL_LG_K).alias("user_state")


def _user_estimate_agg() -> Column:
    return hll_sketch_estimate(hll_union_agg("user_state")).alias("approx_users")
