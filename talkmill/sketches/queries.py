"""Approximate queries over a data directory's log. Sketches are stored, then read back."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.plans.stats_queries import build_chat_stats
from talkmill.sketches import distributions, users
from talkmill.sources.dataset import Dataset
from talkmill.tables.warehouse import Warehouse


def hashed_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message and distinct user counts, using stored sets of 32-bit user hashes."""
    return build_chat_stats(spark, data_dir, hashed=True).read()


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and estimated distinct users per day."""
    sketches_df = users.build_daily_sketches(Dataset(spark, data_dir).log())
    return users.estimate_daily_users(
        _store_and_reload(sketches_df, "user_states_daily")
    )


def approx_intent_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per intent group by week, by month and overall."""
    sketches_df = users.build_daily_intent_sketches(Dataset(spark, data_dir).log())
    return users.estimate_intent_users_by_period(
        _store_and_reload(sketches_df, "intent_user_states_daily")
    )


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of weeks."""
    sketches_df = users.build_weekly_sketches(Dataset(spark, data_dir).log())
    return users.estimate_weekly_overlaps(
        _store_and_reload(sketches_df, "user_states_weekly")
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per week and predicted intent."""
    return distributions.estimate_confidence_quantiles(Dataset(spark, data_dir).log())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with a large share of all messages, such as shared accounts and bots."""
    return distributions.find_heavy_senders(Dataset(spark, data_dir).log())


def _store_and_reload(sketches_df: DataFrame, table_name: str) -> DataFrame:
    return users.store_sketches(
        sketches_df, Warehouse.scratch(sketches_df.sparkSession), table_name
    ).read()
