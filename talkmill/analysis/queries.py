"""Entry points that run the exact analyses on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from talkmill.analysis import conversations, health, intents, predictions, users
from talkmill.operators.classify import classify
from talkmill.operators.days import LOG_DATE
from talkmill.plans.stats_queries import build_chat_stats
from talkmill.schemas import SOURCE_ORDER
from talkmill.sources.dataset import RUN_DATE, Dataset
from talkmill.tables.bitmaps import UserBitmaps
from talkmill.tables.warehouse import Warehouse, write_partitioned


def classify_final_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final intent and classification reason for each prediction."""
    classified = classify(Dataset(spark, data_dir).predictions(), with_reason=True)
    return classified.select(SOURCE_ORDER, "id", "final_intent", "reason")


def low_confidence_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-confidence rate per predicted intent."""
    return predictions.low_confidence_by_intent(Dataset(spark, data_dir).predictions())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections at each candidate threshold, per predicted intent."""
    return predictions.threshold_sweep(Dataset(spark, data_dir).predictions())


def rescored_intent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how updates skipped by the insert-only load would change stored final intents."""
    dataset = Dataset(spark, data_dir)
    return predictions.rescored_intent_changes(dataset.predictions(), dataset.log())


def prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message to first prediction, per day and channel."""
    dataset = Dataset(spark, data_dir)
    return predictions.prediction_latency(dataset.chats(), dataset.predictions())


def daily_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling 7-day miss rates."""
    return intents.daily_miss_rates(Dataset(spark, data_dir).log())


def top_intents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent intent groups for each day."""
    return intents.top_intents_per_day(
        intents.queries_per_day(Dataset(spark, data_dir).log())
    )


def forecast_intent_queries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast query counts per intent group for the seven days starting on `run_date`."""
    daily_queries = intents.queries_per_day(Dataset(spark, data_dir).log())
    return intents.forecast_queries(daily_queries, run_date)


def top_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently missed phrases."""
    return intents.top_missed_messages(Dataset(spark, data_dir).log())


def confusable_intent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group intents that are frequently predicted for the same chats."""
    return intents.confusable_intent_groups(Dataset(spark, data_dir).log())


def users_by_week_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique users per week, per month and overall, from the stored daily user sets."""
    stats = build_chat_stats(spark, data_dir)
    return users.users_by_period(stats.read(), stats.members())


def bitmap_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users seen on any and on every active day of each week and month, via daily bitmaps."""
    bitmaps = UserBitmaps(Warehouse.scratch(spark))
    bitmaps.refresh(Dataset(spark, data_dir).log())
    return bitmaps.users_by_period()


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users."""
    return users.rolling_active_users(Dataset(spark, data_dir).log())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return users.weekly_retention(Dataset(spark, data_dir).log())


def traffic_by_channel_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, misses and users by channel and hour, with subtotals."""
    return users.traffic_by_channel_and_hour(Dataset(spark, data_dir).log())


def intent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct chats and users per intent group, from stored daily sets."""
    daily_sets = users.daily_intent_sets(Dataset(spark, data_dir).log())
    table = write_partitioned(
        Warehouse.scratch(spark), "intent_sets_daily", daily_sets, LOG_DATE
    )
    return users.intent_reach(table.read())


def daily_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session counts, lengths and outcomes by day."""
    return conversations.daily_session_outcomes(Dataset(spark, data_dir).log())


def miss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive misses."""
    return conversations.miss_streaks(Dataset(spark, data_dir).log())


def intent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final intent transitions within sessions."""
    return conversations.intent_transitions(Dataset(spark, data_dir).log())


def miss_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a miss from each final intent."""
    return conversations.miss_reach_probability(Dataset(spark, data_dir).log())


def rephrased_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intents recognised on the turn after each missed phrase."""
    return conversations.rephrased_misses(Dataset(spark, data_dir).log())


def miss_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a channel's hourly miss rate is well above its baseline."""
    return health.miss_rate_incidents(Dataset(spark, data_dir).log())


def intent_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the intent distribution."""
    return health.intent_mix_drift(
        intents.queries_per_day(Dataset(spark, data_dir).log())
    )


def repeat_contacts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the 7-day repeat contact rate per intent."""
    return health.repeat_contacts(Dataset(spark, data_dir).log(), run_date)
