"""Entry points that run the ML jobs on the log in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from talkmill.learning.topics import assign_topics, describe_topics
from talkmill.learning.training import HELD_OUT_DAYS, train_and_evaluate
from talkmill.sources.dataset import RUN_DATE, Dataset
from talkmill.tables.warehouse import Warehouse

TEST_START_DATE = RUN_DATE - timedelta(days=HELD_OUT_DAYS)


def learn_intent_from_text(
    spark: SparkSession, data_dir: str, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Train the intent model and classify each distinct test message, including misses."""
    log = Dataset(spark, data_dir).log()
    return train_and_evaluate("intent", log, test_start_date, Warehouse.scratch(spark))[
        0
    ]


def learn_miss_risk(
    spark: SparkSession, data_dir: str, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Train the miss risk model and return the miss probability of each distinct test message."""
    log = Dataset(spark, data_dir).log()
    return train_and_evaluate(
        "miss_risk", log, test_start_date, Warehouse.scratch(spark)
    )[0]


def cluster_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster missed messages into topics, with keywords and representative examples."""
    return describe_topics(assign_topics(Dataset(spark, data_dir).log()))
