"""Statistics jobs and dashboard queries over the tables in a data directory.

The data directory is read-only. Each job builds the daily tables it needs in a scratch warehouse
in the cluster's shared directory, then queries those tables.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from talkmill.operators.days import LOG_DATE, log_date_in
from talkmill.plans import dashboard, stats_load
from talkmill.plans.chain import exports_to_charts
from talkmill.plans.log_queries import preview_next_load, create_working_copy
from talkmill.plans.log_sql import USERS_OF_DAY_SQL, query_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.runtime import materialize, new_id
from talkmill.sources.dataset import RUN_DATE, Dataset
from talkmill.tables.batches import BatchTable
from talkmill.tables.history import RunHistory
from talkmill.tables.stats import ChatStats, DailyStats, FallbackStats
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse

_GROUP_KEY = [LOG_DATE, "intent_group"]
_YESTERDAY = RUN_DATE - timedelta(days=1)


def build_chat_stats(
    spark: SparkSession, data_dir: str, *, hashed: bool = False
) -> ChatStats:
    """Build the daily chat table from the full log."""
    stats = ChatStats(Warehouse.scratch(spark), hashed=hashed)
    stats_load.refresh(stats, Dataset(spark, data_dir).log())
    return stats


def build_fallback_stats(spark: SparkSession, data_dir: str) -> FallbackStats:
    """Build the daily fallback table from the full log."""
    stats = FallbackStats(Warehouse.scratch(spark))
    stats_load.refresh(stats, Dataset(spark, data_dir).log())
    return stats


def chat_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and distinct user counts per day."""
    return build_chat_stats(spark, data_dir).read().orderBy(LOG_DATE)


def fallback_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query and fallback counts per day and intent group."""
    return build_fallback_stats(spark, data_dir).read().orderBy(*_GROUP_KEY)


def daily_user_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact set of users for each day, one row per day and user."""
    return build_chat_stats(spark, data_dir).members()


def load_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both daily tables and return the row count and first ten rows of each."""
    tables = stats_load.load_statistics(
        Dataset(spark, data_dir).log(), Warehouse.scratch(spark)
    )
    return dashboard.preview_tables(*tables)


def chat_stats_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly chat task for the day before `run_date` and return its output."""
    return _run_nightly_task(ChatStats, spark, data_dir, run_date)


def fallback_stats_yesterday(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly fallback task for the day before `run_date` and return its output."""
    return _run_nightly_task(FallbackStats, spark, data_dir, run_date)


def backfill_missed_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill and return the days that the nightly chat task missed."""
    dataset = Dataset(spark, data_dir)
    stats = ChatStats(Warehouse.scratch(spark))
    return stats_load.backfill_missed_days(
        stats, dataset.log(), dataset.task_runs(), run_date
    )


def chat_stats_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next load into the daily chat table; return daily counts before and after."""
    stats = build_chat_stats(spark, data_dir)
    before_df = materialize(
        stats.read().toDF(LOG_DATE, "messages_before", "users_before")
    )
    stats.accumulate(preview_next_load(Dataset(spark, data_dir)), new_id("load"))
    return before_df.join(stats.read(), LOG_DATE, "right").fillna(0)


def fallback_stats_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next load into the daily fallback table; return the counts before and after."""
    stats = build_fallback_stats(spark, data_dir)
    before_df = materialize(
        stats.read().selectExpr(*_GROUP_KEY, "total_queries AS queries_before")
    )
    stats.accumulate(preview_next_load(Dataset(spark, data_dir)), new_id("load"))
    return before_df.join(stats.read(), _GROUP_KEY, "right").fillna(0)


def replace_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the log, refresh only the affected days and return the fallback table."""
    dataset = Dataset(spark, data_dir)
    stats = build_fallback_stats(spark, data_dir)
    store = create_working_copy(dataset)
    report = upsert_log(dataset.chats(), dataset.predictions(), store)
    refreshed_days = stats_load.refresh_affected_days(stats, store.log, report.load_id)
    return stats.read().withColumn("refreshed", log_date_in(refreshed_days))


def load_from_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load console lines into the daily fallback table and return their totals per key."""
    warehouse = Warehouse.scratch(spark)
    lines_df = Dataset(spark, data_dir).console_lines()
    stats = FallbackStats(warehouse)
    quarantine = BatchTable(warehouse, "rejected_lines")
    return stats_load.load_console_lines(lines_df, stats, quarantine, new_id("lines"))


def users_of_day(
    spark: SparkSession, data_dir: str, day: date = _YESTERDAY
) -> DataFrame:
    """Query the log for the distinct users on `day`, using parameterized SQL."""
    return query_log(Dataset(spark, data_dir).log(), USERS_OF_DAY_SQL, day=day)


def chart_messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts for the dashboard's line chart."""
    return dashboard.messages_per_day(build_chat_stats(spark, data_dir).read())


def chart_top_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top intents for the dashboard's bar chart."""
    return dashboard.top_intents(build_fallback_stats(spark, data_dir).read())


def chart_intent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intent shares for the dashboard's pie chart."""
    return dashboard.intent_share(build_fallback_stats(spark, data_dir).read())


def report_fallback_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query count, fallback count and fallback percentage per intent group."""
    return dashboard.fallback_percentages(build_fallback_stats(spark, data_dir).read())


def intent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intent group's date range, totals and peak day from a three-bucket table."""
    stats = FallbackStats(Warehouse.scratch(spark), bucketed=True)
    stats_load.refresh(stats, Dataset(spark, data_dir).log())
    return dashboard.intent_history(stats.read())


def intent_lifespans(spark: SparkSession, data_dir: str, buckets: int = 3) -> DataFrame:
    """Return each intent group's first, peak and last activity from a table bucketed by group."""
    stats = FallbackStats(Warehouse.scratch(spark), bucketed=True, buckets=buckets)
    stats_load.refresh(stats, Dataset(spark, data_dir).log())
    return dashboard.intent_lifespans(stats.read())


def exports_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports into a new log, build the daily tables and return all three charts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = LogStore.open(warehouse)
    tables = [ChatStats(warehouse), FallbackStats(warehouse)]
    return exports_to_charts(dataset.chats(), dataset.predictions(), store, *tables)


def daily_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, recomputing only days with new rows, and return all three charts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = create_working_copy(dataset, warehouse)
    tables = [ChatStats(warehouse), FallbackStats(warehouse)]
    stats_load.refresh_new_loads(tables, store.log, store.history)
    return exports_to_charts(dataset.chats(), dataset.predictions(), store, *tables)


def _run_nightly_task(
    stats_cls: type[DailyStats], spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    log_df = Dataset(spark, data_dir).log()
    stats = stats_cls(warehouse)
    stats_load.refresh_yesterday(stats, log_df, RunHistory(warehouse), run_date)
    return stats.read()
