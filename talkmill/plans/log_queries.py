"""Entry points that run the log jobs on the tables in a data directory.

The directory is never modified. Each job writes to a scratch warehouse in the cluster's shared
directory, starting from a copy of the log if needed, and returns the output it stored there.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from talkmill import schemas
from talkmill.operators.days import LOG_DATE
from talkmill.plans import log_archive, log_repair
from talkmill.plans.log_batch import ChatScope, LoadOptions, pending_rows
from talkmill.plans.log_catch_up import catch_up, daily_run_report
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log, read_with_merge_outcome
from talkmill.sources.dataset import RUN_DATE, Dataset
from talkmill.sources.exports import read_export
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse

_RUN_METRICS_SCHEMA = (
    "chat_rows bigint, prediction_rows bigint, chats_after_filter bigint, "
    "predictions_after_filter bigint, merged_rows bigint, already_stored bigint, "
    "written_rows bigint, cutoff_before string, cutoff_after string"
)


def create_working_copy(data: Dataset, warehouse: Warehouse | None = None) -> LogStore:
    """Create a writable store initialized with the dataset's log and cutoff."""
    store = LogStore.open(warehouse or Warehouse.scratch(data.spark))
    return store.adopt(data.log(), data.cutoff())


def preview_next_load(data: Dataset) -> DataFrame:
    """Return the rows that the daily load would append, without copying the dataset's log."""
    return pending_rows(data.chats(), data.predictions(), data.log(), data.cutoff())


def read_stored_rows(store: LogStore) -> DataFrame:
    """Read the store's log, or return an empty DataFrame if no load has written to it yet."""
    if store.log.exists():
        return store.log.read()
    return store.log.spark.createDataFrame([], schemas.LOG_SCHEMA)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of both exports into a new log table, and return its rows."""
    data = Dataset(spark, data_dir)
    store = LogStore.open(Warehouse.scratch(spark))
    chats = read_export(spark, data.path("chat_logs"), schemas.CHAT_EXPORT_SCHEMA)
    predictions = read_export(
        spark, data.path("bot_predictions"), schemas.PREDICTION_EXPORT_SCHEMA
    )
    load_log(chats, predictions, store)
    return read_stored_rows(store)


def incremental_load(
    spark: SparkSession, data_dir: str, chat_scope: ChatScope = ChatScope.NEW
) -> DataFrame:
    """Run the daily load: append the rows newer than the checkpoint, and return them."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(data)
    report = load_log(data.chats(), data.predictions(), store, LoadOptions(chat_scope))
    return store.log.read_load(report.load_id)


def incremental_load_all_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, joining new predictions against all chats regardless of the cutoff."""
    return incremental_load(spark, data_dir, ChatScope.ALL)


def load_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, and return its run history metrics, which account for all export rows."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(data)
    load_log(data.chats(), data.predictions(), store)
    metric_types = schemas.parse_field_types(_RUN_METRICS_SCHEMA)
    return store.history.read().select(
        *(
            col("figures")[name].cast(dtype).alias(name)
            for name, dtype in metric_types.items()
        )
    )


def run_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load once per export date, and return one row per run."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(data)
    catch_up(data.chats(), data.predictions(), store)
    return daily_run_report(store)


def upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated predictions, and return the full log with each row's outcome."""
    data = Dataset(spark, data_dir)
    store = create_working_copy(data)
    report = upsert_log(data.chats(), data.predictions(), store)
    return read_with_merge_outcome(store.log, report.load_id)


def archive_old_days(
    spark: SparkSession,
    data_dir: str,
    first_day_to_keep: date = RUN_DATE - timedelta(weeks=1),
) -> DataFrame:
    """Archive old days and run the daily load; return log and archive rows with their location."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store = create_working_copy(data, warehouse)
    log_archive.archive_old_days(store, first_day_to_keep, warehouse)
    load_log(data.chats(), data.predictions(), store)
    return log_archive.read_log_with_archive(store.log)


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log deduplicated by id, with each id's original row count."""
    log = Dataset(spark, data_dir).log()
    return log_repair.remove_duplicates(
        log, Warehouse.scratch(spark), "unique_logs"
    ).rows


def repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with all timestamps in storage format or null, flagging changed rows."""
    log = Dataset(spark, data_dir).log()
    return log_repair.repair_times(log, Warehouse.scratch(spark), "retimed_logs").rows


def backfill_chat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with missing chat columns filled from the export, flagging repaired rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return log_repair.backfill_chat_columns(
        data.log(), data.chats(), warehouse, "filled_logs"
    ).rows


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the log by day; return each day's row count, distinct id count and time range."""
    log = Dataset(spark, data_dir).log()
    partitioned = log_repair.partition_by_day(
        log, Warehouse.scratch(spark), "logs_by_day"
    ).read()
    created_time = expr(
        f"if({LOG_DATE} IS NULL, NULL, cast(created_time AS timestamp_ntz))"
    )
    return partitioned.groupBy(LOG_DATE).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min(created_time).cast("string").alias("first_time"),
        F.max(created_time).cast("string").alias("last_time"),
    )
