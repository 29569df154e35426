"""Entry points that run the audits against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.audits import exports, log
from talkmill.plans.log_queries import preview_next_load
from talkmill.plans.stats_load import load_statistics
from talkmill.sources.dataset import Dataset
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Warehouse


def parse_export_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsing result for every timestamp in the exports."""
    dataset = Dataset(spark, data_dir)
    return exports.parsed_times(dataset.chats(), dataset.predictions())


def export_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, invalid and valid timestamps per export and column."""
    dataset = Dataset(spark, data_dir)
    return exports.time_quality(dataset.chats(), dataset.predictions())


def export_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the exports."""
    dataset = Dataset(spark, data_dir)
    return exports.repeated_ids(dataset.chats(), dataset.predictions())


def export_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched chats and predictions per export date."""
    dataset = Dataset(spark, data_dir)
    return exports.join_coverage(dataset.chats(), dataset.predictions())


def predictions_lost_to_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions that the daily load will never store because of the cutoff."""
    dataset = Dataset(spark, data_dir)
    return exports.find_predictions_lost_to_cutoff(
        dataset.predictions(), dataset.log(), dataset.cutoff()
    )


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's rows, distinct ids, null ids and duplicates."""
    return log.row_count(Dataset(spark, data_dir).log())


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten log rows."""
    return log.preview(Dataset(spark, data_dir).log())


def clean_sender_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw sender ids to cleaned ids to identify variants of the same user."""
    return log.sender_spellings(Dataset(spark, data_dir).log())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows excluded from the daily tables, with their rejection reasons."""
    quarantine = BatchTable(Warehouse.scratch(spark), "rejected_log_rows")
    return log.quarantine_rejected_rows(Dataset(spark, data_dir).log(), quarantine)


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates in the daily tables will be stale or missing after the next load."""
    dataset = Dataset(spark, data_dir)
    chat_stats, fallback_stats = load_statistics(
        dataset.log(), Warehouse.scratch(spark)
    )
    log_after_load = dataset.log().unionByName(preview_next_load(dataset))
    return log.reconcile(log_after_load, chat_stats.read(), fallback_stats.read())


def latest_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent scheduled task runs."""
    return log.get_latest_runs(Dataset(spark, data_dir).task_runs())
