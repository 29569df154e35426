"""Jobs that keep the daily statistics in sync with the log. All of them are safe to rerun."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, date_sub

from talkmill.operators.days import (
    LOG_DATE,
    collect_distinct_days,
    log_date_in,
    filter_by_days,
)
from talkmill.runtime import materialize, new_id
from talkmill.sources import console_lines
from talkmill.tables.batches import BatchTable
from talkmill.tables.history import FAILED, SUCCESS, RunHistory
from talkmill.tables.log import LogTable
from talkmill.tables.stats import (
    CHAT_STATS,
    FALLBACK_STATS,
    ChatStats,
    DailyStats,
    FallbackStats,
)
from talkmill.tables.warehouse import Warehouse

TASK_NAME = "gold_load"

_logger = logging.getLogger(__name__)


def refresh(
    stats: DailyStats, log: DataFrame, days: Collection[date] | None = None
) -> dict[str, int]:
    """Recompute `days`, or all days of the log, in one table; warn if any rows are skipped."""
    skipped_counts = stats.refresh(log, days)
    if nonzero_counts := {
        reason: count for reason, count in skipped_counts.items() if count
    }:
        _logger.warning("%s left out log rows: %s", stats.name, nonzero_counts)
    return skipped_counts


def load_statistics(
    log: DataFrame,
    warehouse: Warehouse,
    chat_table: str = CHAT_STATS,
    fallback_table: str = FALLBACK_STATS,
    *,
    bucketed: bool = False,
) -> tuple[ChatStats, FallbackStats]:
    """Populate both daily tables from the full log, creating them if they don't exist."""
    with RunHistory(warehouse).attempt(TASK_NAME, new_id("all")) as metrics:
        chat_stats = ChatStats(warehouse, chat_table)
        fallback_stats = FallbackStats(warehouse, fallback_table, bucketed=bucketed)
        metrics.update(refresh(chat_stats, log))
        metrics.update(refresh(fallback_stats, log))
    return chat_stats, fallback_stats


def refresh_new_loads(
    tables: Sequence[DailyStats], log: LogTable, history: RunHistory
) -> list[str]:
    """Recompute the days affected by loads not yet reflected in `tables`; return their load ids.

    Each table tracks its position in the log's journal, so this also completes a run that was
    interrupted between its load and its statistics refresh. Only the affected partitions are read,
    and the cost doesn't depend on the length of the history.
    """
    position = min(stats.counts.journal_position() for stats in tables)
    journal_entries = log.journal.loads_from(position)
    load_ids = list(dict.fromkeys(journal_entries))
    if load_ids:
        with history.attempt(TASK_NAME, new_id("new")) as metrics:
            # If the last write hasn't recorded its days, it may still be running; leave it pending.
            next_position = (
                position
                + len(journal_entries)
                - (log.journal.days_of(journal_entries[-1]) is None)
            )
            log.recover()
            days = _get_affected_days(log, load_ids) if position else None
            for stats in tables:
                if days != []:
                    metrics.update(refresh(stats, log.read_history(), days))
                stats.counts.save_journal_position(next_position)
    return load_ids


def refresh_affected_days(stats: DailyStats, log: LogTable, load_id: str) -> list[date]:
    """Recompute the days in which a merge inserted or updated rows, and return those days.

    The log records the affected days, so an interrupted refresh can be completed later.
    """
    if days := _get_affected_days(log, [load_id]):
        refresh(stats, log.read_history(), days)
    return days


def refresh_yesterday(
    stats: DailyStats, log: DataFrame, history: RunHistory, run_date: date | None = None
) -> date:
    """Run the nightly task: recompute the day before `run_date`, which defaults to today."""
    run_date = run_date or date.today()
    yesterday = run_date - timedelta(days=1)
    with history.attempt(stats.task_name, run_date.isoformat()) as metrics:
        metrics.update(refresh(stats, log, [yesterday]), log_date=yesterday)
    return yesterday


def summarise_nightly_runs(task_runs: DataFrame, task_name: str) -> DataFrame:
    """Aggregate a nightly task's runs by log date into ``covered`` (any success) and ``failed_runs``.

    A run processes the day before its run date. The run date comes from ``run_key`` if that holds
    a date, and otherwise from the run's creation time.
    """
    run_date = col("create_time").cast("date")
    if "run_key" in task_runs.columns:
        run_date = coalesce(col("run_key").try_cast("date"), run_date)
    return (
        task_runs.filter(col("task_name") == task_name)
        .groupBy(date_sub(run_date, 1).alias(LOG_DATE))
        .agg(
            bool_or(col("run_state") == SUCCESS).alias("covered"),
            count_if(col("run_state") == FAILED).alias("failed_runs"),
        )
    )


def backfill_missed_days(
    stats: DailyStats,
    log: DataFrame,
    task_runs: DataFrame,
    run_date: date | None = None,
) -> DataFrame:
    """Backfill the days before `run_date` that have no successful run of the table's nightly task.

    Returns the stored rows for those days, each with that day's ``failed_runs`` count.
    """
    run_summary = summarise_nightly_runs(task_runs, stats.task_name)
    covered_days = collect_distinct_days(run_summary.filter("covered"))
    is_past = col(LOG_DATE) < (run_date or date.today())
    refresh(stats, filter_by_days(log, covered_days, invert=True).filter(is_past))
    backfilled = stats.read().filter(is_past & ~log_date_in(covered_days))
    return backfilled.join(run_summary.drop("covered"), LOG_DATE, "left").fillna(
        0, "failed_runs"
    )


def load_console_lines(
    lines: DataFrame, stats: FallbackStats, quarantine: BatchTable, batch_id: str
) -> DataFrame:
    """Add counts parsed from console output to the fallback table, once per `batch_id`.

    Invalid lines are written to `quarantine` with the reason. Returns the aggregated counts.
    """
    aggregated = materialize(console_lines.aggregate_lines(lines))
    quarantine.write(console_lines.get_rejected_lines(aggregated), batch_id)
    totals = console_lines.aggregate_valid_lines(aggregated)
    stats.counts.add(totals, batch_id)
    return totals


def _get_affected_days(log: LogTable, load_ids: Sequence[str]) -> list[date]:
    return sorted({day for load_id in load_ids for day in log.days_of(load_id) if day})
