"""Catch up on a backlog of daily exports by replaying the scheduled load for each day."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, lit

from talkmill.operators.cleaning import parse_timestamps, add_non_blank_flags
from talkmill.plans.log_batch import (
    CHAT_TIME_COLUMNS,
    ChatScope,
    LoadOptions,
    count_totals_by_date,
)
from talkmill.plans.log_load import TASK_NAME, load_log
from talkmill.runtime import materialize, session_settings
from talkmill.schemas import EXPORT_DATE, TIME_COLUMNS
from talkmill.tables.history import SUCCESS
from talkmill.tables.log import LOAD_ID
from talkmill.tables.store import LogStore

_LOAD_PREFIX = "export-"

# A row's latest timestamp in epoch seconds, as ``timestamp_ntz`` filters aren't pushed to Parquet.
_LATEST_SECOND_COLUMN = "_latest_second"
# Data skipping works per page, and each file holds only a fraction of each date's rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}


def catch_up(
    chats: DataFrame,
    predictions: DataFrame,
    store: LogStore,
    options: LoadOptions = LoadOptions(),
) -> list[date]:
    """Run the load once per export date, in order, on the exports up to and including that date.

    Each run starts from the previous run's table and checkpoint. Dates that the history shows as
    loaded are skipped, so an interrupted catch-up resumes at its first unfinished run. Returns the
    dates that were processed.
    """
    export_dates = (
        chats.select(EXPORT_DATE).union(predictions.select(EXPORT_DATE)).distinct()
    )
    unfinished = export_dates.join(_read_finished_runs(store), EXPORT_DATE, "anti")
    pending_dates = sorted(row[EXPORT_DATE] for row in unfinished.collect())
    if not pending_dates:
        return pending_dates
    chats = _stage_typed_export(chats, CHAT_TIME_COLUMNS)
    predictions = _stage_typed_export(predictions, TIME_COLUMNS)
    totals_by_date = count_totals_by_date(chats, predictions)
    for export_date in pending_dates:
        cutoff = store.checkpoint.read()
        chat_cutoff = cutoff if ChatScope(options.chat_scope) is ChatScope.NEW else None
        totals_to_date = (
            totals
            for day, totals in totals_by_date.items()
            if day and day <= export_date
        )
        load_log(
            _select_candidate_rows(chats, export_date, chat_cutoff),
            _select_candidate_rows(predictions, export_date, cutoff),
            store,
            options,
            f"{_LOAD_PREFIX}{export_date}",
            totals=sum(totals_to_date, Counter()),
        )
    return pending_dates


def daily_run_report(store: LogStore) -> DataFrame:
    """Report the appended row counts, cutoffs and resulting log size per finished `catch_up` run.

    Rows written by other loads are counted as if they predated the first run.
    """
    baseline_count = 0
    if store.log.exists():
        stored = store.log.read_with_lineage()
        baseline_count = stored.filter(~col(LOAD_ID).startswith(_LOAD_PREFIX)).count()
    appended_count = expr("bigint(figures.written_rows)")
    return _read_finished_runs(store).select(
        EXPORT_DATE,
        appended_count.alias("appended_rows"),
        expr("bigint(figures.written_with_sender) AS appended_with_sender"),
        (
            F.sum(appended_count).over(Window.orderBy(EXPORT_DATE)) + baseline_count
        ).alias("table_rows"),
        "figures.cutoff_before",
        "figures.cutoff_after",
    )


def _stage_typed_export(export: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Materialize the export so each run's rows are spread across tasks and others can be skipped.

    Rows dated after their export date may pass many cutoffs, so they are sorted into separate pages.
    """
    typed, sort_keys = parse_timestamps(add_non_blank_flags(export)), [EXPORT_DATE]
    time_dtypes = {name: dtype for name, dtype in typed.dtypes if name in time_columns}
    if set(time_dtypes.values()) == {"timestamp_ntz"}:
        latest_time = array_max(array(*time_dtypes))
        typed = typed.withColumn(_LATEST_SECOND_COLUMN, _to_epoch_seconds(latest_time))
        sort_keys = [
            latest_time.cast("date") > col(EXPORT_DATE),
            EXPORT_DATE,
            _LATEST_SECOND_COLUMN,
        ]
    with session_settings(export.sparkSession, _SMALL_PAGE_OPTIONS):
        return materialize(typed.hint("rebalance").sortWithinPartitions(*sort_keys))


def _select_candidate_rows(
    staged: DataFrame, export_date: date, cutoff: str | None
) -> DataFrame:
    """Return rows exported up to `export_date`, pruned to a superset of those after the cutoff."""
    rows = staged.filter(col(EXPORT_DATE) <= export_date)
    if cutoff and _LATEST_SECOND_COLUMN in staged.columns:
        rows = rows.filter(
            col(_LATEST_SECOND_COLUMN)
            >= _to_epoch_seconds(lit(cutoff).cast("timestamp_ntz"))
        )
    return rows.drop(_LATEST_SECOND_COLUMN)


def _to_epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")


def _read_finished_runs(store: LogStore) -> DataFrame:
    runs = store.history.read().filter(
        f"task_name = '{TASK_NAME}' AND run_state = '{SUCCESS}' AND run_key LIKE '{_LOAD_PREFIX}%'"
    )
    export_date_sql = f"try_cast(substr(run_key, {len(_LOAD_PREFIX) + 1}) AS date)"
    return runs.selectExpr(f"{export_date_sql} AS {EXPORT_DATE}", "figures")
