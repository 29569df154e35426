"""Limit the size of the log by moving old date partitions to an archive table."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from talkmill.operators.days import LOG_DATE
from talkmill.operators.stacking import union_with_labels
from talkmill.runtime import new_id
from talkmill.schemas import quoted
from talkmill.tables.log import LOG_TABLE, LogTable
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse

TASK_NAME = "log_archive"
ARCHIVE_TABLE = f"{LOG_TABLE}_archive"


@dataclass(frozen=True)
class ArchiveReport:
    """Metrics for one archive run: days and rows moved, and rows remaining in the log."""

    first_day_to_keep: date
    moved_days: int
    moved_rows: int
    kept_rows: int


def archive_old_days(
    store: LogStore,
    first_day_to_keep: date,
    warehouse: Warehouse,
    table: str = ARCHIVE_TABLE,
) -> ArchiveReport:
    """Move rows dated before `first_day_to_keep` to `table` unchanged, skipping null dates.

    `warehouse` may differ from the log's, for example to use cheaper storage. The archive is
    registered with the log, so later loads deduplicate against archived ids and statistics include
    archived rows. Late-arriving rows stay in the log until the next run. If a run is interrupted,
    the next job completes the move first, so no rows are lost or duplicated.
    """
    move_id = new_id("archive")
    with store.history.attempt(TASK_NAME, move_id) as metrics:
        store.log.use_archive(warehouse, table)
        store.log.recover()
        rows_per_day = dict(store.log.read_by_day().groupBy(LOG_DATE).count().collect())
        to_archive = {
            day: count
            for day, count in rows_per_day.items()
            if day and day < first_day_to_keep
        }
        moved_rows = sum(to_archive.values())
        total_rows = sum(rows_per_day.values())
        report = ArchiveReport(
            first_day_to_keep, len(to_archive), moved_rows, total_rows - moved_rows
        )
        metrics.update(asdict(report))
        store.log.move_to_archive(to_archive, move_id)
    return report


def read_log_with_archive(log: LogTable) -> DataFrame:
    """Union the log and its archive, with ``stored_in`` set to ``log`` or ``archive``."""
    tables = zip(("log", "archive"), log.with_archive())
    df = union_with_labels(
        "stored_in", {label: table.read() for label, table in tables}
    )
    return df.select(*map(quoted, df.drop("stored_in").columns), "stored_in")
