"""Handle user erasure requests: remove sender ids and message text, but preserve message counts."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from talkmill.operators.days import LOG_DATE
from talkmill.operators.listed_users import IS_LISTED, ListedUsers
from talkmill.runtime import new_id
from talkmill.tables.log import UPDATED_BY, LogTable, is_on
from talkmill.tables.stats import ChatStats
from talkmill.tables.store import LogStore

TASK_NAME = "erase_users"

ERASED_COLUMNS = ("sender_id", "message_text")


class OldVersionsRemainError(RuntimeError):
    """Raised after erasure if backup `folders` from earlier runs still contain listed users."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"to complete the erasure, remove the old versions {', '.join(folders)}"
        )
        self.folders = folders


@dataclass(frozen=True)
class ErasureReport:
    """Metrics for one erasure run. Contains no user identifiers."""

    erasure_id: str
    listed_users: int
    erased_rows: int
    days_of_user_sets: int


def erase_users(
    users: DataFrame,
    store: LogStore,
    chat_stats: ChatStats,
    erasure_id: str | None = None,
) -> ErasureReport:
    """Erase the senders in `users` from the log, its archive and the daily user sets.

    Senders are matched after stripping quotes and padding. Their rows are retained with
    `ERASED_COLUMNS` set to null, so later loads don't re-append the same row ids. Only affected
    days are rewritten, and no backup of them is kept. An interrupted run is safe to retry.

    Backups from earlier runs must be removed by their owner. If any still contains a listed user,
    the run erases the users from the tables and then raises `OldVersionsRemainError`.
    """
    erasure_id = erasure_id or new_id("erasure")
    with store.history.attempt(TASK_NAME, erasure_id) as metrics:
        listed_users = ListedUsers(users)
        user_set_days = chat_stats.erase(listed_users)
        tables = store.log.with_archive() if store.log.exists() else []
        erased_rows = sum(
            _erase_rows(table, listed_users, erasure_id) for table in tables
        )
        report = ErasureReport(
            erasure_id, listed_users.count, erased_rows, len(user_set_days)
        )
        metrics.update(asdict(report))
        backups = (table.read_set_aside("sender_id string") for table in tables)
        if folders := [
            name for df in backups for name in listed_users.rows_per(df, "folder")
        ]:
            raise OldVersionsRemainError(sorted(folders))
    return report


def _erase_rows(table: LogTable, listed_users: ListedUsers, erasure_id: str) -> int:
    table.recover()
    stored = table.read_with_lineage()
    rows_per_day = (
        listed_users.rows_per(stored, LOG_DATE) if "sender_id" in stored.columns else {}
    )
    if rows_per_day:
        replacements = dict.fromkeys(ERASED_COLUMNS) | {UPDATED_BY: erasure_id}
        updates = {
            name: when(col(IS_LISTED), value).otherwise(col(name))
            for name, value in replacements.items()
            if name in stored.columns
        }
        redacted = listed_users.marked(stored.filter(is_on(rows_per_day))).withColumns(
            updates
        )
        table.overwrite(rows_per_day, redacted.drop(IS_LISTED), erasure_id)
    return sum(rows_per_day.values())
