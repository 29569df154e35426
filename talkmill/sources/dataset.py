"""Read the assistant's tables from a data directory, one ``<name>.parquet`` file or folder each."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from talkmill import schemas
from talkmill.tables.checkpoint import get_max_cutoff

# Default run date for queries over a data directory, fixed so that results are reproducible.
RUN_DATE = date(2024, 4, 29)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a data directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def chats(self) -> DataFrame:
        """Read the raw export of user messages."""
        return self._read("chat_logs", schemas.CHAT_EXPORT_SCHEMA)

    def predictions(self) -> DataFrame:
        """Read the raw export of the bot's predictions."""
        return self._read("bot_predictions", schemas.PREDICTION_EXPORT_SCHEMA)

    def log(self) -> DataFrame:
        """Read the log table written by previous loads."""
        return self._read("processed_logs", schemas.LOG_SCHEMA)

    def workbook_files(self) -> DataFrame:
        """Read the spreadsheet exports, one file per row."""
        return self._read("export_workbooks", schemas.WORKBOOK_FILES_SCHEMA)

    def console_lines(self) -> DataFrame:
        """Read the raw query console output containing daily statistics."""
        return self._read("stat_lines", schemas.CONSOLE_LINES_SCHEMA)

    def task_runs(self) -> DataFrame:
        """Read the run history of the scheduled tasks."""
        return self._read("task_runs", schemas.TASK_RUNS_SCHEMA)

    def cutoff(self) -> str | None:
        """Return the log's high-water mark from the saved checkpoint versions."""
        return get_max_cutoff(
            self._read("load_checkpoints", schemas.CHECKPOINT_VERSIONS_SCHEMA)
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
