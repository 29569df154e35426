"""The storage that a log load reads and writes, excluding the source exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from talkmill.tables.catalog_log import CatalogLog
from talkmill.tables.checkpoint import Checkpoint
from talkmill.tables.history import RunHistory
from talkmill.tables.log import LOG_TABLE, LogTable
from talkmill.tables.warehouse import Warehouse


@dataclass(frozen=True)
class LogStore:
    """A log table with its checkpoint and the run history."""

    log: LogTable | CatalogLog
    checkpoint: Checkpoint
    history: RunHistory

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        table: str = LOG_TABLE,
        checkpoint_folder: str | None = None,
    ) -> LogStore:
        """Open the store for `table`. By default its checkpoint is kept in the warehouse too."""
        folder = checkpoint_folder or warehouse.folder / "checkpoints" / table
        checkpoint = Checkpoint(warehouse.spark, folder)
        return cls(LogTable(warehouse, table), checkpoint, RunHistory(warehouse))

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        table: str,
        checkpoint_folder: str,
        table_format: str = "parquet",
    ) -> LogStore:
        """Open the store for a caller-owned `table`. All metadata goes to the checkpoint folder."""
        checkpoint = Checkpoint(spark, checkpoint_folder)
        log = CatalogLog(spark, table, table_format, checkpoint.folder / "appends")
        return cls(log, checkpoint, RunHistory(checkpoint.folder))

    def adopt(self, log_df: DataFrame, cutoff: str | None) -> LogStore:
        """Import all rows of an existing log into a new store, and resume from its cutoff."""
        self.log.fill_from(log_df)
        if cutoff is not None:
            self.checkpoint.save(cutoff)
        return self
