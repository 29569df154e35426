"""The log table: one row per prediction, with its chat and its final intent."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    isnull,
    lit,
    raise_error,
    when,
)

from talkmill.operators.days import LOG_DATE, log_date_in, with_log_date
from talkmill.runtime import materialized
from talkmill.schemas import (
    SchemaError,
    quoted,
    require_columns,
    require_same_type,
    with_lower_case_names,
)
from talkmill.tables.archive import ArchiveMetadata, ArchiveMove
from talkmill.tables.journal import LoadJournal
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.warehouse import (
    NULL_PARTITION,
    Warehouse,
    validate_batch_id,
    column_definitions,
)

LOG_TABLE = "processed_logs"

# Lineage columns: the load that appended a row, and the last to update it.
LOAD_ID = "load_id"
UPDATED_BY = "updated_by"
_INTERNAL_COLUMNS = (UPDATED_BY, LOAD_ID, LOG_DATE)

# The load id assigned to rows imported from an existing log.
IMPORTED = "imported"

# Each type can hold the values of those before it; double holds integers exactly up to 2**53.
_TYPE_WIDENING_ORDER = (
    "void",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "double",
    "string",
)
_SMALL_FILE_BYTES = 2**23

_logger = logging.getLogger(__name__)


class SchemaPolicy(StrEnum):
    """How to handle a batch whose set of column names differs from the table's."""

    EVOLVE = "evolve"  # add the new columns, and fill the missing ones with null
    RECREATE = "recreate"  # recreate the table from the batch
    FAIL = "fail"  # reject the batch


@dataclass(frozen=True)
class SchemaChange:
    """How a batch's column names differ from the table's, ignoring case and order."""

    added: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()

    @classmethod
    def between(cls, stored: DataFrame, batch: DataFrame) -> SchemaChange:
        return cls(
            added=tuple(name for name in batch.columns if name not in stored.columns),
            missing=tuple(name for name in stored.columns if name not in batch.columns),
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.missing)

    def __str__(self) -> str:
        return f"added columns {list(self.added)}, missing columns {list(self.missing)}"


class LogTable:
    """The log table, stored with upper-case column names and partitioned by creation date.

    Rows without a valid timestamp go to the null partition. Files are sorted by id, so a lookup of
    recent ids skips most of the data. The `journal` records which days each load wrote to. All
    read methods return lower-case column names, and fail if the table doesn't exist yet.

    Old partitions can be moved to an archive, which is another `LogTable`. Their ids still count
    as stored, and `read_history` still returns their rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = LOG_TABLE,
        journal: LoadJournal | None = None,
    ):
        self.spark = warehouse.spark
        self._table = RewritableTable(warehouse, name, LOG_DATE.upper())
        self.name = self._table.name
        self.journal = journal or LoadJournal(warehouse.folder / "journals" / name)
        self._archive = ArchiveMetadata(warehouse.folder / "archives" / name)
        if self._table.folder.has_child(f"{LOAD_ID.upper()}=*"):
            raise SchemaError(
                f"{self.name} is stored by load; adopt its rows into a new table"
            )
        if self._table.has_files() and not self.exists():
            self._create(self._table.stored_columns().drop(*_INTERNAL_COLUMNS))
        # A fully archived log has no files to infer its schema from, so use the archive's.
        if (address := self._archive.address()) and (
            archive := LogTable(*address)
        ).exists():
            self._like(archive)

    def exists(self) -> bool:
        return self._table.is_registered()

    def recover(self) -> None:
        """Complete interrupted writes, so that every stored row is visible in the catalog."""
        self._table.recover()
        self._finish_moves()

    def with_archive(self) -> list[LogTable]:
        """Return this table and its archive, if any. Both record changes in this journal."""
        self._finish_moves()
        address = self._archive.address()
        return (
            [self, LogTable(*address, self.journal)._like(self)] if address else [self]
        )

    def ids(self, load_id: str) -> DataFrame:
        """Return each stored or archived ``id``, flagged ``earlier`` if another load appended it.

        Includes rows that an interrupted attempt wrote but never registered in the catalog.
        """
        for table in self.with_archive():
            table.recover()
        return self._history().select("id", (col(LOAD_ID) != load_id).alias("earlier"))

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.read_with_lineage().drop(*_INTERNAL_COLUMNS)

    def read_by_day(self) -> DataFrame:
        """Read all stored rows with ``log_date``. Filtering on it prunes partitions."""
        return self.read_with_lineage().drop(LOAD_ID, UPDATED_BY)

    def read_history(self) -> DataFrame:
        """Like `read_by_day`, but include archived rows. Statistics are computed from this."""
        return self._history().drop(LOAD_ID, UPDATED_BY)

    def read_set_aside(self, schema_ddl: str) -> DataFrame:
        """Read old versions left by rewrites using `schema_ddl`, adding each row's ``folder``."""
        return self._table.set_aside(schema_ddl)

    def read_with_lineage(self) -> DataFrame:
        """Read all stored rows with ``log_date``, ``load_id`` and ``updated_by``."""
        return with_lower_case_names(self._table.read())

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows that one load appended, scanning only the partitions it wrote to."""
        pruned_df = self.read_with_lineage().filter(is_on(self.days_of(load_id)))
        return pruned_df.filter(col(LOAD_ID) == load_id).drop(*_INTERNAL_COLUMNS)

    def days_of(self, load_id: str) -> set[date | None]:
        """Return the days where a load appended or updated rows; None is the null partition."""
        days = self.journal.days_of(load_id)
        if days is None:
            is_from_load = (col(LOAD_ID) == load_id) | (col(UPDATED_BY) == load_id)
            df = self._history().filter(is_from_load)
            days = [
                day
                for (day,) in df.selectExpr(f"string({LOG_DATE})").distinct().collect()
            ]
        return {day and date.fromisoformat(day) for day in days}

    def fill_from(self, df: DataFrame) -> LogTable:
        """Initialize the table from existing log rows, replacing only their lineage."""
        if self.exists() and (self._table.has_files() or not self.read().isEmpty()):
            raise FileExistsError(f"{self.name} already has rows")
        self.append(df.drop(*_INTERNAL_COLUMNS) if _has_lineage(df) else df, IMPORTED)
        return self

    def append(
        self, batch: DataFrame, load_id: str, policy: SchemaPolicy = SchemaPolicy.EVOLVE
    ) -> SchemaChange:
        """Append `batch` by column name, creating the table if needed; return the schema change.

        An empty batch never alters an existing table, whatever its column names. Under any policy,
        a batch is rejected if a stored column's type can't hold the values of the batch's type.
        """
        policy = SchemaPolicy(policy)
        batch = with_lower_case_names(batch)
        validate_batch_id(load_id)
        require_columns(batch, ["id"], "log rows")
        if set(_INTERNAL_COLUMNS) & set(batch.columns):
            raise SchemaError(
                f"the column names {', '.join(_INTERNAL_COLUMNS)} are reserved"
            )
        self._create(batch)
        stored = self.read()
        require_same_type(stored, "id", batch, "id")
        batch = _cast_to_stored_types(batch, stored)

        change = SchemaChange.between(stored, batch)
        if not change:
            self._insert(batch, load_id)
            return change
        if policy is SchemaPolicy.FAIL:
            raise SchemaError(f"the batch doesn't fit {self.name}: {change}")
        # Materialize first, as the batch may be derived from the table that is about to change.
        with materialized(batch) as materialized_df:
            if not materialized_df.isEmpty():
                self._adapt(materialized_df, change, policy)
                self._insert(materialized_df, load_id)
        return change

    def rewrite(
        self, days: Collection[date | None], df: DataFrame, load_id: str
    ) -> None:
        """Replace whole `days` with `df` from `read_with_lineage`; rows must keep their day."""
        with self.journal.writing(load_id) as written_days:
            self._replace(days, df)
            written_days.update(day and day.isoformat() for day in days)

    def overwrite(
        self, days: Collection[date | None], df: DataFrame, load_id: str
    ) -> None:
        """Like `rewrite`, but retain no old files. Each of `days` must have rows in `df`."""
        with self.journal.writing(load_id) as written_days:
            self._table.overwrite(df, ["id"])
            written_days.update(day and day.isoformat() for day in days)

    def use_archive(self, warehouse: Warehouse, name: str) -> None:
        """Make the table `name` in `warehouse` this log's archive, creating it if it is missing."""
        archive = LogTable(warehouse, name)
        same_folder = str(archive._table.folder) == str(self._table.folder)
        if same_folder or archive.name.lower() == self.name.lower():
            raise ValueError(f"{self.name} can't be its own archive")
        _cast_to_stored_types(self.read(), archive._like(self).read())
        require_same_type(archive.read(), "id", self.read(), "id")
        self._archive.save_address(warehouse, name)

    def move_to_archive(self, days: Collection[date], move_id: str) -> None:
        """Append the partitions for `days` to the archive, then drop them from this table.

        An interrupted move is completed before the next write to the log or read of its history.
        """
        if not self._archive.address():
            raise ValueError(f"{self.name} has no archive")
        self.recover()
        if days:
            self._carry_out(self._archive.begin(move_id, sorted(days)))

    def compact(self, max_files: int = 8) -> int:
        """Compact partitions with over `max_files` small files; return how many were compacted.

        Streaming adds files with every micro-batch. Run this only with no concurrent writers.
        """
        self.recover()
        files = self._table.read().filter(f"_metadata.file_size < {_SMALL_FILE_BYTES}")
        per_day = (
            files.select(LOG_DATE, "_metadata.file_name")
            .distinct()
            .groupBy(LOG_DATE)
            .count()
        )
        if days := [
            day for day, _ in per_day.filter(col("count") > max_files).collect()
        ]:
            self._replace(days, self.read_with_lineage().filter(is_on(days)))
        return len(days)

    def _history(self) -> DataFrame:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(
            union_by_name, map(LogTable.read_with_lineage, self.with_archive())
        )

    def _like(self, other: LogTable) -> LogTable:
        """Return this table, creating it with the schema of `other` if it doesn't exist."""
        if not self.exists():
            self._create(other.read())
        return self

    def _finish_moves(self) -> None:
        for move in self._archive.unfinished():
            if not move.are_copied:
                LogTable(*self._archive.address())._like(self)._withdraw(move)
            self._carry_out(move)

    def _carry_out(self, move: ArchiveMove) -> None:
        if not move.are_copied:
            df = self.read_by_day().filter(log_date_in(move.days)).drop(LOG_DATE)
            LogTable(*self._archive.address()).append(df, move.move_id)
            self._archive.mark_copied(move)
        self._table.drop([day.isoformat() for day in move.days])
        self._archive.mark_done(move)

    def _withdraw(self, move: ArchiveMove) -> None:
        """Roll back any rows that an interrupted move appended to this archive."""
        self.recover()
        stored = self.read_with_lineage()
        is_from_move = col(LOAD_ID) == move.move_id
        per_day = stored.filter(log_date_in(move.days)).groupBy(LOG_DATE)
        flags = per_day.agg(bool_or(is_from_move), bool_and(is_from_move)).collect()
        self._table.drop([day.isoformat() for day, _, all_moved in flags if all_moved])
        if mixed_days := [
            day for day, any_moved, all_moved in flags if any_moved and not all_moved
        ]:
            self._replace(
                mixed_days, stored.filter(log_date_in(mixed_days) & ~is_from_move)
            )

    def _insert(self, batch: DataFrame, load_id: str) -> None:
        self._table.finish_rewrites()
        self._finish_moves()
        if "created_time" not in batch.columns:
            batch = batch.withColumn("created_time", lit(None).cast("string"))
        observation = Observation()
        df = self._table.clustered(
            with_log_date(batch).withColumn(LOAD_ID, lit(load_id))
        )
        df = df.observe(
            observation, expr(f"collect_set(nvl(string({LOG_DATE}), '')) AS days")
        )
        with self.journal.writing(load_id) as written_days:
            self._table.append(df.sortWithinPartitions(LOG_DATE, "id"))
            written_days.update(day or None for day in observation.get["days"])

    def _replace(self, days: Collection[date | None], df: DataFrame) -> None:
        sorted_df = self._table.clustered(df).sortWithinPartitions(LOG_DATE, "id")
        self._table.rewrite([str(day or NULL_PARTITION) for day in days], sorted_df)

    def _adapt(
        self, batch: DataFrame, change: SchemaChange, policy: SchemaPolicy
    ) -> None:
        _logger.warning("%s: %s; applying the policy '%s'", self.name, change, policy)
        if policy is SchemaPolicy.RECREATE:
            self._table.retire()
            self._create(batch)
        elif change.added:
            added_ddl = column_definitions(
                batch.select(*map(quoted, change.added)), str.upper
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({added_ddl})")
        # Streaming micro-batches run in their own session, which caches the old schema.
        batch.sparkSession.catalog.refreshTable(self.name)

    def _create(self, df: DataFrame) -> None:
        internal_ddl = f"{UPDATED_BY} string, {LOAD_ID} string, {LOG_DATE} date".upper()
        self._table.create(f"{column_definitions(df, str.upper)}, {internal_ddl}")


def is_on(days: Collection[date | None]) -> Column:
    """Return whether ``log_date`` is in `days`, where None matches a null date."""
    return log_date_in(list(filter(None, days))) | (
        isnull(LOG_DATE) & lit(None in days)
    )


def _has_lineage(df: DataFrame) -> bool:
    return {LOAD_ID, UPDATED_BY} <= set(map(str.lower, df.columns))


def _cast_to_stored_types(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Widen the batch's columns to the stored types, rejecting lossy casts."""
    stored_types, widened = dict(stored.dtypes), {}
    for name, batch_type in batch.dtypes:
        target_type = stored_types.get(name, batch_type)
        column = col(quoted(name))
        if target_type == batch_type:
            continue
        message = f"{name} is stored as {target_type}, which can't hold the batch's {batch_type}"
        source_type = "double" if batch_type == "float" else batch_type
        if (
            source_type not in _TYPE_WIDENING_ORDER
            or target_type
            not in _TYPE_WIDENING_ORDER[_TYPE_WIDENING_ORDER.index(source_type) :]
        ):
            raise SchemaError(f"{message}; adopt the log with a wider column to go on")
        widened[name] = column.cast(target_type)
        if (batch_type, target_type) == ("bigint", "double"):
            out_of_range = ~column.between(-(2**53), 2**53)
            widened[name] = when(out_of_range, raise_error(message)).otherwise(
                widened[name]
            )
    return batch.withColumns(widened) if widened else batch
