"""Crash-safe partition rewrites for tables that can't be recomputed."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from talkmill.paths import OwnedFolder, SharedPath
from talkmill.runtime import materialized, new_id, session_settings
from talkmill.schemas import quoted
from talkmill.tables.warehouse import (
    FILE_FORMATS,
    WRITE_SETTINGS,
    Table,
    Warehouse,
    validate_name,
)

# Folder moves and catalog calls are I/O-bound.
_MAX_PARALLEL_SWAPS = 16


class RewritableTable(Table):
    """A table whose partitions can be swapped without an interruption leaving rows missing.

    On plain files, Spark's built-in overwrite deletes a partition before its replacement is in
    place. Here the catalog is only pointed at the replacement once it is complete in its own
    folder under ``<name>_versions``. `recover` completes interrupted swaps.

    Replaced folders move to ``_superseded`` in the warehouse, where they allow a rollback until
    their owner expires them. Use `overwrite` when old versions must not be retained.
    """

    def __init__(self, warehouse: Warehouse, name: str, partition: str):
        super().__init__(warehouse, name, partition)
        self._versions = warehouse.folder / f"{name}_versions"
        self._rewrites = warehouse.folder / "_rewrites" / name
        self._superseded = warehouse.folder / "_superseded" / name

    def has_files(self) -> bool:
        return super().has_files() or self._versions.has_child("*/*")

    def stored_columns(self) -> DataFrame:
        """Return an empty DataFrame with the files' merged schema, to re-register the table."""
        folders = [
            str(folder) for folder in (self._versions, self.folder) if folder.exists()
        ]
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        return reader.load(folders, self.table_format).limit(0)

    def rewrite(self, values: Collection[str], df: DataFrame) -> None:
        """Replace partitions `values` with `df`, which needs all columns and no other partition."""
        if not self.is_plain_files:
            with materialized(df) as materialized_df:
                self.replace_partitions(materialized_df)
            return
        rewrite_id = new_id("rewrite")
        columns = [f"{name} AS {name}" for name in map(quoted, self.read().columns)]
        writer = df.selectExpr(*columns).write.partitionBy(self.partition)
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer.save(str(self._rewrites / rewrite_id), self.table_format)
        self._publish(rewrite_id, values)

    def drop(self, values: Collection[str]) -> None:
        """Drop the partitions with the given non-null `values`."""
        if self.is_plain_files:
            self._publish(new_id("rewrite"), values)
        elif values:
            literals = ", ".join(map(_to_sql_literal, values))
            self.spark.sql(
                f"DELETE FROM {self.name} WHERE {self.partition} IN ({literals})"
            )

    def overwrite(self, df: DataFrame, sort_by: Collection[str] = ()) -> None:
        """Replace the partitions in `df`, which may come from this table, keeping no old version.

        Runs Spark's built-in overwrite from a complete staged copy of the new rows. If it is
        interrupted, a partition may be missing until `recover` retries it from that copy.
        """
        staging_dir = OwnedFolder(self._rewrites / new_id("overwrite"))
        sorted_df = self.clustered(df).sortWithinPartitions(self.partition, *sort_by)
        sorted_df.write.parquet(str(staging_dir / "rows"))
        marker = self._rewrites / f"{staging_dir.name}.overwriting"
        marker.publish_text("\n".join(sort_by))
        self._overwrite_from(staging_dir, marker)
        staging_dir.remove()

    def set_aside(self, schema_ddl: str) -> DataFrame:
        """Read superseded or unpublished files using `schema_ddl`, adding each row's ``folder``."""
        roots = [
            str(root)
            for root in (self._superseded, self._rewrites)
            if root.has_child("*/*")
        ]
        if not (roots and self.is_plain_files):
            return self.spark.createDataFrame([], f"{schema_ddl}, folder string")
        reader = self.spark.read.schema(schema_ddl).option("recursiveFileLookup", True)
        folder_pattern = r"^.*/_(superseded|rewrites)/[^/]+/[^/]+"
        folder = regexp_extract("_metadata.file_path", folder_pattern, 0)
        dfs_by_format = (
            reader.load(roots, fmt, pathGlobFilter=f"*.{fmt}").withColumn(
                "folder", folder
            )
            for fmt in FILE_FORMATS
        )
        return reduce(DataFrame.union, dfs_by_format)

    def recover(self) -> None:
        unregistered_values = self.unregistered(self._versions)
        super().recover()
        for value in unregistered_values:
            for folder in (self._versions / self._folder_name(value)).children():
                self._point_at(value, folder)
        self.finish_rewrites()

    def finish_rewrites(self) -> None:
        """Apply all published rewrites, resuming any that were interrupted."""
        for pending in self._rewrites.children("*.pending"):
            rewrite_id = pending.name.removesuffix(".pending")
            with ThreadPoolExecutor(_MAX_PARALLEL_SWAPS) as pool:
                list(
                    pool.map(
                        partial(self._switch, rewrite_id),
                        pending.read_text().splitlines(),
                    )
                )
            pending.move_to(self._rewrites / rewrite_id / pending.name)
        for marker in self._rewrites.children("*.overwriting"):
            staging_dir = self._rewrites / marker.name.removesuffix(".overwriting")
            self._overwrite_from(staging_dir, marker)
            staging_dir.move_to(self._superseded / staging_dir.name)

    def retire(self) -> None:
        """Drop or rename the table so that it can be recreated, keeping its data as a backup."""
        backup_id = new_id("retired")
        if not self.is_plain_files:
            suffix = backup_id.replace("-", "_")
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self.name}_{suffix}")
            return
        self.spark.sql(f"DROP TABLE {self.name}")
        for folder in (self.folder, self._versions):
            if folder.exists():
                folder.move_to(self._superseded / backup_id / folder.name)

    def _publish(self, rewrite_id: str, values: Collection[str]) -> None:
        (self._rewrites / f"{rewrite_id}.pending").publish_text("\n".join(values))
        self.finish_rewrites()

    def _overwrite_from(self, staging_dir: SharedPath, marker: SharedPath) -> None:
        df = self.spark.read.parquet(str(staging_dir / "rows"))
        sort_by = marker.read_text().splitlines()
        self.replace_partitions(df.sortWithinPartitions(self.partition, *sort_by))
        marker.move_to(staging_dir / marker.name)

    def _switch(self, rewrite_id: str, value: str) -> None:
        name = self._folder_name(value)
        staged = self._rewrites / rewrite_id / name
        current = self._versions / name / rewrite_id
        if staged.exists():
            staged.move_to(current)
        if current.exists():
            self._point_at(value, current)
            replaced = [
                old
                for old in (self._versions / name).children()
                if old.name != rewrite_id
            ]
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._spec(value)}"
            )
            replaced = [self._versions / name]
        for old in (self.folder / name, *replaced):
            if old.exists():
                old.move_to(self._superseded / rewrite_id / name / old.name)

    def _point_at(self, value: str, folder: SharedPath) -> None:
        spec = self._spec(value)
        sql_args = {"folder": str(folder)}
        for clause in (f"ADD IF NOT EXISTS {spec}", f"{spec} SET"):
            self.spark.sql(
                f"ALTER TABLE {self.name} {clause} LOCATION :folder", sql_args
            )

    def _folder_name(self, value: str) -> str:
        return f"{self.partition}={value}"

    def _spec(self, value: str) -> str:
        return f"PARTITION ({self.partition} = {_to_sql_literal(value)})"


def _to_sql_literal(value: str) -> str:
    return "'" + validate_name(value, r"[\w.-]+") + "'"
