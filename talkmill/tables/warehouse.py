"""A catalog namespace with its folder, and the partitioned tables in it."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from talkmill.paths import SharedPath
from talkmill.runtime import create_scratch_folder, session_settings
from talkmill.schemas import quoted

WRITE_SETTINGS = {
    # An overwrite replaces only the partitions that it has rows for.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Per-file overhead dominates for small partitions, so avoid coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
# Hadoop's committer commits all finished tasks that it finds under this attempt id, which Spark
# leaves at 0. Without a unique id, a write would also commit the leftover output of a killed job.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"

# Formats whose tables are folders of plain files. Other formats are managed by their catalog.
FILE_FORMATS = ("parquet", "orc")
# Represents a null partition value in folder names and the catalog.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

QUALIFIED_NAME_PATTERN = r"\w+(\.\w+)*"


def validate_name(name: str, pattern: str = r"\w+") -> str:
    """Return `name` if it is safe to use in SQL and as a folder name."""
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"{name!r} must match {pattern}")
    return name


def validate_batch_id(batch_id: str) -> str:
    """Return `batch_id` if it is safe to use as a file or folder name."""
    return validate_name(batch_id, r"[A-Za-z0-9][\w.-]*")


class Warehouse:
    """A namespace, such as ``logs`` or ``catalog.logs``, and a folder for its tables and state.

    The namespace is created if it is missing. Tables in one of the `FILE_FORMATS` are external and
    stored in the folder, so a session without a persistent metastore can recover them from their
    files. With any other `table_format`, tables are catalog-managed and rely on its transactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        folder: str,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.namespace = validate_name(namespace, QUALIFIED_NAME_PATTERN)
        self.table_format = validate_name(table_format, QUALIFIED_NAME_PATTERN)
        self.folder = SharedPath(spark, folder).absolute()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :folder",
            args={"folder": str(self.folder)},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, deleted on application exit."""
        return cls(
            spark,
            f"talkmill_{uuid.uuid4().hex}",
            str(create_scratch_folder(spark, "warehouse")),
        )

    def publish(self, name: str, query: str) -> str:
        """Expose `query` as a view for SQL clients, and return the view's qualified name."""
        view = f"{self.namespace}.{validate_name(name)}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
        return view


class Table:
    """A table with one partition column. It expects one writer at a time."""

    def __init__(self, warehouse: Warehouse, name: str, partition: str):
        self.spark = warehouse.spark
        self.name = f"{warehouse.namespace}.{validate_name(name)}"
        self.folder = warehouse.folder / name
        self.partition = partition
        self.table_format = warehouse.table_format
        self.is_plain_files = self.table_format.lower() in FILE_FORMATS

    def is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def has_files(self) -> bool:
        """Return whether the table has partition folders, registered in the catalog or not."""
        return self.is_plain_files and self.folder.has_child(f"{self.partition}=*")

    def partitions(self) -> list[str]:
        """List the partition values registered in the catalog, formatted as in folder names."""
        if not self.is_plain_files:
            value_expr = f"nvl(string({self.partition}), '{NULL_PARTITION}')"
            return sorted(
                row[0]
                for row in self.read().selectExpr(value_expr).distinct().collect()
            )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(row[0].partition("=")[2] for row in partition_rows)

    def create(
        self, schema_ddl: str, *, bucket_by: str | None = None, buckets: int = 3
    ) -> Self:
        """Create the table unless it exists, registering any partitions already in its folder."""
        if self.is_registered():
            return self
        clauses = (
            f"CLUSTERED BY ({bucket_by}) INTO {buckets:d} BUCKETS" if bucket_by else ""
        )
        if self.is_plain_files:
            self.folder.make_folder()
            clauses += " LOCATION :folder"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING {self.table_format}
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({self.partition}) {clauses}""",
            args={"folder": str(self.folder)},
        )
        if self.has_files():
            self.recover()
        return self

    def recover(self) -> None:
        """Register partitions that an interrupted job wrote but never added to the catalog."""
        if self.unregistered(self.folder):
            self.spark.catalog.recoverPartitions(self.name)

    def unregistered(self, folder: SharedPath) -> set[str]:
        """Return the partitions that have a subfolder in `folder` but aren't in the catalog."""
        partition_dirs = (
            folder.children(f"{self.partition}=*") if self.is_plain_files else []
        )
        values = {child.name.partition("=")[2] for child in partition_dirs}
        return values and values - set(self.partitions())

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are included."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append `df` by column name; missing columns are filled with null."""
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that occur in `df`."""
        self._insert(df, overwrite=True)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that each partition gets few files; large partitions are split."""
        return df.hint("rebalance", self.partition)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        insert_by_name(
            df, self.name, self.spark.table(self.name).columns, overwrite=overwrite
        )


def insert_by_name(
    df: DataFrame, table: str, columns: Sequence[str], *, overwrite: bool = False
) -> None:
    """Insert `df` into a table with the given `columns`, filling missing ones with null."""
    input_columns = {name.lower() for name in df.columns}
    select_exprs = [
        quoted(name) if name.lower() in input_columns else f"NULL AS {quoted(name)}"
        for name in columns
    ]
    settings = WRITE_SETTINGS | {_ATTEMPT_ID_KEY: str(secrets.randbits(31))}
    with session_settings(df.sparkSession, settings):
        df.selectExpr(*select_exprs).write.insertInto(table, overwrite=overwrite)


def write_partitioned(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    partition: str,
    sort_by: Sequence[str] = (),
) -> Table:
    """Write `df` partitioned by `partition`, overwriting only the partitions that it contains.

    Each file is sorted by the `sort_by` columns, so that filters on them can skip most of it.
    """
    table = Table(warehouse, name, partition).create(column_definitions(df))
    table.replace_partitions(
        table.clustered(df).sortWithinPartitions(partition, *sort_by)
    )
    return table


def column_definitions(df: DataFrame, rename: Callable[[str], str] = str) -> str:
    """Return the column names and types of `df` as DDL for ``CREATE TABLE``."""
    return ", ".join(f"{quoted(rename(name))} {dtype}" for name, dtype in df.dtypes)


def build_merge_query(
    source: str, keys: Sequence[str], aggregates: Mapping[str, str]
) -> str:
    """Build SQL that groups `source` by `keys`; `aggregates` maps columns to their expressions."""
    agg_exprs = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    return f"SELECT {', '.join(keys)}, {agg_exprs} FROM {source} GROUP BY {', '.join(keys)}"
