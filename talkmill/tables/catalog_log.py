"""A caller-owned log table in any catalog, format and layout."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from talkmill.paths import OwnedFolder, SharedPath
from talkmill.runtime import materialized, new_id
from talkmill.schemas import SchemaError, quoted, require_columns, with_lower_case_names
from talkmill.tables.log import SchemaChange, SchemaPolicy
from talkmill.tables.warehouse import (
    QUALIFIED_NAME_PATTERN,
    validate_name,
    column_definitions,
    insert_by_name,
)

# Formats that commit a partition's files before registering the partition in the catalog.
_FILE_BASED_FORMATS = ("parquet", "orc", "avro", "json", "csv", "hive")
_NARROW_INTEGERS = ("tinyint", "smallint", "int")


class CatalogLog:
    """Append-only access to the table ``[catalog.]namespace.table``.

    An existing table keeps its location, format, schema and partitioning; a missing one is created
    in `table_format`. Rows carry no load ID, so each append first records its IDs in a write-ahead
    log (WAL) under `wal_folder`. Retries can read them there until `settle` is called.
    """

    def __init__(
        self, spark: SparkSession, name: str, table_format: str, wal_folder: SharedPath
    ):
        self.spark = spark
        self.name = validate_name(name, QUALIFIED_NAME_PATTERN)
        self._new_format = validate_name(table_format, QUALIFIED_NAME_PATTERN)
        self._unsettled = wal_folder / "unsettled"
        self._settled = wal_folder / "settled"
        self._own_notes: list[OwnedFolder] = []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, with column names in lowercase."""
        self.spark.catalog.refreshTable(self.name)
        return with_lower_case_names(self.spark.table(self.name))

    def table_format(self) -> str | None:
        """Return the table format reported by the catalog, in lowercase."""
        provider = self._described("EXTENDED").get("Provider")
        return provider and provider.lower()

    def ids(self, load_id: str) -> DataFrame:
        """Return each stored ``id``, flagged ``earlier`` if it predates all interrupted attempts.

        Interrupted attempts are treated as part of the current load, regardless of `load_id`.
        """
        was_interrupted = self._unsettled.has_child("*/*/*.parquet")
        if was_interrupted:
            self._register_partitions()
        table_df = self.read()
        require_columns(table_df, ["id"], f"the rows of {self.name}")
        needs_upcast = dict(table_df.dtypes)["id"] in _NARROW_INTEGERS
        ids_df = table_df.selectExpr("bigint(id) AS id" if needs_upcast else "id")
        if not was_interrupted:
            return ids_df.withColumn("earlier", lit(True))
        wal_df = self.spark.read.parquet(str(self._unsettled), recursiveFileLookup=True)
        pending_ids_df = wal_df.selectExpr("id AS noted_id", "true AS noted").distinct()
        joined_df = ids_df.distinct().join(
            pending_ids_df, expr("id <=> noted_id"), "left"
        )
        return joined_df.selectExpr("id", "noted IS NULL AS earlier")

    def append(
        self,
        batch_df: DataFrame,
        load_id: str,
        policy: SchemaPolicy = SchemaPolicy.EVOLVE,
    ) -> SchemaChange:
        """Append `batch_df` by column name and return how its column names differ from the table's.

        Columns missing from the batch are filled with null. The whole batch is rejected if any
        non-null value has no target column or can't be cast losslessly to that column's type. The
        ``fail`` policy rejects any difference in column names.
        """
        policy = SchemaPolicy(policy)
        batch_df = with_lower_case_names(batch_df)
        if policy is SchemaPolicy.RECREATE:
            raise ValueError(f"only its owner may recreate {self.name}")
        self._create(batch_df)
        change = SchemaChange.between(self.read(), batch_df)
        if change and policy is SchemaPolicy.FAIL:
            raise SchemaError(f"the batch doesn't fit {self.name}: {change}")
        with materialized(batch_df) as df:
            if not df.isEmpty():
                conformed_df = self._fitted(df)
                self._own_notes.append(OwnedFolder(self._unsettled / new_id(load_id)))
                df.select("id").write.parquet(str(self._own_notes[-1] / "ids"))
                insert_by_name(
                    self._clustered(conformed_df), self.name, self.read().columns
                )
        return change

    def settle(self) -> None:
        """Clear pending WAL entries. Call once the checkpoint has advanced past their rows."""
        while self._own_notes:
            self._own_notes.pop().remove()
        for entry in self._unsettled.children():
            entry.move_to(self._settled / entry.name)

    def _create(self, batch_df: DataFrame) -> None:
        if self.exists():
            return
        if namespace := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        columns = column_definitions(batch_df, str.upper)
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING {self._new_format}")

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's types, first checking in one pass that no cast is lossy."""
        # Only DESCRIBE TABLE reports varchar lengths.
        target_types = {
            name.lower(): dtype for name, dtype in self._described().items()
        }
        lossy_count_exprs = [
            count_if(_is_lossy_cast(name, dtype, target_types.get(name))).alias(name)
            for name, dtype in df.dtypes
            if target_types.get(name) != dtype
        ]
        lossy_counts = (
            df.agg(*lossy_count_exprs).first().asDict() if lossy_count_exprs else {}
        )
        errors = [
            f"{count} values of {name} ({target_types.get(name, 'no such column')})"
            for name, count in lossy_counts.items()
            if count
        ]
        if errors:
            raise SchemaError(f"{self.name} can't hold {', '.join(errors)}")
        fields = (field for field in self.read().schema if field.name in df.columns)
        return df.select(
            *(col(quoted(field.name)).cast(field.dataType) for field in fields)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        keys = [
            col(quoted(name))
            for name in self._partition_columns()
            if name in df.columns
        ]
        return df.hint("rebalance", *keys) if keys else df

    def _register_partitions(self) -> None:
        if self._partition_columns() and self.table_format() in _FILE_BASED_FORMATS:
            self.spark.catalog.recoverPartitions(self.name)

    def _partition_columns(self) -> list[str]:
        columns = self.spark.catalog.listColumns(self.name)
        return [column.name.lower() for column in columns if column.isPartition]

    def _described(self, modifier: str = "") -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE {modifier} {self.name}").collect()
        return {row.col_name: row.data_type for row in rows}


def _is_lossy_cast(name: str, source_type: str, target_type: str | None) -> Column:
    """Check whether storing column `name` as `target_type` would lose or alter its value."""
    value = col(quoted(name))
    if target_type is None:
        return value.isNotNull()
    if char_match := re.fullmatch(r"(var)?char\((\d+)\)", target_type):
        length = F.length(value.cast("string"))
        limit = int(char_match[2])
        return length > limit if char_match[1] else length != limit
    return ~value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
