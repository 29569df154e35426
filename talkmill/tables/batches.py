"""Tables with idempotent batch writes."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from talkmill.schemas import parse_field_types
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.warehouse import (
    Warehouse,
    validate_batch_id,
    column_definitions,
    build_merge_query,
)

BATCH_ID = "batch_id"


class BatchTable:
    """A table partitioned by batch ID. Each write overwrites its partition, so retries are safe.

    If `columns` is omitted, the schema is inferred from the first batch.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str | None = None):
        self.table = RewritableTable(warehouse, name, BATCH_ID)
        if columns:
            self._create(columns)

    def create_for(self, df: DataFrame) -> None:
        """Create the table with the schema of `df` if it doesn't exist."""
        self._create(column_definitions(df))

    def write(self, df: DataFrame, batch_id: str) -> None:
        self.create_for(df)
        self.table.replace_partitions(
            df.withColumn(BATCH_ID, lit(validate_batch_id(batch_id)))
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._all().drop(BATCH_ID)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read one batch, pruning all other partitions."""
        return self._all().filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def read_without(self, batch_id: str) -> DataFrame:
        """Read all batches except `batch_id`, so a retry doesn't see its own earlier output."""
        return self._all().filter(F.col(BATCH_ID) != batch_id).drop(BATCH_ID)

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> int:
        """Compact finalized batches into one to keep reads fast, and return their count.

        Run only while no stream is writing to the table. Batch IDs have the form
        ``<series>-<sequence number>``. The latest batch of each series is skipped because a
        restarted stream may replay it.
        """
        if not self.table.is_plain_files:
            raise ValueError(f"compact {self.table.name} with the tools of its format")
        if not (self.table.is_registered() or self.table.has_files()):
            return 0
        if not self.table.is_registered():
            self.create_for(self.table.stored_columns())
        self.table.recover()
        batch_ids = self.table.partitions()
        latest_by_series = {
            batch_id.rpartition("-")[0]: batch_id for batch_id in batch_ids
        }
        finalized_ids = sorted(set(batch_ids) - set(latest_by_series.values()))
        if len(finalized_ids) > 1:
            df = self.table.read().filter(F.col(BATCH_ID).isin(finalized_ids))
            self.table.rewrite(
                finalized_ids, merge_fn(df).withColumn(BATCH_ID, lit(finalized_ids[0]))
            )
        return len(finalized_ids)

    def _all(self) -> DataFrame:
        """Finish any interrupted compaction before reading, as it moves rows between partitions."""
        self.table.finish_rewrites()
        return self.table.read()

    def _create(self, columns: str) -> None:
        self.table.create(f"{columns}, {BATCH_ID} string")


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost depends only on the batch size.

    Rewriting Parquet in place would scale with the table size. Instead, each batch writes its rows
    to the table ``<name>_changes``, and the view ``<name>`` merges them by key.

    `merge_exprs` maps each non-key column to its aggregate expression, which must be associative.
    Keys whose merged row fails the `keep` predicate are treated as deleted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        merge_exprs: Mapping[str, str],
        keep: str = "true",
    ):
        self.changes = BatchTable(warehouse, f"{name}_changes", columns)
        field_types = parse_field_types(columns)
        self._keys = [col for col in field_types if col not in merge_exprs]
        self._merges = {
            col: merge_exprs[col] for col in field_types if col in merge_exprs
        }
        self._keep = keep
        merge_query = build_merge_query(
            self.changes.table.name, self._keys, self._merges
        )
        warehouse.publish(name, f"SELECT * FROM ({merge_query}) WHERE {keep}")

    def read(self) -> DataFrame:
        return self.merged(self.changes.read())

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert `df` by key. Retrying a batch overwrites its previous attempt."""
        self.changes.write(self.merged(df), batch_id)

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key with the table's merge expressions and filter."""
        aggregates = (F.expr(expr).alias(name) for name, expr in self._merges.items())
        return df.groupBy(*self._keys).agg(*aggregates).filter(self._keep)

    def compact(self) -> int:
        """Run `BatchTable.compact`, merging the compacted batches to one row per key."""
        return self.changes.compact(self.merged)
