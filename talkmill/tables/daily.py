"""Tables of additive counts by day and key."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, split

from talkmill.operators.days import LOG_DATE, log_date_in
from talkmill.paths import SharedPath
from talkmill.tables.batches import BATCH_ID
from talkmill.tables.rewrites import RewritableTable
from talkmill.tables.warehouse import Warehouse, validate_batch_id, build_merge_query


class DailyTable:
    """Counts by ``log_date`` and other keys that can be overwritten by day or incremented by batch.

    Increments are append-only: each batch writes partial counts to the table ``<name>_parts``, and
    the view ``<name>`` sums them to one row per key. Merge cost therefore depends only on the batch
    size, and an interrupted write can't lose existing counts. Overwriting a day replaces all its
    partial counts with a single batch.

    `keys` maps the key columns other than ``log_date`` to their SQL types.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Mapping[str, str],
        counts: Sequence[str],
        *,
        bucket_by: str | None = None,
        buckets: int = 3,
    ):
        self._keys = [LOG_DATE, *keys]
        self._counts = counts
        columns = [
            *(f"{key} {dtype}" for key, dtype in keys.items()),
            *(f"{col} bigint DEFAULT 0" for col in counts),
            f"{BATCH_ID} string",
            f"{LOG_DATE} date",
        ]
        self._parts = RewritableTable(warehouse, f"{name}_parts", LOG_DATE)
        self._parts.create(", ".join(columns), bucket_by=bucket_by, buckets=buckets)
        self._position = self._parts.folder / "_batches" / "journal-position"
        source_sql = f"{self._parts.name} WHERE {BATCH_ID} IS NOT NULL"
        sums = {col: f"sum({col})" for col in counts}
        warehouse.publish(name, build_merge_query(source_sql, self._keys, sums))

    def read(self) -> DataFrame:
        """Return one row per key, with counts summed across all batches."""
        sums = (F.sum(col).alias(col) for col in self._counts)
        return self.parts().groupBy(*self._keys).agg(*sums)

    def parts(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the partial counts with their ``batch_id``, optionally filtered to `days`."""
        self._parts.finish_rewrites()
        parts_df = self._parts.read().filter(f"{BATCH_ID} IS NOT NULL")
        return parts_df if days is None else parts_df.filter(log_date_in(days))

    def replace_days(
        self,
        df: DataFrame,
        batch_id: str,
        days: Collection[date] | None = None,
        metric_cols: Sequence[str] = (),
    ) -> dict[str, int]:
        """Overwrite the date partitions in `df`, and clear any of `days` that have no rows.

        Rows with a null date aren't written. The `metric_cols` aren't written either, but are
        summed over all rows and returned, so the same pass also reports what was excluded.
        """
        self._parts.finish_rewrites()
        df = df.withColumn(BATCH_ID, lit(validate_batch_id(batch_id)))
        if days:
            # Overwrite skips days with no rows, so add a placeholder per day that readers ignore.
            day_col = explode(split(lit(" ".join(map(str, days))), " ")).alias("day")
            placeholders_df = df.sparkSession.range(0, 1, numPartitions=1).select(
                day_col
            )
            placeholders_df = placeholders_df.selectExpr(f"date(day) AS {LOG_DATE}")
            df = df.unionByName(placeholders_df, allowMissingColumns=True)
        df = self._parts.clustered(df)
        observation = Observation()
        if metric_cols:
            df = df.observe(
                observation, *(F.sum(name).alias(name) for name in metric_cols)
            )
        self._parts.replace_partitions(df.filter(f"{LOG_DATE} IS NOT NULL"))
        return {name: observation.get[name] or 0 for name in metric_cols}

    def revise(self, parts_df: DataFrame) -> None:
        """Overwrite whole days with revised partial counts. No counts are lost if interrupted."""
        sums = (F.sum(col).alias(col) for col in self._counts)
        self._parts.finish_rewrites()
        self._parts.overwrite(parts_df.groupBy(*self._keys, BATCH_ID).agg(*sums))

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Add the counts in `df` exactly once per `batch_id`. `df` must have one row per key.

        After a partial write, a retry appends only the missing keys.
        """
        if self.has_batch(batch_id):
            return
        self._parts.finish_rewrites()
        df = df.filter(f"{LOG_DATE} IS NOT NULL").withColumn(BATCH_ID, lit(batch_id))
        start_marker = self._marker(batch_id, "started")
        if start_marker.exists():
            self._parts.recover()
            written_df = self.parts().filter(F.col(BATCH_ID) == batch_id)
            join_condition = " AND ".join(
                f"given.{key} <=> written.{key}" for key in self._keys
            )
            df = df.alias("given").join(
                written_df.alias("written"), expr(join_condition), "anti"
            )
        else:
            start_marker.write_text("")
        self._parts.append(self._parts.clustered(df))
        self.mark_batch(batch_id)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been fully applied."""
        return self._marker(batch_id, "counted").exists()

    def mark_batch(self, batch_id: str) -> None:
        """Mark a batch as fully applied so that it is never added again."""
        self._marker(batch_id, "counted").write_text("")

    def journal_position(self) -> int:
        """Return the number of log writes applied. An interrupted save causes an undercount."""
        return int(self._position.read_text() or 0) if self._position.exists() else 0

    def save_journal_position(self, position: int) -> None:
        self._position.write_text(str(position))

    def _marker(self, batch_id: str, state: str) -> SharedPath:
        return (
            self._parts.folder / "_batches" / f"{validate_batch_id(batch_id)}.{state}"
        )
