"""Create file streams and process their micro-batches with IDs that are stable across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from talkmill.paths import SharedPath
from talkmill.schemas import SOURCE_ORDER, SchemaError, require_columns
from talkmill.sources.exports import READ_OPTIONS

# Last field of the source order struct derived from file metadata.
_POSITION_IN_BLOCK = "place_in_block"


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the files arriving in `folder` with an explicit schema, oldest first."""
    reader = file_stream_reader(spark, file_format, schema, files_per_batch)
    return reader.load(folder, mode="FAILFAST", **READ_OPTIONS[file_format])


def stream_export(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int,
    file_format: str = "parquet",
    *,
    by_path: bool = False,
) -> DataFrame:
    """Stream an export with `stream_folder`, deriving ``src_ord`` if `schema` lacks it.

    The derived column orders rows by file modification time and path (path only with `by_path`),
    then by position within the file.
    """
    df = stream_folder(spark, folder, schema, files_per_batch, file_format)
    if SOURCE_ORDER in map(str.lower, df.columns):
        return df
    sort_fields = ("path",) if by_path else ("modification_time", "path")
    block_cols = (f"_metadata.file_{field}" for field in (*sort_fields, "block_start"))
    return df.withColumn(
        SOURCE_ORDER, struct(*block_cols, lit(0).cast("long").alias(_POSITION_IN_BLOCK))
    )


def with_validated_source_order(df: DataFrame, *, numbered: bool = False) -> DataFrame:
    """Fail the batch on a null ``src_ord``, which would make row precedence nondeterministic.

    Set `numbered` to require an integer column. Jobs that store the source order as a row ID need
    this and can't use a derived order.
    """
    require_columns(df, [SOURCE_ORDER], "the arriving rows")
    if numbered and df.select(SOURCE_ORDER).dtypes[0][1] not in ("int", "bigint"):
        raise SchemaError(
            f"this stream needs exports with a whole number as {SOURCE_ORDER}"
        )
    message = (
        f"a row has no {SOURCE_ORDER}; leave it out of the schema to go by file order"
    )
    return df.withColumn(SOURCE_ORDER, coalesce(SOURCE_ORDER, raise_error(message)))


def file_stream_reader(
    spark: SparkSession, file_format: str, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a reader that accepts files of any age; by default Spark skips those a week late."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as ``"5 minutes"``, the query processes available files and stops.
    """

    progress_folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a batch ID that stays the same on replay."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is stored in the checkpoint, so batch IDs never collide across streams.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                _with_row_positions(batch_df), f"stream-{query_id}-{batch_number:010d}"
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.progress_folder)

    def listed_files(self, spark: SparkSession, batch_id: str) -> DataFrame:
        """Return the ``uri`` and ``modificationTime`` of a batch's input files.

        Assumes a single-source stream. The files are read from the checkpoint's source log, which
        also lists zero-byte files.
        """
        batch_number = int(batch_id.rpartition("-")[2])
        log_path = SharedPath(spark, f"{self.progress_folder}/sources/0/{batch_number}")
        entries_df = spark.read.schema(
            "path string, timestamp bigint, batchId bigint"
        ).json(str(log_path) if log_path.exists() else f"{log_path}.compact")
        files_df = entries_df.filter(col("batchId") == batch_number)
        return files_df.selectExpr(
            "path AS uri", "timestamp_millis(timestamp) AS modificationTime"
        )


def _with_row_positions(batch_df: DataFrame) -> DataFrame:
    """Add row positions to a derived source order. Spark can number a batch, but not a stream."""
    if _POSITION_IN_BLOCK not in dict(batch_df.dtypes).get(SOURCE_ORDER, ""):
        return batch_df
    order_col = col(SOURCE_ORDER).withField(
        _POSITION_IN_BLOCK, monotonically_increasing_id()
    )
    return batch_df.withColumn(SOURCE_ORDER, order_col)
