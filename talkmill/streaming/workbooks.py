"""Watch a folder for new workbooks and ingest each file exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from talkmill.operators.days import LOG_DATE
from talkmill.operators.dedup import first_per_key
from talkmill.runtime import materialized, clone_session
from talkmill.schemas import CHAT_LAYOUT, PREDICTION_LAYOUT
from talkmill.sources import workbooks
from talkmill.streaming.runner import StreamRun, file_stream_reader
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Warehouse

_FILES_SCHEMA = (
    "file_id bigint, file_name string, export_kind string, verdict string, data_rows bigint, "
    "missing_columns string, error string"
)
_FILE_KEY = ["file_id", "export_kind", "file_name"]


class WorkbookIngest:
    """Ingests workbooks into a typed table per export kind and records each file's verdict."""

    def __init__(self, warehouse: Warehouse, prefix: str = "workbook"):
        self._spark = warehouse.spark
        self._files = BatchTable(warehouse, f"{prefix}_files", _FILES_SCHEMA)
        self._landed = {
            layout: BatchTable(
                warehouse, f"{prefix}_{layout.kind}", workbooks.get_row_schema(layout)
            )
            for layout in (CHAT_LAYOUT, PREDICTION_LAYOUT)
        }
        self.tables = (self._files, *self._landed.values())

    def chats(self) -> DataFrame:
        return self._landed[CHAT_LAYOUT].read()

    def predictions(self) -> DataFrame:
        return self._landed[PREDICTION_LAYOUT].read()

    def unusable_files(self) -> DataFrame:
        """Return the rejected files and the reason for each."""
        return workbooks.get_invalid_files(self._files.read())

    def rows_per_day(self) -> DataFrame:
        """Count ingested rows and source files by export kind and creation date."""
        date_col = col("created_time").cast("date").alias(LOG_DATE)
        chats_df, predictions_df = (
            table.read().select(
                lit(layout.kind).alias("export_kind"), date_col, "file_id"
            )
            for layout, table in self._landed.items()
        )
        return (
            chats_df.union(predictions_df)
            .groupBy("export_kind", LOG_DATE)
            .agg(
                count("*").alias("row_count"),
                count_distinct("file_id").alias("file_count"),
            )
        )

    def follow(
        self, folder: str, run: StreamRun, files_per_batch: int
    ) -> StreamingQuery:
        """Start ingesting workbooks from `folder`, which has one subfolder per export kind."""
        # Each batch runs its own file listing job, which defaults to one task per file.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        session = clone_session(
            self._spark, workbooks.get_scan_settings(self._spark) | listing_conf
        )
        reader = file_stream_reader(
            session, "binaryFile", workbooks.SCAN_SCHEMA, files_per_batch
        )
        scan_df = reader.load(folder, **workbooks.SCAN_OPTIONS)
        return run.start(scan_df, partial(self._land, run))

    def _land(self, run: StreamRun, scan_df: DataFrame, batch_id: str) -> None:
        empty_files_df = workbooks.find_empty_files(
            run.listed_files(scan_df.sparkSession, batch_id), scan_df
        )
        files_df = workbooks.scan_to_files(
            scan_df.unionByName(empty_files_df, allowMissingColumns=True)
        )
        with materialized(workbooks.parse_workbooks(files_df)) as sheets_df:
            verdicts_df = first_per_key(
                workbooks.get_file_verdicts(sheets_df), *_FILE_KEY
            )
            processed_ids_df = self._files.read_without(batch_id).select("file_id")
            self._files.write(
                verdicts_df.join(processed_ids_df, "file_id", "anti"), batch_id
            )
            new_sheets_df = sheets_df.join(
                self._files.read_batch(batch_id), _FILE_KEY, "semi"
            )
            for layout, table in self._landed.items():
                table.write(
                    workbooks.extract_typed_rows(new_sheets_df, layout), batch_id
                )
