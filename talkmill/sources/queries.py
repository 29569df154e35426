"""Queries that read, parse and validate the raw inputs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from talkmill import schemas
from talkmill.sources import workbooks
from talkmill.sources.dataset import Dataset
from talkmill.sources.exports import write_typed_export
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Warehouse


def land_typed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the prediction export with parsed timestamps and return the landed rows."""
    predictions_df = Dataset(spark, data_dir).predictions()
    landing_table = write_typed_export(
        predictions_df, Warehouse.scratch(spark), "typed_predictions"
    )
    return landing_table.read().select(
        *schemas.parse_field_types(schemas.PREDICTION_EXPORT_SCHEMA)
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is readable, complete, non-empty and not a duplicate."""
    files_df = workbooks.repartition_files(Dataset(spark, data_dir).workbook_files())
    quarantine = BatchTable(Warehouse.scratch(spark), "unusable_workbooks")
    validation_df = workbooks.validate_files(files_df, quarantine)
    return validation_df.select(
        "file_id", "verdict", "data_rows", "missing_columns", "copy_of"
    )


def infer_workbook_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each export kind from all of its workbooks."""
    files_df = workbooks.repartition_files(Dataset(spark, data_dir).workbook_files())
    return workbooks.infer_columns(workbooks.parse_workbooks(files_df))
