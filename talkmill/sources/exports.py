"""Read CSV, JSON Lines or Parquet exports against a declared schema, and write exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.types import StructType

from talkmill.operators.cleaning import clean_scores, parse_timestamps
from talkmill.runtime import materialize, new_id, session_settings
from talkmill.schemas import (
    EXPORT_DATE,
    SOURCE_ORDER,
    TIME_COLUMNS,
    SchemaError,
    parse_field_types,
    quoted,
    with_lower_case_names,
)
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Table, Warehouse, write_partitioned

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal, and fields may span lines.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_DIALECT | {"quoteAll": True}, "json": {}, "parquet": {}}
READ_OPTIONS = {
    "csv": _CSV_DIALECT | {"multiLine": True, "enforceSchema": False},
    "json": {},
    "parquet": {},
}

_CORRUPT_RECORD = "_unfit_record"


def read_export(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    quarantine: BatchTable | None = None,
) -> DataFrame:
    """Read the export files under `path`, discovering any ``export_date=...`` partitions.

    Text formats take their columns from `schema`, and a mismatched CSV header fails the read.
    Malformed records go to `quarantine`, or fail the read if none is given. Empty CSV fields become
    null. Parquet uses its embedded schema: declared columns that are present must have the declared
    type, and extra columns pass through.

    If ``src_ord`` is missing, it is added to order rows by file path, then by position in the file.
    """
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    if file_format == "parquet":
        df = reader.load(path)
        _check_types(df, schema, path)
        return _with_source_order(df, col("_metadata.row_index"))

    # The ID only needs to increase within a file block, which a single task reads in order.
    position_cols = col(
        "_metadata.file_block_start"
    ), monotonically_increasing_id().alias("row")
    if quarantine is None:
        df = reader.schema(schema).load(path, mode="FAILFAST")
        return _restore_column_order(_with_source_order(df, *position_cols), schema)

    df = reader.schema(f"{schema}, {_CORRUPT_RECORD} string").load(
        path, columnNameOfCorruptRecord=_CORRUPT_RECORD
    )
    is_corrupt = col(_CORRUPT_RECORD).isNotNull()
    df = df.withColumn("_file", when(is_corrupt, col("_metadata.file_path")))
    # Corrupt record detection depends on which columns are parsed, so parse all of them once.
    parsed_df = materialize(_with_source_order(df, *position_cols))
    corrupt_df = parsed_df.filter(is_corrupt).selectExpr(
        "_file AS file_path", f"{_CORRUPT_RECORD} AS record"
    )
    quarantine.write(corrupt_df, new_id("read"))
    return _restore_column_order(
        parsed_df.filter(~is_corrupt).drop("_file", _CORRUPT_RECORD), schema
    )


def discover_schema(
    spark: SparkSession, path: str, known_schema: str, file_format: str
) -> str:
    """Infer the schema of exports that don't declare one, at the cost of an extra scan.

    Columns in `known_schema` keep their declared type, so a sender ID like ``007`` stays a string
    and timestamp parsing is left to the load. All other types are inferred.
    """
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    with session_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        inferred_df = reader.load(path, inferSchema=True, mode="DROPMALFORMED")
    declared_types = parse_field_types(known_schema)
    return ", ".join(
        f"{quoted(name)} {declared_types.get(name.lower(), dtype)}"
        for name, dtype in inferred_df.dtypes
    )


def write_export(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write an export to a new directory that `read_export` can read, partitioned by export date."""
    writer = df.hint("rebalance", EXPORT_DATE).write.partitionBy(EXPORT_DATE)
    writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def write_typed_export(
    export_df: DataFrame, warehouse: Warehouse, table_name: str
) -> Table:
    """Write an export with parsed timestamps and no NaN scores, partitioned by export date.

    Parsing is the expensive part of selecting new rows, and filtering on unparsed timestamps can't
    use Parquet statistics. After landing, a cutoff filter is pushed down to the scan. Writing an
    export date again overwrites its partition.
    """
    typed_df = clean_scores(parse_timestamps(export_df))
    return write_partitioned(
        warehouse, table_name, typed_df, EXPORT_DATE, get_sort_columns(typed_df)
    )


def get_sort_columns(typed_df: DataFrame) -> list[str]:
    """Return the sort columns; without sorting, placeholder update times prevent page skipping."""
    return [name for name in reversed(TIME_COLUMNS) if name in typed_df.columns]


def _check_types(df: DataFrame, schema: str, path: str) -> None:
    actual_types = dict(with_lower_case_names(df).dtypes)
    for field in StructType.fromDDL(schema):
        name = field.name.lower()
        declared_type = field.dataType.simpleString()
        is_parsed_timestamp = declared_type == "string" and actual_types.get(
            name, ""
        ).startswith("timestamp")
        if (
            actual_types.get(name, declared_type) != declared_type
            and not is_parsed_timestamp
        ):
            raise SchemaError(
                f"{path}: {name} is {actual_types[name]}, but is declared {declared_type}"
            )


def _restore_column_order(df: DataFrame, schema: str) -> DataFrame:
    """Restore the declared column order, since Spark moves partition columns to the end."""
    names = dict.fromkeys([*StructType.fromDDL(schema).names, *df.columns])
    return df.select(*map(quoted, names))


def _with_source_order(df: DataFrame, *position_cols: Column) -> DataFrame:
    if SOURCE_ORDER in map(str.lower, df.columns):
        return df
    return df.withColumn(SOURCE_ORDER, struct("_metadata.file_path", *position_cols))
