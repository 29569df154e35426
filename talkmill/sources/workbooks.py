"""Discover spreadsheet exports, parse them in parallel, and cast their cells in Spark.

These functions work with three DataFrame schemas:

* *files*: ``file_id``, ``file_name``, ``export_kind`` and ``file_bytes``;
* *sheets*: the parsed first sheet of each file, with long sheets split into several parts;
* *rows*: typed export rows, with the ``file_id`` and ``row_no`` that define their source order.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    inline_outer,
    lit,
    nanvl,
    nullif,
    pmod,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    transform,
    unix_millis,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from talkmill.functions.times import from_serial_days, parse_export_time
from talkmill.operators.cleaning import NON_BLANK_PREFIX
from talkmill.operators.lookup import find_hot_keys, lookup_join
from talkmill.runtime import materialize, new_id, session_settings
from talkmill.schemas import (
    CHAT_LAYOUT,
    ID_COLUMNS,
    PREDICTION_LAYOUT,
    SCORE_COLUMNS,
    SOURCE_ORDER,
    TIME_COLUMNS,
    ExportLayout,
    parse_field_types,
    quoted,
)
from talkmill.sources import xlsx
from talkmill.tables.batches import BatchTable

cloudpickle.register_pickle_by_value(xlsx)

SCAN_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SCAN_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[xX][lL][sS][xX]"}

# Sentinel cell kind that `infer_columns` uses to count a file's header cells.
_HEADER_ROW_INDEX = -1
_FILE_METADATA_COLUMNS = (
    "file_id",
    "file_name",
    "export_kind",
    "verdict",
    "missing_columns",
    "error",
)


def get_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings that distribute workbook files evenly across partitions.

    Compared with Parquet, a workbook is far more expensive per byte and far cheaper to open.
    """
    return {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.files.minPartitionNum": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }


def scan_to_files(scan_df: DataFrame, export_kind: str | None = None) -> DataFrame:
    """Convert a ``binaryFile`` scan or stream to the *files* schema.

    `export_kind` defaults to the name of each file's parent folder. The file id, which determines
    source order, is the number before ``__`` in a name like ``1042__chats.xlsx``. Files without
    this prefix sort after the numbered files, by modification time.
    """
    segments = split("path", "/")
    file_name = element_at(segments, -1)
    prefix_id = regexp_extract(file_name, r"^(-?\d+)__", 1).try_cast("bigint")
    fallback_id = unix_millis("modificationTime") * 10**6 + pmod(
        xxhash64("path"), 10**6
    )
    return scan_df.select(
        coalesce(prefix_id, fallback_id).alias("file_id"),
        file_name.alias("file_name"),
        (lit(export_kind) if export_kind else element_at(segments, -2)).alias(
            "export_kind"
        ),
        col("content").alias("file_bytes"),
    )


def read_workbook_files(
    spark: SparkSession, path: str, export_kind: str | None = None
) -> DataFrame:
    """Read all workbooks under `path` as *files*, including empty ones Spark lists but skips."""
    scan_df = spark.read.format("binaryFile").load(path, **SCAN_OPTIONS)
    # Build a Dataset from Spark's file listing inside the JVM, so no paths pass through Python.
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_ds = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    empty_files_df = find_empty_files(
        DataFrame(uri_ds.toDF(), spark).toDF("uri"), scan_df
    )
    return scan_to_files(
        scan_df.unionByName(empty_files_df, allowMissingColumns=True), export_kind
    )


def find_empty_files(listing_df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Return listed files (by ``uri``) that the scan skipped, as scan rows with empty content."""
    # Normalize URIs to the Hadoop path format used by the scan.
    path_sql = (
        "regexp_replace(url_decode(replace(uri, '+', '%2B')), r'^(\\w+):///', '$1:/')"
    )
    files_df = listing_df.withColumn("path", expr(path_sql)).drop("uri")
    return files_df.join(scan_df.select("path"), "path", "anti").withColumn(
        "content", lit(b"")
    )


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse *files* into *sheets*, setting ``error`` for corrupt or incomplete workbooks."""
    fields = [*files_df.drop("file_bytes").schema, *from_arrow_schema(xlsx.SHEET_PART)]
    sheets_df = files_df.mapInArrow(xlsx.unpack_files, StructType(fields))
    return sheets_df.withColumn("header", transform("header", lambda name: upper(name)))


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a table of *files* across all cores if its scan has too few partitions."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() > 2 * parallelism:
        return files_df
    return files_df.repartition(parallelism, "file_id")


def read_workbook_folder(
    spark: SparkSession,
    path: str,
    quarantine: BatchTable,
    export_kind: str | None = None,
) -> DataFrame:
    """Parse all workbooks under `path` into *sheets* and record invalid files in `quarantine`."""
    with session_settings(spark, get_scan_settings(spark)):
        sheets_df = materialize(
            parse_workbooks(read_workbook_files(spark, path, export_kind))
        )
    quarantine.write(get_invalid_files(get_file_verdicts(sheets_df)), new_id("read"))
    return sheets_df


def read_typed_folder(
    spark: SparkSession,
    path: str,
    quarantine: BatchTable,
    layouts: Sequence[ExportLayout],
    *,
    marked: bool = False,
) -> list[DataFrame]:
    """Return each layout's *rows* under `path`, parsed and cast in one pass and materialized once.

    Invalid files are recorded in `quarantine`. For `marked`, see `extract_typed_rows`.
    """
    field_types = {
        name: dtype
        for layout in layouts
        for name, dtype in _resolve_field_types(layout, {}).items()
    }
    with session_settings(spark, get_scan_settings(spark)):
        sheets_df = _with_verdict(parse_workbooks(read_workbook_files(spark, path)))
        # Keep one placeholder row for each file without valid rows, to preserve its verdict.
        is_valid = col("verdict") == "ok"
        sheets_df = sheets_df.where(is_valid | (col("part") == 0))
        sheets_df = sheets_df.withColumn("rows", when(is_valid, col("rows")))
        typed_df = materialize(
            _select_typed_cells(
                sheets_df,
                field_types,
                _FILE_METADATA_COLUMNS,
                inline_outer("rows"),
                marked,
            )
        )
    quarantine.write(get_invalid_files(typed_df), new_id("read"))

    def select_layout_rows(layout: ExportLayout) -> DataFrame:
        columns = list(_resolve_field_types(layout, {}))
        flag_columns = [
            NON_BLANK_PREFIX + name for name in get_parsed_columns(columns) if marked
        ]
        layout_df = typed_df.where(is_valid & (col("export_kind") == layout.kind))
        return layout_df.select("file_id", "row_no", *columns, *flag_columns)

    return list(map(select_layout_rows, layouts))


def get_parsed_columns(columns: Iterable[str]) -> list[str]:
    """Return the known id, score and time columns in `columns`, whose values can fail to parse."""
    return [
        name for name in columns if name in (*ID_COLUMNS, *SCORE_COLUMNS, *TIME_COLUMNS)
    ]


def get_file_verdicts(sheets_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict``: unreadable, missing_columns, no_rows or ok."""
    return _with_verdict(sheets_df.where("part = 0")).drop("part", "header", "rows")


def get_invalid_files(verdicts_df: DataFrame) -> DataFrame:
    """Return the files that can't be loaded and need manual review, with the failure reason."""
    return verdicts_df.where("verdict IN ('unreadable', 'missing_columns')").select(
        *_FILE_METADATA_COLUMNS
    )


def validate_files(files_df: DataFrame, quarantine: BatchTable) -> DataFrame:
    """Assign each file a verdict, setting ``copy_of`` on duplicates to the first identical file."""
    hashed_df = files_df.withColumn("digest", sha2("file_bytes", 256))
    verdicts_df = materialize(get_file_verdicts(parse_workbooks(hashed_df)))
    quarantine.write(get_invalid_files(verdicts_df), new_id("validate"))
    originals_df = verdicts_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    joined_df = lookup_join(
        verdicts_df, originals_df, "digest", find_hot_keys(verdicts_df, "digest")
    )
    return joined_df.withColumn("copy_of", nullif("original", "file_id")).drop(
        "digest", "original"
    )


def extract_typed_rows(
    sheets_df: DataFrame,
    layout: ExportLayout,
    extra_fields: Mapping[str, str] | None = None,
    *,
    marked: bool = False,
) -> DataFrame:
    """Return *rows* from all valid files of one kind, with the layout's fields and `extra_fields`.

    Header matching ignores case and order. Missing columns, blank cells and failed casts yield
    null. If `marked` is set, each `get_parsed_columns` column gets a flag to distinguish these.
    """
    valid_df = sheets_df.where(
        (col("export_kind") == layout.kind)
        & (size(_missing_required_columns(layout)) == 0)
    )
    return _select_typed_cells(
        valid_df,
        _resolve_field_types(layout, extra_fields or {}),
        ["file_id"],
        inline("rows"),
        marked,
    )


def get_row_schema(layout: ExportLayout) -> str:
    """Return the DDL schema that `extract_typed_rows` produces for a layout."""
    fields = (
        f"{name} {dtype}" for name, dtype in _resolve_field_types(layout, {}).items()
    )
    return ", ".join(["file_id bigint", "row_no int", *fields])


def as_export(rows: DataFrame) -> DataFrame:
    """Combine file id and row number into ``src_ord`` so *rows* can be loaded like any export."""
    return rows.withColumn(SOURCE_ORDER, struct("file_id", "row_no")).drop(
        "file_id", "row_no"
    )


def infer_columns(sheets_df: DataFrame) -> DataFrame:
    """Return the file count, cell counts by kind and inferred type per export kind and column."""
    # Append the header as an extra row of cells so the sheets are scanned only once.
    header_cells = f"""transform(header, (name, at) -> CASE
        WHEN part = 0 AND array_position(header, name) = at + 1
        THEN named_struct('kind', tinyint({_HEADER_ROW_INDEX}), 'content', name) END)"""
    number = "try_cast(content AS double)"
    is_integer = f"{number} <=> rint({number})"
    inferred_type = """CASE WHEN text_cells > 0 THEN 'string'
        WHEN date_cells > 0 THEN if(whole_cells + fraction_cells = 0, 'timestamp', 'string')
        WHEN fraction_cells > 0 THEN 'double'
        WHEN whole_cells > 0 THEN 'bigint' ELSE 'empty' END"""
    return (
        sheets_df.selectExpr(
            "export_kind", "header", f"array_append(rows.cells, {header_cells}) rows"
        )
        .selectExpr("export_kind", "header", "explode(rows) AS cells")
        .selectExpr("export_kind", "header", "posexplode(cells) AS (position, cell)")
        .selectExpr("export_kind", "get(header, position) AS column_name", "cell.*")
        .where("column_name IS NOT NULL")
        .groupBy("export_kind", "column_name")
        .agg(
            expr(f"count_if(kind = {_HEADER_ROW_INDEX}) AS file_count"),
            expr(f"count_if(kind = {xlsx.TEXT}) AS text_cells"),
            expr(f"count_if(kind = {xlsx.DATE}) AS date_cells"),
            expr(f"count_if(kind = {xlsx.NUMBER} AND {is_integer}) AS whole_cells"),
            expr(
                f"count_if(kind = {xlsx.NUMBER} AND NOT {is_integer}) AS fraction_cells"
            ),
        )
        .withColumn("inferred_type", expr(inferred_type))
    )


def extra_columns(sheets_df: DataFrame, layout: ExportLayout) -> dict[str, str]:
    """Return the inferred types of an export kind's non-empty columns that aren't in its layout."""
    inferred_df = infer_columns(sheets_df.where(col("export_kind") == layout.kind))
    non_empty_df = inferred_df.where("inferred_type != 'empty'").select(
        "column_name", "inferred_type"
    )
    known_columns = {"file_id", "row_no", *parse_field_types(layout.fields)}
    inferred_fields = sorted(
        (name.lower(), dtype) for name, dtype in non_empty_df.collect()
    )
    return {name: dtype for name, dtype in inferred_fields if name not in known_columns}


def _with_verdict(sheets_df: DataFrame) -> DataFrame:
    is_predictions = col("export_kind") == PREDICTION_LAYOUT.kind
    missing = when(
        is_predictions, _missing_required_columns(PREDICTION_LAYOUT)
    ).otherwise(_missing_required_columns(CHAT_LAYOUT))
    verdict = """CASE WHEN error IS NOT NULL THEN 'unreadable'
        WHEN missing_columns != '' THEN 'missing_columns'
        WHEN data_rows = 0 THEN 'no_rows' ELSE 'ok' END"""
    checked_df = sheets_df.withColumn("missing_columns", array_join(missing, ","))
    return checked_df.withColumn("verdict", expr(verdict))


def _select_typed_cells(
    sheets_df: DataFrame,
    field_types: Mapping[str, str],
    passthrough_columns: Sequence[str],
    row_generator: Column,
    marked: bool,
) -> DataFrame:
    """Explode sheets with `row_generator` into passthrough columns, row number and typed cells."""
    expected_headers = lit([name.upper() for name in field_types])
    positions = transform(
        expected_headers, lambda name: array_position("header", name).cast("int") - 1
    )
    non_blank_flags = {
        NON_BLANK_PREFIX
        + name: f"if(positions[{i}] < 0, NULL, get(cells, positions[{i}]) IS NOT NULL)"
        for i, name in enumerate(field_types)
        if marked and name in get_parsed_columns(field_types)
    }
    cells_df = (
        sheets_df.withColumn("positions", positions)
        .select(*passthrough_columns, "positions", row_generator)
        .selectExpr(
            *passthrough_columns,
            "row_no",
            *(
                f"get(cells, positions[{i}]) AS {quoted(name)}"
                for i, name in enumerate(field_types)
            ),
            *(f"{flag_sql} AS {name}" for name, flag_sql in non_blank_flags.items()),
        )
    )
    kinds = {f"_kind_{name}": expr(f"{quoted(name)}.kind") for name in field_types}
    contents = {name: expr(f"{quoted(name)}.content") for name in field_types}
    values = [
        _cast_cell(name, dtype).alias(name) for name, dtype in field_types.items()
    ]
    return cells_df.withColumns(kinds | contents).select(
        *passthrough_columns, "row_no", *values, *non_blank_flags
    )


def _resolve_field_types(
    layout: ExportLayout, extra_fields: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: "timestamp_ntz" if name in TIME_COLUMNS or dtype == "timestamp" else dtype
        for name, dtype in {**parse_field_types(layout.fields), **extra_fields}.items()
    }


def _missing_required_columns(layout: ExportLayout) -> Column:
    return array_except(lit([name.upper() for name in layout.required]), "header")


def _cast_cell(name: str, dtype: str) -> Column:
    """Cast the cell content in column `name` to `dtype`."""
    content = col(quoted(name))
    is_text = col(quoted(f"_kind_{name}")) == xlsx.TEXT
    match dtype:
        case "string" if name in ID_COLUMNS:
            # Normalize numeric ids, since a spreadsheet may store 12 as 12.0.
            return coalesce(
                when(~is_text, _cast_cell(name, "bigint").cast("string")), content
            )
        case "string":
            return content
        case "double":
            return when(~is_text, nanvl(content.try_cast("double"), lit(None)))
        case "bigint":
            # Cast via decimal, because a double would lose precision on long ids.
            number = content.try_cast("decimal(38,18)")
            is_integer = when(is_text, content.rlike(r"^\d+\z")).otherwise(
                number % 1 == 0
            )
            return when(is_integer, number.try_cast("bigint"))
        case "timestamp_ntz":
            serial_timestamp = from_serial_days(content.try_cast("double"))
            return when(is_text, parse_export_time(name)).otherwise(serial_timestamp)
    raise ValueError(f"cells can't be read as {dtype}")
