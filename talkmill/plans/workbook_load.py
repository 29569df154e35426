"""Load the log from exports delivered as spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, from_json, inline

from talkmill.plans.log_batch import LoadOptions
from talkmill.plans.log_load import TASK_NAME, LoadReport, load_log
from talkmill.runtime import materialize
from talkmill.schemas import CHAT_LAYOUT, PREDICTION_LAYOUT, ExportLayout
from talkmill.sources import workbooks
from talkmill.sources.cell_quality import CELL_QUALITY_SCHEMA, compute_cell_quality
from talkmill.tables.batches import BatchTable
from talkmill.tables.history import RunHistory
from talkmill.tables.store import LogStore


def parse_sheet_rows(sheets_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Extract typed rows with cell quality flags for one export kind from parsed workbooks.

    The result is materialized because the load reads it several times. Columns outside the layout
    pass through with their inferred types.
    """
    extra_columns = workbooks.extra_columns(sheets_df, layout)
    return materialize(
        workbooks.extract_typed_rows(sheets_df, layout, extra_columns, marked=True)
    )


def read_workbook_export(
    spark: SparkSession, path: str, layout: ExportLayout, quarantine: BatchTable
) -> DataFrame:
    """Read the workbook at `path`, or all workbooks under it, as one export with all columns."""
    sheets_df = workbooks.read_workbook_folder(spark, path, quarantine, layout.kind)
    return workbooks.as_export(parse_sheet_rows(sheets_df, layout))


def load_workbook_folder(
    folder: str,
    store: LogStore,
    quarantine: BatchTable,
    options: LoadOptions = LoadOptions(),
    *,
    extra_columns: bool = False,
    id_type: str = "bigint",
) -> LoadReport:
    """Load the workbooks in the ``chat`` and ``predict`` subdirectories of `folder` into the log.

    Invalid files are recorded in `quarantine` with a reason and don't fail the load. IDs that can't
    be cast to `id_type` become null and are counted in the report; ``string`` accepts all IDs.
    With `extra_columns`, undeclared columns pass through at the cost of a second pass.
    The run history also records where cells failed to parse; see `read_latest_cell_quality`.
    """
    spark = store.log.spark
    layouts = [CHAT_LAYOUT.with_ids(id_type), PREDICTION_LAYOUT.with_ids(id_type)]
    if extra_columns:
        sheets_df = workbooks.read_workbook_folder(spark, folder, quarantine)
        typed_dfs = [parse_sheet_rows(sheets_df, layout) for layout in layouts]
    else:
        typed_dfs = workbooks.read_typed_folder(
            spark, folder, quarantine, layouts, marked=True
        )
    quality_df = compute_cell_quality(
        {layout.kind: df for layout, df in zip(layouts, typed_dfs)}
    )
    metrics = {"cell_quality": [row.asDict() for row in quality_df.collect()]}
    return load_log(
        *map(workbooks.as_export, typed_dfs), store, options, source_figures=metrics
    )


def read_latest_cell_quality(history: RunHistory) -> DataFrame:
    """Return the latest workbook load's quality metrics for ID, score and timestamp columns."""
    loads_df = history.read().filter(
        f"task_name = '{TASK_NAME}' AND figures.cell_quality IS NOT NULL"
    )
    metrics = from_json("figures.cell_quality", f"array<struct<{CELL_QUALITY_SCHEMA}>>")
    return loads_df.orderBy(desc("run_id")).limit(1).select(inline(metrics))
