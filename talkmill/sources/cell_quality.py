"""Data quality metrics for absent, blank or unparseable spreadsheet IDs, scores and timestamps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from talkmill.operators.cleaning import NON_BLANK_PREFIX, is_unparseable
from talkmill.sources.workbooks import get_parsed_columns

CELL_QUALITY_SCHEMA = (
    "export_kind string, column_name string, rows_read bigint, absent_rows bigint, "
    "blank_rows bigint, unreadable_rows bigint, affected_files bigint, first_file_id bigint, "
    "first_row_no int"
)


def compute_cell_quality(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate quality flags into one `CELL_QUALITY_SCHEMA` row per export kind and parsed column.

    A null is *absent* if its file lacks the column, *blank* if its cell is blank or an empty
    string, and *unreadable* otherwise. For unreadable cells, the result includes the number of
    affected files and the first occurrence. An export kind with no rows gets counts of 0.
    """
    return reduce(
        DataFrame.union,
        (_compute_quality_for_kind(*entry) for entry in dfs_by_kind.items()),
    )


def _compute_quality_for_kind(kind: str, df: DataFrame) -> DataFrame:
    """Compute metrics for one export kind, pre-aggregating by file to avoid a distinct count."""
    file_aggs = [count("*").alias("rows")]
    column_metrics = []
    for name in get_parsed_columns(df.columns):
        is_non_blank = col(NON_BLANK_PREFIX + name)
        first_bad_row = col(f"first_{name}")
        file_aggs += [
            count_if(is_non_blank.isNull()).alias(f"absent_{name}"),
            count_if(~is_non_blank).alias(f"blank_{name}"),
            count_if(is_unparseable(name)).alias(f"unreadable_{name}"),
            F.min(when(is_unparseable(name), col("row_no"))).alias(f"first_{name}"),
        ]
        affected_file_id = when(first_bad_row.isNotNull(), col("file_id"))
        metrics = struct(
            lit(kind).alias("export_kind"),
            lit(name.upper()).alias("column_name"),
            expr("nvl(sum(rows), 0) AS rows_read"),
            *(
                expr(f"nvl(sum({cause}_{name}), 0) AS {cause}_rows")
                for cause in ("absent", "blank", "unreadable")
            ),
            count(affected_file_id).alias("affected_files"),
            F.min(affected_file_id).alias("first_file_id"),
            min_by(first_bad_row, affected_file_id).alias("first_row_no"),
        )
        column_metrics.append(metrics)
    totals_df = (
        df.groupBy("file_id")
        .agg(*file_aggs)
        .agg(array(*column_metrics).alias("columns"))
    )
    return totals_df.select(inline("columns"))
