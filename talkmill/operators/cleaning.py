"""Cast raw export columns to their proper types, and select new rows for incremental loads."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct

from talkmill.functions.intents import nan_to_null
from talkmill.functions.times import parse_export_time, format_stored_time
from talkmill.schemas import (
    SCORE_COLUMNS,
    TIME_COLUMNS,
    SchemaError,
    quoted,
    with_lower_case_names,
)

# Prefix of the flag columns that record whether the matching source column was non-blank before
# parsing. The flag is null if the row's source file lacks the column.
NON_BLANK_PREFIX = "_filled_"


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions.

    Catalyst inlines an expression into every filter it pushes past the projection, evaluating it
    several times per row. Filters aren't pushed through a generator, even a single-element one.
    """
    if not columns:
        return df
    struct_col = struct(*(expr.alias(name) for name, expr in columns.items()))
    computed = df.withColumn("_computed", explode(array(struct_col)))
    return computed.withColumns(
        {name: col("_computed")[name] for name in columns}
    ).drop("_computed")


def get_string_time_columns(df: DataFrame) -> list[str]:
    """Return the time columns of `df` that are still strings."""
    return [
        name for name, dtype in df.dtypes if name in TIME_COLUMNS and dtype == "string"
    ]


def add_non_blank_flags(df: DataFrame) -> DataFrame:
    """Flag non-blank time strings, to tell unparseable values from blank ones after parsing."""
    flags = {
        NON_BLANK_PREFIX + name: F.expr(f"nvl({name} != '', false)")
        for name in get_string_time_columns(df)
    }
    return df.withColumns(flags)


def drop_non_blank_flags(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(NON_BLANK_PREFIX)))


def is_unparseable(name: str) -> Column:
    """Return whether column `name` was non-blank in the source but is null after parsing."""
    return col(NON_BLANK_PREFIX + name) & isnull(name)


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Parse any string time columns as ``timestamp_ntz``.

    Unparseable values become null and their rows are kept. Already typed columns pass through, so
    parsing is idempotent. Column names are lowercased.
    """
    df = with_lower_case_names(df)
    return with_columns_no_pushdown(
        df, {name: parse_export_time(name) for name in get_string_time_columns(df)}
    )


def clean_scores(df: DataFrame) -> DataFrame:
    """Replace NaN with null in the score columns that are present."""
    score_columns = [name for name in SCORE_COLUMNS if name in df.columns]
    return df.withColumns({name: nan_to_null(name) for name in score_columns})


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format every timestamp column in the log's storage format, ``yyyy-MM-dd HH:mm:ss``."""
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    return df.withColumns(
        {name: format_stored_time(col(quoted(name))) for name in timestamp_columns}
    )


def is_after_cutoff(
    parsed_df: DataFrame, cutoff: str | None, columns: Sequence[str]
) -> Column:
    """Return whether any of the parsed time `columns` is strictly after the ISO time `cutoff`.

    Null timestamps and missing columns never match. If `cutoff` is None, every row matches
    regardless of its timestamps.
    """
    if cutoff is None:
        return lit(True)
    existing_columns = [name for name in columns if name in parsed_df.columns]
    if not existing_columns:
        raise SchemaError(
            f"a cutoff needs one of the time columns {', '.join(columns)}"
        )
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    return reduce(or_, (col(name) > cutoff_ts for name in existing_columns))
