"""Parse daily statistics from query console output.

A line is normally ``"day","intent group","queries","fallback queries"``. Consoles add headers and
warnings and quote inconsistently, so quotes are stripped rather than parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, size, split, struct, when

from talkmill.functions.intents import is_too_long
from talkmill.functions.text import strip_whitespace, remove_quotes
from talkmill.functions.times import parse_iso_date
from talkmill.operators.cleaning import with_columns_no_pushdown

_KEY_COLUMNS = ("log_date", "intent_group")
_COUNT_COLUMNS = ("total_queries", "fallback_queries")
_FIELDS = (*_KEY_COLUMNS, *_COUNT_COLUMNS)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed fields, with any rejection reason in ``problem``.

    Fields after the fourth are ignored, and an empty count is 0. Blank lines are dropped.
    """
    non_blank_df = lines_df.filter(strip_whitespace(col("line_text")) != "")
    split_df = with_columns_no_pushdown(
        non_blank_df, {"_fields": split(remove_quotes("line_text"), ",")}
    )
    fields_df = split_df.withColumns(
        {name: strip_whitespace(get("_fields", i)) for i, name in enumerate(_FIELDS)}
    )
    count_exprs = {
        name: expr(
            rf"CASE WHEN {name} RLIKE r'^\d{{0,9}}\z' THEN bigint('0' || {name}) END"
        )
        for name in _COUNT_COLUMNS
    }
    typed_df = with_columns_no_pushdown(
        fields_df, {"log_date": parse_iso_date(col("log_date")), **count_exprs}
    )
    rejection_reason = (
        when(size("_fields") < len(_FIELDS), "too_few_fields")
        .when(col("log_date").isNull(), "bad_date")
        .when(is_too_long("intent_group"), "intent_too_long")
        .when(
            expr(" OR ".join(f"{name} IS NULL" for name in _COUNT_COLUMNS)), "bad_count"
        )
    )
    return typed_df.withColumn("problem", rejection_reason).drop("_fields")


def aggregate_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate valid lines and preserve rejected lines in a single pass.

    Split the result with `aggregate_valid_lines` and `get_rejected_lines`.
    """
    rejected_line = when(
        col("problem").isNotNull(), struct(*lines_df.columns, "problem")
    )
    return (
        parse_lines(lines_df)
        .groupBy(*_KEY_COLUMNS, rejected_line.alias("unusable"))
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            count("*").alias("line_count"),
        )
    )


def aggregate_valid_lines(aggregated_df: DataFrame) -> DataFrame:
    """Return the totals and ``line_count`` of valid lines per day and intent group."""
    return aggregated_df.filter("unusable IS NULL").drop("unusable")


def get_rejected_lines(aggregated_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``problem`` and occurrence count."""
    return aggregated_df.filter("unusable IS NOT NULL").select(
        "unusable.*", "line_count"
    )
