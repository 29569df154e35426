"""Approximate confidence quantiles and heavy-hitter sender detection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from talkmill.functions.intents import intent_label, nan_to_null
from talkmill.operators.days import LOG_DATE, filter_valid_dates

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_MERGE_GROUPS = 64


def estimate_confidence_quantiles(
    log_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Count scored rows and estimate p10, p50 and p90 confidence per week and predicted intent.

    Each estimate is an observed value whose rank is within `rank_error` of the exact rank.
    """
    estimates = percentile_approx(
        "intent_confidence", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_valid_dates(log_df.filter(nan_to_null("intent_confidence").isNotNull()))
        .groupBy(
            trunc(LOG_DATE, "week").alias("week_start"),
            intent_label("intent_name").alias("predicted_intent"),
        )
        .agg(
            count("*").alias("scored"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_senders(log_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters among the rows that have a sender.

    Includes every sender with at least `min_share` of those rows, and none with under half that.

    Uses frequent-items sketches in a single pass, without shuffling by sender. Per-task sketches
    are merged into a fixed number of groups, whose top-k counts are then summed. Sketch error and
    top-k truncation each contribute at most ``min_share / 8``, so a threshold of
    ``0.75 * min_share`` satisfies both guarantees.
    """
    top_k = math.ceil(8 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    return (
        log_df.filter("sender_id != ''")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k(sender_id, {top_k}, {max_items_tracked}) AS frequent"),
            count("*").alias("rows"),
        )
        .selectExpr(
            "flatten(collect_list(frequent)) AS frequent", "sum(rows) AS total_rows"
        )
        .select(inline("frequent").alias("sender_id", "rows"), "total_rows")
        .groupBy("sender_id")
        .agg(
            F.sum("rows").alias("approx_rows"), F.max("total_rows").alias("total_rows")
        )
        .filter(col("approx_rows") >= col("total_rows") * (0.75 * min_share))
    )
