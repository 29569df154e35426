"""Ranks and exact quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    row_number,
    when,
)

from talkmill.runtime import materialize

_BINS_PER_DOUBLING = 64


def top_n(
    df: DataFrame, n: int, *order_by: Column | str, place: str = "place"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1. Each task keeps only its top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(place, row_number().over(Window.orderBy(*order_by)))


def rank_by_count(df: DataFrame, count_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``place``, the row number by descending `count_col`, then ascending `tiebreak_col`.

    Each group of tied rows is numbered in parallel. Only the distinct counts are sorted globally,
    and counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    ties = df.groupBy(count_col).agg(count("*").alias("_ties"))
    running_total = F.sum("_ties").over(Window.orderBy(desc(count_col)))
    offsets = ties.select(count_col, (running_total - col("_ties")).alias("_ahead"))
    tie_rank = row_number().over(Window.partitionBy(count_col).orderBy(tiebreak_col))
    rank = (col("_ahead") + tie_rank).cast("int")
    return df.join(offsets, count_col).select(*df.columns, rank.alias("place"))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group of non-null `keys`.

    `value_col` must hold non-negative integers. Percentile p of n values is the value at rank
    ceil(n * p / 100); `percentiles` maps output names to p. A histogram with narrow logarithmic
    bins locates the bin for each rank, and only the distinct values in those bins are sorted.
    `df` is read twice, so it should be cheap to scan.
    """
    bin_number = floor(log2(col(value_col) + 1) * _BINS_PER_DOUBLING)
    binned = df.select(*keys, value_col, bin_number.alias("_bin"))
    group_window = Window.partitionBy(*keys)
    target_bins = materialize(
        binned.groupBy(*keys, "_bin")
        .agg(count("*").alias("_in_bin"))
        .select(
            "*",
            F.sum("_in_bin").over(group_window).alias("_total"),
            (
                F.sum("_in_bin").over(group_window.orderBy("_bin")) - col("_in_bin")
            ).alias("_below"),
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_place", expr("(_total * _percent + 99) div 100 - _below"))
        .filter("_place BETWEEN 1 AND _in_bin")
        .select(*keys, "_bin", "_percent", "_place")
    )
    value_window = Window.partitionBy(*keys, "_percent").orderBy(value_col)
    candidates = (
        binned.join(target_bins, [*keys, "_bin"])
        .groupBy(*keys, "_percent", "_place", value_col)
        .agg(count("*").alias("_equal"))
        .withColumn("_through", F.sum("_equal").over(value_window))
        .filter("_through >= _place")
    )
    return candidates.groupBy(*keys).agg(
        *(
            F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )
