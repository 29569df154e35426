"""Union several results into one DataFrame, so that a single action computes them all."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union `dfs` by column name, with their keys in `label_col` and nulls for missing columns."""
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
