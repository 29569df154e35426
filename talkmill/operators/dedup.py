"""Deduplicate rows by id deterministically, using an explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, min_by

from talkmill.schemas import SOURCE_ORDER


def first_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row for each `key`, ordered by `order_by`. Null keys form one group.

    Spark plans the ``row_number = 1`` filter as a group limit on both sides of the shuffle, so
    each map task emits at most one row per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_delivered(export: DataFrame) -> DataFrame:
    """Return the first export row for each id in source order, which is the row the load keeps."""
    return first_per_key(export, "id", SOURCE_ORDER)


def aggregate_first_values(
    export: DataFrame, *columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Like `first_delivered` for selected `columns`, plus the `also` aggregates over each id.

    For numeric and timestamp columns this is a hash aggregate, which avoids both sorts.
    """
    first_values = (min_by(name, SOURCE_ORDER).alias(name) for name in columns)
    return export.groupBy("id").agg(*first_values, *also)


def latest_versions(predictions: DataFrame) -> DataFrame:
    """Return the latest typed prediction per non-null id; ties go to the last in source order."""
    newest_first = (desc_nulls_last("last_updated_time"), desc(SOURCE_ORDER))
    return first_per_key(predictions.filter("id IS NOT NULL"), "id", *newest_first)
