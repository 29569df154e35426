"""Daily user bitmaps for exact set unions and intersections without scanning user rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_and_agg,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    struct,
)

from talkmill.operators.days import LOG_DATE, filter_valid_dates, explode_periods
from talkmill.runtime import materialized, new_id
from talkmill.tables.batches import BatchTable
from talkmill.tables.warehouse import Table, Warehouse


class UserBitmaps:
    """Stores one bitmap per day and bucket of 32,768 users.

    Spark's bitmaps are dense, so hashed IDs would each end up in a separate bucket. Instead, the
    table ``<name>_numbers`` assigns each user a permanent, increasing surrogate key.
    """

    def __init__(self, warehouse: Warehouse, name: str = "user_bitmaps_daily"):
        self._numbers = BatchTable(
            warehouse, f"{name}_numbers", "sender_id string, user_no bigint"
        )
        self._bitmaps = Table(warehouse, name, LOG_DATE)
        self._bitmaps.create(f"bucket bigint, users binary, {LOG_DATE} date")

    def refresh(self, log_df: DataFrame) -> None:
        """Overwrite the bitmaps for each day that has users in `log_df`."""
        visits_df = (
            filter_valid_dates(log_df.filter("sender_id != ''"))
            .select(LOG_DATE, "sender_id")
            .distinct()
        )
        with materialized(visits_df) as daily_users_df:
            self._number_new_users(daily_users_df.select("sender_id").distinct())
            bitmaps_df = (
                daily_users_df.join(self._numbers.read(), "sender_id")
                .select(
                    LOG_DATE, bitmap_bucket_number("user_no").alias("bucket"), "user_no"
                )
                # Shuffle user numbers rather than partial bitmaps, which take 4 KB even if sparse.
                .repartition(LOG_DATE, "bucket")
                .groupBy(LOG_DATE, "bucket")
                .agg(
                    bitmap_construct_agg(bitmap_bit_position("user_no")).alias("users")
                )
            )
            self._bitmaps.replace_partitions(self._bitmaps.clustered(bitmaps_df))

    def users_by_period(self) -> DataFrame:
        """Count active days, unique users and daily regulars per week, per month and overall.

        Daily regulars are users seen on every active day of the period.
        """
        bitmaps_df = explode_periods(self._bitmaps.read()).withColumn(
            "period", struct("grain", "period_start")
        )
        active_days_df = bitmaps_df.groupBy("period").agg(
            count_distinct(LOG_DATE).alias("active_days")
        )
        bucket_counts_df = bitmaps_df.groupBy("period", "bucket").agg(
            count("*").alias("days"),
            bitmap_count(bitmap_or_agg("users")).alias("on_any"),
            bitmap_count(bitmap_and_agg("users")).alias("on_all"),
        )
        return (
            bucket_counts_df.join(active_days_df, "period")
            .groupBy("period.grain", "period.period_start", "active_days")
            .agg(
                expr("sum(on_any) AS unique_users"),
                expr("sum(if(days = active_days, on_all, 0)) AS daily_regulars"),
            )
        )

    def _number_new_users(self, users_df: DataFrame) -> None:
        existing_df = self._numbers.read()
        max_user_no = existing_df.agg(F.max("user_no")).first()[0] or 0
        # IDs have gaps between partitions but are consecutive within each, keeping buckets dense.
        user_no = monotonically_increasing_id() + (max_user_no + 1)
        new_users_df = users_df.join(existing_df, "sender_id", "anti").withColumn(
            "user_no", user_no
        )
        self._numbers.write(new_users_df, new_id("users"))
