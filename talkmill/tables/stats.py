"""The two daily statistics tables that dashboards read."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from talkmill.functions.intents import (
    MAX_GROUP_LENGTH,
    intent_label,
    is_fallback,
    is_too_long,
)
from talkmill.functions.text import user_id
from talkmill.operators.days import LOG_DATE, filter_by_days, with_log_date
from talkmill.operators.listed_users import IS_LISTED, ListedUsers
from talkmill.operators.lookup import prefilter_by_keys
from talkmill.runtime import materialized, new_id
from talkmill.tables.batches import BATCH_ID
from talkmill.tables.daily import DailyTable
from talkmill.tables.warehouse import Warehouse

CHAT_STATS = "gold_chat_stats_daily"
FALLBACK_STATS = "gold_fallback_stats_daily"


class DailyStats(ABC):
    """Daily aggregates of the log, which can be recomputed or updated incrementally."""

    # The name under which the table's nightly task appears in the run history.
    task_name: str

    def __init__(self, name: str, counts: DailyTable):
        self.name = name
        self.counts = counts

    def read(self) -> DataFrame:
        """Read the table, with one row per key."""
        return self.counts.read()

    @abstractmethod
    def refresh(
        self, log: DataFrame, days: Collection[date] | None = None
    ) -> dict[str, int]:
        """Recompute `days`, or all days of the log; return excluded row counts by reason.

        Malformed timestamps have no date, so they are only counted in a full refresh.
        """

    @abstractmethod
    def accumulate(self, batch: DataFrame, batch_id: str) -> None:
        """Merge new log rows without reading the log. Idempotent per `batch_id`."""


class ChatStats(DailyStats):
    """``total_messages`` and ``unique_users`` per ``log_date``.

    The companion table ``<name>_users`` stores each day's set of users as rows, so that later
    batches and longer periods can be merged exactly. A user's first row of a day is flagged
    ``first_seen``; a batch increments ``unique_users`` by its flagged rows, making it additive too.

    With `hashed`, the sets hold 32-bit hashes. They are smaller and contain no user ids, but hash
    collisions undercount users: by about 0.1% at ten million users a day.
    """

    task_name = "gold_chat_stats"

    def __init__(
        self, warehouse: Warehouse, name: str = CHAT_STATS, *, hashed: bool = False
    ):
        super().__init__(
            name, DailyTable(warehouse, name, {}, ["total_messages", "unique_users"])
        )
        self._hashed = hashed
        self._member = "user_hash" if hashed else "sender_id"
        user_key = {self._member: "int" if hashed else "string"}
        self._users = DailyTable(
            warehouse, f"{name}_users", user_key, ["messages", "first_seen"]
        )

    def members(self) -> DataFrame:
        """Return one row per day and user."""
        return (
            self._users.parts().filter("first_seen = 1").select(LOG_DATE, self._member)
        )

    def refresh(
        self, log: DataFrame, days: Collection[date] | None = None
    ) -> dict[str, int]:
        batch_id = new_id("refresh")
        per_user = self._per_user(log if days is None else filter_by_days(log, days))
        first_seen = expr(f"bigint({self._member} IS NOT NULL)")
        excluded_counts = self._users.replace_days(
            per_user.withColumn("first_seen", first_seen),
            batch_id,
            days,
            _undated_metric_names(days),
        )
        self.counts.replace_days(self._counts_of(batch_id, days), batch_id, days)
        return excluded_counts

    def accumulate(self, batch: DataFrame, batch_id: str) -> None:
        if self.counts.has_batch(batch_id):
            return
        observation = Observation()
        # Cast to string, because an observed date passes through the Julian calendar and may shift.
        metrics = count("*").alias("rows"), expr(
            f"collect_set(string({LOG_DATE})) AS days"
        )
        with materialized(
            self._per_user(batch).observe(observation, *metrics)
        ) as per_user:
            row_count = observation.get["rows"]
            days = list(map(date.fromisoformat, observation.get["days"]))
            earlier = self._users.parts(days).filter(col(BATCH_ID) != batch_id)
            known = earlier.filter("first_seen = 1").selectExpr(
                LOG_DATE, self._member, "1 AS known"
            )
            known = prefilter_by_keys(
                known, self._member, per_user.select(self._member), row_count
            )
            first_seen = expr(f"bigint({self._member} IS NOT NULL AND known IS NULL)")
            joined_df = per_user.join(known, [LOG_DATE, self._member], "left")
            self._users.add(joined_df.withColumn("first_seen", first_seen), batch_id)
        self.counts.add(self._counts_of(batch_id, days), batch_id)

    def erase(self, users: ListedUsers) -> list[date]:
        """Remove `users` from the user sets, keeping message counts; return the affected days.

        The sets are updated last, so that a retry can still find the remaining days from them.
        """
        if self._hashed:
            raise ValueError(
                f"{self.name} holds no user ids; refresh it from the erased log"
            )
        days = sorted(users.rows_per(self._users.parts(), LOG_DATE))
        if days:
            anonymized_df = users.marked(self._users.parts(days)).withColumns(
                {
                    "sender_id": expr(f"if({IS_LISTED}, NULL, sender_id)"),
                    "first_seen": expr(f"if({IS_LISTED}, 0, first_seen)"),
                }
            )
            column_renames = {
                "messages": "total_messages",
                "first_seen": "unique_users",
            }
            self.counts.revise(anonymized_df.withColumnsRenamed(column_renames))
            self._users.revise(anonymized_df)
        return days

    def _per_user(self, log: DataFrame) -> DataFrame:
        """Count messages per day and user; a missing day or user is grouped under null."""
        user_key = (
            when(user_id().isNotNull(), F.hash("sender_id"))
            if self._hashed
            else user_id()
        )
        keyed_df = with_log_date(log).withColumn(self._member, user_key)
        return keyed_df.groupBy(LOG_DATE, self._member).agg(
            count("*").alias("messages"), _count_malformed_times()
        )

    def _counts_of(self, batch_id: str, days: Collection[date] | None) -> DataFrame:
        stored = self._users.parts(days).filter(col(BATCH_ID) == batch_id)
        return stored.groupBy(LOG_DATE).agg(
            F.sum("messages").alias("total_messages"),
            F.sum("first_seen").alias("unique_users"),
        )


class FallbackStats(DailyStats):
    """``total_queries`` and ``fallback_queries`` per ``log_date`` and ``intent_group``.

    A group is a final intent exactly as stored, with null as an empty string. Groups too long for
    the column are excluded and reported, never truncated. With `bucketed`, a new table is split
    into `buckets` by intent group, so that reports per intent need no shuffle.
    """

    task_name = "gold_fallback_stats"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = FALLBACK_STATS,
        *,
        bucketed: bool = False,
        buckets: int = 3,
    ):
        counts = DailyTable(
            warehouse,
            name,
            {"intent_group": f"varchar({MAX_GROUP_LENGTH})"},
            ["total_queries", "fallback_queries"],
            bucket_by="intent_group" if bucketed else None,
            buckets=buckets,
        )
        super().__init__(name, counts)

    def refresh(
        self, log: DataFrame, days: Collection[date] | None = None
    ) -> dict[str, int]:
        per_group = _count_by_intent_group(
            log if days is None else filter_by_days(log, days)
        )
        return self.counts.replace_days(
            per_group,
            new_id("refresh"),
            days,
            [*_undated_metric_names(days), "long_intent_rows"],
        )

    def accumulate(self, batch: DataFrame, batch_id: str) -> None:
        self.counts.add(_count_by_intent_group(batch), batch_id)


def _count_by_intent_group(log: DataFrame) -> DataFrame:
    """Count queries per day and intent group; rows that the table can't store get a null date."""
    keyed_df = with_log_date(log).withColumn("intent_group", intent_label())
    counts = keyed_df.groupBy(LOG_DATE, "intent_group").agg(
        count("*").alias("total_queries"), _count_malformed_times()
    )
    total = col("total_queries")
    too_long = is_too_long("intent_group")
    return counts.withColumns(
        {
            LOG_DATE: when(~too_long, col(LOG_DATE)),
            "fallback_queries": when(is_fallback("intent_group"), total).otherwise(0),
            "long_intent_rows": when(too_long, total),
        }
    )


def _undated_metric_names(days: Collection[date] | None) -> list[str]:
    return ["malformed_times"] if days is None else []


def _count_malformed_times() -> Column:
    return expr(
        f"count_if({LOG_DATE} IS NULL AND created_time != '') AS malformed_times"
    )
