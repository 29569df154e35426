"""Streaming jobs that consume processed log rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from talkmill.functions.intents import is_miss
from talkmill.functions.times import format_stored_time
from talkmill.operators import sessions
from talkmill.operators.days import get_time_bounds, filter_valid_times
from talkmill.runtime import materialized, session_settings
from talkmill.streaming.runner import StreamRun
from talkmill.tables.batches import KeyedTable
from talkmill.tables.stats import DailyStats
from talkmill.tables.warehouse import Warehouse

# The only log columns these jobs read.
LOG_ROW_SCHEMA = "created_time string, sender_id string, final_intent string"


def stream_daily_stats(
    log_df: DataFrame, stats: DailyStats, run: StreamRun
) -> StreamingQuery:
    """Merge every micro-batch into one of the daily tables, exactly once."""
    return run.start(
        log_df.select("created_time", "sender_id", "final_intent"), stats.accumulate
    )


class MissRateWindows:
    """Sliding-window miss rate, used to detect bot outages on the day they happen."""

    _COLUMNS = "window_start timestamp_ntz, total_queries bigint, misses bigint"
    # The state holds two counts per window: a few megabytes a year, regardless of traffic.
    _STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, warehouse: Warehouse, name: str = "miss_rate_windows"):
        # The stream emits running totals that never decrease, so the maximum is the latest value.
        merge_exprs = {"total_queries": "max(total_queries)", "misses": "max(misses)"}
        self.table = KeyedTable(warehouse, name, self._COLUMNS, merge_exprs)

    def read(self) -> DataFrame:
        """Return one row per non-empty window."""
        return self.table.read().withColumn(
            "miss_rate", col("misses") / col("total_queries")
        )

    def follow(
        self,
        log_df: DataFrame,
        run: StreamRun,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ) -> StreamingQuery:
        """Start a query that updates the table; each batch upserts only the windows it changed."""
        windows_df = (
            filter_valid_times(log_df)
            .groupBy(window("log_time", window_duration, slide_duration))
            .agg(count("*").alias("total_queries"), count_if(is_miss()).alias("misses"))
            .selectExpr("window.start AS window_start", "total_queries", "misses")
        )
        with session_settings(log_df.sparkSession, self._STATE_SETTINGS):
            return run.start(windows_df, self.table.upsert, mode="update")


class UserSessions:
    """Sessions per user, including open ones. A late row may extend a session or merge two.

    Each batch merges its spans with the stored sessions they could affect. It then adds the merged
    sessions and retracts the ones they replace, so only the changes are written.
    """

    _COLUMNS = (
        "sender_id string, first_time timestamp_ntz, last_time timestamp_ntz, "
        "messages bigint, misses bigint"
    )

    def __init__(self, warehouse: Warehouse, name: str = "user_sessions"):
        merge_exprs = {"messages": "sum(messages)", "misses": "sum(misses)"}
        self.table = KeyedTable(
            warehouse, name, self._COLUMNS, merge_exprs, keep="messages != 0"
        )

    def read(self) -> DataFrame:
        """Return one row per session, with its first and last timestamps in the storage format."""
        formatted_times = {
            name: format_stored_time(col(name)) for name in ("first_time", "last_time")
        }
        return self.table.read().withColumns(formatted_times)

    def follow(self, log_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that updates the table from a stream of log rows."""
        turns_df = sessions.get_user_turns(log_df).select(
            "sender_id", "log_time", "final_intent"
        )
        return run.start(turns_df, self._absorb)

    def _absorb(self, turns_df: DataFrame, batch_id: str) -> None:
        with materialized(sessions.aggregate_spans(turns_df)) as spans_df:
            affected_df = self.table.merged(self._within_reach(spans_df, batch_id))
            merged_df = sessions.merge_spans(spans_df.unionByName(affected_df))
            retractions_df = affected_df.withColumns(
                {name: -col(name) for name in ("messages", "misses")}
            )
            self.table.upsert(merged_df.unionByName(retractions_df), batch_id)

    def _within_reach(self, spans_df: DataFrame, batch_id: str) -> DataFrame:
        """Return earlier batches' changes for the users in `spans_df`, near its time range."""
        earliest, latest = get_time_bounds(
            spans_df, "first_time", "last_time", sessions.SESSION_GAP_SECONDS
        )
        return (
            self.table.changes.read_without(batch_id)
            .filter((col("last_time") >= earliest) & (col("first_time") <= latest))
            .join(spans_df.select("sender_id"), "sender_id", "semi")
        )
