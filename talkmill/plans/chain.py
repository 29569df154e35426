"""End-to-end pipeline from the raw exports to the dashboard charts."""

from pyspark.sql import DataFrame

from talkmill.plans.dashboard import all_charts
from talkmill.plans.log_batch import LoadOptions
from talkmill.plans.log_load import load_log
from talkmill.plans.stats_load import refresh_new_loads
from talkmill.tables.stats import ChatStats, FallbackStats
from talkmill.tables.store import LogStore


def exports_to_charts(
    chats: DataFrame,
    predictions: DataFrame,
    store: LogStore,
    chat_stats: ChatStats,
    fallback_stats: FallbackStats,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the log, refresh both daily tables and compute the chart data from them.

    The run is incremental: only new rows are loaded, and only their days are recomputed. A failed
    stage raises, leaving the downstream stages for the next run. Reruns are idempotent.
    """
    load_log(chats, predictions, store, options)
    refresh_new_loads([chat_stats, fallback_stats], store.log, store.history)
    return all_charts(chat_stats.read(), fallback_stats.read())
