"""Load, aggregate and analyse chatbot logs with Apache Spark.

Two raw exports, user chat messages and bot intent predictions, are cleaned and joined into a single
log table. Daily statistics are derived from that table, and both feed the dashboards and analyses.
"""

from talkmill.plans.chain import exports_to_charts
from talkmill.plans.erasure import erase_users
from talkmill.plans.log_archive import archive_old_days
from talkmill.plans.log_batch import ChatScope, LoadOptions
from talkmill.plans.log_load import load_log
from talkmill.plans.log_upsert import upsert_log
from talkmill.plans.stats_load import load_statistics, refresh_yesterday
from talkmill.sources.exports import read_export
from talkmill.tables.log import SchemaPolicy
from talkmill.tables.stats import ChatStats, FallbackStats
from talkmill.tables.store import LogStore
from talkmill.tables.warehouse import Warehouse

__version__ = "0.2.0"

__all__ = [
    "ChatScope",
    "ChatStats",
    "FallbackStats",
    "LoadOptions",
    "LogStore",
    "SchemaPolicy",
    "Warehouse",
    "archive_old_days",
    "erase_users",
    "exports_to_charts",
    "load_log",
    "load_statistics",
    "read_export",
    "refresh_yesterday",
    "upsert_log",
]
