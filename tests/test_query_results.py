"""Compare every query that has a SQL equivalent to DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from talkmill.analysis import expected_sql as analysis_sql
from talkmill.analysis import queries as analysis
from talkmill.audits import expected_sql as audits_sql
from talkmill.audits import queries as audits
from talkmill.plans import expected_sql as plans_sql
from talkmill.plans import log_queries, stats_queries
from talkmill.sources import expected_sql as sources_sql
from talkmill.sources import queries as sources
from tests.support.comparing import assert_query_matches_sql

EXPECTED_SQL_BY_QUERY = {
    log_queries.full_load: plans_sql.FIRST_LOAD_ROWS,
    log_queries.incremental_load: plans_sql.APPENDED_ROWS,
    log_queries.incremental_load_all_chats: plans_sql.APPENDED_ROWS_WITH_ALL_CHATS,
    log_queries.upsert_updates: plans_sql.UPSERTED_LOG,
    log_queries.backfill_chat_columns: plans_sql.LOG_WITH_BACKFILLED_CHATS,
    log_queries.remove_duplicates: plans_sql.DEDUPLICATED_LOG,
    log_queries.repair_times: plans_sql.LOG_WITH_REPAIRED_TIMES,
    log_queries.partition_by_day: plans_sql.ROWS_PER_STORED_DAY,
    log_queries.load_run_metrics: plans_sql.LOAD_METRICS,
    log_queries.archive_old_days: plans_sql.LOG_AND_ARCHIVE,
    stats_queries.chat_stats_load: plans_sql.CHAT_STATS,
    stats_queries.fallback_stats_load: plans_sql.FALLBACK_STATS,
    stats_queries.load_and_verify: plans_sql.DAILY_TABLE_PREVIEWS,
    stats_queries.chat_stats_yesterday: plans_sql.CHAT_STATS_YESTERDAY,
    stats_queries.fallback_stats_yesterday: plans_sql.FALLBACK_STATS_YESTERDAY,
    stats_queries.chat_stats_accumulate: plans_sql.ACCUMULATED_CHAT_STATS,
    stats_queries.fallback_stats_accumulate: plans_sql.ACCUMULATED_FALLBACK_STATS,
    stats_queries.replace_touched_days: plans_sql.FALLBACK_STATS_AFTER_UPSERT,
    stats_queries.backfill_missed_days: plans_sql.CHAT_STATS_OF_MISSED_DAYS,
    stats_queries.load_from_text_lines: plans_sql.CONSOLE_LINE_SUMS,
    stats_queries.daily_user_members: plans_sql.DAILY_USERS,
    stats_queries.users_of_day: plans_sql.USERS_OF_ONE_DAY,
    stats_queries.chart_messages_per_day: plans_sql.MESSAGES_PER_DAY,
    stats_queries.chart_top_intents: plans_sql.RANKED_INTENTS,
    stats_queries.chart_intent_share: plans_sql.INTENT_SHARES,
    stats_queries.report_fallback_pct: plans_sql.FALLBACK_PERCENTAGES,
    stats_queries.intent_history: plans_sql.INTENT_HISTORY,
    stats_queries.intent_lifespans: plans_sql.INTENT_LIFESPANS,
    stats_queries.exports_to_dashboard: plans_sql.CHARTS_FROM_EXPORTS,
    stats_queries.daily_dashboard_refresh: plans_sql.CHARTS_AFTER_LOAD,
    sources.land_typed_predictions: sources_sql.LANDED_PREDICTIONS,
    audits.parse_export_times: audits_sql.PARSED_TIMES,
    audits.export_time_quality: audits_sql.TIME_QUALITY,
    audits.export_duplicate_report: audits_sql.REPEATED_IDS,
    audits.export_join_coverage: audits_sql.JOIN_COVERAGE,
    audits.predictions_lost_to_cutoff: audits_sql.LOST_PREDICTIONS,
    audits.log_row_count: audits_sql.LOG_ROW_COUNT,
    audits.clean_sender_ids: audits_sql.SENDER_SPELLINGS,
    audits.rejected_rows: audits_sql.REJECTED_ROWS,
    audits.stats_reconciliation: audits_sql.RECONCILED_DAYS,
    audits.latest_task_runs: audits_sql.LATEST_RUNS,
    analysis.classify_final_intent: analysis_sql.FINAL_INTENTS,
    analysis.low_confidence_by_intent: analysis_sql.LOW_CONFIDENCE_BY_INTENT,
    analysis.threshold_sweep: analysis_sql.THRESHOLD_SWEEP,
    analysis.rescored_intent_changes: analysis_sql.RESCORED_INTENT_CHANGES,
    analysis.prediction_latency: analysis_sql.PREDICTION_LATENCY,
    analysis.daily_miss_rates: analysis_sql.DAILY_MISS_RATES,
    analysis.top_intents_per_day: analysis_sql.TOP_INTENTS_PER_DAY,
    analysis.forecast_intent_queries: analysis_sql.QUERY_FORECAST,
    analysis.top_missed_messages: analysis_sql.TOP_MISSED_MESSAGES,
    analysis.confusable_intent_groups: analysis_sql.CONFUSABLE_INTENT_GROUPS,
    analysis.users_by_week_and_month: analysis_sql.USERS_BY_PERIOD,
    analysis.rolling_active_users: analysis_sql.ROLLING_ACTIVE_USERS,
    analysis.weekly_retention: analysis_sql.WEEKLY_RETENTION,
    analysis.traffic_by_channel_and_hour: analysis_sql.TRAFFIC_BY_CHANNEL_AND_HOUR,
    analysis.intent_reach: analysis_sql.INTENT_REACH,
    analysis.daily_session_outcomes: analysis_sql.DAILY_SESSION_OUTCOMES,
    analysis.miss_streaks: analysis_sql.MISS_STREAKS,
    analysis.intent_transitions: analysis_sql.INTENT_TRANSITIONS,
    analysis.rephrased_misses: analysis_sql.REPHRASED_MISSES,
    analysis.miss_rate_incidents: analysis_sql.MISS_RATE_INCIDENTS,
    analysis.intent_mix_drift: analysis_sql.INTENT_MIX_DRIFT,
    analysis.repeat_contacts: analysis_sql.REPEAT_CONTACTS,
    analysis.bitmap_users_by_period: analysis_sql.REGULAR_USERS_BY_PERIOD,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, all_dirs):
    """Run comparisons for all selected queries concurrently, since serial runs leave cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {
            query: pool.submit(
                assert_query_matches_sql,
                spark,
                query,
                EXPECTED_SQL_BY_QUERY[query],
                all_dirs,
            )
            for query in (test.callspec.params["query"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_expected_sql(comparisons, query):
    comparisons[query].result()
