"""Independent DuckDB SQL that defines the expected results of the log and statistics queries."""

from talkmill.sql_parts import (
    CUTOFF,
    FINAL_INTENT,
    ISO_FORMAT,
    STORED_FORMAT,
    TYPED_CHATS,
    TYPED_PREDICTIONS,
    parse_strict_time_sql,
    parse_export_time_sql,
    first_per_id,
    grouped_rows,
    latest_per_id,
    valid_rows,
)


def _log_rows_sql(deduped_predictions: str, chats: str, extra_cols: str = "") -> str:
    return f"""
    SELECT p.id, p.id_chatlog, p.intent_name, p.intent_confidence, p.nlu_threshold,
           strftime(p.created_time, {STORED_FORMAT}) AS created_time,
           strftime(p.last_updated_time, {STORED_FORMAT}) AS last_updated_time,
           c.sender_id, c.channel, c.message_text, {FINAL_INTENT} AS final_intent {extra_cols}
    FROM {deduped_predictions} p
    LEFT JOIN {first_per_id(chats)} c ON p.id_chatlog IS NOT DISTINCT FROM c.id"""


def _exclude_stored_sql(query: str) -> str:
    return (
        f"FROM ({query}) r ANTI JOIN processed_logs s ON r.id IS NOT DISTINCT FROM s.id"
    )


def _chat_stats_sql(log: str) -> str:
    return f"""SELECT log_date, count(*) AS total_messages, count(DISTINCT user_id) AS unique_users
    FROM {valid_rows(log)} GROUP BY log_date"""


def _fallback_stats_sql(log: str) -> str:
    return f"""SELECT log_date, intent_group, count(*) AS total_queries,
           count(*) FILTER (final_intent = 'fallback') AS fallback_queries
    FROM {grouped_rows(log)} GROUP BY log_date, intent_group"""


def _intent_totals_sql(log: str) -> str:
    return f"""SELECT intent_group, count(*) AS total,
           row_number() OVER (ORDER BY count(*) DESC, intent_group)::INT AS place,
           count(*) / sum(count(*)) OVER () AS share
    FROM {grouped_rows(log)} GROUP BY intent_group"""


def _charts_sql(log: str) -> str:
    return f"""
    WITH loaded AS {log}, intents AS ({_intent_totals_sql("loaded")})
    SELECT 'messages_per_day' AS chart, log_date::VARCHAR AS label, total_messages AS total,
           row_number() OVER (ORDER BY log_date)::INT AS place, NULL::DOUBLE AS share
    FROM ({_chat_stats_sql("loaded")})
    UNION ALL SELECT 'top_intents', intent_group, total, place, NULL FROM intents
    UNION ALL SELECT 'intent_share', intent_group, total, NULL, share FROM intents"""


_NEW_CHATS = f"(FROM {TYPED_CHATS} WHERE {CUTOFF} IS NULL OR created_time > {CUTOFF})"
_NEW_PREDICTIONS = f"""(FROM {TYPED_PREDICTIONS}
    WHERE {CUTOFF} IS NULL OR greatest(created_time, last_updated_time) > {CUTOFF})"""

FIRST_LOAD_ROWS = _log_rows_sql(first_per_id(TYPED_PREDICTIONS), TYPED_CHATS)
APPENDED_ROWS = _exclude_stored_sql(
    _log_rows_sql(first_per_id(_NEW_PREDICTIONS), _NEW_CHATS)
)
APPENDED_ROWS_WITH_ALL_CHATS = _exclude_stored_sql(
    _log_rows_sql(first_per_id(_NEW_PREDICTIONS), TYPED_CHATS)
)
APPENDED_ROWS_WITH_EXPORT_DATE = _exclude_stored_sql(
    _log_rows_sql(first_per_id(_NEW_PREDICTIONS), _NEW_CHATS, ", p.export_date")
)
LOG_AFTER_LOAD = f"(FROM processed_logs UNION ALL {APPENDED_ROWS})"

LOAD_METRICS = f"""
WITH merged AS (SELECT DISTINCT id FROM {_NEW_PREDICTIONS}), written AS ({APPENDED_ROWS})
SELECT (SELECT count(*) FROM chat_logs) AS chat_rows,
       (SELECT count(*) FROM bot_predictions) AS prediction_rows,
       (SELECT count(*) FROM {_NEW_CHATS}) AS chats_after_filter,
       (SELECT count(*) FROM {_NEW_PREDICTIONS}) AS predictions_after_filter,
       (SELECT count(*) FROM merged) AS merged_rows,
       (SELECT count(*) FROM merged) - (SELECT count(*) FROM written) AS already_stored,
       (SELECT count(*) FROM written) AS written_rows,
       strftime({CUTOFF}, {ISO_FORMAT}) AS cutoff_before,
       strftime(greatest({CUTOFF}, (SELECT max(created_time)::TIMESTAMP FROM written)),
                {ISO_FORMAT}) AS cutoff_after
"""

UPSERTED_LOG = f"""
WITH changes AS ({_log_rows_sql(latest_per_id(_NEW_PREDICTIONS), TYPED_CHATS)})
SELECT s.*, 'kept' AS outcome FROM processed_logs s ANTI JOIN changes c ON s.id = c.id
UNION ALL
SELECT s.id, s.id_chatlog, c.intent_name, c.intent_confidence, c.nlu_threshold, s.created_time,
       c.last_updated_time, s.sender_id, s.channel, s.message_text, c.final_intent, 'updated'
FROM processed_logs s JOIN changes c ON s.id = c.id
UNION ALL
SELECT c.*, 'inserted' FROM changes c ANTI JOIN processed_logs s ON s.id = c.id
"""

DEDUPLICATED_LOG = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM processed_logs
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY {parse_strict_time_sql("last_updated_time")}, id_chatlog, intent_name, intent_confidence,
             nlu_threshold, created_time, last_updated_time, sender_id, channel, message_text,
             final_intent)
"""

LOG_WITH_REPAIRED_TIMES = f"""
SELECT * EXCLUDE (created, updated) REPLACE (created AS created_time, updated AS last_updated_time),
       created IS DISTINCT FROM l.created_time
           OR updated IS DISTINCT FROM l.last_updated_time AS changed
FROM (SELECT *, strftime({parse_export_time_sql("created_time")}, {STORED_FORMAT}) AS created,
             strftime({parse_export_time_sql("last_updated_time")}, {STORED_FORMAT}) AS updated
      FROM processed_logs) l
"""

LOG_WITH_BACKFILLED_CHATS = f"""
SELECT s.* REPLACE (coalesce(s.sender_id, c.sender_id) AS sender_id,
                    coalesce(s.channel, c.channel) AS channel,
                    coalesce(s.message_text, c.message_text) AS message_text),
       c.id IS NOT NULL AS repaired
FROM processed_logs s
LEFT JOIN {first_per_id("chat_logs")} c
    ON c.id = if(coalesce(s.sender_id, s.channel, s.message_text) IS NULL, s.id_chatlog, NULL)
"""

ROWS_PER_STORED_DAY = f"""
SELECT log_time::DATE AS log_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       strftime(min(log_time), {STORED_FORMAT}) AS first_time,
       strftime(max(log_time), {STORED_FORMAT}) AS last_time
FROM (SELECT id, {parse_strict_time_sql("created_time")} AS log_time FROM processed_logs)
GROUP BY log_date
"""

CHAT_STATS = _chat_stats_sql("processed_logs")
FALLBACK_STATS = _fallback_stats_sql("processed_logs")
CHAT_STATS_YESTERDAY = f"FROM ({CHAT_STATS}) WHERE log_date = DATE '2024-04-28'"
FALLBACK_STATS_YESTERDAY = f"FROM ({FALLBACK_STATS}) WHERE log_date = DATE '2024-04-28'"
DAILY_USERS = (
    f"SELECT DISTINCT log_date, sender_id FROM {valid_rows()} WHERE sender_id != ''"
)
USERS_OF_ONE_DAY = (
    f"SELECT sender_id FROM ({DAILY_USERS}) WHERE log_date = DATE '2024-04-28'"
)

DAILY_TABLE_PREVIEWS = f"""
FROM (
    SELECT 'gold_chat_stats_daily' AS table_name,
           row_number() OVER (ORDER BY log_date)::INT AS row_no, count(*) OVER () AS table_rows,
           log_date, NULL AS intent_group, total_messages AS total, unique_users,
           NULL AS fallback_queries
    FROM ({CHAT_STATS})
    UNION ALL
    SELECT 'gold_fallback_stats_daily', row_number() OVER (ORDER BY log_date, intent_group)::INT,
           count(*) OVER (), log_date, intent_group, total_queries, NULL, fallback_queries
    FROM ({FALLBACK_STATS}))
WHERE row_no <= 10
"""

CHAT_STATS_OF_MISSED_DAYS = f"""
WITH nights AS (
    SELECT create_time::DATE - 1 AS day, run_state FROM task_runs
    WHERE task_name = 'gold_chat_stats')
SELECT *, (SELECT count(*) FROM nights WHERE day = log_date AND run_state = 'FAILED') AS failed_runs
FROM ({CHAT_STATS})
WHERE log_date < DATE '2024-04-29'
  AND log_date NOT IN (SELECT day FROM nights WHERE run_state = 'SUCCESS')
"""

ACCUMULATED_CHAT_STATS = f"""
SELECT log_date, coalesce(b.total_messages, 0) AS messages_before,
       coalesce(b.unique_users, 0) AS users_before, a.total_messages, a.unique_users
FROM ({_chat_stats_sql(LOG_AFTER_LOAD)}) a LEFT JOIN ({CHAT_STATS}) b USING (log_date)
"""

ACCUMULATED_FALLBACK_STATS = f"""
SELECT log_date, intent_group, coalesce(b.total_queries, 0) AS queries_before,
       a.total_queries, a.fallback_queries
FROM ({_fallback_stats_sql(LOG_AFTER_LOAD)}) a
LEFT JOIN ({FALLBACK_STATS}) b USING (log_date, intent_group)
"""

FALLBACK_STATS_AFTER_UPSERT = f"""
WITH merged AS ({UPSERTED_LOG})
SELECT *, log_date IN (SELECT log_date FROM {valid_rows("merged")} WHERE outcome != 'kept')
           AS refreshed
FROM ({_fallback_stats_sql("merged")})
"""

CONSOLE_LINE_SUMS = rf"""
WITH split AS (
    SELECT list_transform(
        string_split(regexp_replace(line_text, '["“”]', '', 'g'), ','),
        lambda field: regexp_replace(field, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS f
    FROM stat_lines)
SELECT {parse_strict_time_sql("f[1] || ' 00:00:00'")}::DATE AS log_date, f[2] AS intent_group,
       sum(coalesce(try_cast(f[3] AS BIGINT), 0))::BIGINT AS total_queries,
       sum(coalesce(try_cast(f[4] AS BIGINT), 0))::BIGINT AS fallback_queries,
       count(*) AS line_count
FROM split
WHERE log_date IS NOT NULL AND length(f[2]) <= 100
  AND regexp_full_match(f[3], '\d{{0,9}}') AND regexp_full_match(f[4], '\d{{0,9}}')
GROUP BY log_date, intent_group
"""

MESSAGES_PER_DAY = f"SELECT log_date, total_messages FROM ({CHAT_STATS})"
RANKED_INTENTS = (
    f"SELECT intent_group, total, place FROM ({_intent_totals_sql('processed_logs')})"
)
INTENT_SHARES = (
    f"SELECT intent_group, total, share FROM ({_intent_totals_sql('processed_logs')})"
)

FALLBACK_PERCENTAGES = f"""
SELECT intent_group, count(*) AS total, count(*) FILTER (final_intent = 'fallback') AS fallback,
       round(100 * fallback / total, 2) AS fallback_pct
FROM {grouped_rows()} GROUP BY intent_group
"""

INTENT_HISTORY = f"""
SELECT intent_group, min(log_date) AS first_day, max(log_date) AS last_day,
       count(*) AS active_days, sum(queries)::BIGINT AS total,
       last(log_date ORDER BY queries, log_date) AS peak_day, max(queries) AS peak_queries
FROM (SELECT intent_group, log_date, count(*) AS queries FROM {grouped_rows()} GROUP BY ALL)
GROUP BY intent_group
"""

INTENT_LIFESPANS = f"""
WITH days AS ({FALLBACK_STATS})
SELECT intent_group, min(log_date) AS first_day, max(log_date) AS last_day,
       count(*) AS active_days, sum(queries)::BIGINT AS total_queries,
       first(log_date ORDER BY queries DESC, log_date) AS peak_day, max(queries) AS peak_queries,
       coalesce(max(next_day - log_date - 1), 0)::INT AS longest_gap_days,
       ((SELECT max(log_date) FROM days) - max(log_date))::INT AS silent_days
FROM (SELECT intent_group, log_date, total_queries AS queries,
             (SELECT min(log_date) FROM days later
              WHERE later.intent_group = d.intent_group AND later.log_date > d.log_date) AS next_day
      FROM days d)
GROUP BY intent_group
"""

LOG_AND_ARCHIVE = f"""
SELECT *, if({parse_strict_time_sql("created_time")} < DATE '2024-04-22', 'archive', 'log') AS stored_in
FROM processed_logs
UNION ALL SELECT *, 'log' FROM ({APPENDED_ROWS})
"""

CHARTS_FROM_EXPORTS = _charts_sql(f"({FIRST_LOAD_ROWS})")
CHARTS_AFTER_LOAD = _charts_sql(LOG_AFTER_LOAD)
