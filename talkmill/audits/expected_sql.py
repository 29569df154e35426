"""Independent DuckDB SQL reference queries for the expected audit results."""

from talkmill.plans.expected_sql import CHAT_STATS, FALLBACK_STATS, LOG_AFTER_LOAD
from talkmill.sql_parts import (
    CUTOFF,
    STORED_FORMAT,
    TYPED_PREDICTIONS,
    parse_strict_time_sql,
    parse_export_time_sql,
    first_per_id,
    normalise_time_separators,
    valid_rows,
)

_TIME_VALUES = f"""(
    SELECT *, {parse_export_time_sql("text")} AS parsed FROM (
        SELECT 'chat_created' AS time_column, src_ord, export_date, created_time AS text
        FROM chat_logs
        UNION ALL
        SELECT 'prediction_created', src_ord, export_date, created_time FROM bot_predictions
        UNION ALL
        SELECT 'prediction_updated', src_ord, export_date, last_updated_time
        FROM bot_predictions))"""

PARSED_TIMES = f"""
SELECT time_column, src_ord, {normalise_time_separators("text")} AS normalised, parsed,
       strftime(parsed, {STORED_FORMAT}) AS stored_text
FROM {_TIME_VALUES}
"""

TIME_QUALITY = f"""
SELECT time_column, export_date, count(*) FILTER (coalesce(text, '') = '') AS blank_rows,
       count(*) - blank_rows - count(parsed) AS unreadable_rows, count(parsed) AS readable_rows,
       strftime(min(parsed), {STORED_FORMAT}) AS earliest,
       strftime(max(parsed), {STORED_FORMAT}) AS latest
FROM {_TIME_VALUES} GROUP BY time_column, export_date
"""

REPEATED_IDS = """
SELECT 'chat' AS export_kind, id, count(*) AS copies,
       count(DISTINCT row(sender_id, created_time, channel, message_text)) AS versions,
       min(src_ord) AS kept_src_ord, max(src_ord) AS last_src_ord
FROM chat_logs GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'predict', id, count(*),
       count(DISTINCT row(id_chatlog, intent_name, intent_confidence, nlu_threshold, created_time,
                          last_updated_time)),
       min(src_ord), max(src_ord)
FROM bot_predictions GROUP BY id HAVING count(*) > 1
"""

JOIN_COVERAGE = f"""
WITH c AS {first_per_id("chat_logs")}, p AS {first_per_id("bot_predictions")}
SELECT export_date, outcome, count(*) AS row_count
FROM (
    SELECT export_date, CASE WHEN id_chatlog IS NULL THEN 'prediction_null_reference'
        WHEN id_chatlog IN (SELECT id FROM c) THEN 'prediction_matched'
        ELSE 'prediction_orphan' END AS outcome
    FROM p
    UNION ALL
    SELECT export_date, CASE WHEN id IS NULL THEN 'chat_null_id'
        WHEN id IN (SELECT id_chatlog FROM p) THEN 'chat_answered' ELSE 'chat_unanswered' END
    FROM c)
GROUP BY export_date, outcome
"""

LOST_PREDICTIONS = f"""
WITH p AS {TYPED_PREDICTIONS}
SELECT id, src_ord, export_date,
       if(created_time IS NULL AND last_updated_time IS NULL, 'no_time', 'late') AS reason,
       (export_date - created_time::DATE)::INT AS days_late
FROM {first_per_id("p")} f
WHERE id IS NOT NULL AND {CUTOFF} IS NOT NULL
  AND NOT EXISTS (FROM processed_logs s WHERE s.id = f.id)
  AND NOT EXISTS (
      FROM p WHERE p.id = f.id AND greatest(p.created_time, p.last_updated_time) > {CUTOFF})
"""

LOG_ROW_COUNT = """
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(id) AS null_id_rows, count(id) - count(DISTINCT id) AS surplus_rows
FROM processed_logs
"""

SENDER_SPELLINGS = r"""
SELECT *, count(*) OVER (PARTITION BY clean_id) AS spellings
FROM (
    SELECT sender_id,
           nullif(regexp_replace(regexp_replace(sender_id, '["“”]', '', 'g'),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS clean_id,
           count(*) AS row_count
    FROM processed_logs WHERE sender_id IS NOT NULL GROUP BY sender_id)
"""

REJECTED_ROWS = f"""
WITH rows AS (SELECT id, created_time, final_intent FROM processed_logs)
SELECT *, 'no_time' AS problem FROM rows WHERE coalesce(created_time, '') = ''
UNION ALL
SELECT *, 'malformed_time' FROM rows
WHERE created_time != '' AND {parse_strict_time_sql("created_time")} IS NULL
UNION ALL
SELECT *, 'intent_too_long' FROM rows WHERE length(final_intent) > 100
"""

RECONCILED_DAYS = f"""
SELECT log_date, log_rows, long_intent_rows, coalesce(total_messages, 0) AS chat_total,
       coalesce(queries, 0)::BIGINT AS intent_total,
       CASE WHEN chat_total = 0 THEN 'missing'
            WHEN log_rows = chat_total AND log_rows = intent_total + long_intent_rows THEN 'ok'
            ELSE 'stale' END AS verdict
FROM (SELECT log_date, count(*) AS log_rows,
             count(*) FILTER (length(final_intent) > 100) AS long_intent_rows
      FROM {valid_rows(LOG_AFTER_LOAD)} GROUP BY log_date)
LEFT JOIN ({CHAT_STATS}) USING (log_date)
LEFT JOIN (SELECT log_date, sum(total_queries) AS queries FROM ({FALLBACK_STATS}) GROUP BY log_date)
    USING (log_date)
"""

LATEST_RUNS = """
SELECT run_id, row_number() OVER (ORDER BY create_time DESC, run_id DESC)::INT AS place,
       * EXCLUDE (run_id)
FROM task_runs QUALIFY place <= 10
"""
