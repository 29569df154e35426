"""DuckDB reference queries that compute exact results for validating the estimates."""

from talkmill.sql_parts import expand_by_period, grouped_rows, valid_rows

EXACT_INTENT_USERS_BY_PERIOD = f"""
SELECT intent_group, grain, period_start, count(*) AS total_queries,
       count(DISTINCT user_id) AS users
FROM {expand_by_period(grouped_rows())} GROUP BY intent_group, grain, period_start
"""

USERS_PER_WEEK = f"""
SELECT date_trunc('week', log_date)::DATE AS week, list(DISTINCT user_id) AS users
FROM {valid_rows()} WHERE user_id IS NOT NULL GROUP BY week
"""

SORTED_CONFIDENCES = f"""
SELECT date_trunc('week', log_date)::DATE AS week_start,
       coalesce(intent_name, '') AS predicted_intent,
       list(intent_confidence ORDER BY intent_confidence) AS confidences
FROM {valid_rows()} WHERE NOT isnan(intent_confidence) GROUP BY week_start, predicted_intent
"""

ROWS_PER_SENDER = """
SELECT sender_id, count(*) AS row_count FROM processed_logs WHERE sender_id != '' GROUP BY sender_id
"""
