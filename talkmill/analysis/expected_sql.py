"""Independent DuckDB reference queries that define the expected results of the analyses."""

from talkmill.sql_parts import (
    FINAL_INTENT,
    IS_MISS,
    IS_SCORED,
    TYPED_CHATS,
    TYPED_PREDICTIONS,
    expand_by_period,
    first_per_id,
    grouped_rows,
    latest_per_id,
    valid_rows,
)

FINAL_INTENTS = f"""
SELECT src_ord, id, {FINAL_INTENT} AS final_intent,
       CASE WHEN intent_name = 'fallback' THEN 'fallback' WHEN NOT {IS_SCORED} THEN 'unscored'
            WHEN intent_confidence < nlu_threshold THEN 'low_confidence'
            ELSE 'accepted' END AS reason
FROM bot_predictions
"""

_ATTEMPTED_PREDICTIONS = f"""(
    SELECT coalesce(intent_name, '') AS predicted_intent, intent_confidence,
           {IS_SCORED} AS is_scored, intent_confidence < nlu_threshold AS is_low
    FROM {first_per_id("bot_predictions")} WHERE intent_name IS DISTINCT FROM 'fallback')"""

LOW_CONFIDENCE_BY_INTENT = f"""
SELECT predicted_intent, count(*) AS predictions, count(*) FILTER (is_scored) AS scored,
       count(*) FILTER (is_scored AND is_low) AS low_confidence,
       low_confidence / nullif(scored, 0) AS low_share,
       avg(intent_confidence) FILTER (is_scored) AS mean_confidence
FROM {_ATTEMPTED_PREDICTIONS} GROUP BY predicted_intent
"""

THRESHOLD_SWEEP = f"""
SELECT predicted_intent, pct::INT AS threshold_pct, count(*) AS scored,
       count(*) FILTER (intent_confidence < pct / 100) AS rejected,
       count(*) FILTER (intent_confidence < pct / 100 AND NOT is_low) AS newly_rejected,
       count(*) FILTER (intent_confidence >= pct / 100 AND is_low) AS newly_accepted
FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM {_ATTEMPTED_PREDICTIONS} WHERE is_scored)
GROUP BY predicted_intent, pct
"""

RESCORED_INTENT_CHANGES = f"""
SELECT coalesce(s.final_intent, '') AS old_intent, new_intent, count(DISTINCT id) AS predictions
FROM (SELECT id, coalesce({FINAL_INTENT}, '') AS new_intent FROM {latest_per_id(TYPED_PREDICTIONS)})
JOIN processed_logs s USING (id)
GROUP BY old_intent, new_intent
"""

PREDICTION_LATENCY = f"""
WITH waits AS (
    SELECT c.created_time::DATE AS log_date, coalesce(c.channel, '') AS channel,
           epoch_us(min(p.created_time)) - epoch_us(c.created_time) AS wait
    FROM {first_per_id(TYPED_CHATS)} c
    JOIN {first_per_id(TYPED_PREDICTIONS)} p ON p.id_chatlog = c.id AND p.id IS NOT NULL
    GROUP BY c.id, c.created_time, c.channel HAVING wait IS NOT NULL)
SELECT * EXCLUDE (sorted), sorted[ceil(len(sorted) * 0.5)::BIGINT] AS p50_us,
       sorted[ceil(len(sorted) * 0.95)::BIGINT] AS p95_us, sorted[-1] AS max_us
FROM (SELECT log_date, channel, count(*) AS answered_chats,
             count(*) FILTER (wait < 0) AS negative_waits,
             list(wait ORDER BY wait) FILTER (wait >= 0) AS sorted
      FROM waits GROUP BY log_date, channel)
"""

DAILY_MISS_RATES = f"""
SELECT *, (fallback_queries + not_understood) / total_queries AS miss_rate,
       sum(fallback_queries + not_understood) OVER w / sum(total_queries) OVER w AS miss_rate_7d
FROM (SELECT log_date, count(*) AS total_queries,
             count(*) FILTER (final_intent = 'fallback') AS fallback_queries,
             count(*) FILTER (final_intent = 'bot_khong_hieu') AS not_understood
      FROM {valid_rows()} GROUP BY log_date)
WINDOW w AS (ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

TOP_INTENTS_PER_DAY = f"""
WITH days AS (SELECT log_date, intent_group, count(*) AS n FROM {grouped_rows()} GROUP BY ALL)
SELECT d.log_date,
       row_number() OVER (PARTITION BY d.log_date ORDER BY d.n DESC, d.intent_group)::INT AS place,
       d.intent_group, d.n AS total_queries, d.n - coalesce(y.n, 0) AS day_change
FROM days d LEFT JOIN days y ON y.intent_group = d.intent_group AND y.log_date = d.log_date - 1
QUALIFY place <= 5
"""

QUERY_FORECAST = f"""
WITH past AS (
    SELECT intent_group, log_date, count(*) AS n FROM {grouped_rows()}
    WHERE log_date < DATE '2024-04-29' GROUP BY ALL),
span AS (SELECT DATE '2024-04-29' - min(log_date) AS days FROM past),
filled AS (
    SELECT intent_group, day, dayofweek(log_date) AS weekday, coalesce(n, 0) AS n
    FROM (SELECT *, DATE '2024-04-29' + day::INT AS log_date
          FROM (SELECT intent_group, unnest(range(-(FROM span), 0)) AS day
                FROM (SELECT DISTINCT intent_group FROM past) WHERE (FROM span) >= 14))
    LEFT JOIN past USING (intent_group, log_date)),
weekdays AS (
    SELECT intent_group, max(day) + 7 AS ahead, avg(day) AS mean_day, avg(n) AS mean_n,
           sum(regr_sxy(n, day)) OVER g / sum(regr_sxx(n, day)) OVER g AS slope
    FROM filled GROUP BY intent_group, weekday WINDOW g AS (PARTITION BY intent_group))
SELECT intent_group, DATE '2024-04-29' + ahead::INT AS forecast_date,
       greatest(mean_n + slope * (ahead - mean_day), 0.01) AS expected_queries
FROM weekdays
"""

_PHRASE = r"trim(regexp_replace(lower(nfc_normalize(message_text)), '[ \t\r\n]+', ' ', 'g'), ' ')"

TOP_MISSED_MESSAGES = f"""
SELECT phrase, row_number() OVER (ORDER BY misses DESC, phrase)::INT AS place, * EXCLUDE (phrase)
FROM (SELECT {_PHRASE} AS phrase,
             count(*) FILTER ({IS_MISS}) AS misses, count(*) AS total_rows,
             count(DISTINCT nullif(sender_id, '')) FILTER ({IS_MISS}) AS missed_users
      FROM processed_logs GROUP BY phrase)
WHERE phrase != '' AND misses > 0
QUALIFY place <= 100
"""

CONFUSABLE_INTENT_GROUPS = """
WITH RECURSIVE
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY intent_name) AS chats
    FROM (SELECT DISTINCT id_chatlog, intent_name FROM processed_logs
          WHERE id_chatlog IS NOT NULL AND intent_name NOT IN ('', 'fallback'))),
links AS (
    SELECT a.intent_name AS source, b.intent_name AS target
    FROM pairs a JOIN pairs b USING (id_chatlog)
    GROUP BY source, target, a.chats, b.chats
    HAVING count(*) >= 2 AND count(*) * 20 >= least(a.chats, b.chats)),
reach AS (
    SELECT intent_name, chats, intent_name AS reached FROM pairs
    UNION
    SELECT intent_name, chats, target FROM reach JOIN links ON reached = source)
SELECT intent_name, chats, min(reached) AS group_name, count(*) AS group_size
FROM reach GROUP BY intent_name, chats
"""

USERS_BY_PERIOD = f"""
SELECT grain, period_start, count(*) AS total_messages, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT row(log_date, user_id)) FILTER (user_id IS NOT NULL) AS user_days
FROM {expand_by_period(valid_rows())} GROUP BY grain, period_start
"""

ROLLING_ACTIVE_USERS = f"""
WITH visits AS (
    SELECT DISTINCT log_date AS day, user_id, min(log_date) OVER (PARTITION BY user_id) AS first_day
    FROM {valid_rows()})
SELECT log_date, count(DISTINCT user_id) FILTER (first_day = log_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = log_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > log_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS log_date FROM visits)
JOIN visits ON day BETWEEN log_date - 27 AND log_date
GROUP BY log_date
"""

WEEKLY_RETENTION = f"""
WITH visits AS (
    SELECT user_id, date_trunc('week', log_date)::DATE AS week,
           date_trunc('week', min(log_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM {valid_rows()} WHERE user_id IS NOT NULL),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_later, cohort_users
"""

TRAFFIC_BY_CHANNEL_AND_HOUR = f"""
SELECT channel, hour_of_day, count(*) AS messages, count(*) FILTER ({IS_MISS}) AS misses,
       count(DISTINCT user_id) AS unique_users
FROM (SELECT * REPLACE (coalesce(channel, '') AS channel), hour(log_time)::INT AS hour_of_day
      FROM {valid_rows()})
GROUP BY CUBE (channel, hour_of_day) HAVING count(*) > 0
"""

INTENT_REACH = f"""
SELECT intent_group, count(DISTINCT log_date) AS active_days,
       count(DISTINCT id_chatlog) AS distinct_chats, count(DISTINCT user_id) AS unique_users
FROM {grouped_rows()} GROUP BY intent_group
"""

# Sessionised log rows, with a per-user row number and session number.
SESSION_TURNS = f"""(
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY sender_id ORDER BY place) AS session_no
    FROM (SELECT sender_id, created_time, log_time, intent_group, {IS_MISS} AS is_miss, phrase,
                 row_number() OVER w AS place, log_time - lag(log_time) OVER w AS pause
          FROM (SELECT *, {_PHRASE} AS phrase FROM {valid_rows()} WHERE user_id IS NOT NULL)
          WINDOW w AS (
              PARTITION BY sender_id
              ORDER BY log_time, id NULLS FIRST, final_intent NULLS FIRST, phrase NULLS FIRST)))"""

_NEXT_INTENT = (
    "lead(intent_group) OVER (PARTITION BY sender_id, session_no ORDER BY place)"
)

DAILY_SESSION_OUTCOMES = f"""
SELECT first_time::DATE AS log_date, count(*) AS sessions, sum(turns)::BIGINT AS messages,
       count(*) FILTER (has_miss) AS sessions_with_miss,
       count(*) FILTER (ends_in_miss) AS ended_in_miss,
       avg(epoch(last_time) - epoch(first_time)) AS mean_seconds
FROM (SELECT min(log_time) AS first_time, max(log_time) AS last_time, count(*) AS turns,
             bool_or(is_miss) AS has_miss, arg_max(is_miss, place) AS ends_in_miss
      FROM {SESSION_TURNS} GROUP BY sender_id, session_no)
GROUP BY log_date
"""

INTENT_TRANSITIONS = f"""
SELECT from_intent, to_intent, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_intent) AS share
FROM (SELECT intent_group AS from_intent, {_NEXT_INTENT} AS to_intent FROM {SESSION_TURNS})
GROUP BY from_intent, to_intent
"""

MISS_STREAKS = f"""
SELECT sender_id, row_number() OVER (PARTITION BY sender_id ORDER BY min(place))::INT AS streak_no,
       min(created_time) AS first_time, max(created_time) AS last_time, count(*) AS misses,
       last(following ORDER BY place) AS next_intent
FROM (SELECT *, {_NEXT_INTENT} AS following,
             count(*) FILTER (NOT is_miss) OVER (PARTITION BY sender_id ORDER BY place) AS run_no
      FROM {SESSION_TURNS})
WHERE is_miss GROUP BY sender_id, session_no, run_no HAVING count(*) >= 2
"""

REPHRASED_MISSES = f"""
SELECT phrase, reached_intent, count(*) AS recoveries, count(DISTINCT sender_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY phrase) AS share
FROM (SELECT *, {_NEXT_INTENT} AS reached_intent FROM {SESSION_TURNS})
WHERE is_miss AND phrase != '' AND reached_intent NOT IN ('', 'fallback', 'bot_khong_hieu')
GROUP BY phrase, reached_intent
QUALIFY users >= 2
"""

REGULAR_USERS_BY_PERIOD = f"""
SELECT grain, period_start, active_days, count(*) AS unique_users,
       count(*) FILTER (days = active_days) AS daily_regulars
FROM (SELECT grain, period_start, active_days, count(DISTINCT log_date) AS days
      FROM (SELECT *, count(DISTINCT log_date) OVER (PARTITION BY grain, period_start) active_days
            FROM {expand_by_period(valid_rows())} WHERE user_id IS NOT NULL)
      GROUP BY grain, period_start, active_days, user_id)
GROUP BY grain, period_start, active_days
"""

MISS_RATE_INCIDENTS = f"""
WITH hourly AS (
    SELECT coalesce(channel, '') AS channel, date_trunc('hour', log_time) AS start_time,
           count(*) AS queries, count(*) FILTER ({IS_MISS}) AS misses
    FROM {valid_rows()} GROUP BY ALL),
abnormal AS (
    SELECT h.*, sum(b.misses) / sum(b.queries) AS usual, h.queries * usual AS expected
    FROM hourly h JOIN hourly b ON b.channel = h.channel
        AND b.start_time >= h.start_time - INTERVAL 7 DAYS AND b.start_time < h.start_time
    GROUP BY h.channel, h.start_time, h.queries, h.misses
    HAVING sum(b.queries) >= 100
       AND h.misses > greatest(expected + sqrt(expected * (1 - usual)) * 3, expected * 1.25))
SELECT channel, min(start_time) AS start_time, count(*) AS hours, sum(queries)::BIGINT AS queries,
       sum(misses)::BIGINT AS misses, sum(expected) AS expected_misses
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY start_time) AS place FROM abnormal)
GROUP BY channel, start_time - to_hours(place)
"""

INTENT_MIX_DRIFT = f"""
WITH shares AS (
    SELECT week, intent_group, count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
    FROM (SELECT *, date_trunc('week', log_date)::DATE AS week FROM {grouped_rows()})
    GROUP BY week, intent_group),
paired AS (
    SELECT week, intent_group, coalesce(a.share, 0) AS p, coalesce(b.share, 0) AS q
    FROM shares a FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM shares) b
        USING (week, intent_group))
SELECT week AS week_start,
       sum(coalesce(p * log2(nullif(p, 0)), 0) + coalesce(q * log2(nullif(q, 0)), 0)
           - (p + q) * log2((p + q) / 2)) / 2 AS divergence,
       first(intent_group ORDER BY abs(p - q) DESC, intent_group) AS top_mover,
       first(p - q ORDER BY abs(p - q) DESC, intent_group) AS share_change
FROM paired GROUP BY week HAVING sum(p) > 0 AND sum(q) > 0
"""

REPEAT_CONTACTS = f"""
WITH contacts AS (
    SELECT DISTINCT user_id, intent_group, log_date FROM {grouped_rows()}
    WHERE user_id IS NOT NULL AND intent_group != '' AND NOT {IS_MISS})
SELECT intent_group, count(*) AS contacts, count(*) FILTER (is_repeated) AS repeated,
       repeated / count(*) AS repeat_rate
FROM (SELECT intent_group, EXISTS (
          FROM contacts l WHERE l.user_id = c.user_id AND l.intent_group = c.intent_group
            AND l.log_date - c.log_date BETWEEN 1 AND 7) AS is_repeated
      FROM contacts c WHERE log_date + 7 < DATE '2024-04-29')
GROUP BY intent_group
"""
