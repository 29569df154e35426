"""Shared SQL fragments for the DuckDB reference queries in the ``expected_sql`` modules.

The reference queries define each expected result in simple single-node SQL. They share no logic
with the Spark jobs, and the tests compare the two. They read views named after the tables in a data
folder. The library itself never runs them.
"""

IS_MISS = "coalesce(final_intent IN ('fallback', 'bot_khong_hieu'), false)"
IS_SCORED = "coalesce(NOT isnan(intent_confidence) AND NOT isnan(nlu_threshold), false)"
FINAL_INTENT = f"""CASE WHEN intent_name = 'fallback' THEN 'fallback'
    WHEN {IS_SCORED} AND intent_confidence < nlu_threshold THEN 'bot_khong_hieu'
    ELSE intent_name END"""
STORED_FORMAT = "'%Y-%m-%d %H:%M:%S'"
ISO_FORMAT = "'%Y-%m-%dT%H:%M:%S'"


def normalise_time_separators(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '(\d\d)\.(\d\d)\.(\d\d)(\.\d+)?', '\1:\2:\3\4', 'g')"
    )


def parse_export_time_sql(expr: str) -> str:
    """Build SQL that parses `expr` as an export timestamp, yielding null if it is invalid."""
    normalised = f"upper({normalise_time_separators(expr)})"
    time_pattern = r"\d\d:[0-5]\d:[0-5]\d(\.\d{1,9})?"
    timestamp_pattern = rf"\d\d-[A-Z]{{3}}-\d\d {time_pattern}( [AP]M)?|(\d\d/\d\d/\d{{4}}|\d{{4}}-\d\d-\d\d) {time_pattern}"
    truncated = rf"regexp_replace(regexp_replace({normalised}, '\.\d+', ''), '([A-Z])-', '\1-20')"
    formats = f"['%d-%b-%Y %I:%M:%S %p', '%d-%b-%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', {STORED_FORMAT}]"
    microseconds = rf"rpad(regexp_extract({normalised}, '\.(\d+)', 1), 6, '0')::BIGINT"
    return f"""CASE WHEN regexp_full_match({normalised}, '{timestamp_pattern}')
        THEN try_strptime({truncated}, {formats}) + to_microseconds({microseconds}) END"""


def parse_strict_time_sql(expr: str, fmt: str = STORED_FORMAT) -> str:
    """Build SQL that parses `expr` as a timestamp if it round-trips through `fmt`, else null."""
    parsed = f"try_strptime({expr}, {fmt})"
    return f"if(length({expr}) = 19 AND strftime({parsed}, {fmt}) = {expr}, {parsed}, NULL)"


def first_per_id(relation: str, order_by: str = "src_ord") -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"


def latest_per_id(predictions: str) -> str:
    with_id = f"(FROM {predictions} WHERE id IS NOT NULL)"
    return first_per_id(with_id, "last_updated_time DESC NULLS LAST, src_ord DESC")


def valid_rows(log: str = "processed_logs") -> str:
    """Select `log` rows with a valid time, adding log_time, log_date, user_id and intent_group."""
    return f"""(
        SELECT *, log_time::DATE AS log_date, nullif(sender_id, '') AS user_id,
               coalesce(final_intent, '') AS intent_group
        FROM (SELECT *, {parse_strict_time_sql("created_time")} AS log_time FROM {log})
        WHERE log_time IS NOT NULL)"""


def grouped_rows(log: str = "processed_logs") -> str:
    """Select valid `log` rows whose intent group is within the daily tables' length limit."""
    return f"(FROM {valid_rows(log)} WHERE length(intent_group) <= 100)"


def expand_by_period(relation: str) -> str:
    """Repeat each row for the week, month and all-time grains, adding grain and period_start."""
    return f"""(
        SELECT *, CASE grain WHEN 'week' THEN date_trunc('week', log_date)
                  WHEN 'month' THEN date_trunc('month', log_date) END::DATE AS period_start
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM {relation}))"""


TYPED_CHATS = f"(SELECT * REPLACE ({parse_export_time_sql('created_time')} AS created_time) FROM chat_logs)"
TYPED_PREDICTIONS = f"""(
    SELECT * REPLACE (
        {parse_export_time_sql("created_time")} AS created_time,
        {parse_export_time_sql("last_updated_time")} AS last_updated_time,
        if(isnan(intent_confidence), NULL, intent_confidence) AS intent_confidence,
        if(isnan(nlu_threshold), NULL, nlu_threshold) AS nlu_threshold)
    FROM bot_predictions)"""
CUTOFF = f"""(
    SELECT max({parse_strict_time_sql("saved", ISO_FORMAT)})
    FROM (SELECT try(json_text ->> 'last_processed_timestamp') AS saved FROM load_checkpoints))"""
