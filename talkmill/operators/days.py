"""Derive and filter log dates. A row has a date only if its stored ``created_time`` is valid.

If the log is partitioned by day, its existing ``log_date`` column is used without validation.
"""

from collections.abc import Collection, Iterator
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from talkmill.functions.intents import intent_label, is_too_long
from talkmill.functions.times import matches_stored_format

LOG_DATE = "log_date"

# Beyond this many ranges, evaluating them on every row costs more than predicate pushdown saves.
_MAX_PUSHED_RANGES = 64


def with_log_date(log: DataFrame) -> DataFrame:
    """Add each row's date as ``log_date``: null if its timestamp is null, empty or malformed."""
    if LOG_DATE in log.columns:
        return log
    return log.withColumn(
        LOG_DATE, when(matches_stored_format("created_time"), _parse_created_date())
    )


def filter_valid_dates(log: DataFrame) -> DataFrame:
    """Return the log rows that have a valid date, with that date as ``log_date``."""
    if LOG_DATE not in log.columns:
        log = log.filter(matches_stored_format("created_time")).withColumn(
            LOG_DATE, _parse_created_date()
        )
    return log.filter(f"{LOG_DATE} IS NOT NULL")


def filter_valid_times(log: DataFrame) -> DataFrame:
    """Return the log rows that have a valid timestamp, parsed into ``log_time``."""
    well_formed = log.filter(matches_stored_format("created_time"))
    log_time = expr("try_cast(created_time AS timestamp_ntz)")
    return well_formed.withColumn("log_time", log_time).filter("log_time IS NOT NULL")


def filter_valid_intent_groups(log: DataFrame) -> DataFrame:
    """Return dated rows whose final intent fits the daily tables, adding it as ``intent_group``."""
    return (
        filter_valid_dates(log)
        .filter(~is_too_long())
        .withColumn("intent_group", intent_label())
    )


def filter_by_days(
    log: DataFrame, days: Collection[date], *, invert: bool = False
) -> DataFrame:
    """Return the rows dated in `days`, or in all other days if `invert` is set, pruning the scan.

    A log partitioned by day uses partition pruning. Otherwise, stored timestamp strings sort
    chronologically, so range predicates on them are pushed down to the row-group statistics.
    """
    range_predicates = [
        f"created_time BETWEEN '{first} 00:00:00' AND '{last} 23:59:59'"
        for first, last in _iter_date_ranges(days)
    ]
    if LOG_DATE not in log.columns and 0 < len(range_predicates) <= _MAX_PUSHED_RANGES:
        predicate = expr(" OR ".join(range_predicates))
    else:
        log = with_log_date(log)
        predicate = log_date_in(days)
    return filter_valid_dates(log.filter(~predicate if invert else predicate))


def log_date_in(days: Collection[date]) -> Column:
    """Return whether ``log_date`` is one of `days`."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{LOG_DATE} IN ({date_literals})") if days else lit(False)


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``log_date`` values, which are few enough to collect safely."""
    date_rows = df.select(LOG_DATE).dropna().distinct().collect()
    return sorted(row[LOG_DATE] for row in date_rows)


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str, margin_seconds: int
) -> list[Column]:
    """Return min `start_col` and max `end_col`, widened by the margin, as literals for pushdown."""
    margin = f"INTERVAL {margin_seconds} SECONDS"
    bounds = df.selectExpr(
        f"string(min({start_col}) - {margin})", f"string(max({end_col}) + {margin})"
    )
    return [lit(bound).cast("timestamp_ntz") for bound in bounds.first()]


def explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into week, month and all-time rows, with ``grain`` and ``period_start``."""
    return df.selectExpr(
        "*",
        f"""stack(3, 'week', trunc({LOG_DATE}, 'week'), 'month', trunc({LOG_DATE}, 'month'),
            'all', date(NULL)) AS (grain, period_start)""",
    )


def _parse_created_date() -> Column:
    return expr("try_cast(left(created_time, 10) AS date)")


def _iter_date_ranges(days: Collection[date]) -> Iterator[tuple[date, date]]:
    """Yield the first and last day of each run of consecutive `days`."""
    indexed_days = enumerate(sorted(set(days)))
    for _, run in groupby(
        indexed_days, key=lambda entry: entry[1].toordinal() - entry[0]
    ):
        consecutive_days = [day for _, day in run]
        yield consecutive_days[0], consecutive_days[-1]
