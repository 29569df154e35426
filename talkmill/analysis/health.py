"""Bot health metrics: miss rate anomalies, intent distribution drift and repeat contacts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lead,
    row_number,
    trunc,
)

from talkmill.functions.intents import is_miss
from talkmill.functions.times import slot_start, time_slot
from talkmill.operators.days import (
    LOG_DATE,
    filter_valid_intent_groups,
    filter_valid_times,
)

_HOUR_SECONDS = 3600

BASELINE_HOURS = 7 * 24
MIN_BASELINE_QUERIES = 100


def miss_rate_incidents(
    log: DataFrame, z_threshold: float = 3.0, ratio_threshold: float = 1.25
) -> DataFrame:
    """Detect periods when a channel's hourly miss rate is well above its trailing 7-day baseline.

    An hour is anomalous if its misses exceed the expected count both by `z_threshold` binomial
    standard deviations and by a factor of `ratio_threshold`. The first check filters out noise on
    low-traffic channels; the second filters out negligible increases on high-traffic ones.
    Consecutive anomalous hours form one incident. All windows run over hourly aggregates, so their
    size is bounded by the date range.
    """
    channel_window = Window.partitionBy("channel").orderBy("hour")
    baseline_window = channel_window.rangeBetween(-BASELINE_HOURS, -1)
    stddev = expr("sqrt(expected * (1 - usual_rate))")
    anomalous_hours = (
        filter_valid_times(log)
        .groupBy(
            expr("coalesce(channel, '') AS channel"),
            time_slot("log_time", _HOUR_SECONDS).alias("hour"),
        )
        .agg(count("*").alias("queries"), count_if(is_miss()).alias("misses"))
        .withColumn("usual_queries", F.sum("queries").over(baseline_window))
        .withColumn(
            "usual_rate", F.sum("misses").over(baseline_window) / col("usual_queries")
        )
        .withColumn("expected", col("queries") * col("usual_rate"))
        .filter(col("usual_queries") >= MIN_BASELINE_QUERIES)
        .filter(col("misses") > col("expected") + stddev * z_threshold)
        .filter(col("misses") > col("expected") * ratio_threshold)
    )
    return (
        anomalous_hours.withColumn(
            "incident", col("hour") - row_number().over(channel_window)
        )
        .groupBy("channel", "incident")
        .agg(
            slot_start(F.min("hour"), _HOUR_SECONDS).alias("start_time"),
            count("*").alias("hours"),
            F.sum("queries").alias("queries"),
            F.sum("misses").alias("misses"),
            F.sum("expected").alias("expected_misses"),
        )
        .drop("incident")
    )


def intent_mix_drift(daily_queries: DataFrame) -> DataFrame:
    """Measure week-over-week drift in the distribution of intent groups.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for equal shares, 1 if the weeks have
    no intent in common. ``top_mover`` is the group whose share changed most. A week is excluded if
    the previous week has no rows.
    """
    weekly = daily_queries.groupBy(
        trunc(LOG_DATE, "week").alias("week"), "intent_group"
    ).agg(F.sum("total_queries").alias("queries"))
    totals = weekly.groupBy("week").agg(F.sum("queries").alias("of_week"))
    stack_expr = (
        "stack(2, week, share, 0D, week + 7, 0D, share) AS (week_start, now, before)"
    )
    kl_term = "if({0} > 0, {0} * log2(2 * {0} / (now + before)), 0)".format
    return (
        weekly.join(totals, "week")
        .withColumn("share", col("queries") / col("of_week"))
        .selectExpr("intent_group", stack_expr)
        .groupBy("week_start", "intent_group")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("week_start")
        .agg(
            expr("max(now) > 0 AND max(before) > 0 AS has_both"),
            expr(f"sum({kl_term('now')} + {kl_term('before')}) / 2 AS divergence"),
            expr(
                "min(struct(-abs(now - before), intent_group, now - before AS change)) AS top"
            ),
        )
        .filter("has_both")
        .select("week_start", "divergence", "top.intent_group", "top.change")
        .toDF("week_start", "divergence", "top_mover", "share_change")
    )


def repeat_contacts(log: DataFrame, run_date: date, within_days: int = 7) -> DataFrame:
    """Compute the repeat contact rate per understood intent. A high rate suggests poor answers.

    A contact is a distinct (user, date, intent), and is repeated if the user returns with the same
    intent within `within_days`. Only contacts whose follow-up window ends before `run_date` are
    counted, to avoid understating the rate for recent days.
    """
    contact_window = Window.partitionBy("sender_id", "intent_group").orderBy(LOG_DATE)
    days_to_next = datediff(lead(LOG_DATE).over(contact_window), LOG_DATE)
    return (
        filter_valid_intent_groups(
            log.filter("sender_id != '' AND final_intent != ''").filter(~is_miss())
        )
        .select("sender_id", "intent_group", LOG_DATE)
        .distinct()
        .withColumn("is_repeated", days_to_next <= within_days)
        .filter(col(LOG_DATE) < run_date - timedelta(days=within_days))
        .groupBy("intent_group")
        .agg(count("*").alias("contacts"), count_if("is_repeated").alias("repeated"))
        .withColumn("repeat_rate", col("repeated") / col("contacts"))
    )
