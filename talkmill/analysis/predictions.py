"""Analyses of raw predictions: confidence, rescoring and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from talkmill.functions.intents import intent_label, is_fallback, is_low_confidence
from talkmill.functions.times import microseconds_between
from talkmill.operators.classify import classify
from talkmill.operators.cleaning import parse_timestamps
from talkmill.operators.days import LOG_DATE
from talkmill.operators.dedup import (
    first_delivered,
    aggregate_first_values,
    latest_versions,
)
from talkmill.operators.ranking import exact_percentiles
from talkmill.runtime import materialize
from talkmill.schemas import SOURCE_ORDER

CANDIDATE_PERCENTS = range(5, 100, 5)


def low_confidence_by_intent(predictions: DataFrame) -> DataFrame:
    """Compute the low-confidence rate per predicted intent, which final intents do not show."""
    return (
        _filter_attempted_predictions(predictions)
        .groupBy("predicted_intent")
        .agg(
            expr("count(*) AS predictions"),
            expr("count(is_low) AS scored"),
            expr("count_if(is_low) AS low_confidence"),
            expr("try_divide(count_if(is_low), count(is_low)) AS low_share"),
            expr(
                "avg(intent_confidence) FILTER (WHERE is_low IS NOT NULL) AS mean_confidence"
            ),
        )
    )


def threshold_sweep(
    predictions: DataFrame, percents: range = CANDIDATE_PERCENTS
) -> DataFrame:
    """Compare rejections at each candidate threshold with the current one, per predicted intent.

    Each row is bucketed once, by the lowest candidate threshold that rejects it. Only the resulting
    small histogram is exploded across the candidates.
    """
    cases = " ".join(
        f"WHEN intent_confidence < {p / 100}D THEN {p}" for p in sorted(percents)
    )
    histogram = (
        _filter_attempted_predictions(predictions)
        .filter("is_low IS NOT NULL")
        .groupBy(
            "predicted_intent", "is_low", expr(f"CASE {cases} END AS rejected_from")
        )
        .agg(count("*").alias("n"))
    )
    return (
        histogram.withColumn("threshold_pct", explode(lit(list(percents))))
        .withColumn("rejects", expr("(rejected_from <= threshold_pct) IS TRUE"))
        .groupBy("predicted_intent", "threshold_pct")
        .agg(
            expr("sum(n) AS scored"),
            expr("sum(if(rejects, n, 0)) AS rejected"),
            expr("sum(if(rejects AND NOT is_low, n, 0)) AS newly_rejected"),
            expr("sum(if(is_low AND NOT rejects, n, 0)) AS newly_accepted"),
        )
    )


def rescored_intent_changes(predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Count prediction ids by their stored final intent and that of their latest version."""
    latest = classify(
        latest_versions(parse_timestamps(predictions.drop("created_time")))
    )
    rescored = latest.select("id", intent_label().alias("new_intent"))
    stored = log.select("id", intent_label().alias("old_intent")).distinct()
    return (
        stored.join(rescored, "id")
        .groupBy("old_intent", "new_intent")
        .agg(count("*").alias("predictions"))
    )


def prediction_latency(chats: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum latency to first prediction, per day and channel.

    Latencies are in microseconds. Negative values, caused by clock skew, are counted but excluded
    from the percentiles.
    """
    parsed = parse_timestamps(
        predictions.select(SOURCE_ORDER, "id", "id_chatlog", "created_time")
    )
    first_predictions = (
        aggregate_first_values(
            parsed.filter("id IS NOT NULL"), "id_chatlog", "created_time"
        )
        .groupBy(col("id_chatlog").alias("id"))
        .agg(F.min("created_time").alias("answer_time"))
    )
    parsed_chats = parse_timestamps(
        chats.select(SOURCE_ORDER, "id", "channel", "created_time")
    )
    latencies = materialize(
        first_delivered(parsed_chats)
        .join(first_predictions, "id")
        .filter("created_time IS NOT NULL AND answer_time IS NOT NULL")
        .select(
            col("created_time").cast("date").alias(LOG_DATE),
            expr("coalesce(channel, '') AS channel"),
            microseconds_between(col("created_time"), col("answer_time")).alias("wait"),
        )
    )
    keys = [LOG_DATE, "channel"]
    counts = latencies.groupBy(*keys).agg(
        expr("count(*) AS answered_chats"), expr("count_if(wait < 0) AS negative_waits")
    )
    percents = {"p50_us": 50, "p95_us": 95, "max_us": 100}
    percentiles = exact_percentiles(
        latencies.filter("wait >= 0"), keys, "wait", percents
    )
    return counts.join(percentiles, keys, "left")


def _filter_attempted_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated non-fallback predictions. ``is_low`` is null if a score is missing."""
    return (
        first_delivered(predictions)
        .filter(~is_fallback("intent_name"))
        .select(
            intent_label("intent_name").alias("predicted_intent"),
            "intent_confidence",
            is_low_confidence().alias("is_low"),
        )
    )
