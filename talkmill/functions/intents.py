"""Column expressions for deriving a prediction's final intent and grouping intents in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

# Final intents that count as a miss: an explicit fallback, or a low-confidence prediction
# (Vietnamese for "the bot doesn't understand"). Stored logs and dashboards rely on these values.
FALLBACK = "fallback"
NOT_UNDERSTOOD = "bot_khong_hieu"
MISS_INTENTS = (FALLBACK, NOT_UNDERSTOOD)

# Declared width of the intent group column in the daily tables, in characters.
MAX_GROUP_LENGTH = 100


def nan_to_null(column: str) -> Column:
    """Cast `column` to double and replace NaN with null, as Spark sorts NaN above every number."""
    return expr(f"nanvl(double({column}), NULL)")


def is_low_confidence() -> Column:
    """Return whether the confidence is strictly below the threshold; null if either is missing."""
    return nan_to_null("intent_confidence") < nan_to_null("nlu_threshold")


def is_fallback(column: str) -> Column:
    """Return whether `column` exactly matches the fallback intent; never null."""
    return col(column).eqNullSafe(FALLBACK)


def final_intent() -> Column:
    """Return the predicted intent, mapping low-confidence non-fallbacks to `NOT_UNDERSTOOD`."""
    is_rejected = is_low_confidence() & ~is_fallback("intent_name")
    return when(is_rejected, NOT_UNDERSTOOD).otherwise(col("intent_name"))


def final_intent_reason() -> Column:
    """Return the reason code for `final_intent`: fallback, unscored, low_confidence or accepted."""
    low_confidence = is_low_confidence()
    return (
        when(is_fallback("intent_name"), "fallback")
        .when(low_confidence.isNull(), "unscored")
        .when(low_confidence, "low_confidence")
        .otherwise("accepted")
    )


def is_miss(column: str = "final_intent") -> Column:
    """Return whether the final intent in `column` is one of `MISS_INTENTS`; never null."""
    return col(column).isNotNull() & col(column).isin(*MISS_INTENTS)


def intent_label(column: str = "final_intent") -> Column:
    """Return the intent in `column` as a grouping key, replacing null with an empty string."""
    return coalesce(column, lit(""))


def is_too_long(column: str = "final_intent") -> Column:
    """Return whether the intent in `column` is longer than `MAX_GROUP_LENGTH`; never null."""
    return length(intent_label(column)) > MAX_GROUP_LENGTH
