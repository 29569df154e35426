"""Assign a final intent to each prediction, using whichever score columns the export has."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from talkmill.functions.intents import final_intent, final_intent_reason
from talkmill.schemas import SCORE_COLUMNS, require_columns


def classify(predictions: DataFrame, *, with_reason: bool = False) -> DataFrame:
    """Add a ``final_intent`` column, and its ``reason`` if `with_reason` is set.

    ``intent_name`` is required. A missing score column is treated as null in every row.
    """
    require_columns(predictions, ["intent_name"], "predictions")
    existing_columns = {name.lower() for name in predictions.columns}
    missing_columns = [name for name in SCORE_COLUMNS if name not in existing_columns]
    output_columns = {"final_intent": final_intent()}
    if with_reason:
        output_columns["reason"] = final_intent_reason()
    with_scores = predictions.withColumns({name: lit(None) for name in missing_columns})
    return with_scores.withColumns(output_columns).drop(*missing_columns)
