"""Train an intent classifier on messages the bot understood, to suggest intents for its misses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from talkmill.functions.intents import is_miss
from talkmill.learning.messages import build_term_feature_stages, with_terms
from talkmill.runtime import materialize

# Limit on intents * terms. The model is sent to every task, so cap it at 64 MB.
_MAX_WEIGHTS = 2**23
_SMOOTHING = 0.1


@dataclass(frozen=True)
class IntentModel:
    """Multinomial naive Bayes over message terms, trained in a single aggregation.

    Without training data, `stages` is None and all suggestions are null.
    """

    stages: PipelineModel | None

    @classmethod
    def train(cls, messages: DataFrame, path: str) -> IntentModel:
        """Train on rows the bot understood and save the model to `path`, which must not exist."""
        train_df = materialize(with_terms(_count_by_text_and_label(messages).dropna()))
        if train_df.isEmpty():
            return cls(None)
        label_indexer = StringIndexer(inputCol="intent", outputCol="label").fit(
            train_df
        )
        labels = label_indexer.labels
        pipeline = Pipeline(
            stages=[
                *build_term_feature_stages(max(_MAX_WEIGHTS // len(labels), 1)),
                NaiveBayes(
                    smoothing=_SMOOTHING, weightCol="row_count", probabilityCol=""
                ),
                IndexToString(
                    inputCol="prediction", outputCol="suggested_intent", labels=labels
                ),
            ]
        )
        model = pipeline.fit(label_indexer.transform(train_df))
        model.save(path)
        return cls(model)

    @classmethod
    def load(cls, path: str) -> IntentModel:
        return cls(PipelineModel.load(path))

    def suggest(self, messages: DataFrame) -> DataFrame:
        """Add ``suggested_intent``, predicted from ``message_text`` only."""
        if self.stages is None:
            return messages.withColumn("suggested_intent", lit(None).cast("string"))
        predictions = self.stages.transform(with_terms(messages))
        return predictions.select(*messages.columns, "suggested_intent")

    def evaluate(self, messages: DataFrame) -> tuple[DataFrame, dict]:
        """Return a prediction per distinct message and the accuracy on labelled rows."""
        predictions = materialize(self.suggest(_count_by_text_and_label(messages)))
        metrics_df = predictions.filter("intent IS NOT NULL").agg(
            expr("coalesce(sum(row_count), 0) AS labelled_rows"),
            expr(
                "sum(if(intent = suggested_intent, row_count, 0)) / sum(row_count) AS accuracy"
            ),
        )
        per_message_df = predictions.groupBy("message_text", "suggested_intent").agg(
            F.sum("row_count").alias("row_count")
        )
        columns = ("message_text", "row_count", "suggested_intent")
        return per_message_df.select(*columns), metrics_df.first().asDict()


def _count_by_text_and_label(messages: DataFrame) -> DataFrame:
    """Count rows by message and ``intent``, which is null unless the bot understood the message."""
    intent: Column = when(~is_miss(), expr("nullif(final_intent, '')")).alias("intent")
    return messages.groupBy("message_text", intent).agg(count("*").alias("row_count"))
