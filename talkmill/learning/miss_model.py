"""Predict which messages the bot is likely to miss, so they can be routed to a human agent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from talkmill.functions.intents import is_miss
from talkmill.learning.messages import (
    UNLIMITED_ITERATIONS,
    build_term_feature_stages,
    with_terms,
)
from talkmill.runtime import materialize

_NUM_HASH_FEATURES = 2**18
_TOLERANCE = 1e-4
# L2 penalty in rows: a term needs about this many to move its coefficient far from zero.
_PRIOR_ROWS = 4.0
_DEFAULT_RISK = 0.5


@dataclass(frozen=True)
class MissRiskModel:
    """Logistic regression over message terms that outputs a calibrated miss probability.

    Without training data, `stages` is None and every message scores 0.5.
    """

    stages: PipelineModel | None
    # Number of iterations to convergence; None for a loaded model.
    iterations: int | None = None

    @classmethod
    def train(cls, messages: DataFrame, path: str) -> MissRiskModel:
        """Train the miss classifier and save it to `path`, which must not exist."""
        train_df = materialize(
            _weighted_labels(with_terms(_count_by_text(messages)), "terms")
        )
        row_count = train_df.agg(F.sum("weight")).first()[0]
        if not row_count:
            return cls(None)
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=UNLIMITED_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = Pipeline(
            stages=[*build_term_feature_stages(_NUM_HASH_FEATURES), regression]
        ).fit(train_df)
        model.save(path)
        # Reload: the fitted model's summary references the session and can't be serialised for tasks.
        return cls(PipelineModel.load(path), model.stages[-1].summary.totalIterations)

    @classmethod
    def load(cls, path: str) -> MissRiskModel:
        return cls(PipelineModel.load(path))

    def score(self, messages: DataFrame) -> DataFrame:
        """Add ``miss_risk``, between 0 and 1, predicted from ``message_text`` only."""
        if self.stages is None:
            return messages.withColumn("miss_risk", lit(_DEFAULT_RISK))
        risk = vector_to_array(col("probability"))[1].alias("miss_risk")
        return self.stages.transform(with_terms(messages)).select(
            *messages.columns, risk
        )

    def evaluate(self, messages: DataFrame) -> tuple[DataFrame, dict]:
        """Return the miss risk per distinct message, plus ranking and calibration metrics."""
        predictions = materialize(self.score(_count_by_text(messages)))
        calibration_df = predictions.agg(
            expr("sum(misses) / sum(row_count) AS miss_share"),
            expr("sum(miss_risk * row_count) / sum(row_count) AS mean_risk"),
        )
        metrics = calibration_df.first().asDict() | {
            "area_under_roc": None,
            "iterations": self.iterations,
        }
        if metrics["miss_share"] not in (None, 0, 1):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="miss_risk", weightCol="weight"
            )
            metrics["area_under_roc"] = evaluator.evaluate(
                _weighted_labels(predictions, "miss_risk")
            )
        return predictions.drop("misses"), metrics


def _count_by_text(messages: DataFrame) -> DataFrame:
    counts = (count("*").alias("row_count"), count_if(is_miss()).alias("misses"))
    return messages.groupBy("message_text").agg(*counts)


def _weighted_labels(counts_df: DataFrame, column: str) -> DataFrame:
    """Unpivot each message's miss and non-miss counts into weighted labels, keeping `column`."""
    stack_expr = "stack(2, 1D, misses, 0D, row_count - misses) AS (label, weight)"
    return counts_df.selectExpr(column, stack_expr).filter("weight > 0")
