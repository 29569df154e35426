"""Training job: split the log by date, train and save a model, and evaluate it on the test set."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from talkmill.learning.intent_model import IntentModel
from talkmill.learning.messages import split_by_day
from talkmill.learning.miss_model import MissRiskModel
from talkmill.runtime import new_id
from talkmill.tables.history import RunHistory
from talkmill.tables.warehouse import Warehouse

MODELS = {"intent": IntentModel, "miss_risk": MissRiskModel}

# By default the last two weeks are held out from training.
HELD_OUT_DAYS = 14

_logger = logging.getLogger(__name__)


def train_and_evaluate(
    model_name: str, log: DataFrame, test_start_date: date, warehouse: Warehouse
) -> tuple[DataFrame, dict]:
    """Train one of `MODELS` and return its test set predictions and the run metrics.

    The model is saved under ``models`` in the warehouse. The metrics hold its path and its scores
    on the held-out rows, and are also recorded in the run history.
    """
    run_key = new_id(model_name)
    with RunHistory(warehouse).attempt(f"train_{model_name}", run_key) as run_metrics:
        train_df, test_df = split_by_day(log, test_start_date)
        path = str(warehouse.folder / "models" / run_key)
        model = MODELS[model_name].train(train_df, path)
        predictions, test_metrics = model.evaluate(test_df)
        run_metrics.update(test_metrics, model_path=path if model.stages else None)
    _logger.info("trained the %s model: %s", model_name, run_metrics)
    return predictions, run_metrics
