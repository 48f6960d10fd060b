"""Train, save and evaluate the early-warning model."""

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame

from tickloom.models import early_warning
from tickloom.sources.storage import Location, materialize, generate_unique_name

_log = logging.getLogger(__name__)


class TrainedModel(NamedTuple):
    model_uri: str
    held_out: DataFrame
    quality: early_warning.EvaluationMetrics


def train_early_warning(
    trades: DataFrame, cutoff: datetime, output_dir: Location
) -> TrainedModel:
    """Train on trades before the cutoff, then score bars from the cutoff on with the saved model.

    Each run writes the model and its ``quality.json`` to a new directory under ``output_dir``.
    """
    run_dir = output_dir / f"early-warning-{generate_unique_name()}"
    model_uri = (run_dir / "model").uri
    labelled_bars = materialize(early_warning.build_labelled_bars(trades))
    train_df, test_df = early_warning.split_by_time(labelled_bars, cutoff)
    if train_df.isEmpty():
        _log.warning(
            "no bar was settled by %s, so the model has learned nothing", cutoff
        )
    early_warning.train(train_df).save(model_uri)
    predictions = early_warning.predict(
        GeneralizedLinearRegressionModel.load(model_uri), test_df
    )

    metrics = early_warning.evaluate(predictions, train_df)
    run_dir.remember("quality.json", json.dumps(metrics._asdict()))
    _log.info("saved %s: %s", model_uri, metrics)
    return TrainedModel(model_uri, predictions, metrics)
