"""Binary classifier that predicts, at bar close, whether the symbol's next bar will be anomalous."""

from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.functions.times import MINUTE, to_millis
from tickloom.operators.bars import flag_anomalies, build_trade_bars
from tickloom.operators.ordering import time_frame, with_bar_window
from tickloom.operators.trades import filter_valid_trades
from tickloom.schemas import BAR_KEY

_LOOKBACKS_MINUTES = (5, 30)
_ROC_STEPS = 10_000
FEATURES = [
    "swing",
    "trades",
    "last_trade_offset",
    *(
        f"{metric}_{minutes}"
        for minutes in _LOOKBACKS_MINUTES
        for metric in ("swing", "trades", "flags")
    ),
]


class EvaluationMetrics(NamedTuple):
    """Holdout metrics with two baselines: ranking by current swing, and a constant base rate."""

    bars: int
    positives: int
    roc_area: float | None
    swing_roc_area: float | None
    log_loss: float | None
    flat_log_loss: float | None


def build_labelled_bars(
    records: DataFrame, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Build bars with a ``label`` and features computed only from the current and earlier bars."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        next_flag = F.first("is_anomaly").over(time_frame(window, MINUTE, MINUTE))
        columns = {"label": F.coalesce(next_flag, F.lit(False))}
        for minutes in _LOOKBACKS_MINUTES:
            lookback = time_frame(window, -minutes * MINUTE, timedelta(0))
            columns[f"swing_{minutes}"] = F.ln(F.avg("swing").over(lookback) + 0.05)
            columns[f"trades_{minutes}"] = F.ln(F.sum("trade_count").over(lookback))
            columns[f"flags_{minutes}"] = F.log1p(
                F.count_if("is_anomaly").over(lookback)
            )
        return columns

    offset = F.max("trade_time_ms") % to_millis(MINUTE) / to_millis(MINUTE)
    bars = flag_anomalies(
        build_trade_bars(filter_valid_trades(records), last_trade_offset=offset),
        threshold,
    )
    # Cap the swing: bad ticks reach hundreds of percent but carry no more signal than a few percent.
    swing = F.log1p(F.least("price_swing_pct", F.lit(3 * threshold)))
    bars = bars.withColumns({"swing": swing, "trades": F.ln("trade_count")})
    return with_bar_window(
        bars, build_window_columns, max(_LOOKBACKS_MINUTES) * MINUTE, MINUTE
    ).select(*BAR_KEY, "label", "price_swing_pct", *FEATURES)


def split_by_time(examples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into training bars (label known by the cutoff) and test bars (from the cutoff on)."""
    start = F.col("window_start")
    return examples.filter(start <= cutoff - 2 * MINUTE), examples.filter(
        start >= cutoff
    )


def train(
    examples: DataFrame, reg_param: float = 0.001
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression by iteratively reweighted least squares, which needs few passes.

    Adds one low-weight pseudo-observation per class at the feature means, so the fit is defined
    even when the training data is empty or contains a single class.
    """
    pseudo_rows = (
        examples.agg(*[F.zeroifnull(F.avg(name)).alias(name) for name in FEATURES])
        .withColumn("weight", F.lit(0.5))
        .withColumn("target", F.explode(F.lit([0.0, 1.0])))
    )
    rows = examples.withColumns(
        {"weight": F.lit(1.0), "target": F.col("label").cast("double")}
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol="target",
        weightCol="weight",
        predictionCol="probability",
        regParam=reg_param,
        tol=1e-3,
    )
    return estimator.fit(
        _with_feature_vector(rows.select(*pseudo_rows.columns).unionByName(pseudo_rows))
    )


def predict(model: GeneralizedLinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` that the next bar is anomalous."""
    return model.transform(_with_feature_vector(examples)).drop("features")


def evaluate(predictions: DataFrame, train_examples: DataFrame) -> EvaluationMetrics:
    """Compute model and baseline metrics. ROC AUC is None unless both classes are present."""
    base_rate = train_examples.agg(
        (F.count_if("label") + 0.5) / (F.count("*") + 1)
    ).first()[0]

    def log_loss(probability: Column) -> Column:
        true_class_prob = F.when(F.col("label"), probability).otherwise(1 - probability)
        return -F.avg(F.ln(F.greatest(true_class_prob, F.lit(1e-15))))

    bar_count, positive_count, *losses = predictions.agg(
        F.count("*"),
        F.count_if("label"),
        log_loss(F.col("probability")),
        log_loss(F.lit(base_rate)),
    ).first()

    swing = F.col("price_swing_pct")
    aucs = (
        _compute_roc_auc(predictions, score)
        for score in (F.col("probability"), 1 - 1 / (1 + swing))
    )
    return EvaluationMetrics(bar_count, positive_count, *aucs, *losses)


def _compute_roc_auc(examples: DataFrame, score: Column) -> float | None:
    """Compute ROC AUC from a histogram of scores in [0, 1] to avoid sorting or shuffling examples."""
    histogram = (
        examples.groupBy(F.floor(score * _ROC_STEPS).alias("step"))
        .agg(
            *alias_columns(hits=F.count_if("label"), misses=F.count_if(~F.col("label")))
        )
        .toArrow()
        .sort_by("step")
    )
    positives, negatives = (
        histogram[name].to_numpy().astype(float) for name in ("hits", "misses")
    )
    if not positives.any() or not negatives.any():
        return None
    return float(
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / (positives.sum() * negatives.sum())
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
