"""Online anomaly detection model, updated incrementally with each bar.

Price range grows with trade count, so the model fits a per-symbol regression through the origin of
``ln(1 + swing)`` on ``ln(trade_count)``. A bar's score is its standardized residual. Model state is
four sums per symbol, so updates are additive and scores do not depend on batch boundaries. With no
training data, the model is equivalent to the fixed threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.operators.ordering import total, with_running_aggregates
from tickloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema

MODEL_SCHEMA = build_schema(
    symbol=STRING, bars_learned=LONG, xx=DOUBLE, xy=DOUBLE, yy=DOUBLE
)
SCORE_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    symbol=STRING,
    trade_count=LONG,
    price_swing_pct=DOUBLE,
    bars_learned=LONG,
    expected_swing_pct=DOUBLE,
    score=DOUBLE,
    is_outlier=BOOLEAN,
)

OUTLIER_SCORE = 3.0
_PRIOR_BARS = 5
_PRIOR_VARIANCE = (math.log1p(THRESHOLD_PCT) / OUTLIER_SCORE) ** 2
_RIDGE = 1.0


def score_prequential(bars: DataFrame, model: DataFrame) -> DataFrame:
    """Score each bar using the model updated with its symbol's strictly earlier bars in the batch."""
    running_totals = with_running_aggregates(
        _with_regression_terms(bars).unionByName(model, allowMissingColumns=True),
        ["symbol"],
        [F.asc_nulls_first("window_start")],
        {f"past_{name}": total(name) for name in MODEL_SCHEMA.names[1:]},
    )
    slope = F.col("past_xy") / (F.col("past_xx") + _RIDGE)
    residual_sum_squares = (
        F.col("past_yy") - slope * F.col("past_xy") + _PRIOR_BARS * _PRIOR_VARIANCE
    )
    x, y = _regression_variables()
    score = (y - slope * x) / F.sqrt(
        residual_sum_squares / (F.col("past_bars_learned") + _PRIOR_BARS)
    )
    outputs = {
        "bars_learned": F.col("past_bars_learned"),
        "expected_swing_pct": F.expm1(slope * x),
        "score": score,
        "is_outlier": score > OUTLIER_SCORE,
    }
    return (
        running_totals.filter(F.isnotnull("window_start"))
        .withColumns(outputs)
        .select(*SCORE_SCHEMA.names)
    )


def update_model(bars: DataFrame, model: DataFrame) -> DataFrame:
    """Return the model updated with ``bars``. Single-trade bars have no range and no effect."""
    return (
        _with_regression_terms(bars)
        .select(*MODEL_SCHEMA.names)
        .unionByName(model)
        .groupBy("symbol")
        .agg(*[F.sum(name).alias(name) for name in MODEL_SCHEMA.names[1:]])
    )


def _regression_variables() -> tuple[Column, Column]:
    return F.ln("trade_count"), F.log1p("price_swing_pct")


def _with_regression_terms(bars: DataFrame) -> DataFrame:
    x, y = _regression_variables()
    has_multiple_trades = (F.col("trade_count") > 1).cast("long")
    return bars.withColumns(
        {"bars_learned": has_multiple_trades, "xx": x * x, "xy": x * y, "yy": y * y}
    )
