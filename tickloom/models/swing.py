"""Lightweight per-symbol price swing models, fitted to current bars using only aggregations."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.numbers import is_non_negative, is_positive
from tickloom.functions.times import MINUTE
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import (
    time_frame,
    total,
    with_bar_window,
    with_row_number,
    with_running_aggregates,
)
from tickloom.schemas import BAR_KEY, DOUBLE, STRING, build_schema
from tickloom.sources.storage import materialize

THRESHOLD_SCHEMA = build_schema(symbol=STRING, threshold=DOUBLE)

# The 99th percentile of the chi-squared distribution with two degrees of freedom.
OUTLIER_SCORE = 9.21


def fit_thresholds(
    bars: DataFrame, percentile: int = 95, min_bars: int = 10
) -> DataFrame:
    """Compute the exact percentile of positive swings per symbol with at least ``min_bars`` of them."""
    swings = bars.filter(is_positive("price_swing_pct")).select(
        "symbol", F.col("price_swing_pct").alias("threshold")
    )
    return (
        with_row_number(swings, ["symbol"], ["threshold"], size="bars")
        .filter(F.col("bars") >= min_bars)
        .filter(F.col("position") == F.ceil(F.col("bars") * percentile / 100))
        .select(*THRESHOLD_SCHEMA.names)
    )


def compute_sigma_clipped_baselines(bars: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each symbol's baseline swing by sigma clipping high outliers until none remain.

    Clipping is one-sided, so the retained values are always a prefix of the sorted values, and
    running sums give the cutoff for every prefix. Adding values at or above a bound never lowers
    the cutoff below that bound. Clipping therefore converges at the highest value within its own
    cutoff, which avoids one scan per iteration. To count the iterations, only values above their
    own cutoff are collected, a small fraction of a symbol's one-minute bars.
    """
    swing, frequency = F.col("swing"), F.col("count")
    swing_counts = materialize(
        bars.filter(is_positive("price_swing_pct"))
        .groupBy("symbol", F.col("price_swing_pct").alias("swing"))
        .count()
    )
    # Shift by the minimum before squaring to avoid catastrophic cancellation on near-equal swings.
    min_swings = swing_counts.groupBy("symbol").agg(F.min(swing).alias("floor"))
    shifted = swing - F.col("floor")
    terms = {
        "n": frequency,
        "sum": frequency * shifted,
        "squares": frequency * shifted * shifted,
    }
    prefix_sums = with_running_aggregates(
        join_lookup(swing_counts, min_swings, ["symbol"], "swing"),
        ["symbol"],
        [swing],
        {name: total(term) for name, term in terms.items()},
    ).withColumns({name: F.col(name) + term for name, term in terms.items()})

    mean = F.col("sum") / F.col("n")
    variance = F.try_divide(F.col("squares") - F.col("sum") * mean, F.col("n") - 1)
    cutoff = F.col("floor") + mean + sigmas * F.sqrt(F.greatest(variance, F.lit(0.0)))
    inlier_stats = record(
        max_normal_swing=swing, kept_count="n", normal_swing=F.col("floor") + mean
    )

    def clip(state: Column, outlier: Column) -> Column:
        value = outlier["swing"]
        is_max_remaining = (value <= state["cutoff"]) & (
            value > F.col("kept.max_normal_swing")
        )
        next_state = record(cutoff=outlier["cutoff"], steps=state["steps"] + 1)
        return F.when(is_max_remaining, next_state).otherwise(state)

    initial_state = record(cutoff=F.lit(math.inf), steps=F.lit(0))
    return (
        prefix_sums.groupBy("symbol")
        .agg(
            *alias_columns(
                bar_count=F.sum(frequency),
                kept=F.max(F.when(swing <= cutoff, inlier_stats)),
                outliers=F.collect_list(
                    F.when(swing > cutoff, record(swing=swing, cutoff=cutoff))
                ),
            )
        )
        .select(
            "symbol",
            "bar_count",
            F.aggregate(F.sort_array("outliers", False), initial_state, clip)[
                "steps"
            ].alias("rounds"),
            "kept.kept_count",
            "kept.normal_swing",
            "kept.max_normal_swing",
        )
    )


def forecast_swings(
    bars: DataFrame, min_pairs: int = 5, min_spread: float = 1e-6
) -> DataFrame:
    """Fit a least-squares AR(1) model per symbol and forecast the next minute's swing."""

    def build_target_column(window: WindowSpec) -> dict[str, Column]:
        return {"y": F.first("x").over(time_frame(window, MINUTE, MINUTE))}

    swings = bars.select(*BAR_KEY, F.col("price_swing_pct").alias("x")).filter(
        is_non_negative("x")
    )
    paired_x = F.when(F.isnotnull("y"), F.col("x"))
    intercept = F.regr_intercept("y", "x")
    slope = F.regr_slope("y", "x")
    return (
        with_bar_window(swings, build_target_column, after=MINUTE)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                pair_count=F.count("y"),
                intercept=intercept,
                slope=slope,
                last_start=F.max("window_start"),
                forecast_swing=intercept + slope * F.max_by("x", "window_start"),
                spread=F.max(paired_x) - F.min(paired_x),
            )
        )
        .filter((F.col("pair_count") >= min_pairs) & (F.col("spread") > min_spread))
        .drop("spread")
    )


def compute_outlier_scores(
    bars: DataFrame, min_bars: int = 20, max_correlation: float = 0.999
) -> DataFrame:
    """Score bars by squared Mahalanobis distance from their symbol's mean log volume and log swing."""
    features = materialize(
        bars.filter(
            is_positive("total_volume") & is_non_negative("price_swing_pct")
        ).select(
            *BAR_KEY,
            *alias_columns(x=F.ln("total_volume"), y=F.log1p("price_swing_pct")),
        )
    )
    rho = F.col("rho")
    symbol_stats = (
        features.groupBy("symbol")
        .agg(
            *alias_columns(
                bars=F.count("*"),
                both_vary=(F.min("x") < F.max("x")) & (F.min("y") < F.max("y")),
                mean_x=F.avg("x"),
                mean_y=F.avg("y"),
                scale_x=F.stddev("x"),
                scale_y=F.stddev("y"),
                rho=F.try_divide(F.covar_samp("x", "y"), F.stddev("x") * F.stddev("y")),
            )
        )
        .filter(
            (F.col("bars") >= min_bars)
            & F.col("both_vary")
            & (F.abs(rho) < max_correlation)
        )
    )
    x, y = (
        (F.col(axis) - F.col(f"mean_{axis}")) / F.col(f"scale_{axis}") for axis in "xy"
    )
    score = (x * x - 2 * rho * x * y + y * y) / (1 - rho * rho)
    return join_lookup(features, symbol_stats, ["symbol"], "window_start").select(
        *BAR_KEY, *alias_columns(score=score, is_outlier=score > OUTLIER_SCORE)
    )
