"""Volatility regime detection with a two-state (calm, turbulent) hidden Markov model per symbol.

Each bar's observation is ``ln(1 + swing)``, modelled as gamma distributed around its regime's mean.
Bars without a positive swing (mostly single-trade bars) are treated as missing observations, so
their regime is inferred from neighbouring bars.

Each symbol-day is fitted independently by expectation maximisation (EM), so no task needs more than
one day of a symbol at a time. The daily expected counts are then summed into one model per symbol,
which labels all its bars. A weak prior based on the market-wide mean regularizes illiquid symbols.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.numbers import is_positive
from tickloom.functions.times import utc_date
from tickloom.operators.joins import join_lookup
from tickloom.sources.storage import materialize

_GAMMA_SHAPE = 2.0
# Odds that an observation is an outlier unrelated to its regime, e.g. due to a bad tick.
_OUTLIER_ODDS = 0.01
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-2
_BARS_AT_ONCE = 500_000

# Expected sufficient statistics per state (0 = calm, 1 = turbulent): observation count,
# observation sum, self-transitions and transitions to the other state.
_COUNT_COLUMNS = [
    f"{stat}_{state}"
    for stat in ("bars", "sum", "stays", "switches")
    for state in (0, 1)
]


def detect_volatility_regimes(bars: DataFrame) -> DataFrame:
    """Label each bar with its ``regime`` and its symbol's typical swings and transition probabilities.

    ``converged`` is false for a symbol if any of its daily fits failed to converge.
    """
    observed = F.when(is_positive("price_swing_pct"), F.log1p("price_swing_pct"))
    bar = F.struct(
        "window_start",
        "price_swing_pct",
        F.coalesce(observed, F.lit(0.0)).alias("shown"),
    )
    symbol_days = materialize(
        bars.groupBy("symbol", utc_date("window_start").alias("day")).agg(
            *alias_columns(
                bars=F.sort_array(F.collect_list(bar)),
                total=F.sum(observed),
                count=F.count(observed),
            )
        )
    ).withColumn("shown", F.col("bars.shown"))
    market_mean = (
        symbol_days.agg(F.try_divide(F.sum("total"), F.sum("count"))).first()[0] or 1.0
    )
    prior = _prior_counts(market_mean)

    def fit_daily_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in _batch_sequences(batch["shown"]):
                counts, converged = _fit(chunk.to_numpy(), prior)
                fitted = pd.DataFrame(
                    counts.reshape(len(chunk), -1), chunk.index, _COUNT_COLUMNS
                )
                yield fitted.assign(symbol=batch["symbol"], converged=converged)

    @F.pandas_udf("array<double>")
    def predict_turbulent_probability(
        sequences: pd.Series, counts: pd.Series
    ) -> pd.Series:
        probabilities = []
        for chunk in _batch_sequences(sequences):
            sequence_batch = _SequenceBatch(chunk.to_numpy())
            posteriors, _ = sequence_batch.smooth(
                np.stack(counts[chunk.index]).reshape(-1, *prior.shape)
            )
            probabilities += np.split(posteriors[:, 1], sequence_batch.starts[1:])
        return pd.Series(probabilities)

    schema_fields = [
        "symbol string",
        "converged boolean",
        *(f"{c} double" for c in _COUNT_COLUMNS),
    ]
    totals = [
        (F.sum(c) + count).alias(c)
        for c, count in zip(_COUNT_COLUMNS, prior.ravel().tolist())
    ]
    models = (
        symbol_days.select("symbol", "shown")
        .mapInPandas(fit_daily_models, ", ".join(schema_fields))
        .groupBy("symbol")
        .agg(F.every("converged").alias("converged"), *totals)
    )
    calm_swing, turbulent_swing = (
        F.expm1(F.col(f"sum_{s}") / F.col(f"bars_{s}")) for s in (0, 1)
    )
    calm_to_turbulent, turbulent_to_calm = (
        F.col(f"switches_{s}") / (F.col(f"switches_{s}") + F.col(f"stays_{s}"))
        for s in (0, 1)
    )
    return (
        join_lookup(symbol_days, models, ["symbol"], "day")
        .withColumn(
            "odds", predict_turbulent_probability("shown", F.array(*_COUNT_COLUMNS))
        )
        .select(
            "symbol",
            "converged",
            *_COUNT_COLUMNS,
            F.inline(F.arrays_zip("bars", "odds")),
        )
        .select(
            "symbol",
            "bars.window_start",
            "bars.price_swing_pct",
            *alias_columns(
                regime=F.when(F.col("odds") > 0.5, "turbulent").otherwise("calm"),
                turbulent_probability="odds",
                calm_swing_pct=calm_swing,
                turbulent_swing_pct=turbulent_swing,
                calm_to_turbulent=calm_to_turbulent,
                turbulent_to_calm=turbulent_to_calm,
            ),
            "converged",
        )
    )


def _batch_sequences(sequences: pd.Series) -> Iterator[pd.Series]:
    """Group whole sequences into chunks to bound memory, as each bar needs a few hundred bytes."""
    return (
        chunk
        for _, chunk in sequences.groupby(sequences.map(len).cumsum() // _BARS_AT_ONCE)
    )


def _prior_counts(market_mean: float) -> np.ndarray:
    """Return prior pseudo-counts equivalent to three bars per regime.

    The calm and turbulent means are 0.5 and 2.5 times the market mean, with expected durations of
    20 and 10 bars respectively.
    """
    bar_counts = np.array([3.0, 3.0])
    return np.array(
        [bar_counts, bar_counts * [0.5, 2.5] * market_mean, [19, 9], [1, 1]]
    )


def _fit(sequences: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM with per-sequence early stopping and return expected counts and convergence flags."""
    counts = np.zeros((len(sequences), *prior.shape))
    unconverged = np.arange(len(sequences))
    for _ in range(_MAX_ITERATIONS):
        _, updated = _SequenceBatch(sequences[unconverged]).smooth(
            counts[unconverged] + prior
        )
        max_delta = np.abs(updated - counts[unconverged]).max(axis=(1, 2))
        counts[unconverged] = updated
        unconverged = unconverged[max_delta > _TOLERANCE]
        if not len(unconverged):
            break
    means = (counts + prior)[:, 1] / (counts + prior)[:, 0]
    calm_first_counts = np.where(
        (means[:, 0] > means[:, 1])[:, None, None], counts[..., ::-1], counts
    )
    return calm_first_counts, ~np.isin(np.arange(len(sequences)), unconverged)


class _SequenceBatch:
    """Variable-length sequences, concatenated so each time step is vectorized across them."""

    def __init__(self, sequences: np.ndarray):
        lengths = np.array([len(sequence) for sequence in sequences])
        self.starts = np.cumsum(lengths) - lengths
        self._values = np.concatenate(sequences)[:, None]
        self._owner = np.repeat(np.arange(len(lengths)), lengths)
        self._steps = [
            self.starts[lengths > step] + step for step in range(1, lengths.max())
        ]

    def smooth(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward with parameters from ``counts``; return posteriors and new counts."""
        bar_counts, sums, stay_counts, switch_counts = counts[self._owner].transpose(
            1, 0, 2
        )
        means = sums / bar_counts
        p_switch = switch_counts / (stay_counts + switch_counts)
        p_stay = 1 - p_switch
        is_observed = self._values > 0
        log_likelihood = (
            -_GAMMA_SHAPE * (np.log(means) + self._values / means) * is_observed
        )
        likelihood = (
            np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            + _OUTLIER_ODDS
        )

        forward = _normalize_rows(p_switch[:, ::-1] * likelihood)
        for rows in self._steps:
            predicted = (
                forward[rows - 1] * p_stay[rows]
                + (forward[rows - 1] * p_switch[rows])[:, ::-1]
            )
            forward[rows] = _normalize_rows(predicted * likelihood[rows])

        backward = np.ones_like(forward)
        stay_terms = np.zeros_like(forward)
        switch_terms = np.zeros_like(forward)
        for rows in reversed(self._steps):
            future_likelihood = _normalize_rows(likelihood[rows] * backward[rows])
            stay_terms[rows - 1] = p_stay[rows] * future_likelihood
            switch_terms[rows - 1] = p_switch[rows] * future_likelihood[:, ::-1]
            backward[rows - 1] = stay_terms[rows - 1] + switch_terms[rows - 1]

        weight = forward / (forward * backward).sum(axis=1, keepdims=True)
        posteriors = weight * backward
        terms = [
            posteriors * is_observed,
            posteriors * self._values,
            weight * stay_terms,
            weight * switch_terms,
        ]
        return posteriors, np.add.reduceat(np.stack(terms, axis=1), self.starts)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
