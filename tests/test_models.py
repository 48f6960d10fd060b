"""Verify that models recover the known structure of synthetic input data."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import to_dataframe, make_bar, minute, trade, make_invalid_trades
from tickloom.jobs.training import train_early_warning
from tickloom.models import early_warning
from tickloom.models.clusters import cluster_symbols
from tickloom.models.factor import compute_factor_weights
from tickloom.models.regimes import detect_volatility_regimes
from tickloom.schemas import BAR, TRADE


def simulate_volatility_regimes(rng: np.random.Generator, length: int) -> np.ndarray:
    """Return a mask of turbulent minutes, with a 5% probability of switching regime each minute."""
    return np.cumsum(rng.random(length) < 0.05) % 2 == 1


@pytest.fixture(scope="module")
def trades():
    rng = np.random.default_rng(2)
    return [
        trade(
            symbol,
            60 * i + second,
            100 * math.exp(rng.normal(0, 0.012 if is_turbulent else 0.002)),
        )
        for symbol in "ABCDEF"
        for i, is_turbulent in enumerate(simulate_volatility_regimes(rng, 240))
        for second in (5, 25, 45)
    ]


def test_early_warning_beats_both_baselines_on_held_out_bars(spark, trades, home):
    trades_df = to_dataframe(spark, TRADE, trades + make_invalid_trades("A"))
    model_uri, held_out_df, metrics = train_early_warning(trades_df, minute(150), home)
    scored_pdf = held_out_df.toArrow().to_pandas()
    positives, negatives = (
        scored_pdf.probability[scored_pdf.label == label].to_numpy()
        for label in (True, False)
    )

    assert (
        len(scored_pdf) == metrics.bars == 6 * 90
        and scored_pdf.probability.between(0, 1).all()
    )
    assert metrics.roc_area == pytest.approx(
        (positives[:, None] > negatives).mean(), abs=0.002
    )
    assert metrics.roc_area > metrics.swing_roc_area - 0.02 > 0.7
    assert metrics.log_loss < 0.9 * metrics.flat_log_loss
    assert (
        json.loads((Path(model_uri).parent / "quality.json").read_text())
        == metrics._asdict()
    )


def test_future_trades_do_not_leak_into_features_or_training_labels(spark, trades):
    cutoff = minute(100)
    full_df, truncated_df = (
        early_warning.build_labelled_bars(to_dataframe(spark, TRADE, rows))
        for rows in (trades, [row for row in trades if row["received_at"] < cutoff])
    )
    training_sets = [
        early_warning.split_by_time(df, cutoff)[0] for df in (full_df, truncated_df)
    ]
    assert_same_rows(*training_sets)
    before_cutoff_df = full_df.where(full_df.window_start < cutoff)
    assert_same_rows(before_cutoff_df.drop("label"), truncated_df.drop("label"))


def test_early_warning_predicts_even_odds_and_warns_without_training_data(
    spark, home, caplog
):
    trades_df = to_dataframe(spark, TRADE, [trade("A", 60, 1)])
    result = train_early_warning(trades_df, minute(0), home)
    assert_same_rows(result.held_out.select("label", "probability"), [(False, 0.5)])
    assert "learned nothing" in caplog.text


def test_clustering_recovers_four_synthetic_groups(spark):
    rng = np.random.default_rng(3)
    profiles = {
        "a": (2, 1.0, 0.1),
        "b": (30, 1.0, 0.1),
        "c": (2, 1e6, 0.1),
        "d": (2, 1.0, 9.0),
    }
    rows = [
        make_bar(f"{group}{n}", i, price * rng.uniform(1, 2), price_swing_pct=swing)
        for group, (bar_count, price, swing) in profiles.items()
        for n in range(25)
        for i in range(bar_count)
    ]
    rows += [
        make_bar("a0", 50, math.nan),
        make_bar("unusable", 0, price_swing_pct=None),
    ]
    assignments = cluster_symbols(to_dataframe(spark, BAR, rows)).collect()
    assert len(assignments) == 100 and {row.cluster for row in assignments} == {
        0,
        1,
        2,
        3,
    }
    assert len({(row.symbol[0], row.cluster) for row in assignments}) == 4


def test_identical_symbols_share_a_cluster(spark):
    assignments_df = cluster_symbols(
        to_dataframe(spark, BAR, [make_bar("A", 0), make_bar("B", 0)])
    )
    assert_same_rows(assignments_df.select("symbol", "cluster"), [("A", 0), ("B", 0)])


@pytest.mark.parametrize("buckets", [20, 60])
def test_factor_weights_reach_the_leading_singular_value(spark, buckets):
    rng = np.random.default_rng(buckets)
    matrix = rng.normal(size=buckets) * rng.normal(0.5, size=(50, 1))
    matrix = (matrix + rng.normal(size=matrix.shape)) * (rng.random(matrix.shape) < 0.9)
    rows = [
        (f"{n:02d}", row.nonzero()[0], row[row != 0]) for n, row in enumerate(matrix)
    ]
    schema = "symbol string, buckets array<long>, returns array<double>"
    vectors_df = to_dataframe(
        spark, schema, [*rows, ("still", [1, 2], [0.0, 0.0])]
    ).coalesce(2)
    weights = (
        compute_factor_weights(vectors_df)
        .toArrow()
        .sort_by("symbol")["weight"]
        .to_numpy()
    )

    unit_rows = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert weights @ weights == pytest.approx(1, abs=1e-6) and weights.sum() >= 0
    assert np.linalg.norm(weights @ unit_rows) >= 0.999 * np.linalg.norm(unit_rows, 2)


@pytest.mark.parametrize("bars_at_once", [500, 500_000])
def test_recovers_simulated_volatility_regimes(spark, monkeypatch, bars_at_once):
    monkeypatch.setattr("tickloom.models.regimes._BARS_AT_ONCE", bars_at_once)
    rng = np.random.default_rng(4)
    is_turbulent = simulate_volatility_regimes(rng, 2000)
    swings = np.expm1(rng.gamma(2, np.where(is_turbulent, 0.5, 0.05)))
    rows = [make_bar("A", i, price_swing_pct=swing) for i, swing in enumerate(swings)]
    rows += [
        make_bar("odd", i, price_swing_pct=s)
        for i, s in enumerate([None, math.nan, 0.0, -1.0])
    ]
    regimes_pdf = (
        detect_volatility_regimes(to_dataframe(spark, BAR, rows)).toArrow().to_pandas()
    )

    assert (
        len(regimes_pdf) == len(rows)
        and regimes_pdf.turbulent_probability.between(0, 1).all()
    )
    assert regimes_pdf.converged.all()
    symbol_pdf = regimes_pdf[regimes_pdf.symbol == "A"].sort_values("window_start")
    assert ((symbol_pdf.regime == "turbulent") == is_turbulent).mean() > 0.95
    transition_probs = symbol_pdf[["calm_to_turbulent", "turbulent_to_calm"]].iloc[0]
    assert list(transition_probs) == pytest.approx([0.05, 0.05], abs=0.02)


def test_regime_fit_reports_non_convergence_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr("tickloom.models.regimes._MAX_ITERATIONS", 1)
    rows = [make_bar("A", i, price_swing_pct=float(i % 5)) for i in range(20)]
    assert (
        detect_volatility_regimes(to_dataframe(spark, BAR, rows))
        .where("converged")
        .isEmpty()
    )
