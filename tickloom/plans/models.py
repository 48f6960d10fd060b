"""Plans for batch model training and scoring."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.training import train_early_warning
from tickloom.models import clusters, factor, regimes, swing
from tickloom.operators.returns import build_return_vectors
from tickloom.plans.inputs import stored_bars, read_trade_records, resolve_workspace
from tickloom.schemas import BAR_KEY

TRAINING_CUTOFF = datetime(2024, 5, 15, 1, tzinfo=UTC)


def next_minute_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    home: str | None = None,
) -> DataFrame:
    """Train on trades before the cutoff and predict next-minute anomaly probability for later bars.

    The model is saved and reloaded before scoring. Its holdout metrics are also logged and saved.
    """
    result = train_early_warning(
        read_trade_records(spark, data_dir), cutoff, resolve_workspace(spark, home)
    )
    return result.held_out.select(*BAR_KEY, "label", "probability")


def clipped_swing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline swing by sigma clipping until no outliers remain.

    An unclipped mean is dominated by the spikes that the baseline is meant to detect.
    """
    return swing.compute_sigma_clipped_baselines(stored_bars(spark, data_dir))


def swing_forecast_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per symbol to forecast the next minute's swing from the current one.

    The slope measures volatility persistence. Symbols with fewer than five pairs of consecutive
    minutes are excluded.
    """
    return swing.forecast_swings(stored_bars(spark, data_dir))


def bar_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by its distance from its symbol's joint distribution of volume and swing.

    A large swing on low volume scores high, while the same swing on high volume may not.
    Requires at least twenty valid bars per symbol.
    """
    return swing.compute_outlier_scores(stored_bars(spark, data_dir))


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by activity, turnover and volatility.

    Unlike the manually maintained categories, the clusters cover unlisted symbols and reflect
    observed trading behaviour.
    """
    return clusters.cluster_symbols(stored_bars(spark, data_dir))


def market_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's weight in the dominant common factor of returns.

    Large weights of the same sign indicate symbols that move with the market; a weight near zero
    indicates a symbol that moves independently.
    """
    return factor.compute_factor_weights(
        build_return_vectors(read_trade_records(spark, data_dir))
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm or turbulent and add its symbol's fitted transition probabilities.

    The probabilities give a regime's expected duration, which indicates whether more alerts are
    likely after the first.
    """
    return regimes.detect_volatility_regimes(stored_bars(spark, data_dir))
