"""Plans for tuning the anomaly detection rule and analyzing its alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import anomalies
from tickloom.plans.inputs import stored_bars, read_trade_records


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that different window sizes and thresholds would raise.

    Returns one row per combination, computed in a single pass over the trades. Use it to choose a
    rule with a manageable alert volume.
    """
    return anomalies.sweep_thresholds(read_trade_records(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's flagged minutes into episodes.

    Flags at most three minutes apart belong to the same episode. Each episode reports its time
    range and the minute with the largest swing.
    """
    return anomalies.merge_anomaly_episodes(stored_bars(spark, data_dir))


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each anomalous minute's high and low trades, and the move's direction and duration.

    The arrival ids identify the source records, to help distinguish a bad tick from a real move.
    """
    return anomalies.find_extreme_trades(read_trade_records(spark, data_dir))


def market_wide_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which at least 20% of the symbols are flagged.

    These alerts share a root cause in the market or the feed and are best treated as one event.
    """
    return anomalies.detect_market_shocks(stored_bars(spark, data_dir))


def post_anomaly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5 and 15 minutes after each alert to show whether moves persist.

    Returns three rows per flagged bar. The ratio to the bar's close price is null if the symbol did
    not trade within the horizon.
    """
    return anomalies.compute_forward_returns(read_trade_records(spark, data_dir))


def baseline_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swing or volume spikes relative to each symbol's trailing 30-minute baseline.

    Returns one row per bar and measure above four times the rolling mean. This detects spikes in
    normally quiet symbols that stay well below the fixed threshold.
    """
    return anomalies.detect_baseline_spikes(stored_bars(spark, data_dir))
