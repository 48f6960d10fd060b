"""Market analytics: alternative bar types, price statistics and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, correlation, price_stats
from tickloom.operators.returns import build_return_vectors
from tickloom.operators.swing_bars import build_swing_bars
from tickloom.plans.inputs import (
    read_deduplicated_assets,
    stored_bars,
    read_trade_records,
)


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars at resolutions from one minute to one day for zoomable dashboards.

    Every resolution is an exact aggregate of the trades, unlike a rollup of stored minute bars.
    """
    return candles.build_multi_resolution_bars(read_trade_records(spark, data_dir))


def ohlc_vwap_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles with turnover and volume-weighted average price (VWAP).

    Includes only trades with a finite positive price and quantity, ordered by trade time regardless
    of how late they arrived.
    """
    return candles.build_candles(read_trade_records(spark, data_dir))


def volume_clock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50 equal-volume bars per symbol, making high- and low-activity periods comparable.

    Trades are never split across bars, so a large trade can leave gaps in the bar numbers.
    """
    return candles.build_volume_bars(read_trade_records(spark, data_dir))


def swing_reset_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close whenever the price swing exceeds the threshold.

    Bar count and duration measure how often a symbol makes such a move, whether it takes a second
    or a day.
    """
    return build_swing_bars(read_trade_records(spark, data_dir))


def category_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover and anomaly counts by category and hour, with subtotals and a grand total.

    Symbols without a category are grouped as ``unknown``, so the total covers all valid trades.
    """
    return candles.roll_up_by_category(
        read_trade_records(spark, data_dir), read_deduplicated_assets(spark, data_dir)
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted price index per category, for comparing categories on one chart.

    Each minute, the index is multiplied by the geometric mean price ratio of symbols with bars in
    both that minute and the previous one. It starts at 100 and is unchanged across gaps.
    """
    bars = stored_bars(spark, data_dir)
    assets = read_deduplicated_assets(spark, data_dir)
    return price_stats.compute_category_indexes(bars, assets)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour.

    The change is measured from a symbol's first to its last average price in the hour.
    """
    return price_stats.find_top_movers(stored_bars(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-minute moving average, price range and volume for each bar.

    These are the dashboard legend values as of each bar. The window frame is time-based, so it
    contains fewer bars for thinly traded symbols.
    """
    return price_stats.compute_rolling_stats(stored_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, catching gradual declines that no minute bar flags.

    Returns one row per symbol, with its peak time, trough time and, if the price returned to the
    peak, recovery time.
    """
    return price_stats.compute_max_drawdowns(stored_bars(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exponentially weighted average price and volatility at every bar.

    The decay factor is 0.94 per bar, so the estimate adapts to changing volatility without the
    hard cutoff of a fixed window.
    """
    return price_stats.compute_ewma_volatility(stored_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most correlated peers for each symbol.

    Correlations use 15-minute returns and require at least 15 overlapping observations. An alert
    not shared by a symbol's peers indicates a symbol-specific move.
    """
    return correlation.find_top_correlated_peers(
        build_return_vectors(read_trade_records(spark, data_dir))
    )


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly correlated symbols so that their alerts can be handled together.

    Groups are connected components of pairs with a correlation of at least 0.85. Returns one row
    per symbol with enough return observations, including isolated symbols.
    """
    return correlation.group_correlated_symbols(
        build_return_vectors(read_trade_records(spark, data_dir))
    )
