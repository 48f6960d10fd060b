"""Batch plans that aggregate archived trades into bars and expose each intermediate step."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import alias_columns
from tickloom.operators import bars
from tickloom.operators.trades import filter_timestamped_trades, cast_trades
from tickloom.plans.inputs import read_deduplicated_assets, read_trade_records
from tickloom.schemas import BAR_KEY
from tickloom.streaming import views

FLAGS_BY_ASSET = """
SELECT symbol, asset_name, category, count(*) AS bar_count, count_if(is_anomaly) AS anomaly_count
FROM bars LEFT JOIN assets USING (symbol)
GROUP BY ALL
"""


def bar_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all one-minute bars, flagged and enriched, in the bar table's 11-column schema."""
    return bars.finalize_bars(
        trade_bars(spark, data_dir), read_deduplicated_assets(spark, data_dir)
    )


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each trade's price and quantity to numbers; unparseable values become null."""
    return cast_trades(read_trade_records(spark, data_dir)).select(
        "arrival_id", "price", "quantity"
    )


def trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's time to a timestamp; out-of-range values become null."""
    return cast_trades(read_trade_records(spark, data_dir)).select(
        "arrival_id", "trade_timestamp"
    )


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, volume, trade count, high and low per minute and symbol."""
    return bars.build_trade_bars(
        filter_timestamped_trades(read_trade_records(spark, data_dir))
    )


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each trade's one-minute window."""
    bounds = alias_columns(window_start="window.start", window_end="window.end")
    windowed = bars.assign_windows(
        filter_timestamped_trades(read_trade_records(spark, data_dir))
    )
    return windowed.select("arrival_id", *bounds)


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's unweighted mean price."""
    return trade_bars(spark, data_dir).select(*BAR_KEY, "average_price")


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's total traded quantity."""
    return trade_bars(spark, data_dir).select(*BAR_KEY, "total_volume")


def high_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's highest price."""
    return trade_bars(spark, data_dir).select(*BAR_KEY, "high_price")


def low_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's lowest price."""
    return trade_bars(spark, data_dir).select(*BAR_KEY, "low_price")


def price_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's high-low range as a percentage of its low."""
    flagged = bars.flag_anomalies(trade_bars(spark, data_dir))
    return flagged.select(*BAR_KEY, "high_price", "low_price", "price_swing_pct")


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each bar's price swing exceeds the threshold."""
    return bars.flag_anomalies(trade_bars(spark, data_dir)).select(
        *BAR_KEY, "is_anomaly"
    )


def metadata_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each bar's asset name and category; both are null for unlisted symbols."""
    enriched = bars.enrich_bars(
        trade_bars(spark, data_dir), read_deduplicated_assets(spark, data_dir)
    )
    return enriched.select(*BAR_KEY, "asset_name", "category")


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = FLAGS_BY_ASSET
) -> DataFrame:
    """Query the ``bars`` and ``assets`` views; by default, count bars and anomalies per asset."""
    flagged = bars.flag_anomalies(trade_bars(spark, data_dir))
    assets = read_deduplicated_assets(spark, data_dir)
    return views.run_sql_with_views(spark, statement, bars=flagged, assets=assets)
