"""Bar aggregation, anomaly flagging and enrichment, shared by streaming and batch backfills."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.swing import THRESHOLD_PCT, is_anomalous, swing_pct
from tickloom.functions.times import MINUTE, to_interval_string
from tickloom.operators.joins import join_lookup
from tickloom.schemas import ASSET, BAR, DOUBLE, LONG, STRING, TIMESTAMP, build_schema

COUNTED_BAR_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    symbol=STRING,
    trade_count=LONG,
    average_price=DOUBLE,
    total_volume=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
)


def price_range_aggregates() -> dict[str, Column]:
    """Return aggregates for the trade count and the high and low prices used to compute the swing."""
    return {
        "trade_count": F.count("*"),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
    }


def assign_windows(
    trades: DataFrame, size: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Replace each trade's timestamp with an epoch-aligned ``window``, one row per matching window."""
    window = F.window(
        "trade_timestamp", to_interval_string(size), to_interval_string(slide or size)
    )
    return trades.select("*", window).drop("trade_timestamp")


def aggregate_windows(
    windowed_trades: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Aggregate trades into one bar per window and symbol. The mean price is not volume-weighted.

    Every aggregate supports map-side partial aggregation, so hot symbols do not skew the shuffle.
    """
    measures = {
        "average_price": F.avg("price"),
        "total_volume": F.sum("quantity"),
        **price_range_aggregates(),
        **extra_measures,
    }
    return (
        windowed_trades.groupBy("window", "symbol")
        .agg(*alias_columns(**measures))
        .select(
            *alias_columns(window_start="window.start", window_end="window.end"),
            "symbol",
            *measures
        )
    )


def build_trade_bars(
    trades: DataFrame, size: timedelta = MINUTE, **extra_measures: Column
) -> DataFrame:
    """Aggregate timestamped trades into tumbling-window bars. Empty windows produce no bar."""
    return aggregate_windows(assign_windows(trades, size), **extra_measures)


def flag_anomalies(
    bars: DataFrame, threshold: float | Column = THRESHOLD_PCT
) -> DataFrame:
    """Set ``price_swing_pct`` and ``is_anomaly`` from each bar's high and low."""
    return bars.withColumn("price_swing_pct", swing_pct()).withColumn(
        "is_anomaly", is_anomalous("price_swing_pct", threshold)
    )


def enrich_bars(
    bars: DataFrame, assets: DataFrame, time_col: str = "window_start"
) -> DataFrame:
    """Left join asset name and category onto bars. ``assets`` must have one row per symbol."""
    return join_lookup(bars, assets.select(*ASSET.names), ["symbol"], time_col, "left")


def finalize_bars(
    bars: DataFrame, assets: DataFrame, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Flag and enrich aggregated bars, then select the bar table's columns in schema order."""
    return enrich_bars(flag_anomalies(bars, threshold), assets).select(*BAR.names)
