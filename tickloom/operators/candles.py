"""Trade archive aggregations: OHLC candles, multi-resolution bars, volume bars and category rollups."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once, alias_columns
from tickloom.functions.swing import is_anomalous, swing_pct
from tickloom.functions.times import HOUR, MINUTE, floor_time, floor_to_multiple
from tickloom.operators.bars import enrich_bars, price_range_aggregates
from tickloom.operators.ordering import has_hot_key, total, with_running_aggregates
from tickloom.operators.trades import (
    TRADE_ORDER,
    filter_valid_trades,
    filter_timestamped_trades,
    window_start,
)

RESOLUTIONS_MINUTES = (1, 5, 15, 60, 1440)
UNKNOWN_CATEGORY = "unknown"

_UNITS_PER_QUANTITY = 10**8


def build_candles(records: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Build OHLC candles with turnover and volume-weighted average price (VWAP)."""
    sort_key = F.struct(*TRADE_ORDER)
    return (
        filter_valid_trades(records)
        .groupBy(window_start(size), "symbol")
        .agg(
            *alias_columns(
                open_price=F.min_by("price", sort_key),
                high_price=F.max("price"),
                low_price=F.min("price"),
                close_price=F.max_by("price", sort_key),
                trade_count=F.count("*"),
                total_volume=F.sum("quantity"),
                turnover=F.sum(F.col("price") * F.col("quantity")),
            )
        )
        .withColumn("vwap", F.col("turnover") / F.col("total_volume"))
    )


def resample_trades(trades: DataFrame, sizes: Sequence[timedelta]) -> DataFrame:
    """Resample typed trades into bars of several window sizes, identified by ``size_seconds``.

    Trades are aggregated once, at the greatest common divisor of the sizes. Larger bars roll up
    those sums and counts, so their average price is still a per-trade mean.
    """
    seconds = [int(size.total_seconds()) for size in sizes]
    base_bars = trades.groupBy(
        window_start(timedelta(seconds=math.gcd(*seconds))), "symbol"
    ).agg(
        *alias_columns(
            **price_range_aggregates(),
            price_count=F.count("price"),
            price_sum=F.sum("price"),
            total_volume=F.sum("quantity"),
        )
    )
    size = F.col("size_seconds")
    start = floor_to_multiple(F.unix_seconds("window_start"), size)
    return (
        base_bars.withColumn("size_seconds", F.explode(F.lit(seconds)))
        .groupBy(
            size,
            F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + size).alias("window_end"),
            "symbol",
        )
        .agg(
            *alias_columns(
                trade_count=F.sum("trade_count"),
                average_price=F.try_divide(F.sum("price_sum"), F.sum("price_count")),
                high_price=F.max("high_price"),
                low_price=F.min("low_price"),
                total_volume=F.sum("total_volume"),
            )
        )
    )


def build_multi_resolution_bars(
    records: DataFrame, sizes_minutes: Sequence[int] = RESOLUTIONS_MINUTES
) -> DataFrame:
    """Build bars with their price swing for each window size."""
    bars = resample_trades(
        filter_timestamped_trades(records), [size * MINUTE for size in sizes_minutes]
    )
    return bars.select(
        (F.col("size_seconds") / 60).cast("int").alias("size_minutes"),
        *bars.columns[1:],
        swing_pct().alias("price_swing_pct"),
    )


def build_volume_bars(records: DataFrame, bars_per_symbol: int = 50) -> DataFrame:
    """Group each symbol's trades into equal-volume bars, without splitting a trade.

    Volume is counted in integer units of 1e-8, so bar boundaries are exact.
    """
    units = F.col("quantity_text").try_cast("decimal(26, 8)") * _UNITS_PER_QUANTITY
    trades = (
        filter_valid_trades(records)
        .select(
            "symbol",
            *TRADE_ORDER,
            "price",
            evaluate_once(units=units.cast("decimal(26, 0)")),
        )
        .filter(F.col("units") > 0)
    )
    running_totals = with_running_aggregates(
        trades,
        ["symbol"],
        TRADE_ORDER,
        preceding={"before": total("units")},
        overall={"whole": total("units")},
        is_busy=has_hot_key(records, ["symbol"]),
    )
    bar_no = F.call_function("div", F.col("before") * bars_per_symbol, F.col("whole"))
    return running_totals.groupBy("symbol", bar_no.cast("int").alias("bar_no")).agg(
        *alias_columns(
            trade_count=F.count("*"),
            first_trade_ms=F.min("trade_time_ms"),
            last_trade_ms=F.max("trade_time_ms"),
            total_volume=F.sum("units").cast("double") / _UNITS_PER_QUANTITY,
            high_price=F.max("price"),
            low_price=F.min("price"),
        )
    )


def roll_up_by_category(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Roll up trading activity by category and hour, with category subtotals and a grand total.

    ``assets`` must have one row per symbol.
    """
    hourly_stats = (
        build_candles(records)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(
            *alias_columns(
                trades=F.sum("trade_count"),
                turnover=F.sum("turnover"),
                anomalies=F.count_if(is_anomalous(swing_pct())),
            )
        )
    )
    rollup_level = (
        F.when(F.isnull("category"), "total")
        .when(F.isnull("hour_start"), "category")
        .otherwise("hour")
    )
    return (
        enrich_bars(hourly_stats, assets, "hour_start")
        .fillna(UNKNOWN_CATEGORY, ["category"])
        .rollup("category", "hour_start")
        .agg(
            *alias_columns(
                trade_count=F.sum("trades"),
                symbol_count=F.count_distinct("symbol"),
                turnover=F.sum("turnover"),
                anomaly_count=F.sum("anomalies"),
            )
        )
        .select(rollup_level.alias("level"), "*")
    )
