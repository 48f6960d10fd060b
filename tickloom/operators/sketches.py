"""Approximate aggregations using mergeable sketches whose size is independent of trade count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import (
    HOUR,
    floor_time,
    floor_to_minutes,
    is_plausible_ms,
    utc_text,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.trades import (
    filter_valid_trades,
    filter_timestamped_trades,
    window_start,
)
from tickloom.schemas import BINARY, LONG, TIMESTAMP, build_schema

SYMBOL_SKETCH_SCHEMA = build_schema(
    window_start=TIMESTAMP, trade_count=LONG, symbols=BINARY
)
SKETCH_WINDOW = timedelta(minutes=15)
ACTIVITY_SIZES_MINUTES = (15, 60, 1440)

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def estimate_latency_quantiles(records: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate hourly and overall ingestion latency quantiles, with rank error <= n / accuracy."""
    latencies = records.filter(is_plausible_ms("trade_time_ms")).select(
        floor_time("received_at", HOUR).alias("hour"),
        (F.unix_millis("received_at") - F.col("trade_time_ms")).alias("latency"),
    )
    quantiles = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (
        latencies.rollup("hour")
        .agg(
            *alias_columns(
                trade_count=F.count("*"), max_ms=F.max("latency"), quantiles=quantiles
            )
        )
        .select(
            F.coalesce(utc_text("hour", "yyyy-MM-dd HH"), F.lit("all")).alias("period"),
            "trade_count",
            "max_ms",
            *[
                F.get("quantiles", i).alias(f"p{p}_ms")
                for i, p in enumerate((50, 95, 99))
            ],
        )
    )


def estimate_large_trade_thresholds(
    records: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and p99 trade size per symbol, with an exact count of trades above p99."""
    trades = filter_valid_trades(records).select("arrival_id", "symbol", "quantity")
    quantiles = F.percentile_approx("quantity", [0.5, 0.99], accuracy)
    thresholds = trades.groupBy("symbol").agg(
        *alias_columns(median_size=quantiles[0], large_size=quantiles[1])
    )
    return (
        join_lookup(trades, thresholds, ["symbol"], "arrival_id")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                trade_count=F.count("*"),
                max_size=F.max("quantity"),
                median_size=F.first("median_size"),
                large_size=F.first("large_size"),
                large_trades=F.count_if(F.col("quantity") > F.col("large_size")),
            )
        )
    )


def symbol_sketches(
    records: DataFrame, window_size: timedelta = SKETCH_WINDOW
) -> DataFrame:
    """Build a HyperLogLog sketch of the symbols traded in each window."""
    # Hash first, because the sketch ignores empty strings.
    symbol_sketch = F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K)
    return (
        filter_timestamped_trades(records)
        .groupBy(window_start(window_size))
        .agg(*alias_columns(trade_count=F.count("*"), symbols=symbol_sketch))
    )


def estimate_distinct_symbols(
    sketches: DataFrame, sizes_minutes: Sequence[int] = ACTIVITY_SIZES_MINUTES
) -> DataFrame:
    """Estimate distinct symbols per window of each size by merging stored sketches."""
    start = floor_to_minutes("window_start", "size_minutes").alias("window_start")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("symbols"))
    return (
        sketches.withColumn("size_minutes", F.explode(F.lit(list(sizes_minutes))))
        .groupBy("size_minutes", start)
        .agg(*alias_columns(trade_count=F.sum("trade_count"), active_symbols=estimate))
    )


def find_heavy_hitters(
    records: DataFrame, min_share: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find all symbols that account for at least ``min_share`` of each hour's rows.

    Symbols below ``min_share - tolerance`` are excluded. The frequent-items sketch's error is
    less than half the tolerance, so the cutoff is the midpoint of the two bounds.
    """
    k = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = max(k, int(8 / tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        records.filter(F.isnotnull("symbol"))
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(*alias_columns(hour_trades=F.count("*"), top=top_k))
        .select(
            "hour_start",
            "hour_trades",
            F.inline("top").alias("symbol", "estimated_trades"),
        )
        .filter(
            F.col("estimated_trades")
            >= (min_share - tolerance / 2) * F.col("hour_trades")
        )
        .select("hour_start", "symbol", "hour_trades", "estimated_trades")
    )
