"""Time series statistics over each symbol's current bars."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.numbers import is_positive, percent_change
from tickloom.functions.times import HOUR, MINUTE, earliest_time_tiebreaker, floor_time
from tickloom.operators.bars import enrich_bars
from tickloom.operators.candles import UNKNOWN_CATEGORY
from tickloom.operators.ordering import (
    top_n_per_key,
    running_max,
    time_frame,
    total,
    with_range_window,
    with_bar_window,
    with_running_aggregates,
)
from tickloom.schemas import BAR_KEY
from tickloom.sources.storage import materialize

_MIN_WEIGHT = 1e-15
# After this many chunks of decay, even the largest double underflows to zero.
_LOOKBACK_CHUNKS = 43


def select_valid_prices(bars: DataFrame) -> DataFrame:
    """Return (symbol, window_start, price) for bars with a finite, positive average price."""
    return bars.filter(is_positive("average_price")).select(
        "symbol", "window_start", F.col("average_price").alias("price")
    )


def find_top_movers(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return each hour's top gainers and losers by change from first to last average price."""
    change = F.col("change_pct")
    hourly_changes = (
        select_valid_prices(bars)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(
            F.min_by("price", "window_start").alias("first_price"),
            F.max_by("price", "window_start").alias("last_price"),
        )
        .withColumn("change_pct", percent_change("last_price", "first_price"))
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    order_by = [F.abs(change).desc(), "symbol"]
    return top_n_per_key(hourly_changes, ["hour_start", "side"], order_by, n).select(
        "hour_start", "side", "position", "symbol", "first_price", "last_price", change
    )


def compute_rolling_stats(
    bars: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the chart legend statistics over the lookback window ending at each bar."""
    price = F.when(is_positive("average_price"), F.col("average_price"))
    volume = F.when(is_positive("total_volume"), F.col("total_volume"))

    def build_rolling_measures(window: WindowSpec) -> dict[str, Column]:
        frame = time_frame(window, -lookback, timedelta(0))
        return {
            "frame_bars": F.count("*").over(frame),
            "moving_price": F.avg("price").over(frame),
            "max_price": F.max("price").over(frame),
            "min_price": F.min("price").over(frame),
            "moving_volume": F.sum("volume").over(frame),
        }

    values = bars.select(*BAR_KEY, *alias_columns(price=price, volume=volume))
    return with_bar_window(values, build_rolling_measures, before=lookback).drop(
        "price", "volume"
    )


def compute_category_indexes(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Chain each category's per-minute geometric mean price ratios into a base-100 index."""

    def get_previous_price(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.first("price").over(time_frame(window, -MINUTE, -MINUTE))}

    price = F.col("price")
    previous = F.col("previous")
    prices = with_bar_window(
        select_valid_prices(bars), get_previous_price, before=MINUTE
    ).dropna()
    minute_stats = materialize(
        enrich_bars(prices, assets)
        .fillna(UNKNOWN_CATEGORY, ["category"])
        .groupBy("category", "window_start")
        .agg(
            *alias_columns(
                member_count=F.count("*"),
                rising_count=F.count_if(price > previous),
                falling_count=F.count_if(price < previous),
                step=F.avg(F.ln(price) - F.ln(previous)),
            )
        )
    )
    chained = with_running_aggregates(
        minute_stats, ["category"], ["window_start"], {"so_far": total("step")}
    )
    index_cols = {
        "minute_ratio": F.exp("step"),
        "index_level": 100 * F.expr("exp(so_far + step)"),
    }
    return chained.withColumns(index_cols).drop("step", "so_far")


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times."""
    price = F.col("price")
    start = F.col("window_start")
    peak = F.col("first_at_peak.price")
    running_peaks = with_running_aggregates(
        materialize(select_valid_prices(bars)),
        ["symbol"],
        [start],
        {
            "first_at_peak": running_max(
                record(price=price, earliness=earliest_time_tiebreaker(start))
            ),
            "last_at_peak": running_max(F.struct(price, start)),
        },
    )
    # A drawdown period runs from just after a peak bar through the next bar that regains the peak.
    drawdown = record(
        drawdown_pct=(peak - price) / peak * 100,
        earliness=earliest_time_tiebreaker(start),
        peak_start=F.timestamp_micros(-F.col("first_at_peak.earliness")),
    )
    drawdown_periods = running_peaks.groupBy("symbol", "last_at_peak.window_start").agg(
        F.max(F.when(price < peak, drawdown)).alias("fall"),
        F.min(F.when(price >= peak, start)).alias("recovery"),
    )
    max_drawdown = F.max("fall")
    return drawdown_periods.groupBy("symbol").agg(
        *alias_columns(
            drawdown_pct=F.coalesce(max_drawdown["drawdown_pct"], F.lit(0.0)),
            peak_start=max_drawdown["peak_start"],
            trough_start=F.timestamp_micros(-max_drawdown["earliness"]),
            recovery_start=F.max_by("recovery", "fall"),
        )
    )


def compute_ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA price and EWMA volatility of log returns, one step per bar.

    Price and variance both follow ``s = decay * s + term``. Within a chunk of bars, this is a
    geometrically weighted running sum, so only each chunk's final value has to be carried over.
    """
    if not 0 < decay < 1:
        raise ValueError("the decay must lie between 0 and 1")
    chunk_size = math.ceil(math.log(_MIN_WEIGHT, decay))
    bar_index, price = F.col("seen"), F.col("price")
    indexed = with_running_aggregates(
        materialize(select_valid_prices(bars)),
        ["symbol"],
        ["window_start"],
        {
            "seen": total(F.lit(1)),
            "previous": running_max(F.struct("window_start", price)),
        },
    ).withColumns(
        {"chunk": F.expr(f"seen div {chunk_size}"), "step": bar_index % chunk_size + 1}
    )

    squared_return = F.pow(F.ln(price / F.col("previous.price")), 2)
    terms = {
        "level": price * F.when(bar_index == 0, 1.0).otherwise(1 - decay),
        "variance": F.zeroifnull(squared_return)
        * F.when(bar_index == 1, 1.0).otherwise(1 - decay),
    }
    weight = F.pow(decay, chunk_size - F.col("step"))

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        return record(
            **{name: acc[name] * decay**chunk_size + chunk[name] for name in terms}
        )

    def build_carryover(window: WindowSpec) -> dict[str, Column]:
        recent = F.collect_list(F.struct(*terms)).over(
            window.rangeBetween(-_LOOKBACK_CHUNKS, 0)
        )
        initial_state = record(**dict.fromkeys(terms, F.lit(0.0)))
        return {"carry": F.aggregate(recent, initial_state, merge_chunk)}

    chunks = indexed.groupBy("symbol", "chunk").agg(
        *[F.sum(term * weight).alias(name) for name, term in terms.items()]
    )
    carryovers = with_range_window(
        chunks,
        ["symbol"],
        "chunk",
        build_carryover,
        20 * _LOOKBACK_CHUNKS,
        before=_LOOKBACK_CHUNKS,
    ).select("symbol", (F.col("chunk") + 1).alias("chunk"), "carry")

    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("step")
    level, variance = (
        F.sum(term * weight).over(chunk_window) / weight
        + F.zeroifnull(F.col("carry")[name]) * F.pow(decay, F.col("step"))
        for name, term in terms.items()
    )
    volatility = F.when(bar_index > 0, F.sqrt(variance))
    return indexed.join(carryovers, ["symbol", "chunk"], "left").select(
        "symbol",
        "window_start",
        *alias_columns(smoothed_price=level, volatility=volatility),
    )
