"""Threshold tuning, grouping and diagnostics for price swing anomalies."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.numbers import is_finite, is_non_negative
from tickloom.functions.swing import THRESHOLD_PCT, is_anomalous, swing_pct
from tickloom.functions.times import DAY, MINUTE, earliest_time_tiebreaker, to_micros
from tickloom.operators.candles import build_candles, resample_trades
from tickloom.operators.ordering import merge_intervals, time_frame, with_bar_window
from tickloom.operators.trades import TRADE_ORDER, filter_valid_trades, window_start
from tickloom.schemas import BAR_KEY

SWEEP_WINDOWS_SECONDS = (15, 60, 300)
SWEEP_THRESHOLDS_BP = (50, 100, 150, 200, 300, 500)
HORIZONS_MINUTES = (1, 5, 15)


def sweep_thresholds(
    records: DataFrame,
    windows_seconds: Sequence[int] = SWEEP_WINDOWS_SECONDS,
    thresholds_bp: Sequence[int] = SWEEP_THRESHOLDS_BP,
) -> DataFrame:
    """Count the bars and symbols flagged by each combination of window size and threshold."""
    sizes = [timedelta(seconds=seconds) for seconds in windows_seconds]
    flag_counts = [F.count_if(F.col("swing") > bp / 100) for bp in thresholds_bp]
    symbol_counts = (
        resample_trades(filter_valid_trades(records), sizes)
        .withColumn("swing", swing_pct())
        .groupBy("size_seconds", "symbol")
        .agg(*alias_columns(bars=F.count("*"), flags=F.array(*flag_counts)))
        .select("size_seconds", "bars", F.posexplode("flags").alias("slot", "flagged"))
    )
    # Add zero-count rows so every combination is reported even when there are no trades.
    zero_counts = (
        records.sparkSession.range(len(thresholds_bp), numPartitions=1)
        .select(
            F.col("id").cast("int").alias("slot"),
            *alias_columns(bars=F.lit(0), flagged=F.lit(0)),
        )
        .withColumn("size_seconds", F.explode(F.lit(list(windows_seconds))))
    )
    threshold = F.get(F.lit(list(thresholds_bp)), "slot")
    return (
        symbol_counts.unionByName(zero_counts)
        .groupBy(*alias_columns(window_seconds="size_seconds", threshold_bp=threshold))
        .agg(
            *alias_columns(
                bar_count=F.sum("bars"),
                flagged_bars=F.sum("flagged"),
                flagged_symbols=F.count_if(F.col("flagged") > 0),
            )
        )
    )


def merge_anomaly_episodes(
    bars: DataFrame, gap: timedelta = timedelta(minutes=3)
) -> DataFrame:
    """Sessionize each symbol's flagged bars, merging those that start at most ``gap`` apart."""
    start = F.unix_micros("window_start")
    peak = record(
        swing="price_swing_pct", earliness=earliest_time_tiebreaker("window_start")
    )
    flagged = bars.filter("is_anomaly").select(
        "symbol",
        *alias_columns(first=start, last=start, bars=F.lit(1)),
        F.when(is_finite("price_swing_pct"), peak).alias("peak"),
    )
    measures = {"bars": F.sum, "peak": F.max}
    episodes = merge_intervals(
        flagged, ["symbol"], "first", "last", to_micros(gap), to_micros(DAY), measures
    )
    return episodes.select(
        "symbol",
        *alias_columns(
            episode_start=F.timestamp_micros("first"),
            last_start=F.timestamp_micros("last"),
            flagged_bars="bars",
            peak_swing="peak.swing",
            peak_start=F.timestamp_micros(-F.col("peak.earliness")),
        ),
    )


def find_extreme_trades(
    records: DataFrame, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Find the earliest trades at the high and low price of each anomalous one-minute bar."""
    sort_key = F.struct(*TRADE_ORDER)
    high_trade = F.col("high.trade")
    low_trade = F.col("low.trade")
    return (
        filter_valid_trades(records)
        .groupBy(window_start(), "symbol")
        .agg(
            *alias_columns(
                trade_count=F.count("*"),
                high=F.min(record(rank=-F.col("price"), trade=sort_key)),
                low=F.min(record(rank="price", trade=sort_key)),
            )
        )
        .withColumn("price_swing_pct", swing_pct(-F.col("high.rank"), "low.rank"))
        .filter(is_anomalous("price_swing_pct", threshold))
        .select(
            *BAR_KEY,
            "price_swing_pct",
            "trade_count",
            *alias_columns(
                high_arrival_id=high_trade["arrival_id"],
                low_arrival_id=low_trade["arrival_id"],
                direction=F.when(low_trade < high_trade, "up").otherwise("down"),
                move_ms=F.abs(high_trade["trade_time_ms"] - low_trade["trade_time_ms"]),
            ),
        )
    )


def detect_market_shocks(
    bars: DataFrame, min_flagged: int = 2, min_share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find minutes in which enough symbols are flagged to indicate a market-wide shock."""
    is_flagged = F.col("is_anomaly")
    sort_key = record(rank=-F.col("price_swing_pct"), symbol="symbol")
    top_anomaly = F.min(F.when(is_flagged & is_finite("price_swing_pct"), sort_key))
    flagged_count = F.col("flagged_count")
    return (
        bars.groupBy("window_start")
        .agg(
            *alias_columns(
                bar_count=F.count("*"),
                flagged_count=F.count_if(is_flagged),
                category_count=F.count_distinct(F.when(is_flagged, F.col("category"))),
                top_symbol=top_anomaly["symbol"],
                top_swing=-top_anomaly["rank"],
            )
        )
        .filter(flagged_count >= min_flagged)
        .filter(
            flagged_count * min_share.denominator
            >= F.col("bar_count") * min_share.numerator
        )
    )


def compute_forward_returns(
    records: DataFrame,
    horizons_minutes: Sequence[int] = HORIZONS_MINUTES,
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Compute the price at each horizon after an anomalous bar ends, as a ratio to its close."""

    def build_forward_columns(window: WindowSpec) -> dict[str, Column]:
        def build_horizon_struct(minutes: int) -> Column:
            frame = time_frame(window, MINUTE, minutes * MINUTE)
            return record(
                horizon_minutes=F.lit(minutes),
                close_price="close_price",
                later_trades=F.coalesce(F.sum("trade_count").over(frame), F.lit(0)),
                later_price=F.last("close_price").over(frame),
            )

        return {"follow_ups": F.array(*map(build_horizon_struct, horizons_minutes))}

    return (
        with_bar_window(
            build_candles(records),
            build_forward_columns,
            after=max(horizons_minutes) * MINUTE,
        )
        .filter(is_anomalous(swing_pct(), threshold))
        .select(*BAR_KEY, F.inline("follow_ups"))
        .withColumn("price_ratio", F.col("later_price") / F.col("close_price"))
    )


def detect_baseline_spikes(
    bars: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
    min_history_bars: int = 10,
    min_ratio: float = 4.0,
) -> DataFrame:
    """Find bars whose swing or volume exceeds ``min_ratio`` times the symbol's trailing mean."""
    measures = {"swing": "price_swing_pct", "volume": "total_volume"}

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_frame = time_frame(window, -lookback, -timedelta.resolution)

        def build_baseline_struct(measure: str) -> Column:
            value = F.when(is_non_negative(measures[measure]), F.col(measures[measure]))
            return record(
                measure=F.lit(measure),
                value=value,
                history_bars=F.count(value).over(trailing_frame),
                baseline=F.avg(value).over(trailing_frame),
            )

        return {"baselines": F.array(*map(build_baseline_struct, measures))}

    return (
        with_bar_window(bars, build_baseline_columns, before=lookback)
        .select(*BAR_KEY, F.inline("baselines"))
        .withColumn("ratio", F.try_divide("value", "baseline"))
        .filter(
            (F.col("history_bars") >= min_history_bars) & (F.col("ratio") > min_ratio)
        )
    )
