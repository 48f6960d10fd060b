"""Trade feed data quality checks: invalid fields, outages, late arrivals and price outliers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once, alias_columns, record
from tickloom.functions.numbers import is_positive, percent_change
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_to_multiple,
    to_micros,
    to_millis,
    whole_ms_between,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import (
    has_hot_key,
    running_max,
    with_row_window,
    with_running_aggregates,
)
from tickloom.operators.trades import (
    TRADE_ORDER,
    is_future_dated,
    filter_valid_trades,
    filter_timestamped_trades,
    cast_trades,
)
from tickloom.schemas import TRADE_RECORD

SILENCE_GAP_MULTIPLIER = 10.0
MIN_LIQUID_TRADES = 20
DELAYS_SECONDS = (0, 10, 60, 300, 1800, 7200)
_ARRIVALS_PER_BLOCK = 10_000


def profile_data_quality(records: DataFrame) -> DataFrame:
    """Count rows per symbol with each data quality issue that contract validation allows."""
    deduplicated = (
        cast_trades(records)
        .groupBy(*TRADE_RECORD.names)
        .agg(
            *alias_columns(
                copies=F.count("*"), future_copies=F.count_if(is_future_dated())
            )
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        cast_trades(deduplicated)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                row_count=F.sum("copies"),
                bad_price=count_rows_where(F.isnull("price")),
                odd_price=count_rows_where(~is_positive("price")),
                bad_quantity=count_rows_where(F.isnull("quantity")),
                odd_quantity=count_rows_where(~is_positive("quantity")),
                bad_time=count_rows_where(F.isnull("trade_timestamp")),
                future_time=F.sum("future_copies"),
                other_kind=count_rows_where(~F.col("event_type").eqNullSafe("trade")),
                repeats=F.sum("copies") - F.count("*"),
            )
        )
    )


def detect_outages(records: DataFrame, gap_threshold: timedelta = MINUTE) -> DataFrame:
    """Find feed-wide outages and count the trades executed during each that arrived afterwards.

    Many recovered trades indicate a stall; none indicates data loss.
    """
    arrival = F.unix_micros("received_at")
    # An outage cannot fit in a threshold-sized bucket, so only its first and last arrivals matter.
    buckets = records.groupBy(floor_to_multiple(arrival, to_micros(gap_threshold))).agg(
        *alias_columns(until=F.min(arrival), last=F.max(arrival))
    )
    since, until = F.col("since"), F.col("until")
    outages = (
        with_running_aggregates(
            buckets.select("until", "last"),
            [],
            ["until"],
            {"since": running_max("last")},
        )
        .filter(until - since > to_micros(gap_threshold))
        .select(since, until)
    )

    hour = to_micros(HOUR)
    outage_hours = F.sequence(floor_to_multiple(since, hour), until, F.lit(hour))
    outages_by_hour = (
        outages.withColumn("hour", F.explode(outage_hours))
        .groupBy("hour")
        .agg(F.collect_list(F.struct(since, until)).alias("silences"))
    )
    traded_at = F.try_multiply("trade_time_ms", F.lit(1000))
    delayed_trades = records.select(
        "arrival_id",
        "symbol",
        *alias_columns(
            traded=traded_at,
            arrived=arrival,
            hour=F.try_subtract(traded_at, F.pmod(traded_at, hour)),
        ),
    ).filter(F.col("traded") < F.col("arrived"))
    recovered_counts = (
        join_lookup(delayed_trades, outages_by_hour, ["hour"], "arrival_id")
        .select("symbol", "traded", "arrived", F.inline("silences"))
        .filter(
            (F.col("traded") > since)
            & (F.col("traded") < until)
            & (F.col("arrived") >= until)
        )
        .groupBy(since)
        .agg(*alias_columns(trades=F.count("*"), symbols=F.count_distinct("symbol")))
    )
    return outages.join(recovered_counts, "since", "left").select(
        *alias_columns(
            silent_from=F.timestamp_micros(since),
            silent_until=F.timestamp_micros(until),
            silence_ms=F.expr("(until - since) div 1000"),
            recovered_trades=F.zeroifnull("trades"),
            recovered_symbols=F.zeroifnull("symbols"),
        )
    )


def detect_stale_symbols(
    records: DataFrame,
    gap_multiplier: float = SILENCE_GAP_MULTIPLIER,
    min_liquid_trades: int = MIN_LIQUID_TRADES,
) -> DataFrame:
    """Find symbols inactive for over ``gap_multiplier`` times their mean gap as the feed continued.

    This indicates a dropped subscription or a trading halt, neither of which emits a bar to flag.
    The mean gap between arrivals requires at least two trades; ``is_thin`` marks a mean based on
    fewer than ``min_liquid_trades``.
    """
    feed_end = records.select(F.max("received_at")).scalar()
    first = F.min("received_at")
    last = F.max("received_at")
    return (
        records.filter(F.isnotnull("symbol"))
        .groupBy("symbol")
        .agg(
            *alias_columns(
                trade_count=F.count("*"),
                last_received=last,
                mean_pause_ms=F.try_divide(
                    whole_ms_between(first, last), F.count("*") - 1
                ),
            )
        )
        .withColumn("silence_ms", whole_ms_between("last_received", feed_end))
        .withColumn("is_thin", F.col("trade_count") < min_liquid_trades)
        .filter(F.col("silence_ms") > gap_multiplier * F.col("mean_pause_ms"))
    )


def estimate_watermark_losses(
    records: DataFrame, delays_seconds: Sequence[int] = DELAYS_SECONDS
) -> DataFrame:
    """Estimate worst-case data loss per delay, with the watermark advancing after every trade."""
    # Unique arrival IDs bound the block size. Only each block's max event time is carried forward.
    block = F.expr(f"arrival_id div {_ARRIVALS_PER_BLOCK}").alias("block")
    trades = (
        filter_timestamped_trades(records).filter(~is_future_dated()).select("*", block)
    )
    block_max = trades.groupBy("block").agg(F.max("trade_time_ms").alias("newest"))
    prior_max = with_running_aggregates(
        block_max, [], ["block"], {"carried": running_max("newest")}
    )
    window = Window.partitionBy("block").orderBy("arrival_id")
    local_max = F.max("trade_time_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_time = trades.join(prior_max, "block").withColumn(
        "front", F.greatest("carried", local_max)
    )

    minute = floor_to_multiple("trade_time_ms", to_millis(MINUTE))
    lateness_ms = F.col("front") - minute - to_millis(MINUTE)
    losses = {
        f"lost_{delay}": F.count_if(lateness_ms >= delay * 1000)
        for delay in delays_seconds
    }
    bars = with_max_time.groupBy("symbol", minute).agg(
        *alias_columns(trades=F.count("*"), **losses)
    )

    def summarize_losses(delay: int) -> Column:
        lost_trades = F.col(f"lost_{delay}")
        total_trades = F.col("trades")
        return record(
            delay_seconds=F.lit(delay),
            trade_count=F.zeroifnull(F.sum(total_trades)),
            lost_trades=F.zeroifnull(F.sum(lost_trades)),
            damaged_bars=F.count_if((lost_trades > 0) & (lost_trades < total_trades)),
            missing_bars=F.count_if(lost_trades == total_trades),
        )

    summaries = F.array(*map(summarize_losses, delays_seconds))
    return bars.agg(summaries.alias("outcomes")).select(F.inline("outcomes"))


def detect_bad_ticks(
    records: DataFrame,
    radius: int = 5,
    max_gap: timedelta = timedelta(minutes=5),
    min_neighbours: int = 4,
    tolerance_pct: float = 5.0,
) -> DataFrame:
    """Find trades whose price deviates from the median of up to ``radius`` trades on each side."""
    trades = filter_valid_trades(records).select("symbol", *TRADE_ORDER, "price")

    def get_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        def get_price_at(offset: int) -> Column:
            gap_ms = F.abs(
                F.lead("trade_time_ms", offset).over(window) - F.col("trade_time_ms")
            )
            return F.when(
                gap_ms <= to_millis(max_gap), F.lead("price", offset).over(window)
            )

        return {
            "nearby": F.array(
                *[get_price_at(o) for o in range(-radius, radius + 1) if o != 0]
            )
        }

    # The median lies between the min and max, so this pre-filter skips the sort for most trades.
    is_candidate = (percent_change("price", F.array_min("prices")) > tolerance_pct) | (
        percent_change("price", F.array_max("prices")) < -tolerance_pct
    )
    is_skewed = has_hot_key(records, ["symbol"])
    neighbour_count = F.array_size("sorted_prices")
    return (
        with_row_window(
            trades, ["symbol"], TRADE_ORDER, get_neighbour_prices, radius, is_skewed
        )
        .select("arrival_id", "symbol", "price", evaluate_once(prices=F.col("nearby")))
        .filter(is_candidate)
        .select(
            "*", evaluate_once(sorted_prices=F.sort_array(F.array_compact("prices")))
        )
        .filter(neighbour_count >= min_neighbours)
        .select(
            "arrival_id",
            "symbol",
            "price",
            neighbour_count.cast("long").alias("neighbour_count"),
            F.get("sorted_prices", F.shiftright(neighbour_count - 1, 1)).alias(
                "median_price"
            ),
        )
        .withColumn("deviation_pct", percent_change("price", "median_price"))
        .filter(F.abs("deviation_pct") > tolerance_pct)
    )
