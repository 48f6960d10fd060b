"""Plans that monitor the trade feed's data quality, latency and traffic."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed_quality, sketches
from tickloom.plans.inputs import read_trade_records, resolve_workspace
from tickloom.sources.tables import KeyedTable


def trade_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid amounts, invalid timestamps and duplicates that distort bars, per symbol.

    The data contract only checks that fields are present, so these issues propagate to the bars.
    A row can be counted in several categories.
    """
    return feed_quality.profile_data_quality(read_trade_records(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages longer than a minute and report whether their trades were delayed or lost.

    Both cases leave the same gap in the bars, but only delayed trades can be backfilled.
    """
    return feed_quality.detect_outages(read_trade_records(spark, data_dir))


def silent_symbols(
    spark: SparkSession,
    data_dir: str,
    pauses: float = feed_quality.SILENCE_GAP_MULTIPLIER,
    thin_below: int = feed_quality.MIN_LIQUID_TRADES,
) -> DataFrame:
    """Detect stale symbols, whose trades stopped arriving while the rest of the feed continued.

    A symbol is stale once it has been inactive for more than ``pauses`` times its mean
    inter-arrival time. Symbols with fewer than ``thin_below`` trades are marked as thinly traded.
    """
    return feed_quality.detect_stale_symbols(
        read_trade_records(spark, data_dir), pauses, thin_below
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the worst-case loss of trades and bars for each watermark delay.

    Returns one row per delay. A longer delay drops less late data but retains more state; the sweep
    shows the point of diminishing returns.
    """
    return feed_quality.estimate_watermark_losses(read_trade_records(spark, data_dir))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price outliers, which trigger false alerts.

    Returns one row per trade that deviates more than 5% from the median of its neighbouring trades.
    A real price move also shifts that median, so it is not reported.
    """
    return feed_quality.detect_bad_ticks(read_trade_records(spark, data_dir))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trade-to-arrival latency, hourly and overall.

    Counts and maxima are exact. Negative latency means a trade is timestamped after its arrival.
    """
    return sketches.estimate_latency_quantiles(read_trade_records(spark, data_dir))


def approx_large_trade_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical trade size and large-trade threshold.

    Sizes differ by orders of magnitude between symbols, so the threshold is the symbol's own 99th
    percentile. The count of trades above it is exact.
    """
    return sketches.estimate_large_trade_thresholds(read_trade_records(spark, data_dir))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Store 15-minute sketches and use them to estimate distinct symbols at three granularities.

    Distinct counts are not additive, but sketches can be merged, so hourly and daily estimates need
    no second pass over the trades.
    """
    location = resolve_workspace(spark, home) / "symbol_sketches"
    table = KeyedTable(
        location, sketches.SYMBOL_SKETCH_SCHEMA, ["window_start"]
    ).create()
    table.upsert(sketches.symbol_sketches(read_trade_records(spark, data_dir)))
    return sketches.estimate_distinct_symbols(table.read())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter symbols using bounded memory.

    Every symbol with at least 2% of an hour's rows is returned. When the topic is keyed by symbol,
    each is a hot key whose traffic goes to a single partition.
    """
    return sketches.find_heavy_hitters(read_trade_records(spark, data_dir))
