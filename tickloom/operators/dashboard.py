"""Dashboard and status report queries over current bars."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record, force_exchange_reuse
from tickloom.functions.numbers import finite_or_null, format_decimal
from tickloom.functions.swing import swing_band
from tickloom.functions.times import (
    EPOCH,
    MINUTE,
    floor_to_multiple,
    to_micros,
    utc_text,
)
from tickloom.operators.ordering import has_hot_key, with_row_number
from tickloom.operators.series import sort_series, with_log_scale
from tickloom.schemas import BAR_KEY
from tickloom.sources.storage import materialize

OVERVIEW_LOOKBACK = timedelta(minutes=30)
HISTORY_LOOKBACK = timedelta(hours=3)
LATEST_BARS = 20

# The bar column plotted by each dashboard panel.
PANELS = {
    "price": "average_price",
    "volume": "total_volume",
    "swing": "price_swing_pct",
}


def get_latest_minute(df: DataFrame, column: str) -> datetime:
    """Return a column's latest timestamp, floored to the minute, as "now" for historical data."""
    latest_micros = df.agg(F.unix_micros(F.max(column))).first()[0] or 0
    return EPOCH + latest_micros // to_micros(MINUTE) * MINUTE


def filter_recent_bars(
    bars: DataFrame, end: datetime, lookback: timedelta
) -> DataFrame:
    """Keep bars starting in ``[end - lookback, end]``. The filter is pushed down to the scan."""
    return bars.filter(F.col("window_start").between(end - lookback, end))


def to_metric_series(bars: DataFrame, column: str) -> DataFrame:
    """Return one bar column as a long-format series of (time, value, metric)."""
    return bars.select(
        *alias_columns(time="window_start", value=column, metric="symbol")
    )


def build_alert_feed(bars: DataFrame, only_anomalies: bool = False) -> DataFrame:
    """Return bars with their ``position`` in the feed, ordered newest first, then by symbol."""
    filtered_bars = bars.filter("is_anomaly") if only_anomalies else bars
    series_columns = alias_columns(
        time="window_start", metric="symbol", value="average_price"
    )
    feed = filtered_bars.select(
        *series_columns, "price_swing_pct", "asset_name", "category"
    )
    return sort_series(feed, newest_first=True).select("position", *feed.columns)


def build_overview_panels(bars: DataFrame) -> DataFrame:
    """Build the three series panels and the feed from a single scan of the recent bars."""
    points = bars.select(
        *alias_columns(time="window_start", metric="symbol"), *PANELS.values()
    )
    panels = [
        record(panel=F.lit(panel), value=column, position="in_series")
        for panel, column in PANELS.items()
    ] + [record(panel=F.lit("feed"), value="average_price", position="in_feed")]
    return (
        sort_series(points, newest_first=True, name="in_feed")
        .withColumn("in_series", _position_in_range())
        .select("time", "metric", F.inline(F.array(*panels)))
        .select("panel", "time", "metric", "value", "position")
    )


def build_price_panel(bars: DataFrame) -> DataFrame:
    """Build one ordered series per symbol of the recent average prices and their logarithms."""
    return with_log_scale(to_metric_series(bars, "average_price")).select(
        "metric", "time", "value", "log_value", _position_in_range().alias("position")
    )


def summarize_legends(bars: DataFrame, **leading_aggs: Column) -> DataFrame:
    """Aggregate legend values per symbol. Min and max use the average price, not high and low."""
    return bars.groupBy("symbol").agg(
        *alias_columns(
            **leading_aggs,
            last_price=F.max_by("average_price", "window_start"),
            max_price=F.max("average_price"),
            min_price=F.min("average_price"),
            volume_sum=F.sum("total_volume"),
            max_swing=F.max("price_swing_pct"),
        )
    )


def build_symbol_overview(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest category, bar and anomaly counts, and legend values."""
    category = F.max_by("category", "window_start")
    return summarize_legends(
        bars,
        category=category,
        bar_count=F.count("*"),
        anomaly_count=F.count_if("is_anomaly"),
    )


def rank_bars_by_panel(bars: DataFrame) -> DataFrame:
    """Rank bars within each minute for every panel, descending with NaN first and nulls last."""
    rank_columns = {f"{panel}_position": column for panel, column in PANELS.items()}
    ranked = bars.select(*BAR_KEY, *PANELS.values())
    is_skewed = has_hot_key(bars, ["window_start"])
    for name, column in rank_columns.items():
        order = [F.desc_nulls_last(column), "symbol"]
        ranked = with_row_number(
            ranked, ["window_start"], order, name, is_busy=is_skewed
        ).drop(column)
    return ranked


def count_bars_by_band(bars: DataFrame) -> DataFrame:
    """Count bars and stored anomaly flags per symbol and swing colour band."""
    return bars.groupBy("symbol", swing_band("price_swing_pct").alias("band")).agg(
        *alias_columns(
            bar_count=F.count("*"),
            flagged_count=F.count_if("is_anomaly"),
            last_start=F.max("window_start"),
        )
    )


def compute_bar_totals(bars: DataFrame) -> DataFrame:
    return bars.agg(
        *alias_columns(
            total_bars=F.count("*"), total_anomalies=F.count_if("is_anomaly")
        )
    )


def get_latest_bars(bars: DataFrame, limit: int = LATEST_BARS) -> DataFrame:
    return bars.orderBy(F.desc("window_start"), "symbol").limit(limit)


def filter_anomalous_bars(bars: DataFrame) -> DataFrame:
    return bars.filter("is_anomaly")


def format_bars(bars: DataFrame) -> DataFrame:
    """Format bars for display in the status report."""
    return bars.select(
        *alias_columns(
            start_text=utc_text("window_start"),
            symbol="symbol",
            price_text=format_decimal("average_price", 4),
            volume_text=format_decimal("total_volume", 5),
            swing_text=format_decimal("price_swing_pct", 3),
            flag_text=F.when(F.col("is_anomaly"), "YES").otherwise("no"),
        ),
        "high_price",
        "low_price",
    )


def build_status_report(bars: DataFrame, num_latest: int = LATEST_BARS) -> DataFrame:
    """Return the latest bars and all anomalies, formatted, with the table totals on every row."""
    bars = force_exchange_reuse(bars.drop("window_end", "asset_name", "category"))
    latest = format_bars(get_latest_bars(bars, num_latest)).select(
        F.lit("latest").alias("section"), "*"
    )
    anomalies = format_bars(filter_anomalous_bars(bars)).select(
        F.lit("anomaly").alias("section"), "*"
    )
    totals = compute_bar_totals(bars).select(F.struct("*")).scalar().alias("totals")
    return (
        latest.unionByName(anomalies)
        .select("*", totals)
        .select(*latest.columns, "totals.*")
    )


def summarize_ranges(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate bars over many inclusive time ranges at once.

    Bars are pre-aggregated over aligned spans of 1, 2, 4, ... minutes. Any range decomposes into at
    most two spans of each size, so a week-long request joins to a few rows instead of every bar.
    """
    minute_stats = materialize(
        bars.groupBy("window_start").agg(
            *alias_columns(
                bar_count=F.count("*"),
                anomaly_count=F.count_if("is_anomaly"),
                max_swing=F.max(finite_or_null("price_swing_pct")),
                first_start=F.min("window_start"),
                last_start=F.max("window_start"),
            )
        )
    )
    start = F.unix_micros("window_start")
    min_start, max_start, is_aligned = minute_stats.agg(
        F.zeroifnull(F.min(start)),
        F.zeroifnull(F.max(start)),
        F.every(start % to_micros(MINUTE) == 0),
    ).first()
    step = to_micros(MINUTE) if is_aligned else 1
    num_steps = (max_start - min_start) // step + 1
    span = F.col("span")
    spans = F.explode(F.lit([step << level for level in range(num_steps.bit_length())]))

    agg_funcs = {
        "bar_count": F.sum,
        "anomaly_count": F.sum,
        "max_swing": F.max,
        "first_start": F.min,
        "last_start": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    span_stats = (
        minute_stats.withColumn("span", spans)
        .groupBy(span, floor_to_multiple(start - min_start, span).alias("offset"))
        .agg(*agg_exprs)
    )

    # Convert the range to a half-open interval over the table's time steps, then round it inward
    # to each span size. A boundary needs a span exactly when it is not aligned to twice that size.
    from_offset = F.greatest(F.unix_micros("range_from") - min_start, F.lit(0))
    to_offset = F.least(
        F.unix_micros("range_to") - min_start + step, F.lit(num_steps * step)
    )
    low = -floor_to_multiple(-from_offset, span)
    high = floor_to_multiple(to_offset, span)
    boundary_offsets = F.array(
        F.when(low % (span.cast("long") * 2) != 0, low),
        F.when(high % (span.cast("long") * 2) != 0, high - span),
    )
    range_stats = (
        requests.filter(F.col("range_from") <= F.col("range_to"))
        .withColumn("span", spans)
        .filter(low < high)
        .select("request_id", span, F.explode(boundary_offsets).alias("offset"))
        .join(span_stats, ["span", "offset"])
        .groupBy("request_id")
        .agg(*agg_exprs)
    )
    return (
        requests.select("request_id")
        .join(range_stats, "request_id", "left")
        .fillna(0, ["bar_count", "anomaly_count"])
    )


def _position_in_range() -> Column:
    """Number each symbol's bars by time. At one bar per minute, the lookback bounds the window."""
    return (
        F.row_number().over(Window.partitionBy("metric").orderBy("time")).cast("long")
    )
