"""Plans that build the dashboard panels and status report from the stored bars.

Time ranges span ``end - lookback`` to ``end``. By default, ``end`` is the minute of the latest
write, or the current time when ``data_dir`` is a bar service's home directory.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import swing
from tickloom.functions.columns import force_exchange_reuse
from tickloom.operators import dashboard, series
from tickloom.operators.dashboard import (
    HISTORY_LOOKBACK,
    OVERVIEW_LOOKBACK,
    to_metric_series,
)
from tickloom.operators.revisions import get_current_bars
from tickloom.plans.inputs import find_service_bar_table, stored_bars
from tickloom.schemas import BAR_KEY
from tickloom.sources.datasets import read_dataset


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Return the current bars that start within the time range, inclusive of both bounds."""
    if table := find_service_bar_table(spark, data_dir):
        end = end or datetime.now(UTC)
        return table.read(end - lookback, end)
    updates = read_dataset(spark, data_dir, "bar_updates")
    end = end or dashboard.get_latest_minute(updates, "written_at")
    return dashboard.filter_recent_bars(get_current_bars(updates), end, lookback)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Build the price, volume, swing and feed panels for one refresh of the overview.

    Returns four rows per bar in the range, one per panel. Positions are ordered oldest first within
    a series and newest first in the feed.
    """
    return dashboard.build_overview_panels(
        time_range_filter(spark, data_dir, end, lookback)
    )


def dashboard_legend_summary(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Compute the overview's legend values: last, max and min price, total volume and max swing.

    Returns one row per symbol with a bar in the range. Prices are bar averages, as in the chart.
    """
    return dashboard.summarize_legends(
        time_range_filter(spark, data_dir, end, lookback)
    )


def anomaly_alert_feed(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = OVERVIEW_LOOKBACK,
) -> DataFrame:
    """Return the anomalous bars in the time range, newest first.

    Only a bar's current revision is used, so a flag that was later cleared does not raise an alert.
    """
    bars = time_range_filter(spark, data_dir, end, lookback)
    return dashboard.build_alert_feed(bars, only_anomalies=True)


def price_history(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = HISTORY_LOOKBACK,
) -> DataFrame:
    """Return the average price series over the history lookback period."""
    return to_metric_series(
        time_range_filter(spark, data_dir, end, lookback), "average_price"
    )


def price_history_log_scale(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = HISTORY_LOOKBACK,
) -> DataFrame:
    """Return each symbol's ordered series for the price dashboard, on a log scale.

    The log scale makes prices of different magnitudes comparable. Non-positive prices are retained
    with a null log value.
    """
    return dashboard.build_price_panel(
        time_range_filter(spark, data_dir, end, lookback)
    )


def price_gap_interpolation(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    lookback: timedelta = HISTORY_LOOKBACK,
) -> DataFrame:
    """Fill missing minutes in the price history by linear interpolation.

    Illiquid symbols have few bars. Each symbol gets a point for every minute between its first and
    last valid price, and interpolated points are flagged.
    """
    points = series.interpolate_prices(price_history(spark, data_dir, end, lookback))
    return points.withColumnRenamed("metric", "symbol")


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full price history to at most four points per symbol and 15-minute bucket.

    The first, last, minimum and maximum points are kept so that charts preserve spikes.
    """
    prices = to_metric_series(stored_bars(spark, data_dir), "average_price")
    return series.downsample(prices).withColumnRenamed("metric", "symbol")


def cross_section_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bars within each minute by price, by volume and by swing.

    This is the order in which tooltips list the symbols. Ties are broken by symbol, so ranks are
    unique.
    """
    return dashboard.rank_bars_by_panel(stored_bars(spark, data_dir))


def swing_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars and stored anomaly flags per symbol and colour band.

    Unflagged red bars and flagged green bars show where the chart and the alerts disagree.
    """
    return dashboard.count_bars_by_band(stored_bars(spark, data_dir))


def range_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count, anomaly count and maximum swing for each requested time range.

    Returns one row per request. Requests are processed together to avoid a separate scan for each.
    A range with reversed or missing bounds matches no bars.
    """
    requests = read_dataset(spark, data_dir, "range_requests")
    return dashboard.summarize_ranges(requests, stored_bars(spark, data_dir))


def bar_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted status report: totals, the 20 latest bars and all anomalies.

    Useful as a quick check that the service is writing. A bar that is both recent and flagged
    appears in both sections.
    """
    return dashboard.build_status_report(stored_bars(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for the overview's price panel."""
    return to_metric_series(time_range_filter(spark, data_dir), "average_price")


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for the overview's volume panel."""
    return to_metric_series(time_range_filter(spark, data_dir), "total_volume")


def swing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series for the overview's swing panel."""
    return to_metric_series(time_range_filter(spark, data_dir), "price_swing_pct")


def swing_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swing series with each point's colour band."""
    return swing_series(spark, data_dir).withColumn("band", swing.swing_band("value"))


def log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series with the base-10 logarithm of each value."""
    return series.with_log_scale(price_series(spark, data_dir))


def series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history with row numbers ordered by time across all symbols."""
    return series.sort_series(price_history(spark, data_dir))


def series_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all stored volumes into one ordered series per symbol."""
    return series.with_series_position(
        to_metric_series(stored_bars(spark, data_dir), "total_volume")
    )


def series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the overview's three series panels into one long-format table."""
    bars = time_range_filter(spark, data_dir).select(
        *BAR_KEY, *dashboard.PANELS.values()
    )
    bars = force_exchange_reuse(bars)
    return series.merge_series(
        *[
            to_metric_series(bars, column).withColumn("panel", F.lit(panel))
            for panel, column in dashboard.PANELS.items()
        ]
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview's feed: all bars in the time range, flagged or not, newest first."""
    feed = dashboard.build_alert_feed(time_range_filter(spark, data_dir))
    return feed.select("position", "time", "metric", "value")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last, maximum and minimum price per symbol for the price panel's legend."""
    legends = dashboard_legend_summary(spark, data_dir)
    return legends.select("symbol", "last_price", "max_price", "min_price")


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume per symbol for the volume panel's legend."""
    return dashboard_legend_summary(spark, data_dir).select("symbol", "volume_sum")


def swing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum swing per symbol for the swing panel's legend."""
    return dashboard_legend_summary(spark, data_dir).select("symbol", "max_swing")


def bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars, excluding superseded revisions."""
    return dashboard.compute_bar_totals(stored_bars(spark, data_dir)).select(
        "total_bars"
    )


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars flagged as anomalies."""
    return dashboard.compute_bar_totals(stored_bars(spark, data_dir)).select(
        "total_anomalies"
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest bars."""
    return dashboard.get_latest_bars(stored_bars(spark, data_dir)).select(
        *BAR_KEY, "average_price", "total_volume", "price_swing_pct", "is_anomaly"
    )


def anomaly_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomalous bars, with no time filter."""
    flagged = dashboard.filter_anomalous_bars(stored_bars(spark, data_dir))
    return flagged.select(*BAR_KEY, "price_swing_pct", "high_price", "low_price")


def bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored bars in the status report's display format."""
    return dashboard.format_bars(stored_bars(spark, data_dir))
