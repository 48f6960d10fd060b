"""Transformations for long-format time series with (time, value, metric) rows."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.times import MINUTE, floor_time, to_micros
from tickloom.operators.ordering import with_row_number

# Exported labels have the form "value SYMBOL"; the metric is the text after the last "value ".
LABEL_PATTERN = r"(?s)^.*value (.*)"
LABEL_REPLACEMENT = "$1"

DOWNSAMPLE_BUCKET = timedelta(minutes=15)


def parse_exported_series(frames: DataFrame) -> DataFrame:
    """Convert exported result frames to a series table, dropping points with no label or time."""
    point_cols = alias_columns(
        time="point_time", value="point_value", metric="series_label"
    )
    return frames.select("result_id", "panel", *point_cols).dropna(
        subset=["time", "metric"]
    )


def merge_series(*series: DataFrame) -> DataFrame:
    """Union series with the same schema, keeping duplicate points."""
    return reduce(DataFrame.unionByName, series)


def rename_metrics(
    series: DataFrame,
    pattern: str = LABEL_PATTERN,
    replacement: str = LABEL_REPLACEMENT,
) -> DataFrame:
    """Rename metrics that match ``pattern``, leaving the others unchanged."""
    return series.withColumn("metric", F.regexp_replace("metric", pattern, replacement))


def sort_series(
    series: DataFrame, newest_first: bool = False, name: str = "position"
) -> DataFrame:
    """Number the points in a dashboard's time range by time, then metric, without materializing.

    Points are ranked within blocks keyed by time and the metric's first character, which also
    splits up hot timestamps. Only the per-block counts are shuffled to a single task.
    """
    block_keys = ["time", "_initial"]
    points = series.withColumn("_initial", F.substring("metric", 1, 1))
    offset_window = Window.orderBy(
        F.desc("time") if newest_first else "time", "_initial"
    )
    offsets = (
        points.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(offset_window) - F.col("count")).alias("_offset")
        )
    )
    rank = F.row_number().over(Window.partitionBy(*block_keys).orderBy("metric"))
    return (
        points.withColumn("_rank", rank)
        .join(offsets, block_keys)
        .select(*series.columns, (F.col("_offset") + F.col("_rank")).alias(name))
    )


def with_series_position(
    series: DataFrame, partition_by: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Add each point's ``position`` within its metric's series, and the ``series_length``.

    Points are kept as rows rather than collected into an array, so a series can be any length.
    """
    order_by = ["time", *ties, F.asc_nulls_last("value")]
    return with_row_number(
        series, [*partition_by, "metric"], order_by, size="series_length"
    )


def with_log_scale(series: DataFrame) -> DataFrame:
    """Add the base-10 ``log_value``, which is null for non-positive values."""
    return series.withColumn("log_value", F.log10("value"))


def pivot_panels(series: DataFrame, panels: Sequence[str]) -> DataFrame:
    """Pivot to one column per panel, deduplicating by latest result, then highest value."""

    def build_panel_column(panel: str) -> Column:
        point = F.when(F.col("panel") == panel, F.struct("result_id", "value"))
        return F.max(point)["value"].alias(panel)

    return (
        series.filter(F.col("panel").isin(*panels))
        .groupBy("metric", "time")
        .agg(*map(build_panel_column, panels))
    )


def interpolate_prices(series: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Linearly interpolate missing time steps between each metric's valid prices.

    Intended for a dashboard's bounded time range, with at most one point per metric and step.
    """
    time_us = F.unix_micros("time")
    value = F.col("value")
    metric_window = Window.partitionBy("metric").orderBy("time")
    last_step = F.coalesce(F.col("next.at") - to_micros(step), time_us)
    is_filled = F.col("step") > time_us
    fraction = F.try_divide(F.col("step") - time_us, F.col("next.at") - time_us)
    interpolated = F.when(
        is_filled, value + (F.col("next.value") - value) * fraction
    ).otherwise(value)
    point_cols = alias_columns(
        time=F.timestamp_micros("step"), value=interpolated, is_filled=is_filled
    )
    return (
        series.filter(is_positive(value) & (time_us % to_micros(step) == 0))
        .withColumn("next", F.lead(record(at=time_us, value=value)).over(metric_window))
        .withColumn(
            "step", F.explode(F.sequence(time_us, last_step, F.lit(to_micros(step))))
        )
        .select("metric", *point_cols)
    )


def downsample(series: DataFrame, bucket: timedelta = DOWNSAMPLE_BUCKET) -> DataFrame:
    """Keep each bucket's first, last, min and max points (M4) to preserve the plotted shape."""
    bucket_window = Window.partitionBy("metric", "bucket_start")
    time, value = F.col("time"), F.col("value")
    flags = {
        "is_first": time == F.min(time).over(bucket_window),
        "is_last": time == F.max(time).over(bucket_window),
        "is_min": time == F.min_by(time, F.struct(value, time)).over(bucket_window),
        "is_max": time == F.min_by(time, F.struct(-value, time)).over(bucket_window),
    }
    return (
        series.filter(is_finite(value))
        .select("metric", time, floor_time(time, bucket).alias("bucket_start"), value)
        .withColumns(flags)
        .filter(F.greatest(*flags))
    )
