"""Plans that reshape exported dashboard results."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import series
from tickloom.operators.dashboard import PANELS
from tickloom.sources.datasets import read_dataset


def series_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported points with the metric name extracted from each series label."""
    frames = read_dataset(spark, data_dir, "series_frames")
    return series.rename_metrics(series.parse_exported_series(frames))


def series_merge_rename_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all exported points into one time-ordered series per panel and metric.

    This matches the transformation a dashboard applies before rendering. Points from overlapping
    exports are not deduplicated.
    """
    points = series.with_series_position(
        series_rename(spark, data_dir), ["panel"], ties=["result_id"]
    )
    return points.select(
        "panel", "metric", "position", "time", "value", "series_length"
    )


def series_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot exported price, volume and swing into columns, with one row per metric and time.

    Intended for spreadsheets and scatter plots. Where exports overlap, the latest takes precedence.
    """
    return series.pivot_panels(series_rename(spark, data_dir), list(PANELS))
