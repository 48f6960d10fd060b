"""Anomaly detection based on price swing: a bar's high-low range relative to its low."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.numbers import percent_change

THRESHOLD_PCT = 1.5


def swing_pct(
    high: ColumnOrName = "high_price", low: ColumnOrName = "low_price"
) -> Column:
    """Return the range as a percentage of the low. Unrounded: 10 to 10.15 is just above 1.5."""
    return percent_change(high, low)


def is_anomalous(
    swing: ColumnOrName, threshold: float | Column = THRESHOLD_PCT
) -> Column:
    """Return whether the swing is NaN or strictly above the threshold. Null yields false."""
    return F.coalesce(as_column(swing) > threshold, F.lit(False))


def swing_band(swing: ColumnOrName, threshold: float = THRESHOLD_PCT) -> Column:
    """Return the dashboard colour. Unlike the anomaly flag, red includes the threshold itself."""
    swing = as_column(swing)
    return (
        F.when(swing >= threshold, "red")
        .when(swing.isNotNull(), "green")
        .otherwise("none")
    )
