"""Log returns of each symbol's 15-minute median price, which is robust to outlier ticks."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.times import to_millis
from tickloom.operators.ordering import has_hot_key, total, with_running_aggregates
from tickloom.operators.trades import filter_valid_trades
from tickloom.sources.storage import materialize

BUCKET = timedelta(minutes=15)
MIN_RETURNS = 15


def compute_median_levels(records: DataFrame, bucket: timedelta = BUCKET) -> DataFrame:
    """Compute the exact lower median ``level`` per symbol and bucket index, for any group size."""
    bucket_index = F.expr(f"trade_time_ms div {to_millis(bucket)}").alias("bucket")
    ranked = with_running_aggregates(
        filter_valid_trades(records).groupBy("symbol", bucket_index, "price").count(),
        ["symbol", "bucket"],
        ["price"],
        preceding={"below": total("count")},
        overall={"all": total("count")},
        is_busy=has_hot_key(records, ["symbol", bucket_index]),
    )
    n_below, n_total = F.col("below"), F.col("all")
    is_median = (2 * n_below < n_total) & (2 * (n_below + F.col("count")) >= n_total)
    return ranked.where(is_median).select(
        "symbol", "bucket", F.col("price").alias("level")
    )


def build_return_vectors(
    records: DataFrame, bucket: timedelta = BUCKET, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Materialize parallel ``buckets`` and ``returns`` arrays for each symbol with enough returns.

    A return requires median prices in two adjacent buckets. Array size is bounded by the time
    range, regardless of the number of trades.
    """

    def compute_log_return(current: Column, previous: Column) -> Column:
        change = record(
            bucket=current["bucket"], move=F.ln(current["level"] / previous["level"])
        )
        return F.when(current["bucket"] == previous["bucket"] + 1, change)

    log_returns = F.zip_with(
        F.slice("levels", 2, F.size("levels")), "levels", compute_log_return
    )
    return materialize(
        compute_median_levels(records, bucket)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "level"))).alias("levels"))
        .select("symbol", F.array_compact(log_returns).alias("moves"))
        .where(F.size("moves") >= min_returns)
        .select("symbol", *alias_columns(buckets="moves.bucket", returns="moves.move"))
    )


def build_return_matrix(vectors: pd.DataFrame, buckets: np.ndarray) -> np.ndarray:
    """Build a symbol-by-bucket matrix of returns, NaN where missing. ``buckets`` must be sorted."""
    matrix = np.full((len(vectors), len(buckets)), np.nan)
    row_indices = np.repeat(np.arange(len(vectors)), vectors["buckets"].map(len))
    col_indices = np.searchsorted(buckets, np.concatenate(vectors["buckets"].to_list()))
    matrix[row_indices, col_indices] = np.concatenate(vectors["returns"].to_list())
    return matrix
