"""Reconciliation of a capture's frame counts, from landing to the stored bars."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import (
    MINUTE,
    floor_to_multiple,
    is_plausible_ms,
    to_millis,
)
from tickloom.operators.joins import join_lookup
from tickloom.sources.storage import materialize

COUNT_COLUMNS = (
    "frame_count",
    "rejected_count",
    "message_count",
    "undated_count",
    "late_count",
    "kept_count",
    "stored_bars",
    "missing_bars",
)


def count_watermark_outcomes(records: DataFrame, lateness: timedelta) -> DataFrame:
    """Count the expected watermark outcomes per symbol, based on each record's ``batch_no``.

    A batch drops records whose one-minute window closed before the previous batch started.
    """
    event_time = F.when(is_plausible_ms("trade_time_ms"), F.col("trade_time_ms"))
    minute_end = floor_to_multiple(event_time, to_millis(MINUTE)) + to_millis(MINUTE)
    batch_counts = materialize(
        records.groupBy("batch_no", "symbol", minute_end.alias("minute_end")).agg(
            *alias_columns(messages=F.count("*"), newest=F.max(event_time))
        )
    )
    lag_window = Window.orderBy("batch_no").rangeBetween(Window.unboundedPreceding, -2)
    watermarks = (
        batch_counts.groupBy("batch_no")
        .agg(F.max("newest").alias("newest"))
        .select(
            "batch_no",
            (F.max("newest").over(lag_window) - to_millis(lateness)).alias("watermark"),
        )
    )
    has_event_time = F.isnotnull("minute_end")
    is_late = F.coalesce(F.col("minute_end") <= F.col("watermark"), F.lit(False))
    outcomes = {
        "message_count": F.lit(True),
        "undated_count": ~has_event_time,
        "late_count": is_late,
        "kept_count": has_event_time & ~is_late,
    }
    sums = {
        name: F.sum(flag.cast("long") * F.col("messages"))
        for name, flag in outcomes.items()
    }
    is_missing = has_event_time & (F.col("kept_count") == 0)
    return (
        join_lookup(batch_counts, watermarks, ["batch_no"], "symbol")
        .groupBy("symbol", "minute_end")
        .agg(*alias_columns(**sums))
        .groupBy("symbol")
        .agg(
            *alias_columns(
                **{name: F.sum(name) for name in outcomes},
                missing_bars=F.count_if(is_missing)
            )
        )
    )


def reconcile_counts(
    checked: DataFrame, rejected: DataFrame, outcomes: DataFrame, bars: DataFrame
) -> DataFrame:
    """Sum ``COUNT_COLUMNS`` and ``stored_trades`` per symbol. Rejected frames have a null symbol."""
    stored_cols = alias_columns(stored_bars=F.lit(1), stored_trades="trade_count")
    stage_counts = [
        checked.select("symbol", F.lit(1).alias("frame_count")),
        rejected.select(F.lit(1).alias("rejected_count")),
        bars.select("symbol", *stored_cols),
        outcomes,
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_counts
        )
        .groupBy("symbol")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*COUNT_COLUMNS, "stored_trades")
            ]
        )
    )


def is_reconciled() -> Column:
    """Check that every frame was rejected or published, and every accepted message is in a bar."""
    return F.expr(
        "frame_count = rejected_count + message_count AND kept_count = stored_trades"
    )
