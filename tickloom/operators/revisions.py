"""Queries over the bar write log, and corrections to the resulting bars."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of, alias_columns
from tickloom.functions.numbers import finite_or_null, is_positive
from tickloom.functions.swing import THRESHOLD_PCT, is_anomalous, swing_pct
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    utc_date,
    whole_ms_between,
)
from tickloom.operators.bars import enrich_bars, flag_anomalies
from tickloom.operators.joins import join_lookup
from tickloom.schemas import BAR, BAR_KEY
from tickloom.sources.storage import materialize


def get_current_bars(updates: DataFrame) -> DataFrame:
    """Return the latest write for each bar key, preserving null values.

    Aggregating each column separately, rather than as a struct, lets Spark prune unused columns.
    """
    latest_values = {
        name: F.max_by(name, "write_id") for name in BAR.names if name not in BAR_KEY
    }
    return (
        updates.groupBy(*BAR_KEY)
        .agg(*alias_columns(**latest_values))
        .select(*BAR.names)
    )


def get_bars_as_of(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the bars visible at ``as_of``, with their later write count and final anomaly flag.

    Writes are ordered by ``write_id``. Only the few bars whose ``written_at`` order disagrees
    need a join back to the log.
    """
    write_id = F.col("write_id")
    is_visible = F.col("written_at") <= as_of
    snapshot_cols = ["average_price", "total_volume", "price_swing_pct", "is_anomaly"]
    bars = materialize(
        updates.groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                visible_id=F.max(F.when(is_visible, write_id)),
                **{
                    name: F.max_by(name, F.when(is_visible, write_id))
                    for name in snapshot_cols
                },
                unseen_writes=F.count_if(~is_visible),
                first_unseen_id=F.min(F.when(~is_visible, write_id)),
                final_is_anomaly=F.max_by("is_anomaly", write_id),
            )
        )
        .filter(F.isnotnull("visible_id"))
    )
    out_of_order_bars = bars.filter("first_unseen_id < visible_id").select(
        *BAR_KEY, "visible_id"
    )
    superseded_counts = (
        join_lookup(updates.filter(~is_visible), out_of_order_bars, BAR_KEY, "write_id")
        .filter(write_id < F.col("visible_id"))
        .groupBy(*BAR_KEY)
        .count()
    )
    return bars.join(superseded_counts, BAR_KEY, "left").select(
        *BAR_KEY,
        F.col("visible_id").alias("write_id"),
        *snapshot_cols,
        (F.col("unseen_writes") - F.zeroifnull("count")).alias("later_writes"),
        "final_is_anomaly",
    )


def audit_revisions(updates: DataFrame) -> DataFrame:
    """Report rewritten bars and whether the latest version lost volume or its anomaly flag."""
    current = F.max_by("total_volume", "write_id")
    peak = F.max(finite_or_null("total_volume"))
    return (
        updates.groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                write_count=F.count("*"),
                run_count=F.count_distinct("run_no"),
                settle_ms=whole_ms_between(F.min("written_at"), F.max("written_at")),
                current_volume=current,
                peak_volume=peak,
                volume_shrank=peak.isNotNull() & (current.isNull() | (current < peak)),
                flag_cleared=F.bool_or("is_anomaly")
                & ~F.max_by("is_anomaly", "write_id"),
            )
        )
        .filter(F.col("write_count") > 1)
    )


def summarize_job_runs(updates: DataFrame) -> DataFrame:
    """Summarize write times, write counts and preceding downtime for each run of the bar job.

    A bar written twice with the same batch ID indicates a retry. A run that starts from the latest
    input misses the trades that arrived during its ``downtime_ms``.
    """
    runs = (
        updates.groupBy("run_no", "batch_id")
        .agg(
            *alias_columns(
                writes=F.count("*"),
                bars=F.count_distinct(*BAR_KEY),
                first=F.min("written_at"),
                last=F.max("written_at"),
            )
        )
        .groupBy("run_no")
        .agg(
            *alias_columns(
                first_write=F.min("first"),
                last_write=F.max("last"),
                batch_count=F.count("*"),
                retried_batches=F.count_if(F.col("writes") > F.col("bars")),
                write_count=F.sum("writes"),
                largest_batch=F.max("bars"),
            )
        )
    )
    # The unpartitioned window has one row per run. Runs without writes are absent and count as
    # downtime.
    previous_write = F.lag("last_write").over(Window.orderBy("run_no"))
    return runs.withColumn(
        "downtime_ms", whole_ms_between(previous_write, "first_write")
    )


def find_inconsistent_bars(
    bars: DataFrame, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Check the invariants of bars built from valid trades; return a row per bar and ``fault``."""
    mean, high, low = (
        F.col(name) for name in ("average_price", "high_price", "low_price")
    )
    has_valid_prices = all_of(map(is_positive, (mean, high, low)))
    swing, tolerance = F.col("price_swing_pct"), 1e-9
    checks = {
        "off_minute": (floor_time("window_start", MINUTE) == F.col("window_start"))
        & (
            F.unix_micros("window_end") - F.unix_micros("window_start")
            == to_micros(MINUTE)
        ),
        "unusable_price": has_valid_prices,
        "unusable_volume": is_positive("total_volume"),
        "mean_outside_range": F.when(
            has_valid_prices,
            mean.between(low * (1 - tolerance), high * (1 + tolerance)),
        ).otherwise(True),
        "wrong_swing": swing.eqNullSafe(swing_pct())
        | (F.abs(swing - swing_pct()) <= tolerance),
        "wrong_flag": F.col("is_anomaly") == is_anomalous(swing, threshold),
    }
    faults = [
        F.when(is_valid, None).otherwise(fault) for fault, is_valid in checks.items()
    ]
    return bars.select(*BAR_KEY, F.explode(F.array(*faults)).alias("fault")).dropna()


def recompute_anomaly_flags(
    bars: DataFrame, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Recompute anomaly flags using ``threshold`` and return only the bars whose flag changed."""
    return (
        flag_anomalies(bars.withColumn("old_flag", F.col("is_anomaly")), threshold)
        .filter(F.col("is_anomaly") != F.col("old_flag"))
        .drop("old_flag")
    )


def refresh_asset_metadata(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Refresh asset metadata and return only the changed bars, with old and new values."""
    old_bars = bars.withColumnsRenamed(
        {"asset_name": "old_asset_name", "category": "old_category"}
    )
    return enrich_bars(old_bars, assets).filter(
        ~(
            F.equal_null("asset_name", "old_asset_name")
            & F.equal_null("category", "old_category")
        )
    )


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Roll up minute bars by hour, ignoring NaN and infinite values."""
    return (
        bars.groupBy(floor_time("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(
            *alias_columns(
                bar_count=F.count("*"),
                anomaly_count=F.count_if("is_anomaly"),
                average_price=F.avg(finite_or_null("average_price")),
                total_volume=F.sum(finite_or_null("total_volume")),
                high_price=F.max(finite_or_null("high_price")),
                low_price=F.min(finite_or_null("low_price")),
            )
        )
        .withColumn("price_swing_pct", swing_pct())
    )


def summarize_compaction(updates: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return daily write counts before compaction and bar statistics after it."""
    day = utc_date("window_start").alias("bar_date")
    before = updates.groupBy(day).agg(F.count("*").alias("writes_before"))
    after = compacted.groupBy(day).agg(
        *alias_columns(
            bars_after=F.count("*"),
            anomaly_count=F.count_if("is_anomaly"),
            symbol_count=F.count_distinct("symbol"),
            volume_sum=F.sum(finite_or_null("total_volume")),
        )
    )
    return before.join(after, "bar_date", "left")
