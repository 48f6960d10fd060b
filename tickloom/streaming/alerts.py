"""Streaming price swing alerts that extend the fixed-threshold flag on one-minute bars.

A window's swing never decreases as trades arrive, so an alert may be updated but is never retracted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, alias_columns
from tickloom.functions.swing import THRESHOLD_PCT, is_anomalous, swing_pct
from tickloom.functions.times import MINUTE
from tickloom.operators.bars import (
    aggregate_windows,
    assign_windows,
    flag_anomalies,
    price_range_aggregates,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import (
    has_hot_key,
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from tickloom.operators.trades import filter_valid_trades, window_start
from tickloom.schemas import (
    BAR_KEY,
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.sources.bar_tables import open_bar_table
from tickloom.sources.storage import Location, cached, materialize
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.streaming.bars import (
    WATERMARK_DELAY,
    aggregate_streaming_bars,
    with_watermark,
)
from tickloom.streaming.job import StreamJob, lookup_job

_KEY_COLUMNS = {"window_start": TIMESTAMP, "symbol": STRING}
_BAR_STATS_COLUMNS = {"trade_count": LONG, "high_price": DOUBLE, "low_price": DOUBLE}

SLIDING_ALERT = build_schema(
    **_KEY_COLUMNS, **_BAR_STATS_COLUMNS, price_swing_pct=DOUBLE
)
ADAPTIVE_ALERT = build_schema(
    **_KEY_COLUMNS, price_swing_pct=DOUBLE, threshold=DOUBLE, is_learned=BOOLEAN
)
FIRST_ALERT = build_schema(
    **_KEY_COLUMNS,
    arrival_id=LONG,
    alerted_at=TIMESTAMP,
    trades_seen=LONG,
    price_swing_pct=DOUBLE
)


def build_sliding_alert_job(
    records: DataFrame,
    alert_table: KeyedTable,
    checkpoint: Location,
    slide: timedelta = timedelta(seconds=15),
    lateness: timedelta | None = WATERMARK_DELAY,
    threshold: float = THRESHOLD_PCT,
) -> StreamJob:
    """Build a job that alerts on sliding one-minute windows to catch swings across minute boundaries."""
    windowed_trades = assign_windows(
        with_watermark(filter_valid_trades(records), lateness), MINUTE, slide
    )
    anomalies = flag_anomalies(aggregate_windows(windowed_trades), threshold).filter(
        "is_anomaly"
    )
    return StreamJob(anomalies, alert_table.upsert, checkpoint)


def build_adaptive_alert_job(
    records: DataFrame,
    threshold_table: KeyedTable,
    alert_table: KeyedTable,
    checkpoint: Location,
    lateness: timedelta | None = WATERMARK_DELAY,
    default_threshold: float = THRESHOLD_PCT,
) -> StreamJob:
    """Build a job that alerts on per-symbol thresholds, using a snapshot taken at build time."""

    def detect_anomalies(bars: DataFrame) -> DataFrame:
        bars = bars.withColumn("is_learned", F.isnotnull("threshold"))
        bars = bars.fillna(default_threshold, ["threshold"])
        return flag_anomalies(bars, F.col("threshold")).filter("is_anomaly")

    bars = aggregate_streaming_bars(filter_valid_trades(records), lateness)
    return lookup_job(
        bars,
        materialize(threshold_table.read()),
        detect_anomalies,
        alert_table.upsert,
        checkpoint,
    )


def build_first_alert_job(
    records: DataFrame,
    alert_table: AppendTable,
    checkpoint: Location,
    threshold: float = THRESHOLD_PCT,
) -> StreamJob:
    """Build a job that appends one alert per bar, for the first trade to breach the threshold.

    Batches must be in arrival order. Each bar's count, high and low are stored in a state table in
    the checkpoint folder. Unlike a per-key stateful function, this lets many tasks process a hot key.
    """
    state_table = open_bar_table(
        checkpoint / "ranges", build_schema(**_KEY_COLUMNS, **_BAR_STATS_COLUMNS)
    ).create()

    def exceeds_threshold(high: ColumnOrName, low: ColumnOrName) -> Column:
        return is_anomalous(swing_pct(high, low), threshold)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch_stats = batch.groupBy(*BAR_KEY).agg(
            *alias_columns(**price_range_aggregates())
        )
        prev_stats = state_table.read_keys(batch_stats, before=load_id).toDF(
            *BAR_KEY, "count", "high", "low"
        )
        bars = materialize(
            batch_stats.join(prev_stats, BAR_KEY, "left").withColumns(
                {
                    "trade_count": F.col("trade_count") + F.zeroifnull("count"),
                    "high_price": F.greatest("high_price", "high"),
                    "low_price": F.least("low_price", "low"),
                }
            )
        )
        new_breaches = bars.filter(
            exceeds_threshold("high_price", "low_price")
            & ~exceeds_threshold("high", "low")
        )
        trades = with_running_aggregates(
            join_lookup(
                batch, new_breaches.select(*prev_stats.columns), BAR_KEY, "arrival_id"
            ),
            BAR_KEY,
            ["arrival_id"],
            {
                "ahead": total(F.lit(1)),
                "top": running_max("price"),
                "bottom": running_min("price"),
            },
            is_busy=has_hot_key(new_breaches, BAR_KEY, weight="trade_count"),
        )
        prev_high = F.greatest("high", "top")
        prev_low = F.least("low", "bottom")
        new_high = F.greatest(prev_high, "price")
        new_low = F.least(prev_low, "price")
        alerts = trades.filter(
            exceeds_threshold(new_high, new_low)
            & ~exceeds_threshold(prev_high, prev_low)
        ).withColumns(
            {
                "alerted_at": F.col("received_at"),
                "trades_seen": F.zeroifnull("count") + F.col("ahead") + 1,
                "price_swing_pct": swing_pct(new_high, new_low),
            }
        )
        alert_table.append(alerts, load_id)
        state_table.upsert(bars, load_id)

    def cache_and_process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            process_batch(batch, load_id)

    columns = window_start(), "symbol", "arrival_id", "received_at", "price"
    return StreamJob(
        filter_valid_trades(records).select(*columns),
        cache_and_process_batch,
        checkpoint,
        mode="append",
    )
