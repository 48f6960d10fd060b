"""Streaming jobs that aggregate trade records into bars.

``lateness`` is the watermark delay. All symbols share one watermark: a late trade updates its bar
until the maximum event time is that far past the bar's end, and is dropped after that.
``None`` disables the watermark and keeps every bar in state, which suits replaying an archive.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.batches import is_first_occurrence
from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.functions.times import MINUTE, to_interval_string
from tickloom.operators.assets import deduplicate_assets
from tickloom.operators.bars import (
    COUNTED_BAR_SCHEMA,
    aggregate_windows,
    assign_windows,
    flag_anomalies,
)
from tickloom.operators.trades import (
    MAX_CLOCK_SKEW,
    is_future_dated,
    filter_timestamped_trades,
)
from tickloom.schemas import (
    ASSET,
    TIMESTAMP,
    TRADE_RECORD,
    get_column_types,
    build_schema,
)
from tickloom.sources.bar_tables import BarTable
from tickloom.sources.storage import Location, materialize
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.streaming.job import StreamJob, lookup_job

WATERMARK_DELAY = MINUTE
BAR_CHANGE = build_schema(revised_at=TIMESTAMP, **get_column_types(COUNTED_BAR_SCHEMA))


def with_watermark(trades: DataFrame, lateness: timedelta | None) -> DataFrame:
    if lateness is None:
        return trades
    return trades.withWatermark("trade_timestamp", to_interval_string(lateness))


def aggregate_streaming_bars(
    trades: DataFrame,
    lateness: timedelta | None = WATERMARK_DELAY,
    identity: Sequence[str] = (),
    **extra_aggregates: Column,
) -> DataFrame:
    """Aggregate a typed trade stream into one-minute bars, deduplicating on ``identity`` if given."""
    windowed_trades = assign_windows(with_watermark(trades, lateness))
    if identity:
        # Include the window in the key so that deduplication state expires when the bar closes.
        windowed_trades = windowed_trades.dropDuplicates(["window", *identity])
    return aggregate_windows(windowed_trades, **extra_aggregates)


def snapshot_metadata(assets: DataFrame) -> DataFrame:
    """Materialize one row per symbol as a fixed snapshot for stream-static joins."""
    return materialize(deduplicate_assets(assets).select(*ASSET.names))


def build_bar_job(
    records: DataFrame,
    assets: DataFrame,
    table: BarTable,
    checkpoint: Location,
    lateness: timedelta | None = WATERMARK_DELAY,
    threshold: float = THRESHOLD_PCT,
    identity: Sequence[str] = (),
) -> StreamJob:
    """Build the main job, which enriches, flags and upserts each changed bar, including open bars."""
    bars = aggregate_streaming_bars(
        filter_timestamped_trades(records), lateness, identity
    )
    flag_bars = partial(flag_anomalies, threshold=threshold)
    return lookup_job(
        bars, snapshot_metadata(assets), flag_bars, table.upsert, checkpoint
    )


def build_counted_bar_job(
    records: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    lateness: timedelta | None = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that upserts unenriched bars with their trade counts."""
    return StreamJob(
        aggregate_streaming_bars(filter_timestamped_trades(records), lateness),
        table.upsert,
        checkpoint,
    )


def build_deduplicated_bar_job(
    records: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    lateness: timedelta | None = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that deduplicates records on all six trade fields and upserts the resulting bars."""
    trades = filter_timestamped_trades(
        _deduplicate_within_batches(records.select(*TRADE_RECORD.names))
    )
    return StreamJob(
        aggregate_streaming_bars(trades, lateness, TRADE_RECORD.names),
        table.upsert,
        checkpoint,
    )


def build_changelog_job(
    records: DataFrame,
    changelog: AppendTable,
    checkpoint: Location,
    lateness: timedelta | None = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that appends every bar revision. ``revised_at`` is its latest trade arrival time."""
    bars = aggregate_streaming_bars(
        filter_timestamped_trades(records), lateness, revised_at=F.max("received_at")
    )
    return StreamJob(bars, changelog.append, checkpoint)


def closed_bar_job(
    records: DataFrame,
    table: AppendTable,
    checkpoint: Location,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that appends each bar once, after the watermark passes the end of its window."""
    bars = aggregate_streaming_bars(filter_timestamped_trades(records), lateness)
    return StreamJob(bars, table.append, checkpoint, mode="append")


def guarded_bar_jobs(
    records: DataFrame,
    table: KeyedTable,
    quarantine: AppendTable,
    checkpoint: Location,
    max_clock_skew: timedelta = MAX_CLOCK_SKEW,
    lateness: timedelta = WATERMARK_DELAY,
) -> tuple[StreamJob, StreamJob]:
    """Build a bar job that excludes future-dated trades and a second job that quarantines them.

    A single such trade would otherwise advance the watermark and close every symbol's bars early.
    """
    trades = filter_timestamped_trades(records)
    is_future = is_future_dated(max_clock_skew)
    return (
        StreamJob(
            aggregate_streaming_bars(trades.filter(~is_future), lateness),
            table.upsert,
            checkpoint / "bars",
        ),
        StreamJob(
            trades.filter(is_future),
            quarantine.append,
            checkpoint / "quarantine",
            "append",
        ),
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so every copy of a heavily
    duplicated message would otherwise be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(is_first_occurrence(batch.to_struct_array()))
            for batch in batches
        )

    return df.mapInArrow(deduplicate_batches, df.schema)
