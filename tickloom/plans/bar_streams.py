"""Streaming bar plans covering normal operation, restarts, relaunches, resets and late data.

Late-data plans replay the archive with one micro-batch per arrival hour. The others process their
input as a backlog and drop no late rows. If ``home`` is set, tables, checkpoints and the
``batch_reports`` on evictions and late drops persist there, and a rerun processes only new rows.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import HOUR, floor_time
from tickloom.operators.bars import COUNTED_BAR_SCHEMA, flag_anomalies, build_trade_bars
from tickloom.operators.messages import decode_messages
from tickloom.operators.trades import MAX_CLOCK_SKEW, filter_timestamped_trades
from tickloom.plans.inputs import (
    STOPPED_AT,
    read_bar_inputs,
    open_seeded_bar_table,
    read_trade_records,
    read_trade_stream,
    resolve_workspace,
)
from tickloom.schemas import BAR_KEY, MESSAGE_POSITION, TRADE
from tickloom.sources.bar_tables import create_bar_table
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.registry import get_latest_schema
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.sources.topics import TRADE_TOPIC, filter_topic_messages
from tickloom.streaming import bars
from tickloom.streaming.job import CheckpointHistory, StreamJob
from tickloom.streaming.progress import BatchLog
from tickloom.streaming.replay import Replay

DOWNTIME = timedelta(seconds=15)


def stream_topic_to_bar_table(
    spark: SparkSession,
    data_dir: str,
    topic: str = TRADE_TOPIC,
    home: str | None = None,
) -> DataFrame:
    """Run the main job: decode a captured topic and upsert flagged, enriched minute bars.

    Refetched offsets are deduplicated, corrupt messages are skipped, and a one-minute watermark
    bounds the state. Fails before starting if the topic has no registered schema.
    """
    schema = get_latest_schema(read_dataset(spark, data_dir, "schema_versions"), topic)
    messages = stream_dataset(spark, data_dir, "topic_messages", batch_bytes=None)
    records = decode_messages(
        filter_topic_messages(messages, topic), schema, MESSAGE_POSITION
    )
    workspace = resolve_workspace(spark, home)
    table = create_bar_table(workspace)
    assets = read_dataset(spark, data_dir, "assets")
    bars.build_bar_job(
        records, assets, table, workspace / "checkpoint", identity=MESSAGE_POSITION
    ).drain()
    return table.read()


def stream_resume_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Stop the bar job mid-minute and restart it, restoring open bars from the checkpoint.

    The final table matches an uninterrupted run, which makes deployments and crash recovery safe.
    """
    workspace = resolve_workspace(spark)
    table = create_bar_table(workspace)
    assets = read_dataset(spark, data_dir, "assets")
    replay = Replay.cut_at(read_bar_inputs(spark, data_dir), workspace, [stopped_at])
    job = bars.build_bar_job(
        replay.stream(), assets, table, workspace / "checkpoint", lateness=None
    )
    replay.drain(job, through=0)
    replay.drain(job, through=1)
    return table.read()


def stream_relaunch_from_latest(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = STOPPED_AT,
    downtime: timedelta = DOWNTIME,
) -> DataFrame:
    """Relaunch from the latest input without state, and report which run last wrote each bar.

    Trades received during the downtime are lost, and the second run overwrites bars spanning both.
    """
    workspace = resolve_workspace(spark)
    checkpoints = CheckpointHistory(workspace / "checkpoints")
    replay = Replay.cut_at(
        read_bar_inputs(spark, data_dir), workspace, [stopped_at, stopped_at + downtime]
    )

    def run_from_latest(run_no: int, segment: int) -> KeyedTable:
        checkpoint = checkpoints.restart()
        trades = filter_timestamped_trades(replay.stream(latest_for=checkpoint))
        bars_df = flag_anomalies(
            bars.aggregate_streaming_bars(trades, lateness=None)
        ).drop("trade_count")
        bars_df = bars_df.withColumn("run_no", F.lit(run_no).cast("long"))
        table = create_bar_table(workspace, schema=bars_df.schema)
        replay.drain(StreamJob(bars_df, table.upsert, checkpoint), through=segment)
        return table

    run_from_latest(run_no=1, segment=0)
    replay.release_through(1)
    return run_from_latest(run_no=2, segment=2).read()


def reset_and_rebuild_bar_table(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stop the stream, truncate the bar table, and reprocess the archive with a new checkpoint.

    Use this for a full refresh after a rule change. The table keeps its location and schema, and
    all existing bars are removed.
    """
    workspace = resolve_workspace(spark, home)
    table = open_seeded_bar_table(workspace, data_dir)
    assets = read_dataset(spark, data_dir, "assets")
    checkpoint = CheckpointHistory(workspace / "checkpoints").restart()
    table.truncate()
    bars.build_bar_job(
        read_trade_stream(spark, data_dir), assets, table, checkpoint, lateness=None
    ).drain()
    return table.read()


def stream_late_trade_bars(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build bars with a one-minute watermark, accepting late trades while their bar is open.

    Shows what the live job would have stored for this archive.
    """
    return _replay_with_watermark(spark, data_dir, home)[0].read()


def stream_bar_changelog(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return every revision of every bar, with the hour of the micro-batch that emitted it.

    Values are cumulative, so a consumer can track a bar's current state by keeping its latest row.
    """
    workspace = resolve_workspace(spark, home)
    changelog = AppendTable(workspace / "changelog", bars.BAR_CHANGE).create()
    replay = Replay.by_period(read_bar_inputs(spark, data_dir), workspace)
    replay.play(
        bars.build_changelog_job(replay.stream(), changelog, workspace / "checkpoint")
    )
    batch_hour = floor_time("revised_at", HOUR).alias("batch_hour")
    return changelog.read().select(batch_hour, *COUNTED_BAR_SCHEMA.names)


def stream_closed_bars(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Append each finalized bar once, for consumers that cannot upsert.

    Bars that the final watermark has not passed remain in the checkpoint and are not returned.
    """
    workspace = resolve_workspace(spark, home)
    closed_bars = AppendTable(workspace / "closed_bars", COUNTED_BAR_SCHEMA).create()
    replay = Replay.by_period(read_bar_inputs(spark, data_dir), workspace)
    replay.play(
        bars.closed_bar_job(replay.stream(), closed_bars, workspace / "checkpoint"),
        flush=True,
    )
    return closed_bars.read()


def stream_future_time_guard(
    spark: SparkSession,
    data_dir: str,
    allowed_lead: timedelta = MAX_CLOCK_SKEW,
    home: str | None = None,
) -> DataFrame:
    """Build bars, quarantining future-dated trades before they can advance the watermark.

    Without the guard, one faulty clock closes every symbol's bars until wall-clock time catches up.
    """
    workspace = resolve_workspace(spark, home)
    table = create_bar_table(workspace, schema=COUNTED_BAR_SCHEMA)
    quarantine = AppendTable(workspace / "future_trades", TRADE).create()
    replay = Replay.by_period(read_trade_records(spark, data_dir), workspace)
    bar_job, quarantine_job = bars.guarded_bar_jobs(
        replay.stream(), table, quarantine, workspace / "checkpoints", allowed_lead
    )
    replay.play(bar_job)
    quarantine_job.drain()
    return table.read()


def stream_dedup_bars(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build bars from deduplicated trades, regardless of how late a duplicate arrives.

    Trades have no id, so all six fields form the deduplication key. Without deduplication,
    replaying a topic inflates the volume.
    """
    workspace = resolve_workspace(spark, home)
    table = create_bar_table(workspace, schema=COUNTED_BAR_SCHEMA)
    trades = read_trade_stream(spark, data_dir)
    bars.build_deduplicated_bar_job(
        trades, table, workspace / "checkpoint", lateness=None
    ).drain()
    return table.read()


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive as a single backlog into epoch-aligned minute bars."""
    workspace = resolve_workspace(spark)
    table = create_bar_table(workspace, schema=COUNTED_BAR_SCHEMA)
    trades = read_trade_stream(spark, data_dir)
    bars.build_counted_bar_job(
        trades, table, workspace / "checkpoint", lateness=None
    ).drain()
    return table.read()


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global watermark, shared by all symbols, for each micro-batch."""
    return (
        _replay_with_watermark(spark, data_dir)[1]
        .read()
        .select("batch_no", "watermark")
    )


def stream_bar_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch counts of bars held in state, updated, evicted, and dropped as late."""
    return _replay_with_watermark(spark, data_dir)[1].read().drop("watermark")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that need a backfill because the watermark dropped late trades."""
    streamed_bars = stream_late_trade_bars(spark, data_dir).select(
        *BAR_KEY, *alias_columns(kept="trade_count")
    )
    accepted_count = F.zeroifnull("kept")
    return (
        build_trade_bars(filter_timestamped_trades(read_trade_records(spark, data_dir)))
        .join(streamed_bars, BAR_KEY, "left")
        .select(
            *BAR_KEY,
            *alias_columns(
                kept_trades=accepted_count,
                dropped_trades=F.col("trade_count") - accepted_count,
            )
        )
        .filter(F.col("dropped_trades") > 0)
    )


def stream_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times each bar was emitted, with its first and last trade counts."""
    return (
        stream_bar_changelog(spark, data_dir)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("emissions"),
            F.min_by("trade_count", "batch_hour").alias("first_trade_count"),
            F.max_by("trade_count", "batch_hour").alias("last_trade_count"),
        )
    )


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and time range of the bars written to the sink in each micro-batch."""
    return (
        stream_bar_changelog(spark, data_dir)
        .groupBy("batch_hour")
        .agg(
            F.count("*").alias("bar_count"),
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
        )
    )


def stream_checkpoint_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Return bars resumed from a checkpoint, with trade counts before and after the restart."""
    workspace = resolve_workspace(spark)
    changelog = AppendTable(workspace / "changelog", bars.BAR_CHANGE).create()
    replay = Replay.cut_at(read_bar_inputs(spark, data_dir), workspace, [stopped_at])
    job = bars.build_changelog_job(
        replay.stream(), changelog, workspace / "checkpoint", lateness=None
    )
    replay.drain(job, through=0)
    replay.drain(job, through=1)
    return (
        changelog.read()
        .groupBy(*BAR_KEY)
        .agg(
            *alias_columns(
                trades_before=F.min("trade_count"), trades_after=F.max("trade_count")
            )
        )
        .filter(F.col("trades_after") > F.col("trades_before"))
    )


def _replay_with_watermark(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> tuple[KeyedTable, BatchLog]:
    workspace = resolve_workspace(spark, home)
    table = create_bar_table(workspace, schema=COUNTED_BAR_SCHEMA)
    replay = Replay.by_period(read_bar_inputs(spark, data_dir), workspace)
    replay.play(
        bars.build_counted_bar_job(replay.stream(), table, workspace / "checkpoint")
    )
    return table, replay.batch_log
