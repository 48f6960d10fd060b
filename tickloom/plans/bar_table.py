"""Plans to load, correct, compact and audit the bar table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.functions.times import MINUTE, floor_time
from tickloom.jobs import bar_table as jobs
from tickloom.operators import revisions
from tickloom.operators.bars import finalize_bars, build_trade_bars
from tickloom.operators.trades import filter_timestamped_trades
from tickloom.plans.inputs import (
    read_deduplicated_assets,
    open_seeded_bar_table,
    stored_bars,
    read_trade_records,
    resolve_workspace,
)
from tickloom.schemas import BAR_KEY
from tickloom.sources.bar_tables import create_bar_table
from tickloom.sources.datasets import read_dataset

AS_OF = datetime(2024, 5, 14, 20, 48, 30, tzinfo=UTC)


def upsert_bar_updates(
    spark: SparkSession, data_dir: str, loads: int = 3, home: str | None = None
) -> DataFrame:
    """Upsert the update log into a new bar table in batches and return its bars.

    For each bar, the row with the highest write ID overwrites all values, including with nulls,
    regardless of how the log is batched. Batches that were already applied are skipped.
    """
    table = create_bar_table(resolve_workspace(spark, home))
    jobs.apply_writes(table, _read_bar_updates(spark, data_dir), loads)
    return table.read()


def backfill_bar_table(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Backfill the table with bars recomputed from the trade archive.

    This repairs bars that the stream built without their late trades or missed during downtime.
    Returns the full table, with ``origin`` marking each bar as kept, replaced or added.
    """
    table = open_seeded_bar_table(resolve_workspace(spark, home), data_dir)
    previous_version = table.folder.newest_number()
    jobs.backfill(
        table,
        read_trade_records(spark, data_dir),
        read_deduplicated_assets(spark, data_dir),
    )
    return table.read_since(previous_version)


def bar_reflag(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD_PCT,
    home: str | None = None,
) -> DataFrame:
    """Update the stored anomaly flags to match ``threshold`` and return the corrected bars.

    The swing and flag are recomputed from the stored high and low, so no trades are needed and
    history stays comparable after a threshold change.
    """
    corrected = jobs.reflag(
        open_seeded_bar_table(resolve_workspace(spark, home), data_dir), threshold
    )
    return corrected.select(
        *BAR_KEY, "high_price", "low_price", "price_swing_pct", "is_anomaly"
    )


def bar_reenrich(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Refresh stale asset metadata on the stored bars and return the old and new values.

    Bars store the asset name and category as of write time. Both are set to null for symbols that
    are no longer listed.
    """
    table = open_seeded_bar_table(resolve_workspace(spark, home), data_dir)
    corrected = jobs.reenrich(table, read_deduplicated_assets(spark, data_dir))
    return corrected.select(
        *BAR_KEY, "old_asset_name", "old_category", "asset_name", "category"
    )


def bar_table_compact(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Compact the update log into current bars partitioned by date and return daily statistics.

    Readers of the compacted table do not need to deduplicate revisions. The job fails if the table
    contains duplicate keys.
    """
    table = create_bar_table(resolve_workspace(spark, home), name="compacted_bars")
    updates = _read_bar_updates(spark, data_dir)
    table.replace(revisions.get_current_bars(updates))
    jobs.compact(table)
    return revisions.summarize_compaction(updates, table.read())


def bar_hourly_rollup(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Roll the stored bars up into an hourly table and return it.

    Queries with a long lookback then read 1/60 of the rows. The hourly price is an unweighted mean
    of the minute averages, since the bar table does not store trade counts.
    """
    location = resolve_workspace(spark, home) / "hourly_bars"
    return jobs.roll_up_hours(stored_bars(spark, data_dir), location).read()


def bar_table_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF
) -> DataFrame:
    """Return a snapshot of the bar table as of ``instant``, with a summary of later changes.

    Useful for explaining an alert or a decision from the data that was visible at the time.
    """
    return revisions.get_bars_as_of(_read_bar_updates(spark, data_dir), instant)


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each revised bar, including whether its volume decreased or its flag was cleared.

    A bar only accumulates trades within a run, so either change means that a restart overwrote it
    with partial data and that it needs a backfill.
    """
    return revisions.audit_revisions(_read_bar_updates(spark, data_dir))


def launch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batches, retries and preceding downtime for each run of the bar job."""
    return revisions.summarize_job_runs(_read_bar_updates(spark, data_dir))


def bar_consistency_audit(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Return stored bars with invalid or inconsistent values, one row per failed check."""
    return revisions.find_inconsistent_bars(stored_bars(spark, data_dir), threshold)


def bar_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each key in the update log."""
    return stored_bars(spark, data_dir)


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars built from on-time trades, then upsert the bars affected by late trades."""
    table = create_bar_table(resolve_workspace(spark))
    trades = filter_timestamped_trades(read_trade_records(spark, data_dir))
    assets = read_deduplicated_assets(spark, data_dir)
    is_late = F.unix_millis(floor_time("received_at", MINUTE)) > F.col("trade_time_ms")
    table.upsert(finalize_bars(build_trade_bars(trades.filter(~is_late)), assets))
    revised = build_trade_bars(trades, has_late=F.bool_or(is_late)).filter("has_late")
    table.upsert(finalize_bars(revised, assets))
    return table.read()


def bar_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a bar table, rerun the creation, and describe the resulting columns."""
    warehouse = resolve_workspace(spark)
    create_bar_table(warehouse).upsert(stored_bars(spark, data_dir))
    table = create_bar_table(warehouse)
    bars = table.read()
    column_profiles = [
        record(
            position=F.lit(position),
            column_name=F.lit(name),
            data_type=F.lit(data_type),
            is_key=F.lit(name in table.key),
            filled_rows=F.count(name),
        )
        for position, (name, data_type) in enumerate(bars.dtypes, start=1)
    ]
    return bars.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def bar_table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a seeded bar table and return its column names and row counts before and after."""
    table = open_seeded_bar_table(resolve_workspace(spark), data_dir)
    count_before = table.read().select(F.count("*")).scalar()
    table.truncate()
    truncated = table.read()
    column_names = F.lit(",".join(truncated.columns))
    return truncated.agg(F.count("*").alias("bars_after")).select(
        *alias_columns(
            bars_before=count_before, bars_after="bars_after", column_names=column_names
        )
    )


def _read_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bar_updates")
