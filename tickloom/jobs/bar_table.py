"""Jobs that load, correct, compact and roll up a bar table."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.swing import THRESHOLD_PCT
from tickloom.operators import revisions
from tickloom.operators.bars import finalize_bars, build_trade_bars
from tickloom.operators.trades import filter_timestamped_trades
from tickloom.sources.bar_tables import BarTable
from tickloom.sources.storage import Location, materialize
from tickloom.sources.tables import KeyedTable, repartition_by_day


def apply_writes(table: BarTable, updates: DataFrame, loads: int) -> None:
    """Replay a write log in ``write_id`` order, skipping batches that were already applied.

    The log is split into at most ``loads`` batches. Each batch id hashes its content and that of
    all earlier batches, so if the log changes, replay restarts at the first batch that differs.
    """
    min_id, max_id = updates.agg(F.min("write_id"), F.max("write_id")).first()
    if min_id is None:
        return
    ids_per_batch = (max_id - min_id) // loads + 1
    batch_filters = [
        F.col("write_id").between(start, min(start + ids_per_batch - 1, max_id))
        for start in range(min_id, max_id + 1, ids_per_batch)
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*updates.columns, *map(F.isnull, updates.columns))
    hashes = updates.select("write_id", row_hash.alias("row_hash"))
    checksums = hashes.agg(
        *[F.bit_xor(F.when(f, F.col("row_hash"))) for f in batch_filters]
    ).first()
    running_hash = hashlib.sha256()
    has_changed = False
    for batch_filter, checksum in zip(batch_filters, checksums):
        running_hash.update(f"{checksum},".encode())
        bars = repartition_by_day(
            revisions.get_current_bars(updates.filter(batch_filter))
        )
        if table.upsert(bars, f"writes.{running_hash.hexdigest()[:32]}"):
            has_changed = True
        elif has_changed:
            table.upsert(bars)


def backfill(
    table: BarTable,
    trades: DataFrame,
    assets: DataFrame,
    threshold: float = THRESHOLD_PCT,
) -> None:
    """Recompute bars from archived trades, including late arrivals, and upsert them.

    The trades must cover whole minutes, since each bar overwrites the stored one.
    """
    table.upsert(
        repartition_by_day(
            finalize_bars(
                build_trade_bars(filter_timestamped_trades(trades)), assets, threshold
            )
        )
    )


def reflag(table: BarTable, threshold: float = THRESHOLD_PCT) -> DataFrame:
    """Recompute anomaly flags for all stored bars and return the updated rows."""
    return _upsert(table, revisions.recompute_anomaly_flags(table.read(), threshold))


def reenrich(table: BarTable, assets: DataFrame) -> DataFrame:
    """Refresh asset metadata on all stored bars and return the updated rows.

    ``assets`` must have one row per symbol.
    """
    return _upsert(table, revisions.refresh_asset_metadata(table.read(), assets))


def compact(table: KeyedTable) -> None:
    """Compact the table's revisions into a single load, then verify that its keys are unique."""
    table.compact()
    duplicate = (
        table.read().groupBy(*table.key).count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(f"{table.location} holds a key more than once: {duplicate}")


def roll_up_hours(minute_bars: DataFrame, location: Location) -> KeyedTable:
    """Aggregate minute bars into an hourly table, fully overwriting each hour they cover."""
    hourly = materialize(revisions.hourly_bars(minute_bars))
    table = KeyedTable(
        location, hourly.schema, ["hour_start", "symbol"], "hour_start"
    ).create()
    existing = table.read().join(
        hourly.select("hour_start").distinct(), "hour_start", "left_semi"
    )
    stale_rows = existing.join(hourly, table.key, "left_anti")
    table.upsert(repartition_by_day(hourly, "hour_start"), delete=stale_rows)
    return table


def _upsert(table: BarTable, changes: DataFrame) -> DataFrame:
    """Upsert and return the changes, materializing them first as they read the target table."""
    changes = materialize(changes)
    table.upsert(repartition_by_day(changes))
    return changes
