"""Incremental sessionization of trades by symbol, upserted into a table.

Spark's ``session_window`` cannot emit a session before it closes, and sorts all of a symbol's
trades in one task. Instead, each batch is aggregated into partial sessions and merged with the
stored sessions.

Sessions are partitioned by start date, with a dedicated partition for those longer than a day.
A batch therefore reads only that partition and the date partitions around its trades.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import DAY, MINUTE, floor_to_multiple, to_millis, utc_date
from tickloom.operators.bars import price_range_aggregates
from tickloom.operators.ordering import merge_intervals
from tickloom.operators.trades import filter_valid_trades
from tickloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickloom.sources.storage import Location, cached
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.job import StreamJob

SESSION_SCHEMA = build_schema(
    symbol=STRING,
    first_trade_ms=LONG,
    last_trade_ms=LONG,
    trade_count=LONG,
    total_volume=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    filed_at=TIMESTAMP,
)
_LONG_SESSION_PARTITION_TIME = datetime(2200, 1, 1, tzinfo=UTC)
_MERGE_AGGREGATIONS = {
    "trade_count": F.sum,
    "total_volume": F.sum,
    "high_price": F.max,
    "low_price": F.min,
    "has_news": F.bool_or,
}


def create_session_table(location: Location) -> KeyedTable:
    key_columns = ["filed_at", "symbol", "first_trade_ms"]
    return KeyedTable(
        location, SESSION_SCHEMA, key_columns, time_key="filed_at"
    ).create()


def session_job(
    records: DataFrame, table: KeyedTable, checkpoint: Location, gap: timedelta = MINUTE
) -> StreamJob:
    """Build a job that groups trades into sessions separated by inactivity longer than ``gap``.

    A late trade may merge two existing sessions.
    """
    gap_ms, day_ms = to_millis(gap), to_millis(DAY)
    start_ms = F.col("first_trade_ms")
    end_ms = F.col("last_trade_ms")
    partition_time = F.when(
        end_ms - start_ms > day_ms, _LONG_SESSION_PARTITION_TIME
    ).otherwise(F.timestamp_millis(start_ms))
    date_bounds = (
        utc_date(F.timestamp_millis(bound))
        for bound in (start_ms - gap_ms - day_ms, end_ms + gap_ms)
    )
    candidate_day = F.explode(F.sequence(*date_bounds))

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        # Buckets are one gap wide, so trades in the same bucket always belong to the same session.
        time_bucket = floor_to_multiple("trade_time_ms", gap_ms).alias("slot")
        partial_sessions = batch_df.groupBy("symbol", time_bucket).agg(
            *alias_columns(
                first_trade_ms=F.min("trade_time_ms"),
                last_trade_ms=F.max("trade_time_ms"),
                total_volume=F.sum("quantity"),
                has_news=F.lit(True),
                **price_range_aggregates(),
            )
        )
        with cached(partial_sessions):
            days = [
                day
                for (day,) in partial_sessions.select(candidate_day)
                .distinct()
                .collect()
            ]
            if not days:
                return
            candidate_sessions = table.read_days(
                [*days, _LONG_SESSION_PARTITION_TIME.date()]
            )
            stored_sessions = candidate_sessions.join(
                partial_sessions, "symbol", "left_semi"
            )
            intervals = partial_sessions.unionByName(
                stored_sessions, allowMissingColumns=True
            )
            merged = merge_intervals(
                intervals,
                ["symbol"],
                "first_trade_ms",
                "last_trade_ms",
                gap_ms,
                day_ms,
                _MERGE_AGGREGATIONS,
            ).withColumn("filed_at", partition_time)
            superseded = stored_sessions.join(merged, table.key, "left_anti")
            table.upsert(merged.filter("has_news"), load_id, delete=superseded)

    trades = filter_valid_trades(records).select(
        "symbol", "trade_time_ms", "price", "quantity"
    )
    return StreamJob(trades, merge_batch, checkpoint, mode="append")
