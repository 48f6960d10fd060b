"""Streaming jobs that maintain the feed monitoring tables."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.times import HOUR, MINUTE, to_interval_string
from tickloom.operators.bars import price_range_aggregates
from tickloom.operators.frames import ACCEPTED, VALIDATION_STATUSES, validate_contract
from tickloom.operators.trades import TRADE_ORDER, is_future_dated, filter_valid_trades
from tickloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickloom.sources.storage import Location
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.job import StreamJob

TICKER_SCHEMA = build_schema(
    symbol=STRING,
    last_price=DOUBLE,
    last_trade_ms=LONG,
    last_arrival_id=LONG,
    trade_count=LONG,
    total_volume=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
)
INGEST_HEALTH_SCHEMA = build_schema(
    minute_start=TIMESTAMP,
    frame_count=LONG,
    **dict.fromkeys(VALIDATION_STATUSES, LONG),
    alarm=BOOLEAN,
)


def ticker_job(
    records: DataFrame, table: KeyedTable, checkpoint: Location
) -> StreamJob:
    """Build a job that upserts the latest price and running totals for each symbol.

    Trades are ordered by event time, so a late trade cannot overwrite a newer price. Future-dated
    trades are filtered out because they would block subsequent price updates.
    """
    latest_trade = F.max(F.struct(*TRADE_ORDER, "price"))
    tickers = (
        filter_valid_trades(records)
        .filter(~is_future_dated())
        .groupBy("symbol")
        .agg(
            *alias_columns(
                last_price=latest_trade["price"],
                last_trade_ms=latest_trade["trade_time_ms"],
                last_arrival_id=latest_trade["arrival_id"],
                total_volume=F.sum("quantity"),
                **price_range_aggregates(),
            )
        )
    )
    return StreamJob(tickers, table.upsert, checkpoint)


def ingest_health_job(
    frames: DataFrame,
    table: KeyedTable,
    checkpoint: Location,
    alarm_threshold: Fraction = Fraction(1, 10),
    lateness: timedelta | None = HOUR,
) -> StreamJob:
    """Build a job that counts frames per minute by validation status.

    ``alarm`` is set when the rejection rate exceeds ``alarm_threshold``.
    """
    if lateness is not None:
        frames = frames.withWatermark("received_at", to_interval_string(lateness))
    rejected_count = F.col("frame_count") - F.col(ACCEPTED)
    exceeds_threshold = (
        rejected_count * alarm_threshold.denominator
        > F.col("frame_count") * alarm_threshold.numerator
    )
    counts = (
        validate_contract(frames)
        .groupBy(F.window("received_at", to_interval_string(MINUTE)))
        .agg(
            F.count("*").alias("frame_count"),
            *[
                F.count_if(F.col("verdict") == status).alias(status)
                for status in VALIDATION_STATUSES
            ],
        )
        .withColumns(
            {"minute_start": F.col("window.start"), "alarm": exceeds_threshold}
        )
    )
    return StreamJob(counts, table.upsert, checkpoint)
