"""Cast and validate raw trade records, whose amounts are strings, for bars and statistics."""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once
from tickloom.functions.numbers import is_positive, parse_amount
from tickloom.functions.times import (
    MINUTE,
    floor_time,
    from_epoch_ms,
    is_plausible_ms,
    to_micros,
)

TRADE_ORDER = ["trade_time_ms", "arrival_id"]
MAX_CLOCK_SKEW = timedelta(seconds=60)


def cast_trades(records: DataFrame) -> DataFrame:
    """Add ``price``, ``quantity`` and ``trade_timestamp`` to every row, nulling invalid values."""
    return records.withColumns(_typed_columns())


def filter_timestamped_trades(records: DataFrame) -> DataFrame:
    """Return typed trades with a valid bar key: a non-null symbol and a plausible timestamp."""
    return cast_trades(records.filter(_has_valid_bar_key()))


def filter_valid_trades(records: DataFrame) -> DataFrame:
    """Return typed trades with a valid bar key and a finite, positive price and quantity."""
    typed_cols = _typed_columns()
    return (
        records.filter(_has_valid_bar_key())
        .select(
            "*",
            evaluate_once(price=typed_cols["price"], quantity=typed_cols["quantity"]),
        )
        .filter(is_positive("price") & is_positive("quantity"))
        .withColumn("trade_timestamp", typed_cols["trade_timestamp"])
    )


def window_start(window_size: timedelta = MINUTE) -> Column:
    """Return the start of the tumbling window containing ``trade_timestamp``."""
    return floor_time("trade_timestamp", window_size).alias("window_start")


def is_future_dated(max_clock_skew: timedelta = MAX_CLOCK_SKEW) -> Column:
    """Check whether ``trade_timestamp`` exceeds ``received_at`` by more than ``max_clock_skew``."""
    return F.unix_micros("trade_timestamp") - F.unix_micros("received_at") > to_micros(
        max_clock_skew
    )


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "price": parse_amount("price_text"),
        "quantity": parse_amount("quantity_text"),
        "trade_timestamp": from_epoch_ms("trade_time_ms"),
    }


@cache
def _has_valid_bar_key() -> Column:
    return F.isnotnull("symbol") & is_plausible_ms("trade_time_ms")
