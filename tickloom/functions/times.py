"""Epoch-aligned UTC time arithmetic that does not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_PLAUSIBLE_TIME_UPPER_BOUND = datetime(2100, 1, 1, tzinfo=UTC)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def to_millis(span: timedelta) -> int:
    return span // timedelta(milliseconds=1)


def to_interval_string(span: timedelta) -> str:
    """The span as windows, watermarks and triggers take it."""
    return f"{to_millis(span)} milliseconds"


def is_plausible_ms(epoch_ms: ColumnOrName) -> Column:
    """Within 1970-2099. Anything else is a unit mix-up or a sentinel rather than a time."""
    return as_column(epoch_ms).between(
        0, to_millis(_PLAUSIBLE_TIME_UPPER_BOUND - EPOCH) - 1
    )


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """The instant with its milliseconds; null if it is not plausible."""
    return F.when(is_plausible_ms(epoch_ms), F.timestamp_millis(epoch_ms))


def floor_to_multiple(number: ColumnOrName, step: int | Column) -> Column:
    """The greatest multiple of ``step`` at or below an integer, negative ones included."""
    return as_column(number) - F.pmod(number, F.lit(step))


def floor_time(time: ColumnOrName, size: timedelta) -> Column:
    """The start of the epoch-aligned window of that size."""
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(time), to_micros(size)))


def floor_to_minutes(time: ColumnOrName, minutes: ColumnOrName) -> Column:
    """As :func:`floor_time`, with each row's window size in a column."""
    size = as_column(minutes).cast("long") * to_micros(MINUTE)
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(time), size))


def earliest_time_tiebreaker(time: ColumnOrName) -> Column:
    """A tie-breaker that makes ``max`` over a struct prefer the earliest time."""
    return -F.unix_micros(time)


def whole_ms_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return F.call_function(
        "div", F.unix_micros(later) - F.unix_micros(earlier), F.lit(1000)
    )


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def utc_text(time: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The instant as UTC text. ``date_format`` would follow the session's zone."""
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.when(as_column(time).isNotNull(), F.to_csv(F.struct(time), options))
