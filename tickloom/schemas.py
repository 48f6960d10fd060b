"""Schemas for all datasets the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, for extending a schema with :func:`build_schema`."""
    return {field.name: field.dataType for field in schema}


# Maps the feed's one-letter trade fields to column names. Spark resolves names
# case-insensitively, so "e" and "E" would collide as column names.
TRADE_FIELDS = {
    "e": "event_type",
    "E": "event_time_ms",
    "s": "symbol",
    "p": "price_text",
    "q": "quantity_text",
    "T": "trade_time_ms",
}
TIME_FIELDS = ("E", "T")
TEXT_FIELDS = ("e", "s", "p", "q")
WIRE_FIELDS = {**TRADE_FIELDS, "t": "trade_no"}
ENVELOPE_KEY = "data"

TRADE_RECORD = build_schema(
    event_type=STRING,
    event_time_ms=LONG,
    symbol=STRING,
    price_text=STRING,
    quantity_text=STRING,
    trade_time_ms=LONG,
)
TRADE = build_schema(
    arrival_id=LONG, received_at=TIMESTAMP, **get_column_types(TRADE_RECORD)
)

FRAME = build_schema(frame_id=LONG, received_at=TIMESTAMP, frame_text=STRING)
REJECTED_FRAME = build_schema(**get_column_types(FRAME), reason=STRING)

MESSAGE = build_schema(
    partition_id=LONG,
    log_offset=LONG,
    message_key=BINARY,
    message_value=BINARY,
    headers=MapType(STRING, STRING),
)
MESSAGE_POSITION = ["partition_id", "log_offset"]
UNREADABLE_MESSAGE = build_schema(
    partition_id=LONG,
    log_offset=LONG,
    message_key=BINARY,
    message_value=BINARY,
    reason=STRING,
)
ARCHIVED_TRADE = build_schema(
    partition_id=LONG,
    log_offset=LONG,
    event_type=STRING,
    event_time_ms=LONG,
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_timestamp=TIMESTAMP,
)
FETCHED_MESSAGE = build_schema(
    log_offset=LONG,
    topic=STRING,
    partition_id=LONG,
    appended_at=TIMESTAMP,
    message_key=BINARY,
    message_value=BINARY,
)
SCHEMA_VERSION = build_schema(
    subject=STRING, version_no=LONG, schema_id=LONG, schema_text=STRING
)

ASSET = build_schema(symbol=STRING, asset_name=STRING, category=STRING)
FILE_LINE = build_schema(line_no=LONG, line_text=STRING)

BAR_KEY = ["window_start", "symbol"]
BAR = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    symbol=STRING,
    average_price=DOUBLE,
    total_volume=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    price_swing_pct=DOUBLE,
    is_anomaly=BOOLEAN,
    asset_name=STRING,
    category=STRING,
)
BAR_UPDATE = build_schema(
    write_id=LONG,
    written_at=TIMESTAMP,
    run_no=LONG,
    batch_id=LONG,
    **get_column_types(BAR)
)

SERIES_FRAME = build_schema(
    result_id=LONG,
    panel=STRING,
    series_label=STRING,
    point_time=TIMESTAMP,
    point_value=DOUBLE,
)
RANGE_REQUEST = build_schema(
    request_id=LONG, dashboard=STRING, range_from=TIMESTAMP, range_to=TIMESTAMP
)
