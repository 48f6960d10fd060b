"""Message wire format: a zero magic byte, a four-byte big-endian schema id, then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

MAGIC_BYTE = 0
HEADER_BYTES = 5
DEFAULT_SYMBOL_KEY = "unknown"


def add_header(payload: Column, schema_id: int) -> Column:
    return F.concat(F.lit(bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big")), payload)


def strip_header(value: ColumnOrName) -> Column:
    """Return the payload without validating the header."""
    return F.substr(value, F.lit(HEADER_BYTES + 1))


def magic_byte(value: ColumnOrName) -> Column:
    """Return the first byte, or null if the value is too short to contain a header."""
    return _read_header_int(value, position=1, length=1).cast("int")


def header_schema_id(value: ColumnOrName) -> Column:
    """Return the writer schema id, or null if the value is too short to contain a header."""
    return _read_header_int(value, position=2, length=4)


def symbol_key(symbol: ColumnOrName) -> Column:
    """Encode a trade's symbol as its message key, using the default key for nulls."""
    return F.coalesce(symbol, F.lit(DEFAULT_SYMBOL_KEY)).cast("binary")


def partition_for(key: ColumnOrName, num_partitions: int) -> Column:
    """Hash a key to a topic partition, so all messages for a symbol go to the same partition."""
    return F.coalesce(F.crc32(key), F.lit(0)) % num_partitions


def _read_header_int(value: ColumnOrName, position: int, length: int) -> Column:
    decoded = F.conv(F.hex(F.substring(value, position, length)), 16, 10).cast("long")
    return F.when(F.length(value) >= HEADER_BYTES, decoded)
