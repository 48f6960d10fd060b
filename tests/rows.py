"""Builders for test input. All symbols, prices and messages are synthetic."""

import json
import os
import time
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.joins import BROADCAST_LIMIT_SETTING
from tickloom.operators.ordering import HOT_KEY_SETTING
from tickloom.schemas import TRADE
from tickloom.sources.datasets import DATASETS, dataset_uri
from tickloom.streaming.job import STATE_STORE_PROVIDER_KEY

START = datetime(2024, 1, 1, tzinfo=UTC)
START_MS = 1_704_067_200_000
FORCE_LARGE_DATA_CONFIG = {HOT_KEY_SETTING: "0", BROADCAST_LIMIT_SETTING: "0"}
IN_MEMORY_STATE_CONFIG = {
    STATE_STORE_PROVIDER_KEY: (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}
TRADE_FIELD_TYPES = {
    "e": "string",
    "E": "long",
    "s": "string",
    "p": "string",
    "q": "string",
    "T": "long",
}

_arrival_counter = count()


def minute(number: float) -> datetime:
    return START + timedelta(minutes=number)


def trade(
    symbol: str | None,
    offset_seconds: float,
    price: object,
    quantity: object = 1,
    **overrides,
) -> dict:
    """Build a trade ``offset_seconds`` after ``START``. Arrival IDs increase in call order."""
    time_ms = START_MS + int(offset_seconds * 1000)
    return {
        "arrival_id": next(_arrival_counter),
        "received_at": START + timedelta(seconds=offset_seconds),
        "event_type": "trade",
        "event_time_ms": time_ms + 1,
        "symbol": symbol,
        "price_text": None if price is None else str(price),
        "quantity_text": None if quantity is None else str(quantity),
        "trade_time_ms": time_ms,
        **overrides,
    }


def make_invalid_trades(symbol: str) -> list[dict]:
    """Build invalid trades that every price statistic must exclude."""
    return [
        trade(None, 1, 5),
        *(trade(symbol, 1, price) for price in (None, "abc", "NaN", "Infinity", 0, -4)),
        *(trade(symbol, 1, 5, quantity) for quantity in (None, "", 0, -1)),
        *(
            trade(symbol, 1, 5, trade_time_ms=time_ms)
            for time_ms in (None, -1, 2**63 - 1)
        ),
    ]


def make_bar(
    symbol: str, number: float, price: float | None = 100.0, **overrides
) -> dict:
    """Build a constant-price bar that starts ``number`` minutes after ``START``."""
    return {
        "window_start": minute(number),
        "window_end": minute(number + 1),
        "symbol": symbol,
        **dict.fromkeys(("average_price", "high_price", "low_price"), price),
        "total_volume": 1.0,
        "price_swing_pct": 0.0,
        "is_anomaly": False,
        **overrides,
    }


def frame(text: str | None) -> dict:
    return {
        "frame_id": next(_arrival_counter),
        "received_at": START,
        "frame_text": text,
    }


def make_trade_frame(symbol: str, offset_seconds: int, price: object) -> dict:
    time_ms = START_MS + offset_seconds * 1000
    fields = {
        "e": "trade",
        "E": time_ms + 1,
        "s": symbol,
        "p": str(price),
        "q": "1",
        "T": time_ms,
    }
    return frame(json.dumps(fields))


def schema_text(fields: dict[str, str], **defaults: object) -> str:
    avro_fields = [
        {
            "name": name,
            "type": avro_type,
            **({"default": defaults[name]} if name in defaults else {}),
        }
        for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Trade", "fields": avro_fields})


def encode_wire_value(schema_id: int, values: Iterable[str | int]) -> bytes:
    """Encode a message value (header and Avro body) with a naive reference implementation."""

    def encode_varint(number: int) -> bytes:
        remaining = 2 * number if number >= 0 else -2 * number - 1
        octets = []
        while remaining > 127:
            remaining, low_bits = divmod(remaining, 128)
            octets.append(low_bits + 128)
        return bytes([*octets, remaining])

    encoded_fields = [
        (
            encode_varint(value)
            if isinstance(value, int)
            else encode_varint(len(value.encode())) + value.encode()
        )
        for value in values
    ]
    return b"\0" + schema_id.to_bytes(4, "big") + b"".join(encoded_fields)


def to_arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Sequence
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows))


def write_datasets(data_dir: Path, **rows: Sequence[dict | tuple]) -> str:
    """Write each dataset to ``data_dir`` and return that path. Omitted datasets are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASETS.items():
        pq.write_table(
            to_arrow_table(schema, rows.get(name, [])), dataset_uri(str(data_dir), name)
        )
    return str(data_dir)


class StreamInputDirectory:
    """An input directory for a Parquet streaming source."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType = TRADE):
        self._spark = spark
        self.folder = folder
        self._schema = schema
        folder.mkdir()

    def send(self, *rows: dict | tuple, age: timedelta = timedelta(0)) -> None:
        staging_path = self.folder / "_draft"
        pq.write_table(to_arrow_table(self._schema, rows), staging_path)
        os.utime(staging_path, (time.time() - age.total_seconds(),) * 2)
        staging_path.rename(self.folder / f"{next(_arrival_counter)}.parquet")

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(str(self.folder))
