"""Serialize and deserialize trades as keyed binary messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import wire
from tickloom.functions.avro import (
    decode_record,
    encode_record,
    get_record_fields,
    resolve_record,
)
from tickloom.functions.columns import evaluate_once, alias_columns
from tickloom.functions.record_schema import RecordSchema
from tickloom.schemas import TRADE_FIELDS, WIRE_FIELDS

STATUS_OK = "ok"


def field_columns(schema: RecordSchema) -> dict[str, str]:
    """Map each schema field name to its column name."""
    return {
        field.name: WIRE_FIELDS.get(field.name, field.name) for field in schema.fields
    }


def optional_text_columns(schema: RecordSchema) -> dict[str, str]:
    """Map the schema's optional string fields outside the trade contract to their column names."""
    columns = field_columns(schema)
    optional = (
        field for field in schema.fields if field.is_optional and field.type == "string"
    )
    return {
        field.name: columns[field.name]
        for field in optional
        if field.name not in TRADE_FIELDS
    }


def encode_trades(trades: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``message_key`` and ``message_value``. The value is null if a required field is null."""
    return trades.withColumns(
        {
            "message_key": wire.symbol_key("symbol"),
            "message_value": _encode_with_header(trades, schema),
        }
    )


def build_trade_messages(trades: DataFrame, schema: RecordSchema) -> DataFrame:
    """Encode complete trade records as messages ready to publish, sequenced by arrival ID."""
    return encode_trades(trades, schema).select(
        F.col("arrival_id").alias("sequence_no"), "message_key", "message_value"
    )


def split_headers(messages: DataFrame) -> DataFrame:
    """Add ``magic_byte``, ``schema_id`` and ``body``."""
    return messages.withColumns(
        {
            "magic_byte": wire.magic_byte("message_value"),
            "schema_id": wire.header_schema_id("message_value"),
            "body": wire.strip_header("message_value"),
        }
    )


def decode_records(
    messages: DataFrame, schema: RecordSchema, identity: Sequence[str] = ()
) -> DataFrame:
    """Decode the body with ``schema`` into ``record`` (null if corrupt), ignoring the header."""
    decoded = decode_record(wire.strip_header("message_value"), schema, identity)
    return messages.select("*", evaluate_once(record=decoded))


def flatten_records(decoded: DataFrame, schema: RecordSchema) -> DataFrame:
    """Replace ``record`` with one column per field."""
    columns = field_columns(schema)
    fields = get_record_fields(F.col("record"), schema)
    return decoded.withColumns({columns[name]: fields[name] for name in fields}).drop(
        "record"
    )


def decode_messages(
    messages: DataFrame, schema: RecordSchema, identity: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_corrupt`` and one column per schema field. Fields are null for corrupt messages."""
    decoded = decode_records(messages, schema, identity)
    return flatten_records(decoded.withColumn("is_corrupt", F.isnull("record")), schema)


def resolve_messages(
    messages: DataFrame,
    schema_history: Sequence[RecordSchema],
    identity: Sequence[str] = (),
) -> DataFrame:
    """Decode each message with its header's writer schema and resolve it to the latest schema.

    Fields are matched by name: removed fields are dropped and added fields take their defaults.
    ``status`` gives the reason a message could not be decoded. A message whose writer schema is
    incompatible with the latest schema is marked corrupt.
    """
    reader_schema = schema_history[-1]
    writer_id = F.when(F.col("magic_byte") == wire.MAGIC_BYTE, F.col("schema_id"))
    decoded = resolve_record(
        F.col("body"), writer_id, schema_history, reader_schema, identity
    )
    resolved = split_headers(messages).select("*", evaluate_once(record=decoded))
    status = (
        F.when(writer_id.isNull(), "bad_header")
        .when(
            ~writer_id.isin([schema.schema_id for schema in schema_history]),
            "unknown_schema",
        )
        .when(F.isnull("record"), "corrupt")
        .otherwise(STATUS_OK)
    )
    metadata = alias_columns(
        status=status, writer_schema_id=F.when(F.isnotnull("record"), writer_id)
    )
    return flatten_records(
        resolved.select(*messages.columns, *metadata, "record"), reader_schema
    )


def migrate_messages(
    messages: DataFrame, schema_history: Sequence[RecordSchema]
) -> DataFrame:
    """Re-encode each decodable ``message_value`` with the latest schema; leave others unchanged."""
    resolved = resolve_messages(messages, schema_history)
    value = F.when(
        F.col("status") == STATUS_OK, _encode_with_header(resolved, schema_history[-1])
    )
    return resolved.withColumn(
        "message_value", F.coalesce(value, "message_value")
    ).select(*messages.columns, "status", "writer_schema_id")


def _encode_with_header(df: DataFrame, schema: RecordSchema) -> Column:
    columns = field_columns(schema)
    values = {
        name: F.col(column) for name, column in columns.items() if column in df.columns
    }
    return wire.add_header(encode_record(values, schema), schema.schema_id)
