"""Health reports over fetched topic records.

A record can be fetched more than once. Each report projects the few values it needs before
deduplicating, so message bodies are never shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.record_schema import RecordSchema
from tickloom.functions.wire import MAGIC_BYTE, symbol_key
from tickloom.operators.messages import decode_messages, split_headers
from tickloom.operators.ordering import (
    has_hot_key,
    running_max,
    with_running_aggregates,
)
from tickloom.schemas import MESSAGE_POSITION
from tickloom.sources.registry import get_latest_versions, filter_value_subjects

_PARTITION_KEYS = ["topic", "partition_id"]
_RECORD_KEYS = [*_PARTITION_KEYS, "log_offset"]
_HEADER_KEYS = ["topic", "magic_byte", "schema_id"]


def audit_headers(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Count messages per topic and header, and validate each header against the schema registry."""
    registered_schemas = versions.select(
        "schema_id", F.lit(True).alias("is_known")
    ).distinct()
    topic_schemas = filter_value_subjects(versions).select(
        "topic", "schema_id", F.lit(True).alias("is_own")
    )
    status = (
        F.when(F.isnull("magic_byte"), "no_header")
        .when(F.col("magic_byte") != MAGIC_BYTE, "bad_magic")
        .when(F.isnull("is_known"), "unknown_schema")
        .when(F.isnull("is_own"), "foreign_schema")
        .otherwise("ok")
    )
    return (
        _count_headers(messages)
        .join(registered_schemas, "schema_id", "left")
        .join(topic_schemas.distinct(), ["topic", "schema_id"], "left")
        .select(*_HEADER_KEYS, status.alias("status"), "message_count", "body_bytes")
    )


def summarize_schema_adoption(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Report each topic's latest schema, its usage, and the time of the last message without it."""
    field_names = F.from_json("schema_text", "fields array<struct<name: string>>")[
        "fields"
    ]["name"]
    latest_versions = get_latest_versions(versions).withColumn(
        "field_names",
        F.when(F.array_size(field_names) > 0, F.array_join(field_names, ",")),
    )
    headers = _count_headers(messages).withColumnRenamed("schema_id", "header_id")
    is_latest = (F.col("magic_byte") == MAGIC_BYTE) & (
        F.col("header_id") == F.col("schema_id")
    )
    return (
        latest_versions.join(headers, "topic", "left")
        .groupBy("topic", "version_no", "schema_id", "field_names")
        .agg(
            *alias_columns(
                message_count=F.zeroifnull(F.sum("message_count")),
                on_latest=F.sum(F.when(is_latest, F.col("message_count")).otherwise(0)),
                last_other_at=F.max(
                    F.when(is_latest, None).otherwise(F.col("last_at"))
                ),
            )
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    records = with_running_aggregates(
        messages.select(*_RECORD_KEYS, "appended_at").distinct(),
        _PARTITION_KEYS,
        ["log_offset"],
        {"previous": running_max(F.struct("log_offset", "appended_at"))},
        is_busy=has_hot_key(messages, _PARTITION_KEYS),
    )
    offset = F.col("log_offset")
    previous_offset = F.col("previous.log_offset")
    return records.filter(offset - previous_offset > 1).select(
        *_PARTITION_KEYS,
        *alias_columns(
            first_missing=previous_offset + 1,
            last_missing=offset - 1,
            missing_count=offset - previous_offset - 1,
            before_at="previous.appended_at",
            after_at="appended_at",
        ),
    )


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Report each partition's message, byte and key counts, top key, and cross-partition keys."""
    value_size = F.zeroifnull(F.length("message_value")).alias("size")
    key_stats = (
        messages.groupBy(*_RECORD_KEYS, "message_key", value_size)
        .count()
        .groupBy(*_PARTITION_KEYS, "message_key")
        .agg(
            *alias_columns(
                records=F.count("*"), fetches=F.sum("count"), size=F.sum("size")
            )
        )
        .withColumn(
            "homes", F.count("*").over(Window.partitionBy("topic", "message_key"))
        )
    )
    has_key = F.isnotnull("message_key")
    top_key = F.min(F.when(has_key, record(rank=-F.col("records"), key="message_key")))
    return key_stats.groupBy(*_PARTITION_KEYS).agg(
        *alias_columns(
            message_count=F.sum("records"),
            refetched_rows=F.sum("fetches") - F.sum("records"),
            value_bytes=F.sum("size"),
            key_count=F.count("message_key"),
            split_keys=F.count_if(has_key & (F.col("homes") > 1)),
            top_key_hex=F.hex(top_key["key"]),
            top_key_count=F.zeroifnull(-top_key["rank"]),
        )
    )


def audit_message_keys(messages: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report, per partition, whether message keys match the symbol in the payload.

    Keying by symbol is required to keep a symbol's trades in one partition and preserve ordering.
    """
    key_status = (
        F.when(F.col("is_corrupt"), "unreadable")
        .when(F.isnull("message_key"), "no_key")
        .when(F.col("message_key") == symbol_key("symbol"), "by_symbol")
        .otherwise("other_key")
    )
    return (
        decode_messages(messages, schema)
        .select(*MESSAGE_POSITION, key_status.alias("keying"))
        .distinct()
        .groupBy("partition_id", "keying")
        .agg(
            *alias_columns(
                message_count=F.count("*"),
                first_offset=F.min("log_offset"),
                last_offset=F.max("log_offset"),
            )
        )
    )


def _count_headers(messages: DataFrame) -> DataFrame:
    body_size = F.zeroifnull(F.length("body")).alias("size")
    return (
        split_headers(messages)
        .select(*_RECORD_KEYS, "appended_at", "magic_byte", "schema_id", body_size)
        .distinct()
        .groupBy(*_HEADER_KEYS)
        .agg(
            *alias_columns(
                message_count=F.count("*"),
                body_bytes=F.sum("size"),
                last_at=F.max("appended_at"),
            )
        )
    )
