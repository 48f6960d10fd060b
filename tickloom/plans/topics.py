"""Plans for writing, reading, migrating and auditing topics of binary messages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.avro import get_record_fields
from tickloom.functions.columns import alias_columns
from tickloom.functions.record_schema import RecordSchema, add_optional_string_field
from tickloom.jobs import topics as jobs
from tickloom.jobs.registry import register_schema
from tickloom.operators import messages, topic_audit
from tickloom.operators.ordering import with_row_number
from tickloom.operators.premium import compute_spot_premiums
from tickloom.plans.ingest import WRITE_SCHEMA_ID
from tickloom.plans.inputs import read_trade_records, resolve_workspace
from tickloom.schemas import MESSAGE_POSITION, REJECTED_FRAME
from tickloom.sources import registry
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import TRADE_TOPIC, FolderTopic, filter_topic_messages
from tickloom.streaming.job import StreamJob
from tickloom.streaming.producer import producer_job

MIXED_TOPIC = "margin_trades"
ROLLOUT_AT = datetime(2024, 5, 15, 1, tzinfo=UTC)


def replay_trades_to_topic(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Republish archived trades and return the messages with a sequence number per key.

    Use this to backfill a lost topic or bootstrap a new consumer. Trades are sent as recorded,
    including invalid values; only those with a null field, which cannot be encoded, are quarantined.
    """
    published_df = _publish_archive(spark, data_dir, home).read().drop("headers")
    return with_row_number(
        published_df, ["message_key"], ["log_offset"], "key_position"
    ).select(
        *alias_columns(
            arrival_id="log_offset", message_key=F.col("message_key").cast("string")
        ),
        "key_position",
        "partition_id",
        _value_hex(),
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived trades and return the message, byte and partition counts per key."""
    return (
        _publish_archive(spark, data_dir)
        .read()
        .groupBy(F.col("message_key").cast("string").alias("message_key"))
        .agg(
            *alias_columns(
                message_count=F.count("*"),
                value_bytes=F.sum(F.length("message_value")),
                partition_count=F.count_distinct("partition_id"),
            )
        )
    )


def topic_stream_scan(
    spark: SparkSession, data_dir: str, topic: str = TRADE_TOPIC
) -> DataFrame:
    """Stream one captured topic and return all its messages, tolerating missing offsets."""
    workspace = resolve_workspace(spark)
    stream_df = filter_topic_messages(
        stream_dataset(spark, data_dir, "topic_messages"), topic
    )
    sink = AppendTable(workspace / "received", stream_df.schema).create()
    StreamJob(stream_df, sink.append, workspace / "checkpoint", mode="append").drain()
    return sink.read().select(*MESSAGE_POSITION, _key_hex(), _value_hex())


def topic_decode_to_archive(
    spark: SparkSession,
    data_dir: str,
    topic: str = TRADE_TOPIC,
    home: str | None = None,
) -> DataFrame:
    """Decode a topic into a typed trade archive, quarantining corrupt messages.

    Refetched messages are deduplicated by offset. The archive outlives the topic's retention
    period, and a rerun with the same ``home`` appends only new offsets.
    """
    messages_df = _read_captured_topic(spark, data_dir, topic)
    schema = _newest(spark, data_dir, topic)
    return jobs.archive_topic(
        messages_df, schema, resolve_workspace(spark, home)
    ).records()


def schema_evolution_read(
    spark: SparkSession, data_dir: str, topic: str = MIXED_TOPIC
) -> DataFrame:
    """Read a topic with mixed schema versions, using the latest version as the reader schema.

    Returns one row per offset. Each message is decoded with the writer schema its header
    references; undecodable messages are retained with a status that gives the reason.
    """
    history = registry.get_schema_history(_read_schema_versions(spark, data_dir), topic)
    messages_df = (
        _read_captured_topic(spark, data_dir, topic).drop("message_key").distinct()
    )
    return messages.resolve_messages(messages_df, history).drop("message_value")


def topic_schema_migrate(
    spark: SparkSession,
    data_dir: str,
    topic: str = MIXED_TOPIC,
    home: str | None = None,
) -> DataFrame:
    """Copy a topic to a new one using its latest schema, quarantining undecodable messages.

    Consumers then need only one schema to read every message. Keys, partitions and offsets are
    preserved, and the source topic is not modified.
    """
    workspace = resolve_workspace(spark, home)
    history = registry.get_schema_history(_read_schema_versions(spark, data_dir), topic)
    target_topic = FolderTopic(workspace / "topics", topic)
    jobs.migrate_topic(
        _read_captured_topic(spark, data_dir, topic), history, target_topic, workspace
    )
    old_schema_id = (
        F.col("headers")[jobs.OLD_SCHEMA_HEADER].cast("long").alias("old_schema_id")
    )
    return target_topic.read().select(
        *MESSAGE_POSITION, old_schema_id, _key_hex(), _value_hex()
    )


def optional_field_rollout(
    spark: SparkSession,
    data_dir: str,
    field: str = "venue",
    switch_at: datetime = ROLLOUT_AT,
    home: str | None = None,
) -> DataFrame:
    """Add an optional string field to the trade schema while the topic is in use.

    Frames received before ``switch_at`` are published with the current schema and the rest with
    the new one, which is registered in the workspace's copy of the registry. A single consumer
    then reads the whole topic with the new schema, so the field is null for older messages.
    """
    workspace = resolve_workspace(spark, home)
    versions_df = _read_schema_versions(spark, data_dir)
    topic = FolderTopic(workspace / "topics", TRADE_TOPIC)
    workspace_registry = workspace / "registry"
    quarantine = AppendTable(workspace / "rejected_frames", REJECTED_FRAME).create()

    def publish_frames(
        condition: Column, schema: RecordSchema, checkpoint_name: str
    ) -> None:
        frames_df = stream_dataset(spark, data_dir, "raw_frames").filter(condition)
        producer_job(
            frames_df,
            topic,
            schema,
            quarantine,
            workspace / "checkpoints" / checkpoint_name,
        ).drain()

    is_before_switch = F.col("received_at") < switch_at
    publish_frames(
        is_before_switch, registry.get_latest_schema(versions_df, TRADE_TOPIC), "before"
    )
    versions_df.write.parquet(workspace_registry.uri, mode="ignore")
    schema_text = add_optional_string_field(
        registry.get_latest_schema_text(versions_df, TRADE_TOPIC), field
    )
    publish_frames(
        ~is_before_switch,
        register_schema(workspace_registry, TRADE_TOPIC, schema_text),
        "after",
    )

    history = registry.get_schema_history(
        registry.read_registry(spark, workspace_registry.uri), TRADE_TOPIC
    )
    trade_columns = "symbol", "price_text", "quantity_text", "trade_time_ms", field
    records_df = messages.resolve_messages(topic.subscribe(), history).select(
        F.col("log_offset").alias("frame_id"),
        "writer_schema_id",
        _value_hex(),
        *trade_columns,
    )
    sink = AppendTable(workspace / "consumed", records_df.schema).create()
    StreamJob(
        records_df, sink.append, workspace / "checkpoints" / "consumer", "append"
    ).drain()
    return sink.read()


def margin_spot_premium(
    spark: SparkSession,
    data_dir: str,
    margin: str = MIXED_TOPIC,
    spot: str = TRADE_TOPIC,
) -> DataFrame:
    """Compute each margin trade's premium over its symbol's spot price as of the trade time.

    A large premium over a recent spot price indicates a discrepancy between the topics; over a
    stale price, it may only reflect low spot activity. Use ``spot_age_ms`` to distinguish the two.
    """
    return compute_spot_premiums(
        *(schema_evolution_read(spark, data_dir, topic) for topic in (margin, spot))
    )


def wire_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wire-format headers, which consumers skip, against the schema registry.

    Returns one row per topic and distinct header. Any status other than ``ok`` indicates a
    producer that is not using the topic's registered schemas.
    """
    return topic_audit.audit_headers(
        _read_topic_messages(spark, data_dir), _read_schema_versions(spark, data_dir)
    )


def schema_latest_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each topic that use its latest schema.

    The time of the last message not using it shows when support for older versions can be dropped.
    """
    return topic_audit.summarize_schema_adoption(
        _read_topic_messages(spark, data_dir), _read_schema_versions(spark, data_dir)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition.

    The consumer silently skips missing offsets, so this audit exposes the data loss. The append
    times before and after a gap bound the bars that may be incomplete.
    """
    return topic_audit.find_offset_gaps(_read_topic_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize partition load, key skew and keys that span multiple partitions.

    Returns one row per partition. A hot key can explain consumer lag, and a key split across
    partitions loses its ordering guarantee.
    """
    return topic_audit.summarize_partition_load(_read_topic_messages(spark, data_dir))


def topic_key_audit(
    spark: SparkSession, data_dir: str, topic: str = TRADE_TOPIC
) -> DataFrame:
    """Count each partition's messages by whether the key matches the record's symbol."""
    return topic_audit.audit_message_keys(
        _read_captured_topic(spark, data_dir, topic), _newest(spark, data_dir, topic)
    )


def schema_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered schema for each topic that has messages."""
    topics_df = _read_topic_messages(spark, data_dir).select("topic").distinct()
    return topics_df.join(
        registry.get_latest_versions(_read_schema_versions(spark, data_dir)),
        "topic",
        "left",
    )


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived trade as an Avro message value, or null if any field is missing."""
    schema = registry.build_trade_schema(WRITE_SCHEMA_ID)
    encoded_df = messages.encode_trades(read_trade_records(spark, data_dir), schema)
    return encoded_df.select("arrival_id", _value_hex())


def wire_header_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fetched message into its magic byte, schema ID and body."""
    return messages.split_headers(_read_topic_messages(spark, data_dir)).select(
        "topic",
        *MESSAGE_POSITION,
        "magic_byte",
        "schema_id",
        F.hex("body").alias("body_hex"),
    )


def avro_decode(
    spark: SparkSession, data_dir: str, topic: str = TRADE_TOPIC
) -> DataFrame:
    """Decode each fetched message to JSON with its wire field names, or null if it is corrupt."""
    schema = _newest(spark, data_dir, topic)
    record_struct = F.struct(
        *alias_columns(**get_record_fields(F.col("record"), schema))
    )
    record_json = F.when(F.isnotnull("record"), F.to_json(record_struct)).alias(
        "record_json"
    )
    decoded_df = messages.decode_records(
        _read_captured_topic(spark, data_dir, topic), schema
    )
    return decoded_df.select(*MESSAGE_POSITION, record_json)


def struct_flatten(
    spark: SparkSession, data_dir: str, topic: str = TRADE_TOPIC
) -> DataFrame:
    """Decode each fetched message and flatten its fields into columns."""
    schema = _newest(spark, data_dir, topic)
    decoded_df = messages.decode_messages(
        _read_captured_topic(spark, data_dir, topic), schema
    )
    return decoded_df.drop("message_key", "message_value")


def _publish_archive(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> FolderTopic:
    workspace = resolve_workspace(spark, home)
    topic = FolderTopic(workspace / "topics", TRADE_TOPIC)
    schema = registry.build_trade_schema(WRITE_SCHEMA_ID)
    jobs.republish_trades(read_trade_records(spark, data_dir), schema, topic, workspace)
    return topic


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "topic_messages")


def _read_captured_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return filter_topic_messages(_read_topic_messages(spark, data_dir), topic)


def _read_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "schema_versions")


def _newest(spark: SparkSession, data_dir: str, topic: str) -> RecordSchema:
    return registry.get_latest_schema(_read_schema_versions(spark, data_dir), topic)


def _key_hex() -> Column:
    return F.hex("message_key").alias("key_hex")


def _value_hex() -> Column:
    return F.hex("message_value").alias("value_hex")
