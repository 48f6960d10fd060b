"""Raw frame ingestion into the trade topic: the full producer, plus a plan for each of its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.wire import symbol_key
from tickloom.jobs.frames import route_frames
from tickloom.operators import frames
from tickloom.plans.inputs import resolve_workspace
from tickloom.schemas import REJECTED_FRAME
from tickloom.sources.datasets import read_dataset, stream_dataset
from tickloom.sources.registry import build_trade_schema
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import TRADE_TOPIC, FolderTopic
from tickloom.streaming.producer import producer_job

WRITE_SCHEMA_ID = 7


def ingest_frames_to_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = TRADE_TOPIC,
    schema_id: int = WRITE_SCHEMA_ID,
    home: str | None = None,
) -> DataFrame:
    """Stream raw frames through the producer and return the messages written to the topic.

    Returns one row per accepted frame, including its serialized bytes. Rejected frames are
    quarantined with a reason instead of failing the stream. Both counts are logged per batch.
    """
    workspace = resolve_workspace(spark, home)
    sink = FolderTopic(workspace / "topics", topic)
    quarantine = AppendTable(workspace / "rejected_frames", REJECTED_FRAME).create()
    stream = stream_dataset(spark, data_dir, "raw_frames")
    producer_job(
        stream,
        sink,
        build_trade_schema(schema_id),
        quarantine,
        workspace / "checkpoint",
    ).drain()
    return sink.read().select(
        *alias_columns(
            frame_id="log_offset",
            message_key=F.col("message_key").cast("string"),
            partition_id="partition_id",
            value_hex=F.hex("message_value"),
        )
    )


def frame_contract_validate(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Route raw frames to a trade table or quarantine, and return each frame's validation result.

    This is the batch counterpart of the producer, used to diagnose rejections. A rerun with the
    same ``home`` adds only unprocessed frames.
    """
    return route_frames(
        _read_raw_frames(spark, data_dir), resolve_workspace(spark, home)
    ).verdicts()


def frame_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's payload fields, their JSON types and when each was first seen.

    Returns one row per payload key and type. A recently introduced combination outside the
    contract indicates schema drift, often before any frames are rejected.
    """
    return frames.profile_schema_drift(_read_raw_frames(spark, data_dir))


def frame_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each frame is a well-formed JSON object."""
    parsed = frames.parse_frames(_read_raw_frames(spark, data_dir))
    return parsed.select("frame_id", F.isnotnull("members").alias("is_object"))


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's payload keys and whether it was wrapped in an envelope."""
    payload_keys = F.array_join(F.sort_array(F.map_keys("payload")), ",").alias(
        "payload_keys"
    )
    return frames.unwrap_envelopes(_read_raw_frames(spark, data_dir)).select(
        "frame_id", "is_wrapped", payload_keys
    )


def trade_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted frames to six-field trade records."""
    return frames.select_accepted_trades(
        frames.validate_contract(_read_raw_frames(spark, data_dir))
    )


def contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected frames with their raw text and rejection reason."""
    return frames.rejected_frames(
        frames.validate_contract(_read_raw_frames(spark, data_dir))
    )


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hex-encoded message key for each archived trade."""
    key_hex = F.hex(symbol_key("symbol")).alias("key_hex")
    return read_dataset(spark, data_dir, "trades").select("arrival_id", key_hex)


def _read_raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_frames")
