"""Lookups in the schema registry, a table of (subject, version_no, schema_id, schema_text)."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.record_schema import RecordSchema
from tickloom.schemas import SCHEMA_VERSION, TRADE_FIELDS, TRADE_RECORD

VALUE_SUFFIX = "-value"
TRADE_SCHEMA_TEXT = json.dumps(
    {
        "type": "record",
        "name": "Trade",
        "fields": [
            {"name": name, "type": TRADE_RECORD[column].dataType.typeName()}
            for name, column in TRADE_FIELDS.items()
        ],
    }
)


def read_registry(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(SCHEMA_VERSION).parquet(uri)


def build_trade_schema(schema_id: int) -> RecordSchema:
    """Build the six-field trade schema for a producer with a configured id, without a lookup."""
    return RecordSchema.parse(schema_id, TRADE_SCHEMA_TEXT)


def filter_value_subjects(versions: DataFrame) -> DataFrame:
    """Filter to value subjects and add a ``topic`` column derived from the subject name."""
    subject = F.col("subject")
    topic = F.left(subject, F.length(subject) - len(VALUE_SUFFIX))
    return versions.filter(subject.endswith(VALUE_SUFFIX)).withColumn("topic", topic)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each topic's latest value schema by version number, not by schema id."""
    return (
        filter_value_subjects(versions)
        .groupBy("topic")
        .agg(F.max(F.struct("version_no", "schema_id", "schema_text")).alias("newest"))
        .select("topic", "newest.*")
    )


def get_schema_history(versions: DataFrame, topic: str) -> list[RecordSchema]:
    """Return the topic's value schemas, oldest first. Raises LookupError if there are none.

    An older version that is not a flat record is returned with no fields, so only messages written
    with that version are lost.
    """
    *older_versions, latest_version = _get_registered_schemas(versions, topic)
    return [
        *(_parse_schema_or_empty(*version) for version in older_versions),
        RecordSchema.parse(*latest_version),
    ]


def get_latest_schema(versions: DataFrame, topic: str) -> RecordSchema:
    """Return the topic's latest value schema. Raises LookupError if there is none."""
    return RecordSchema.parse(*_get_registered_schemas(versions, topic)[-1])


def get_latest_schema_text(versions: DataFrame, topic: str) -> str:
    return _get_registered_schemas(versions, topic)[-1][1]


def _parse_schema_or_empty(schema_id: int, schema_text: str) -> RecordSchema:
    try:
        return RecordSchema.parse(schema_id, schema_text)
    except ValueError:
        return RecordSchema(schema_id, ())


def _get_registered_schemas(versions: DataFrame, topic: str) -> list[tuple[int, str]]:
    rows = versions.filter(F.col("subject") == topic + VALUE_SUFFIX).collect()
    if not rows:
        raise LookupError(f"no value schema is registered for topic {topic!r}")
    rows.sort(key=lambda row: row.version_no)
    return [(row.schema_id, row.schema_text) for row in rows]
