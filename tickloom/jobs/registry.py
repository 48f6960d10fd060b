"""Register a new version of a topic's value schema."""

from pyspark.sql import functions as F

from tickloom.functions.record_schema import RecordSchema
from tickloom.schemas import SCHEMA_VERSION
from tickloom.sources.registry import VALUE_SUFFIX, read_registry
from tickloom.sources.storage import Location


def register_schema(registry: Location, topic: str, schema_text: str) -> RecordSchema:
    """Register an Avro schema as the topic's latest version, unless it already is, and return it.

    Consumers read all messages with the latest schema, so it must be backward compatible with every
    earlier version: added fields need a default, and field types cannot change.
    """
    registry.make_folder()
    versions = read_registry(registry.spark, registry.uri)
    subject = topic + VALUE_SUFFIX
    existing_id, max_id = versions.agg(
        F.min(F.when(F.col("schema_text") == schema_text, F.col("schema_id"))),
        F.max("schema_id"),
    ).first()
    schema = RecordSchema.parse(
        (max_id or 0) + 1 if existing_id is None else existing_id, schema_text
    )

    rows = versions.filter(F.col("subject") == subject).orderBy("version_no").collect()
    history = [RecordSchema.parse(row.schema_id, row.schema_text) for row in rows]
    if history and history[-1].fields == schema.fields:
        return history[-1]
    for previous in history:
        if not schema.can_read(previous):
            raise ValueError(
                f"the new schema cannot read messages of schema {previous.schema_id}"
            )

    version_row = (
        subject,
        rows[-1].version_no + 1 if rows else 1,
        schema.schema_id,
        schema_text,
    )
    version_df = registry.spark.createDataFrame(
        [version_row], SCHEMA_VERSION
    ).repartition(1)
    version_df.write.parquet(registry.uri, mode="append")
    return schema
