"""Column expressions for encoding and decoding Avro records.

Spark's native ``to_avro`` and ``from_avro`` are used if the optional spark-avro jar is loaded.
The fallback is Arrow UDFs backed by :mod:`tickloom.functions.avro_batches`, which is several
times faster than parsing varints with SQL expressions.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro

from tickloom.functions.avro_batches import read_records, write_records
from tickloom.functions.batches import is_first_occurrence
from tickloom.functions.columns import all_of, let, record
from tickloom.functions.record_schema import RecordSchema

_SPARK_AVRO_CLASS = "org/apache/spark/sql/avro/AvroDataToCatalyst.class"


def has_spark_avro() -> bool:
    loader = SparkSession.active()._jvm.Thread.currentThread().getContextClassLoader()
    return loader.getResource(_SPARK_AVRO_CLASS) is not None


def encode_record(values: Mapping[str, Column], schema: RecordSchema) -> Column:
    """Encode columns keyed by field name as Avro binary, or return null if a required one is null.

    Omitted fields use their schema defaults.
    """
    slot_values = {}
    for slot, field in schema.slots.items():
        if field.name not in values and not field.has_default:
            raise ValueError(f"field {field.name} has neither a value nor a default")
        slot_values[slot] = values.get(field.name, F.lit(field.default)).cast(
            field.type
        )
    struct_col = record(**slot_values)
    if has_spark_avro():
        return F.when(
            _has_required_fields(struct_col, schema),
            to_avro(struct_col, schema.slot_text()),
        )

    @F.arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        return write_records(records, schema)

    return encode(struct_col)


def decode_record(
    body: Column, schema: RecordSchema, identity: Sequence[str] = ()
) -> Column:
    """Decode an Avro body into a struct for :func:`get_record_fields`, or null if it is corrupt.

    Trailing bytes after the last field are ignored.
    """
    return resolve_record(body, F.lit(schema.schema_id), [schema], schema, identity)


def resolve_record(
    body: Column,
    writer_id: Column,
    writers: Sequence[RecordSchema],
    reader: RecordSchema,
    identity: Sequence[str] = (),
) -> Column:
    """Decode each body with its writer schema and resolve it to the reader schema in one pass.

    Return null if the writer schema is unknown or incompatible, or if the body is corrupt. Callers
    that deduplicate downstream can pass their key columns as ``identity``. Duplicates within an
    Arrow batch then also decode to null, which keeps heavily repeated messages out of the shuffle.
    """
    compatible = {
        writer.schema_id: writer for writer in writers if reader.can_read(writer)
    }
    if has_spark_avro():
        decoded_by_id = {
            n: _decode_in_spark(body, writer, reader)
            for n, writer in compatible.items()
        }
        return F.coalesce(
            *(F.when(writer_id == n, decoded) for n, decoded in decoded_by_id.items())
        )

    @F.arrow_udf(
        ", ".join(f"{slot} {field.type}" for slot, field in reader.slots.items())
    )
    def decode(
        bodies: pa.Array, writer_ids: pa.Array, *dedup_keys: pa.Array
    ) -> pa.Array:
        ids = writer_ids.fill_null(-1).to_numpy()
        if dedup_keys:
            ids = np.where(is_first_occurrence(*dedup_keys), ids, -1)
        indices = [np.flatnonzero(~np.isin(ids, list(compatible)))]
        records = [read_records(pa.nulls(len(indices[0]), pa.binary()), reader, reader)]
        for schema_id in compatible.keys() & set(np.unique(ids).tolist()):
            indices.append(np.flatnonzero(ids == schema_id))
            records.append(
                read_records(bodies.take(indices[-1]), compatible[schema_id], reader)
            )
        return pa.concat_arrays(records).take(np.argsort(np.concatenate(indices)))

    return decode(
        body, writer_id.cast("long"), *([F.struct(*identity)] if identity else [])
    )


def get_record_fields(decoded: Column, schema: RecordSchema) -> dict[str, Column]:
    """Return the fields of a decoded record, keyed by case-sensitive field name."""
    return {field.name: decoded[slot] for slot, field in schema.slots.items()}


def _decode_in_spark(
    body: Column, writer: RecordSchema, reader: RecordSchema
) -> Column:
    def project_to_reader_schema(decoded: Column) -> Column:
        writer_columns = get_record_fields(decoded, writer)
        slot_values = {
            slot: writer_columns.get(field.name, F.lit(field.default).cast(field.type))
            for slot, field in reader.slots.items()
        }
        # In PERMISSIVE mode, Spark decodes a corrupt body to a struct whose fields are all null.
        return F.when(_has_required_fields(decoded, writer), record(**slot_values))

    return let(
        from_avro(body, writer.slot_text(), {"mode": "PERMISSIVE"}),
        project_to_reader_schema,
    )


def _has_required_fields(struct_col: Column, schema: RecordSchema) -> Column:
    required = (
        struct_col[slot]
        for slot, field in schema.slots.items()
        if not field.is_optional
    )
    return all_of(map(F.isnotnull, [struct_col, *required]))
