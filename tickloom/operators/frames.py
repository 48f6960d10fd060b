"""Parse raw JSON frames and validate them against the trade contract.

Frames are parsed as variants, the only JSON representation in Spark that enforces strict syntax,
preserves key case, and distinguishes null from missing and numbers from quoted numbers. For
duplicate keys, the last value is kept. Spark exposes that only as a session-level setting, which
these operators enable.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of, evaluate_once, let, alias_columns, record
from tickloom.functions.numbers import truncate_to_long
from tickloom.functions.plain_frames import normalize_frame_layout, parse_plain_trade
from tickloom.schemas import ENVELOPE_KEY, FRAME, TEXT_FIELDS, TIME_FIELDS, TRADE_FIELDS

ACCEPTED = "accepted"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"
VALIDATION_STATUSES = (ACCEPTED, NOT_OBJECT, MISSING_FIELD, BAD_TIME)

NULL_TEXT = "None"

_JSON_OBJECT_TYPE = "map<string, variant>"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``members``, the frame parsed as a map; null unless the entire text is one JSON object."""
    return _with_parsed(frames, members=_parse_json_object(F.col("frame_text")))


def unwrap_envelopes(frames: DataFrame) -> DataFrame:
    """Add ``payload``: the ``data`` member if that key is present, else the frame itself.

    Only one level is unwrapped. The payload is null if it is not an object.
    """
    members = F.col("members")
    unwrapped = evaluate_once(
        is_wrapped=members[ENVELOPE_KEY].isNotNull(), payload=_extract_payload(members)
    )
    return parse_frames(frames).select(*frames.columns, unwrapped)


def validate_contract(frames: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the six trade columns, which are null unless the frame is accepted.

    Only the two time fields are type-checked. The other four are always coerced to strings.
    """
    validated = _with_parsed(frames, checked=_build_validation_expr())
    return validated.select(*frames.columns, "checked.verdict", "checked.trade.*")


def with_string_fields(frames: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add payload fields under the given column names. Non-string JSON values become null."""
    if not columns:
        return frames

    def extract_strings(payload: Column) -> Column:
        members = {column: payload[name] for name, column in columns.items()}
        return record(
            **{column: _string_or_null(value) for column, value in members.items()}
        )

    # A key must appear either literally or escaped, so skip parsing frames that contain neither.
    text = F.col("frame_text")
    may_have_key = F.greatest(
        text.contains("\\"), *(text.contains(name) for name in columns)
    )
    fields = F.when(
        may_have_key,
        let(let(_parse_json_object(text), _extract_payload), extract_strings),
    )
    return _with_parsed(frames, found=fields).select(*frames.columns, "found.*")


def select_accepted_trades(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return accepted frames as trades, using the frame ID as the arrival order."""
    return validated.filter(F.col("verdict") == ACCEPTED).select(
        *alias_columns(arrival_id="frame_id"),
        "received_at",
        *TRADE_FIELDS.values(),
        *extra_columns
    )


def rejected_frames(validated: DataFrame) -> DataFrame:
    """Return frames that failed validation, with their raw text and the rejection ``reason``."""
    return validated.filter(F.col("verdict") != ACCEPTED).select(
        *FRAME.names, F.col("verdict").alias("reason")
    )


def drop_accepted_text(validated: DataFrame) -> DataFrame:
    """Null out the text of accepted frames to reduce cache size; only quarantined frames need it."""
    text = F.when(F.col("verdict") != ACCEPTED, F.col("frame_text"))
    return validated.withColumn("frame_text", text)


def profile_schema_drift(frames: DataFrame) -> DataFrame:
    """Return the frame count and first and last seen times for each payload key and JSON type.

    Frames are grouped by normalized layout first, so each layout is parsed only once.
    """
    agg_exprs = alias_columns(
        frame_count=F.sum("frame_count"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_seen"),
    )
    frame_stats = alias_columns(
        frame_count=F.lit(1), first_seen="received_at", last_seen="received_at"
    )
    layouts = (
        frames.select(
            normalize_frame_layout("frame_text").alias("frame_text"), *frame_stats
        )
        .groupBy("frame_text")
        .agg(*agg_exprs)
    )
    field_name = F.col("field_name")
    json_type = F.col("json_type")
    in_contract = (field_name.isin(*TEXT_FIELDS) & (json_type == "string")) | (
        field_name.isin(*TIME_FIELDS) & (json_type == "number")
    )
    return (
        unwrap_envelopes(layouts)
        .select("*", F.explode("payload").alias("field_name", "value"))
        .groupBy(
            field_name, let(F.schema_of_variant("value"), _json_type).alias("json_type")
        )
        .agg(*agg_exprs)
        .withColumn("in_contract", in_contract)
    )


def _with_parsed(frames: DataFrame, **exprs: Column) -> DataFrame:
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return frames.select("*", evaluate_once(**exprs))


@cache
def _build_validation_expr() -> Column:
    """Build the validation expression. Cached because it is large and each node is a JVM call."""
    text = F.col("frame_text")

    def accept_or_parse(plain_trade: Column) -> Column:
        accepted = record(verdict=F.lit(ACCEPTED), trade=plain_trade)
        parsed = let(let(_parse_json_object(text), _extract_payload), _validate_payload)
        return F.when(plain_trade.isNotNull(), accepted).otherwise(parsed)

    return let(parse_plain_trade(text), accept_or_parse)


def _parse_json_object(text: Column) -> Column:
    # The parser stops after one value and ignores trailing text. To detect it, wrap the frame in an
    # array with its checksum, which is the second element only if nothing else comes between them.
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def verify_and_unwrap(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "long") == checksum
        return F.when(
            checksum_matches, F.try_variant_get(pair, "$[0]", _JSON_OBJECT_TYPE)
        )

    return let(F.try_parse_json(wrapped), verify_and_unwrap)


def _extract_payload(members: Column) -> Column:
    inner = members[ENVELOPE_KEY]
    return F.when(inner.isNull(), members).otherwise(inner.try_cast(_JSON_OBJECT_TYPE))


def _validate_payload(payload: Column) -> Column:
    coerced = {
        column: (_as_time if name in TIME_FIELDS else _as_text)(payload[name])
        for name, column in TRADE_FIELDS.items()
    }
    has_all_fields = all_of(payload[name].isNotNull() for name in TRADE_FIELDS)

    def build_result(trade: Column) -> Column:
        has_valid_times = all_of(
            trade[TRADE_FIELDS[name]].isNotNull() for name in TIME_FIELDS
        )
        status = (
            F.when(payload.isNull(), NOT_OBJECT)
            .when(~has_all_fields, MISSING_FIELD)
            .when(~has_valid_times, BAD_TIME)
            .otherwise(ACCEPTED)
        )
        return record(
            verdict=status, trade=F.when(has_all_fields & has_valid_times, trade)
        )

    return let(record(**coerced), build_result)


def _as_text(value: Column) -> Column:
    # Cast via double so that an unquoted 2.50 becomes "2.5" and 100.0 keeps its ".0".
    is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
    text = F.when(is_decimal, value.try_cast("double").cast("string"))
    return F.coalesce(text, value.try_cast("string"), F.lit(NULL_TEXT))


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _as_time(value: Column) -> Column:
    is_integer = F.schema_of_variant(value) == "BIGINT"
    return F.when(is_integer, value.try_cast("long")).otherwise(
        let(value.try_cast("string"), truncate_to_long)
    )


def _json_type(sql_type: Column) -> Column:
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
