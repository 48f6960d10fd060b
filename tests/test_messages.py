import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.rows import (
    TRADE_FIELD_TYPES,
    to_dataframe,
    schema_text,
    trade,
    encode_wire_value,
    write_datasets,
)
from tickloom.functions import avro
from tickloom.functions.record_schema import RecordSchema, add_optional_string_field
from tickloom.operators import messages
from tickloom.plans.topics import replay_trades_to_topic
from tickloom.schemas import SCHEMA_VERSION, TRADE, TRADE_RECORD
from tickloom.sources.registry import (
    get_latest_schema,
    get_schema_history,
    build_trade_schema,
)

RECORD = ("trade", 1_704_067_200_001, "AAA", "100.00", "1.5", 1_704_067_200_000)
# RECORD encoded with schema ID 7. The payload matches the Apache Avro Java library's output.
EXPECTED_HEX = "00 00000007 0a7472616465 82d08fa59863 06414141 0c3130302e3030 06312e35 80d08fa59863"
LATEST_SCHEMA = RecordSchema.parse(
    9, schema_text({"T": "long", "s": "string", "t": "long"}, t=-1)
)


def make_message_values_df(spark, values):
    return to_dataframe(
        spark, "number int, message_value binary", list(enumerate(values))
    )


def test_trade_encodes_to_expected_bytes(spark):
    encoded_df = messages.encode_trades(
        to_dataframe(spark, TRADE_RECORD, [RECORD]), build_trade_schema(7)
    )
    expected = [(b"AAA", bytes.fromhex(EXPECTED_HEX))]
    assert_same_rows(encoded_df.select("message_key", "message_value"), expected)


def test_edge_case_records_round_trip(spark):
    rng = random.Random(1)
    choices = {
        "string": ["", " a ", "é☃😀", "\0", "x" * 63, "y" * 64, "z" * 20_000],
        "long": [0, -1, 63, 64, -64, -65, 2**31, 2**62, 2**63 - 1, -(2**63)],
    }
    records = [
        tuple(rng.choice(choices[k]) for k in TRADE_FIELD_TYPES.values())
        for _ in range(200)
    ]
    encoded_df = messages.encode_trades(
        to_dataframe(spark, TRADE_RECORD, records), build_trade_schema(7)
    )
    decoded_df = messages.decode_messages(
        encoded_df.select("message_value"), build_trade_schema(7)
    )
    assert_same_rows(
        decoded_df,
        [(encode_wire_value(7, record), False, *record) for record in records],
    )


def test_corrupt_payload_decodes_to_all_null_fields(spark):
    # Deliberately corrupt: every truncation of a message, a negative length, invalid UTF-8, an overlong varint.
    valid = encode_wire_value(7, RECORD)
    corrupt = [None, *(valid[:size] for size in range(len(valid)))]
    corrupt += [
        encode_wire_value(7, (-3, *RECORD[1:])),
        valid.replace(b"AAA", b"\xff\xfe\xfd"),
    ]
    corrupt += [valid[:-6] + b"\xff" * 10 + b"\1"]
    tolerated = [valid + b"trailing", b"\x09\xff\xff\xff\xff" + valid[5:]]
    decoded_df = messages.decode_messages(
        make_message_values_df(spark, corrupt + tolerated), build_trade_schema(7)
    )
    expected = [(value, True, *[None] * 6) for value in corrupt]
    assert_same_rows(
        decoded_df.drop("number"), expected + [(v, False, *RECORD) for v in tolerated]
    )


def test_schema_resolution_matches_fields_by_name(spark):
    retyped_schema = RecordSchema.parse(8, schema_text({"T": "string", "s": "string"}))
    values = [
        encode_wire_value(7, RECORD),
        encode_wire_value(9, (5, "BBB", 77)),
        encode_wire_value(8, ("5", "CCC")),
        encode_wire_value(4, RECORD),
        b"\1" + encode_wire_value(7, RECORD)[1:],
    ]
    history = [build_trade_schema(7), retyped_schema, LATEST_SCHEMA]
    assert_same_rows(
        messages.resolve_messages(make_message_values_df(spark, values), history).drop(
            "message_value"
        ),
        [
            (0, "ok", 7, RECORD[5], "AAA", -1),
            (1, "ok", 9, 5, "BBB", 77),
            (2, "corrupt", None, None, None, None),
            (3, "unknown_schema", None, None, None, None),
            (4, "bad_header", None, None, None, None),
        ],
    )


def test_optional_fields_are_unions_with_null(spark):
    fields = {"s": "string", "venue": ["null", "string"], "t": ["long", "null"]}
    schema = RecordSchema.parse(1, schema_text(fields))
    cases = {
        ("A", None, None): encode_wire_value(1, ("A", 0, 1)),
        ("A", "", -5): encode_wire_value(1, ("A", 1, "", 0, -5)),
    }
    trades_df = to_dataframe(
        spark, "symbol string, venue string, trade_no long", list(cases)
    )
    encoded_df = messages.encode_trades(trades_df, schema).drop("message_key")
    assert_same_rows(encoded_df, [(*record, value) for record, value in cases.items()])
    # The last value is deliberately corrupt: its union branch index is out of range.
    values_df = make_message_values_df(
        spark, [*cases.values(), encode_wire_value(1, ("A", 2, "", 1))]
    )
    decoded_df = messages.decode_messages(values_df, schema).select(*trades_df.columns)
    assert_same_rows(decoded_df, [*cases, (None, None, None)])


def test_schema_evolution_allows_making_field_optional_but_not_required():
    required, optional, absent = (
        RecordSchema.parse(1, schema_text({"s": "string", **venue}))
        for venue in ({"venue": "string"}, {"venue": ["null", "string"]}, {})
    )
    with_default = RecordSchema.parse(
        2, add_optional_string_field(schema_text({"s": "string"}), "venue")
    )
    assert optional.can_read(required) and with_default.can_read(absent)
    assert not required.can_read(optional) and not optional.can_read(absent)


def test_uses_spark_avro_functions_when_available(spark, monkeypatch):
    captured_schemas = []

    # Test stubs that serialize records as JSON instead of Avro.
    def to_avro(record, schema_json):
        captured_schemas.append(schema_json)
        return F.to_json(record).cast("binary")

    def from_avro(payload, schema_json, options):
        captured_schemas.append(schema_json)
        columns = ", ".join(
            f"{f.name} {f.type}" for f in RecordSchema.parse(0, schema_json).fields
        )
        return F.from_json(payload.cast("string"), columns, options)

    stubs = {"has_spark_avro": lambda: True, "to_avro": to_avro, "from_avro": from_avro}
    for name, stub in stubs.items():
        monkeypatch.setattr(avro, name, stub)
    trades_df = to_dataframe(spark, TRADE_RECORD, [RECORD, (None, *RECORD[1:])])
    encoded_df = messages.encode_trades(trades_df, build_trade_schema(7)).select(
        "message_value"
    )
    encoded_df = encoded_df.union(
        make_message_values_df(spark, [encode_wire_value(7, ["junk"])]).drop("number")
    )
    resolved_df = messages.resolve_messages(
        encoded_df, [build_trade_schema(7), LATEST_SCHEMA]
    ).drop("message_value")
    error_rows = [
        (status, None, None, None, None) for status in ("bad_header", "corrupt")
    ]
    assert_same_rows(resolved_df, [("ok", 7, RECORD[5], "AAA", -1), *error_rows])
    parser = getattr(spark._jvm, "org.apache.avro.Schema$Parser")
    assert [
        len(parser().parse(schema_json).getFields()) for schema_json in captured_schemas
    ] == [6, 6, 3]


def test_message_migration_is_idempotent(spark):
    history = [build_trade_schema(7), LATEST_SCHEMA]
    migrated_df = messages.migrate_messages(
        make_message_values_df(spark, [encode_wire_value(7, RECORD) + b"xx"]), history
    )
    remigrated_df = messages.migrate_messages(
        migrated_df.select("message_value"), history
    )
    expected = [(encode_wire_value(9, (RECORD[5], "AAA", -1)),)]
    assert_same_rows(migrated_df.select("message_value"), expected)
    assert_same_rows(remigrated_df.select("message_value"), expected)


def test_latest_schema_uses_highest_version_and_raises_if_missing(spark):
    schema_json = schema_text(TRADE_FIELD_TYPES)
    rows = [
        ("a-value", 5, 3, schema_json),
        ("a-value", 1, 9, '"string"'),
        ("A-value", 8, 4, schema_json),
    ]
    versions_df = to_dataframe(spark, SCHEMA_VERSION, rows)
    assert get_latest_schema(versions_df, "a") == build_trade_schema(3)
    assert get_schema_history(versions_df, "a") == [
        RecordSchema(9, ()),
        build_trade_schema(3),
    ]
    with pytest.raises(LookupError):
        get_latest_schema(versions_df, "b")


@pytest.mark.parametrize(
    "text", ['"string"', schema_text({"p": "double"}), schema_text({})]
)
def test_rejects_unsupported_schemas(text):
    with pytest.raises(ValueError):
        RecordSchema.parse(1, text)


def test_replay_preserves_per_symbol_order_and_partition(spark, tmp_path, either_size):
    complete = [
        trade(symbol, 9 - n, "abc")
        for n in range(9)
        for symbol in ("A", "A", "a", "", "é")
    ]
    incomplete = [trade(None, 0, 1), trade("A", 0, None)]
    data_dir = write_datasets(tmp_path, trades=complete + incomplete)
    replay_trades_to_topic(spark, data_dir, str(tmp_path / "home"))
    topic_df = replay_trades_to_topic(spark, data_dir, str(tmp_path / "home"))

    def make_expected_row(row: dict) -> tuple:
        same_key_rows = [
            other for other in complete if other["symbol"] == row["symbol"]
        ]
        value = (
            encode_wire_value(7, [row[name] for name in TRADE.names[2:]]).hex().upper()
        )
        return row["arrival_id"], row["symbol"], same_key_rows.index(row) + 1, value

    assert_same_rows(topic_df.drop("partition_id"), map(make_expected_row, complete))
    key_partitions = set(table_to_rows(topic_df.select("message_key", "partition_id")))
    assert len(key_partitions) == 4 and {
        partition for _, partition in key_partitions
    } <= {0, 1, 2}
