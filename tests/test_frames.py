"""Frame validation and ingestion tests. Frames are synthetic; many are deliberately malformed."""

import json
import random
import re
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, table_to_rows
from tests.rows import (
    START_MS,
    StreamInputDirectory,
    to_dataframe,
    frame,
    make_trade_frame,
    encode_wire_value,
    write_datasets,
)
from tickloom.operators.frames import validate_contract, profile_schema_drift
from tickloom.plans.ingest import ingest_frames_to_topic
from tickloom.schemas import FRAME, REJECTED_FRAME
from tickloom.sources.registry import build_trade_schema
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.producer import FRAME_COUNTS_OBSERVATION, producer_job

BASE_FRAME = (
    '{"e":"trade","E":1704067200001,"s":"AAA","p":"100.00","q":"1.5","T":1704067200000}'
)
NULL_TRADE_FIELDS = (None,) * 6


def with_extra_members(members: str) -> str:
    return f"{BASE_FRAME[:-1]},{members}}}"


EXPECTED_VERDICTS = {
    BASE_FRAME: "accepted",
    f'{{"stream":"aaa","data":{BASE_FRAME}}}': "accepted",
    f" \n{BASE_FRAME}\t": "accepted",
    with_extra_members('"t":77,"m":true,"deep":{"T":[1]}'): "accepted",
    with_extra_members('"e":"other","p":2.50,"q":7'): "accepted",
    with_extra_members('"p":null,"s":"\\u00e9\\n\\"","q":""'): "accepted",
    with_extra_members('"T":"1704067200000","E":12.7'): "accepted",
    with_extra_members('"T":1.7e12'): "accepted",
    with_extra_members('"T":null'): "bad_time",
    with_extra_members('"T":"soon"'): "bad_time",
    with_extra_members('"T":true'): "bad_time",
    with_extra_members('"E":9223372036854775808'): "bad_time",
    BASE_FRAME.replace('"T"', '"t"'): "missing_field",
    '{"result":null,"id":1}': "missing_field",
    f'{{"data":{{"data":{BASE_FRAME}}}}}': "missing_field",
    with_extra_members('"data":null'): "not_object",
    json.dumps({"data": BASE_FRAME}): "not_object",
    BASE_FRAME + BASE_FRAME: "not_object",
    f"{BASE_FRAME},1]": "not_object",
    BASE_FRAME.replace('"', "'"): "not_object",
    **dict.fromkeys([None, "", "[1]", "{x", "7", BASE_FRAME[:-1]], "not_object"),
}


def validate_in_python(text: str | None) -> tuple:
    def parse_time(value: object) -> int | None:
        is_number = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value)
        )
        fits_in_long = is_number and -(2**63) - 1 < Decimal(value) < 2**63
        return int(Decimal(value)) if fits_in_long else None

    def to_string(value: object) -> str:
        return str(float(value) if isinstance(value, Decimal) else value)

    try:
        payload = json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        payload = None
    if isinstance(payload, dict) and "data" in payload:
        payload = payload["data"]
    if not isinstance(payload, dict):
        return "not_object", *NULL_TRADE_FIELDS
    if not payload.keys() >= set("eEspqT"):
        return "missing_field", *NULL_TRADE_FIELDS
    fields = [
        (parse_time if key in "ET" else to_string)(payload[key]) for key in "eEspqT"
    ]
    return ("bad_time", *NULL_TRADE_FIELDS) if None in fields else ("accepted", *fields)


def validate_in_spark(spark, texts):
    validated_df = validate_contract(
        to_dataframe(spark, FRAME, [frame(text) for text in texts])
    )
    return validated_df.drop("frame_id", "received_at")


def test_each_frame_type_gets_expected_verdict(spark):
    validated_rows = table_to_rows(validate_in_spark(spark, EXPECTED_VERDICTS))
    assert {row[0]: row[1] for row in validated_rows} == EXPECTED_VERDICTS
    assert_same_rows(
        validated_rows,
        [(text, *validate_in_python(text)) for text in EXPECTED_VERDICTS],
    )


def test_fuzzed_frame_validation_matches_strict_parser(spark):
    rng, texts = random.Random(3), set()
    while len(texts) < 3000:
        text = rng.choice(
            [
                BASE_FRAME,
                f'{{"stream":"a","data":{with_extra_members('"t":5,"m":false')}}}',
            ]
        )
        position = rng.randrange(len(text))
        replacement = rng.choice([*'{}[]",: \\0-.Tx\n', ""])
        texts.add(text[:position] + replacement + text[position + rng.randrange(2) :])
    assert_same_rows(
        validate_in_spark(spark, texts), [(t, *validate_in_python(t)) for t in texts]
    )


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    frames_df = to_dataframe(
        spark,
        FRAME,
        [frame(t) for t in (BASE_FRAME, BASE_FRAME, with_extra_members('"p":1'), "{")],
    )
    price_drift_df = profile_schema_drift(frames_df).filter("field_name = 'p'")
    expected = [("string", 2, True), ("number", 1, False)]
    assert_same_rows(
        price_drift_df.select("json_type", "frame_count", "in_contract"), expected
    )


def test_accepted_frames_are_published_with_exact_encoding(spark, tmp_path):
    frames = [frame(text) for text in [*EXPECTED_VERDICTS, BASE_FRAME]]
    topic_df = ingest_frames_to_topic(
        spark, write_datasets(tmp_path, raw_frames=frames)
    )
    validated_rows = [
        (row["frame_id"], *validate_in_python(row["frame_text"])) for row in frames
    ]
    assert_same_rows(
        topic_df.drop("partition_id"),
        [
            (frame_id, record[2], encode_wire_value(7, record).hex().upper())
            for frame_id, verdict, *record in validated_rows
            if verdict == "accepted"
        ],
    )


def test_producer_delivers_exactly_once_across_restarts(spark, tmp_path, home):
    inbox = StreamInputDirectory(spark, tmp_path / "frames", FRAME)
    topic = FolderTopic(home, "trades")
    quarantine = AppendTable(home / "rejected", REJECTED_FRAME).create()
    job = producer_job(
        inbox.stream(), topic, build_trade_schema(7), quarantine, home / "checkpoint"
    )

    inbox.send(make_trade_frame("A", 0, 1), make_trade_frame("A", 0, 1), frame("{"))
    counts = job.drain().lastProgress.observedMetrics[FRAME_COUNTS_OBSERVATION]
    inbox.send(make_trade_frame("A", 0, 2), frame("{}"))
    job.drain()

    assert counts.asDict() == {"accepted": 2, "rejected": 1}
    expected = [
        (encode_wire_value(7, ["trade", START_MS + 1, "A", p, "1", START_MS]),)
        for p in "112"
    ]
    assert_same_rows(topic.read().select("message_value"), expected)
    rejected_df = quarantine.read().select("frame_text", "reason")
    assert_same_rows(rejected_df, [("{", "not_object"), ("{}", "missing_field")])


def test_producer_requires_topic_and_schema(inbox, home):
    with pytest.raises(ValueError):
        FolderTopic(home, "")
    with pytest.raises(ValueError):
        producer_job(inbox.stream(), FolderTopic(home, "trades"), None, None, home)
