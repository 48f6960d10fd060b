from datetime import UTC, date, datetime
from math import inf, nan

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import to_dataframe
from tickloom.functions import numbers, swing, times, wire
from tickloom.session import temporary_settings


def assert_maps_values(spark, column_fn, data_type: str, expected: dict) -> None:
    df = to_dataframe(spark, f"value {data_type}", [(value,) for value in expected])
    assert_same_rows(df.select("value", column_fn("value")), expected.items())


def test_parse_amount_accepts_only_decimals_nan_and_infinity(spark):
    decimals = {
        "1.5": 1.5,
        " 2 ": 2.0,
        "-3e2": -300.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e999": inf,
    }
    non_finite = {"NaN": nan, "Infinity": inf, "-Infinity": -inf}
    invalid = dict.fromkeys(
        [None, "", " ", "abc", "1,5", "1 2", "1d", "2f", "0x1p3", "inf", "1e"]
    )
    assert_maps_values(
        spark, numbers.parse_amount, "string", decimals | non_finite | invalid
    )


def test_truncate_to_long_preserves_integer_precision(spark):
    valid = {
        "12.7": 12,
        "-12.7": -12,
        " 5 ": 5,
        ".9": 0,
        "1.7e3": 1700,
        "1e-999": 0,
        "0e999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = dict.fromkeys(
        [None, "", "soon", "NaN", "9223372036854775808", "1e19", "1e999"]
    )
    assert_maps_values(spark, numbers.truncate_to_long, "string", valid | invalid)


def test_format_decimal_rounds_half_up(spark):
    expected = {
        0.0625: "0.063",
        1.0005: "1.001",
        1e9: "1000000000.000",
        -inf: "-Infinity",
        None: None,
    }
    assert_maps_values(
        spark, lambda value: numbers.format_decimal(value, 3), "double", expected
    )


def test_swing_at_threshold_is_red_but_not_anomalous(spark):
    assert_maps_values(
        spark, swing.is_anomalous, "double", {1.5: False, 1.6: True, None: False}
    )
    assert_maps_values(
        spark, swing.swing_band, "double", {1.5: "red", 1.4: "green", None: "none"}
    )


def test_from_epoch_ms_returns_null_when_out_of_range(spark):
    max_timestamp = datetime(2099, 12, 31, 23, 59, 59, 999_000, UTC)
    invalid = dict.fromkeys([-1, 4_102_444_800_000, 2**63 - 1, None])
    valid = {0: times.EPOCH, 4_102_444_799_999: max_timestamp}
    assert_maps_values(spark, times.from_epoch_ms, "long", valid | invalid)


def test_time_functions_ignore_session_time_zone(spark):
    timestamp = datetime(2024, 1, 1, 23, 50, tzinfo=UTC)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_maps_values(
            spark, times.utc_date, "timestamp", {timestamp: date(2024, 1, 1)}
        )
        assert_maps_values(
            spark, times.utc_text, "timestamp", {timestamp: "2024-01-01 23:50:00"}
        )
        expected = {timestamp: timestamp.replace(minute=0)}
        assert_maps_values(
            spark,
            lambda time: times.floor_time(time, times.HOUR),
            "timestamp",
            expected,
        )


def test_header_fields_are_unsigned_and_require_five_bytes(spark):
    too_short = dict.fromkeys([None, b"", b"\0\0\0\7"])
    assert_maps_values(
        spark, wire.magic_byte, "binary", {b"\xff\0\0\0\7": 255} | too_short
    )
    assert_maps_values(
        spark,
        wire.header_schema_id,
        "binary",
        {b"\0\xff\xff\xff\xff": 2**32 - 1} | too_short,
    )
    with_header = {b"body": b"\0\0\0\1\x2cbody"}
    assert_maps_values(
        spark, lambda body: wire.add_header(F.col(body), 300), "binary", with_header
    )
