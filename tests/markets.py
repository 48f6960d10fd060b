"""Complete sets of synthetic input tables with deliberately corrupted values."""

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from tests.rows import encode_wire_value
from tickloom.functions.times import EPOCH, MINUTE, to_millis
from tickloom.schemas import BAR, TRADE_FIELDS, TRADE_RECORD
from tickloom.sources.datasets import DATASETS, dataset_uri

Market = dict[str, list]

_BASE_TIME = datetime(2024, 5, 14, 20, 20, tzinfo=UTC)
_SYMBOLS = [
    "A",
    "A",
    "A",
    "B",
    "B",
    "a",
    " A",
    "",
    "é",
    "\uff5e",
    "😀",
    "value A",
    "#",
    "x\\y",
]
_NAMES = [None, "", "Alpha", "alpha", " Alpha ", "Al, pha", "unknown", "null", "😀"]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "x",
    "NaN",
    "Infinity",
    "-Infinity",
    "0",
    "-0.0",
    "-1",
    " 1e2 ",
    "4e-9",
]
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -2.0, 1.5, 0.00005, 1e6]
_EDGE_CASE_TIMES = [None, -1, 0, 59_999, 4_102_444_800_000, -(2**63), 2**63 - 1]


def read_market(data_dir: str) -> Market:
    return {
        name: pq.read_table(dataset_uri(data_dir, name)).to_pylist()
        for name in DATASETS
    }


def make_skewed_market(sample_dir: str) -> Market:
    """Return the sample data with a third of its rows on one hot symbol and random nulls."""
    tables = read_market(sample_dir)
    rng = random.Random(7)
    for row in tables["trades"][::3] + tables["bar_updates"][::3]:
        row["symbol"] = "HOT"
    for row in tables["series_frames"][::3]:
        row["series_label"] = "value HOT"
    nullable_columns = {
        "trades": TRADE_RECORD.names,
        "bar_updates": [name for name in BAR.names[3:] if name != "is_anomaly"],
        "assets": DATASETS["assets"].names,
        "series_frames": ["series_label", "point_time", "point_value"],
        "range_requests": ["range_from", "range_to"],
    }
    for name, columns in nullable_columns.items():
        for row in rng.sample(tables[name], len(tables[name]) // 10):
            row[rng.choice(columns)] = None
    for name in ("assets", "series_frames", "topic_messages"):
        tables[name] += tables[name][:1] * (len(tables[name]) // 2)
    return tables


def make_adversarial_market(seed: int = 1) -> Market:
    """Generate ties and edge cases, with IDs that span the bigint range in no time order."""
    generator = _RandomRowGenerator(seed)
    messages = [
        generator.message(offset) for offset in generator.sample(range(-300, 600), 700)
    ]
    return {
        "trades": [generator.trade(arrival_id) for arrival_id in generator.ids(4000)],
        "raw_frames": [generator.frame(frame_id) for frame_id in generator.ids(400)],
        "topic_messages": messages + generator.choices(messages, k=200),
        "bar_updates": [
            generator.bar_update(write_id) for write_id in generator.ids(2500)
        ],
        "assets": [generator.asset() for _ in range(14)],
        "asset_file_lines": [
            (line_no, generator.asset_line()) for line_no in generator.ids(40)
        ],
        "series_frames": [generator.series_point() for _ in range(600)],
        "range_requests": [
            generator.range_request(request_id) for request_id in generator.ids(200)
        ],
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, default: object, edge_cases: list) -> object:
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def ids(self, count: int) -> list[int]:
        values = [-(2**63), 2**63 - 1, *self.sample(range(-30_000, 30_000), count - 2)]
        return self.sample(values, count)

    def instant(self, minutes: int) -> datetime:
        offset_us = self.choice(
            [0, 0, 1, 1000, 30_000_000, 59_999_999, self.randrange(60_000_000)]
        )
        return (
            _BASE_TIME
            + self.randrange(minutes) * MINUTE
            + timedelta(microseconds=offset_us)
        )

    def record(self, received_at: datetime) -> tuple:
        delay_ms = self.mostly(0, [1, 60_000, 7_200_000, -60_000, -60_001])
        time_ms = self.mostly(
            to_millis(received_at - EPOCH) - delay_ms, _EDGE_CASE_TIMES
        )
        price = self.choice(
            ["100", "101.5", f"{self.uniform(97, 108):.3f}"] * 2 + ["100.0"]
        )
        quantity = self.choice(["1", "2.50", "0.000000015"])
        amounts = (
            self.mostly(amount, _EDGE_CASE_AMOUNTS) for amount in (price, quantity)
        )
        symbol = self.mostly(self.choice(_SYMBOLS), [None])
        return (
            self.mostly("trade", [None, "Trade"]),
            self.mostly(1, [None]),
            symbol,
            *amounts,
            time_ms,
        )

    def trade(self, arrival_id: int) -> tuple:
        sent_at = self.instant(330)
        delay = 2 * MINUTE if sent_at.minute in (7, 8) else timedelta(0)
        return arrival_id, sent_at + delay, *self.record(sent_at)

    def frame(self, frame_id: int) -> tuple:
        received_at = self.instant(20)
        fields = dict(self.sample(list(zip(TRADE_FIELDS, self.record(received_at))), 6))
        payload = self.mostly(
            fields, [{"data": fields}, {**fields, "data": 1}, {"": []}, [fields]]
        )
        return (
            frame_id,
            received_at,
            json.dumps(payload, ensure_ascii=self.random() < 0.5),
        )

    def message(self, offset: int) -> tuple:
        appended_at = self.instant(20)
        fields = [value for value in self.record(appended_at) if value is not None]
        value = encode_wire_value(
            self.mostly(7, [3, 8, 300, 2**32 - 1]), [*fields, "venue"]
        )
        value = self.mostly(
            value, [None, value[: self.randrange(12)], b"\1" + value[1:]]
        )
        topic = self.choice(
            ["spot_trades", "spot_trades", "margin_trades", "Spot_trades", ""]
        )
        key = self.mostly(self.choice(_SYMBOLS).encode(), [None, b"\xff", b"\0"])
        return offset, topic, self.choice([0, -1, 2**40]), appended_at, key, value

    def bar_update(self, write_id: int) -> tuple:
        edge_case_starts = [
            self.instant(50),
            EPOCH - 7 * MINUTE,
            _BASE_TIME + timedelta(days=40_000),
        ]
        start = self.mostly(_BASE_TIME + self.randrange(50) * MINUTE, edge_case_starts)
        typical_values = (
            self.choice([1.0, 2.0, self.lognormvariate(0, 1.2)]) for _ in range(5)
        )
        write_metadata = (
            write_id,
            self.instant(45),
            self.randrange(3),
            self.randrange(9),
        )
        values = [self.mostly(value, _EDGE_CASE_NUMBERS) for value in typical_values]
        key = start, start + MINUTE, self.choice(_SYMBOLS)
        return (
            *write_metadata,
            *key,
            *values,
            self.random() < 0.2,
            *self.choices(_NAMES, k=2),
        )

    def asset(self) -> tuple:
        return self.choice([None, *_SYMBOLS]), *self.choices(_NAMES, k=2)

    def asset_line(self) -> str:
        fields = [
            f'"{f}"' if f == "" or "," in (f or "") else f or "" for f in self.asset()
        ]
        line = ",".join([*fields, "surplus"][: self.randint(1, 4)])
        return self.mostly(line, ["", "  ", "\t", ",,", "symbol,asset_name,category"])

    def series_point(self) -> tuple:
        label = self.mostly(
            f"value {self.choice(_SYMBOLS)}", [None, "Value A", "a\nvalue $1\n"]
        )
        panel = self.choice(["price", "volume", "swing", "Price"])
        point_time = self.mostly(self.instant(2), [None])
        return (
            self.randrange(3),
            panel,
            label,
            point_time,
            self.choice(_EDGE_CASE_NUMBERS),
        )

    def range_request(self, request_id: int) -> tuple:
        edge_case_bounds = [
            None,
            datetime(1700, 1, 1, tzinfo=UTC),
            datetime(9999, 1, 1, tzinfo=UTC),
        ]
        return (
            request_id,
            "overview",
            *(self.mostly(self.instant(55), edge_case_bounds) for _ in range(2)),
        )
