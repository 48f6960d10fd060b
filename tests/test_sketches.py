"""Compare sketch estimates with exact results, using enough rows to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.comparison import table_to_rows
from tests.rows import (
    START,
    START_MS,
    minute,
    trade,
    make_invalid_trades,
    write_datasets,
)
from tickloom.plans import feed


@pytest.fixture(scope="module")
def trades():
    rng, rows = random.Random(11), []
    for _ in range(40_000):
        rare_symbol = f"R{rng.randrange(9000)}"
        symbol = rng.choices(
            ["HOT", "", "EDGE", "LIGHT", rare_symbol], [33, 2.6, 1.8, 1, 61.6]
        )[0]
        second = rng.randrange(7000)
        received_at = START + timedelta(seconds=second + rng.randrange(200_000) / 1000)
        rows.append(
            trade(symbol, second, 1, rng.paretovariate(1), received_at=received_at)
        )
    return rows


@pytest.fixture
def with_trades(tmp_path, trades):
    return lambda *extra_trades: write_datasets(
        tmp_path, trades=[*trades, *extra_trades]
    )


def group_values_by_key(trades, key_fn, value_fn) -> dict:
    groups = defaultdict(list)
    for row in trades:
        groups[key_fn(row)].append(value_fn(row))
    return groups


def is_within_rank_error(estimate, values, quantile: float, rank_error: float) -> bool:
    values, tolerance = sorted(values), rank_error * len(values) + 1
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_latency_quantiles(spark, trades, with_trades):
    def get_latency_ms(row: dict) -> int:
        received_ms = START_MS + (row["received_at"] - START) // timedelta(
            milliseconds=1
        )
        return received_ms - row["trade_time_ms"]

    early_trade = trade(None, 500, None, received_at=START)
    latencies = group_values_by_key(
        [*trades, early_trade],
        lambda row: f"{row['received_at']:%Y-%m-%d %H}",
        get_latency_ms,
    )
    latencies["all"] = sum(latencies.values(), [])
    data_dir = with_trades(early_trade, trade("A", 0, 1, trade_time_ms=-1))
    rows = table_to_rows(feed.approx_feed_latency(spark, data_dir))
    assert {row[:3] for row in rows} == {
        (p, len(ms), max(ms)) for p, ms in latencies.items()
    }
    for period, _, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert is_within_rank_error(estimate, latencies[period], quantile, 0.001)


def test_large_trade_thresholds(spark, trades, with_trades, either_size):
    sizes = group_values_by_key(
        trades, lambda row: row["symbol"], lambda row: float(row["quantity_text"])
    )
    data_dir = with_trades(*make_invalid_trades("HOT"))
    rows = table_to_rows(feed.approx_large_trade_thresholds(spark, data_dir))
    assert {row[:3] for row in rows} == {
        (s, len(values), max(values)) for s, values in sizes.items()
    }
    for symbol, _, _, median, threshold, large_trade_count in rows:
        assert is_within_rank_error(median, sizes[symbol], 0.5, 0.002)
        assert is_within_rank_error(threshold, sizes[symbol], 0.99, 0.002)
        assert large_trade_count == sum(size > threshold for size in sizes[symbol])


def test_active_symbols(spark, trades, with_trades):
    isolated_trade = trade("", 90_000, "abc")
    windows = defaultdict(list)
    for row in [*trades, isolated_trade]:
        for size in (15, 60, 1440):
            start = (row["trade_time_ms"] - START_MS) // 60_000 // size * size
            windows[size, minute(start)].append(row["symbol"])
    rows = table_to_rows(
        feed.approx_active_symbols(
            spark, with_trades(isolated_trade, trade(None, 0, 1))
        )
    )
    assert {row[:3] for row in rows} == {
        (*key, len(symbols)) for key, symbols in windows.items()
    }
    for size, start, _, estimate in rows:
        assert estimate == pytest.approx(len(set(windows[size, start])), rel=0.05)


def test_heavy_hitter_symbols(spark, trades, with_trades):
    symbols_by_hour = group_values_by_key(
        trades, lambda row: row["received_at"].hour, lambda row: row["symbol"]
    )
    rows = table_to_rows(
        feed.approx_heavy_symbols(spark, with_trades(*[trade(None, 0, 1)] * 5000))
    )
    for hour, symbols in symbols_by_hour.items():
        counts, total = Counter(symbols), len(symbols)
        reported = {row[1]: row[2:] for row in rows if row[0].hour == hour}
        assert reported.keys() >= {
            symbol for symbol in counts if counts[symbol] >= 0.02 * total
        }
        for symbol, (hourly_total, estimate) in reported.items():
            assert hourly_total == total and counts[symbol] >= 0.015 * total
            assert abs(estimate - counts[symbol]) <= 0.005 * total
