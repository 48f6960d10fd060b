"""Compare chunked and partitioned operators with plain Python reference implementations."""

import math
import random
import re
import statistics
from itertools import permutations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import to_dataframe, make_bar, minute, trade, make_invalid_trades
from tickloom.models.swing import compute_sigma_clipped_baselines
from tickloom.operators.correlation import (
    find_top_correlated_peers,
    group_correlated_symbols,
)
from tickloom.operators.dashboard import summarize_ranges
from tickloom.operators.feed_quality import (
    detect_bad_ticks,
    detect_outages,
    detect_stale_symbols,
)
from tickloom.operators.premium import compute_spot_premiums
from tickloom.operators.price_stats import (
    compute_category_indexes,
    compute_max_drawdowns,
    compute_ewma_volatility,
)
from tickloom.operators.swing_bars import build_swing_bars
from tickloom.schemas import ASSET, BAR, RANGE_REQUEST, TRADE
from tickloom.session import temporary_settings


@pytest.mark.parametrize("piece_rows", [3, 37, 100_000])
def test_swing_bars_are_independent_of_chunk_size(spark, piece_rows):
    rng = random.Random(piece_rows)
    trades = []
    expected = []
    for symbol, count, volatility in (
        ("wild", 120, 0.008),
        ("calm", 60, 0.0005),
        ("one", 1, 0),
    ):
        price, open_bar, bar_number = 100.0, [], 1
        for second in range(count):
            price *= 1 + rng.gauss(0, volatility)
            trades.append(trade(symbol, second // 2, price))
            open_bar.append((trades[-1]["trade_time_ms"], price))
            times, prices = zip(*open_bar)
            is_closed = (max(prices) - min(prices)) / min(prices) * 100 > 1.5
            if is_closed or second == count - 1:
                extremes = times[0], times[-1], max(prices), min(prices)
                expected.append((symbol, bar_number, len(prices), *extremes, is_closed))
                open_bar, bar_number = [], bar_number + 1
    trades_df = to_dataframe(spark, TRADE, trades + make_invalid_trades("wild"))
    assert_same_rows(build_swing_bars(trades_df, piece_rows=piece_rows), expected)


def test_ewma_state_carries_across_chunks(spark, either_size):
    rng, decay = random.Random(8), 0.5
    prices = [rng.uniform(90, 110) for _ in range(170)]
    level = prices[0]
    variance = None
    expected = [("A", minute(0), prices[0], None)]
    for step, (previous, price) in enumerate(zip(prices, prices[1:]), start=1):
        squared = math.log(price / previous) ** 2
        level = decay * level + (1 - decay) * price
        variance = (
            squared if variance is None else decay * variance + (1 - decay) * squared
        )
        expected.append(("A", minute(20 * step), level, math.sqrt(variance)))
    rows = [make_bar("A", 20 * step, price) for step, price in enumerate(prices)]
    rows += [make_bar("A", 1, None), make_bar("A", 2, math.nan), make_bar("A", 3, 0.0)]
    assert_same_rows(
        compute_ewma_volatility(to_dataframe(spark, BAR, rows), decay), expected
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark, either_size):
    series = {
        "ties": [10, 9, 10, 5, 7, 5, 10, 5],
        "sinks": [4, 8, 2],
        "rises": [1, 1, 2],
    }
    rows = [
        make_bar(s, i, float(p))
        for s, prices in series.items()
        for i, p in enumerate(prices)
    ]
    assert_same_rows(
        compute_max_drawdowns(to_dataframe(spark, BAR, rows)),
        [
            ("ties", 50.0, minute(0), minute(3), minute(6)),
            ("sinks", 75.0, minute(1), minute(2), None),
            ("rises", 0.0, None, None, None),
        ],
    )


def test_sigma_clipping_matches_iterative_outlier_removal(spark, either_size):
    rng = random.Random(6)
    swings = {
        "heavy": [rng.paretovariate(0.8) for _ in range(400)],
        "stairs": [1.0] * 30 + [10.0**power for power in range(1, 9)],
        "flat": [0.1] * 12,
        "single": [2.0],
    }
    expected = []
    for symbol, values in swings.items():
        inliers, iterations = values, 0
        while len(set(inliers)) > 1:
            cutoff = statistics.mean(inliers) + 3 * statistics.stdev(inliers)
            if max(inliers) <= cutoff:
                break
            inliers, iterations = [
                value for value in inliers if value <= cutoff
            ], iterations + 1
        inlier_stats = len(inliers), statistics.mean(inliers), max(inliers)
        expected.append((symbol, len(values), iterations, *inlier_stats))
    rows = [
        make_bar(symbol, i, price_swing_pct=swing)
        for symbol, values in swings.items()
        for i, swing in enumerate([*values, None, 0.0, math.inf])
    ]
    assert_same_rows(
        compute_sigma_clipped_baselines(to_dataframe(spark, BAR, rows)), expected
    )


@pytest.mark.parametrize("offset", [0, 0.25])
def test_range_summaries_cover_exactly_the_bars_in_range(spark, offset):
    rng = random.Random(9)
    starts = [i + offset for i in rng.sample(range(130), 60)]
    ranges = [
        (rng.randrange(-20, 540) / 4, rng.randrange(-20, 540) / 4) for _ in range(200)
    ]
    ranges += [(starts[0], starts[0]), (-10_000, 10_000)]
    requests = [
        (request_id, "overview", *map(minute, bounds))
        for request_id, bounds in enumerate(ranges)
    ]
    expected = [(-1, 0, None, None)]
    for request_id, (low, high) in enumerate(ranges):
        covered = [minute(start) for start in starts if low <= start <= high]
        bounds = min(covered, default=None), max(covered, default=None)
        expected.append((request_id, len(covered), *bounds))
    summary_df = summarize_ranges(
        to_dataframe(
            spark, RANGE_REQUEST, [*requests, (-1, "overview", None, minute(99))]
        ),
        to_dataframe(spark, BAR, [make_bar("A", start) for start in starts]),
    )
    assert_same_rows(summary_df.drop("anomaly_count", "max_swing"), expected)


def test_outage_detection_distinguishes_delay_from_data_loss(spark):
    trades = [trade("A", second, 1) for second in (0, 60, 7200, 7500)]
    trades += [
        trade(symbol, 4000, 1, received_at=minute(120)) for symbol in ("A", "A", None)
    ]
    assert_same_rows(
        detect_outages(to_dataframe(spark, TRADE, trades)),
        [
            (minute(1), minute(120), 7_140_000, 3, 1),
            (minute(120), minute(125), 300_000, 0, 0),
        ],
    )


def test_bad_tick_detection_distinguishes_outlier_from_sustained_move(
    spark, either_size
):
    prices = (
        [100] * 49
        + [200]
        + [100] * 9
        + [100 + 2 * step for step in range(30)]
        + [160] * 9
    )
    trades = [trade("A", second, price) for second, price in enumerate(prices)]
    trades_df = to_dataframe(
        spark, TRADE, [*trades, trade("A", 999, 1), *make_invalid_trades("A")]
    )
    assert_same_rows(
        detect_bad_ticks(trades_df),
        [(trades[49]["arrival_id"], "A", 200.0, 10, 100.0, 100.0)],
    )


def test_bad_tick_codegen_stays_under_jit_method_size_limit(spark, capsys):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        detect_bad_ticks(to_dataframe(spark, TRADE, [trade("A", 0, 1)])).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_staleness_is_relative_to_per_symbol_trade_interval(spark):
    intervals = {"dropped": 1, "slow": 20, "live": 25}
    trades = [
        trade(symbol, n * interval, 1)
        for symbol, interval in intervals.items()
        for n in range(21)
    ]
    sparse_trades = [trade("once", 0, 1), trade("twice", 0, 1), trade("twice", 2, 1)]
    stale_df = detect_stale_symbols(
        to_dataframe(spark, TRADE, trades + sparse_trades)
    ).drop("last_received")
    expected = [
        ("dropped", 21, 1000.0, 480_000, False),
        ("twice", 2, 2000.0, 498_000, True),
    ]
    assert_same_rows(stale_df, expected)


def test_margin_trades_asof_join_to_latest_spot_trade(spark, either_size):
    def make_trades_df(*rows: tuple):
        trades = [
            trade(*args, partition_id=partition, log_offset=offset)
            for partition, offset, *args in rows
        ]
        return to_dataframe(
            spark, f"partition_id long, log_offset long, {TRADE.toDDL()}", trades
        )

    spot_df = make_trades_df(
        (0, 9, "A", 1, 50), (1, 0, "A", 1, 100), (1, 1, "A", 2, 0), (0, 1, "A", 9, 1)
    )
    margin_df = make_trades_df(
        (0, 1, "A", 0, 7), (0, 2, "A", 1, 101), (0, 3, "A", 3, 90), (0, 4, "B", 5, 1)
    )
    premiums_df = compute_spot_premiums(margin_df, spot_df).select(
        "log_offset", "spot_age_ms", "premium_pct"
    )
    assert_same_rows(
        premiums_df, [(1, None, None), (2, 0, 1.0), (3, 2000, -10.0), (4, None, None)]
    )


def test_category_index_compounds_mean_returns_and_skips_gaps(spark, either_size):
    prices = {
        "A": {0: 1, 1: 8, 2: 4, 5: 1, 6: 3},
        "B": {0: 2, 1: 1, 2: 0},
        "C": {0: 5, 1: 5},
    }
    bars = [
        make_bar(symbol, i, float(p))
        for symbol, series in prices.items()
        for i, p in series.items()
    ]
    assets_df = to_dataframe(spark, ASSET, [("A", None, "Major"), ("B", None, "Major")])
    assert_same_rows(
        compute_category_indexes(to_dataframe(spark, BAR, bars), assets_df),
        [
            ("Major", minute(1), 2, 1, 1, 2.0, 200.0),
            ("Major", minute(2), 1, 0, 1, 0.5, 100.0),
            ("Major", minute(6), 1, 1, 0, 3.0, 300.0),
            ("unknown", minute(1), 1, 0, 0, 1.0, 100.0),
        ],
    )


@pytest.fixture(params=[3, 2048], ids=["many chunks", "one chunk"])
def market(request, spark, monkeypatch):
    """Build return vectors for three correlated groups and two edge cases, with pairwise correlations."""
    monkeypatch.setattr("tickloom.operators.correlation.CHUNK_BUCKETS", request.param)
    rng = np.random.default_rng(1)
    group_factors = rng.normal(size=(3, 24))
    returns = {
        f"S{n:02d}": {
            bucket: group_factors[n % 3, bucket] + rng.normal(scale=0.45)
            for bucket in sorted(rng.permutation(24)[:19].tolist())
        }
        for n in range(18)
    }
    returns["flat"] = dict.fromkeys(range(24), 0.1)
    returns["jump"] = {**dict.fromkeys(range(24), 0.1), 0: 3.0}
    pairs = {}
    for left, right in permutations(returns, 2):
        common = returns[left].keys() & returns[right].keys()
        x, y = (
            [returns[symbol][bucket] for bucket in common] for symbol in (left, right)
        )
        if len(common) >= 15 and len(set(x)) > 1 and len(set(y)) > 1:
            pairs[left, right] = len(common), statistics.correlation(x, y)
    rows = [
        (symbol, list(series), list(series.values()))
        for symbol, series in returns.items()
    ]
    schema = "symbol string, buckets array<long>, returns array<double>"
    return to_dataframe(spark, schema, rows), list(returns), pairs


def test_finds_top_correlated_peers_across_blocks(market):
    vectors_df, symbols, pairs = market
    expected = []
    for symbol in symbols:
        peers = sorted(
            (pair for pair in pairs if pair[0] == symbol), key=lambda p: -pairs[p][1]
        )
        expected += [
            (symbol, rank, pair[1], *pairs[pair])
            for rank, pair in enumerate(peers[:3], 1)
        ]
    assert_same_rows(find_top_correlated_peers(vectors_df, block_symbols=4), expected)


def test_merges_correlated_groups_across_blocks(market):
    vectors_df, symbols, pairs = market
    edges = [pair for pair, (_, correlation) in pairs.items() if correlation >= 0.85]
    groups = {symbol: {symbol} for symbol in symbols}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (symbol, min(group), len(group), sum(left == symbol for left, _ in edges))
        for symbol, group in groups.items()
    ]
    assert edges
    assert_same_rows(group_correlated_symbols(vectors_df, block_symbols=4), expected)
