"""Variable-duration bars that close when their price swing exceeds a threshold.

Each bar boundary depends on the previous one, so a naive implementation needs one task per symbol.
However, a chunk of trades depends only on the high and low of the bar open at its start, and that
bar can close only at one of the chunk's early running highs or lows. This allows three steps:

1. Compute each chunk's state transitions: its candidate closing trades and the end state for each.
2. Scan each symbol's transitions once to resolve the initial state (open bar) of each chunk.
3. Split each chunk into bars.

Steps 1 and 3 process bounded-size chunks in parallel, and step 2 reads no trades.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.swing import THRESHOLD_PCT, is_anomalous, swing_pct
from tickloom.operators.ordering import ROW_ID, sort_into_blocks
from tickloom.operators.trades import TRADE_ORDER, filter_valid_trades

CHUNK_ROWS = 100_000

# A transition is (running high, running low, closed bar count, open bar's high, open bar's low).
_TRANSITIONS_SCHEMA = "symbol string, piece long, outcomes array<double>"
_INITIAL_STATE_SCHEMA = (
    "symbol string, piece long, bars_before long, high double, low double"
)
_PARTIAL_BAR_SCHEMA = (
    "symbol string, bar_no long, trade_count long, first_trade_ms long, last_trade_ms long,"
    " high_price double, low_price double"
)


def build_swing_bars(
    records: DataFrame, threshold: float = THRESHOLD_PCT, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Build swing bars per symbol, numbered from 1. Only a symbol's last bar can still be open."""
    trades = filter_valid_trades(records).select("symbol", *TRADE_ORDER, "price")
    chunks = (
        sort_into_blocks(trades, ["symbol", *TRADE_ORDER])
        .select(ROW_ID, "symbol", "trade_time_ms", "price")
        .withColumn("piece", F.expr(f"{ROW_ID} div {piece_rows}"))
        .groupBy("piece")
    )

    def compute_transitions(chunk: pd.DataFrame) -> pd.DataFrame:
        return _compute_chunk_transitions(chunk.sort_values(ROW_ID), threshold)

    def split_into_bars(
        chunk: pd.DataFrame, initial_state: pd.DataFrame
    ) -> pd.DataFrame:
        return _split_chunk_into_bars(
            chunk.sort_values(ROW_ID), initial_state, threshold
        )

    initial_states = (
        chunks.applyInPandas(compute_transitions, _TRANSITIONS_SCHEMA)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "piece")
        .mapInPandas(
            partial(_resolve_initial_states, threshold=threshold), _INITIAL_STATE_SCHEMA
        )
    )
    aggregations = {
        "trade_count": F.sum,
        "first_trade_ms": F.min,
        "last_trade_ms": F.max,
        "high_price": F.max,
        "low_price": F.min,
    }
    return (
        chunks.cogroup(initial_states.groupBy("piece"))
        .applyInPandas(split_into_bars, _PARTIAL_BAR_SCHEMA)
        .groupBy("symbol", "bar_no")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
        .withColumn("is_closed", is_anomalous(swing_pct(), threshold))
    )


def _compute_chunk_transitions(chunk: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compute transitions for the first and last symbols, the only ones that can span chunks."""
    rows = []
    for symbol in set(chunk["symbol"].iloc[[0, -1]]):
        prices = chunk["price"][chunk["symbol"] == symbol].to_numpy()
        trade_count = len(prices)
        close_indices = _find_closing_trades(prices, trade_count, threshold).tolist()
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        candidates = np.flatnonzero(
            np.diff(highs, prepend=0) - np.diff(lows, prepend=lows[0])
        )
        candidates = candidates[candidates <= close_indices[0]]

        # For each start index, count the bars that close and find where the final open bar starts.
        closed_counts = [0] * (trade_count + 1)
        open_bar_starts = list(range(trade_count + 1))
        for start in reversed(range(trade_count)):
            if close_indices[start] < trade_count:
                closed_counts[start] = closed_counts[close_indices[start] + 1] + 1
                open_bar_starts[start] = open_bar_starts[close_indices[start] + 1]
        suffix_starts = np.array(open_bar_starts)[candidates + 1]
        suffix_highs = np.append(np.maximum.accumulate(prices[::-1])[::-1], -np.inf)
        suffix_lows = np.append(np.minimum.accumulate(prices[::-1])[::-1], np.inf)
        bar_counts = np.array(closed_counts)[candidates + 1] + 1
        transitions = [
            highs[candidates],
            lows[candidates],
            bar_counts,
            suffix_highs[suffix_starts],
            suffix_lows[suffix_starts],
        ]
        rows.append((symbol, chunk["piece"].iloc[0], np.concatenate(transitions)))
    return pd.DataFrame(rows, columns=["symbol", "piece", "outcomes"])


def _resolve_initial_states(
    batches: Iterator[pd.DataFrame], threshold: float
) -> Iterator[pd.DataFrame]:
    """Yield the open bar's state at the start of each chunk that continues a symbol."""
    current_symbol = None
    bar_count = 0
    high = -np.inf
    low = np.inf
    for batch in batches:
        states = []
        for symbol, chunk_id, transitions in batch.itertuples(index=False):
            if symbol == current_symbol:
                states.append((symbol, chunk_id, bar_count, high, low))
            else:
                current_symbol = symbol
                bar_count = 0
                high = -np.inf
                low = np.inf
            highs, lows, closed_counts, open_highs, open_lows = transitions.reshape(
                5, -1
            )
            highs = np.maximum(highs, high)
            lows = np.minimum(lows, low)
            close_mask = _exceeds_threshold(highs, lows, threshold)
            if close_mask.any():
                idx = close_mask.argmax()
                bar_count = bar_count + int(closed_counts[idx])
                high = open_highs[idx]
                low = open_lows[idx]
            else:
                high, low = highs[-1], lows[-1]
        if states:
            yield pd.DataFrame(
                states, columns=["symbol", "piece", "bars_before", "high", "low"]
            )


def _split_chunk_into_bars(
    chunk: pd.DataFrame, initial_state: pd.DataFrame, threshold: float
) -> pd.DataFrame:
    """Split a chunk into bars. The first and last may be partial bars that span chunks."""
    symbols = chunk["symbol"].to_numpy()
    prices = chunk["price"].to_numpy()
    symbol_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    symbol_ends = np.append(symbol_starts[1:], len(chunk))
    limits = np.repeat(symbol_ends, symbol_ends - symbol_starts)
    close_indices = _find_closing_trades(prices, limits, threshold)

    bars_before = 0
    if len(initial_state):
        bars_before, high, low = (
            initial_state[name].iloc[0] for name in ("bars_before", "high", "low")
        )
        highs = np.maximum(np.maximum.accumulate(prices[: limits[0]]), high)
        lows = np.minimum(np.minimum.accumulate(prices[: limits[0]]), low)
        close_indices[0] = np.count_nonzero(~_exceeds_threshold(highs, lows, threshold))

    next_starts = np.minimum(close_indices + 1, limits).tolist()
    boundaries = [0]
    while boundaries[-1] < len(chunk):
        boundaries.append(next_starts[boundaries[-1]])
    starts = np.array(boundaries[:-1])
    ends = np.array(boundaries[1:])

    trade_times = chunk["trade_time_ms"].to_numpy()
    partial_bars = pd.DataFrame(
        {
            "symbol": symbols[starts],
            "trade_count": ends - starts,
            "first_trade_ms": trade_times[starts],
            "last_trade_ms": trade_times[ends - 1],
            "high_price": np.maximum.reduceat(prices, starts),
            "low_price": np.minimum.reduceat(prices, starts),
        }
    )
    bar_offsets = np.where(starts < limits[0], bars_before, 0)
    return partial_bars.assign(
        bar_no=partial_bars.groupby(limits[starts]).cumcount() + 1 + bar_offsets
    )


def _find_closing_trades(
    prices: np.ndarray, limits: np.ndarray | int, threshold: float
) -> np.ndarray:
    """Return the closing index for a bar starting at each trade, or its limit if it stays open.

    Uses vectorized binary lifting over a sparse table of range highs and lows.
    """
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= len(prices):
        step, highs, lows = sparse_table[-1]
        next_level = np.maximum(highs[:-step], highs[step:]), np.minimum(
            lows[:-step], lows[step:]
        )
        sparse_table.append((2 * step, *next_level))

    positions = np.arange(len(prices))
    high = prices
    low = prices
    for step, highs, lows in reversed(sparse_table):
        new_high = np.maximum(high, highs.take(positions, mode="clip"))
        new_low = np.minimum(low, lows.take(positions, mode="clip"))
        can_advance = (positions + step <= limits) & ~_exceeds_threshold(
            new_high, new_low, threshold
        )
        positions = positions + step * can_advance
        high = np.where(can_advance, new_high, high)
        low = np.where(can_advance, new_low, low)
    return positions


def _exceeds_threshold(
    high: np.ndarray, low: np.ndarray, threshold: float
) -> np.ndarray:
    return (high - low) / low * 100 > threshold
