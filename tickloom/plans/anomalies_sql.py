"""DuckDB reference queries for the anomaly plans."""

from tickloom.plans.inputs_sql import VALID_TRADES, STORED_BARS

_TRADE_SWING = "((max(price) - min(price)) / min(price)) * 100"

ANOMALY_THRESHOLD_SWEEP = f"""
WITH sizes AS (SELECT unnest([15, 60, 300]) AS window_seconds), bars AS (
    SELECT window_seconds, symbol, {_TRADE_SWING} AS swing FROM {VALID_TRADES}, sizes
    GROUP BY window_seconds, symbol, trade_time_ms // (window_seconds * 1000)
)
SELECT window_seconds, threshold_bp, count(symbol) AS bar_count,
       count(*) FILTER (swing > threshold_bp / 100) AS flagged_bars,
       count(DISTINCT symbol) FILTER (swing > threshold_bp / 100) AS flagged_symbols
FROM (SELECT *, unnest([50, 100, 150, 200, 300, 500]) AS threshold_bp FROM sizes)
LEFT JOIN bars USING (window_seconds) GROUP BY ALL
"""

ANOMALY_EPISODES = f"""
SELECT symbol, min(window_start) AS episode_start, max(window_start) AS last_start,
       count(*) AS flagged_bars,
       max(price_swing_pct) FILTER (isfinite(price_swing_pct)) AS peak_swing,
       first(window_start ORDER BY price_swing_pct DESC, window_start)
           FILTER (isfinite(price_swing_pct)) AS peak_start
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY window_start) AS episode
    FROM (
        SELECT *, window_start - INTERVAL 3 MINUTE
            > lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS opens
        FROM {STORED_BARS} WHERE is_anomaly
    )
)
GROUP BY symbol, episode
"""

ANOMALY_DRILLDOWN = f"""
SELECT window_start, symbol, price_swing_pct, trade_count, high[2] AS high_arrival_id,
       low[2] AS low_arrival_id, if(low < high, 'up', 'down') AS direction,
       abs(high[1] - low[1]) AS move_ms
FROM (
    SELECT window_start, symbol, {_TRADE_SWING} AS price_swing_pct, count(*) AS trade_count,
           first(trade ORDER BY price DESC, trade) AS high,
           first(trade ORDER BY price, trade) AS low
    FROM (SELECT *, [trade_time_ms, arrival_id] AS trade FROM {VALID_TRADES}) GROUP BY ALL
)
WHERE price_swing_pct > 1.5
"""

MARKET_WIDE_SHOCKS = f"""
SELECT window_start, count(*) AS bar_count, count(*) FILTER (is_anomaly) AS flagged_count,
       count(DISTINCT category) FILTER (is_anomaly) AS category_count,
       first(symbol ORDER BY price_swing_pct DESC, symbol)
           FILTER (is_anomaly AND isfinite(price_swing_pct)) AS top_symbol,
       max(price_swing_pct) FILTER (is_anomaly AND isfinite(price_swing_pct)) AS top_swing
FROM {STORED_BARS} GROUP BY window_start
HAVING flagged_count >= 2 AND 5 * flagged_count >= bar_count
"""

POST_ANOMALY_RETURNS = f"""
WITH sound AS {VALID_TRADES}, alerts AS (
    SELECT window_start, symbol, unnest([1, 5, 15]) AS horizon_minutes,
           last(price ORDER BY trade_time_ms, arrival_id) AS close_price
    FROM sound GROUP BY window_start, symbol HAVING {_TRADE_SWING} > 1.5
)
SELECT a.*, count(price) AS later_trades,
       last(price ORDER BY trade_time_ms, arrival_id) AS later_price,
       later_price / close_price AS price_ratio
FROM alerts a LEFT JOIN sound t ON t.symbol = a.symbol
    AND trade_time_ms >= epoch_ms(a.window_start) + 60000
    AND trade_time_ms < epoch_ms(a.window_start) + 60000 * (horizon_minutes + 1)
GROUP BY a.window_start, a.symbol, horizon_minutes, close_price
"""

BASELINE_SPIKE_ALERTS = f"""
WITH points AS (
    FROM (
        SELECT window_start, symbol, unnest(['swing', 'volume']) AS measure,
               unnest([price_swing_pct, total_volume]) AS value
        FROM {STORED_BARS}
    )
    WHERE isfinite(value) AND value >= 0
)
SELECT p.*, count(*) AS history_bars, avg(h.value ORDER BY h.window_start) AS baseline,
       p.value / baseline AS ratio
FROM points p JOIN points h ON h.symbol = p.symbol AND h.measure = p.measure
    AND h.window_start < p.window_start AND h.window_start >= p.window_start - INTERVAL 30 MINUTE
GROUP BY p.window_start, p.symbol, p.measure, p.value
HAVING history_bars >= 10 AND baseline > 0 AND ratio > 4
"""
