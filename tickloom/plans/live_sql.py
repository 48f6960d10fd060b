"""DuckDB SQL equivalents of the final results of the live alert and monitoring plans."""

from tickloom.plans.ingest_sql import VALIDATED_FRAMES
from tickloom.plans.inputs_sql import (
    DEDUPLICATED_ASSETS,
    NOT_FUTURE_DATED,
    VALID_TRADES,
    STORED_BARS,
    SWING_PCT,
    aggregate_bars_sql,
    floor_time_sql,
    is_finite_positive_sql,
)

_TRADE_AGGREGATES = """count(*) AS trade_count, sum(quantity) AS total_volume,
    max(price) AS high_price, min(price) AS low_price"""

STREAM_SQL_OVER_VIEWS = f"""
SELECT to_timestamp(trade_time_ms // 300000 * 300) AS window_start,
       coalesce(category, 'unknown') AS category, count(*) AS trade_count,
       count(*) - count(row_count) AS unlisted_trades, sum(price * quantity) AS turnover,
       max(price * quantity) AS largest_trade
FROM {VALID_TRADES} LEFT JOIN {DEDUPLICATED_ASSETS} USING (symbol) GROUP BY 1, 2
"""

STREAM_SLIDING_SWING_ALERTS = f"""
SELECT to_timestamp((trade_time_ms // 15000 - back) * 15) AS window_start, symbol,
       count(*) AS trade_count, max(price) AS high_price, min(price) AS low_price,
       {SWING_PCT} AS price_swing_pct
FROM (SELECT *, unnest(range(4)) AS back FROM {VALID_TRADES})
GROUP BY 1, 2 HAVING price_swing_pct > 1.5
"""

STREAM_FIRST_ALERT = f"""
SELECT window_start, symbol, arrival_id, received_at AS alerted_at, trades_seen, price_swing_pct
FROM (
    SELECT *, count(*) OVER w AS trades_seen, max(price) OVER w AS high_price,
           min(price) OVER w AS low_price, {SWING_PCT} AS price_swing_pct
    FROM {VALID_TRADES} WINDOW w AS (PARTITION BY window_start, symbol ORDER BY arrival_id)
)
WHERE price_swing_pct > 1.5
QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY window_start, symbol)
"""

STREAM_ADAPTIVE_ALERTS = f"""
SELECT window_start, symbol, price_swing_pct, coalesce(learned, 1.5) AS threshold,
       learned IS NOT NULL AS is_learned
FROM {aggregate_bars_sql(VALID_TRADES)} LEFT JOIN (
    SELECT symbol, list_sort(list(price_swing_pct))[(95 * count(*) + 99) // 100] AS learned
    FROM {STORED_BARS} WHERE {is_finite_positive_sql("price_swing_pct")} GROUP BY symbol HAVING count(*) >= 10
) USING (symbol)
WHERE price_swing_pct > threshold
"""

STREAM_TICKER_BOARD = f"""
SELECT symbol, last(price ORDER BY trade_time_ms, arrival_id) AS last_price,
       max(trade_time_ms) AS last_trade_ms,
       last(arrival_id ORDER BY trade_time_ms, arrival_id) AS last_arrival_id, {_TRADE_AGGREGATES}
FROM {VALID_TRADES} WHERE {NOT_FUTURE_DATED} GROUP BY symbol
"""

STREAM_TRADING_SESSIONS = f"""
SELECT symbol, min(trade_time_ms) AS first_trade_ms, max(trade_time_ms) AS last_trade_ms, {_TRADE_AGGREGATES}
FROM (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY symbol ORDER BY trade_time_ms)
        AS session_no
    FROM (
        SELECT *, trade_time_ms
            - lag(trade_time_ms) OVER (PARTITION BY symbol ORDER BY trade_time_ms) AS pause
        FROM {VALID_TRADES}
    )
)
GROUP BY symbol, session_no
"""

STREAM_INGEST_HEALTH = f"""
SELECT {floor_time_sql("received_at", 60)} AS minute_start, count(*) AS frame_count,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'not_object') AS not_object,
       count(*) FILTER (verdict = 'missing_field') AS missing_field,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       10 * (frame_count - accepted) > frame_count AS alarm
FROM {VALIDATED_FRAMES} GROUP BY minute_start
"""
