"""DuckDB SQL equivalents of the exact (non-approximate) feed monitoring plans."""

from tickloom.plans.inputs_sql import (
    NOT_FUTURE_DATED,
    VALID_TRADES,
    WINDOWED_TRADES,
    TYPED_TRADES,
    is_finite_positive_sql,
)

TRADE_QUALITY_PROFILE = f"""
SELECT symbol, count(*) AS row_count,
       count(*) FILTER (price IS NULL) AS bad_price,
       count(*) FILTER (NOT {is_finite_positive_sql("price")}) AS odd_price,
       count(*) FILTER (quantity IS NULL) AS bad_quantity,
       count(*) FILTER (NOT {is_finite_positive_sql("quantity")}) AS odd_quantity,
       count(*) FILTER (trade_timestamp IS NULL) AS bad_time,
       count(*) FILTER (trade_timestamp > received_at + INTERVAL 60 SECOND) AS future_time,
       count(*) FILTER (event_type IS DISTINCT FROM 'trade') AS other_kind,
       count(*) - count(DISTINCT (event_type, event_time_ms, price_text, quantity_text,
                                  trade_time_ms)) AS repeats
FROM {TYPED_TRADES} GROUP BY symbol
"""

FEED_OUTAGES = """
WITH silences AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until
    FROM trades QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 60000000
)
SELECT silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silence_ms,
       count(arrival_id) AS recovered_trades, count(DISTINCT symbol) AS recovered_symbols
FROM silences LEFT JOIN trades ON received_at >= silent_until
    AND trade_time_ms::HUGEINT * 1000 > epoch_us(silent_from)
    AND trade_time_ms::HUGEINT * 1000 < epoch_us(silent_until)
GROUP BY ALL
"""

SILENT_SYMBOLS = """
SELECT symbol, count(*) AS trade_count, max(received_at) AS last_received,
       (epoch_us(last_received) - epoch_us(min(received_at))) // 1000 / (trade_count - 1)
           AS mean_pause_ms,
       (max(feed_end) - epoch_us(last_received)) // 1000 AS silence_ms, trade_count < 20 AS is_thin
FROM (SELECT *, epoch_us(max(received_at) OVER ()) AS feed_end FROM trades)
WHERE symbol IS NOT NULL GROUP BY symbol
HAVING trade_count >= 2 AND silence_ms > 10 * mean_pause_ms
"""

WATERMARK_DELAY_SWEEP = f"""
WITH delays AS (SELECT unnest([0, 10, 60, 300, 1800, 7200]) AS delay_seconds), fronts AS (
    SELECT *, max(trade_time_ms) OVER (
        ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {WINDOWED_TRADES} WHERE {NOT_FUTURE_DATED}
), bars AS (
    SELECT delay_seconds, count(*) AS trades,
           count(*) FILTER (epoch_ms(window_start) + 60000 <= front - delay_seconds * 1000) AS lost
    FROM fronts, delays GROUP BY delay_seconds, window_start, symbol
)
SELECT delay_seconds, coalesce(sum(trades), 0)::BIGINT AS trade_count,
       coalesce(sum(lost), 0)::BIGINT AS lost_trades,
       count(*) FILTER (lost > 0 AND lost < trades) AS damaged_bars,
       count(*) FILTER (lost = trades) AS missing_bars
FROM delays LEFT JOIN bars USING (delay_seconds) GROUP BY delay_seconds
"""

BAD_TICK_DETECTION = f"""
SELECT arrival_id, symbol, price, len(prices) AS neighbour_count,
       prices[(len(prices) + 1) // 2] AS median_price,
       ((price - median_price) / median_price) * 100 AS deviation_pct
FROM (
    SELECT *, list_sort([n.p FOR n IN around IF abs(n.t - trade_time_ms) <= 300000]) AS prices
    FROM (
        SELECT *, list({{t: trade_time_ms, p: price}}) OVER (
            PARTITION BY symbol ORDER BY trade_time_ms, arrival_id
            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS around
        FROM {VALID_TRADES}
    )
)
WHERE neighbour_count >= 4 AND abs(deviation_pct) > 5
"""
