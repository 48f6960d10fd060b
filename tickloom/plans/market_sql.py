"""DuckDB SQL equivalents of the market analytics plans."""

from tickloom.plans.inputs_sql import (
    DEDUPLICATED_ASSETS,
    RETURNS,
    VALID_TRADES,
    STORED_BARS,
    SWING_PCT,
    WINDOWED_TRADES,
    floor_time_sql,
    is_finite_positive_sql,
)

_PRICES = f"""(
    SELECT symbol, window_start, average_price AS price
    FROM {STORED_BARS} WHERE {is_finite_positive_sql("average_price")}
)"""

_COMPARABLE_PAIRS = f"""(
    WITH moves AS {RETURNS}
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_buckets,
           corr(a.move, b.move) AS correlation
    FROM moves a JOIN moves b ON a.bucket = b.bucket AND a.symbol <> b.symbol GROUP BY ALL
    HAVING count(*) >= 15 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
)"""

MULTI_RESOLUTION_BARS = f"""
SELECT size_minutes, to_timestamp(slot * size_minutes * 60) AS window_start,
       to_timestamp((slot + 1) * size_minutes * 60) AS window_end, symbol, count(*) AS trade_count,
       avg(price) AS average_price, max(price) AS high_price, min(price) AS low_price,
       sum(quantity) AS total_volume, {SWING_PCT} AS price_swing_pct
FROM (
    SELECT *, trade_time_ms // (size_minutes * 60000) AS slot
    FROM (SELECT *, unnest([1, 5, 15, 60, 1440]) AS size_minutes FROM {WINDOWED_TRADES})
)
GROUP BY size_minutes, slot, symbol
"""

OHLC_VWAP_CANDLES = f"""
SELECT window_start, symbol, first(price ORDER BY trade_time_ms, arrival_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time_ms, arrival_id) AS close_price, count(*) AS trade_count,
       sum(quantity) AS total_volume, sum(price * quantity) AS turnover,
       turnover / total_volume AS vwap
FROM {VALID_TRADES} GROUP BY window_start, symbol
"""

VOLUME_CLOCK_BARS = f"""
SELECT symbol, bar_no, count(*) AS trade_count, min(trade_time_ms) AS first_trade_ms,
       max(trade_time_ms) AS last_trade_ms, sum(units) / 1e8 AS total_volume,
       max(price) AS high_price, min(price) AS low_price
FROM (
    SELECT *, (50 * (sum(units) OVER (w ORDER BY trade_time_ms, arrival_id) - units)
               // sum(units) OVER w)::INT AS bar_no
    FROM (
        SELECT *, (try_cast(trim(quantity_text) AS DECIMAL(26, 8)) * 100000000)::HUGEINT AS units
        FROM {VALID_TRADES}
    )
    WHERE units > 0 WINDOW w AS (PARTITION BY symbol)
)
GROUP BY symbol, bar_no
"""

SWING_RESET_BARS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT symbol, trade_time_ms, price,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_time_ms, arrival_id) AS step
    FROM {VALID_TRADES}
), walk AS (
    SELECT *, 1::BIGINT AS bar_no, price AS high_price, price AS low_price FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, bar_no + ({SWING_PCT} > 1.5)::INT,
           if({SWING_PCT} > 1.5, s.price, greatest(high_price, s.price)),
           if({SWING_PCT} > 1.5, s.price, least(low_price, s.price))
    FROM walk w JOIN steps s ON s.symbol = w.symbol AND s.step = w.step + 1
)
SELECT symbol, bar_no, count(*) AS trade_count, min(trade_time_ms) AS first_trade_ms,
       max(trade_time_ms) AS last_trade_ms, max(price) AS high_price, min(price) AS low_price,
       bool_or({SWING_PCT} > 1.5) AS is_closed
FROM walk GROUP BY symbol, bar_no
"""

CATEGORY_TURNOVER_ROLLUP = f"""
SELECT ['hour', 'category', '', 'total'][grouping(category, hour_start) + 1] AS level, category,
       hour_start, sum(trade_count)::BIGINT AS trade_count, count(DISTINCT symbol) AS symbol_count,
       sum(turnover) AS turnover, count(*) FILTER ({SWING_PCT} > 1.5) AS anomaly_count
FROM (
    SELECT c.*, coalesce(category, 'unknown') AS category,
           {floor_time_sql("window_start", 3600)} AS hour_start
    FROM ({OHLC_VWAP_CANDLES}) c LEFT JOIN {DEDUPLICATED_ASSETS} USING (symbol)
)
GROUP BY ROLLUP (category, hour_start) HAVING count(*) > 0
"""

TOP_MOVERS = f"""
SELECT hour_start, if(change_pct > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY hour_start, side ORDER BY abs(change_pct) DESC, symbol)
           AS position,
       symbol, first_price, last_price, change_pct
FROM (
    SELECT {floor_time_sql("window_start", 3600)} AS hour_start, symbol,
           arg_min(price, window_start) AS first_price, arg_max(price, window_start) AS last_price,
           ((last_price - first_price) / first_price) * 100 AS change_pct
    FROM {_PRICES} GROUP BY hour_start, symbol
)
WHERE change_pct <> 0 QUALIFY position <= 5
"""

ROLLING_PRICE_STATS = f"""
SELECT window_start, symbol, count(*) OVER w AS frame_bars, avg(price) OVER w AS moving_price,
       max(price) OVER w AS max_price, min(price) OVER w AS min_price,
       sum(total_volume) FILTER ({is_finite_positive_sql("total_volume")}) OVER w AS moving_volume
FROM (SELECT *, if({is_finite_positive_sql("average_price")}, average_price, NULL) AS price FROM {STORED_BARS})
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(window_start) RANGE 1800000000 PRECEDING)
"""

MAX_DRAWDOWN = f"""
WITH prices AS {_PRICES}, worst AS (
    SELECT DISTINCT ON (symbol) symbol, peak, ((peak - price) / peak) * 100 AS drawdown_pct,
           if(price < peak, window_start, NULL) AS trough_start
    FROM (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY window_start) AS peak FROM prices)
    ORDER BY drawdown_pct DESC, window_start
)
SELECT symbol, drawdown_pct,
       min(window_start) FILTER (price = peak AND drawdown_pct > 0) AS peak_start, trough_start,
       min(window_start) FILTER (price >= peak AND window_start > trough_start) AS recovery_start
FROM worst JOIN prices USING (symbol) GROUP BY symbol, drawdown_pct, trough_start
"""

EWMA_VOLATILITY = f"""
SELECT symbol, window_start,
       list_reduce(list(price) OVER w, lambda s, x: 0.94 * s + 0.06 * x) AS smoothed_price,
       sqrt(list_reduce(list(squared) OVER w, lambda s, x: coalesce(0.94 * s + 0.06 * x, x)))
           AS volatility
FROM (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY window_start)) ^ 2 AS squared
    FROM {_PRICES}
)
WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
"""

CORRELATED_PEERS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS position,
       peer, common_buckets, correlation
FROM {_COMPARABLE_PAIRS} QUALIFY position <= 3
"""

CO_MOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    FROM {_COMPARABLE_PAIRS} WHERE correlation >= 0.85
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM {RETURNS}
    UNION SELECT r.symbol, peer FROM reached r JOIN links l ON l.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reached r GROUP BY symbol
"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS {_PRICES}, minutes AS (
    SELECT coalesce(a.category, 'unknown') AS category, b.window_start, count(*) AS member_count,
           count(*) FILTER (b.price > e.price) AS rising_count,
           count(*) FILTER (b.price < e.price) AS falling_count,
           geomean(b.price / e.price) AS minute_ratio
    FROM prices b
    JOIN prices e ON e.symbol = b.symbol AND e.window_start = b.window_start - INTERVAL 1 MINUTE
    LEFT JOIN {DEDUPLICATED_ASSETS} a ON a.symbol = b.symbol
    GROUP BY ALL
)
SELECT *, 100 * product(minute_ratio) OVER (PARTITION BY category ORDER BY window_start)
              AS index_level
FROM minutes
"""
