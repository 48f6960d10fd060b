"""DuckDB SQL equivalents of the batch bar plans."""

from tickloom.plans.inputs_sql import (
    WINDOWED_TRADES,
    TYPED_TRADES,
    aggregate_bars_sql,
    enriched_bars_sql,
)

_BARS = enriched_bars_sql("trades")

BAR_PROJECTION = f"SELECT * FROM {_BARS}"
NUMERIC_CAST = f"SELECT arrival_id, price, quantity FROM {TYPED_TRADES}"
TRADE_TIME = f"SELECT arrival_id, trade_timestamp FROM {TYPED_TRADES}"
AVERAGE_PRICE = f"SELECT window_start, symbol, average_price FROM {_BARS}"
TOTAL_VOLUME = f"SELECT window_start, symbol, total_volume FROM {_BARS}"
HIGH_PRICE = f"SELECT window_start, symbol, high_price FROM {_BARS}"
LOW_PRICE = f"SELECT window_start, symbol, low_price FROM {_BARS}"
PRICE_SWING = (
    f"SELECT window_start, symbol, high_price, low_price, price_swing_pct FROM {_BARS}"
)
ANOMALY_FLAG = f"SELECT window_start, symbol, is_anomaly FROM {_BARS}"
METADATA_ENRICH = f"SELECT window_start, symbol, asset_name, category FROM {_BARS}"

TRADE_BARS = f"""
SELECT window_start, window_end, symbol, average_price, total_volume, trade_count,
       high_price, low_price
FROM {aggregate_bars_sql(WINDOWED_TRADES)}
"""

WINDOW_BOUNDS = f"""
SELECT arrival_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end FROM {WINDOWED_TRADES}
"""

SQL_OVER_VIEWS = f"""
SELECT symbol, asset_name, category, count(*) AS bar_count,
       count(*) FILTER (is_anomaly) AS anomaly_count
FROM {_BARS} GROUP BY ALL
"""
