"""DuckDB SQL equivalents of the dashboard plans."""

from tickloom.plans.inputs_sql import (
    STORED_BARS,
    floor_time_sql,
    is_finite_positive_sql,
)

_LATEST_WRITE_MINUTE = (
    f"(SELECT {floor_time_sql('max(written_at)', 60)} FROM bar_updates)"
)


def _recent_bars_sql(minutes: int) -> str:
    start = f"{_LATEST_WRITE_MINUTE} - INTERVAL {minutes} MINUTE"
    return f"(FROM {STORED_BARS} WHERE window_start BETWEEN {start} AND {_LATEST_WRITE_MINUTE})"


def _series_sql(column: str, bars: str) -> str:
    return (
        f"SELECT window_start AS time, {column} AS value, symbol AS metric FROM {bars}"
    )


def _swing_band_sql(swing: str) -> str:
    return f"CASE WHEN {swing} IS NULL THEN 'none' WHEN {swing} >= 1.5 THEN 'red' ELSE 'green' END"


def _format_decimal_sql(column: str, scale: int) -> str:
    return f"""CASE WHEN isnan({column}) THEN 'NaN'
        WHEN isinf({column}) THEN if({column} > 0, 'Infinity', '-Infinity')
        ELSE if(signbit({column}), '-', '')
            || round(abs({column})::VARCHAR::DECIMAL(38, 22), {scale})::VARCHAR END"""


def _format_bars_sql(bars: str) -> str:
    return f"""
SELECT strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%d %H:%M:%S') AS start_text, symbol,
       {_format_decimal_sql("average_price", 4)} AS price_text, {_format_decimal_sql("total_volume", 5)} AS volume_text,
       {_format_decimal_sql("price_swing_pct", 3)} AS swing_text, if(is_anomaly, 'YES', 'no') AS flag_text,
       high_price, low_price
FROM {bars}
"""


_OVERVIEW = _recent_bars_sql(30)
_HISTORY = _recent_bars_sql(180)
_LATEST_BARS = f"(FROM {STORED_BARS} ORDER BY window_start DESC, symbol LIMIT 20)"
_ANOMALOUS_BARS = f"(FROM {STORED_BARS} WHERE is_anomaly)"
_LOG_VALUE = "log10(if(value > 0, value, NULL)) AS log_value"
_SERIES_POSITION = "row_number() OVER (PARTITION BY metric ORDER BY time) AS position"

TIME_RANGE_FILTER = f"SELECT * FROM {_OVERVIEW}"
PRICE_SERIES = _series_sql("average_price", _OVERVIEW)
VOLUME_SERIES = _series_sql("total_volume", _OVERVIEW)
SWING_SERIES = _series_sql("price_swing_pct", _OVERVIEW)
PRICE_HISTORY = _series_sql("average_price", _HISTORY)
SWING_BAND = f"SELECT *, {_swing_band_sql('value')} AS band FROM ({SWING_SERIES})"
LOG_SCALE = f"SELECT *, {_LOG_VALUE} FROM ({PRICE_SERIES})"
BAR_COUNT = f"SELECT count(*) AS total_bars FROM {STORED_BARS}"
ANOMALY_COUNT = f"SELECT count(*) AS total_anomalies FROM {_ANOMALOUS_BARS}"
BAR_REPORT = _format_bars_sql(STORED_BARS)

SERIES_SORT = f"""
SELECT *, row_number() OVER (ORDER BY time, metric) AS position FROM ({PRICE_HISTORY})
"""

SERIES_PARTITION = f"""
SELECT *, {_SERIES_POSITION}, count(*) OVER (PARTITION BY metric) AS series_length
FROM ({_series_sql("total_volume", STORED_BARS)})
"""

SERIES_MERGE = f"""
SELECT *, 'price' AS panel FROM ({PRICE_SERIES})
UNION ALL SELECT *, 'volume' FROM ({VOLUME_SERIES})
UNION ALL SELECT *, 'swing' FROM ({SWING_SERIES})
"""

ALERT_FEED = f"""
SELECT row_number() OVER (ORDER BY time DESC, metric) AS position, time, metric, value
FROM ({PRICE_SERIES})
"""

DASHBOARD_REFRESH = f"""
SELECT panel, time, metric, value,
       row_number() OVER (PARTITION BY panel, metric ORDER BY time) AS position
FROM ({SERIES_MERGE})
UNION ALL SELECT 'feed', time, metric, value, position FROM ({ALERT_FEED})
"""

DASHBOARD_LEGEND_SUMMARY = f"""
SELECT symbol, arg_max_null(average_price, window_start) AS last_price,
       max(average_price) AS max_price, min(average_price) AS min_price,
       sum(total_volume) AS volume_sum, max(price_swing_pct) AS max_swing
FROM {_OVERVIEW} GROUP BY symbol
"""

PRICE_SUMMARY = (
    f"SELECT * EXCLUDE (volume_sum, max_swing) FROM ({DASHBOARD_LEGEND_SUMMARY})"
)
VOLUME_SUMMARY = f"SELECT symbol, volume_sum FROM ({DASHBOARD_LEGEND_SUMMARY})"
SWING_SUMMARY = f"SELECT symbol, max_swing FROM ({DASHBOARD_LEGEND_SUMMARY})"

ANOMALY_ALERT_FEED = f"""
SELECT row_number() OVER (ORDER BY window_start DESC, symbol) AS position, window_start AS time,
       symbol AS metric, average_price AS value, price_swing_pct, asset_name, category
FROM {_OVERVIEW} WHERE is_anomaly
"""

PRICE_HISTORY_LOG_SCALE = f"""
SELECT metric, time, value, {_LOG_VALUE}, {_SERIES_POSITION} FROM ({PRICE_HISTORY})
"""

PRICE_GAP_INTERPOLATION = f"""
WITH known AS (
    SELECT symbol, epoch_us(window_start) // 60000000 AS minute, average_price AS price
    FROM {_HISTORY} WHERE {is_finite_positive_sql("average_price")} AND epoch_us(window_start) % 60000000 = 0
), grid AS (
    SELECT symbol, unnest(generate_series(min(minute), max(minute))) AS minute
    FROM known GROUP BY symbol
)
SELECT g.symbol, to_timestamp(g.minute * 60) AS time,
       a.price + (b.price - a.price) * (g.minute - a.minute) / greatest(b.minute - a.minute, 1)
           AS value,
       a.minute < g.minute AS is_filled
FROM grid g
ASOF JOIN known a ON a.symbol = g.symbol AND a.minute <= g.minute
ASOF JOIN known b ON b.symbol = g.symbol AND b.minute >= g.minute
"""

SERIES_DOWNSAMPLE = f"""
SELECT *, row_number() OVER (w ORDER BY time) = 1 AS is_first,
       row_number() OVER (w ORDER BY time DESC) = 1 AS is_last,
       row_number() OVER (w ORDER BY value, time) = 1 AS is_min,
       row_number() OVER (w ORDER BY value DESC, time) = 1 AS is_max
FROM (
    SELECT symbol, window_start AS time, {floor_time_sql("window_start", 900)} AS bucket_start,
           average_price AS value
    FROM {STORED_BARS} WHERE isfinite(average_price)
)
WINDOW w AS (PARTITION BY symbol, bucket_start) QUALIFY is_first OR is_last OR is_min OR is_max
"""

CROSS_SECTION_RANK = f"""
SELECT window_start, symbol,
       row_number() OVER (w ORDER BY average_price DESC NULLS LAST, symbol) AS price_position,
       row_number() OVER (w ORDER BY total_volume DESC NULLS LAST, symbol) AS volume_position,
       row_number() OVER (w ORDER BY price_swing_pct DESC NULLS LAST, symbol) AS swing_position
FROM {STORED_BARS} WINDOW w AS (PARTITION BY window_start)
"""

SWING_BAND_COUNTS = f"""
SELECT symbol, {_swing_band_sql("price_swing_pct")} AS band, count(*) AS bar_count,
       count(*) FILTER (is_anomaly) AS flagged_count, max(window_start) AS last_start
FROM {STORED_BARS} GROUP BY ALL
"""

RANGE_REQUEST_SUMMARY = f"""
SELECT request_id, count(symbol) AS bar_count, count(*) FILTER (is_anomaly) AS anomaly_count,
       max(price_swing_pct) FILTER (isfinite(price_swing_pct)) AS max_swing,
       min(window_start) AS first_start, max(window_start) AS last_start
FROM range_requests LEFT JOIN {STORED_BARS} ON window_start BETWEEN range_from AND range_to
GROUP BY request_id
"""

BAR_TABLE_REPORT = f"""
SELECT *, ({BAR_COUNT}) AS total_bars, ({ANOMALY_COUNT}) AS total_anomalies
FROM (
    SELECT 'latest' AS section, * FROM ({_format_bars_sql(_LATEST_BARS)})
    UNION ALL SELECT 'anomaly', * FROM ({_format_bars_sql(_ANOMALOUS_BARS)})
)
"""

LATEST_BARS = f"""
SELECT window_start, symbol, average_price, total_volume, price_swing_pct, is_anomaly FROM {_LATEST_BARS}
"""

ANOMALY_LIST = f"""
SELECT window_start, symbol, price_swing_pct, high_price, low_price FROM {_ANOMALOUS_BARS}
"""
