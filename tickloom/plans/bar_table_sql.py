"""DuckDB SQL equivalents of the bar table plans."""

from tickloom.plans.inputs_sql import (
    DEDUPLICATED_ASSETS,
    STORED_BARS,
    SWING_PCT,
    enriched_bars_sql,
    floor_time_sql,
    is_finite_positive_sql,
)

BAR_TABLE_SCAN = f"SELECT * FROM {STORED_BARS}"
UPSERT_BAR_UPDATES = BAR_TABLE_SCAN
BAR_UPSERT = f"SELECT * FROM {enriched_bars_sql('trades')}"

BACKFILL_BAR_TABLE = f"""
WITH stored AS {STORED_BARS}, rebuilt AS {enriched_bars_sql("trades")}
SELECT *, 'kept' AS origin FROM stored ANTI JOIN rebuilt USING (window_start, symbol)
UNION ALL SELECT *, 'replaced' FROM rebuilt SEMI JOIN stored USING (window_start, symbol)
UNION ALL SELECT *, 'added' FROM rebuilt ANTI JOIN stored USING (window_start, symbol)
"""

BAR_REFLAG = f"""
SELECT window_start, symbol, high_price, low_price, {SWING_PCT} AS price_swing_pct,
       NOT b.is_anomaly AS is_anomaly
FROM {STORED_BARS} b WHERE b.is_anomaly <> coalesce({SWING_PCT} > 1.5, false)
"""

BAR_REENRICH = f"""
SELECT window_start, symbol, b.asset_name AS old_asset_name, b.category AS old_category,
       a.asset_name, a.category
FROM {STORED_BARS} b LEFT JOIN {DEDUPLICATED_ASSETS} a USING (symbol)
WHERE a.asset_name IS DISTINCT FROM b.asset_name OR a.category IS DISTINCT FROM b.category
"""

BAR_TABLE_COMPACT = f"""
SELECT make_timestamp(epoch_us(window_start))::DATE AS bar_date,
       sum(writes)::BIGINT AS writes_before, count(*) AS bars_after,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(DISTINCT symbol) AS symbol_count,
       sum(total_volume) FILTER (isfinite(total_volume)) AS volume_sum
FROM {STORED_BARS}
JOIN (SELECT window_start, symbol, count(*) AS writes FROM bar_updates GROUP BY ALL)
    USING (window_start, symbol)
GROUP BY ALL
"""

BAR_HOURLY_ROLLUP = f"""
SELECT *, {SWING_PCT} AS price_swing_pct FROM (
    SELECT {floor_time_sql("window_start", 3600)} AS hour_start, symbol, count(*) AS bar_count,
           count(*) FILTER (is_anomaly) AS anomaly_count,
           avg(average_price) FILTER (isfinite(average_price)) AS average_price,
           sum(total_volume) FILTER (isfinite(total_volume)) AS total_volume,
           max(high_price) FILTER (isfinite(high_price)) AS high_price,
           min(low_price) FILTER (isfinite(low_price)) AS low_price
    FROM {STORED_BARS} GROUP BY ALL
)
"""

BAR_TABLE_AS_OF = """
SELECT window_start, symbol, write_id, average_price, total_volume, price_swing_pct, is_anomaly,
       later_writes, final_is_anomaly
FROM (
    SELECT *, row_number() OVER w - 1 AS later_writes, first(is_anomaly) OVER w AS final_is_anomaly
    FROM bar_updates WINDOW w AS (PARTITION BY window_start, symbol ORDER BY write_id DESC)
)
WHERE written_at <= TIMESTAMPTZ '2024-05-14 20:48:30+00'
QUALIFY write_id = max(write_id) OVER (PARTITION BY window_start, symbol)
"""

LAUNCH_HISTORY = """
WITH writes AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, batch_id, window_start, symbol) AS copies,
           count(DISTINCT (window_start, symbol)) OVER (PARTITION BY run_no, batch_id) AS bars
    FROM bar_updates
)
SELECT run_no, min(written_at) AS first_write, max(written_at) AS last_write,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT batch_id) FILTER (copies > 1) AS retried_batches,
       count(*) AS write_count, max(bars) AS largest_batch,
       (epoch_us(first_write)
           - (SELECT epoch_us(written_at) FROM bar_updates WHERE run_no < writes.run_no
              ORDER BY run_no DESC, written_at DESC LIMIT 1)
       ) // 1000 AS downtime_ms
FROM writes GROUP BY run_no
"""

BAR_CONSISTENCY_AUDIT = f"""
WITH bars AS (
    SELECT *, {SWING_PCT} AS swing, {is_finite_positive_sql("total_volume")} IS TRUE AS has_volume,
           ({is_finite_positive_sql("average_price")} AND {is_finite_positive_sql("high_price")} AND {is_finite_positive_sql("low_price")})
               IS TRUE AS has_prices
    FROM {STORED_BARS}
), faults AS (
    SELECT *, 'off_minute' AS fault FROM bars
    WHERE window_start <> date_trunc('minute', window_start)
       OR window_end <> window_start + INTERVAL 1 MINUTE
    UNION ALL SELECT *, 'unusable_price' FROM bars WHERE NOT has_prices
    UNION ALL SELECT *, 'unusable_volume' FROM bars WHERE NOT has_volume
    UNION ALL SELECT *, 'mean_outside_range' FROM bars WHERE has_prices
        AND average_price NOT BETWEEN low_price * (1 - 1e-9) AND high_price * (1 + 1e-9)
    UNION ALL SELECT *, 'wrong_swing' FROM bars WHERE price_swing_pct IS DISTINCT FROM swing
        AND (abs(price_swing_pct - swing) <= 1e-9) IS NOT TRUE
    UNION ALL SELECT *, 'wrong_flag' FROM bars WHERE is_anomaly <> ((price_swing_pct > 1.5) IS TRUE)
)
SELECT window_start, symbol, fault FROM faults
"""

BAR_REVISION_AUDIT = """
SELECT window_start, symbol, count(*) AS write_count, count(DISTINCT run_no) AS run_count,
       (epoch_us(max(written_at)) - epoch_us(min(written_at))) // 1000 AS settle_ms,
       arg_max_null(total_volume, write_id) AS current_volume,
       max(total_volume) FILTER (isfinite(total_volume)) AS peak_volume,
       peak_volume IS NOT NULL AND coalesce(current_volume < peak_volume, true) AS volume_shrank,
       bool_or(is_anomaly) AND NOT arg_max(is_anomaly, write_id) AS flag_cleared
FROM bar_updates GROUP BY window_start, symbol HAVING count(*) > 1
"""

_BAR_COLUMNS = f"""(
    SELECT (row_number() OVER ())::INT AS position, column_name, column_type
    FROM (DESCRIBE FROM {STORED_BARS})
)"""

BAR_TABLE_CREATE = f"""
SELECT position, column_name,
       replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
       column_name IN ('window_start', 'symbol') AS is_key, filled_rows
FROM {_BAR_COLUMNS} JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {STORED_BARS})
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
) USING (column_name)
"""

BAR_TABLE_TRUNCATE = f"""
SELECT count(*) AS bars_before, 0::BIGINT AS bars_after,
       (SELECT string_agg(column_name, ',' ORDER BY position) FROM {_BAR_COLUMNS}) AS column_names
FROM {STORED_BARS}
"""
