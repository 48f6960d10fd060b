"""DuckDB SQL equivalents of the launch plans."""

from tickloom.plans.ingest_sql import VALIDATED_FRAMES, TRADE_COERCE
from tickloom.plans.inputs_sql import (
    DEDUPLICATED_ASSETS,
    BAR_AGGREGATES,
    IS_VALID_TRADE_TIME,
    SWING_PCT,
    enriched_bars_sql,
    floor_time_sql,
    windowed_trades_sql,
)
from tickloom.plans.topics_sql import MARGIN_TRADES

_RECEIVED_HOUR = floor_time_sql("received_at", 3600)

LAUNCH_FRAMES_TO_BAR_TABLE = f"SELECT * FROM {enriched_bars_sql(f'({TRADE_COERCE})')}"
LAUNCH_AGGREGATOR_FROM_TOPIC = f"SELECT * FROM {enriched_bars_sql(MARGIN_TRADES)}"

SERVE_LIVE_BAR_TABLE = f"""
WITH refreshes AS (SELECT DISTINCT {_RECEIVED_HOUR} + INTERVAL 1 HOUR AS refresh_at FROM raw_frames),
bars AS (
    SELECT refresh_at, window_start, symbol, {BAR_AGGREGATES}, {SWING_PCT} AS swing
    FROM refreshes JOIN {windowed_trades_sql(f"({TRADE_COERCE})")}
      ON received_at < refresh_at
     AND window_start BETWEEN refresh_at - INTERVAL 30 MINUTE AND refresh_at
    GROUP BY refresh_at, window_start, symbol
)
SELECT refresh_at, symbol, category, count(*) AS bar_count,
       count(*) FILTER (swing > 1.5) AS anomaly_count,
       arg_max_null(average_price, window_start) AS last_price, max(average_price) AS max_price,
       min(average_price) AS min_price, sum(total_volume) AS volume_sum, max(swing) AS max_swing
FROM bars LEFT JOIN {DEDUPLICATED_ASSETS} USING (symbol) GROUP BY ALL
"""

RECONCILE_FRAMES_TO_BARS = f"""
WITH frames AS (
    SELECT {_RECEIVED_HOUR} AS batch_hour, verdict = 'accepted' AS is_sent,
           if(is_sent, symbol, NULL) AS sent_symbol,
           if(is_sent AND {IS_VALID_TRADE_TIME}, trade_time_ms, NULL) AS time_ms
    FROM {VALIDATED_FRAMES}
), watermarks AS (
    SELECT batch_hour, max(max(time_ms)) OVER (
        ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 60000 AS watermark
    FROM frames GROUP BY batch_hour
), fates AS (
    SELECT sent_symbol AS symbol, time_ms // 60000 * 60000 + 60000 AS ends,
           CASE WHEN NOT is_sent THEN 'rejected' WHEN ends IS NULL THEN 'undated'
                WHEN ends <= watermark THEN 'late' ELSE 'kept' END AS fate
    FROM frames JOIN watermarks USING (batch_hour)
)
SELECT symbol, count(*) AS frame_count, count(*) FILTER (fate = 'rejected') AS rejected_count,
       frame_count - rejected_count AS message_count,
       count(*) FILTER (fate = 'undated') AS undated_count,
       count(*) FILTER (fate = 'late') AS late_count, count(*) FILTER (fate = 'kept') AS kept_count,
       count(DISTINCT ends) FILTER (fate = 'kept') AS stored_bars,
       count(DISTINCT ends) - stored_bars AS missing_bars
FROM fates GROUP BY symbol
"""
